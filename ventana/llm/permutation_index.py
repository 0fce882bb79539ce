"""Approximate nearest neighbours by inner product, with a permutation index.

Every vector is represented by the order of its nearest pivots.  Pivot inverted files
list, per pivot, the vectors that have it in their order and at which place.  A query
walks the files of its own nearest pivots, ranks vectors by the footrule distance of the
two orders, and computes exact inner products for the best of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventana.llm.vectors import matrix, usable_vectors
from ventana.operators.ranking import materialize
from ventana.session import ship_package
from ventana.sources.tables import read_table

#: Pivots, and how many of them an order holds.
PIVOTS, ORDER = 256, 64
#: Vectors of a part of the index, and queries that it answers at a time.
PART_ROWS, QUERY_ROWS = 8_192, 4_096
#: Exact products per query and part: a share of its vectors, and a number besides.
SHARE, BESIDES = 0.2, 200


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors on the unit sphere with a dimension more, where the nearest to a query has the largest inner product."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])


def orders(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each point, nearest first."""
    return np.argsort(-(points @ pivots.T), axis=1, kind="stable")[:, :ORDER]


class PivotFiles:
    """The inverted files of a part of the index."""

    def __init__(self, order: np.ndarray, pivots: int):
        self.rows, self.length = order.shape
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.members = by_pivot // self.length
        self.credit = self.length - by_pivot % self.length
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How much nearer each vector is by footrule distance than one that shares no pivot (halved)."""
        out = np.zeros(self.rows, np.int64)
        for place, pivot in enumerate(order):
            part = slice(self.starts[pivot], self.starts[pivot + 1])
            out[self.members[part]] += np.minimum(self.credit[part], self.length - place)
        return out


def _search(pivots: np.ndarray, longest: float, k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, vectors = table["id"].to_numpy(), matrix(table["v"])
        ids, vectors, asking, queries = ids[~asks], vectors[~asks], ids[asks], vectors[asks]
        found = []
        if len(ids) and len(asking):
            files = PivotFiles(orders(lifted(vectors, longest), pivots), len(pivots))
            unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
            wanted = min(len(ids), int(SHARE * len(ids)) + BESIDES + k)
            for query, vector, order in zip(asking, queries, orders(np.column_stack([unit, np.zeros(len(unit))]), pivots)):
                near = np.argpartition(-files.agreement(order), wanted - 1)[:wanted]
                near = near[ids[near] != query]
                score = vectors[near] @ vector
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query), ids[near[best]], score[best]))
        query, other, score = (np.concatenate(x) for x in zip(*found)) if found else (np.array([], int), np.array([], int), np.array([], float))
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    return run


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product for each of ``queries``.

    Both need ``vec_id`` (long) and ``embedding``; other columns are ignored.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact inner product);
    equal scores are ranked by the smaller vec_id.  A query never finds its own id.
    Vectors that cannot be compared (see ``usable_vectors``) take no part, and rows that
    repeat an id count once.  The search is approximate: it may miss a neighbour.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = materialize(usable_vectors(table).groupBy("id").agg(F.min("v").alias("v")))
    asking = usable_vectors(queries).groupBy("id").agg(F.min("v").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    n, longest = rows.agg(F.count("*"), F.max(norm)).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").toArrow()
    pivots = lifted(matrix(sample["v"]), longest) if n else np.ones((1, 1))
    parts, lots = max(1, -(-n // PART_ROWS)), max(1, -(-asking.count() // QUERY_ROWS))

    def dealt(frame: DataFrame, asks: bool) -> DataFrame:
        part, lot = F.pmod(F.xxhash64("id"), F.lit(parts)), F.pmod(F.xxhash64("id"), F.lit(lots))
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((parts if asks else lots) - 1).cast("long")))
        return frame.select((each if asks else part).alias("part"), (lot if asks else each).alias("lot"), F.lit(asks).alias("asks"), "id", "v")

    found = dealt(rows, False).union(dealt(asking, True)).groupBy("part", "lot").applyInArrow(
        _search(pivots, longest or 1.0, k), "query_id long, vec_id long, score double"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every vec_id of ``embeddings`` that 20 divides."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 20 = 0"))
