"""Near-duplicate embeddings by cosine similarity within spherical k-means cells.

Every vector lives in the cell of its nearest centroid.  It also visits cells whose border
it is so close to that a duplicate could live there, so that comparing the residents of a
cell with its residents and visitors finds every link.  Of two cells, only one gets
visitors from the other, and a link between them counts for both of its ends.  Large cells
are compared in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.llm.graph import connected_components
from ventana.llm.vectors import matrix, unit, usable_vectors
from ventana.operators.ranking import materialize
from ventana.session import ship_package
from ventana.sources.tables import read_table

#: Vectors that centroids are fitted on, at most; all vectors are assigned and compared.
FIT_ROWS = 20_000
#: Vectors per cell aimed at, and the largest number of cells (bounds what tasks receive).
CELL_ROWS, MOST_CELLS = 2_000, 1_024
#: Vectors per block of a cell.
BLOCK = 4_000


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors; starts from evenly spaced rows, so runs agree."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(rounds):
        cell = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, vectors)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centroids[filled] = unit(sums[filled])
    return centroids


def _assign(centroids: np.ndarray, least: float):
    """A row for the home cell of each vector, and one for each cell that it visits."""
    # A unit vector further than this from a border has a smaller cosine with all beyond it.
    reach = math.sqrt(1 - max(0, least) ** 2)
    number = np.arange(len(centroids))
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2) if len(centroids) <= 64 else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                part = batch.slice(start, 2_000)
                near = unit(matrix(part.column(2))) @ centroids.T
                home = near.argmax(axis=1)
                between = apart[home] if apart is not None else np.sqrt(np.maximum(0, 2 - 2 * centroids[home] @ centroids.T))
                close = near.max(axis=1, keepdims=True) - near <= reach * between + 1e-7
                goes = (home[:, None] < number) == ((home[:, None] + number) % 2 == 0)
                row, cell = np.nonzero(close & goes | (home[:, None] == number))
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])], ["id", "weight", "v", "cell", "resident"]
                )

    return run


def _compare(least: float):
    """Link counts of the residents and visitors of a block, and links that keep its groups connected."""

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, weight, vectors = table["id"].to_numpy(), table["weight"].to_numpy(), matrix(table["v"])
        own, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        out: list[tuple[int, int, int | None]] = []
        if len(own) and len(others):
            vectors = unit(vectors)
            linked = vectors[own] @ vectors[others].T >= least
            linked &= ids[own][:, None] != ids[others][None]
            group = np.full(len(others), -1)
            for k in np.flatnonzero(linked.any(axis=1)):
                hits = linked[k]
                out.append((int(ids[own[k]]), int(weight[others][hits].sum()), None))
                old, first = np.unique(group[hits], return_index=True)
                at = np.flatnonzero(hits)
                fresh = at[group[at] == -1]
                for g, x in zip(old, first):
                    if g >= 0:
                        out.append((int(ids[own[k]]), 0, int(ids[others[at[x]]])))
                        group[group == g] = k
                out.extend((int(ids[own[k]]), 0, int(ids[others[x]])) for x in fresh)
                group[fresh] = k
            # Residents ask for themselves in their own blocks; visitors are counted here.
            for x in np.flatnonzero(linked.any(axis=0) & ~table["resident"].to_numpy()[others]):
                out.append((int(ids[others[x]]), int(weight[own][linked[:, x]].sum()), None))
        a, n, b = zip(*out) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "n": pa.array(n, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicate_vectors(table: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``.

    ``table`` needs ``vec_id`` (long) and ``embedding`` (array of numbers); other columns
    are ignored.  Returns a row for each row with an id: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest vec_id reachable, itself included)
    and ``kept`` (whether it represents its group).  Vectors that cannot be compared (see
    ``usable_vectors``) have no link.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = usable_vectors(table)
    # Equal vectors are compared once, with their number as weight.
    distinct = materialize(rows.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("weight")).select("id", "weight", "v"))
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("v").toArrow()
    cells = max(1, min(MOST_CELLS, n // CELL_ROWS))
    centroids = spherical_kmeans(unit(matrix(sample["v"])), cells) if n else np.ones((1, 1))

    kind = distinct.schema["v"].dataType.simpleString()
    placed = distinct.mapInArrow(_assign(centroids, least), f"id long, weight long, v {kind}, cell int, resident boolean")
    placed = materialize(placed)
    # Residents and all vectors of a cell are cut into blocks of their own: (i, j) pairs them.
    blocks = placed.groupBy("cell").agg(
        F.ceil(F.count_if("resident") / BLOCK).cast("int").alias("own"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all")
    )
    placed = placed.join(blocks.where("own > 0"), "cell")

    def one(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), count).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    own = placed.where("resident").select("cell", one("own").alias("i"), each("all").alias("j"), F.lit(True).alias("asks"), "resident", "id", "weight", "v")
    others = placed.select("cell", each("own").alias("i"), one("all").alias("j"), F.lit(False).alias("asks"), "resident", "id", "weight", "v")
    found = materialize(own.union(others).groupBy("cell", "i", "j").applyInArrow(_compare(least), "a long, n long, b long"))

    counts = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "id")
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    known = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    linked = rows.join(known, "v").select("id", "n_links", "component_id").dropDuplicates(["id"])
    every = table.select(F.col("vec_id").cast("long").alias("id")).where("id IS NOT NULL").join(linked, "id", "left")
    component = F.coalesce("component_id", "id")
    return every.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
