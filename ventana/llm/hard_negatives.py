"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Vectors are compared by short codes first.  Each code holds the signs of a rotated vector and,
stored with them, how far the vector reaches along those signs; the part that the signs miss is
rotated and coded again.  An anchor's product with a code comes from bit counts, and by the
Cauchy-Schwarz inequality what the codes leave out moves the score by no more than the product
of two stored lengths.  Only rows whose interval can still matter are scored, in whole numbers,
so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventana.operators.ranking import materialize
from ventana.session import ship_package

#: Codes of a vector, and bits for each component of an anchor when it meets them.
CODES, PLANES = 4, 6

#: Vectors and anchors that one task compares.
BLOCK, ANCHORS = 4096, 1024

#: Components beyond this size, after scaling, count as this size, so that scores fit 64 bits.
LARGEST = 1 << 28

_CODED = "id long, label long, v array<int>, signs array<long>, reach array<double>, missed double"


def _rotations(length: int) -> np.ndarray:
    """Orthogonal matrices, the same in every task."""
    rng = np.random.default_rng(length)
    return np.stack([np.linalg.qr(rng.normal(size=(length, length)))[0] for _ in range(CODES)])


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs (rows, codes, words), reach along them (rows, codes) and the length of what they miss."""
    left, length = vectors.astype(float), vectors.shape[1]
    signs, reach = [], []
    for rotation in _rotations(length):
        turned = left @ rotation.T
        up = turned >= 0
        signs.append(_pack(up))
        reach.append(np.abs(turned).sum(axis=1) / np.sqrt(length))
        left = left - (reach[-1][:, None] / np.sqrt(length)) * (np.where(up, 1.0, -1.0) @ rotation)
    return np.stack(signs, axis=1), np.stack(reach, axis=1), np.linalg.norm(left, axis=1)


def score_bounds(anchor: np.ndarray, signs: np.ndarray, reach: np.ndarray, missed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that the product of ``anchor`` with each coded vector cannot be below or above."""
    length = len(anchor)
    estimate, unsure = np.zeros(len(signs)), np.linalg.norm(anchor) * missed
    for k, rotation in enumerate(_rotations_of(length)):
        turned = rotation @ anchor
        low = turned.min()
        step = (turned.max() - low) / (2**PLANES - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(int)
        ones = np.bitwise_count(signs[:, k]).sum(axis=1, dtype=np.int64)
        product = low * (2 * ones - length)
        for plane in range(PLANES):
            bits = _pack((levels >> plane & 1).astype(bool))
            both = np.bitwise_count(signs[:, k] & bits).sum(axis=1, dtype=np.int64)
            product += step * 2**plane * (2 * both - int(np.bitwise_count(bits).sum()))
        estimate += reach[:, k] * product / np.sqrt(length)
        unsure += reach[:, k] * np.linalg.norm(turned - low - step * levels)
    # Room for rounding in all of the above.
    unsure += 1e-9 * np.linalg.norm(anchor) * (reach.sum(axis=1) + missed) + 1e-6
    return estimate - unsure, estimate + unsure


_KNOWN_ROTATIONS: dict[int, np.ndarray] = {}


def _rotations_of(length: int) -> np.ndarray:
    if length not in _KNOWN_ROTATIONS:
        _KNOWN_ROTATIONS.clear()
        _KNOWN_ROTATIONS[length] = _rotations(length)
    return _KNOWN_ROTATIONS[length]


def coded_vectors(table: DataFrame, scale: int) -> DataFrame:
    """Usable rows of ``table`` (vec_id, label, embedding) in whole numbers, with their codes.

    A component x becomes floor(scale * x).  Rows without an id, label or vector, and those
    with null or non-finite components, are left out.  Of rows with the same id the smallest
    counts.
    """
    ship_package(table.sparkSession)
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("v") > 0))
    whole = F.transform("v", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("v"))).alias("one")).select("id", "one.label", "one.v")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for length in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == length))
                signs, reach, missed = encode_vectors(part.column("v").flatten().to_numpy().reshape(-1, length))
                signs = signs.reshape(len(signs), -1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _lists(signs), _lists(reach), pa.array(missed)], ["id", "label", "v", "signs", "reach", "missed"]
                )

    return rows.mapInArrow(run, _CODED)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def _best(found: DataFrame, *keys: str, first: int) -> DataFrame:
    """The ``first`` rows of every key by score, ties by the smaller id, numbered in ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)


def _compared(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """What ``search`` finds for every anchor in every block of rows of the same length.

    Blocks have a bounded size, whatever the labels; anchors and rows meet once.
    """
    blocks, groups = (-(-x.count() // size) or 1 for x, size in ((rows, BLOCK), (anchors, ANCHORS)))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    group = F.pmod(F.xxhash64("id", F.lit("anchor")), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = [F.size("v").alias("length"), "block", "group"]
    left = anchors.withColumn("group", group).withColumn("block", every(blocks)).select("*", keys[0])
    right = rows.withColumn("block", block).withColumn("group", every(groups)).select("*", keys[0])
    names = ["length", "block", "group"]
    # Kept as computed: a caller that needs few columns, or only a count, would have Spark drop columns
    # that the search reads.
    return materialize(left.groupBy(*names).cogroup(right.groupBy(*names)).applyInArrow(search, schema))


class _Block:
    """The rows of a block as matrices."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors, self.reach = _matrix(table["v"]).astype(np.int64), _matrix(table["reach"])
        self.signs = _matrix(table["signs"]).view(np.uint64).reshape(len(self.ids), CODES, -1)
        self.missed = table["missed"].to_numpy()

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return score_bounds(anchor, self.signs, self.reach, self.missed)

    def score(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.vectors[at] @ anchor

    def first(self, at: np.ndarray, scores: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
        best = np.lexsort((self.ids[at], -scores))[:n]
        return zip(self.ids[at[best]].tolist(), scores[best].tolist())


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _least_of_best(low: np.ndarray, n: int) -> float:
    """A score that the n-th best reaches for sure."""
    return np.partition(low, len(low) - n)[len(low) - n] if len(low) >= n else -np.inf


def _positives(n: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            block = _Block(rows)
            for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["v"]).astype(np.int64)):
                low, high = block.bounds(vector)
                same = (block.labels == label) & (block.ids != anchor)
                at = np.flatnonzero(same & (high >= _least_of_best(low[same], n)))
                found += [(anchor, *x) for x in block.first(at, block.score(vector, at), n)]
        return _table(found, ["anchor", "id", "score"])

    return search


def _negatives(n: int, least: int, most: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            block = _Block(rows)
            wanted = anchors["positives"].to_pylist()
            for anchor, label, vector, positives in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["v"]).astype(np.int64), wanted):
                low, high = block.bounds(vector)
                for positive in positives:
                    floor, ceiling = -(-least * positive["score"] // 100), most * positive["score"] // 100
                    open_ = (block.labels != label) & (high >= floor) & (low <= ceiling)
                    sure = open_ & (low >= floor) & (high <= ceiling)
                    at = np.flatnonzero(open_ & (high >= _least_of_best(low[sure], n)))
                    scores = block.score(vector, at)
                    inside = (scores >= floor) & (scores <= ceiling)
                    found += [(anchor, positive["id"], positive["score"], *x) for x in block.first(at[inside], scores[inside], n)]
        return _table(found, ["anchor", "positive", "positive_score", "id", "score"])

    return search


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(names, columns)})


def hard_negatives(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256
) -> DataFrame:
    """Negatives for every anchor of ``table`` (vec_id, label, embedding) and each of its positives.

    Anchors are the rows for which ``is_anchor``, a condition on ``vec_id``, holds.  Scores are
    products of vectors in whole numbers (see ``coded_vectors``); higher ones come first, ties by
    the smaller id.  An anchor's positives are its first ``positives`` other rows of the same
    label.  For each of them the first ``negatives`` rows of other labels are returned that score
    from ``least`` to ``most`` percent of it: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).  Vectors of different lengths are never compared.
    """
    coded = materialize(coded_vectors(table, scale))
    chosen = coded.withColumn("vec_id", F.col("id")).where(is_anchor).select("id", "label", "v")
    near = _best(_compared(chosen, coded, _positives(positives), "anchor long, id long, score long"), "anchor", first=positives)
    near = near.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = materialize(chosen.join(near, F.col("id") == F.col("anchor")).drop("anchor"))
    schema = "anchor long, positive long, positive_score long, id long, score long"
    found = _best(_compared(asking, coded, _negatives(negatives, least, most), schema), "anchor", "positive", first=negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
