"""Removal of lines that occur, exactly or nearly, elsewhere in a collection.

Lines are compared by the Jaccard similarity of their character shingles: a MinHash
signature per line, bands of it as candidate keys, an exact check of candidates, and a
distributed union-find over the lines that pass.  The first line of every component, by
(doc_id, line number), stays; all others go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.llm.graph import distinct, hub_pairs, id_filter, in_filter, link_groups, shared_keys
from ventana.operators.ranking import materialize
from ventana.session import ship_package
from ventana.sources.tables import read_table

#: Characters of a shingle, and the least Jaccard similarity of linked lines in percent.
SHINGLE = 7
SIMILARITY = 80
#: Bands and rows of a signature: lines at a similarity of exactly 0.8 share a band with
#: a probability of 0.995, lines at 0.9 with one over 0.9999.
BANDS, ROWS = 10, 4
#: Characters that are hashed at once: few enough for the arrays to stay in a core's cache.
_PIECE = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _pieces(lines: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Lines in portions of bounded length; a long line is cut into overlapping pieces."""
    rows, texts, held = [], [], 0
    for row, line in enumerate(lines):
        line = line.ljust(SHINGLE, "\0")
        for start in range(0, len(line) - SHINGLE + 1, _PIECE):
            texts.append(line[start : start + _PIECE + SHINGLE - 1])
            rows.append(row)
            held += len(texts[-1])
            if held >= _PIECE:
                yield rows, texts
                rows, texts, held = [], [], 0
    if rows:
        yield rows, texts


def _rolling(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of SHINGLE characters."""
    codes = codes.astype(np.uint64)
    hashes = codes[: len(codes) - SHINGLE + 1].copy()
    for k in range(1, SHINGLE):
        hashes *= _MIX
        hashes += codes[k : len(codes) - SHINGLE + 1 + k]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def signatures(lines: list[str]) -> np.ndarray:
    """MinHash signatures (lines x BANDS * ROWS) by one-permutation hashing.

    Every shingle hash falls into one of the bins and each bin keeps its smallest; an
    empty bin takes the value of the next filled one, altered by the distance.
    """
    bins = BANDS * ROWS
    table = np.full(len(lines) * bins, np.iinfo(np.uint64).max, np.uint64)
    for rows, texts in _pieces(lines):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes = _rolling(codes)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        row = np.repeat(np.array(rows), lengths)
        inside = np.ones(len(codes), bool)
        for k in range(1, SHINGLE):
            inside[np.cumsum(lengths) - k] = False
        inside = inside[: len(hashes)]
        hashes = hashes[inside]
        slot = row[: len(inside)][inside] * bins + (hashes % np.uint64(bins)).astype(np.int64)
        np.minimum.at(table, slot, hashes)
    table = table.reshape(len(lines), bins)
    filled = np.where(table < np.iinfo(np.uint64).max, np.arange(bins), 2 * bins)
    ahead = np.hstack([filled, filled + bins])[:, ::-1]
    source = np.minimum.accumulate(ahead, axis=1)[:, ::-1][:, :bins]
    away = (source - np.arange(bins)).astype(np.uint64)
    return np.take_along_axis(table, source % bins, axis=1) + away * _MIX


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each band of each distinct line (id, line) of a batch."""
    for batch in batches:
        ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        if not len(ids):
            continue
        parts = signatures(batch.column(1).take(pa.array(first)).to_pylist()).reshape(len(ids), BANDS, ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(ids), BANDS)).copy()
        for k in range(ROWS):
            keys = (keys ^ parts[:, :, k]) * _MIX
            keys ^= keys >> np.uint64(32)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids, BANDS))], ["key", "id"])


def _chosen(bitmap):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pa.array(in_filter(bitmap.value, batch.column(0).to_numpy())))
            yield pa.RecordBatch.from_arrays(found.columns, ["id", "item"])

    return run


def shingles(line: pa.Scalar) -> np.ndarray:
    """Sorted hashes of the distinct character shingles of a line."""
    return next(_shingle_sets(pa.array([line.as_py()])))


def _shingle_sets(lines: pa.Array) -> Iterator[np.ndarray]:
    """``shingles`` of every line, hashed in portions: most lines are too short for calls of their own."""
    texts, held = [], 0
    for row, line in enumerate(lines.to_pylist(), 1):
        texts.append(line.ljust(SHINGLE, "\0"))
        held += len(texts[-1])
        if held >= _PIECE or row == len(lines):
            hashes = _rolling(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32))
            start = 0
            for text in texts:
                yield distinct(hashes[start : start + len(text) - SHINGLE + 1])
                start += len(text)
            texts, held = [], 0


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: (doc_id, removed), with the 0-based numbers of the lines that go.

    Lines end at a line feed and are compared without surrounding blanks; blank lines
    are never removed.  Documents that lose nothing, null texts and rows without a
    doc_id have no row.  Rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    split = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = split.withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c"))).where("line != ''").withColumn("id", F.xxhash64("line"))

    shared = shared_keys(lines.select("id", "line").mapInArrow(_bands, "key long, id long"))
    needed = sc.broadcast(id_filter(shared.select("id")))
    compared = materialize(lines.select("id", "line").mapInArrow(_chosen(needed), "id long, item string").dropDuplicates(["id"]))

    same_band = shared.select(F.col("key").alias("family"), "id")
    groups = link_groups(hub_pairs(shared), same_band, compared, shingles, SIMILARITY, many=_shingle_sets)
    places = lines.select("id", "doc_id", "line_no").join(groups, "id", "left")
    places = places.select("doc_id", "line_no", F.coalesce("component_id", "id").alias("component"))
    first = places.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = places.join(materialize(first), "component").where("struct(doc_id, line_no) != first")
    return gone.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated line but the first taken out of ``text``.

    All rows and columns stay, in any number; a text whose lines all occur earlier
    becomes empty.  Two columns are added: ``n_lines`` (lines of the text as it was) and
    ``n_removed``.  Null texts stay null, with 0 in both.  Columns of ``docs`` that have
    these names are replaced.
    """
    gone = materialize(repeated_lines(docs).select(F.col("doc_id").alias("__doc_id"), F.col("removed").alias("__removed")))
    losing = docs.sparkSession.sparkContext.broadcast(id_filter(gone))

    @F.pandas_udf("boolean")
    def loses(ids: pd.Series) -> pd.Series:
        return pd.Series(in_filter(losing.value, ids.to_numpy(np.int64)))

    # Only documents that may lose lines are shuffled to meet their line numbers.
    marked = docs.withColumn("__loses", loses(F.coalesce(F.col("doc_id").cast("long"), F.lit(0))))
    joined = marked.where("__loses").join(gone, F.col("doc_id").cast("long") == F.col("__doc_id"), "left")
    none = [F.lit(None).cast(gone.schema[x].dataType).alias(x) for x in gone.columns]
    out = joined.union(marked.where("NOT __loses").select("*", *none))
    lines = F.split(F.col("text").cast("string"), "\n")
    kept = F.filter(lines, lambda _, k: ~F.array_contains("__removed", k))
    return (
        out.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
        .withColumn("n_removed", F.coalesce(F.size("__removed"), F.lit(0)))
        .withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("__doc_id", "__removed", "__loses")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table with repeated lines taken out."""
    docs = read_table(spark, tables_dir, "documents")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
