"""Documents that share most of their word n-grams (set-similarity join).

Two documents are linked when the Jaccard similarity of their n-gram sets reaches a
threshold.  The search is a T-occurrence search: a partner of a document with n n-grams
must hold at least T of them.  As in DivideSkip, the n-gram lists of a document are
divided into its n - T + m rarest, which are merged (a shuffle by n-gram takes the place
of the heap), and the T - m others, which are only probed by binary search in the sets
of the candidates.  A partner misses at most n - T of the n-grams, so it turns up in at
least m merged lists: documents that share fewer have none, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.llm.graph import BLOCK, connected_components, distinct, id_filter, in_filter, link_groups, rows_of, shared_keys
from ventana.operators.ranking import materialize
from ventana.session import ship_package
from ventana.sources.tables import read_table

#: The most frequent n-grams that are put last in the order of merged lists. The number
#: bounds what is sent to tasks; it affects speed only.
FREQUENT = 1 << 19
#: One in so many n-grams is merged beyond the n - T + 1 that are needed at least.
MERGED_MORE = 25


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text
    with fewer words than ``size`` has its whole sequence as the only n-gram; null and
    blank texts have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    grams = hashes[: len(hashes) - width + 1] + np.uint64(width)
    for k in range(1, width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - width + 1 + k]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return distinct(grams ^ (grams >> np.uint64(29)))


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, str | None]]:
    return zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())


def _describe(size: int):
    """Per document its set size and a hash of its set; besides, n-grams that repeat within a batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, held = [], [], 0
            for doc_id, text in _documents(batch):
                found = ngram_set(text, size)
                rows.append((doc_id, len(found), xxhash.xxh3_64_intdigest(found.tobytes()) if len(found) else 0))
                grams.append(found)
                held += len(found)
                if held > 4_000_000:
                    yield _repeated(grams)
                    grams, held = [], 0
            if grams:
                yield _repeated(grams)
            if rows:
                ids, sizes, sets = zip(*rows)
                none = pa.nulls(len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(np.array(sets, np.uint64).view(np.int64)), none, none],
                    ["doc_id", "n_shingles", "same", "gram", "times"],
                )

    return run


def _repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    grams, times = np.unique(np.concatenate(sets), return_counts=True)
    often = times >= 4
    none = pa.nulls(int(often.sum()), pa.int64())
    return pa.RecordBatch.from_arrays(
        [none, none, none, pa.array(grams[often].view(np.int64)), pa.array(times[often])],
        ["doc_id", "n_shingles", "same", "gram", "times"],
    )


def merged_lists(grams: np.ndarray, percent: int, frequent: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The n - T + m rarest n-grams of a set: unlisted ones by hash, then ``frequent`` ones by ``times``."""
    need = len(grams) + max(1, len(grams) // MERGED_MORE) + (-percent * len(grams)) // 100
    if not len(frequent):
        return grams[:need]
    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
    listed = frequent[at] == grams
    rare = grams[~listed][:need]
    if len(rare) == need:
        return rare
    rest = at[listed]
    return np.concatenate([rare, frequent[rest[np.lexsort((rest, times[rest]))]][: need - len(rare)]])


def _postings(size: int, percent: int, chosen, frequent, times):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(chosen.value, batch.column(0).to_numpy())))
            keys, ids = [], []
            for doc_id, text in _documents(batch):
                keys.append(merged_lists(ngram_set(text, size), percent, frequent.value, times.value))
                ids.append(np.full(len(keys[-1]), doc_id, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "id"])

    return run


def _sets(size: int, chosen):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(chosen.value, batch.column(0).to_numpy())))
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [ngram_set(text, size) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, sets)])
                grams = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), grams.cast(pa.list_(pa.int64()))], ["id", "item"])

    return run


def _stored_set(item: pa.Scalar) -> np.ndarray:
    return item.values.to_numpy().view(np.uint64)


def _size_classes(percent: int) -> Column:
    """The two size classes of a set: sets whose sizes allow a link have one in common."""
    own = F.floor(F.log("n_shingles") / math.log(101 / percent)).cast("int")
    return F.array(own, own + 1)


def _families(shared: DataFrame, common: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(family, size_class, id): documents of a size class that hang together by merged lists.

    Besides, pairs (a, b) of hubs and other documents in families of several blocks: those with as
    many lists as a partner must share (``common``: id, common).  Others seldom are a link, and
    comparing a family finds the links among them.
    """

    def member(column: str) -> Column:
        return F.xxhash64(column, "size_class").alias("member")

    hubs = materialize(shared.where("id != hub").groupBy("size_class", "hub", "id").agg(F.count("*").alias("lists")))
    chained = connected_components(hubs.select(member("hub").alias("a"), member("id").alias("b")))
    chained = materialize(chained.select(F.col("id").alias("member"), F.col("component_id").alias("family")))
    members = hubs.select("size_class", F.explode(F.array("hub", "id")).alias("id")).distinct()
    families = materialize(members.select(member("id"), "size_class", "id").join(chained, "member").drop("member"))
    large = families.groupBy("family").count().where(F.col("count") > BLOCK)
    pairs = hubs.join(common, "id").where("lists >= common")
    pairs = pairs.select(member("id"), F.col("hub").alias("a"), F.col("id").alias("b")).join(chained, "member")
    return families, pairs.join(large, "family", "left_semi").select("a", "b").distinct()


def _still_apart(shared: DataFrame, families: DataFrame, common: DataFrame):
    """Replaces families of several blocks by those of documents that may still find a link.

    Chance passages tie ever more documents together as a collection grows, and comparing
    such a family in full grows with its square.  A link that is still missing is between two
    parts, so all lists that its documents have in common hold several parts.  Documents with
    fewer such lists than a partner must share (``common``: id, common) have none to find.
    """

    def narrow(parts: DataFrame) -> DataFrame:
        large = materialize(families.groupBy("family").count().where(F.col("count") > BLOCK).select("family"))
        members = families.join(large, "family", "left_semi").join(parts, "id", "left")
        members = materialize(members.select("size_class", "id", F.coalesce("part", "id").alias("part")))
        rows = rows_of(shared.select("key", "size_class", "id"), members.select("id"))
        rows = materialize(rows.join(members, ["size_class", "id"]))
        lists = rows.groupBy("key", "size_class").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first != last")
        live = materialize(rows.join(lists, ["key", "size_class"], "left_semi"))
        enough = live.groupBy("size_class", "id").count().join(common, "id").where("count >= common")
        live = live.join(enough, ["size_class", "id"], "left_semi").select("key", "size_class", "id")
        narrower, _ = _families(shared_keys(live, "size_class"), common)
        return families.join(large, "family", "left_anti").unionByName(narrower)

    return narrow


def near_duplicate_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` %.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns a
    row for each row with a doc_id: ``doc_id``, ``n_shingles`` (size of its n-gram set)
    and ``component_id`` (smallest doc_id reachable by links, itself included).  Null and
    blank texts have an empty set and are linked with nothing; rows that repeat a doc_id
    count as one document.  N-grams and sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")

    found = materialize(texts.mapInArrow(_describe(size), "doc_id long, n_shingles long, same long, gram long, times long"))
    sizes = found.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "same")
    often = found.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("times").alias("times"))
    top = often.orderBy(F.desc("times"), "gram").limit(FREQUENT).toPandas()
    grams, times = top["gram"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64)
    order = np.argsort(grams)
    frequent, times = sc.broadcast(grams[order]), sc.broadcast(times[order])

    # Documents with equal sets are one item of the search: the one with the smallest id.
    classes = materialize(sizes.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("id")))
    chosen = sc.broadcast(id_filter(classes.select("id")))
    shared = shared_keys(texts.mapInArrow(_postings(size, percent, chosen, frequent, times), "key long, id long"))
    # A partner is at least ``percent`` % as large, so it has at least this many lists in common.
    common = F.greatest(F.lit(1), F.floor(F.floor(F.col("n_shingles") * percent / 100) / MERGED_MORE))
    known = sizes.select(F.col("doc_id").alias("id"), common.alias("common"), _size_classes(percent).alias("classes")).distinct()
    enough = shared.groupBy("id").count().join(known, "id").where("count >= common").select("id", "classes")
    # Lists are split by size class, so that a passage does not tie short documents to long ones.
    split = shared.join(enough, "id").select("key", F.explode("classes").alias("size_class"), "id")
    shared = shared_keys(split, "size_class")
    needed = sc.broadcast(id_filter(shared.select("id")))
    sets = materialize(texts.mapInArrow(_sets(size, needed), "id long, item array<long>"))

    common = known.select("id", "common")
    families, pairs = _families(shared, common)
    narrow = _still_apart(shared, families, common)
    groups = link_groups(pairs, families, sets, _stored_set, percent, least=2, narrow=narrow)
    members = classes.join(groups, "id", "left").select("same", F.coalesce("component_id", "id").alias("component_id"))
    alone = sizes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return sizes.where("n_shingles > 0").join(members, "same").select("doc_id", "n_shingles", "component_id").union(alone)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_documents(read_table(spark, tables_dir, "documents"))
