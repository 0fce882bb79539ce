"""Groups of linked rows, and the candidate pairs that similarity joins verify.

Similarity joins describe every item by a few keys such that similar items share at
least one.  Comparing all items of a key with each other would grow with the square of
a group of copies, so ``link_groups`` first compares each item with one hub of its list
and merges what is linked; only items that are still apart are then compared with the
rest.  The groups are the same as after comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventana.operators.components import connected_components
from ventana.operators.ranking import materialize
from ventana.session import release_shuffles

#: Most bits of an id filter: 16 MB, whatever the number of ids.
FILTER_BITS = 1 << 27

#: Items of a block when a family is compared in full.
BLOCK = 1000

#: Most counters that tell common hashes of a block from rare ones.
COUNTERS = 1 << 20

#: Most cells (items times hashes) of a block that is compared by a table of who holds what.
CELLS = 1 << 22


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap over the first column of ``ids`` (long), of at most FILTER_BITS.

    It lets tasks skip most rows that a later join would drop; ids may share a bit, so
    the join is still needed.  Every worker keeps a copy on disk, so few ids get few bits.
    """
    bit = F.pmod(F.col(ids.columns[0]), F.lit(FILTER_BITS)) + 1
    rows = (
        ids.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in rows:
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bytes(bits), np.uint8)
    # Half the bits are the two halves laid over each other; 32 bits for each id are enough.
    held = int(np.bitwise_count(out).sum())
    while len(out) > 4096 and len(out) * 4 >= 32 * held:
        out = out[: len(out) // 2] | out[len(out) // 2 :]
    return out


def in_filter(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ``ids`` may be in the filter."""
    bit = ids % (8 * len(bitmap))
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def shared_keys(postings: DataFrame, *also: str) -> DataFrame:
    """The rows of ``postings`` (key, id) whose key has several ids, with the smallest as ``hub``.

    Columns named in ``also`` are part of the key.
    """
    by_key = Window.partitionBy("key", *also).orderBy("id")
    lists = postings.select(
        "key",
        *also,
        "id",
        F.first("id").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias("hub"),
        F.lead("id").over(by_key).alias("next"),
    )
    shared = materialize(lists.where("id != hub OR next != id").drop("next").distinct())
    release_shuffles(shared.sparkSession)
    return shared


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of every id in ``shared`` and the hubs of its keys."""
    return shared.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()


def rows_of(items: DataFrame, ids: DataFrame) -> DataFrame:
    """``items`` without most rows whose id is not in ``ids``, so that their sets are not shuffled."""
    needed = items.sparkSession.sparkContext.broadcast(id_filter(ids))

    @F.pandas_udf("boolean")
    def chosen(found: pd.Series) -> pd.Series:
        return pd.Series(in_filter(needed.value, found.to_numpy()))

    return items.where(chosen("id"))


def _each(grams: Callable) -> Callable:
    return lambda items: (grams(x).view(np.uint64) for x in items)


def link_groups(
    pairs: DataFrame,
    families: DataFrame,
    items: DataFrame,
    grams: Callable,
    percent: int,
    least: int = 3,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
    many: Callable | None = None,
) -> DataFrame:
    """Components (id, component_id) of items whose sets reach a Jaccard similarity.

    ``items`` holds (id, item) for all ids and ``grams`` turns the Arrow scalar of an item
    into the sorted hashes of its set; ``many``, if given, does so for an Arrow array of items.  The ``pairs`` (a, b) are compared first.  What is
    still apart within one of the ``families`` (family, id) is then compared in full, in
    blocks of bounded size; any two items that may be linked must have a family in common.
    Families of fewer than ``least`` items are settled by the pairs alone.  ``narrow`` may
    replace the families once the ``parts`` (id, part) that the pairs link are known; it is meant
    for large items, which are then also kept out of shuffles that do not need them.
    """
    pairs = materialize(pairs)
    joined = pairs
    for x in "ab":
        found = rows_of(items, pairs.select(x)) if narrow else items
        joined = joined.join(found.select(F.col("id").alias(x), F.col("item").alias(f"item_{x}")), x)
    links = materialize(joined.select("a", "b", "item_a", "item_b").mapInArrow(_similar(many or _each(grams), percent), "a long, b long"))

    parts = connected_components(links).select("id", F.col("component_id").alias("part"))
    if narrow:
        parts = materialize(parts)
        families = narrow(parts)
    members = materialize(families.join(parts, "id", "left").select("family", "id", F.coalesce("part", "id").alias("part")))
    sizes = members.groupBy("family", "part").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    sizes = sizes.groupBy("family").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("parts"),
        F.max(F.struct("n", "part")).getField("part").alias("largest"),
        F.bit_xor("ids").alias("ids"),
    )
    # Families of the same items are compared once.
    sizes = sizes.where(F.col("n") >= least).where("parts > 1").groupBy("n", "ids").agg(F.min(F.struct("family", "largest")).alias("one"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    apart = materialize(sizes.select("one.family", "one.largest", blocks.alias("blocks")))
    release_shuffles(apart.sparkSession)
    rows = members.join(apart, "family")
    if narrow:
        rows = materialize(rows)
        items = rows_of(items, rows.select("id"))
    rows = rows.join(items, "id").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # An item goes to its own block and to each pair of that block with another.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        "own",
        (F.col("part") != F.col("largest")).alias("asks"),
        "id",
        "part",
        "item",
    )
    more = rows.groupBy("family", "i", "j").applyInArrow(_compare_block(grams, percent, many), "a long, b long")
    more = materialize(more)
    release_shuffles(more.sparkSession)
    return connected_components(links.union(more))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for short arrays much faster than ``np.unique``."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def overlap(one: np.ndarray, other: np.ndarray) -> int:
    """Common values of two sorted sets, by binary search of the shorter in the longer."""
    short, long = sorted((one, other), key=len)
    at = np.searchsorted(long, short)
    return int((long[np.minimum(at, len(long) - 1)] == short).sum())


def _similar(grams: Callable, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(grams(batch.column(2)), grams(batch.column(3))):
                common = overlap(one, other)
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _rarest(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """The n - T + 1 rarest of the n hashes of every set, where T of them must be in any linked set.

    All sets follow the same order, by how often a hash's counter was met and then by the hash,
    so two linked sets have one of these in common.  Small blocks, which are many, get few
    counters: touching fresh memory would take longer than the comparison.
    """
    counters = min(COUNTERS, 1 << (4 * sum(map(len, sets))).bit_length())
    last = np.uint64(counters - 1)
    met = np.zeros(counters, np.uint64)
    for one in sets:
        met[one & last] += np.uint64(1)
    out = []
    for one in sets:
        order = met[one & last] << np.uint64(44) | one >> np.uint64(20)
        out.append(one[np.argsort(order, kind="stable")[: len(one) + 1 + (-percent * len(one)) // 100]])
    return out


def _links_of_few(sets: list[np.ndarray], asks: np.ndarray, part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links, as positions, of the sets that ask with those of another ``part``, without those that merge nothing.

    A row of bits for each set tells which hashes of the block it holds, so an item is compared
    with all others at once.
    """
    lengths = np.array([len(x) for x in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")  # merges the sorted sets, which is faster than sorting anew
    hashes = hashes[order]
    column = np.cumsum(np.append(False, hashes[1:] != hashes[:-1])[: len(hashes)])
    holds = np.zeros((len(sets), len(hashes) // 64 * 64 + 64), bool)
    holds[np.repeat(np.arange(len(sets)), lengths)[order], column] = True
    bits = np.packbits(holds, axis=1).view(np.uint64)
    part, found = part.copy(), []
    for k in np.flatnonzero(asks).tolist():
        common = np.bitwise_count(bits & bits[k]).sum(axis=1, dtype=np.int64)
        linked = (common > 0) & (100 * common >= percent * (lengths + lengths[k] - common))
        for other in np.flatnonzero(linked & (part != part[k])).tolist():
            if part[other] != part[k]:
                part[part == part[other]] = part[k]
                found.append((k, other))
    return found


def _compare_block(grams: Callable, percent: int, many: Callable | None = None):
    """Links within a block, or between two, without those that merge nothing.

    Most blocks are small and compared by ``_links_of_few``.  For the others this is
    a T-occurrence search: the short lists of an item's hashes are merged, which gives the items
    that may be linked with it; its other hashes are only probed, by binary search in their sets.
    Items that do not ask are linked already, and an item that is found to belong to them need
    not ask any more, since every item that is still apart does.
    """
    sets_of = many or _each(grams)

    def run(table: pa.Table) -> pa.Table:
        asks, own = table["asks"].to_numpy(), table["own"].to_numpy()
        ids, parts = table["id"].to_numpy(), table["part"].to_numpy()
        found: list[tuple[int, int]] = []
        if asks.any():
            within = table["i"][0] == table["j"][0]
            sets = [x for chunk in table["item"].chunks for x in sets_of(chunk)]
            lengths = np.array([len(x) for x in sets])
            if within and len(sets) * int(lengths.sum()) <= CELLS:
                few = np.array(_links_of_few(sets, asks, parts, percent), np.int64).reshape(-1, 2)
                return pa.table({"a": ids[few[:, 0]], "b": ids[few[:, 1]]})
            _, group = np.unique(parts, return_inverse=True)
            root = np.arange(group.max() + 1)

            rarest = _rarest(sets, percent)
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in rarest])
            listed = np.concatenate(rarest)
            order = np.argsort(listed, kind="stable")
            listed, owner = listed[order], owner[order]

            def ask(k: int) -> None:
                start, end = (np.searchsorted(listed, rarest[k], side) for side in ("left", "right"))
                sizes = end - start
                at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                near = distinct(owner[at])
                near = near[(100 * np.minimum(lengths[near], lengths[k]) >= percent * np.maximum(lengths[near], lengths[k]))]
                near = near[root[group[near]] != root[group[k]]]
                for other in (near if within else near[own[near] != own[k]]).tolist():
                    one, two = root[group[k]], root[group[other]]
                    if one != two:
                        common = overlap(sets[k], sets[other])
                        if 100 * common >= percent * (lengths[k] + lengths[other] - common):
                            root[root == one] = two
                            found.append((int(ids[k]), int(ids[other])))

            known = np.flatnonzero(~asks)[:1].tolist()
            for k in known + np.flatnonzero(asks).tolist():
                if k in known or not known or root[group[k]] != root[group[known[0]]]:
                    ask(k)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return run
