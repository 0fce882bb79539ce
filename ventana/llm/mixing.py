"""Mixing of sources to target weights, in equal blocks of words.

The documents of a source are dealt into shards and put in a seeded order; every shard is
cut into equal blocks.  Sainte-Laguë apportionment gives the blocks of the mix to shards
by highest quotients, and each shard takes its quota: all its blocks as often as they
fit, and a run of blocks from a seeded start for the rest.  Blocks are never materialized;
what a document gives follows from its place in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventana.operators.ranking import materialize, rank_with_running_sums
from ventana.sources.tables import read_table

#: Words of a block, and of a shard (documents count as a word more).
BLOCK_WORDS, SHARD_WORDS = 50, 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Add ``target`` to (source, source_size, n): the words the mix should take of each.

    Sources by code point, null last, get the ``weights`` in turn and share the sum of
    all sizes; no target exceeds ``most`` times its source, and what is above is shared
    anew among the others.
    """
    ranked = rank_with_running_sums(sources, [F.col("source").asc_nulls_last()], [], rank_col="number")
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int") + 1
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("long"))
    ranked = ranked.withColumn("limit", F.col("source_size") * most)
    ranked = rank_with_running_sums(ranked, [F.col("limit") / F.col("weight"), F.col("number")], ["limit", "weight"], rank_col="place")
    total, weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    # Sources whose limit is reached come first in this order; the rest share what is left.
    left = F.lit(total) - F.col("running_limit") + F.col("limit")
    share = left / (F.lit(weight) - F.col("running_weight") + F.col("weight"))
    level = ranked.where(share * F.col("weight") <= F.col("limit")).agg(F.min_by(share, "place")).first()[0]
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(float(level or 0)))
    return ranked.select("source", "source_size", "n", "number", target.alias("target"))


def sainte_lague(parties: DataFrame, seats: int, order: Sequence[str]) -> DataFrame:
    """Add ``quota`` to parties with ``votes`` and ``most`` seats each, by highest quotients votes / (2k + 1).

    A party has the quotients above some level, so the level is searched; parties that
    share the last quotient get seats in ``order``.
    """

    def held(level: float) -> Column:
        return F.least(F.col("most"), F.floor(F.col("votes") / F.lit(level) + 0.5))

    def given(levels: list[float]) -> list[int]:
        return [x or 0 for x in parties.agg(*[F.sum(held(x)).alias(f"s{k}") for k, x in enumerate(levels)]).first()]

    low, high = 0.5, 2.0
    while seats and given([low])[0] < seats:
        low /= 16
    while given([high])[0] > seats:
        high *= 16
    for _ in range(12):
        levels = [low + (high - low) * k / 16 for k in range(17)]
        counts = given(levels)
        k = max(k for k in range(16) if counts[k] >= seats)
        low, high = levels[k], levels[k + 1]
        if counts[k] == seats:
            return parties.withColumn("quota", held(low))
        if counts[k + 1] == seats:
            break
    parties = parties.withColumn("quota", held(high))
    missing = seats - given([high])[0]
    if not missing:
        return parties
    quotient = F.col("votes") / (2 * F.col("quota") + 1)
    next_seats = parties.where("quota < most").orderBy(quotient.desc(), *order).limit(missing).select(*order, F.lit(1).alias("more"))
    return parties.join(next_seats, list(order), "left").withColumn("quota", F.col("quota") + F.coalesce("more", F.lit(0))).drop("more")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id`` (long), ``text`` and ``source``; other columns are ignored.
    Returns a row for each row with a doc_id: ``doc_id``, ``size`` (words of the text, 0
    if null), ``source_size``, ``target`` of its source, and ``taken`` (words taken,
    repeats counted, at most ``most`` times the size).  Reruns with the same seed agree.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")).where("doc_id IS NOT NULL")
    rows = materialize(rows)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = materialize(source_targets(sources, weights, most)).withColumnRenamed("source", "of_source")
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["of_source"])).drop("source", "of_source")

    shards = F.ceil((F.col("source_size") + F.col("n")) / SHARD_WORDS)
    rows = rows.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn("shard", F.pmod(F.xxhash64("place"), shards))
    blocks = F.ceil(F.sum("size") / BLOCK_WORDS)
    per_shard = rows.groupBy("number", "shard").agg(
        F.sum("size").alias("words"), blocks.alias("blocks"), (F.first("target") / F.first("source_size") * blocks).alias("votes"), (most * blocks).alias("most")
    )
    per_shard = materialize(per_shard.where("words > 0"))
    seats = int((per_shard.agg(F.sum("votes")).first()[0] or 0) + 0.5)
    quotas = sainte_lague(per_shard, seats, ["number", "shard"])

    first = F.pmod(F.xxhash64("number", "shard", F.lit(seed)), "blocks")
    extra = F.pmod(F.col("quota"), F.col("blocks"))
    quotas = quotas.select(
        "number", "shard", "words", "blocks", F.floor(F.col("quota") / F.col("blocks")).alias("times"), first.alias("first"), (first + extra).alias("end")
    )
    in_order = Window.partitionBy("number", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("to", F.sum("size").over(in_order)).join(quotas, ["number", "shard"], "left")

    def within(start: Column, end: Column) -> Column:
        """Words of the document in a run of blocks."""
        start, end = (F.floor(F.least(x, F.col("blocks")) * F.col("words") / F.col("blocks")) for x in (start, end))
        return F.greatest(F.lit(0), F.least("to", end) - F.greatest(F.col("to") - F.col("size"), start))

    run = within(F.col("first"), F.col("end")) + within(F.lit(0), F.greatest(F.lit(0), F.col("end") - F.col("blocks")))
    taken = F.coalesce(F.col("times") * F.col("size") + run, F.lit(0)).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all ``documents``: sources weigh 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
