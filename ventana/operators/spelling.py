"""Customer names that are probably one customer written in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.columns import not_blank
from ventana.operators.ranking import materialize

#: Least letters and digits of names that are compared, and most edits between them.
LEAST_LENGTH, MOST_EDITS = 8, 2


def _shortened(core: str) -> Column:
    """Hashes of a text and of all that is left of it after one or two characters are taken out."""
    text, size = F.col(core), F.length(core)

    def without(at: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, size))

    def without_two(one: Column) -> Column:
        start = F.substring(text, F.lit(1), one - 1)
        return F.transform(
            F.sequence(one + 1, size),
            lambda two: F.xxhash64(F.concat(start, F.substring(text, one + 1, two - one - 1), F.substring(text, two + 1, size))),
        )

    ones = F.transform(F.sequence(F.lit(1), size), lambda at: F.xxhash64(without(at)))
    twos = F.flatten(F.transform(F.sequence(F.lit(1), size - 1), without_two))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), ones, twos))


def similar_customer_names(df: DataFrame) -> DataFrame:
    """Pairs of customer names whose letters and digits are at most two edits apart.

    Two texts within two edits become equal when up to two characters are taken out of each, so
    names meet only by such remains: a word that many names begin with brings none together.
    Case and outer spaces are ignored; names with fewer than eight letters and digits are not
    compared.  ``mismo_codigo`` tells whether both names occur with a common customer code.
    """
    lines = df.where(not_blank("cliente")).select(F.upper(F.trim("cliente")).alias("name"), F.trim("codigo").alias("code"))
    used = materialize(lines.groupBy("name", "code").agg(F.count("*").alias("n")))
    names = used.groupBy("name").agg(F.sum("n").alias("n")).withColumn("core", F.regexp_replace("name", r"[^\p{L}\p{Nd}]", ""))
    # Names travel as numbers: each core has hundreds of remains, most of which no other core has.
    names = materialize(names.where(F.length("core") >= LEAST_LENGTH).withColumn("id", F.xxhash64("core")))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cores = names.select("id", "core").repartition(tasks, "id").distinct()
    remains = cores.select("id", F.explode(_shortened("core")).alias("rest"))
    by_rest = Window.partitionBy("rest").orderBy("id")
    met = remains.select("rest", "id", F.lag("id").over(by_rest).alias("before"), F.lead("id").over(by_rest).alias("after"))
    met = materialize(met.where("before IS NOT NULL OR after IS NOT NULL").select("rest", "id"))
    # Spark takes the exploded remains for as small as the names and would broadcast them.
    near = met.withColumnRenamed("id", "id_a").hint("merge").join(met.withColumnRenamed("id", "id_b"), "rest").where("id_a < id_b")
    same = names.groupBy("id").count().where("count > 1").select(F.col("id").alias("id_a"), F.col("id").alias("id_b"))
    near = near.select("id_a", "id_b").distinct().union(same)

    one, two = (names.select(F.col("id").alias(f"id_{x}"), F.col("core").alias(f"core_{x}"), F.struct("name", "n").alias(x)) for x in "ab")
    pairs = near.join(one, "id_a").join(two, "id_b").where("id_a != id_b OR a.name < b.name")
    pairs = pairs.withColumn("distancia", F.levenshtein("core_a", "core_b", MOST_EDITS)).where("distancia >= 0")
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distancia").select(
        F.col("a.name").alias("cliente_a"), F.col("b.name").alias("cliente_b"), "distancia",
        F.col("a.n").alias("lineas_a"), F.col("b.n").alias("lineas_b"),
    ))

    codes = used.where(not_blank("code"))
    shared = pairs.select("cliente_a", "cliente_b").join(codes.select(F.col("name").alias("cliente_a"), "code"), "cliente_a")
    shared = shared.join(codes.select(F.col("name").alias("cliente_b"), "code"), ["cliente_b", "code"])
    shared = shared.select("cliente_a", "cliente_b", F.lit(True).alias("shared")).distinct()
    return pairs.join(shared, ["cliente_a", "cliente_b"], "left").select(
        *pairs.columns, F.coalesce("shared", F.lit(False)).alias("mismo_codigo")
    )
