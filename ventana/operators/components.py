"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventana.operators.ranking import materialize
from ventana.session import release_shuffles


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find: (id, component_id) for every id in ``links`` (a, b).

    ``component_id`` is the smallest id reachable.  Each pass hooks the larger
    neighbours of every id, then the smaller ones, to its smallest neighbour, until all
    ids point at their root.  Links of an id to itself are ignored; without links the
    result is empty.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = edges.join(low.withColumnRenamed("u", "v"), "v").select("u", F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        hooked = edges.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(hooked.union(low.select("u", F.col("m").alias("v"))).distinct())
        release_shuffles(edges.sparkSession)
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        roots.select("id", F.col("id").alias("component_id"))
    )


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
