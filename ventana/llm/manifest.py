"""A Merkle manifest of a table: any row can be checked against one digest of them all.

Rows are leaves.  Those of a part of the table stand in order, and every eight consecutive
nodes get a common parent until one is left, the root of the part; the roots of all parts
are joined in the same way.  The built levels are kept as node rows that name their parent
and hold the digests of their siblings, so a row is proven by climbing from node to node
with a recursive query instead of hashing the table again.

Digests are SHA-256 over the hexadecimal text of the digests below.  They are stored as
binary, which halves the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventana.operators.ranking import materialize, rank_rows

#: Nodes below one parent.
FAN_OUT = 8

#: Node ids hold the place of the first leaf below and the level; levels above the parts start here.
_LEVELS, _ABOVE_PARTS = 64, 32

#: One step for each level: runs of leaves go up together, since they share all siblings from there on.
_CLIMB = """
WITH RECURSIVE climb (run, node, folded, siblings) AS (
    SELECT run, run, folded, unhex('') FROM {runs}
    UNION ALL
    SELECT c.run, n.parent,
           transform(c.folded, x -> unhex(sha2(lower(hex(concat(n.before, x, n.after))), 256))),
           concat(c.siblings, n.before, n.after)
    FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT run, folded, siblings FROM climb WHERE node = {root} LIMIT ALL
"""


@dataclass
class Manifest:
    """``leaves`` (row_id, part, digest, claimed, start, at, size), ``nodes`` (node, parent, before,
    after), the root of every part in ``parts`` (start, subroot), and the id and digest of the root."""

    leaves: DataFrame
    nodes: DataFrame
    parts: DataFrame
    root_node: int | None
    root: bytes | None


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows`` (row_id, part, digest, claimed), ``digest`` and ``claimed`` binary.

    Leaves ascend by ``row_id`` within their ``part``, parts by their text; null comes first in
    both.  Rows that agree in both stand in the order of their digests.  ``claimed`` is a digest
    to prove later and takes no part in building.  An empty table has no root.
    """
    order = [F.asc_nulls_first("part"), F.asc_nulls_first("row_id"), F.asc("digest"), F.asc("claimed")]
    ranked = materialize(rank_rows(rows.select("row_id", "part", "digest", "claimed"), order, "place"))
    sizes = materialize(ranked.groupBy("part").agg(F.min("place").alias("start"), F.count("*").alias("size")))
    same_part = ranked["part"].eqNullSafe(sizes["part"])
    leaves = ranked.join(sizes, same_part).select(
        "row_id", ranked["part"], "digest", "claimed", "start", (F.col("place") - F.col("start")).alias("at"), "size"
    )
    leaves = materialize(leaves)
    bottom = leaves.select(_node(F.col("at"), 0).alias("node"), "start", "at", "size", "digest")
    links, roots = _levels(bottom, 0)
    roots = materialize(roots)

    parts = rank_rows(roots, [F.asc("start")], "number")
    count = roots.count()
    top = parts.select("node", F.lit(0).cast("long").alias("start"), (F.col("number") - 1).alias("at"), F.lit(count).cast("long").alias("size"), "digest")
    above, root = _levels(top, _ABOVE_PARTS)
    found = root.first()
    nodes = links if above is None else above if links is None else links.union(above)
    if nodes is None:
        nodes = bottom.select("node", F.col("node").alias("parent"), F.col("digest").alias("before"), F.col("digest").alias("after")).limit(0)
    # Every step of a climb shuffles the nodes; one set of partitions serves all levels.
    nodes = nodes.coalesce(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return Manifest(
        leaves, nodes, roots.select("start", F.col("digest").alias("subroot")), found and found["node"], found and bytes(found["digest"])
    )


def _node(at: Column, level: int, base: int = 0) -> Column:
    """The id of the node at a place of its level: no two nodes share the first leaf below and the level."""
    return (F.col("start") + at * FAN_OUT**level) * _LEVELS + level + base


def _levels(nodes: DataFrame, base: int) -> tuple[DataFrame | None, DataFrame]:
    """Node rows of all levels over ``nodes`` (node, start, at, size, digest), and the last node of each start.

    Leaves have none: a climb begins with whole runs of leaves, which hold their own siblings.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    links, roots, level = None, nodes.where("size = 1"), 0
    while largest > 1:
        level += 1
        runs = nodes.where("size > 1").groupBy("start", F.floor(F.col("at") / FAN_OUT).alias("up"), "size")
        runs = runs.agg(F.sort_array(F.collect_list(F.struct("at", "node", "digest"))).alias("below"))
        runs = materialize(runs.withColumn("all", _joined("below")).withColumn("parent", _node(F.col("up"), level, base)))
        if base or level > 1:
            below = runs.select("parent", "all", F.posexplode("below").alias("k", "one"))
            link = below.select(F.col("one.node").alias("node"), "parent", *_siblings("all", "k"))
            links = link if links is None else links.union(link)
        size = F.ceil(F.col("size") / FAN_OUT)
        digest = F.unhex(F.sha2(F.lower(F.hex("all")), 256))
        nodes = runs.select(F.col("parent").alias("node"), "start", F.col("up").alias("at"), size.alias("size"), digest.alias("digest"))
        roots = roots.union(nodes.where("size = 1"))
        largest = -(-largest // FAN_OUT)
    return links, roots


def _joined(column: str) -> Column:
    """The digests of an array of nodes, one after the other."""
    return F.aggregate(column, F.unhex(F.lit("")), lambda out, one: F.concat(out, one["digest"]))


def _siblings(joined: str, place: str) -> tuple[Column, Column]:
    """What stands before and after a digest among those of its run."""
    digests, at = F.col(joined), F.col(place) * 32
    return digests.substr(F.lit(1), at).alias("before"), digests.substr(at + 33, F.octet_length(digests)).alias("after")


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every leaf folded up to the root from its ``claimed`` digest and the stored siblings.

    Returns (row_id, leaf, subroot, root, proof_sha256, folded_root, verified), digests as
    lowercase hex.  ``proof_sha256`` identifies the siblings met on the way, and ``verified``
    says whether the climb ended at the root.
    """
    leaves = manifest.leaves.withColumn("up", F.floor(F.col("at") / FAN_OUT))
    runs = leaves.groupBy("start", "up", "size").agg(
        F.sort_array(F.collect_list(F.struct("at", "row_id", "digest", "claimed"))).alias("below")
    )
    run = F.when(F.col("size") == 1, _node(F.col("up"), 0)).otherwise(_node(F.col("up"), 1))
    runs = runs.withColumn("run", run).withColumn("all", _joined("below"))
    hashed = F.expr(
        "transform(below, (x, k) -> unhex(sha2(lower(hex(concat(substring(all, 1, 32 * k), x.claimed, substring(all, 32 * k + 33)))), 256)))"
    )
    alone = F.transform("below", lambda x: x["claimed"])
    runs = materialize(runs.withColumn("folded", F.when(F.col("size") == 1, alone).otherwise(hashed)))

    root = -1 if manifest.root_node is None else manifest.root_node
    climbed = runs.sparkSession.sql(_CLIMB, runs=runs.select("run", "folded"), nodes=manifest.nodes, root=root)
    climbed = climbed.withColumnRenamed("folded", "ends")
    rows = runs.drop("folded").join(climbed, "run").join(manifest.parts, "start")
    rows = rows.select("*", F.posexplode("below").alias("k", "one"))
    before, after = _siblings("all", "k")
    text = lambda x: F.lower(F.hex(x))
    rows = rows.select(
        F.col("one.row_id").alias("row_id"),
        text(F.col("one.digest")).alias("leaf"),
        text(F.col("subroot")).alias("subroot"),
        F.sha2(text(F.concat(before, after, "siblings")), 256).alias("proof_sha256"),
        text(F.element_at("ends", F.col("k") + 1)).alias("folded_root"),
    )
    top = F.lit(manifest.root.hex() if manifest.root else None).cast("string")
    return rows.select(
        "row_id", "leaf", "subroot", top.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == top).alias("verified")
    )
