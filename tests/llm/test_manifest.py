"""Merkle proofs against building and folding the same tree in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from ventana.functions.columns import row_digest
from ventana.llm.manifest import build_manifest, prove_rows

SCHEMA = "row_id long, part string, text string, claim string, digest string"


def _h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _value(x) -> str:
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def _tree(nodes: list[str], paths: list[list[int]], siblings: dict[int, list[str]], steps: dict[int, list]) -> str:
    """The root over ``nodes``; ``paths`` holds the leaves below each of them."""
    while len(nodes) > 1:
        above, below = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k : k + 8]
            for j in range(len(run)):
                for leaf in paths[k + j]:
                    siblings[leaf] += run[:j] + run[j + 1 :]
                    steps[leaf].append((run[:j], run[j + 1 :]))
            above.append(_h(*run))
            below.append([x for part in paths[k : k + 8] for x in part])
        nodes, paths = above, below
    return nodes[0]


def _expected(rows):
    leaves = [_h(_value(r[0]), _value(r[2])) for r in rows]
    claims = [_h(_value(r[0]), _value(r[3])) for r in rows]
    siblings, steps = {k: [] for k in range(len(rows))}, {k: [] for k in range(len(rows))}
    parts = {}
    for k, r in enumerate(rows):
        parts.setdefault(r[1], []).append(k)
    names = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    subroots, below = [], []
    for name in names:
        members = sorted(parts[name], key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaves[k], claims[k]))
        subroots.append(_tree([leaves[k] for k in members], [[k] for k in members], siblings, steps))
        below.append(members)
    root = _tree(subroots, below, siblings, steps)
    out = set()
    for k, r in enumerate(rows):
        folded = claims[k]
        for before, after in steps[k]:
            folded = _h(*before, folded, *after)
        out.add((r[0], leaves[k], subroots[names.index(r[1])], root, _h(*siblings[k]), folded, folded == root))
    return out


def _found(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    hashed = table.select(
        "row_id", "part", row_digest(F.col("row_id"), F.col("text")).alias("digest"), row_digest(F.col("row_id"), F.col("claim")).alias("claimed")
    )
    return [tuple(r) for r in prove_rows(build_manifest(hashed)).collect()]


def test_proofs_match_a_tree_built_in_python(spark):
    rows = [(k * 7 % 613, "áb", f"text {k}", f"text {k}" if k % 3 else f"other {k}") for k in range(600)]
    rows += [(k, f"p{k % 11}", None if k % 5 == 0 else "é" * k, "") for k in range(64)]
    rows += [(k, None, "x", "x") for k in range(9)] + [(5, "alone", "", "")]
    found = _found(spark, rows)
    assert len(found) == len(rows)
    assert set(found) == _expected(rows)
    assert {r[6] for r in found} == {True, False}


def test_null_and_repeated_rows(spark):
    rows = [(None, None, None, None), (1, "a", "x", "x"), (1, "a", "x", "x"), (1, "a", "y", "x"), (None, "a", "z", None)]
    found = _found(spark, rows)
    assert len(found) == len(rows)
    assert set(found) == _expected(rows)


def test_single_row_is_its_own_root(spark):
    (row,) = _found(spark, [(3, "a", "x" * 1_000_000, "x" * 1_000_000)])
    assert row[1] == row[2] == row[3] == row[5] and row[4] == _h() and row[6]


def test_empty_table_has_no_proofs(spark):
    assert _found(spark, []) == []
