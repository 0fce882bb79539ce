"""Similar customer names against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.conftest import sf_dir
from ventana.operators import spelling
from ventana.operators.spelling import similar_customer_names
from ventana.sources.tables import read_ledger


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _check(spark, lines):
    """``lines`` are (cliente, codigo)."""
    count, codes = Counter(), defaultdict(set)
    for name, code in lines:
        if name := (name or "").strip(" ").upper():
            count[name] += 1
            codes[name] |= {(code or "").strip(" ")} - {""}
    cores = {x: "".join(c for c in x if c.isalpha() or c.isdecimal()) for x in count}
    long = sorted((x for x in count if len(cores[x]) >= 8))
    want = set()
    for a, b in combinations(long, 2):
        if abs(len(cores[a]) - len(cores[b])) <= 2 and (edits := _edits(cores[a], cores[b])) <= 2:
            want.add((a, b, edits, count[a], count[b], bool(codes[a] & codes[b])))
    rows = similar_customer_names(spark.createDataFrame(lines, "cliente string, codigo string")).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    return want


def test_slips_of_invented_names(spark):
    rng = random.Random(2)
    lines = [("Ñandú S.A.C.", "1"), ("ÑANDU SAC", "1 "), ("ñandú, sac", None), ("corto", "2"), ("cort", "2"), (" ", "3"), (None, "3"), ("x" * 300, "4"), ("x" * 299, "4")]
    for k in range(60):
        name = "Distribuidora " + "".join(rng.choices("abcdeé 1", k=rng.randint(0, 9)))
        for _ in range(3):
            at = rng.randrange(len(name))
            name = name[:at] + rng.choice(["", "-", "z", name[at] * 2]) + name[at + 1 :]
            lines.append((name, str(k % 7)))
    found = _check(spark, lines)
    assert {x[2] for x in found} == {0, 1, 2} and {x[5] for x in found} == {True, False}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_names_of_the_stored_ledger(spark, scale):
    _check(spark, [tuple(r) for r in read_ledger(spark, sf_dir(scale)).select("cliente", "codigo").collect()])


def test_no_names(spark):
    assert _check(spark, [(None, None)]) == set()


def test_remains_of_names_are_never_broadcast(spark, monkeypatch):
    plans, compute = [], spelling.materialize

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return compute(df)

    monkeypatch.setattr(spelling, "materialize", noted)
    names = spark.range(2).selectExpr("IF(id = 0, 'Pinturas Uno SAC', 'Pinturas Uno SA') AS cliente", "string(id) AS codigo")
    assert similar_customer_names(names).count() == 1
    exploded = [x.split("== Physical Plan ==")[1] for x in plans if "Generate explode" in x]
    assert exploded and not any("Broadcast" in x for x in exploded)
    joined = [x.split("== Physical Plan ==")[1] for x in plans if "levenshtein" in x]
    assert joined and all("SortMergeJoin [rest" in x for x in joined)
