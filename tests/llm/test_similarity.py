"""Set-similarity groups of documents and lines against comparing all pairs."""

from __future__ import annotations

import random
import tracemalloc

from ventana.llm import graph, line_dedup, ngram_join
from ventana.llm.line_dedup import drop_repeated_lines, shingles, signatures
from ventana.llm.ngram_join import near_duplicate_documents

import numpy as np
import pyarrow as pa
import pytest

DOCS = "doc_id long, text string, component_id string"


def _texts() -> list[str | None]:
    """Random word sequences with copies, edited copies and odd texts, made up for the test."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice([6, 40, 150]))] for _ in range(25)]
    texts: list[str | None] = [" ".join(x) for x in base]
    passage = [rng.choice(words) for _ in range(30)]
    for k in range(120):
        copy = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy if k % 5 else copy + passage).upper())
    return texts + [None, "", " \n\t", "one", "ONE", "one two three", "one two", "ñandú Ñandú", "x " * 3000, "x " * 2000]


def _groups(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {k: top(k) for k in sets}


def test_document_groups_match_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(3, texts[3], "again"), (None, "no id", None)], DOCS)
    sets = {}
    for k, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[k] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()
    want = _groups(sets, 80)
    rows = near_duplicate_documents(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), want[k]) for k in sets}


def test_no_documents(spark):
    assert near_duplicate_documents(spark.createDataFrame([], DOCS)).count() == 0
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_first_of_similar_lines_stays(spark):
    rng = random.Random(3)
    line = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))
    other = " ".join("".join(rng.choices("ijklmnop", k=6)) for _ in range(30))
    docs = spark.createDataFrame(
        [(5, f"{other}\n\n{line} end", "x"), (1, f"{line}\nshort", "x"), (9, None, "x"), (7, f"  {line}\n{line}", None), (8, "short\nlast", "")], DOCS
    )
    rows = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert rows[1].text == f"{line}\nshort"
    assert rows[5].text == f"{other}\n"
    assert (rows[7].text, rows[7].n_lines, rows[7].n_removed) == ("", 2, 2)
    assert rows[8].text == "last"
    assert (rows[9].text, rows[9].n_lines, rows[9].component_id) == (None, 0, "x")


def test_signature_agreement_estimates_similarity():
    rng = random.Random(1)
    line = "".join(rng.choices("abcdefghij", k=4000))
    other = line[:3000] + "".join(rng.choices("abcdefghij", k=1000))
    one, two = (set(shingles(pa.scalar(x)).tolist()) for x in (line, other))
    a, b = signatures([line, other])
    assert (a == b).mean() == pytest.approx(len(one & two) / len(one | two), abs=0.15)
    assert (signatures([line])[0] == signatures([line, "x", ""])[0]).all()


@pytest.fixture
def small_blocks(monkeypatch):
    for module in (graph, ngram_join):
        monkeypatch.setattr(module, "BLOCK", 8)


def test_groups_of_families_larger_than_a_block(spark, small_blocks):
    test_document_groups_match_all_pairs(spark)


def test_chance_passages_do_not_grow_families(spark, small_blocks, monkeypatch):
    """Twelve made-up texts and their near copies, each with a passage of the next text."""
    compared, pairs, compute = [], [], graph.materialize

    def noted(df):
        out = compute(df)
        if "blocks" in out.columns and "largest" in out.columns:
            compared.extend(out.collect())
        if out.columns == ["a", "b"]:
            pairs.append({(r.a, r.b) for r in out.collect()})
        return out

    monkeypatch.setattr(graph, "materialize", noted)
    rng = random.Random(8)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(600)] for _ in range(12)]
    for k in range(11):
        base[k][-20:] = base[k + 1][:20]
    texts = [" ".join(x) for x in base] + [" ".join(x[:300] + ["edited"] + x[301:]) for x in base]
    rows = near_duplicate_documents(spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {k: k % 12 for k in range(24)}
    assert all(x.blocks == 1 for x in compared)
    assert pairs[0] == {(k, k + 12) for k in range(12)}


def test_filter_of_few_ids_is_small(spark):
    ids = [-(2**63), -7, 0, 5, 2**40 + 3, 2**63 - 1, *range(1000, 3000)]
    bitmap = graph.id_filter(spark.createDataFrame([(x,) for x in ids], "id long"))
    assert bitmap.nbytes <= 64 * len(ids)
    assert graph.in_filter(bitmap, np.array(ids)).all()
    others = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 10_000)
    assert graph.in_filter(bitmap, others).mean() < 0.1


def test_comparing_few_lines_takes_little_memory():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in range(3)]
    tracemalloc.start()
    rarest = graph._rarest(sets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in rarest] == [21] * 3
    assert peak < 1 << 20


def test_shingles_of_lines_hashed_in_portions(monkeypatch):
    monkeypatch.setattr(line_dedup, "_PIECE", 40)
    lines = ["", "ab", "abcdefg", "abcabcabcabcabc", "ñandú \U0001f600 " * 9, "x" * 100, "the last of the lines"]
    found = list(line_dedup._shingle_sets(pa.array(lines)))
    for line, one in zip(lines, found, strict=True):
        padded = line.ljust(7, "\0")
        assert len(one) == len({padded[k : k + 7] for k in range(len(padded) - 6)})
        assert (one == shingles(pa.scalar(line))).all()
