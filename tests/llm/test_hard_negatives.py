"""Hard negatives against scoring every pair, and the intervals that spare most of that work."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ventana.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, id string, v int"
NAN, INF = float("nan"), float("inf")


def _vectors(n, length, seed=3):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(20, length))
    return base[rng.integers(0, 20, n)] + rng.normal(size=(n, length)) * rng.choice([0, 0.2, 0.8], (n, 1))


def _expected(ids, labels, vectors, anchor_every):
    whole = np.floor(256 * vectors).astype(int)
    out = set()
    for k in np.flatnonzero(ids % anchor_every == 0):
        scores = whole @ whole[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k]
        for p in [j for j in order if labels[j] == labels[k]][:5]:
            near = [j for j in order if labels[j] != labels[k] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out |= {(ids[k], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(near[:5])}
    return out


@pytest.mark.parametrize("length", [16, 64, 70])
def test_bounds_hold_and_are_narrow(length):
    vectors = np.floor(256 * _vectors(500, length)).astype(np.int64)
    coded = hn.encode_vectors(vectors)
    for anchor in vectors[:40]:
        low, high = hn.score_bounds(anchor, *coded)
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        assert np.median(high - low) < 0.5 * np.median(np.linalg.norm(vectors, axis=1)) * np.linalg.norm(anchor)


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 200)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    n = 900
    vectors = _vectors(n, 24)
    vectors[10] = vectors[20] = vectors[33]
    labels = np.where(np.arange(n) % 3 == 0, 1, np.random.default_rng(1).integers(0, 6, n))
    rows = [(k, int(labels[k]), vectors[k].tolist(), "clash", 0) for k in range(n)]
    odd = [None, [], [None] * 24, [NAN] * 24, [INF] * 24, [1.0, 2.0]]
    rows += [(n + k, 1, v, None, None) for k, v in enumerate(odd)]
    rows += [(None, 1, vectors[0].tolist(), None, None), (n + 10, None, vectors[0].tolist(), None, None), rows[0], rows[5]]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected(np.arange(n), labels, vectors, 20)


def test_few_or_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
    rows = [(0, 1, [1.0, 1e300], None, None), (1, 1, [1.0, 0.5], None, None), (2, 2, [1.0, 0.5], None, None)]
    table = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    found = table.collect()
    assert table.count() == 1
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in found] == [(0, 1, 2)]
