"""Vector groups and nearest neighbours against computing all products."""

from __future__ import annotations

import numpy as np

from ventana.llm import vector_dedup
from ventana.llm.permutation_index import nearest_vectors
from ventana.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, id string"
NAN, INF = float("nan"), float("inf")


def _table(spark, vectors):
    odd = [None, [0.0] * 16, [NAN] * 16, [INF] + [1.0] * 15, [None] + [1.0] * 15, [1.0], []]
    rows = [(k, v if v is None else [x if x is None else float(x) for x in v], "clash") for k, v in enumerate([*vectors, *odd])]
    return spark.createDataFrame(rows + [(None, [1.0] * 16, None)], SCHEMA)


def _vectors(n=900):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    out = base[rng.integers(0, 60, n)] + rng.normal(size=(n, 16)) * rng.choice([0.0, 0.1, 0.3, 0.9], (n, 1))
    return (out * rng.uniform(0.1, 9, (n, 1))).astype(np.float32)


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)
    vectors = _vectors()
    vectors[7] = vectors[3]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    while True:
        low = np.minimum(group, np.where(linked, group[None], len(unit)).min(axis=1))
        if (low == group).all():
            break
        group = low
    rows = {r.vec_id: r for r in near_duplicate_vectors(_table(spark, vectors)).collect()}
    assert len(rows) == len(vectors) + 7
    assert [rows[k].n_links for k in range(len(unit))] == linked.sum(axis=1).tolist()
    assert [rows[k].component_id for k in range(len(unit))] == group.tolist()
    assert all(rows[k].kept == (rows[k].component_id == k) for k in rows)
    assert all((rows[k].n_links, rows[k].component_id) == (0, k) for k in range(len(unit), len(rows)))


def test_links_across_cells_along_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 60)
    vectors = np.zeros((900, 64))
    vectors[:, :3] = np.random.default_rng(5).normal(size=(900, 3))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    assert [links[k] for k in range(900)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_neighbours_are_found_and_ranked(spark):
    vectors = _vectors(3000)
    table = _table(spark, vectors)
    rows = nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, got in found.items():
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in got], exact[query][[k for k, _ in got]])
        hits += len({k for k, _ in got} & set(np.argsort(-exact[query])[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0
    assert nearest_vectors(none, none).count() == 0
    few = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [1.0, 0.0], ""), (3, [0.0, 2.0], "")], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(few, few.where("vec_id = 3")).collect()] == [(3, 1, 1), (3, 2, 2)]
