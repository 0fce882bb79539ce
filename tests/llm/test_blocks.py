"""Comparison of sets within a block and between two, against comparing all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ventana.llm import graph, line_dedup


def _linked(one: set, other: set) -> bool:
    return 100 * len(one & other) >= 80 * len(one | other)


def _roots(ids: range, links: list[tuple[int, int]]) -> list[int]:
    root = list(ids)
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("between", [False, True])
@pytest.mark.parametrize("counters", [1, 64, 1 << 20])
@pytest.mark.parametrize("cells", [0, graph.CELLS])
def test_blocks_find_all_groups(monkeypatch, between, counters, cells):
    monkeypatch.setattr(graph, "COUNTERS", counters)
    monkeypatch.setattr(graph, "CELLS", cells)
    rng = np.random.default_rng(3)
    base = [rng.choice(1000, 30, replace=False) for _ in range(5)]
    sets = []
    for k in range(60):
        values = base[k % 5].copy()
        values[rng.integers(0, 30, k % 4)] = rng.integers(1000, 2000, k % 4)
        sets.append(set(values.tolist()))
    ids, own = range(len(sets)), [k // 5 % 2 if between else 0 for k in range(len(sets))]
    table = pa.table({
        "i": [0] * 60, "j": [int(between)] * 60, "own": own, "asks": [k != 7 for k in ids], "id": list(ids),
        "part": list(ids), "item": pa.array([sorted(x) for x in sets], pa.list_(pa.int64())),
    })
    found = graph._compare_block(lambda x: x.values.to_numpy(), 80)(table).to_pylist()
    assert all(_linked(sets[x["a"]], sets[x["b"]]) for x in found)
    want = [(a, b) for a in ids for b in ids if a < b and (not between or own[a] != own[b]) and _linked(sets[a], sets[b])]
    assert _roots(ids, [(x["a"], x["b"]) for x in found]) == _roots(ids, want)


def test_hashing_long_lines_takes_little_memory():
    lines = ["".join(map(chr, np.random.default_rng(k).integers(97, 123, 400_000))) for k in range(5)]
    tracemalloc.start()
    table = line_dedup.signatures(lines)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
    assert len(np.unique(table[:, 0])) == len(lines)


def test_small_blocks_are_compared_without_sorting_each_item(monkeypatch):
    monkeypatch.setattr(graph, "_rarest", lambda *_: pytest.fail("a small block took the way of large ones"))
    sets = [[1, 2, 3, 4, 5], [1, 2, 3, 4], [], []]
    table = pa.table({
        "i": [0] * 4, "j": [0] * 4, "own": [0] * 4, "asks": [False, True, True, True], "id": [10, 20, 30, 40],
        "part": [10, 20, 30, 40], "item": pa.array(sets, pa.list_(pa.int64())),
    })
    found = graph._compare_block(lambda x: x.values.to_numpy(), 80)(table).to_pylist()
    assert [sorted(x.values()) for x in found] == [[10, 20]]
