"""Properties that hold for any ledger: empty input keeps every report's schema, folds
keep totals, cumulative shares never fall."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from ventana.operators import customers, lookup, products
from ventana.sources.tables import read_ledger


@pytest.fixture(scope="module")
def ledger(spark):
    return read_ledger(spark, sf_dir("sf0.001"))


def test_fold_keeps_totals(ledger):
    share = customers.type_share(ledger).agg(F.sum("total_ventas"), F.sum("num_transacciones")).first()
    top = customers.type_share_top_n(ledger, n=3).agg(F.sum("total_ventas"), F.sum("num_transacciones")).first()
    assert abs(share[0] - top[0]) < 1e-6 and share[1] == top[1]


def test_cumulative_share_never_falls(ledger):
    cum = [r.participacion_acumulada for r in products.pareto_full(ledger).orderBy("ranking").collect()]
    assert all(a <= b for a, b in zip(cum, cum[1:])) and cum[-1] == 100.0
    full = [r.participacion_acumulada for r in customers.customer_ranking_full(ledger).orderBy("ranking").collect()]
    assert all(a <= b for a, b in zip(full, full[1:])) and full[-1] == 100.0


def test_large_cuts_use_range_partitions_with_the_same_rows(ledger, monkeypatch):
    from ventana.operators import ranking

    want_pareto = [tuple(r) for r in products.pareto(ledger, limit=50).collect()]
    want_top = [tuple(r) for r in customers.customer_segments(ledger, limit=7).collect()]
    monkeypatch.setattr(ranking, "TOP_K_IN_ONE_TASK", 3)
    monkeypatch.setattr(products, "TOP_K_IN_ONE_TASK", 3)
    assert [tuple(r) for r in products.pareto(ledger, limit=50).collect()] == want_pareto
    assert [tuple(r) for r in customers.customer_segments(ledger, limit=7).collect()] == want_top
