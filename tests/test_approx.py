"""Sketch-based reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from ventana.operators import products, profiling, summary
from ventana.sources.tables import read_ledger


def _within(est, exact, rel):
    return est == exact if exact <= 100 else abs(est - exact) <= rel * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_approx(spark, scale):
    ledger = read_ledger(spark, sf_dir(scale))
    a = summary.summary_kpis_approx(ledger).first()
    e = summary.summary_kpis(ledger).first()
    assert a.total_records == e.total_records
    for c in ("unique_clients", "unique_invoices", "unique_products"):
        assert abs(a[c] - e[c]) <= 0.02 * max(e[c], 1)
    assert round(a.total_sales, 2) == e.total_sales and round(a.total_margin, 2) == e.total_margin


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_comparison_approx(spark, scale):
    ledger = read_ledger(spark, sf_dir(scale))
    approx = products.product_comparison_approx(ledger)
    rows = ledger.filter(
        (F.trim("articulo") != "") & (F.col("articulo") != "N/A") & (F.col("venta") > 0)
    ).groupBy("articulo", "categoria", "proveedor").agg(
        F.count_distinct("factura").alias("nf"), F.count_distinct("cliente").alias("nc")
    )
    keys = ["articulo", "categoria", "proveedor"]
    joined = approx.join(rows, [approx[k].eqNullSafe(rows[k]) for k in keys]).collect()
    assert len(joined) == approx.count() == rows.count()
    for r in joined:
        assert _within(r.num_facturas, r.nf, 0.05) and _within(r.num_clientes, r.nc, 0.05)


def test_dimension_profile_approx(spark):
    ledger = read_ledger(spark, sf_dir("sf0.01"))
    approx = {(r.dimension, r.value): r for r in profiling.dimension_profile_approx(ledger).collect()}
    exact = {(r.dimension, r.value): r for r in profiling.dimension_profile(ledger).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert approx[k].registros == e.registros
        assert _within(approx[k].clientes_unicos, e.clientes_unicos, 0.05)
