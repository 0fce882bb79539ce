"""Hand-checked figures on a ten-row ledger (made-up customers and products)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.ledger_rows import ledger_from_csv
from ventana.operators import customers, products, scoring, summary

MINI = """
id,fecha,factura,cliente,tipo_de_cliente,tipo_cliente,articulo,categoria,proveedor,comercial,cantidad,venta,costo,mb
1,2024-01-05,F1,Alfa,Empresa,Pinturas,Resina,RESINAS,P1,Rep A,10,12000,8000,4000
2,2024-01-05,F1,Alfa,Empresa,Pinturas,Solvente,SOLVENTES,P2,Rep A,5,1000,900,100
3,2024-02-10,F2,Alfa,Empresa,Pinturas,Resina,RESINAS,P1,Rep A,-2,-2000,-1500,-500
4,2024-02-11,F3,Beta,Gobierno,Tintas,Resina,RESINAS,P1,Rep B,4,6000,4500,1500
5,15/03/2024,F4,Gamma,Particular,,Pigmento,ELECTRICO,P3,Sin asignar,1,400,500,-100
6,02/04/2024,F5,Gamma,Particular,,Solvente,SOLVENTES,P2,Rep B,3,1500,1000,500
7,2024-03-20,F6,,,,Solvente,SOLVENTES,P2,,1,500,400,100
8,sin fecha,F7,Delta,,Tintas,Pigmento,ELECTRICO,P3,Rep A,1,100,60,40
9,2024-3-7,F8,Epsilon,Empresa,Adhesivos,Aditivo,,,Rep B,2,500,300,200
10,,,Beta,Gobierno,Tintas,,,,Rep B,0,0,0,0
"""


@pytest.fixture(scope="module")
def mini(spark):
    return ledger_from_csv(spark, MINI).cache()


def test_headline_figures(mini):
    r = summary.summary_kpis(mini).first()
    assert (r.total_records, r.unique_clients, r.unique_invoices, r.unique_products) == (10, 5, 8, 4)
    assert (r.total_sales, r.total_margin, r.average_margin_percentage) == (22000.0, 6440.0, 29.27)
    assert (r.average_transaction_value, r.average_sales_per_client) == (2750.0, 4400.0)


def test_top_customers_skip_null_name(mini):
    rows = [tuple(r) for r in summary.top_customers(mini).collect()]
    assert rows == [("Alfa", 13000.0), ("Beta", 6000.0), ("Gamma", 1900.0)]


def test_purchase_frequency_single_day_is_zero(mini):
    freq = {r.cliente: r.frecuencia_compra for r in customers.purchase_frequency(mini).collect()}
    assert freq["Alfa"] == 2.0 and freq["Gamma"] == 2.0
    assert freq["Beta"] == 0.0 and freq["Delta"] == 0.0 and freq["Epsilon"] == 0.0


def test_customer_ranking_keeps_zeroed_lines_in_average(mini):
    rows = {r.cliente: r for r in customers.customer_ranking(mini).collect()}
    assert rows["Alfa"].total_mb == 4100.0 and rows["Alfa"].rentabilidad_porcentaje == 31.5
    assert rows["Alfa"].venta_promedio_transaccion == 4333.33
    assert rows["Gamma"].total_mb == 500.0 and rows["Gamma"].rentabilidad_porcentaje == 26.3


def test_type_share_groups_by_segment(mini):
    share = {r.tipo_cliente: r.porcentaje for r in customers.type_share(mini).collect()}
    assert share == {"Pinturas": 60.5, "Tintas": 28.4, "Sin categoría": 8.8, "Adhesivos": 2.3}


def test_acquisition_trend_and_momentum(mini):
    trend = customers.acquisition_trend(mini)
    assert [tuple(r) for r in trend.collect()] == [("2024-01", 2), ("2024-02", 1), ("2024-04", 1)]
    mom = customers.acquisition_momentum(trend).collect()
    assert [r.promedio_movil for r in mom] == [2, 1, 1]
    assert [r.crecimiento for r in mom] == [0.0, -50.0, 0.0]


def test_top_products_filter_credit_notes(mini):
    rows = [(r.producto, float(r.total_ventas)) for r in products.top_products(mini).collect()]
    assert rows == [("Resina", 18000.0), ("Solvente", 3000.0), ("Aditivo", 500.0), ("Pigmento", 500.0)]


def test_rotation_excludes_sales_of_exactly_min(mini):
    rows = {r.producto: r for r in products.product_rotation(mini).collect()}
    assert rows["Resina"].velocidad_rotacion == 1.0 and rows["Resina"].score_eficiencia == 1.0
    assert rows["Solvente"].velocidad_rotacion == 0.87 and rows["Solvente"].score_eficiencia == 0.9
    assert "Aditivo" not in rows and "Pigmento" not in rows


def test_pareto_cutoffs_are_inclusive(mini):
    rows = {r.producto: r for r in products.pareto(mini).collect()}
    assert float(rows["Resina"].total_ventas) == 16000.0
    assert rows["Resina"].participacion_acumulada == 80.0 and rows["Resina"].categoria_pareto == "Top 80%"
    assert rows["Solvente"].participacion_acumulada == 95.0 and rows["Solvente"].categoria_pareto == "Medio 15%"
    assert rows["Aditivo"].participacion_acumulada == 97.5 and rows["Aditivo"].categoria_pareto == "Bottom 5%"
    assert rows["Pigmento"].participacion_acumulada == 100.0


def test_pareto_full_agrees_with_top_rows(mini):
    full = products.pareto_full(mini).orderBy("ranking").collect()
    top = products.pareto(mini).collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in top]


def _scores(mini, scorer):
    inputs = mini.select(
        "id",
        F.coalesce("venta", F.lit(0)).alias("venta"),
        F.coalesce("mb", F.lit(0)).alias("mb"),
        "cliente",
        "tipo_de_cliente",
        "categoria",
    )
    return {r.id: r._p for r in scorer(inputs).collect()}


def test_rule_scores_without_jitter(mini):
    p = _scores(mini, lambda df: scoring.rule_scorer(df, jitter=False))
    assert (p[1], p[2], p[4], p[5], p[6]) == (0.9, 0.45, 0.75, 0.45, 0.65)
    b = _scores(mini, lambda df: scoring.basic_rule_scorer(df, jitter=False))
    assert (b[1], b[4]) == (0.6, 0.5)
