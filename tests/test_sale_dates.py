"""Reports on sale dates read the date text, not the load time (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from tests.ledger_rows import ledger_from_csv
from ventana.operators.customers import churn_risk
from ventana.operators.summary import rep_monthly_sales

LEDGER = """
id,fecha,cliente,comercial,venta,factura
1,2023-01-01,Ana,Luz,10,F1
2,11/01/2023,Ana,Luz,20,F2
3,2023-01-21,Ben,Luz,5,F3
4,sin fecha,Ana,Luz,7,F4
"""


def _ledger(spark):
    """Line 4 was loaded a year later, and its ``date`` says so."""
    from pyspark.sql import functions as F

    ledger = ledger_from_csv(spark, LEDGER)
    return ledger.withColumn("date", F.lit(dt.datetime(2024, 1, 21)).cast(ledger.schema["date"].dataType))


def test_churn_counts_from_the_latest_sale(spark):
    rows = {r.cliente: r for r in churn_risk(_ledger(spark)).collect()}
    assert rows["Ben"].dias_sin_comprar == 284 and rows["Ben"].riesgo == "Sin historial"
    assert rows["Ana"].dias_sin_comprar == 0 and rows["Ana"].dias_compra == 2 and rows["Ana"].ultima_compra == dt.date(2023, 11, 1)


def test_months_are_sale_months(spark):
    rows = [(r.mes, r.lineas) for r in rep_monthly_sales(_ledger(spark)).collect()]
    assert rows == [("2023-01", 2), ("2023-11", 1)]
