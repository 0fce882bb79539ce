"""Returned goods, margin changes, demand forecasts and contradicting amounts, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.ledger_rows import ledger_from_csv
from ventana.functions.cleaning import sale_day
from ventana.operators import demand, ingest, restatement, returns
from ventana.schema import CSV_HEADER_TO_COLUMN
from ventana.sources.tables import read_ledger, read_uploads
from ventana.sources.uploads import upload_headers


def _matches(ledger):
    """Every credit takes from its sales one by one, with all lines in memory."""
    groups = defaultdict(list)
    for r in ledger.select("id", "cliente", "articulo", "cantidad", sale_day().alias("day")).collect():
        if (r.cliente or "").strip(" ") and (r.articulo or "").strip(" ") and r.articulo != "N/A" and r.day and r.cantidad:
            groups[r.cliente.strip(" ").upper(), r.articulo].append(r)
    out = set()
    for rows in groups.values():
        there = {r.id: r.cantidad for r in rows if r.cantidad > 0}
        latest = sorted((r for r in rows if r.cantidad > 0), key=lambda r: (r.day, r.id), reverse=True)
        for credit in sorted((r for r in rows if r.cantidad < 0), key=lambda r: (r.day, r.id)):
            units = -credit.cantidad
            for sale in latest:
                if sale.day <= credit.day and there[sale.id] and units:
                    taken = min(units, there[sale.id])
                    there[sale.id] -= taken
                    units -= taken
                    out.add((credit.id, sale.id, taken, (credit.day - sale.day).days))
            if units:
                out.add((credit.id, None, units, None))
    return out


def _same_matches(ledger):
    rows = returns.match_credit_notes(ledger).collect()
    assert {tuple(r) for r in rows} == _matches(ledger) and len(rows) == len({(r.id_nota, r.id_venta) for r in rows})
    return rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_credits_of_the_stored_ledger(spark, scale):
    assert _same_matches(read_ledger(spark, sf_dir(scale)))


def test_credits_reach_back_over_months(spark):
    rng = random.Random(5)
    lines = ["id,cliente,articulo,cantidad,fecha"]
    for k in range(1500):
        units = rng.choice([-7, -3, -1, 2, 3.5, 4])
        lines.append(f"{k},{rng.choice(['Alfa', ' alfa', 'Beta'])},{rng.choice(['Cera', 'Cera', 'Resina'])},{units},2024-{rng.randint(1, 12)}-{rng.randint(1, 28)}")
    rows = _same_matches(ledger_from_csv(spark, "\n".join(lines)))
    assert any(r.dias and r.dias > 31 for r in rows) and any(r.id_venta is None for r in rows)


def test_no_credits(spark):
    assert returns.match_credit_notes(read_ledger(spark, sf_dir("odd")).limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_margin_effects(spark, scale):
    ledger = read_ledger(spark, sf_dir(scale))
    sums = defaultdict(lambda: [Fraction(0)] * 3)
    for r in ledger.select("articulo", F.year(sale_day()).alias("y"), "cantidad", "venta", "costo").where("y IS NOT NULL").collect():
        sums[r.articulo, r.y] = [a + Fraction(b or 0) for a, b in zip(sums[r.articulo, r.y], r[2:])]
    years = sorted({y for _, y in sums})

    def cents(x):
        return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    want = {}
    for name, year in {(a, y + n) for a, y in sums for n in (0, 1)}:
        if years[0] < year <= years[-1]:
            (Q, V, C), (q, v, c) = sums.get((name, year), [Fraction(0)] * 3), sums.get((name, year - 1), [Fraction(0)] * 3)
            change = V - C - (v - c)
            effects = [(Q - q) * (v - c) / q, V - Q * v / q, Q * c / q - C, Fraction(0)] if Q > 0 and q > 0 else [Fraction(0)] * 3 + [change]
            assert sum(effects) == change
            want[name, year] = tuple(map(cents, [V - C, change, *effects]))
    rows = restatement.margin_change_bridge(ledger).collect()
    assert {(r.articulo, r.anio): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_last_month(spark, scale):
    ledger = read_ledger(spark, sf_dir(scale))
    rows = demand.product_demand_forecast(ledger).collect()
    months = sorted({r.mes for r in rows})
    assert len(months) == 6 and len(rows) == 6 * len({r.articulo for r in rows})
    month = F.date_format(sale_day(), "yyyy-MM")
    sold = {(r[0], r[1]): float(r[2] or 0) for r in ledger.groupBy("articulo", month).agg(F.sum("cantidad")).collect()}
    last = max(m for m in {m for _, m in sold if m} if m < months[0])
    known = [r for r in rows if r.mes in months[:3]]
    assert all(r.cantidad_real == pytest.approx(sold.get((r.articulo, r.mes), 0)) for r in known)
    assert all(r.cantidad_real is None for r in rows if r.mes in months[3:]) and all(r.cantidad_prevista >= 0 for r in rows)
    error = sum((r.cantidad_prevista - r.cantidad_real) ** 2 for r in known)
    assert error <= sum((sold.get((r.articulo, last), 0) - r.cantidad_real) ** 2 for r in known)


def test_later_lines_do_not_change_earlier_forecasts(spark):
    ledger = read_ledger(spark, sf_dir("sf0.001"))
    rows = {(r.articulo, r.mes): r.cantidad_prevista for r in demand.product_demand_forecast(ledger).collect()}
    known = sorted({m for _, m in rows})[:3]
    recent = F.date_format(sale_day(), "yyyy-MM").isin(known)
    other = ledger.withColumn("cantidad", F.when(recent, F.col("cantidad") * 3 + 1).otherwise(F.col("cantidad")).cast("decimal(15,4)"))
    changed = {(r.articulo, r.mes): r.cantidad_prevista for r in demand.product_demand_forecast(other).collect()}
    assert changed.keys() == rows.keys() and all(changed[k] == rows[k] for k in rows if k[1] in known)
    assert any(changed[k] != rows[k] for k in rows if k[1] not in known)


def test_a_steady_product_is_forecast_exactly(spark):
    lines = [f"{k},Cera,5,2024-{k + 1:02}-10" for k in range(9)] + ["20,N/A,5,2024-09-01", "21,Aceite,4,2024-09-01", "22,Cera,9,sin fecha"]
    rows = demand.product_demand_forecast(ledger_from_csv(spark, "id,articulo,cantidad,fecha\n" + "\n".join(lines))).collect()
    found = {(r.articulo, r.mes): (r.cantidad_real, r.cantidad_prevista) for r in rows}
    assert [found["Cera", f"2024-{m:02}"] for m in range(7, 13)] == [(5.0, 5.0)] * 3 + [(None, 5.0)] * 3
    assert found["Aceite", "2024-09"] == (4.0, 0.0) and found["Aceite", "2024-10"] == (None, 4.0) and len(rows) == 12


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_contradicting_amounts(spark, scale):
    uploads = read_uploads(spark, sf_dir(scale))
    names = dict(CSV_HEADER_TO_COLUMN)
    heads = {r.file_id: {names.get(x) for x in r.header} for r in upload_headers(uploads).collect()}
    want = set()
    for r in ingest.conform_upload_rows(uploads).collect():
        for column, others, value in (
            ("venta", {"cantidad", "p_venta"}, Fraction(r.cantidad) * Fraction(r.p_venta)),
            ("costo", {"cantidad", "c_unit"}, Fraction(r.cantidad) * Fraction(r.c_unit)),
            ("mb", {"venta", "costo"}, Fraction(r.venta) - Fraction(r.costo)),
        ):
            there = Fraction(r[column])
            if {column, *others} <= heads[r.file_id] and abs(there - value) * 100 > max(abs(there), abs(value)):
                want.add((r.file_id, r.row_no, column, r[column], float(value)))
    rows = ingest.check_amounts(uploads).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0
