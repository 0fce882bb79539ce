"""Cleaning projections on hand-written cells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ventana.functions.cleaning import (
    clean_number,
    clean_text,
    measure_overflows,
    month_key_lenient,
    month_key_strict,
    parse_date,
)
from ventana.functions.columns import div_half_up

NUMBERS = [
    ("1,234.50", Decimal("1234.5")),
    ("S/ 1,234.50", Decimal("1234.5")),
    ("$-20", Decimal("-20")),
    ("35%", Decimal("35")),
    ("S/. 100", Decimal("0.1")),
    ("(50)", Decimal("50")),
    ("1.234,56", Decimal("1.2346")),
    ("1.2.3", Decimal("0")),
    ("-", Decimal("0")),
    ("abc", Decimal("0")),
    (None, Decimal("0")),
    ("1e3", Decimal("1000")),
    ("1.235e+03", Decimal("1235")),
]


def test_clean_number(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NUMBERS)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", clean_number("t").alias("v")).collect()}
    for i, (_, want) in enumerate(NUMBERS):
        assert got[i] == want, NUMBERS[i]


def test_measure_overflow(spark):
    df = spark.createDataFrame([("99999999999999999999",), ("100000000000",), ("99999999999.9",), ("abc",)], "t string")
    assert [r.o for r in df.select(measure_overflows("t").alias("o")).collect()] == [True, True, False, False]


def test_clean_text(spark):
    df = spark.createDataFrame([("  Alfa \t",), ("nan",), ("None",), ("null",), ("",), (None,)], "t string")
    assert [r.c for r in df.select(clean_text("t").alias("c")).collect()] == ["Alfa", None, None, None, "", None]


DATES = [
    ("2024-03-15", dt.datetime(2024, 3, 15), "2024-03", "2024-03"),
    ("2024-3-7", dt.datetime(2024, 3, 7), None, "2024-01"),
    ("15/03/2024", dt.datetime(2024, 3, 15), "2024-03", "2024-03"),
    ("02/04/2024", dt.datetime(2024, 2, 4), "2024-04", "2024-04"),
    ("5/3/2024", dt.datetime(2024, 5, 3), "2024-03", "2024-01"),
    ("03/15/2024", dt.datetime(2024, 3, 15), "2024-15", "2024-15"),
    ("15/03/2024 10:30", dt.datetime(2024, 3, 15, 10, 30), None, "2024-03"),
    ("2024/03/15", dt.datetime(2024, 3, 15), "2024-01", "2024-01"),
    ("sin fecha", None, "2024-01", "2024-01"),
]


def test_date_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(DATES)], "i int, t string")
    out = df.select(
        "i", parse_date("t").alias("d"), month_key_lenient("t").alias("m5"), month_key_strict("t").alias("m6")
    ).collect()
    got = {r.i: (r.d, r.m5, r.m6) for r in out}
    for i, (_, d, m5, m6) in enumerate(DATES):
        assert got[i] == (d, m5, m6), DATES[i]


@pytest.mark.parametrize(
    "n,d,places,want",
    [(1, 8, 2, 0.13), (-1, 8, 2, -0.13), (2, 3, 2, 0.67), (1005, 1000, 2, 1.01), (5, 0, 2, 0.0), (1, 3, 0, 0.0)],
)
def test_div_half_up(spark, n, d, places, want):
    df = spark.createDataFrame([(Decimal(n), Decimal(d))], "n decimal(15,4), d decimal(15,4)")
    assert df.select(div_half_up("n", "d", places).alias("r")).first().r == want


def test_strip_whitespace_handles_unicode_spaces(spark):
    from ventana.functions.cleaning import strip_whitespace

    df = spark.createDataFrame([("  Beta\t ",), (" a b ",)], "t string")
    assert [r.s for r in df.select(strip_whitespace("t").alias("s")).collect()] == ["Beta", "a b"]
