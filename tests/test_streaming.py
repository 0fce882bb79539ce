"""Streaming jobs give the batch answer whatever the batch split, also across a restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sf_dir
from ventana.operators import customers, scoring, summary
from ventana.sources.tables import read_ledger
from ventana.streaming import jobs


def _write_parts(spark, ledger, folder, parts, first=0):
    """Write ``parts`` of the ledger as separate single-file Parquet tables in ``folder``."""
    scratch = tempfile.mkdtemp(prefix="ventana-stream-parts-")
    for i, part in enumerate(parts):
        out = os.path.join(scratch, f"p{i}")
        part.coalesce(1).write.parquet(out)
        (src,) = glob.glob(os.path.join(out, "part-*.parquet"))
        shutil.copy(src, os.path.join(folder, f"invoice_ledger-{first + i}.parquet"))


@pytest.fixture(scope="module")
def split_ledger(spark):
    ledger = read_ledger(spark, sf_dir("sf0.001"))
    bucket = F.pmod(F.col("id"), F.lit(3))
    return ledger, [ledger.filter(bucket == i) for i in range(3)]


def _run_in_two_steps(spark, split_ledger, job):
    ledger, parts = split_ledger
    folder = tempfile.mkdtemp(prefix="ventana-stream-")
    _write_parts(spark, ledger, folder, parts[:2])
    job(spark, folder)  # first run sees two files, then stops
    _write_parts(spark, ledger, folder, parts[2:], first=2)
    return job(spark, folder)  # restarted on the same checkpoint


def test_dashboard_summary_stream(spark, split_ledger):
    got = _run_in_two_steps(spark, split_ledger, jobs.dashboard_summary_stream).toPandas()
    want = summary.summary_kpis(split_ledger[0]).toPandas()
    assert_same_rows(got, want)


def test_customer_totals_stream(spark, split_ledger):
    got = _run_in_two_steps(spark, split_ledger, jobs.customer_totals_stream).orderBy("cliente").toPandas()
    c360 = customers.customer_360(split_ledger[0]).orderBy("cliente")
    want = c360.select("cliente", "lineas", "ventas", F.col("margen"), "primera_compra", "ultima_compra").toPandas()
    assert_same_rows(got, want)


def test_acquisition_trend_stream(spark, split_ledger):
    got = _run_in_two_steps(spark, split_ledger, jobs.acquisition_trend_stream).toPandas()
    want = customers.acquisition_trend_full(split_ledger[0]).toPandas()
    assert_same_rows(got, want)


def test_score_ledger_stream(spark, split_ledger):
    got = _run_in_two_steps(spark, split_ledger, jobs.score_ledger_stream).orderBy("id").toPandas()
    want = scoring.rule_score(split_ledger[0]).select("id", "probability", "prediction").orderBy("id").toPandas()
    assert_same_rows(got, want)


def test_monthly_sales_stream(spark, split_ledger):
    got = _run_in_two_steps(spark, split_ledger, jobs.monthly_sales_stream).toPandas()
    ledger = split_ledger[0]
    want = (
        ledger.filter(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            F.coalesce(F.sum("venta"), F.lit(0)).cast("double").alias("ventas_netas"),
            F.sum(F.when(F.col("venta") > 0, F.col("venta")).otherwise(0)).cast("double").alias("ventas"),
            F.count_distinct("factura").alias("facturas"),
        )
        .orderBy("mes")
        .toPandas()
    )
    assert_same_rows(got, want)


def test_change_log_table_with_snapshots(spark):
    from ventana.streaming.versioned import ChangeLogTable

    schema = "k string, v bigint"
    table = ChangeLogTable(spark, tempfile.mkdtemp(prefix="ventana-changelog-"),
                           spark.createDataFrame([], schema).schema, ["k"], snapshot_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2), (None, 5)],
        [("c", 1)],
        [("b", 7), (None, 6)],
        [("a", 3)],
    ]
    for batch_id, rows in enumerate(batches):
        table.write_changes(spark.createDataFrame(rows, schema), batch_id)
    # A replayed batch rewrites its own changes only.
    table.write_changes(spark.createDataFrame(batches[4], schema), 4)
    got = sorted((r.k or "", r.v) for r in table.read().collect())
    assert got == [("", 6), ("a", 3), ("b", 7), ("c", 1)]
