"""Schema evolution, clearing, the streamed upload job and the report refresh."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from tests.conftest import sf_dir
from ventana.operators.storage import evolve_schema
from ventana.plans import loading, refresh
from ventana.schema import LEDGER_COLUMNS, LEDGER_TYPES
from ventana.operators import ingest
from ventana.sources.tables import read_ledger, read_uploads
from ventana.streaming import jobs


def test_evolve_schema_adds_columns_and_fills_load_time(spark):
    # A made-up older layout: fewer columns, one extra column, and a row without a load time.
    old = spark.createDataFrame(
        [(1, None, "Alfa", "x"), (2, dt.datetime(2023, 1, 1), None, "y")],
        "id bigint, uploaded_at timestamp_ntz, cliente string, legacy string",
    )
    now = dt.datetime(2025, 6, 1, 12, 0, 0)
    out = evolve_schema(old, now)
    assert out.columns == LEDGER_COLUMNS + ["legacy"]
    assert all(out.schema[c].dataType == LEDGER_TYPES[c] for c in LEDGER_COLUMNS)
    rows = {r.id: r for r in out.collect()}
    assert rows[1].uploaded_at == now and rows[2].uploaded_at == dt.datetime(2023, 1, 1)
    assert rows[1].legacy == "x" and rows[2].venta is None
    assert sorted(map(tuple, evolve_schema(out, now).collect())) == sorted(map(tuple, out.collect()))


def _copy_tables(names):
    folder = tempfile.mkdtemp(prefix="ventana-tables-")
    for n in names:
        shutil.copy(os.path.join(sf_dir("sf0.001"), f"{n}.parquet"), os.path.join(folder, f"{n}.parquet"))
    return folder


def test_clear_ledger_counts_then_zero(spark):
    folder = _copy_tables(["invoice_ledger"])
    total = read_ledger(spark, folder).count()
    assert loading.clear_ledger(spark, folder).first().deleted_count == total
    assert loading.clear_ledger(spark, folder).first().deleted_count == 0


def test_streamed_upload_job_equals_batch_job(spark):
    folder = _copy_tables(["invoice_ledger", "csv_uploads"])
    batch = loading.load_uploaded_files(spark, folder).orderBy("id").collect()
    streamed = jobs.load_uploaded_files_stream(spark, folder).orderBy("id").collect()
    assert [tuple(r) for r in streamed] == [tuple(r) for r in batch]
    again = jobs.load_uploaded_files_stream(spark, folder).orderBy("id").collect()
    assert len(again) == len(batch)


def test_refresh_publishes_every_report_of_one_version(spark):
    folder = _copy_tables(["invoice_ledger", "csv_uploads"])
    index = refresh.refresh_dashboard_reports(spark, folder).collect()
    assert {r.report for r in index} == set(refresh.DASHBOARD_REPORTS)
    assert len({r.ledger_version for r in index}) == 1
    summary = [r for r in index if r.report == "dashboard_summary"][0]
    assert spark.read.parquet(summary.path).first().total_records == loading.load_uploaded_files(
        spark, folder
    ).count()


def test_load_job_agrees_with_load_report(spark):
    # The final ledger holds the saved rows of every loaded file from the last loaded
    # replace file on (or the starting ledger plus all of them), with ids counting on
    # from the starting ledger's largest id across all loaded rows in upload order.
    for scale in ("sf0.01", "odd"):
        folder = sf_dir(scale)
        start = read_ledger(spark, folder)
        report = {r.file_id: r for r in ingest.load_report(read_uploads(spark, folder)).collect()}
        files = read_uploads(spark, folder).select("file_id", "uploaded_at", "replace_data").orderBy(
            "uploaded_at", "file_id"
        ).collect()
        loaded = [f for f in files if report[f.file_id].status == "loaded"]
        replaces = [i for i, f in enumerate(loaded) if f.replace_data]
        kept = loaded[replaces[-1]:] if replaces else loaded
        expected_rows = sum(report[f.file_id].saved_rows for f in kept) + (0 if replaces else start.count())
        final = loading.load_uploaded_files(spark, folder)
        assert final.count() == expected_rows
        base = start.agg({"id": "max"}).first()[0] or 0
        total_new = sum(report[f.file_id].saved_rows for f in loaded)
        new_ids = sorted(r.id for r in final.filter(f"id > {base}").select("id").collect())
        assert new_ids == list(range(base + total_new - len(new_ids) + 1, base + total_new + 1))
