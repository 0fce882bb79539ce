"""Upload parsing, the load report and the versioned load job on made-up CSV files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.ledger_rows import ledger_from_csv
from ventana.operators import ingest
from ventana.plans.loading import apply_uploads
from ventana.schema import EXPECTED_HEADERS, LEDGER_COLUMNS
from ventana.sources.ledger_store import LedgerStore
from ventana.sources.uploads import uploads_from_files

HEADER = ",".join(EXPECTED_HEADERS)
ROW = "2024-03-15,Venta,Factura,F1,007,{cliente},Empresa,10,Resina,Prov,ALM,2,KG,10,6,{venta},12,8,40%,S1,BC,BT,BU,BS,Rep 1,Pinturas,RESINAS,OTROS,SI"

# All customers, invoices and amounts below are invented for the tests.
FILES = [
    # file_id, name, uploaded_at, replace, content
    (1, "a.csv", dt.datetime(2024, 1, 1), False,
     "\ufeff" + HEADER + "\r\n" + ROW.format(cliente="Alfa", venta="20") + "\r\n"
     + ROW.format(cliente='"Beta, S.A."', venta='"1,234.50"') + "\r\n"),
    (2, "b.csv", dt.datetime(2024, 1, 2), False,
     HEADER + "\n" + ROW.format(cliente='"Multi\nline"', venta="NA") + "\n"
     + ROW.format(cliente="Gamma", venta="99999999999999999999") + "\n"
     + ROW.format(cliente="Delta", venta="5") + ",extra\n"),
    (3, "c.txt", dt.datetime(2024, 1, 3), True, HEADER + "\n" + ROW.format(cliente="Never", venta="1") + "\n"),
    (4, "d.csv", dt.datetime(2024, 1, 4), False, HEADER + "\n"),
    (5, "e.csv", dt.datetime(2024, 1, 5), False, "Fecha, Cliente, Venta, Zona\n2024-01-01, Eps ,  N/A, Z"),
]
UPLOAD_SCHEMA = (
    "file_id bigint, file_name string, uploaded_at timestamp_ntz, replace_data boolean, content string"
)


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame(FILES, UPLOAD_SCHEMA).withColumn("size_bytes", F.length("content").cast("long"))


def test_conformed_rows(uploads):
    rows = {(r.file_id, r.row_no): r for r in ingest.conform_upload_rows(uploads).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1), (3, 1), (5, 1)}
    assert rows[(1, 2)].cliente == "Beta, S.A." and float(rows[(1, 2)].venta) == 1234.5
    assert rows[(1, 1)].codigo == "007" and rows[(1, 1)].date == dt.datetime(2024, 3, 15)
    assert rows[(2, 1)].cliente == "Multi\nline" and float(rows[(2, 1)].venta) == 0.0
    assert rows[(1, 1)].description == "Importado desde a.csv - Fila 1"
    e = rows[(5, 1)]
    assert e.cliente == "Eps" and e.client_name == "Eps" and e.comercial is None and e.executive == "No asignado"
    assert float(e.venta) == 0.0 and e.factura is None


def test_rejected_rows_have_reasons(uploads):
    bad = {(r.file_id, r.row_no): r.reject_reason for r in ingest.rejected_rows(uploads).collect()}
    assert set(bad) == {(2, 2), (2, 3)}
    assert "venta" in bad[(2, 2)] and "too many" in bad[(2, 3)]


def test_load_report(uploads):
    rep = {r.file_id: r for r in ingest.load_report(uploads).collect()}
    assert rep[1].status == "loaded" and (rep[1].total_rows, rep[1].processed_rows, rep[1].saved_rows) == (2, 2, 2)
    assert rep[2].status == "loaded" and (rep[2].total_rows, rep[2].errors_count) == (3, 2)
    assert len(rep[2].first_errors) == 2
    assert rep[3].status == "bad_name" and rep[3].columns_found == []
    assert rep[4].status == "empty" and rep[4].columns_count == 29
    assert rep[5].columns_found == ["Fecha", "Cliente", "Venta", "Zona"]


def test_check_headers(uploads):
    h = {r.file_id: r for r in ingest.check_headers(uploads).collect()}
    assert h[1].ready_to_upload and h[1].match_percentage == 100.0
    assert h[5].matched_columns == ["Fecha", "Cliente", "Venta"] and h[5].extra_columns == ["Zona"]
    assert h[5].match_percentage == 10.34 and not h[5].ready_to_upload


def test_preview_and_seller_values(uploads):
    prev = {(r.file_id, r.row_no): r.cells for r in ingest.preview(uploads, rows=1).collect()}
    assert set(prev) == {(1, 1), (2, 1), (3, 1), (5, 1)}
    assert prev[(5, 1)] == {"Fecha": "2024-01-01", "Cliente": "Eps ", "Venta": None, "Zona": "Z"}
    vals = [(r.file_id, r.column_used, r.value) for r in ingest.seller_column_values(uploads).collect()]
    assert (1, "Comercial", "Rep 1") in vals and all(v[0] != 5 for v in vals)


def test_load_job_ids_replace_and_restart(spark, uploads):
    start = ledger_from_csv(spark, "id,cliente,venta\n10,Old,1\n11,Old,2")
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ventana-test-store-"))
    first = uploads.filter("file_id <= 2")
    out = apply_uploads(store, start, first).orderBy("id").collect()
    assert [r.id for r in out] == [10, 11, 12, 13, 14]
    assert [r.cliente for r in out[2:]] == ["Alfa", "Beta, S.A.", "Multi\nline"]
    # A rerun over the same files applies nothing again.
    again = apply_uploads(store, start, first).orderBy("id").collect()
    assert [r.id for r in again] == [10, 11, 12, 13, 14]
    # A replace file (accepted name, one good row) keeps only its own rows; ids go on.
    replace = spark.createDataFrame(
        [(6, "r.csv", dt.datetime(2024, 2, 1), True, HEADER + "\n" + ROW.format(cliente="Zeta", venta="3"))],
        UPLOAD_SCHEMA,
    )
    final = apply_uploads(store, start, replace).collect()
    assert [(r.id, r.cliente) for r in final] == [(15, "Zeta")]
    assert store.read().columns == LEDGER_COLUMNS


def test_csv_files_round_trip(spark, tmp_path):
    # A dirty file written to a fresh folder: byte-order mark, CRLF, quoted comma and
    # line break, an NA token, spaces after commas (all values invented).
    text = (
        "\ufeff" + HEADER + "\r\n"
        + ROW.format(cliente='"Uno, Dos"', venta='"S/ 1,234.50"') + "\r\n"
        + ROW.format(cliente='"Tres\nCuatro"', venta="N/A") + "\r\n"
    )
    (tmp_path / "ventas.csv").write_text(text, encoding="utf-8")
    files = uploads_from_files(spark, str(tmp_path))
    rows = ingest.conform_upload_rows(files).orderBy("row_no").collect()
    assert [r.cliente for r in rows] == ["Uno, Dos", "Tres\nCuatro"]
    assert [float(r.venta) for r in rows] == [1234.5, 0.0]
    assert rows[0].filename == "ventas.csv" and rows[0].description == "Importado desde ventas.csv - Fila 1"
