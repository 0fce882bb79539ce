"""Jobs on one ledger: late files, appends that leave old data alone, repair, and clearing.

All customers and amounts are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

from tests.conftest import sf_dir
from tests.ledger_rows import ledger_from_csv
from ventana.operators.storage import repeated_lines
from ventana.plans import loading
from ventana.schema import LEDGER_COLUMNS
from ventana.sources.ledger_store import LedgerStore
from ventana.sources.tables import read_ledger

SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp_ntz, replace_data boolean, content string"


def _folder(name="ledger"):
    return tempfile.mkdtemp(prefix=f"ventana-test-{name}-")


def _file(number, customers, replace=False, name="a.csv"):
    return number, name, dt.datetime(2024, 1, 2) + dt.timedelta(number // 2), replace, "\n".join(["Cliente,Venta", *[f"{c},5" for c in customers]])


def _rows(df):
    return sorted(map(tuple, df.select("id", "cliente").collect()))


def test_files_in_any_order_and_batches_give_the_same_ledger(spark):
    files = [
        _file(1, "ab"), _file(2, "cd"), _file(3, "e", replace=True), _file(4, "fgh"), _file(5, "i", replace=True, name="b.txt"), _file(6, ""), _file(7, "jk"),
    ]
    start = ledger_from_csv(spark, "id,cliente\n7,old")
    want = [(12, "e"), (13, "f"), (14, "g"), (15, "h"), (16, "j"), (17, "k")]
    for seed in range(2):
        random.Random(seed).shuffle(files)
        store = LedgerStore(spark, _folder())
        for k in range(0, len(files), seed + 2):
            out = loading.apply_uploads(store, start, spark.createDataFrame(files[k : k + seed + 2], SCHEMA))
        assert _rows(out) == want
        again = loading.apply_uploads(store, start, spark.createDataFrame(files, SCHEMA))
        assert _rows(again) == want


def test_an_append_leaves_old_files_untouched(spark):
    root = _folder()
    store = LedgerStore(spark, root)
    loading.apply_uploads(store, ledger_from_csv(spark, "id,cliente\n7,old"), spark.createDataFrame([_file(1, "a")], SCHEMA))
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/**/*.parquet", recursive=True)}
    out = loading.apply_uploads(store, None, spark.createDataFrame([_file(2, "b")], SCHEMA))
    after = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/**/*.parquet", recursive=True)}
    assert _rows(out) == [(7, "old"), (8, "a"), (9, "b")]
    assert before.items() < after.items()


def test_a_changed_ledger_table_is_picked_up(spark):
    folder = _folder("tables")
    spark.createDataFrame([_file(1, "a")], SCHEMA).write.parquet(f"{folder}/csv_uploads.parquet")
    ledger_from_csv(spark, "id,cliente\n7,old").write.parquet(f"{folder}/invoice_ledger.parquet")
    assert _rows(loading.load_uploaded_files(spark, folder)) == [(7, "old"), (8, "a")]
    ledger_from_csv(spark, "id,cliente\n9,new").write.mode("append").parquet(f"{folder}/invoice_ledger.parquet")
    for _ in range(2):
        assert _rows(loading.load_uploaded_files(spark, folder)) == [(7, "old"), (9, "new"), (10, "a")]


def test_jobs_share_a_ledger(spark):
    folder, store = sf_dir("odd"), LedgerStore(spark, _folder())
    store.start_from(os.path.join(folder, "invoice_ledger.parquet"))
    loaded = loading.load_uploaded_files(spark, folder, store).count()
    repaired = loading.repair_ledger(spark, folder, store).count()
    assert repaired <= loaded
    now = dt.datetime(2025, 1, 1)
    assert loading.evolve_ledger_schema(spark, folder, now, store).where("uploaded_at IS NULL").count() == 0
    assert store.read().where("uploaded_at IS NULL").count() == 0
    assert loading.clear_ledger(spark, folder, store).first()[0] == repaired
    assert loading.clear_ledger(spark, folder, store).first()[0] == 0
    assert store.read().columns == LEDGER_COLUMNS
    # Files stay loaded, and ids go on where they ended.
    assert loading.load_uploaded_files(spark, folder, store).count() == 0
    largest = store.latest().last_id
    new = loading.apply_uploads(store, None, spark.createDataFrame([_file(-1, "z")], SCHEMA))
    assert _rows(new) == [(largest + 1, "z")]


def test_repeated_lines_keep_the_first_load(spark):
    ledger = ledger_from_csv(spark, """
id,filename,description,cliente,venta
5,a.csv,Fila 1,Alfa,10
3,a.csv,Fila 1,Alfa,10.0
4,a.csv,Fila 1,Alfa,11
6,a.csv,Fila 2,Alfa,10
7,a.csv,,Alfa,10
8,a.csv,,Alfa,10
9,a.csv,Fila 1,,10
10,a.csv,Fila 1,,10
""")
    loaded = {5: dt.datetime(2024, 1, 2), 3: None, 9: dt.datetime(2024, 1, 2), 10: dt.datetime(2024, 1, 1)}
    times = spark.createDataFrame(list(loaded.items()), "id long, t timestamp_ntz")
    ledger = ledger.drop("uploaded_at").join(times, "id", "left").withColumnRenamed("t", "uploaded_at")
    assert sorted(map(tuple, repeated_lines(ledger).collect())) == [(3, 5), (9, 10)]


def test_repair_fills_nulls_and_changes_nothing_again(spark):
    folder = sf_dir("sf0.001")
    ledger = read_ledger(spark, folder)
    store = LedgerStore(spark, _folder())
    store.start_from(os.path.join(folder, "invoice_ledger.parquet"))
    first = loading.repair_ledger(spark, folder, store)
    rows = {r.id: r for r in first.collect()}
    removed = spark.read.parquet(store.latest().base[0].replace("/ledger", "/removed")).collect()
    assert len(rows) + len(removed) == ledger.count() and all(r.kept_id in rows and r.id not in rows for r in removed)
    for old in ledger.collect():
        if old.id in rows:
            new = rows[old.id]
            assert None not in (new.client_name, new.client_type, new.executive, new.product, new.value)
            assert all(new[c] == old[c] for c in LEDGER_COLUMNS if old[c] is not None)
    assert sorted(map(tuple, loading.repair_ledger(spark, folder, store).collect()), key=str) == sorted(map(tuple, rows.values()), key=str)
