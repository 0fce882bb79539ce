"""Jobs that change the ledger: loading uploaded files, repair, clearing and schema changes.

Files are applied in (uploaded_at, file_id) order.  A file is loaded only when its
name ends in ``.csv`` and it has at least one good row; a replace file makes the
ledger its own rows alone, an append file adds its rows.  New ids continue from the
largest id ever used and are never reused after a replace.

Every job changes a ``LedgerStore`` by one atomic commit, so a job that stops half-way leaves
the ledger as it was.  Jobs that get the same store work on the same ledger.  Without one, each
works on a copy of its own that starts from the folder's ``invoice_ledger`` as it stands: when
that table changes, so does the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventana.operators import ingest
from ventana.operators.ingest import accepted_name, conform_with_reasons, load_report
from ventana.operators.storage import evolve_schema, fill_load_columns, repeated_lines
from ventana.session import session_state_dir, state_dir
from ventana.sources.fs import content_key
from ventana.sources.ledger_store import LedgerStore
from ventana.sources.tables import read_table, read_uploads, table_path


def ledger_store(spark: SparkSession, tables_dir: str, job: str = "ledger_store", session_only: bool = False) -> LedgerStore:
    """The store in which ``job`` keeps the ledger of a table folder, begun from its ``invoice_ledger``."""
    table = table_path(tables_dir, "invoice_ledger")
    folder = (session_state_dir if session_only else state_dir)(spark, job, tables_dir)
    store = LedgerStore(spark, f"{folder}/{content_key(spark, table)}")
    store.start_from(table)
    return store


def apply_uploads(store: LedgerStore, start: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Load the files of ``uploads`` that the store does not know yet and return its ledger.

    An empty store begins with ``start``.  Each file is parsed once; only its own rows are
    written.
    """
    if store.latest() is None:
        store.rewrite(start)
    pending = uploads.join(store.applied_files(), "file_id", "left_anti")
    if pending.select("file_id").isEmpty():
        return store.read()
    folder = store.new_folder()
    good = F.col("reject_reason").isNull().cast("long")
    typed = conform_with_reasons(pending).withColumn("seq", F.sum(good).over(Window.partitionBy("file_id").orderBy("row_no")))
    typed.write.parquet(f"{folder}/rows")
    counts = store.spark.read.parquet(f"{folder}/rows").groupBy("file_id").agg(F.count_if(F.col("reject_reason").isNull()).alias("n"))
    files = pending.select("file_id", F.col("uploaded_at").cast("timestamp_ntz"), "replace_data", accepted_name("file_name").alias("ok"))
    files = files.join(counts, "file_id", "left")
    loaded = F.when(F.col("ok"), F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n")
    files.select("file_id", "uploaded_at", "replace_data", loaded).write.parquet(f"{folder}/files")
    store.add_load(folder)
    return store.read()


def load_uploaded_files(spark: SparkSession, tables_dir: str, store: LedgerStore | None = None) -> DataFrame:
    """Run the upload job for a table folder and return the final ledger."""
    return apply_uploads(store or ledger_store(spark, tables_dir), None, read_uploads(spark, tables_dir))


def repair_ledger(spark: SparkSession, tables_dir: str, store: LedgerStore | None = None) -> DataFrame:
    """Take out lines that were loaded again and fill the load-time columns that old lines lack.

    The lines taken out are listed with the id of the line kept in ``removed`` beside the new
    ledger.  Running the job again changes nothing.
    """
    store = store or ledger_store(spark, tables_dir, "repaired_ledger")
    ledger, folder = store.read(), store.new_folder()
    repeated_lines(ledger).write.parquet(f"{folder}/removed")
    removed = spark.read.parquet(f"{folder}/removed").select("id")
    store.rewrite(fill_load_columns(ledger.join(removed, "id", "left_anti")), folder)
    return store.read()


def conform_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.conform_upload_rows(read_uploads(spark, tables_dir))


def upload_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_report(read_uploads(spark, tables_dir))


def check_uploaded_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.check_amounts(read_uploads(spark, tables_dir))


def check_upload_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.check_headers(read_uploads(spark, tables_dir))


def preview_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.preview(read_uploads(spark, tables_dir))


def seller_column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.seller_column_values(read_uploads(spark, tables_dir))


def clear_ledger(spark: SparkSession, tables_dir: str, store: LedgerStore | None = None) -> DataFrame:
    """Empty the ledger, keeping its schema, and report how many rows it held.

    Without a ``store``, the copy that is emptied lasts as long as the application: the first
    call reports the rows of ``invoice_ledger`` and the next one 0.
    """
    store = store or ledger_store(spark, tables_dir, "cleared_ledger", session_only=True)
    removed = store.read().count()
    if removed:
        store.rewrite(None)
    return spark.createDataFrame([(removed,)], "deleted_count bigint")


def evolve_ledger_schema(spark: SparkSession, tables_dir: str, now=None, store: LedgerStore | None = None) -> DataFrame:
    """Rewrite the ledger under the current schema; extra columns of the stored table are kept.

    ``now`` (default: the run time) fills a missing ``uploaded_at``; see
    ``ventana.operators.storage.evolve_schema``.
    """
    ledger = store.read() if store else read_table(spark, tables_dir, "invoice_ledger")
    store = store or ledger_store(spark, tables_dir, "evolved_ledger")
    commit = store.rewrite(evolve_schema(ledger, now))
    return spark.read.parquet(*commit.base)
