"""Reading the stored Parquet tables.

Every table lives in one folder as ``<folder>/<name>.parquet``.  The ledger is
always returned with the canonical 39-column schema (see ``ventana.schema``), so
operators can rely on names and types whatever wrote the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.schema import LEDGER_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform_ledger(df: DataFrame) -> DataFrame:
    """Project a stored ledger onto the canonical columns and types.

    Missing columns become typed nulls; the projection is a plain ``select`` so the
    scan still prunes to the columns a report really uses.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in LEDGER_FIELDS:
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``invoice_ledger`` table of a folder, with the canonical schema."""
    return conform_ledger(read_table(spark, tables_dir, "invoice_ledger"))


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``csv_uploads`` table: one row per uploaded file, content as text."""
    return read_table(spark, tables_dir, "csv_uploads")


def read_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``score_requests`` table: stored cross-sell scoring requests."""
    return read_table(spark, tables_dir, "score_requests")
