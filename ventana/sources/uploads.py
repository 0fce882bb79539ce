"""Parsing uploaded CSV files held in the ``csv_uploads`` table.

Each upload row carries a whole file as text.  A Python task only tokenises the
CSV (quoting, embedded commas and line breaks, a byte-order mark); every cell
comes out as raw text in a ``map<header, text>``.  Cleaning and typing then run
as Spark expressions (``ventana.functions.cleaning``), so the per-row Python is
limited to the tokeniser from the standard library.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventana.schema import EXPECTED_HEADERS, NA_TOKENS
from ventana.session import ship_package

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("header_len", T.IntegerType()),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    ]
)

ALIGNED_SCHEMA = T.StructType(
    [f for f in PARSED_SCHEMA.fields if f.name != "cells"]
    + [T.StructField("values", T.ArrayType(T.StringType()))]
)

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

BOM = "\ufeff"
#: The largest limit that the csv module takes on every platform; its default fails on long fields.
_LONGEST_FIELD = 2**31 - 1


def _reader(content: str):
    csv.field_size_limit(_LONGEST_FIELD)
    text = content[1:] if content.startswith(BOM) else content
    return csv.reader(io.StringIO(text, newline=""), skipinitialspace=True, strict=False)


def _header_names(record: list[str]) -> list[str]:
    return [name.lstrip(" ") for name in record]


# Rows per output frame of the tokeniser; keeps worker memory bounded for big files.
OUTPUT_ROWS_PER_FRAME = 20_000


def _frame(rows: list[tuple], aligned: bool) -> pd.DataFrame:
    cells_col = "values" if aligned else "cells"
    ids, names, times, row_nos, n_fields, header_lens, cells = zip(*rows)
    return pd.DataFrame(
        {
            "file_id": list(ids),
            "file_name": list(names),
            "uploaded_at": pd.Series(times, dtype="datetime64[ns]"),
            "row_no": list(row_nos),
            "n_fields": list(n_fields),
            "header_len": list(header_lens),
            cells_col: pd.Series(cells, dtype=object),
        },
        columns=["file_id", "file_name", "uploaded_at", "row_no", "n_fields", "header_len", cells_col],
    )


def _parse_batches(batches: Iterator[pd.DataFrame], aligned: bool = False, first: int | None = None) -> Iterator[pd.DataFrame]:
    """Tokenise every file of every batch into one output row per data row.

    With ``aligned`` the cells come as a list in the order of the expected headers
    (null where the file lacks the header) instead of a map by header name.  With ``first``
    a file is read only up to that row.  Output frames hold at most
    ``OUTPUT_ROWS_PER_FRAME`` rows.
    """
    pending: list[tuple] = []
    for batch in batches:
        for file_id, file_name, uploaded_at, content in zip(
            batch["file_id"], batch["file_name"], batch["uploaded_at"], batch["content"]
        ):
            reader = _reader(content or "")
            header = None
            row_no = 0
            for record in reader:
                if header is None:
                    header = _header_names(record)
                    continue
                if not record:
                    continue
                if row_no == first:
                    break
                row_no += 1
                cells: dict[str, str | None] = {}
                for i, name in enumerate(header):
                    if name not in cells:
                        cells[name] = record[i] if i < len(record) else None
                value = [cells.get(name) for name in EXPECTED_HEADERS] if aligned else cells
                pending.append((int(file_id), file_name, uploaded_at, row_no, len(record), len(header), value))
                if len(pending) >= OUTPUT_ROWS_PER_FRAME:
                    yield _frame(pending, aligned)
                    pending = []
    if pending:
        yield _frame(pending, aligned)


def _header_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read only the first CSV record of each file."""
    for batch in batches:
        ids, headers = [], []
        for file_id, content in zip(batch["file_id"], batch["content"]):
            first = next(_reader(content or ""), [])
            ids.append(int(file_id))
            headers.append(_header_names(first))
        yield pd.DataFrame({"file_id": ids, "header": headers}, columns=["file_id", "header"])


def spread_files(uploads: DataFrame) -> DataFrame:
    """Spread the files over the cluster's task slots when the table has fewer
    partitions than slots (a small upload table is often a single Parquet row group).
    A file is always tokenised whole by one task: quoted line breaks make a CSV file
    impossible to split before it is read."""
    slots = uploads.sparkSession.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() < slots:
        return uploads.repartition(slots, "file_id")
    return uploads


def tokenize_uploads(uploads: DataFrame, aligned: bool = False, first: int | None = None) -> DataFrame:
    """One row per data row of every file: ``file_id``, ``file_name``, ``uploaded_at``,
    1-based ``row_no``, the number of fields read, the header length and the raw cells:
    by header name (``cells``), or with ``aligned`` as ``values`` in the order of the
    29 expected headers (extra headers dropped).  ``first`` stops each file at that row."""
    ship_package(uploads.sparkSession)
    files = uploads.select(
        "file_id", "file_name", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"), "content"
    )
    parse = partial(_parse_batches, aligned=aligned, first=first)
    return spread_files(files).mapInPandas(parse, ALIGNED_SCHEMA if aligned else PARSED_SCHEMA)


def upload_headers(uploads: DataFrame) -> DataFrame:
    """One row per file with its header names (byte-order mark and leading spaces removed)."""
    ship_package(uploads.sparkSession)
    return uploads.select("file_id", "content").mapInPandas(_header_batches, HEADER_SCHEMA)


def na_to_null(c: Column) -> Column:
    """A cell equal to an NA token becomes null."""
    return F.when(~c.isin(*NA_TOKENS), c)


def expected_headers() -> Column:
    return F.array(*[F.lit(h) for h in EXPECTED_HEADERS])


def uploads_from_files(spark, path: str, replace: bool = False) -> DataFrame:
    """Read CSV files from storage as upload rows (one row per file, whole text).

    ``path`` may be a folder or a glob.  The result has the ``csv_uploads`` layout, so
    files read from storage go through the same tokeniser, cleaning and load job:
    ``file_id`` is a stable hash of the path, ``uploaded_at`` the file's modification
    time, and ``replace_data`` the given mode for every file.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
        F.lit(replace).alias("replace_data"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )
