"""Build small ledgers from CSV text written in the tests (all values are made up)."""

from __future__ import annotations

import csv
import io
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ventana.schema import LEDGER_FIELDS, LEDGER_SCHEMA, MONEY


def ledger_from_csv(spark: SparkSession, text: str) -> DataFrame:
    """A ledger DataFrame from CSV text naming some ledger columns; empty cells are null."""
    reader = csv.DictReader(io.StringIO(text.strip()))
    rows = []
    for rec in reader:
        row = []
        for name, dtype in LEDGER_FIELDS:
            raw = rec.get(name)
            if raw is None or raw == "":
                row.append(None)
            elif name == "id":
                row.append(int(raw))
            elif dtype == MONEY:
                row.append(Decimal(raw))
            elif name == "value":
                row.append(float(raw))
            else:
                row.append(raw)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
