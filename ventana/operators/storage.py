"""Schema evolution and repair of stored ledger rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventana.functions.cleaning import clean_text, parse_date
from ventana.functions.columns import row_digest
from ventana.schema import (
    CLIENT_NAME_DEFAULT,
    CLIENT_TYPE_DEFAULT,
    CSV_HEADER_TO_COLUMN,
    EXECUTIVE_DEFAULT,
    LEDGER_FIELDS,
    PRODUCT_DEFAULT,
)


def evolve_schema(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Rows stored under an older schema, brought to the 39 current columns.

    Missing columns are added as typed nulls, present ones are cast to the ledger
    types, a null ``uploaded_at`` becomes ``now``; extra stored columns are kept after
    the 39.  Applying it twice with the same ``now`` gives the same rows.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    now_lit = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    present = set(df.columns)
    cols = []
    for name, dtype in LEDGER_FIELDS:
        c = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        if name == "uploaded_at":
            c = F.coalesce(c, now_lit)
        cols.append(c.alias(name))
    known = {n for n, _ in LEDGER_FIELDS}
    extras = [F.col(c) for c in df.columns if c not in known]
    return df.select(*cols, *extras)


def repeated_lines(df: DataFrame) -> DataFrame:
    """Lines that are another one loaded again, with the line that stays: (id, kept_id).

    Such lines name the same file and row and agree in all 29 uploaded columns, null being a
    value.  The one loaded first stays, those without a load time last, then the smallest id.
    Lines are compared by a digest, so only a few bytes of each are shuffled.
    """
    lines = df.where("filename IS NOT NULL AND description IS NOT NULL")
    digest = row_digest("filename", "description", *[c for _, c in CSV_HEADER_TO_COLUMN])
    lines = lines.select(digest.alias("line"), F.struct(F.col("uploaded_at").isNull().alias("unknown"), "uploaded_at", "id").alias("age"))
    first = lines.groupBy("line").agg(F.min("age").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = lines.join(first, "line").where("age.id != first.id")
    return again.select(F.col("age.id").alias("id"), F.col("first.id").alias("kept_id"))


def fill_load_columns(df: DataFrame) -> DataFrame:
    """The load-time copies, value and date where they are null, as a load would have set them."""
    filled = {
        "client_name": clean_text("cliente", CLIENT_NAME_DEFAULT),
        "client_type": clean_text("tipo_de_cliente", CLIENT_TYPE_DEFAULT),
        "executive": clean_text("comercial", EXECUTIVE_DEFAULT),
        "product": clean_text("articulo", PRODUCT_DEFAULT),
        "value": F.coalesce(F.col("venta").cast("double"), F.lit(0.0)),
        "date": parse_date("fecha", F.col("uploaded_at")),
    }
    return df.withColumns({name: F.coalesce(F.col(name), value) for name, value in filled.items()})
