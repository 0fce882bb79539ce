"""Browsing and searching the ledger, and the list of sales reps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventana.functions.columns import contains_pattern, not_blank
from ventana.operators.ranking import attach_scalars
from ventana.operators.summary import REP_PLACEHOLDERS
from ventana.schema import LEDGER_COLUMNS, MEASURE_COLUMNS


def iso_text(ts: Column | str) -> Column:
    """A timestamp as ISO text 'YYYY-MM-DDTHH:MM:SS', with microseconds only if non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.date_format(c, "SSSSSS")
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        micros == "000000", base
    ).otherwise(F.concat(base, F.lit("."), micros))


def _page(rows: DataFrame, limit: int, offset: int) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in id order (a distributed take-ordered)."""
    ordered = rows.orderBy(F.col("id").asc())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def _zero_as_null(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c)).alias(c)


BROWSE_COLUMNS = [
    "id", "client_name", "client_type", "executive", "product", "value", "date", "description",
    "cliente", "factura", "venta", "fecha", "comercial", "categoria",
]


def browse(df: DataFrame, limit: int = 100, offset: int = 0, all_fields: bool = False) -> DataFrame:
    """One page of ledger rows in id order with the total row count: the compact column
    set, or all 39 columns with ``all_fields``.  A measure equal to 0 comes out as null
    and timestamps as ISO text."""
    if all_fields:
        cols = [
            iso_text(c).alias(c) if c in ("uploaded_at", "date")
            else _zero_as_null(c) if c in MEASURE_COLUMNS else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    else:
        cols = [
            "id", "client_name", "client_type", "executive", "product", "value",
            iso_text("date").alias("date"), "description", "cliente", "factura",
            _zero_as_null("venta"), "fecha", "comercial", "categoria",
        ]
    page = _page(df, limit, offset).select(*cols)
    total = df.agg(F.count(F.lit(1)).alias("total_count"))
    return attach_scalars(page, total).orderBy("id")


def _contains_pattern(col: str, text: str | None) -> Column | None:
    if text is None or text == "":
        return None
    return F.ilike(F.col(col), contains_pattern(F.lit(text)))


def search(
    df: DataFrame,
    cliente: str | None = None,
    factura: str | None = None,
    fecha_desde: str | None = None,
    fecha_hasta: str | None = None,
    comercial: str | None = None,
    categoria: str | None = None,
    proveedor: str | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Filter the ledger (case-insensitive contains, '%' and '_' stay wildcards; an
    inclusive text range on fecha), then return one page in id order with the match
    count.  A null filtered column fails its filter."""
    conds = [
        _contains_pattern("cliente", cliente),
        _contains_pattern("factura", factura),
        _contains_pattern("comercial", comercial),
        _contains_pattern("categoria", categoria),
        _contains_pattern("proveedor", proveedor),
        (F.col("fecha") >= F.lit(fecha_desde)) if fecha_desde else None,
        (F.col("fecha") <= F.lit(fecha_hasta)) if fecha_hasta else None,
    ]
    rows = df
    for c in conds:
        if c is not None:
            rows = rows.filter(c)
    page = _page(rows, limit, offset).select(
        "id", "cliente", "factura", "fecha", _zero_as_null("venta"), "comercial", "categoria",
        "proveedor", "articulo", _zero_as_null("cantidad"), "um",
    )
    total = rows.agg(F.count(F.lit(1)).alias("total_count"))
    return attach_scalars(page, total).orderBy("id")


def sales_reps(df: DataFrame) -> DataFrame:
    """Distinct sales reps as stored (untrimmed), without blanks and placeholders."""
    c = F.col("comercial")
    return (
        df.filter(not_blank("comercial") & ~c.isin(*REP_PLACEHOLDERS))
        .select("comercial")
        .distinct()
        .orderBy("comercial")
    )
