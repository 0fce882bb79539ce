"""Data-quality profiles of the ledger: completeness, dates and customer-type columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventana.functions.columns import distinct_estimate, is_non_empty, not_blank, pos, round_double, sum0
from ventana.operators.ranking import attach_scalars, top_k
from ventana.schema import LEDGER_SCHEMA

DEFAULT_PROFILE_COLUMNS = ["cliente", "venta", "mb"]
TYPE_DIMENSIONS = ["tipo_cliente", "tipo_de_cliente"]


def completeness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per listed column: rows, non-null rows, stored type and nullability.

    One aggregate computes every count in a single scan; the per-column rows are then
    unpivoted with ``stack``.
    """
    columns = columns or DEFAULT_PROFILE_COLUMNS
    fields = {f.name: f for f in LEDGER_SCHEMA.fields}
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        field = fields.get(c)
        dtype = (field.dataType if field else df.schema[c].dataType).simpleString()
        nullable = field.nullable if field else True
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"nn_{i}").alias("non_null"),
                F.lit(dtype).alias("data_type"),
                F.lit(nullable).alias("nullable"),
            )
        )
    return wide.select("total_rows", F.inline(F.array(*parts))).select(
        "column_name", "total_rows", "non_null", "data_type", "nullable"
    )


def sample_rows(df: DataFrame, n: int = 3, require_cliente: bool = True) -> DataFrame:
    """The first ``n`` rows by id (only rows naming a customer when asked) with the
    ledger row count on each."""
    rows = df.filter(F.col("cliente").isNotNull()) if require_cliente else df
    first = top_k(rows.select("id", "fecha", "cliente", "factura", "articulo", "venta", "mb"), [F.col("id").asc()], n)
    total = df.agg(F.count(F.lit(1)).alias("total_count"))
    return attach_scalars(first, total).orderBy("id")


def date_coverage(df: DataFrame) -> DataFrame:
    """Sale-date coverage on rows naming a customer."""
    return df.filter(not_blank("cliente")).agg(
        F.count(F.lit(1)).alias("total_clientes"),
        F.count_distinct("fecha").alias("fechas_unicas"),
        F.min("fecha").alias("fecha_min"),
        F.max("fecha").alias("fecha_max"),
        F.count_if(is_non_empty("fecha")).alias("fechas_validas"),
    )


def date_formats(df: DataFrame, limit: int = 20) -> DataFrame:
    """Shapes of the first ``limit`` distinct date texts: length, separators and, per
    length, a count and the first three examples."""
    first = top_k(df.filter(is_non_empty("fecha")).select("fecha").distinct(), [F.col("fecha").asc()], limit)
    by_len = Window.partitionBy("length").orderBy("fecha")
    whole = by_len.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = first.withColumn("length", F.length("fecha").cast("int"))
    out = out.withColumn("_pos", F.row_number().over(by_len)).withColumn(
        "length_count", F.count(F.lit(1)).over(whole)
    )
    out = out.withColumn(
        "length_examples",
        F.slice(F.array_sort(F.collect_list(F.struct("fecha")).over(whole)), 1, 3),
    )
    return out.orderBy("fecha").select(
        "fecha",
        "length",
        F.col("fecha").contains("-").alias("contains_dash"),
        F.col("fecha").contains("/").alias("contains_slash"),
        F.col("fecha").rlike("^[0-9]").alias("starts_with_digit"),
        "length_count",
        F.transform("length_examples", lambda s: s["fecha"]).alias("length_examples"),
    )


def first_purchases(df: DataFrame, limit: int = 10) -> DataFrame:
    """Customers with the earliest first-purchase date texts, with month probes."""
    g = (
        df.filter(F.col("cliente").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("cliente")
        .agg(F.min("fecha").alias("primera_compra"), F.count(F.lit(1)).alias("total_registros"))
    )
    top = top_k(g, [F.col("primera_compra").asc(), F.col("cliente").asc()], limit, rank_col="_rank")
    t = F.col("primera_compra")
    return top.orderBy("_rank").select(
        "cliente",
        "primera_compra",
        "total_registros",
        F.substring(t, 1, 7).alias("first7"),
        F.when(t.contains("-"), F.array_join(F.slice(F.split(t, "-"), 1, 2), "-")).alias("dash_parts"),
        F.when(t.contains("/"), F.array_join(F.slice(F.split(t, "/"), 1, 2), "/")).alias("slash_parts"),
    )


def busiest_dates(df: DataFrame, limit: int = 10) -> DataFrame:
    """Date texts (exact) with the most ledger rows."""
    g = df.filter(is_non_empty("fecha")).groupBy("fecha").agg(F.count(F.lit(1)).alias("registros"))
    return top_k(g, [F.col("registros").desc(), F.col("fecha").asc()], limit).orderBy(
        F.col("registros").desc(), F.col("fecha").asc()
    )


def _dimension_rows(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """One row per (ledger row, dimension) with the dimension's stored value."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    return df.select("cliente", "venta", F.inline(pairs)).filter(not_blank("value"))


def dimension_profile(df: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Per customer-type column and stored value: rows, distinct customers and
    credit-free sales."""
    rows = _dimension_rows(df, dimensions or TYPE_DIMENSIONS)
    return (
        rows.groupBy("dimension", "value")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.count_distinct("cliente").alias("clientes_unicos"),
            round_double(sum0(pos("venta")), 2).alias("total_ventas"),
        )
        .orderBy(F.col("dimension").asc(), F.col("total_ventas").desc(), F.col("value").asc())
    )


def dimension_profile_approx(df: DataFrame, dimensions: list[str] | None = None, lg_config_k: int = 12) -> DataFrame:
    """``dimension_profile`` with distinct customers estimated by HLL sketches (exact
    while small, 1.6% standard error at ``lg_config_k`` 12)."""
    rows = _dimension_rows(df, dimensions or TYPE_DIMENSIONS)
    return rows.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("double").alias("registros"),
        sum0(pos("venta")).cast("double").alias("total_ventas"),
        distinct_estimate("cliente", lg_config_k).alias("clientes_unicos"),
    )


def dimension_coverage(df: DataFrame, column: str = "tipo_cliente") -> DataFrame:
    """Rows, distinct and non-null values of a segment column, and rows with sales."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(column).alias("distinct_tipos"),
        F.count(F.col(column)).alias("non_null_tipos"),
        F.count(F.col("venta")).alias("non_null_ventas"),
    )


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
