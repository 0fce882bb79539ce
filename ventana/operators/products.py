"""Product reports: best sellers, comparison, monthly trends, rotation and Pareto classes.

``articulo`` is the product name and is output as ``producto``.  Every ordering
ends with the group keys (ascending, nulls last) so results are deterministic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import month_key_strict
from ventana.functions.columns import distinct_estimate, div_half_up, is_non_empty, not_blank, round_double, sum0
from ventana.operators.ranking import (
    TOP_K_IN_ONE_TASK,
    attach_scalars,
    materialize,
    rank_with_running_sums,
    top_k,
)

SIN_CATEGORIA = "Sin categoría"
SIN_PROVEEDOR = "Sin proveedor"


def _keys_order(*keys: str):
    return [F.col(k).asc_nulls_last() for k in keys]


# ---------------------------------------------------------------------------
# Best sellers
# ---------------------------------------------------------------------------

def top_products(df: DataFrame, limit: int = 6) -> DataFrame:
    """Best-selling products over positive sale lines only (credit notes and zero lines
    are left out).  ``cantidad`` is the number of lines, not the quantity sold."""
    g = (
        df.filter(F.col("articulo").isNotNull() & (F.col("venta") > 0))
        .groupBy("articulo")
        .agg(
            F.sum("venta").alias("total_ventas"),
            sum0("mb").alias("total_margen"),
            F.count(F.lit(1)).alias("cantidad"),
            F.avg("venta").cast("double").alias("promedio_venta"),
        )
    )
    out = top_k(g, [F.col("total_ventas").desc(), F.col("articulo").asc()], limit)
    return out.select(
        F.col("articulo").alias("producto"), "total_ventas", "total_margen", "cantidad", "promedio_venta"
    ).orderBy(F.col("total_ventas").desc(), F.col("producto").asc())


# ---------------------------------------------------------------------------
# Comparison
# ---------------------------------------------------------------------------

def product_comparison_ranked(df: DataFrame, limit: int = 10, min_sales: float = 100) -> DataFrame:
    """The comparison rows with their 1-based position ``rank`` (see ``product_comparison``)."""
    g = (
        df.filter(not_blank("articulo") & (F.col("articulo") != "N/A") & (F.col("venta") > 0))
        .groupBy("articulo", "categoria", "proveedor")
        .agg(
            F.sum("venta").alias("_s"),
            F.sum("mb").alias("_m"),
            F.sum("cantidad").alias("_q"),
            F.count_distinct("factura").alias("num_facturas"),
            F.count_distinct("cliente").alias("num_clientes"),
        )
        .filter(F.col("_s") > F.lit(Decimal(str(min_sales))))
    )
    order = [F.col("_s").desc()] + _keys_order("articulo", "categoria", "proveedor")
    top = top_k(g, order, limit, rank_col="rank")
    return top.select(
        "rank",
        F.col("articulo").alias("producto"),
        F.coalesce("categoria", F.lit(SIN_CATEGORIA)).alias("categoria"),
        F.coalesce("proveedor", F.lit(SIN_PROVEEDOR)).alias("proveedor"),
        round_double("_s", 2).alias("total_ventas"),
        F.coalesce(round_double("_m", 2), F.lit(0.0)).alias("total_margen"),
        F.coalesce(round_double("_q", 2), F.lit(0.0)).alias("cantidad_total"),
        "num_facturas",
        "num_clientes",
    )


def product_comparison(df: DataFrame, limit: int = 10, min_sales: float = 100) -> DataFrame:
    """Top products per (product, category, supplier) by sales over positive lines, with
    margin, quantity and distinct invoices and customers; groups selling no more than
    ``min_sales`` are left out.  Nulls are labelled after grouping."""
    return product_comparison_ranked(df, limit, min_sales).orderBy("rank").drop("rank")


def product_comparison_stats(comparison_ranked: DataFrame, top: int = 8) -> DataFrame:
    """Summary of the first ``top`` comparison rows: totals, best product and the
    unweighted mean margin ratio."""
    rows = comparison_ranked.filter(F.col("rank") <= top)
    ratio = F.when(F.col("total_ventas") != 0, F.col("total_margen") / F.col("total_ventas"))
    return rows.agg(
        F.count(F.lit(1)).alias("productos"),
        F.coalesce(F.sum(F.col("total_ventas").cast("decimal(25,2)")), F.lit(0)).cast("double").alias("total_ventas"),
        F.coalesce(F.sum(F.col("total_margen").cast("decimal(25,2)")), F.lit(0)).cast("double").alias("total_margen"),
        F.min_by("producto", "rank").alias("mejor_producto"),
        F.coalesce(F.round(F.avg(F.coalesce(ratio, F.lit(0.0))) * 100, 1), F.lit(0.0)).alias("margen_promedio"),
    )


# ---------------------------------------------------------------------------
# Monthly trends of the top products
# ---------------------------------------------------------------------------

def _trend_rows(df: DataFrame) -> DataFrame:
    return df.filter(not_blank("articulo") & F.col("fecha").isNotNull() & (F.col("venta") > 0))


def trend_top_products(df: DataFrame, top: int = 6) -> DataFrame:
    """The ``top`` products by sales among dated positive lines, with ``position`` 1..top."""
    g = _trend_rows(df).groupBy("articulo").agg(F.sum("venta").alias("_s"))
    return top_k(g, [F.col("_s").desc(), F.col("articulo").asc()], top, rank_col="position").select(
        "articulo", "position"
    )


def product_trends_with_position(df: DataFrame, top: int = 6) -> DataFrame:
    rows = _trend_rows(df)
    leaders = trend_top_products(df, top)  # at most ``top`` rows: safe to broadcast
    picked = rows.join(F.broadcast(leaders), on="articulo", how="inner")
    return picked.groupBy("articulo", "position", month_key_strict("fecha").alias("mes")).agg(
        F.sum("venta").alias("ventas_mes"), F.count_distinct("factura").alias("facturas_mes")
    )


def product_trends(df: DataFrame, top: int = 6) -> DataFrame:
    """Monthly sales and distinct invoices of the top products.  The month is read from
    two-digit-field dates only (``YYYY-MM-DD`` or ``DD/MM/YYYY``); other shapes land in
    the fallback month '2024-01'."""
    t = product_trends_with_position(df, top)
    return t.select(F.col("articulo").alias("producto"), "mes", "ventas_mes", "facturas_mes").orderBy(
        F.col("mes").asc(), F.col("ventas_mes").desc(), F.col("producto").asc()
    )


def product_trend_matrix(df: DataFrame, top: int = 6) -> DataFrame:
    """Month-by-product sales matrix: one row per month, column ``p<i>`` for the i-th
    top product (null where it sold nothing), plus the product names by position.

    The pivot is written as ``sum(when(position = i))`` so the schema does not depend
    on the data and no product names have to be collected first.
    """
    t = product_trends_with_position(df, top)
    cells = [
        F.sum(F.when(F.col("position") == i, F.col("ventas_mes"))).cast("double").alias(f"p{i}")
        for i in range(1, top + 1)
    ]
    matrix = t.groupBy("mes").agg(*cells)
    leaders = trend_top_products(df, top)
    names = leaders.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "articulo"))), lambda s: s["articulo"]
        ).alias("names_by_position")
    )
    return attach_scalars(matrix, names).orderBy("mes")


# ---------------------------------------------------------------------------
# Rotation speed
# ---------------------------------------------------------------------------

def product_rotation_ranked(df: DataFrame, limit: int = 10, min_sales: float = 500) -> DataFrame:
    """Rotation rows with their 1-based position ``rank`` (see ``product_rotation``)."""
    dated = is_non_empty("fecha")
    g = (
        df.filter(is_non_empty("articulo") & (F.col("cantidad") > 0) & (F.col("venta") > 0))
        .groupBy("articulo", "categoria", "proveedor")
        .agg(
            F.sum("venta").alias("_s"),
            F.sum("cantidad").alias("_q"),
            F.count_distinct("factura").alias("total_facturas"),
            F.count_distinct("cliente").alias("clientes_unicos"),
            F.count_distinct(F.when(dated, F.substring("fecha", 1, 7))).alias("meses_activos"),
            F.count_distinct(F.when(dated, F.substring("fecha", 1, 10))).alias("_days"),
        )
        .filter(F.col("_s") > F.lit(Decimal(str(min_sales))))
    )
    r = div_half_up("total_facturas", "meses_activos", 2, as_double=False)
    c = div_half_up("clientes_unicos", "meses_activos", 2, as_double=False)
    fm = div_half_up(F.col("total_facturas") * 30, "_days", 2, as_double=False)
    g = g.withColumns({"_r": r, "_c": c, "_fm": fm})
    v = F.col("_r") * F.lit(Decimal("0.6")) + F.col("_c") * F.lit(Decimal("0.4"))
    fm_share = F.least(F.col("_fm") * F.lit(Decimal("0.1")), F.lit(Decimal(1)))
    score = F.col("_r") * F.lit(Decimal("0.4")) + F.col("_c") * F.lit(Decimal("0.3")) + fm_share * F.lit(Decimal("0.3"))
    g = g.withColumns(
        {
            "_v": v,
            "velocidad_rotacion": round_double(v, 2),
            "ventas_totales": F.round("_s", 0).cast("long"),
            "cantidad_total": F.round("_q", 0).cast("long"),
            "score_eficiencia": round_double(score, 2),
        }
    ).filter(F.col("velocidad_rotacion") > 0)
    order = [F.col("velocidad_rotacion").desc(), F.col("ventas_totales").desc()] + _keys_order(
        "articulo", "categoria", "proveedor"
    )
    top = top_k(g, order, limit, rank_col="rank")
    return top.select(
        "rank",
        F.col("articulo").alias("producto"),
        F.coalesce("categoria", F.lit(SIN_CATEGORIA)).alias("categoria"),
        F.coalesce("proveedor", F.lit(SIN_PROVEEDOR)).alias("proveedor"),
        "total_facturas",
        "clientes_unicos",
        "meses_activos",
        "cantidad_total",
        "ventas_totales",
        F.col("_r").cast("double").alias("rotacion_por_mes"),
        F.col("_c").cast("double").alias("clientes_por_mes"),
        F.col("_fm").cast("double").alias("frecuencia_mensual"),
        div_half_up("_s", F.greatest(F.col("total_facturas"), F.lit(1)), 2).alias("venta_promedio_transaccion"),
        "velocidad_rotacion",
        F.when(F.col("_v") >= 6, "Rápida").when(F.col("_v") >= 3, "Media").otherwise("Lenta").alias(
            "categoria_rotacion"
        ),
        "score_eficiencia",
    )


def product_rotation(df: DataFrame, limit: int = 10, min_sales: float = 500) -> DataFrame:
    """Product turnover over positive lines with a positive quantity: invoices and
    customers per active month (months and days read from the first 7 and 10
    characters of the date text), a weighted speed ``0.6·R + 0.4·C`` with its band
    (Rápida ≥ 6, Media ≥ 3, else Lenta, on the unrounded speed) and an efficiency
    score; products selling no more than ``min_sales`` are left out."""
    return product_rotation_ranked(df, limit, min_sales).orderBy("rank").drop("rank")


def product_rotation_stats(rotation_ranked: DataFrame) -> DataFrame:
    """Counts and shares of fast, medium and slow products among the rotation rows."""
    band = F.col("categoria_rotacion")
    agg = rotation_ranked.agg(
        F.count(F.lit(1)).alias("total_productos"),
        F.count_if(band == "Rápida").alias("productos_rapidos"),
        F.count_if(band == "Media").alias("productos_medios"),
        F.count_if(band == "Lenta").alias("productos_lentos"),
        F.coalesce(F.sum(F.col("velocidad_rotacion").cast("decimal(25,2)")), F.lit(0)).alias("_vsum"),
        F.min_by("producto", "rank").alias("producto_mas_rapido"),
    )
    n = F.col("total_productos")
    return agg.select(
        "total_productos",
        "productos_rapidos",
        "productos_medios",
        "productos_lentos",
        div_half_up(F.col("productos_rapidos") * 100, n, 1).alias("rapida_pct"),
        div_half_up(F.col("productos_medios") * 100, n, 1).alias("media_pct"),
        div_half_up(F.col("productos_lentos") * 100, n, 1).alias("lenta_pct"),
        div_half_up("_vsum", n, 2).alias("velocidad_promedio"),
        "producto_mas_rapido",
    )


# ---------------------------------------------------------------------------
# Pareto classes
# ---------------------------------------------------------------------------

PARETO_COLUMNS = [
    "ranking", "producto", "categoria", "total_ventas", "total_cantidad", "total_margen",
    "participacion_individual", "participacion_acumulada", "total_productos", "categoria_pareto", "es_top_80",
]


def pareto_groups(df: DataFrame) -> DataFrame:
    """Net sales, quantity and margin per (product, category); credit notes net out and
    only groups with positive net sales are kept."""
    return (
        df.filter(is_non_empty("articulo"))
        .groupBy("articulo", "categoria")
        .agg(
            sum0("venta").alias("total_ventas"),
            sum0("cantidad").alias("total_cantidad"),
            sum0("mb").alias("total_margen"),
        )
        .filter(F.col("total_ventas") > 0)
    )


def _pareto_order():
    return [F.col("total_ventas").desc()] + _keys_order("articulo", "categoria")


def _pareto_finish(ranked: DataFrame, totals: DataFrame) -> DataFrame:
    out = attach_scalars(ranked, totals)
    cumulative = div_half_up(F.col("running_total_ventas") * 100, "_t", 2, as_double=False)
    out = out.withColumn("_cum", cumulative)
    return out.select(
        F.col("ranking").cast("long").alias("ranking"),
        F.col("articulo").alias("producto"),
        F.coalesce("categoria", F.lit(SIN_CATEGORIA)).alias("categoria"),
        "total_ventas",
        "total_cantidad",
        "total_margen",
        div_half_up(F.col("total_ventas") * 100, "_t", 2).alias("participacion_individual"),
        F.col("_cum").cast("double").alias("participacion_acumulada"),
        "total_productos",
        F.when(F.col("_cum") <= 80, "Top 80%").when(F.col("_cum") <= 95, "Medio 15%").otherwise("Bottom 5%").alias(
            "categoria_pareto"
        ),
        (F.col("_cum") <= 80).alias("es_top_80"),
    )


def _pareto_totals(groups: DataFrame) -> DataFrame:
    return groups.agg(F.sum("total_ventas").alias("_t"), F.count(F.lit(1)).alias("total_productos"))


def pareto(df: DataFrame, limit: int = 200) -> DataFrame:
    """Pareto (80/15/5) classes of products by net sales, for the leading ``limit``
    products.  Shares and the product count are over all products; the class comes from
    the rounded cumulative share (≤ 80 'Top 80%', ≤ 95 'Medio 15%', else 'Bottom 5%').

    The top rows are cut with a distributed take-ordered before any window, so the
    running sum only ever sees ``limit`` rows.
    """
    if limit > TOP_K_IN_ONE_TASK:
        return pareto_full(df).filter(F.col("ranking") <= limit).orderBy("ranking")
    groups = materialize(pareto_groups(df))
    top = top_k(groups, _pareto_order(), limit)
    w = Window.orderBy(*_pareto_order())
    ranked = top.withColumn("ranking", F.row_number().over(w)).withColumn(
        "running_total_ventas", F.sum("total_ventas").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return _pareto_finish(ranked, _pareto_totals(groups)).orderBy("ranking")


def pareto_full(df: DataFrame) -> DataFrame:
    """Pareto classes and cumulative shares for every product with positive net sales.

    No cut-off, so the cumulative sum uses range partitions with per-partition offsets
    instead of a single-partition window.
    """
    ranked = rank_with_running_sums(pareto_groups(df), _pareto_order(), ["total_ventas"])
    return _pareto_finish(ranked, _pareto_totals(ranked))


def pareto_stats(pareto_rows: DataFrame) -> DataFrame:
    """Pareto summary over the returned rows: product count (all products), top-80% rows
    counted within the returned rows only, and whether they are at most 30% of products."""
    agg = pareto_rows.agg(
        F.coalesce(F.max("total_productos"), F.lit(0)).cast("long").alias("total_productos"),
        F.count_if(F.col("es_top_80")).alias("productos_top_80"),
    )
    return agg.select(
        "total_productos",
        "productos_top_80",
        div_half_up(F.col("productos_top_80") * 100, "total_productos", 1).alias("porcentaje_productos_top_80"),
        (F.col("productos_top_80") <= F.col("total_productos") * F.lit(Decimal("0.3"))).alias("cumple_regla_80_20"),
    )


def product_comparison_approx(df: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Every (product, category, supplier) group with positive lines: exact sales and
    margin, and distinct invoices and customers estimated with HLL sketches (exact while
    small).  No ranking and no limit, so nothing funnels into one task."""
    rows = df.filter(not_blank("articulo") & (F.col("articulo") != "N/A") & (F.col("venta") > 0))

    return rows.groupBy("articulo", "categoria", "proveedor").agg(
        F.sum("venta").cast("double").alias("total_ventas"),
        F.coalesce(F.sum("mb"), F.lit(0)).cast("double").alias("total_margen"),
        distinct_estimate("factura", lg_config_k).alias("num_facturas"),
        distinct_estimate("cliente", lg_config_k).alias("num_clientes"),
    )


def supplier_margin(df: DataFrame) -> DataFrame:
    """Per supplier and product category as stored (null labelled after grouping): lines,
    net sales and margin with credit notes netted, margin percentage, and the share of
    all net sales; groups with no positive net sales are left out."""
    g = (
        df.groupBy("proveedor", "categoria")
        .agg(F.count(F.lit(1)).alias("lineas"), sum0("venta").alias("_s"), sum0("mb").alias("_g"))
        .filter(F.col("_s") > 0)
    )
    g = materialize(g)
    total = g.agg(F.sum("_s").alias("_t"))
    out = attach_scalars(g, total)
    return out.select(
        F.coalesce("proveedor", F.lit(SIN_PROVEEDOR)).alias("proveedor"),
        F.coalesce("categoria", F.lit(SIN_CATEGORIA)).alias("categoria"),
        "lineas",
        round_double("_s", 2).alias("ventas_netas"),
        round_double("_g", 2).alias("margen_neto"),
        div_half_up(F.col("_g") * 100, "_s", 2).alias("margen_porcentaje"),
        div_half_up(F.col("_s") * 100, "_t", 2).alias("participacion"),
        F.col("_s").alias("_order"),
        F.col("proveedor").alias("_p"),
        F.col("categoria").alias("_c"),
    ).orderBy(F.col("_order").desc(), F.col("_p").asc_nulls_last(), F.col("_c").asc_nulls_last()).drop(
        "_order", "_p", "_c"
    )
