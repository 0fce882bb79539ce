"""Customer reports: segments, frequency, rankings, type shares and acquisition.

Customer names are compared exactly as stored (case and trailing spaces make
different customers).  Null group keys are their own group and are labelled
after grouping, unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import month_key_lenient, parse_date
from ventana.functions.columns import div_half_up, is_non_empty, not_blank, pos, round_double, sum0
from ventana.operators.ranking import attach_scalars, materialize, rank_with_running_sums, top_k

SIN_CATEGORIA = "Sin categoría"
SIN_TIPO = "Sin tipo"


def _asc(*keys: str):
    return [F.col(k).asc_nulls_last() for k in keys]


# ---------------------------------------------------------------------------
# Segments and frequency
# ---------------------------------------------------------------------------

def customer_segments(df: DataFrame, limit: int = 20) -> DataFrame:
    """Segments by (product category, customer type): distinct customers and signed sales."""
    g = (
        df.filter(is_non_empty("cliente"))
        .groupBy("categoria", "tipo_de_cliente")
        .agg(
            F.count_distinct("cliente").alias("cantidad_clientes"),
            F.coalesce(round_double(F.sum("venta"), 2), F.lit(0.0)).alias("total_ventas"),
        )
    )
    order = [F.col("total_ventas").desc()] + _asc("categoria", "tipo_de_cliente")
    top = top_k(g, order, limit, rank_col="_rank")
    return top.orderBy("_rank").select(
        F.coalesce("categoria", F.lit(SIN_CATEGORIA)).alias("categoria"),
        F.coalesce("tipo_de_cliente", F.lit(SIN_TIPO)).alias("tipo_cliente"),
        "cantidad_clientes",
        "total_ventas",
    )


def purchase_frequency(df: DataFrame, limit: int = 100) -> DataFrame:
    """Per customer and type: invoices, purchase days, signed totals, first and last date
    text and ``invoices / max(1, days/30)`` (0 for a single purchase day)."""
    g = (
        df.filter(is_non_empty("cliente") & F.col("fecha").isNotNull())
        .groupBy("cliente", "tipo_de_cliente")
        .agg(
            F.count_distinct("factura").alias("numero_facturas"),
            F.count_distinct("fecha").alias("dias_unicos_compra"),
            sum0("cantidad").alias("cantidad_total"),
            sum0("venta").alias("total_ventas"),
            F.min("fecha").alias("primera_compra"),
            F.max("fecha").alias("ultima_compra"),
        )
        .filter(F.col("numero_facturas") >= 1)
    )
    days = F.col("dias_unicos_compra")
    freq = F.when(
        days > 1, F.col("numero_facturas").cast("double") / F.greatest(F.lit(1.0), days.cast("double") / 30.0)
    ).otherwise(F.lit(0.0))
    g = g.withColumn("frecuencia_compra", freq)
    order = [F.col("frecuencia_compra").desc(), F.col("total_ventas").desc()] + _asc("cliente", "tipo_de_cliente")
    top = top_k(g, order, limit, rank_col="_rank")
    return top.orderBy("_rank").select(
        "cliente",
        F.coalesce("tipo_de_cliente", F.lit(SIN_TIPO)).alias("tipo_cliente"),
        "numero_facturas",
        "dias_unicos_compra",
        "cantidad_total",
        "total_ventas",
        "primera_compra",
        "ultima_compra",
        "frecuencia_compra",
    )


# ---------------------------------------------------------------------------
# Rankings by industry segment (tipo_cliente)
# ---------------------------------------------------------------------------

def _ranking_groups(df: DataFrame, type_col: str) -> DataFrame:
    return (
        df.filter(not_blank("cliente") & F.col("venta").isNotNull())
        .groupBy("cliente", type_col)
        .agg(
            sum0(pos("venta")).alias("_s"),
            sum0(pos("mb")).alias("_g"),
            F.count(F.lit(1)).alias("num_transacciones"),
            F.count_distinct("factura").alias("num_facturas"),
            F.min("fecha").alias("primera_compra"),
            F.max("fecha").alias("ultima_compra"),
        )
        .filter(F.col("_s") > 0)
    )


def customer_ranking(df: DataFrame, limit: int = 10) -> DataFrame:
    """Top customers by credit-free sales per (customer, industry segment), with margin,
    averages, share of the returned list and a tier label by rank."""
    g = _ranking_groups(df, "tipo_cliente")
    order = [F.col("_s").desc()] + _asc("cliente", "tipo_cliente")
    top = top_k(g, order, limit, rank_col="ranking")
    # The share is over the returned rows only: a window over at most ``limit`` rows.
    top = top.withColumn("_s2", F.round("_s", 2)).withColumn("_top_total", F.sum("_s2").over(Window.partitionBy()))
    n, f = F.col("num_transacciones"), F.col("num_facturas")
    tier = (
        F.when(F.col("ranking") <= 3, "🥇 Top Tier")
        .when(F.col("ranking") <= 6, "🥈 Premium")
        .otherwise("🥉 Importante")
    )
    return top.orderBy("ranking").select(
        F.col("ranking").cast("int").alias("ranking"),
        "cliente",
        F.coalesce("tipo_cliente", F.lit(SIN_CATEGORIA)).alias("tipo_cliente"),
        "num_transacciones",
        "num_facturas",
        F.col("_s2").cast("double").alias("total_ventas"),
        round_double("_g", 2).alias("total_mb"),
        div_half_up("_s", n, 2).alias("venta_promedio_transaccion"),
        div_half_up(F.col("_g") * 100, "_s", 1).alias("rentabilidad_porcentaje"),
        "primera_compra",
        "ultima_compra",
        div_half_up(F.col("_s2") * 100, "_top_total", 1).alias("participacion_en_top"),
        tier.alias("categoria_cliente"),
        div_half_up(f, F.greatest(n, F.lit(1)), 2).alias("frecuencia_compra"),
        div_half_up("_s2", F.greatest(f, F.lit(1)), 2).alias("valor_promedio_factura"),
    )


def customer_ranking_stats(ranking: DataFrame) -> DataFrame:
    """Totals and averages over the returned top customers (k may be 0)."""
    agg = ranking.agg(
        F.count(F.lit(1)).alias("clientes_analizados"),
        F.coalesce(F.sum(F.col("total_ventas").cast("decimal(25,2)")), F.lit(0)).alias("_v"),
        F.coalesce(F.sum(F.col("total_mb").cast("decimal(25,2)")), F.lit(0)).alias("_m"),
        F.coalesce(F.sum("num_transacciones"), F.lit(0)).cast("long").alias("total_transacciones_top"),
        F.coalesce(F.sum("num_facturas"), F.lit(0)).cast("long").alias("total_facturas_top"),
        F.coalesce(F.sum(F.col("rentabilidad_porcentaje").cast("decimal(25,1)")), F.lit(0)).alias("_r"),
    )
    k = F.col("clientes_analizados")
    return agg.select(
        "clientes_analizados",
        F.col("_v").cast("double").alias("total_ventas_top"),
        F.col("_m").cast("double").alias("total_mb_top"),
        "total_transacciones_top",
        "total_facturas_top",
        div_half_up(F.col("_m") * 100, "_v", 1).alias("margen_promedio_top"),
        div_half_up("_v", k, 2).alias("venta_promedio_cliente"),
        div_half_up("total_transacciones_top", k, 1).alias("transacciones_promedio_cliente"),
        div_half_up("_r", k, 1).alias("rentabilidad_media"),
    )


def customer_ranking_full(df: DataFrame) -> DataFrame:
    """Every customer with positive credit-free sales ranked within industry segment, with
    its share and cumulative share of all such sales.  No cut-off: ranks and running
    sums come from range partitions, not from a single-partition window."""
    g = _ranking_groups(df, "tipo_cliente")
    order = [F.col("_s").desc()] + _asc("cliente", "tipo_cliente")
    ranked = rank_with_running_sums(g, order, ["_s"], rank_col="ranking")
    total = ranked.agg(F.sum("_s").alias("_t"))
    out = attach_scalars(ranked, total)
    return out.select(
        "ranking",
        "cliente",
        F.coalesce("tipo_cliente", F.lit(SIN_CATEGORIA)).alias("tipo_cliente"),
        "num_transacciones",
        "num_facturas",
        round_double("_s", 2).alias("total_ventas"),
        round_double("_g", 2).alias("total_mb"),
        div_half_up(F.col("_g") * 100, "_s", 1).alias("rentabilidad_porcentaje"),
        "primera_compra",
        "ultima_compra",
        div_half_up(F.col("_s") * 100, "_t", 2).alias("participacion"),
        div_half_up(F.col("running__s") * 100, "_t", 2).alias("participacion_acumulada"),
    )


def _type_sales(df: DataFrame) -> DataFrame:
    """Every customer type with positive sales: distinct customers, lines and credit-free sales."""
    return (
        df.filter(not_blank("cliente"))
        .groupBy("tipo_de_cliente")
        .agg(
            F.count_distinct("cliente").alias("num_clientes"),
            F.count(F.lit(1)).alias("num_transacciones"),
            sum0(pos("venta")).alias("_s"),
        )
        .filter(F.col("_s") > 0)
        .withColumn("total_ventas", round_double("_s", 2))
    )


def customer_type_sales(df: DataFrame, limit: int = 10) -> DataFrame:
    """Sales by customer type (tipo_de_cliente): distinct customers, lines and
    credit-free sales; types with no positive sales are left out."""
    order = [F.col("total_ventas").desc()] + _asc("tipo_de_cliente")
    top = top_k(_type_sales(df), order, limit, rank_col="_rank")
    return top.orderBy("_rank").select(
        F.coalesce("tipo_de_cliente", F.lit(SIN_TIPO)).alias("tipo_cliente"),
        "num_clientes",
        "num_transacciones",
        "total_ventas",
    )


def customer_type_sales_top(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customer types with the highest sales and one 'Otros' row for the rest.

    'Otros' is what the totals of all types leave after the first ``n``, so a customer of
    several folded types counts once for each.
    """
    types = materialize(_type_sales(df).withColumn("_s", F.round("_s", 2)))
    measures = ["num_clientes", "num_transacciones", "_s"]
    order = [F.col("total_ventas").desc()] + _asc("tipo_de_cliente")
    top = materialize(top_k(types, order, n, rank_col="rank"))
    totals = types.agg(F.count("*").alias("_types"), *[F.sum(c).alias(f"_all_{c}") for c in measures])
    shown = top.agg(*[F.sum(c).alias(f"_top_{c}") for c in measures])
    rest = attach_scalars(totals, shown).where(F.col("_types") > n)
    rest = rest.select(
        F.lit(n + 1).alias("rank"), F.lit("Otros").alias("tipo_cliente"),
        *[(F.col(f"_all_{c}") - F.col(f"_top_{c}")).alias(c) for c in measures],
        F.lit(True).alias("is_others"), (F.col("_types") - n).cast("int").alias("otros_count"),
    )
    first = top.select(
        "rank", F.coalesce("tipo_de_cliente", F.lit(SIN_TIPO)).alias("tipo_cliente"), *measures,
        F.lit(False).alias("is_others"), F.lit(0).alias("otros_count"),
    )
    rows = attach_scalars(first.union(rest), totals.select("_all__s"))
    return rows.orderBy("rank").select(
        "rank", "tipo_cliente", "num_clientes", "num_transacciones", F.col("_s").cast("double").alias("total_ventas"),
        div_half_up(F.col("_s") * 100, "_all__s", 1).alias("porcentaje"), "is_others", "otros_count",
    )


def most_profitable_customers(df: DataFrame, limit: int = 15) -> DataFrame:
    """Customers with sales, margin and profitability percentage.  Ordered by sales, not
    by profitability, as the dashboard has always shown them."""
    g = (
        df.filter(not_blank("cliente") & F.col("venta").isNotNull())
        .groupBy("cliente", "tipo_de_cliente")
        .agg(
            F.count(F.lit(1)).alias("num_transacciones"),
            sum0(pos("venta")).alias("_s"),
            sum0(pos("mb")).alias("_g"),
        )
        .filter(F.col("_s") > 0)
    )
    order = [F.col("_s").desc()] + _asc("cliente", "tipo_de_cliente")
    top = top_k(g, order, limit, rank_col="_rank")
    return top.orderBy("_rank").select(
        "cliente",
        F.coalesce("tipo_de_cliente", F.lit(SIN_TIPO)).alias("tipo_cliente"),
        "num_transacciones",
        round_double("_s", 2).alias("total_ventas"),
        round_double("_g", 2).alias("total_mb"),
        div_half_up(F.col("_g") * 100, "_s", 2).alias("rentabilidad_porcentaje"),
    )


# ---------------------------------------------------------------------------
# Share by industry segment, with the top-n fold
# ---------------------------------------------------------------------------

def type_share_groups(df: DataFrame) -> DataFrame:
    """Segment rows with exact (decimal) totals: ``_s2`` and ``_m2`` are the rounded sales
    and margin.  The key is the trimmed tipo_cliente, blank → 'Sin categoría' before
    grouping."""
    key = F.when(not_blank("tipo_cliente"), F.trim(F.col("tipo_cliente"))).otherwise(F.lit(SIN_CATEGORIA))
    return (
        df.filter(not_blank("cliente") & F.col("venta").isNotNull())
        .groupBy(key.alias("tipo_cliente"))
        .agg(
            F.count_distinct("cliente").alias("num_clientes"),
            F.count(F.lit(1)).alias("num_transacciones"),
            sum0(pos("venta")).alias("_s"),
            sum0(pos("mb")).alias("_g"),
        )
        .filter(F.col("_s") > 0)
        .withColumn("_s2", F.round("_s", 2))
        .withColumn("_m2", F.round("_g", 2))
    )


def _share_order():
    return [F.col("_s2").desc(), F.col("tipo_cliente").asc()]


def type_share(df: DataFrame) -> DataFrame:
    """Share of credit-free sales by industry segment, with customers, lines, average sale
    and margin; all segments, largest first."""
    g = materialize(type_share_groups(df))
    total = g.agg(F.sum("_s2").alias("_total"))
    out = attach_scalars(g, total)
    return out.orderBy(*_share_order()).select(
        "tipo_cliente",
        "num_clientes",
        "num_transacciones",
        F.col("_s2").cast("double").alias("total_ventas"),
        div_half_up("_s", "num_transacciones", 2).alias("venta_promedio"),
        F.col("_m2").cast("double").alias("total_mb"),
        div_half_up(F.col("_s2") * 100, "_total", 1).alias("porcentaje"),
    )


def type_share_top_n(df: DataFrame, n: int = 5) -> DataFrame:
    """The top ``n`` segments unchanged plus, when more exist, one 'Otros' row folding
    the rest: measures summed (distinct counts simply added), the folded names in rank
    order, and the average and share recomputed."""
    g = materialize(type_share_groups(df))
    total = g.agg(F.sum("_s2").alias("_total"))
    top = top_k(g, _share_order(), n, rank_col="rank")
    rest = g.join(top.select("tipo_cliente"), on="tipo_cliente", how="left_anti")
    kept = attach_scalars(top, total).select(
        F.col("rank").cast("int").alias("rank"),
        "tipo_cliente",
        "num_clientes",
        "num_transacciones",
        F.col("_s2").cast("double").alias("total_ventas"),
        div_half_up("_s", "num_transacciones", 2).alias("venta_promedio"),
        F.col("_m2").cast("double").alias("total_mb"),
        div_half_up(F.col("_s2") * 100, "_total", 1).alias("porcentaje"),
        F.lit(False).alias("is_others"),
        F.lit(0).alias("otros_count"),
        F.array().cast("array<string>").alias("otros_detail"),
    )
    folded = rest.agg(
        F.count(F.lit(1)).cast("int").alias("otros_count"),
        F.sum("num_clientes").cast("long").alias("num_clientes"),
        F.sum("num_transacciones").cast("long").alias("num_transacciones"),
        F.sum("_s2").alias("_fs"),
        F.sum("_m2").alias("_fm"),
        F.array_sort(F.collect_list(F.struct((-F.col("_s2")).alias("k"), F.col("tipo_cliente").alias("n")))).alias(
            "_names"
        ),
    ).filter(F.col("otros_count") > 0)
    others = attach_scalars(folded, total).select(
        F.lit(n + 1).cast("int").alias("rank"),
        F.lit("Otros").alias("tipo_cliente"),
        "num_clientes",
        "num_transacciones",
        F.col("_fs").cast("double").alias("total_ventas"),
        div_half_up("_fs", "otros_count", 2).alias("venta_promedio"),
        F.col("_fm").cast("double").alias("total_mb"),
        div_half_up(F.col("_fs") * 100, "_total", 1).alias("porcentaje"),
        F.lit(True).alias("is_others"),
        "otros_count",
        F.transform("_names", lambda s: s["n"]).alias("otros_detail"),
    )
    return kept.unionByName(others).orderBy("rank")


def type_share_summary(df: DataFrame, n: int = 5) -> DataFrame:
    """Number of segments, total sales and margin, overall margin, and how many segments
    are shown or folded into 'Otros'."""
    g = type_share_groups(df)
    agg = g.agg(
        F.count(F.lit(1)).alias("total_tipos"),
        F.coalesce(F.sum("_s2"), F.lit(0)).alias("_v"),
        F.coalesce(F.sum("_m2"), F.lit(0)).alias("_m"),
    )
    t = F.col("total_tipos")
    return agg.select(
        "total_tipos",
        F.col("_v").cast("double").alias("total_ventas"),
        F.col("_m").cast("double").alias("total_mb"),
        div_half_up(F.col("_m") * 100, "_v", 1).alias("margen_general"),
        F.least(t, F.lit(n)).cast("long").alias("showing_top"),
        F.greatest(t - F.lit(n), F.lit(0)).cast("long").alias("grouped_as_others"),
    )


# ---------------------------------------------------------------------------
# Acquisition: first purchase month per customer
# ---------------------------------------------------------------------------

def first_dates(df: DataFrame) -> DataFrame:
    """Per customer (exact name) the minimum date text among texts of 7+ characters.

    ``min`` in a grouped aggregate combines partially on each task, so a customer with
    a third of all lines never lands whole in one task.
    """
    return (
        df.filter(not_blank("cliente") & (F.length(F.trim(F.col("fecha"))) >= 7))
        .groupBy("cliente")
        .agg(F.min("fecha").alias("_first"))
    )


def acquisition_counts(first: DataFrame, fallback: str | None = "2024-01") -> DataFrame:
    """New customers per month from per-customer first date texts."""
    return (
        first.select(month_key_lenient("_first", fallback).alias("mes"))
        .filter(F.col("mes").isNotNull())
        .groupBy("mes")
        .agg(F.count(F.lit(1)).alias("nuevos_clientes"))
    )


def acquisition_trend(df: DataFrame, limit: int | None = 24, fallback: str | None = "2024-01") -> DataFrame:
    """New customers per month of their earliest date text (text order, so a day-first
    date can sort before an ISO one), earliest months first.  ``limit`` keeps the
    earliest months; unreadable first dates land in ``fallback`` (None drops them)."""
    counts = acquisition_counts(first_dates(df), fallback)
    if limit is None:
        return counts.orderBy("mes")
    return counts.orderBy("mes").limit(limit)


def acquisition_trend_full(df: DataFrame) -> DataFrame:
    """New customers per month over the whole history; unreadable first dates dropped."""
    return acquisition_trend(df, limit=None, fallback=None)


def acquisition_stats(trend: DataFrame) -> DataFrame:
    """Total new customers, months, monthly mean, best month (earliest on a tie)."""
    agg = trend.agg(
        F.coalesce(F.sum("nuevos_clientes"), F.lit(0)).cast("long").alias("total_clientes"),
        F.count(F.lit(1)).alias("periodos_analizados"),
        F.coalesce(F.max("nuevos_clientes"), F.lit(0)).cast("long").alias("max_clientes_mes"),
        F.min_by("mes", F.struct((-F.col("nuevos_clientes")).alias("n"), F.col("mes").alias("m"))).alias("mejor_mes"),
    )
    return agg.select(
        "total_clientes",
        "periodos_analizados",
        div_half_up("total_clientes", "periodos_analizados", 1).alias("promedio_mensual"),
        "max_clientes_mes",
        "mejor_mes",
    )


def acquisition_momentum(trend: DataFrame, last: int = 12) -> DataFrame:
    """The last ``last`` trend rows with a three-row moving average (rows 1 and 2 keep
    their own value) and growth over the previous row.  Rows, not calendar months."""
    tail = trend.orderBy(F.col("mes").desc()).limit(last)
    w = Window.orderBy("mes")
    x = F.col("nuevos_clientes")
    three = F.sum(x).over(w.rowsBetween(-2, 0))
    avg3 = F.floor((three * 2 + 3) / 6).cast("long")
    prev = F.lag(x).over(w)
    out = tail.withColumn("_row", F.row_number().over(w)).withColumn("_three", avg3).withColumn("_prev", prev)
    return out.orderBy("mes").select(
        "mes",
        "nuevos_clientes",
        F.when(F.col("_row") <= 2, x).otherwise(F.col("_three")).cast("long").alias("promedio_movil"),
        F.when(F.col("_prev").isNull(), F.lit(0.0))
        .otherwise(div_half_up((x - F.col("_prev")) * 100, "_prev", 1))
        .alias("crecimiento"),
    )


def acquisition_momentum_stats(momentum: DataFrame) -> DataFrame:
    """Total, mean (to an integer), maximum and the trend from first to last row."""
    agg = momentum.agg(
        F.count(F.lit(1)).alias("_k"),
        F.coalesce(F.sum("nuevos_clientes"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.max("nuevos_clientes"), F.lit(0)).cast("long").alias("maximo"),
        F.min_by("nuevos_clientes", "mes").alias("_first"),
        F.max_by("nuevos_clientes", "mes").alias("_last"),
    )
    k = F.col("_k")
    return agg.select(
        "total",
        F.when(k > 0, F.floor((F.col("total") * 2 + k) / (k * 2))).otherwise(F.lit(0)).cast("long").alias("promedio"),
        "maximo",
        F.when(k >= 2, div_half_up((F.col("_last") - F.col("_first")) * 100, "_first", 1))
        .otherwise(F.lit(0.0))
        .alias("tendencia"),
    )


# ---------------------------------------------------------------------------
# One profile per customer
# ---------------------------------------------------------------------------

def customer_360(df: DataFrame) -> DataFrame:
    """One row per customer name over all its lines: activity, signed and credit-free
    sales, margin, profitability, first and last date text and credit-note count."""
    dated = F.when(is_non_empty("fecha"), F.col("fecha"))
    agg = (
        df.filter(not_blank("cliente"))
        .groupBy("cliente")
        .agg(
            F.count(F.lit(1)).alias("lineas"),
            F.count_distinct("factura").alias("facturas"),
            F.count_distinct("fecha").alias("dias_compra"),
            F.count_distinct(F.when(not_blank("articulo"), F.col("articulo"))).alias("productos"),
            sum0("venta").alias("_net"),
            sum0(pos("venta")).alias("_s"),
            sum0(pos("mb")).alias("_g"),
            F.min(dated).alias("primera_compra"),
            F.max(dated).alias("ultima_compra"),
            F.count_if(F.col("venta") < 0).alias("notas_credito"),
        )
    )
    return agg.select(
        "cliente",
        "lineas",
        "facturas",
        "dias_compra",
        "productos",
        F.col("_net").cast("double").alias("ventas_netas"),
        F.col("_s").cast("double").alias("ventas"),
        F.col("_g").cast("double").alias("margen"),
        div_half_up(F.col("_g") * 100, "_s", 2).alias("rentabilidad"),
        "primera_compra",
        "ultima_compra",
        "notas_credito",
    )


def churn_risk(df: DataFrame) -> DataFrame:
    """Per customer (non-blank name) from the sale date text ``fecha``: purchase days, first
    and last purchase day, the mean gap between first and last, and days since the last
    purchase counted back from the ledger's latest purchase day.  ``riesgo`` is 'Alto'
    when that wait exceeds twice the mean gap, 'Medio' when it exceeds the gap, else
    'Bajo'; customers with a single purchase day get 'Sin historial'.

    Lines without a readable sale date are left out: their ``date`` is the load time.
    Only aggregates are needed (min, max and distinct days per customer, and one global
    max), so no window ever holds a customer's rows.
    """
    day = F.col("_day")
    per_customer = (
        df.withColumn("_day", F.to_date(parse_date("fecha")))
        .filter(not_blank("cliente") & day.isNotNull())
        .groupBy("cliente")
        .agg(
            F.count_distinct(day).alias("dias_compra"),
            F.min(day).alias("primera_compra"),
            F.max(day).alias("ultima_compra"),
        )
    )
    as_of = per_customer.agg(F.max("ultima_compra").alias("_as_of"))
    out = attach_scalars(per_customer, as_of)
    span = F.datediff("ultima_compra", "primera_compra")
    gap = F.when(F.col("dias_compra") >= 2, span / (F.col("dias_compra") - 1))
    waited = F.datediff("_as_of", "ultima_compra")
    risk = (
        F.when(F.col("dias_compra") < 2, "Sin historial")
        .when(waited > F.col("_gap") * 2, "Alto")
        .when(waited > F.col("_gap"), "Medio")
        .otherwise("Bajo")
    )
    out = out.withColumn("_gap", gap).withColumn("_waited", waited)
    return out.select(
        "cliente",
        F.col("dias_compra").cast("long").alias("dias_compra"),
        "primera_compra",
        "ultima_compra",
        F.round("_gap", 1).alias("intervalo_medio_dias"),
        F.col("_waited").cast("long").alias("dias_sin_comprar"),
        risk.alias("riesgo"),
    ).orderBy(F.col("dias_sin_comprar").desc(), F.col("cliente").asc())
