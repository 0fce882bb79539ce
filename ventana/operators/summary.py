"""Headline figures of the whole ledger and of each sales rep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import parse_date
from ventana.functions.columns import distinct_estimate, div_half_up, not_blank, pos, round_double, sum0
from ventana.operators.ranking import top_k

# Rep texts that mean "no rep assigned".
REP_PLACEHOLDERS = ["N/A", "Sin asignar", "null", "NULL"]


def _headline(agg: DataFrame) -> DataFrame:
    s, g = F.col("_s"), F.col("_g")
    return agg.select(
        "total_records",
        "unique_clients",
        "unique_invoices",
        "unique_products",
        round_double(s, 2).alias("total_sales"),
        round_double(g, 2).alias("total_margin"),
        div_half_up(g * 100, s, 2).alias("average_margin_percentage"),
        div_half_up(s, "unique_invoices", 2).alias("average_transaction_value"),
        div_half_up(s, "unique_clients", 2).alias("average_sales_per_client"),
    )


def summary_kpis(df: DataFrame) -> DataFrame:
    """Rows; distinct non-blank customers, invoices and products (exact text); sales and
    margin with credit notes and negative margins as 0; and the derived averages."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(F.when(not_blank("cliente"), F.col("cliente"))).alias("unique_clients"),
        F.count_distinct(F.when(not_blank("factura"), F.col("factura"))).alias("unique_invoices"),
        F.count_distinct(F.when(not_blank("articulo"), F.col("articulo"))).alias("unique_products"),
        sum0(pos("venta")).alias("_s"),
        sum0(pos("mb")).alias("_g"),
    )
    return _headline(agg)


def summary_kpis_approx(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``summary_kpis`` with the three distinct counts estimated by HLL sketches.

    The sketches keep exact lists while they are small and use ``2^lg_config_k``
    buckets after (0.8% standard error at 14), so the scan never shuffles the keys.
    """
    def est(c):
        return distinct_estimate(F.when(not_blank(c), F.col(c)), lg_config_k)

    agg = df.agg(
        F.count(F.lit(1)).cast("double").alias("total_records"),
        est("cliente").alias("unique_clients"),
        est("factura").alias("unique_invoices"),
        est("articulo").alias("unique_products"),
        sum0(pos("venta")).alias("_s"),
        sum0(pos("mb")).alias("_g"),
    )
    s = F.col("_s").cast("double")
    return agg.select(
        "total_records",
        "unique_clients",
        "unique_invoices",
        "unique_products",
        s.alias("total_sales"),
        F.col("_g").cast("double").alias("total_margin"),
        F.when(F.col("unique_invoices") > 0, s / F.col("unique_invoices")).otherwise(0.0).alias(
            "average_transaction_value"
        ),
        F.when(F.col("unique_clients") > 0, s / F.col("unique_clients")).otherwise(0.0).alias(
            "average_sales_per_client"
        ),
    )


def top_customers(df: DataFrame, limit: int = 3) -> DataFrame:
    """The customers (exact name) with the highest sales, credit notes counted as 0."""
    g = (
        df.filter(not_blank("cliente"))
        .groupBy("cliente")
        .agg(round_double(sum0(pos("venta")), 2).alias("total_venta"))
    )
    return top_k(g, [F.col("total_venta").desc(), F.col("cliente").asc()], limit).orderBy(
        F.col("total_venta").desc(), F.col("cliente").asc()
    )


def landing_stats(df: DataFrame) -> DataFrame:
    """Landing counters over the load-time copy columns; placeholders count as values and
    the sales value is signed.  The double ``value`` is summed as an exact decimal."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("client_name").alias("unique_clients"),
        F.count_distinct("product").alias("unique_products"),
        F.coalesce(round_double(F.sum(F.col("value").cast("decimal(20,4)")), 2), F.lit(0.0)).alias("total_value"),
    )


def rep_key() -> F.Column:
    """The trimmed rep name, or null when blank or a placeholder."""
    rep = F.trim(F.col("comercial"))
    return F.when(not_blank("comercial") & ~rep.isin(*REP_PLACEHOLDERS), rep)


def sales_rep_scorecard(df: DataFrame) -> DataFrame:
    """Headline figures per sales rep (trimmed name; blanks and placeholders left out)."""
    rows = df.withColumn("_rep", rep_key()).filter(F.col("_rep").isNotNull())
    agg = rows.groupBy("_rep").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(F.when(not_blank("cliente"), F.col("cliente"))).alias("unique_clients"),
        F.count_distinct(F.when(not_blank("factura"), F.col("factura"))).alias("unique_invoices"),
        sum0(pos("venta")).alias("_s"),
        sum0(pos("mb")).alias("_g"),
    )
    return agg.select(
        F.col("_rep").alias("comercial"),
        "total_records",
        "unique_clients",
        "unique_invoices",
        round_double("_s", 2).alias("total_sales"),
        round_double("_g", 2).alias("total_margin"),
        div_half_up(F.col("_g") * 100, "_s", 2).alias("average_margin_percentage"),
    ).orderBy("comercial")


def rep_monthly_sales(df: DataFrame) -> DataFrame:
    """Per sales rep (trimmed; blanks and placeholders left out) and sale month (from the
    date text ``fecha``): lines, distinct invoices, signed and credit-free sales
    and credit-free margin.  Rows without a readable sale date are left out."""
    rows = df.withColumn("_rep", rep_key()).withColumn("_day", parse_date("fecha"))
    rows = rows.filter(F.col("_rep").isNotNull() & F.col("_day").isNotNull())
    agg = rows.groupBy(F.col("_rep").alias("comercial"), F.date_format("_day", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_distinct("factura").alias("facturas"),
        sum0("venta").alias("_net"),
        sum0(pos("venta")).alias("_s"),
        sum0(pos("mb")).alias("_g"),
    )
    return agg.select(
        "comercial",
        "mes",
        "lineas",
        "facturas",
        round_double("_net", 2).alias("ventas_netas"),
        round_double("_s", 2).alias("ventas"),
        round_double("_g", 2).alias("margen"),
    ).orderBy("comercial", "mes")


def credit_note_summary(df: DataFrame) -> DataFrame:
    """Per customer (non-blank name, exact text) with at least one credit note (a line
    with negative sales): credit-note lines and invoices, the amount reversed, gross
    sales, and the share of gross sales reversed (percent, 2 places)."""
    credit = F.col("venta") < 0
    agg = (
        df.filter(not_blank("cliente"))
        .groupBy("cliente")
        .agg(
            F.count_if(credit).alias("lineas_nc"),
            F.count_distinct(F.when(credit, F.col("factura"))).alias("documentos_nc"),
            sum0(F.when(credit, -F.col("venta"))).alias("_rev"),
            sum0(pos("venta")).alias("_s"),
        )
        .filter(F.col("lineas_nc") > 0)
    )
    return agg.select(
        "cliente",
        "lineas_nc",
        "documentos_nc",
        round_double("_rev", 2).alias("monto_revertido"),
        round_double("_s", 2).alias("ventas_brutas"),
        div_half_up(F.col("_rev") * 100, "_s", 2).alias("porcentaje_revertido"),
    ).orderBy(F.col("monto_revertido").desc(), F.col("cliente").asc())


def rep_customer_overlap(df: DataFrame) -> DataFrame:
    """Customers served by several sales reps, with each rep's lines and share of the sales.

    Sales count credit notes as zero.  A customer's lines that name no rep belong to the total
    but to no share.
    """
    lines = df.where(not_blank("cliente")).groupBy("cliente", rep_key().alias("comercial"))
    reps = lines.agg(F.count("*").alias("lineas"), F.sum(pos("venta")).alias("_s"))
    customer = Window.partitionBy("cliente")
    reps = reps.select(
        "*", F.count("comercial").over(customer).cast("int").alias("num_comerciales"), F.sum("_s").over(customer).cast("double").alias("_all")
    )
    sales = F.col("_s").cast("double")
    return reps.where("comercial IS NOT NULL AND num_comerciales > 1").select(
        "cliente", "comercial", "num_comerciales", "lineas", sales.alias("ventas"),
        F.when(F.col("_all") > 0, 100 * sales / F.col("_all")).otherwise(F.lit(0.0)).alias("participacion"),
    )
