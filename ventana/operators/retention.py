"""How customers go on buying: cohorts, rhythm by invoice, and what followed a prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import sale_day
from ventana.functions.columns import not_blank
from ventana.operators.ranking import attach_scalars


def cohort_retention(df: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who still bought, and for how much.

    Customers are told apart by name, whatever its case and outer spaces.  Lines are summed per
    customer and month first, so a customer holds at most one row for each month.
    """
    day = sale_day()
    sales = df.where((F.col("venta") > 0) & not_blank("cliente")).select(
        F.upper(F.trim("cliente")).alias("c"), (F.year(day) * 12 + F.month(day) - 1).alias("m"), "venta"
    )
    monthly = sales.where("m IS NOT NULL").groupBy("c", "m").agg(F.sum("venta").alias("v"))
    monthly = monthly.withColumn("first", F.min("m").over(Window.partitionBy("c")))
    cohorts = monthly.groupBy("first", (F.col("m") - F.col("first")).alias("mes_n")).agg(F.count("*").alias("activos"), F.sum("v").alias("v"))
    clients = F.first("activos").over(Window.partitionBy("first").orderBy("mes_n"))
    month = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return cohorts.select(
        month.alias("cohorte"),
        F.col("mes_n").cast("int").alias("mes_n"),
        clients.alias("clientes"),
        "activos",
        (F.col("activos") / clients).alias("retencion"),
        F.col("v").cast("double").alias("ventas"),
    ).orderBy("cohorte", "mes_n")


def churn_risk_by_invoice(df: DataFrame) -> DataFrame:
    """Purchase rhythm per customer over invoices, each dated by its earliest readable sale day.

    ``riesgo`` is 'Alto' once the wait since the last invoice exceeds twice the mean gap, 'Medio'
    beyond the gap itself, else 'Bajo'; one invoice alone gives 'Sin historial'.
    """
    sales = df.where((F.col("venta") > 0) & not_blank("cliente") & not_blank("factura")).withColumn("_day", sale_day())
    invoices = sales.where("_day IS NOT NULL").groupBy("cliente", "factura").agg(F.min("_day").alias("_day"))
    per = invoices.groupBy("cliente").agg(
        F.count("*").alias("facturas"), F.min("_day").alias("primera_factura"), F.max("_day").alias("ultima_factura")
    )
    per = attach_scalars(per, per.agg(F.max("ultima_factura").alias("_latest")))
    gap = F.when(F.col("facturas") > 1, F.datediff("ultima_factura", "primera_factura") / (F.col("facturas") - 1))
    waited = F.datediff("_latest", "ultima_factura")
    risk = F.when(gap.isNull(), "Sin historial").when(waited > gap * 2, "Alto").when(waited > gap, "Medio").otherwise("Bajo")
    return per.select(
        "cliente", "facturas", "primera_factura", "ultima_factura",
        gap.alias("dias_entre_facturas"), waited.alias("dias_sin_compra"), risk.alias("riesgo"),
    )


def prediction_outcomes(predictions: DataFrame, requests: DataFrame, df: DataFrame) -> DataFrame:
    """For every batch prediction, the products that the customer first bought after the request's day.

    A customer's first purchases are counted per day before they meet the predictions, so even
    the largest customer brings at most one entry for each calendar day.
    """
    name = F.when(not_blank("cliente"), F.upper(F.trim("cliente")))
    sales = df.where((F.col("venta") > 0) & not_blank("articulo") & (F.col("articulo") != "N/A"))
    firsts = sales.groupBy(name.alias("c"), "articulo").agg(F.min(sale_day()).alias("day")).where("c IS NOT NULL AND day IS NOT NULL")
    days = firsts.groupBy("c", "day").agg(F.count("*").alias("n"))
    days = days.groupBy("c").agg(F.collect_list(F.struct("day", "n")).alias("days"))

    asked = predictions.select("request_id", "client_id", "probability", "prediction")
    asked = asked.join(requests.select("request_id", F.to_date("requested_at").alias("asked")), "request_id")
    asked = asked.join(df.select(F.col("id").alias("client_id"), name.alias("c")), "client_id").join(days, "c", "left")
    later = F.filter("days", lambda x: x["day"] > F.col("asked"))
    asked = asked.withColumn("later", later)
    new = F.aggregate("later", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    first = F.array_min(F.transform("later", lambda x: x["day"]))
    return asked.select(
        "request_id", "client_id", "probability", "prediction",
        F.coalesce(new, F.lit(0)).alias("productos_nuevos"),
        first.alias("primera_compra_nueva"),
        F.datediff(first, "asked").alias("dias"),
    )
