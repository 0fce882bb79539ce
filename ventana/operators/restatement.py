"""Why figures differ: margins from one year to the next, and months that later files add to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import sale_day
from ventana.functions.columns import round_double, sum0
from ventana.operators.ranking import attach_scalars, materialize


def _whole(column: str) -> Column:
    """A sum with four decimals as a whole number of ten-thousandths."""
    return (F.col(column) * 10_000).cast("decimal(18,0)")


def _share(product: Column, units: Column) -> Column:
    """``product`` / ``units`` in money, rounded half away from zero; both in ten-thousandths (squared and plain)."""
    cents = F.call_function("div", F.abs(product) * 2 + units * 100, units * 200)
    return F.when(product < 0, -cents).otherwise(cents) / 100.0


def margin_change_bridge(df: DataFrame) -> DataFrame:
    """Per product and year, what changed its margin: volume, selling price, unit cost or assortment.

    A product that sold units in both years has the first three effects; for any other the whole
    change is assortment.  The effects add up to the change, but for rounding to cents.  A
    product's sums of a year may reach 10^14.
    """
    lines = df.select("articulo", F.year(sale_day()).alias("anio"), "cantidad", "venta", "costo").where("anio IS NOT NULL")
    sums = [sum0(x).alias(x) for x in ("cantidad", "venta", "costo")]
    yearly = materialize(lines.groupBy("articulo", "anio").agg(*sums))
    span = yearly.agg(F.min("anio").alias("_first"), F.max("anio").alias("_last"))

    # Each year's sums count in that year and, as those of the year before, in the next.
    both = yearly.withColumn("before", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("anio", F.col("anio") + F.col("before"))
    names = {"Q": "cantidad", "V": "venta", "C": "costo"}
    now = [sum0(F.when(F.col("before") == 0, F.col(x))).alias(f"_{k}1") for k, x in names.items()]
    then = [sum0(F.when(F.col("before") == 1, F.col(x))).alias(f"_{k}0") for k, x in names.items()]
    pairs = attach_scalars(both.groupBy("articulo", "anio").agg(*now, *then), span).where("anio > _first AND anio <= _last")

    q1, v1, c1, q0, v0, c0 = (_whole(f"_{k}{n}") for n in (1, 0) for k in names)
    less = (v0 - c0).cast("decimal(18,0)")
    more = (q1 - q0).cast("decimal(18,0)")
    margin = F.col("_V1") - F.col("_C1")
    change = margin - (F.col("_V0") - F.col("_C0"))
    sold = (F.col("_Q1") > 0) & (F.col("_Q0") > 0)

    def effect(product: Column) -> Column:
        return F.when(sold, _share(product, q0)).otherwise(0.0)

    return pairs.select(
        "articulo", "anio",
        round_double(margin, 2).alias("margen"),
        round_double(change, 2).alias("cambio"),
        effect(more * less).alias("efecto_volumen"),
        effect(v1 * q0 - q1 * v0).alias("efecto_precio"),
        effect(q1 * c0 - c1 * q0).alias("efecto_costo"),
        F.when(sold, 0.0).otherwise(round_double(change, 2)).alias("efecto_surtido"),
    )


def late_sales_restatement(df: DataFrame) -> DataFrame:
    """Per sale month and load month: the lines that came, and the month's sales as known by then.

    Lines without a load time count as loaded before all others.
    """
    lines = df.select(
        F.date_format(sale_day(), "yyyy-MM").alias("mes_venta"), F.date_format("uploaded_at", "yyyy-MM").alias("mes_carga"), "venta"
    )
    loads = lines.where("mes_venta IS NOT NULL").groupBy("mes_venta", "mes_carga").agg(F.count("*").alias("lineas"), sum0("venta").alias("v"))
    month = Window.partitionBy("mes_venta")
    known = F.sum("v").over(month.orderBy(F.asc_nulls_first("mes_carga")).rowsBetween(Window.unboundedPreceding, 0))
    loads = loads.select("*", known.alias("known"), F.sum("v").over(month).alias("total"))
    share = F.when(F.col("total") == 0, 0.0).otherwise(F.col("known").cast("double") * 100 / F.col("total").cast("double"))
    return loads.select(
        "mes_venta", "mes_carga", "lineas", F.col("v").cast("double").alias("ventas"),
        F.col("known").cast("double").alias("ventas_conocidas"), share.alias("porcentaje"),
    ).orderBy("mes_venta", F.asc_nulls_first("mes_carga"))
