"""Monthly demand of products, forecast from the mean of their latest months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ventana.functions.cleaning import sale_day
from ventana.functions.columns import not_blank, sum0
from ventana.operators.ranking import attach_scalars, materialize

#: Months forecast at a time, and how many latest months a forecast may average.
AHEAD, WINDOWS = 3, (1, 2, 3, 6, 12, 24)


def product_demand_forecast(df: DataFrame) -> DataFrame:
    """Demand of every product in the last three sale months and the next three, with forecasts.

    A forecast is the mean demand of a product's latest months, from its first one on, and never
    negative.  How many months count is chosen for all products: the number that would have
    forecast the latest three known months best.  The last three months are forecast as if the
    ledger ended before them.
    """
    day = sale_day()
    lines = df.where(not_blank("articulo") & (F.col("articulo") != "N/A"))
    lines = lines.select("articulo", (F.year(day) * 12 + F.month(day) - 1).alias("m"), "cantidad").where("m IS NOT NULL")
    monthly = materialize(lines.groupBy("articulo", "m").agg(sum0("cantidad").alias("n")))
    dated = attach_scalars(monthly, monthly.agg(F.max("m").alias("_t"))).withColumn("age", F.col("_t") - F.col("m"))

    def total(first: int, months: int) -> Column:
        """Demand of ``months`` months, the latest of them ``first`` months before the last."""
        return sum0(F.when(F.col("age").between(first, first + months - 1), F.col("n")))

    ends = [0, AHEAD, 2 * AHEAD]
    products = dated.groupBy("articulo", "_t").agg(
        F.max("age").alias("oldest"),
        *[total(k, 1).alias(f"real_{k}") for k in range(2 * AHEAD)],
        *[total(end, w).alias(f"sum_{end}_{w}") for end in ends for w in WINDOWS],
    )

    def mean(end: int, window: int) -> Column:
        months = F.least(F.lit(window), F.col("oldest") - end + 1)
        value = F.when(months > 0, F.greatest(F.lit(0), F.col(f"sum_{end}_{window}")) / months).otherwise(0)
        return value.cast("decimal(25,4)")

    products = materialize(products.select(
        "articulo", "_t", *[f"real_{k}" for k in range(2 * AHEAD)], *[mean(end, w).alias(f"mean_{end}_{w}") for end in ends for w in WINDOWS]
    ))

    def error(end: int, window: int) -> Column:
        """Squared error over the three months after ``end``."""
        misses = [(F.col(f"mean_{end}_{window}") - F.col(f"real_{end - k}")).cast("decimal(18,2)") for k in range(1, AHEAD + 1)]
        return F.sum(sum((x * x for x in misses), F.lit(0)))

    best = products.agg(*[
        F.array_min(F.array(*[F.struct(error(end, w).alias("error"), F.lit(w).alias("window")) for w in WINDOWS]))["window"].alias(f"_best_{end}")
        for end in ends[1:]
    ])
    chosen = attach_scalars(products, best)

    def forecast(end: int) -> Column:
        return F.coalesce(*[F.when(F.col(f"_best_{end + AHEAD}") == w, F.col(f"mean_{end}_{w}")) for w in WINDOWS]).cast("double")

    late, coming = forecast(AHEAD), forecast(0)
    months = [F.struct(F.lit(-k).alias("step"), F.col(f"real_{k}").cast("double").alias("real"), late.alias("forecast")) for k in reversed(range(AHEAD))]
    months += [F.struct(F.lit(k).alias("step"), F.lit(None).cast("double").alias("real"), coming.alias("forecast")) for k in range(1, AHEAD + 1)]
    month = F.col("_t") + F.col("step")
    return chosen.select("articulo", "_t", F.inline(F.array(*months))).select(
        "articulo", F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1).alias("mes"),
        F.col("real").alias("cantidad_real"), F.col("forecast").alias("cantidad_prevista"),
    )
