"""Credit notes traced back to the sales that they reverse.

Sales of a product to a customer form a stack: a credit takes units from the latest sale that
still has some.  What meets within a month is settled first, months side by side.  Only credits
that go further back, and the sales that they can reach, are then settled over all months, so
the busiest customer's lines are never settled in one go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import sale_day
from ventana.functions.columns import not_blank
from ventana.operators.ranking import materialize
from ventana.session import ship_package

#: Rows handed back to Spark at a time.
_PORTION = 10_000
_KEY = ["cliente", "articulo", "month"]
_ORDER = [*_KEY, "day", "credit", "id"]
_SETTLED = pa.schema([
    ("cliente", pa.string()), ("articulo", pa.string()), ("day", pa.int32()), ("credit", pa.bool_()), ("id", pa.int64()),
    ("units", pa.int64()), ("above", pa.int64()), ("id_venta", pa.int64()), ("dias", pa.int32()),
])


def _settle_lines(lines: Iterable[tuple]) -> Iterator[tuple]:
    """Settle lines in the order of _ORDER, with ``units`` last.

    Gives a row for each credit and sale that meet (with ``id_venta``), and one for what is left
    of a line; ``above`` counts the units of later sales of the month that are left as well.
    """
    for (customer, product, _), group in groupby(lines, key=lambda x: x[:3]):
        sales: list[tuple[int, int, int]] = []
        for _, _, _, day, credit, key, units in group:
            if not credit:
                sales.append((day, key, units))
                continue
            while units and sales:
                sold, sale, there = sales.pop()
                taken = min(units, there)
                units -= taken
                if there > taken:
                    sales.append((sold, sale, there - taken))
                yield customer, product, day, True, key, taken, 0, sale, day - sold
            if units:
                yield customer, product, day, True, key, units, 0, None, None
        above = 0
        for day, key, units in reversed(sales):
            yield customer, product, day, False, key, units, above, None, None
            above += units


def _settle(lines: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns)))
        portion: list[tuple] = []
        for row in _settle_lines(rows):
            portion.append(row)
            if len(portion) == _PORTION:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*portion), _SETTLED.types)], schema=_SETTLED)
                portion = []
        if portion:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*portion), _SETTLED.types)], schema=_SETTLED)

    ship_package(lines.sparkSession)
    dealt = lines.select(*_ORDER, "units").repartition(*_KEY).sortWithinPartitions(*_ORDER)
    return dealt.mapInArrow(
        run, "cliente string, articulo string, day int, credit boolean, id long, units long, above long, id_venta long, dias int"
    )


def match_credit_notes(df: DataFrame) -> DataFrame:
    """The sale lines that each credit line (``cantidad`` below 0) reverses, with the units taken.

    Credits take turns by day and id.  Each takes from its customer's sales of the product up to
    its own day, latest first.  Units without a sale give one row with a null ``id_venta``.
    Customers are told apart by name, whatever its case and outer spaces; lines without a
    customer, a product or a readable date take no part.
    """
    lines = df.where(not_blank("cliente") & not_blank("articulo") & (F.col("articulo") != "N/A") & (F.col("cantidad") != 0))
    lines = lines.withColumn("_day", sale_day()).where("_day IS NOT NULL").select(
        F.upper(F.trim("cliente")).alias("cliente"), "articulo",
        (F.year("_day") * 12 + F.month("_day")).cast("int").alias("month"),
        F.unix_date("_day").alias("day"),
        (F.col("cantidad") < 0).alias("credit"),
        "id",
        (F.abs("cantidad") * 10_000).cast("long").alias("units"),
    )
    # Sales after the last credit, or of products that nobody returned, are never needed.
    credited = lines.where("credit").groupBy("cliente", "articulo").agg(F.max("day").alias("last"))
    first = materialize(_settle(lines.join(credited, ["cliente", "articulo"]).where("day <= last").drop("last")))

    month = F.date_trunc("month", F.date_from_unix_date("day"))
    left = first.where("id_venta IS NULL").withColumn("month", month)
    later = Window.partitionBy("cliente", "articulo").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = left.groupBy("cliente", "articulo", "month").agg(F.sum(F.when(F.col("credit"), F.col("units")).otherwise(0)).alias("owed"))
    months = months.select("cliente", "articulo", "month", F.coalesce(F.sum("owed").over(later), F.lit(0)).alias("owed"))
    reached = left.join(months, ["cliente", "articulo", "month"]).where("credit OR above < owed")
    second = _settle(reached.withColumn("month", F.lit(0)))

    return first.where("id_venta IS NOT NULL").unionByName(second.where("credit")).select(
        F.col("id").alias("id_nota"), "id_venta", (F.col("units").cast("decimal(19,0)") / 10_000).cast("decimal(15,4)").alias("cantidad"), "dias"
    )
