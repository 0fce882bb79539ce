"""The products to offer each customer next, with a trial on the latest months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import sale_day
from ventana.functions.columns import not_blank
from ventana.operators.components import connected_components
from ventana.operators.ranking import attach_scalars, materialize, rank_rows
from ventana.schema import SUPERCATEGORY_CATALOG

#: Customers of the whole group that weigh in on what one kind of customer buys.
PRIOR_CUSTOMERS = 50


def _ranked(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """``df`` with ``rank`` from 1 for each of ``keys``, without a task that holds all rows of a key."""
    rows = rank_rows(df, [*map(F.col, keys), *order], rank_col="_at")
    starts = rows.groupBy(*keys).agg(F.min("_at").alias("_start"))
    return rows.join(starts, keys).withColumn("rank", F.col("_at") - F.col("_start") + 1).drop("_at", "_start")


def _purchases(df: DataFrame) -> DataFrame:
    """Once per customer and product: its kind and ``trials``, and whether the latest three months hold it.

    ``trials`` lists where the purchase counts: always for the current offers (false), and for the
    trial (true) if the customer bought the product before the latest three months with purchases.
    """
    day = sale_day()
    known = [name.upper() for name, _ in SUPERCATEGORY_CATALOG]
    kind = F.upper(F.trim("supercategoria"))
    sales = df.where((F.col("venta") > 0) & not_blank("cliente") & not_blank("articulo") & (F.col("articulo") != "N/A")).select(
        F.upper(F.trim("cliente")).alias("cliente"), "articulo",
        F.when(kind.isin(known), kind).otherwise("").alias("kind"), (F.year(day) * 12 + F.month(day)).alias("m"),
    )
    monthly = materialize(sales.where("m IS NOT NULL").groupBy("cliente", "articulo", "m").agg(F.max("kind").alias("kind")))
    latest = monthly.select("m").distinct().orderBy(F.desc("m")).limit(3).agg(F.min("m").alias("cut"))
    pairs = monthly.groupBy("cliente", "articulo").agg(F.max("kind").alias("kind"), F.min("m").alias("first"), F.max("m").alias("last"))
    trials = F.when(F.col("first") < F.col("cut"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return attach_scalars(pairs, latest).select("cliente", "articulo", "kind", trials.alias("trials"), (F.col("last") >= F.col("cut")).alias("late"))


def _product_groups(owned: DataFrame, customers: DataFrame) -> DataFrame:
    """(prueba, articulo, buyers, grupo): products that a chain of customers links are one group."""
    node = F.concat(F.col("prueba").cast("string"), F.lit(" "), F.col("articulo"))
    first = F.concat(F.col("prueba").cast("string"), F.lit(" "), F.col("anchor"))
    links = owned.join(customers.select("prueba", "cliente", "anchor"), ["prueba", "cliente"]).select(node.alias("a"), first.alias("b"))
    groups = connected_components(links).select(F.col("id").alias("node"), F.col("component_id").alias("grupo"))
    products = owned.groupBy("prueba", "articulo").agg(F.count("*").alias("buyers")).withColumn("node", node)
    return products.join(groups, "node", "left").select("prueba", "articulo", "buyers", F.coalesce("grupo", "node").alias("grupo"))


def recommend_products(df: DataFrame, offers: int = 10) -> DataFrame:
    """The ``offers`` products that each customer lacks and is likeliest to want, best first.

    Customers are told apart by name, whatever its case and outer spaces.  A product counts by
    its buyers among customers of the same kind, those who buy most of their products in the same
    super-category, mixed with its share among all customers.  Products of customers with
    whom one shares no purchase, not even through others, come last.

    With ``prueba`` true the same is done without the latest three months that have purchases, and
    ``comprado`` tells whether the customer bought the product in them; customers who first
    came in these months are not part of the trial.  Null names, products and unreadable dates
    are no purchases; an empty ledger gives no rows.

    Every kind of customer has one ranked list.  A customer with n products reads its first
    n + ``offers`` places, which hold enough new ones, so the work grows with the purchases and not
    with customers times products.
    """
    pairs = materialize(_purchases(df))
    owned = pairs.select("cliente", "articulo", "kind", F.explode("trials").alias("prueba"))
    kinds = owned.groupBy("prueba", "cliente", "kind").agg(F.count("*").alias("n"), F.min("articulo").alias("anchor"))
    customers = kinds.groupBy("prueba", "cliente").agg(
        F.sum("n").alias("n"), F.min("anchor").alias("anchor"), F.max(F.struct("n", "kind")).getField("kind").alias("kind")
    )
    customers = materialize(customers)
    products = materialize(_product_groups(owned, customers))
    groups = products.groupBy("prueba", "grupo").agg(F.count("*").alias("size"))
    anchors = products.select("prueba", F.col("articulo").alias("anchor"), "grupo")
    customers = materialize(customers.join(anchors, ["prueba", "anchor"]).join(groups, ["prueba", "grupo"]).drop("anchor"))

    of_kind = customers.select("prueba", "cliente", "kind").join(owned.drop("kind"), ["prueba", "cliente"])
    of_kind = of_kind.groupBy("prueba", "kind", "articulo").agg(F.count("*").alias("k"))
    every = customers.groupBy("prueba", "grupo").agg(F.count("*").alias("everyone"))
    lists = customers.select("prueba", "grupo", "kind").distinct().join(every, ["prueba", "grupo"]).join(products, ["prueba", "grupo"])
    lists = lists.join(of_kind, ["prueba", "kind", "articulo"], "left")
    worth = F.coalesce("k", F.lit(0)) + F.lit(PRIOR_CUSTOMERS) * F.col("buyers") / F.col("everyone")
    lists = _ranked(lists.withColumn("worth", worth), ["prueba", "grupo", "kind"], [F.desc("worth"), F.desc("buyers"), F.col("articulo")])

    def places(rows: DataFrame, n: Column) -> DataFrame:
        return rows.withColumn("rank", F.explode(F.sequence(F.lit(1).cast("long"), n)))

    own = places(customers, F.least(F.col("n") + offers, F.col("size")))
    own = own.join(lists.select("prueba", "grupo", "kind", "rank", "articulo"), ["prueba", "grupo", "kind", "rank"])
    # Who has nearly all products of the group sees others too; fewer than n + offers places are the group's own.
    short = places(customers.where(F.col("size") - F.col("n") < offers), F.col("n") + 2 * offers)
    widely = _ranked(products, ["prueba"], [F.desc("buyers"), F.col("articulo")])
    others = short.join(widely.withColumnRenamed("grupo", "other"), ["prueba", "rank"]).where("grupo != other")
    columns = ["prueba", "cliente", "articulo", "rank"]
    found = own.select(*columns, F.lit(0).alias("far")).union(others.select(*columns, F.lit(1).alias("far")))

    new = found.join(owned.select("prueba", "cliente", "articulo"), ["prueba", "cliente", "articulo"], "left_anti")
    place = F.row_number().over(Window.partitionBy("prueba", "cliente").orderBy("far", "rank"))
    best = new.withColumn("posicion", place).where(F.col("posicion") <= offers)
    late = pairs.where("late").select("cliente", "articulo", F.lit(True).alias("hit"))
    return best.join(late, ["cliente", "articulo"], "left").select(
        "cliente", "prueba", "posicion", "articulo", F.when(F.col("prueba"), F.coalesce("hit", F.lit(False))).alias("comprado")
    )
