"""What is bought together: products on one invoice, and categories by one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.columns import not_blank
from ventana.operators.ranking import attach_scalars, materialize

#: Products of an invoice that one task pairs with as many others.
INVOICE_BLOCK = 500


def products_bought_together(df: DataFrame) -> DataFrame:
    """Pairs of products that share invoices: how often, how surely, and how much more than by chance.

    Only sale lines (``venta`` > 0) with an invoice and a product count, each product once per
    invoice.  Products are paired as numbers.  The pairs of an invoice with many products are
    dealt over blocks, so no task holds all pairs of a very large one.
    """
    lines = df.where((F.col("venta") > 0) & not_blank("factura") & not_blank("articulo") & (F.col("articulo") != "N/A"))
    sold = materialize(lines.groupBy("factura", "articulo").agg(F.min("id").alias("id")))
    products = materialize(sold.groupBy("articulo").agg(F.min("id").alias("p"), F.count("*").alias("facturas")))
    items = sold.select("factura", "articulo").join(products.select("articulo", "p"), "articulo").select("factura", "p")

    blocks = F.ceil(F.col("n") / INVOICE_BLOCK).cast("int")
    sizes = items.groupBy("factura").agg(F.count("*").alias("n")).where("n > 1").select("factura", blocks.alias("blocks"))
    items = materialize(items.join(sizes, "factura").withColumn("own", F.pmod(F.xxhash64("p"), "blocks").cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = items.select("factura", F.col("own").alias("i"), other.alias("j"), F.col("p").alias("a"))
    right = items.select("factura", other.alias("i"), F.col("own").alias("j"), F.col("p").alias("b"))
    pairs = left.join(right, ["factura", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("juntas"))

    for x in "ab":
        pairs = pairs.join(products.select(F.col("p").alias(x), F.struct("articulo", "facturas").alias(f"_{x}")), x)
    pairs = attach_scalars(pairs, sold.agg(F.count_distinct("factura").alias("_all")))
    pairs = pairs.select("juntas", "_all", F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
    together = F.col("juntas").cast("double")
    return pairs.select(
        F.col("a.articulo").alias("producto_a"),
        F.col("b.articulo").alias("producto_b"),
        F.col("a.facturas").alias("facturas_a"),
        F.col("b.facturas").alias("facturas_b"),
        F.col("juntas").alias("facturas_juntas"),
        (together / F.col("a.facturas")).alias("confianza_a_b"),
        (together / F.col("b.facturas")).alias("confianza_b_a"),
        (together * F.col("_all") / (F.col("a.facturas").cast("double") * F.col("b.facturas"))).alias("lift"),
    )


def cross_sell_gaps(df: DataFrame) -> DataFrame:
    """The super-categories that each customer has never bought, most promising first.

    ``afinidad`` is the largest share, over the categories that the customer has bought, of
    their buyers who also bought the missing one; ``por_categoria`` gives that share.

    Customers who bought the same categories lack the same ones, so the ranking is made once
    for each such set and then handed to its customers.
    """
    customer, category = F.upper(F.trim("cliente")), F.upper(F.trim("supercategoria"))
    bought = df.where((F.col("venta") > 0) & not_blank("cliente") & not_blank("supercategoria"))
    customers = bought.groupBy(customer.alias("cliente")).agg(F.sort_array(F.collect_set(category)).alias("has"))
    customers = materialize(customers)
    sets = materialize(customers.groupBy("has").agg(F.count("*").alias("n")))

    one = sets.select("has", "n", F.explode("has").alias("b"))
    buyers = materialize(one.groupBy("b").agg(F.sum("n").alias("buyers")))
    both = one.select("n", "b", F.explode("has").alias("supercategoria")).where("b != supercategoria")
    both = both.groupBy("b", "supercategoria").agg(F.sum("n").alias("both"))
    shares = both.join(buyers, "b").select("b", "supercategoria", (F.col("both") / F.col("buyers")).alias("share"))

    best = F.min(F.struct((-F.col("share")).alias("minus"), "b")).alias("best")
    known = one.join(shares, "b").where(~F.array_contains("has", F.col("supercategoria")))
    known = known.groupBy("has", "supercategoria").agg(best)
    missing = attach_scalars(sets.select("has"), buyers.agg(F.collect_list("b").alias("all")))
    missing = missing.select("has", F.explode(F.array_except("all", "has")).alias("supercategoria"))
    gaps = missing.join(known, ["has", "supercategoria"], "left").select(
        "has",
        "supercategoria",
        F.coalesce(-F.col("best.minus"), F.lit(0.0)).alias("afinidad"),
        F.coalesce("best.b", F.col("has")[0]).alias("por_categoria"),
    )
    order = Window.partitionBy("has").orderBy(F.desc("afinidad"), "supercategoria")
    gaps = gaps.withColumn("rank", F.row_number().over(order))
    return customers.join(gaps, "has").select("cliente", "supercategoria", "rank", "afinidad", "por_categoria")
