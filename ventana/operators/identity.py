"""Which customer names and codes of the ledger mean the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventana.functions.columns import not_blank
from ventana.operators.components import connected_components
from ventana.operators.ranking import materialize


def customer_identity_map(df: DataFrame) -> DataFrame:
    """One id and one name for every stored pair of ``cliente`` and ``codigo``.

    Lines that share a name (any case and spacing) or a code belong to one customer, and so
    do chains of such lines.  ``cliente_id`` is the smallest ledger id among the customer's
    lines and ``nombre`` the name that most of them carry.  Pairs without a name and a code
    are left out.

    A name or code stands in the graph as its own smallest ledger id, so the smallest id of
    a component is the customer's id, and only distinct pairs are linked, never lines.
    """
    pairs = df.groupBy("cliente", "codigo").agg(F.count("*").alias("lineas"), F.min("id").alias("_id"))
    name = F.when(not_blank("cliente"), F.regexp_replace(F.lower(F.trim("cliente")), " +", " "))
    code = F.when(not_blank("codigo"), F.trim("codigo"))
    pairs = materialize(pairs.select("*", name.alias("_name"), code.alias("_code")).where("_name IS NOT NULL OR _code IS NOT NULL"))
    for key in ("_name", "_code"):
        first = pairs.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("_id").alias(f"{key}_id"))
        pairs = pairs.join(first, key, "left")
    pairs = materialize(pairs)

    links = pairs.where("_name IS NOT NULL AND _code IS NOT NULL").select(F.col("_name_id").alias("a"), F.col("_code_id").alias("b"))
    found = connected_components(links).select(F.col("id").alias("_node"), "component_id")
    node = F.coalesce("_name_id", "_code_id")
    pairs = pairs.withColumn("_node", node).join(found, "_node", "left")
    pairs = pairs.select("cliente", "codigo", "lineas", F.coalesce("component_id", "_node").alias("cliente_id"))

    names = pairs.where(not_blank("cliente")).groupBy("cliente_id", F.trim("cliente").alias("nombre")).agg(F.sum("lineas").alias("n"))
    names = names.groupBy("cliente_id").agg(F.min(F.struct(-F.col("n"), "nombre")).getField("nombre").alias("nombre"))
    return pairs.join(names, "cliente_id", "left").select("cliente", "codigo", "lineas", "cliente_id", "nombre")
