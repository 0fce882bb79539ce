"""Cross-sell propensity scoring with additive rules, and the label columns.

A scorer is a function ``DataFrame -> DataFrame`` that reads the columns
``venta``, ``mb``, ``cliente``, ``tipo_de_cliente`` and ``categoria`` and adds
``_p``, the unrounded probability of a cross-sale.  The rule scorers work in
integer basis points so that every threshold test is exact; the trained model
(``ventana.operators.model``) is another scorer with the same shape.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scorer = Callable[[DataFrame], DataFrame]

UNKNOWN = "Unknown"

# Additive rule weights in basis points.  Start value, then the first matching band of
# each factor; the score is clamped to [500, 9500] basis points.
BASE_POINTS = 3000
CLAMP_POINTS = (500, 9500)
# Sales bands (sales above the bound -> points) of the default and of the fallback scorer.
SALES_BANDS = [(10000, 2500), (5000, 1500), (1000, 1000)]
BASIC_SALES_BANDS = [(50000, 2500), (20000, 1500), (5000, 1000)]
# Margin ratio bands, applied only when sales and margin are both positive.
MARGIN_BANDS = [("0.30", 2000), ("0.15", 1000)]
# Words looked for in the upper-cased customer type and product category.
TYPE_WORDS = [("EMPRESA", 1500), ("GOBIERNO", 2000), ("PARTICULAR", 500)]
CATEGORY_WORDS = [("ELECTRICO", 1000), ("MECANICO", 800), ("HERRAMIENTA", 1200)]


def jitter_points(name: Column) -> Column:
    """A fixed per-customer offset in [-500, 500] basis points: the first 8 hex digits of
    the MD5 of the name (UTF-8), read unsigned, modulo 1001, minus 500."""
    h = F.conv(F.substring(F.md5(name), 1, 8), 16, 10).cast("long")
    return (h % 1001 - 500).cast("int")


def _first_band(value: Column, bands, strict_greater=True) -> Column:
    expr = None
    for bound, points in bands:
        cond = value > F.lit(Decimal(bound))
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0))


def _first_word(text: Column, words) -> Column:
    up = F.upper(text)
    expr = None
    for word, points in words:
        cond = up.contains(word)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return F.coalesce(expr.otherwise(F.lit(0)), F.lit(0))


def _margin_points(v: Column, m: Column) -> Column:
    expr = None
    for ratio, points in MARGIN_BANDS:
        cond = m > v * F.lit(Decimal(ratio))
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return F.when((v > 0) & (m > 0), expr.otherwise(F.lit(0))).otherwise(F.lit(0))


def rule_points(venta: Column, mb: Column, tipo: Column | None, categoria: Column | None, name: Column,
                sales_bands=SALES_BANDS, use_text: bool = True, jitter: bool = True) -> Column:
    """The additive rule score in basis points (an integer in [500, 9500])."""
    v = F.coalesce(venta, F.lit(0))
    m = F.coalesce(mb, F.lit(0))
    pts = F.lit(BASE_POINTS) + _first_band(v, sales_bands) + _margin_points(v, m)
    if use_text:
        pts = pts + _first_word(F.coalesce(tipo, F.lit(UNKNOWN)), TYPE_WORDS)
        pts = pts + _first_word(F.coalesce(categoria, F.lit(UNKNOWN)), CATEGORY_WORDS)
    if jitter:
        pts = pts + jitter_points(F.coalesce(name, F.lit(UNKNOWN)))
    return F.least(F.greatest(pts, F.lit(CLAMP_POINTS[0])), F.lit(CLAMP_POINTS[1])).cast("int")


def rule_scorer(df: DataFrame, jitter: bool = True) -> DataFrame:
    """The default scorer: sales, margin ratio, customer type and category bands."""
    bp = rule_points(F.col("venta"), F.col("mb"), F.col("tipo_de_cliente"), F.col("categoria"), F.col("cliente"),
                     jitter=jitter)
    return df.withColumn("_p", bp.cast("double") / F.lit(10000.0))


def basic_rule_scorer(df: DataFrame, jitter: bool = True) -> DataFrame:
    """The simpler fallback scorer: other sales bands, margin ratio and the jitter only."""
    bp = rule_points(F.col("venta"), F.col("mb"), None, None, F.col("cliente"),
                     sales_bands=BASIC_SALES_BANDS, use_text=False, jitter=jitter)
    return df.withColumn("_p", bp.cast("double") / F.lit(10000.0))


def probability(p: Column) -> Column:
    return F.round(p, 4)


def label_columns(p: Column, threshold: Column | float = 0.5) -> dict[str, Column]:
    """Service labels of an unrounded probability ``p``."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.when(p >= thr, F.lit(1)).otherwise(F.lit(0))
    return {
        "probability": probability(p),
        "prediction": pred,
        "recommendation": F.when(pred == 1, F.lit("Sí")).otherwise(F.lit("No")),
        "priority": F.when(p >= 0.7, "Alta").when(p >= 0.5, "Media").when(p >= 0.3, "Baja").otherwise("Muy Baja"),
        "confidence": F.when((p > 0.6) | (p < 0.4), F.lit("Alta")).otherwise(F.lit("Media")),
        "threshold_used": thr.cast("double"),
    }


def basic_label_columns(p: Column, threshold: float = 0.5) -> dict[str, Column]:
    """Labels of the fallback scorer: three priority bands, no confidence."""
    pred = F.when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
    return {
        "probability": probability(p),
        "prediction": pred,
        "recommendation": F.when(pred == 1, F.lit("Sí")).otherwise(F.lit("No")),
        "priority": F.when(p >= 0.7, "Alta").when(p >= 0.5, "Media").otherwise("Baja"),
    }


def ui_label_columns(p: Column) -> dict[str, Column]:
    """The dashboard's own bands, used when a scorer sends no labels."""
    return {
        "probability": probability(p),
        "priority": F.when(p >= 0.8, "Alta").when(p >= 0.6, "Media").when(p >= 0.4, "Baja").otherwise("Muy Baja"),
        "confidence": F.when(p >= 0.9, "Muy Alta").when(p >= 0.7, "Alta").when(p >= 0.5, "Media").otherwise("Baja"),
    }


def _ledger_inputs(df: DataFrame, **more: Column) -> DataFrame:
    """Scoring inputs of ledger lines: null amounts as 0 and null text as 'Unknown';
    negative amounts are kept."""
    return df.select(
        *[c.alias(name) for name, c in more.items()],
        "id",
        F.coalesce("venta", F.lit(0).cast("decimal(15,4)")).alias("venta"),
        F.coalesce("mb", F.lit(0).cast("decimal(15,4)")).alias("mb"),
        F.coalesce("cliente", F.lit(UNKNOWN)).alias("cliente"),
        F.coalesce("tipo_de_cliente", F.lit(UNKNOWN)).alias("tipo_de_cliente"),
        F.coalesce("categoria", F.lit(UNKNOWN)).alias("categoria"),
    )


def rule_score(df: DataFrame, threshold: float = 0.5, scorer: Scorer = rule_scorer) -> DataFrame:
    """Score every ledger line and label it (one row per line)."""
    scored = scorer(_ledger_inputs(df))
    labels = label_columns(F.col("_p"), threshold)
    return scored.select("id", *[c.alias(n) for n, c in labels.items()])


def basic_rule_score(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every ledger line with the fallback rule set."""
    scored = basic_rule_scorer(_ledger_inputs(df))
    labels = basic_label_columns(F.col("_p"), threshold)
    return scored.select("id", *[c.alias(n) for n, c in labels.items()])


def rule_score_ui_labels(df: DataFrame, scorer: Scorer = rule_scorer) -> DataFrame:
    """Rule scores labelled with the dashboard's own priority and confidence bands."""
    scored = scorer(_ledger_inputs(df))
    labels = ui_label_columns(F.col("_p"))
    return scored.select("id", *[c.alias(n) for n, c in labels.items()])


def rule_probability(df: DataFrame, scorer: Scorer = rule_scorer, **more: Column) -> DataFrame:
    """``id`` with the unrounded probability ``p`` of every ledger line, and the columns ``more`` of the line."""
    scored = scorer(_ledger_inputs(df, **more))
    return scored.select("id", F.col("_p").alias("p"), *more)
