"""Scoring, labels and the super-category heuristic on hand-checked inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ventana.operators import scoring

# A made-up customer that sits on two rule boundaries: sales of exactly 5000 and a
# margin ratio of exactly 0.30.
TEST_RECORD = [(999, "Cliente Test", Decimal(5000), Decimal(1500), "Fabricante químicos", "RESINAS")]
SCHEMA = "id bigint, cliente string, venta decimal(15,4), mb decimal(15,4), tipo_de_cliente string, categoria string"


def test_boundaries_without_and_with_jitter(spark):
    df = spark.createDataFrame(TEST_RECORD, SCHEMA)
    assert scoring.rule_scorer(df, jitter=False).first()._p == 0.5
    assert scoring.basic_rule_scorer(df, jitter=False).first()._p == 0.4
    assert df.select(scoring.jitter_points(F.col("cliente")).alias("j")).first().j == -221
    labelled = scoring.rule_scorer(df).select(
        *[c.alias(n) for n, c in scoring.label_columns(F.col("_p")).items()]
    ).first()
    assert (labelled.probability, labelled.prediction, labelled.priority) == (0.4779, 0, "Baja")


def test_scores_stay_in_range(spark):
    rows = [(i, f"c{i}", Decimal(v), Decimal(m), t, c) for i, (v, m, t, c) in enumerate([
        (10**9, 10**9 - 1, "EMPRESA GOBIERNO", "HERRAMIENTA"),
        (-5000, -100, None, None),
        (0, 0, "", ""),
    ])]
    df = spark.createDataFrame(rows, SCHEMA)
    for r in scoring.rule_scorer(df).collect():
        assert 0.05 <= r._p <= 0.95
