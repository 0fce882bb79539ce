"""The range-partitioned global rank and running sums agree with a plain window."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ventana.operators.ranking import rank_with_running_sums


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 5)), min_size=0, max_size=60),
       st.integers(1, 7))
def test_rank_matches_single_window(spark, rows, parts):
    df = spark.createDataFrame([(i, v, g) for i, (v, g) in enumerate(rows)], "k int, v int, g int")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = rank_with_running_sums(df, order, ["v"], partitions=parts).orderBy("ranking").collect()
    w = Window.orderBy(*order)
    want = df.withColumn("ranking", F.row_number().over(w)).withColumn(
        "running_v", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).orderBy("ranking").collect()
    assert [(r.k, r.ranking, r.running_v) for r in got] == [(r.k, r.ranking, r.running_v) for r in want]
