"""Global ranks, running totals and one-row attachments without single-partition plans.

A window with no ``partitionBy`` moves every row into one task.  That is fine
after a top-k cut (the input is bounded by the limit) but not over a whole
table, so the unbounded cases use range partitions: each partition is ranked
locally and shifted by the counts and sums of the partitions before it, which
form a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventana.session import work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (a reliable checkpoint in the shared
    checkpoint folder), for an aggregate that several branches of a report read.

    Without it each branch would scan and aggregate the ledger again; the aggregate is
    far smaller than the ledger, so writing it once is the cheaper plan at scale.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting it is
    always safe; the join is an equi-join on a constant key.
    """
    key = "__ventana_one"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), on=key, how="left")
        .drop(key)
    )


def rank_with_running_sums(
    df: DataFrame,
    order: list[Column],
    sum_cols: list[str],
    rank_col: str = "ranking",
    running_prefix: str = "running_",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based global rank in ``order`` and running sums of ``sum_cols``.

    ``order`` must be a total order (end it with the grouping keys).  The rows are
    range-partitioned on ``order`` and checkpointed so the partition of every row
    is fixed; per-partition counts and sums (one row per partition) give each
    partition its offset, and the local rank and running sums are shifted by it.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = "__ventana_pid"
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn(pid, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy(pid).agg(
        F.count(F.lit(1)).alias("__cnt"), *[F.sum(c).alias(f"__sum_{c}") for c in sum_cols]
    )
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        pid,
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__cnt_off"),
        *[F.sum(f"__sum_{c}").over(before).alias(f"__off_{c}") for c in sum_cols],
    )
    local = Window.partitionBy(pid).orderBy(*order)
    local_running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), on=pid, how="left")
    out = out.withColumn(rank_col, (F.row_number().over(local) + F.col("__cnt_off")).cast("long"))
    for c in sum_cols:
        out = out.withColumn(
            f"{running_prefix}{c}",
            F.sum(c).over(local_running) + F.coalesce(F.col(f"__off_{c}"), F.lit(0)),
        )
    return out.drop(pid, "__cnt_off", *[f"__off_{c}" for c in sum_cols])


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "ranking") -> DataFrame:
    """A 1-based global rank in ``order`` (a total order) for an unbounded input."""
    return rank_with_running_sums(df, order, [], rank_col=rank_col)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), optionally numbered 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps its
    own best k, and only those reach the final merge.  The numbering window then
    sees at most k rows.
    """
    if k > TOP_K_IN_ONE_TASK:
        # Too many rows for one task: number them over range partitions instead.
        ranked = rank_rows(df, order, rank_col=rank_col or "__ventana_rank")
        ranked = ranked.filter(F.col(rank_col or "__ventana_rank") <= k)
        return ranked if rank_col else ranked.drop("__ventana_rank")
    out = df.orderBy(*order).limit(k)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out


# Largest ``k`` cut with a single take-ordered task; larger cuts use range partitions.
TOP_K_IN_ONE_TASK = 100_000


def first_rows(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k, for any ``k``: a distributed
    take-ordered while ``k`` is small, a range-partitioned global rank beyond that."""
    if k <= TOP_K_IN_ONE_TASK:
        return top_k(df, order, k, rank_col=rank_col)
    return rank_rows(df, order, rank_col=rank_col).filter(F.col(rank_col) <= k)


def fan_out(requests: DataFrame, limit_col: str, numbered: DataFrame, rank_col: str, max_limit: int) -> DataFrame:
    """Pair every request with the numbered rows it asks for (rank ≤ its limit).

    Small limits expand each request into its ranks and equi-join on the rank; large
    limits join the numbered rows (wherever they are partitioned) with the broadcast
    requests on ``rank ≤ limit``, so no single row or task holds a whole request.
    """
    if max_limit <= TOP_K_IN_ONE_TASK:
        ranks = requests.select("*", F.explode(F.sequence(F.lit(1), F.col(limit_col))).alias(rank_col))
        return ranks.join(numbered, on=rank_col, how="inner")
    return numbered.join(F.broadcast(requests), F.col(rank_col) <= F.col(limit_col), "inner")
