"""Result tables of streaming jobs, written per micro-batch and keyed by batch id.

``foreachBatch`` may run a batch again after a failure, so every write goes to a
folder named after the batch id (overwritten on a replay) and readers only take
complete folders (``_SUCCESS``).

* ``ChangeLogTable`` keeps the rows a batch changed (one row per key), so a batch
  writes only its own changes; every ``snapshot_every`` batches the latest row per
  key is folded into a snapshot, and reads combine the newest snapshot with the
  changes after it.
* ``VersionedTable`` keeps a whole small result per batch (e.g. a one-row summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventana.sources import fs


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        versions = fs.committed_numbers(self.spark, self.root, "v=")
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")


class ChangeLogTable:
    """A keyed table maintained from per-batch changes plus periodic snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 snapshot_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.snapshot_every = snapshot_every

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The newest row of every key (keys may be null: grouping keeps null keys)."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def _state_through(self, batch_id: int) -> DataFrame:
        snaps = [s for s in fs.committed_numbers(self.spark, f"{self.root}/snapshots", "upto=") if s <= batch_id]
        base = snaps[-1] if snaps else -1
        parts = []
        if snaps:
            snap = self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/upto={base}")
            parts.append(snap.withColumn("_batch", F.lit(base).cast("long")))
        changes = [b for b in fs.committed_numbers(self.spark, f"{self.root}/changes", "batch=") if base < b <= batch_id]
        if changes:
            paths = [f"{self.root}/changes/batch={b}" for b in changes]
            parts.append(
                self.spark.read.schema(self.schema).parquet(*paths)
                .withColumn("_batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("long"))
            )
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._latest(rows).select(*self.schema.fieldNames())

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        changes.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/changes/batch={batch_id}"
        )
        if self.snapshot_every and batch_id % self.snapshot_every == self.snapshot_every - 1:
            self._state_through(batch_id).write.mode("overwrite").parquet(f"{self.root}/snapshots/upto={batch_id}")

    def read(self) -> DataFrame:
        return self._state_through(1 << 62)
