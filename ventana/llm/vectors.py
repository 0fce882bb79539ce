"""Usable rows of a table of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """(id, v) for the rows of (vec_id, embedding) that can be compared; ``v`` is array<float> or array<double>.

    Rows without an id, and vectors that are null, zero, or hold null or non-finite
    components, are left out, as are vectors of another length than most.
    """
    kind = "array<float>" if table.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(kind).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("v") == (usual["length"] if usual else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix in double precision."""
    rows = len(column)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.flatten().to_numpy().astype(float).reshape(rows, -1) if rows else np.zeros((0, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
