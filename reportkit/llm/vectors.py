"""Shared steps of vector searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared: no missing
    id or vector, no missing or non-finite component.  Of rows that share an id, the
    smallest vector counts."""
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def query_block(queries: int) -> F.Column:
    """A block number from 1 on for a query, so that blocks hold about ``QUERY_BLOCK``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(-(-queries // QUERY_BLOCK) or 1)) + 1


def matrix(table: pa.Table | pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    """A list column of equally long rows as a matrix."""
    values = table[column]
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy().reshape(len(values), -1)


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
