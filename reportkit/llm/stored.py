"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportkit.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_unused(spark: SparkSession) -> None:
    """Free what finished steps have left behind: shuffle files, broadcast tables and driver memory.

    Spark removes them once the driver's garbage collector finds them unused.  In a
    long job that may be hours later, so call this between its stages, and in loops
    that plan new queries in every round.
    """
    spark.sparkContext._jvm.System.gc()
