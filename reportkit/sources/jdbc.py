"""Tables of an external database read in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 64,
              fetchsize: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` ranges of ``partition_column``.

    When the key bounds are not given they are read first with one
    ``min``/``max`` query run by the database.  Each range becomes one task
    with its own connection, and ``fetchsize`` rows travel per round trip.
    Credentials come in ``properties`` (user, password, driver).
    """
    props = dict(properties, fetchsize=str(fetchsize))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                 f"FROM {table}) bounds", properties=props).first()
        lower, upper = bounds["lo"], bounds["hi"]
        if lower is None:
            return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=num_partitions,
                           properties=props)
