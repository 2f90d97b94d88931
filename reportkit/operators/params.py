"""Parameterised queries.

Values are always bound, never pasted into SQL text, so a value holding
quotes or SQL is matched as plain text.  Table and view names computed at run
time go through ``IDENTIFIER``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bound_query(spark: SparkSession, sql: str, params: dict | None = None,
                **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``:name`` parameter markers bound to ``params``.

    DataFrames passed as keywords are referenced in the text as ``{name}``.
    """
    return spark.sql(sql, args=params or {}, **frames)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def parameterised_view(spark: SparkSession, name: str, sql: str, params: dict | None = None,
                       **frames: DataFrame) -> DataFrame:
    """Define (or replace) a session view from a bound query and return it."""
    df = bound_query(spark, sql, params, **frames)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def set_variable(spark: SparkSession, name: str, sql_type: str, query: DataFrame) -> None:
    """Store a one-value query result in a SQL session variable.

    The query must give one row and one column: several rows raise, none
    assigns NULL (SQL ``SET VAR`` semantics).
    """
    view = f"__var_src_{name}"
    query.createOrReplaceTempView(view)
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {sql_type}")
    spark.sql(f"SET VAR {name} = (SELECT * FROM IDENTIFIER(:v))", args={"v": view})
    spark.catalog.dropTempView(view)


def table_rows(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table whose name is computed at run time."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": table_name})


def set_variables(spark: SparkSession, names_types: dict[str, str], query: DataFrame) -> None:
    """Set several session variables from one one-row query (columns in order)."""
    view = "__vars_src"
    query.createOrReplaceTempView(view)
    for name, sql_type in names_types.items():
        spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {sql_type}")
    targets = ", ".join(names_types)
    spark.sql(f"SET VAR ({targets}) = (SELECT * FROM IDENTIFIER(:v))", args={"v": view})
    spark.catalog.dropTempView(view)


def reset_variable(spark: SparkSession, name: str) -> None:
    """Put a session variable back to its default."""
    spark.sql(f"SET VAR {name} = DEFAULT")


def declare_variable(spark: SparkSession, name: str, sql_type: str, default) -> None:
    """Declare a typed session variable and give it ``default``, also after a reset."""
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {sql_type} DEFAULT CAST(:value AS {sql_type})", args={"value": default})


def variable(name: str) -> Column:
    """The value of a session variable inside a plan.

    It is taken when the column is used, so a DataFrame keeps the value it was built with.
    """
    return F.expr(f"session.{name}")


def filter_by_variable(spark: SparkSession, df: DataFrame, col: str, name: str) -> DataFrame:
    """Rows whose ``col`` equals a session variable; the value never leaves the plan."""
    return df.where(F.col(col) == variable(name))
