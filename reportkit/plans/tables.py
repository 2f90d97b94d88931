"""Table housekeeping jobs: report libraries, compressed saves with appends, and
folder-per-category outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.session import new_database_name, new_run_dir, read_table
from reportkit.sources import catalog, files

REPORT_INPUTS = ["report_hist", "subscriber_activity", "model_scores"]
SPLIT_DAY = "2024-07-01"  # history before this day is the first batch, the rest is appended


def attach_report_library(spark: SparkSession, data_dir: str, library: str,
                          location: str) -> DataFrame:
    """Register the report inputs, where they lie, under one database bound to ``location``.

    Returns one row per registered table with its row count, read through the
    qualified ``library.table`` name.
    """
    catalog.attach_library(spark, library, location)
    for name in REPORT_INPUTS:
        catalog.register_files(spark, f"{library}.{name}", f"{data_dir.rstrip('/')}/{name}.parquet")
    counts = None
    for name in REPORT_INPUTS:
        c = spark.table(f"{library}.{name}").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def save_and_append(history: DataFrame, table: str, compression: str = "zstd") -> DataFrame:
    """Overwrite a compressed table with the early history, then append the rest.

    Both batches are computed from the source, never from the target table,
    so the target is never overwritten while it is being read.  Rows with a
    NULL event date are in neither batch.  Rerunning gives the same table.
    """
    first = history.where(F.col("event_dt") < F.lit(SPLIT_DAY))
    second = history.where(F.col("event_dt") >= F.lit(SPLIT_DAY))
    catalog.save_table(first, table, compression=compression)
    catalog.append_table(second, table, compression=compression)
    return history.sparkSession.table(table)


def run_attach_report_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_report_library(spark, data_dir, new_database_name("report_lib"),
                                 new_run_dir(spark, "report_lib"))


def run_save_and_append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    db = catalog.attach_library(spark, new_database_name("saved"), new_run_dir(spark, "saved"))
    history = read_table(spark, data_dir, "report_hist")
    save_and_append(history, f"{db}.report_hist_copy")
    return save_and_append(history, f"{db}.report_hist_copy")


def run_sales_by_category_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales as one folder per exact category value and report each folder."""
    path = new_run_dir(spark, "sales_by_category") + "/new_sales"
    return files.split_by_value(read_table(spark, data_dir, "new_sales"), "product_category",
                                path).select("product_category", "rows")


ATTACH_REPORT_LIBRARY_SQL = """
SELECT 'report_hist' AS table_name, count(*) AS row_count FROM report_hist
UNION ALL SELECT 'subscriber_activity', count(*) FROM subscriber_activity
UNION ALL SELECT 'model_scores', count(*) FROM model_scores
"""

SAVE_AND_APPEND_TABLES_SQL = "SELECT * FROM report_hist WHERE event_dt IS NOT NULL"

SALES_BY_CATEGORY_FOLDERS_SQL = """
SELECT product_category, count(*) AS rows FROM new_sales GROUP BY product_category
"""
