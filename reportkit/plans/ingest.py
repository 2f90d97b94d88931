"""Ingestion of delivered files into typed tables.

Every reader declares its schema (no inference pass, no silent type drift).
Rows that cannot be used are written to a quarantine table with the reason,
so valid plus quarantined rows always account for every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions import dates
from reportkit.sources import catalog, files

CORRUPT = "_corrupt_record"

SALES_SCHEMA = T.StructType([
    T.StructField("activity_date", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_zip", T.IntegerType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_code", T.IntegerType()),
    T.StructField("product_quantity", T.IntegerType()),
    T.StructField("product_price", T.IntegerType()),
    T.StructField("product_discount", T.IntegerType()),
    T.StructField("product_price_net", T.IntegerType()),
])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("activity_dt", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("load_date", T.DateType()),
])

CLOSINGS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_location", T.IntegerType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_price_plan", T.StringType()),
    T.StructField("product_offer", T.LongType()),
    T.StructField("product_code", T.IntegerType()),
    T.StructField("product_quantity", T.IntegerType()),
    T.StructField("product_price", T.IntegerType()),
    T.StructField("product_discount", T.IntegerType()),
    T.StructField("product_price_net", T.IntegerType()),
    T.StructField("activity_date", T.StringType()),
    T.StructField("closing_code", T.StringType()),
])


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def sales_checks() -> dict:
    """What makes a delivered sale usable."""
    return {
        "malformed_row": F.col(CORRUPT).isNull(),
        "missing_customer_id": F.col("customer_id").isNotNull(),
        "missing_product_code": F.col("product_code").isNotNull(),
        "missing_net_amount": F.col("product_price_net").isNotNull(),
        "unreadable_date": F.col("sale_time").isNotNull(),
    }


def ingest_sales_csv(spark: SparkSession, folder: str, db: str) -> DataFrame:
    """Load a folder of sales CSV files into ``db.sales`` and ``db.sales_quarantine``.

    Returns the valid rows read back from the table, with ``sale_time``.
    """
    raw = files.import_files(spark, folder, "csv", _with_corrupt(SALES_SCHEMA),
                             columnNameOfCorruptRecord=CORRUPT)
    typed = raw.withColumn("sale_time", dates.sale_time("activity_date"))
    valid, bad = files.split_valid(typed, sales_checks())
    catalog.save_table(bad, f"{db}.sales_quarantine")
    catalog.save_table(valid.drop(CORRUPT), f"{db}.sales")
    return spark.table(f"{db}.sales")


def ingest_activity_json(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Load JSON-lines activity files, drop exact repeats, add the parsed day, and write
    a table partitioned by load date.  Returns the table read back."""
    raw = files.import_files(spark, folder, "json", ACTIVITY_SCHEMA)
    typed = raw.distinct().withColumn("activity_day", dates.iso_day("activity_dt"))
    catalog.write_partitioned_path(typed, table_path, "load_date", replace_only_present=False)
    back = spark.read.schema(T.StructType(ACTIVITY_SCHEMA.fields[:4] + [
        T.StructField("activity_day", T.DateType()), T.StructField("load_date", T.DateType())
    ])).parquet(table_path)
    return back.select(*[f.name for f in ACTIVITY_SCHEMA.fields], "activity_day")


def ingest_closings_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Load tab-separated closing files with a header into typed rows with ``closing_time``."""
    raw = files.import_files(spark, folder, "tsv", CLOSINGS_SCHEMA)
    return raw.withColumn("closing_time", dates.closing_time("activity_date"))
