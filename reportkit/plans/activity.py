"""Volume views of the account activity feed, the largest input.

Most of these are grouped aggregations with map-side partial aggregation, so
a customer holding a tenth of the feed is pre-reduced inside each task before
anything is shuffled.  Distinct counts that only need to be approximately
right use HyperLogLog sketches instead of shuffling distinct pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates
from reportkit.operators import rows, summarise
from reportkit.plans import reference_sql as q
from reportkit.session import read_table

LATE_AFTER_DAYS = 7  # delays above this many days are "very_late"


def with_activity_day(activity: DataFrame) -> DataFrame:
    """Add ``activity_day``: the activity text date read as ``yyyy-MM-dd`` (NULL when unreadable)."""
    return activity.withColumn("activity_day", dates.iso_day("activity_dt"))


def activity_counts_by_day_code(activity: DataFrame) -> DataFrame:
    """Rows, distinct customers and distinct accounts per day and code (NULLs are groups).

    Each row counts once for its customer and once for its account.  These are
    dealt to tasks of bounded size, where repeats fall together, so the distinct
    counts are sums over the tasks.
    """
    customer = F.struct(F.lit(True).alias("is_customer"), F.col("customer_id").alias("id"))
    account = F.struct(F.lit(False).alias("is_customer"), F.col("account_id").alias("id"))
    seen = with_activity_day(activity).select("activity_day", "activity", F.inline(F.array(customer, account)))
    keys = ["activity_day", "activity", "is_customer", "id"]
    once = (rows.deal_out(seen, rows.tasks_for(activity, copies=2), *keys)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    known = F.col("id").isNotNull()
    return (once.groupBy("activity_day", "activity")
            .agg(F.sum(F.when(F.col("is_customer"), F.col("n"))).alias("rows"),
                 F.count_if(known & F.col("is_customer")).alias("customers"),
                 F.count_if(known & ~F.col("is_customer")).alias("accounts")))


def activity_rows_per_customer(activity: DataFrame) -> DataFrame:
    """Rows, openings, closings and first/last readable day per customer."""
    code = F.col("activity")
    return (with_activity_day(activity).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(code == "OP", 1)).alias("opens"),
                 F.count(F.when(code == "CL", 1)).alias("closes"),
                 F.min("activity_day").alias("first_day"),
                 F.max("activity_day").alias("last_day")))


def late_activity_by_load_date(activity: DataFrame) -> DataFrame:
    """Rows per load date by delay band (load date minus activity day)."""
    delay = F.datediff("load_date", "activity_day")
    band = (F.when(delay <= 0, F.lit("on_time"))
            .when(delay <= LATE_AFTER_DAYS, F.lit("late"))
            .otherwise(F.lit("very_late")))
    return (with_activity_day(activity).where(F.col("activity_day").isNotNull())
            .withColumns({"delay": delay, "band": band})
            .groupBy("load_date", "band")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("delay").alias("max_delay")))


def approx_daily_active_customers(activity: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct active customers per readable day (HLL sketch, ~0.8% error)."""
    return (with_activity_day(activity).where(F.col("activity_day").isNotNull())
            .groupBy("activity_day")
            .agg(summarise.sketch_distinct("customer_id", lg_k).alias("active_est")))


def top_active_customers(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most rows.

    Counts per customer come from a partially aggregated group-by (exact,
    so well inside any error bound); the top k are taken with a distributed
    top-k (per-partition heaps, then a merge of k rows each).
    """
    counts = activity.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.orderBy(F.col("rows_est").desc(), F.col("customer_id")).limit(k)


# ---------------------------------------------------------------- entry points

def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_activity")


def run_activity_counts_by_day_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_counts_by_day_code(_activity(spark, data_dir))


def run_activity_rows_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_rows_per_customer(_activity(spark, data_dir))


def run_late_activity_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_activity_by_load_date(_activity(spark, data_dir))


def run_approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_customers(_activity(spark, data_dir))


def run_approx_top_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_active_customers(_activity(spark, data_dir), 20)


def run_approx_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month and normalised sale category."""
    sales = read_table(spark, data_dir, "new_sales")
    t = dates.sale_time("activity_date")
    keyed = (sales.select(dates.month_start(F.to_date(t)).alias("month_start"),
                          F.upper(F.trim("product_category")).alias("category"), "customer_id")
             .where(F.col("month_start").isNotNull()))
    return summarise.distinct_estimate(keyed, ["month_start", "category"], "customer_id",
                                       "customers_est", exact_below=100)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAY = q.iso_day("activity_dt")

ACTIVITY_COUNTS_BY_DAY_CODE_SQL = f"""
SELECT {_DAY} AS activity_day, activity, count(*) AS rows,
       count(DISTINCT customer_id) AS customers, count(DISTINCT account_id) AS accounts
FROM subscriber_activity GROUP BY 1, 2
"""

ACTIVITY_ROWS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS rows, count(*) FILTER (WHERE activity = 'OP') AS opens,
       count(*) FILTER (WHERE activity = 'CL') AS closes, min({_DAY}) AS first_day,
       max({_DAY}) AS last_day
FROM subscriber_activity GROUP BY customer_id
"""

LATE_ACTIVITY_BY_LOAD_DATE_SQL = f"""
WITH a AS (SELECT load_date, CAST(load_date - {_DAY} AS INTEGER) AS delay FROM subscriber_activity
           WHERE {_DAY} IS NOT NULL)
SELECT load_date, CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 7 THEN 'late'
                       ELSE 'very_late' END AS band, count(*) AS rows, max(delay) AS max_delay
FROM a GROUP BY 1, 2
"""
