"""The account base month by month, and the activity feed delivered in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions import dates
from reportkit.plans import reference_sql as q
from reportkit.plans.activity import with_activity_day
from reportkit.session import new_run_dir, read_table
from reportkit.sources import files

OPENED, CLOSED = "OP", "CL"
DELIVERY_ORDER = ["customer_id", "activity_dt", "activity", "account_id", "load_date"]
ACTIVITY_COLUMNS = ["activity_dt", "activity", "account_id", "customer_id", "load_date"]
ROWS_PER_FILE = 5_000_000
FEWEST_FILES = 4


def account_base_by_month(activity: DataFrame) -> DataFrame:
    """Accounts open at each month's end, and those opened and closed since the month before.

    An account stands as its latest day with an opening or a closing left it; a
    day with both left it closed.  Each account is reduced to one row per month
    with events, and only months in which its standing changed count.  All months
    from the first event's to the last one's are listed.
    """
    months = (with_activity_day(activity.where(F.col("activity").isin(OPENED, CLOSED)))
              .where(F.col("activity_day").isNotNull())
              .groupBy("account_id", dates.month_end("activity_day").alias("month_end"))
              .agg(F.max(F.struct("activity_day", (F.col("activity") == CLOSED).alias("closed")))["closed"].alias("closed")))
    was_open = F.coalesce(~F.lag("closed").over(Window.partitionBy("account_id").orderBy("month_end")), F.lit(False))
    changes = (months.withColumn("was_open", was_open).groupBy("month_end")
               .agg(F.count_if(~F.col("closed") & ~F.col("was_open")).alias("opened"),
                    F.count_if(F.col("closed") & F.col("was_open")).alias("closed")))
    # From here on there is one row per calendar month.
    ends = F.transform(F.sequence(F.trunc(F.min("month_end"), "month"), F.max("month_end"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    calendar = changes.agg(ends.alias("ends")).select(F.explode("ends").alias("month_end"))
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(changes, "month_end", "left").na.fill(0, ["opened", "closed"])
    return filled.select("month_end", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_accounts"), "opened", "closed")


def deliver_activity_in_order(activity: DataFrame, path: str) -> DataFrame:
    """Deliver the activity feed under ``path`` sorted by customer and day, and read it back.

    The delivery is a folder of files that hold the rows in order when read by file
    name.  Missing values come first; text is ordered as stored.  Returns the rows
    with their ``position`` in the whole delivery, from 1 on.
    """
    count = max(FEWEST_FILES, -(-activity.count() // ROWS_PER_FILE))
    order = [F.asc_nulls_first(c) for c in DELIVERY_ORDER]
    files.write_in_order(activity.select(*ACTIVITY_COLUMNS), path, order, count)
    return files.read_in_order(activity.sparkSession, path)


# ---------------------------------------------------------------- entry points

def run_account_base_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_base_by_month(read_table(spark, data_dir, "subscriber_activity"))


def run_deliver_activity_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliver_activity_in_order(read_table(spark, data_dir, "subscriber_activity"),
                                     new_run_dir(spark, "activity_in_order"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACCOUNT_BASE_BY_MONTH_SQL = f"""
WITH e AS (SELECT account_id, {q.iso_day('activity_dt')} AS day, bool_or(activity = 'CL') AS closed
           FROM subscriber_activity WHERE activity IN ('OP', 'CL') GROUP BY ALL HAVING day IS NOT NULL),
  m AS (SELECT CAST(last_day(CAST(u AS DATE)) AS DATE) AS month_end FROM
        (SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS u FROM e)),
  s AS (SELECT month_end, account_id, NOT max_by(closed, day) AS is_open FROM m JOIN e ON day <= month_end GROUP BY ALL),
  p AS (SELECT s.*, coalesce(b.is_open, false) AS was_open FROM s LEFT JOIN s b
        ON b.account_id = s.account_id AND b.month_end = last_day(date_trunc('month', s.month_end) - INTERVAL 1 DAY))
SELECT month_end, count(*) FILTER (is_open), count(*) FILTER (is_open AND NOT was_open), count(*) FILTER (was_open AND NOT is_open)
FROM p GROUP BY month_end
"""

DELIVER_ACTIVITY_IN_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, activity_dt NULLS FIRST, activity NULLS FIRST,
                          account_id NULLS FIRST, load_date NULLS FIRST) AS position,
       activity_dt, activity, account_id, customer_id, load_date
FROM subscriber_activity
"""
