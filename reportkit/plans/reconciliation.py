"""Daily sales reconciliation.

Each dated sale gets the price plan, offer and closing code of the closings
recorded for the same day, ZIP, customer and product; sale days are numbered
in date order.  The classic form of this job loops over the days and builds
one query per day, so its plan and its scans of the sales grow with the number
of days.  Here the day is simply one more join key: one join covers every
day, and the day numbers come from a per-day table joined back.

Scale notes.  Closings are reduced to distinct (key, plan, offer, code)
before the join, so repeated closings never multiply sales, and the distinct
of the result reuses the join's partitioning; the number of tasks grows with
the sales, so none has to hold more of them.  The day table holds one row
per calendar day (at most 366 per year spanned, whatever the data volume);
numbering it needs a single ordered window, and it is broadcast to the
result, so the result is never shuffled by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates, text
from reportkit.operators import ordered, rows
from reportkit.plans import reference_sql as q
from reportkit.plans.sales import SALE_COLUMNS
from reportkit.session import new_database_name, new_run_dir, read_table
from reportkit.sources import catalog

RESULT_COLUMNS = ["activity_date", "customer_id", "customer_zip", "product_category",
                  "product_price_plan", "product_offer", "product_code", "product_quantity",
                  "product_price", "product_discount", "product_price_net", "closing_code",
                  "item"]
CLOSING_GROUP = ["customer_id", "customer_location", "product_category", "product_price_plan",
                 "product_offer", "product_code", "product_price", "activity_date",
                 "closing_code"]
MATCH_KEYS = ["sale_day", "customer_zip", "customer_id", "product_code"]


def dated_sales(sales: DataFrame) -> DataFrame:
    """Add ``sale_day``: the sale text date read strictly (NULL when unreadable)."""
    return sales.withColumn("sale_day", dates.sale_day("activity_date"))


def closing_keys(closings: DataFrame, with_details: bool = True) -> DataFrame:
    """Distinct closings keyed like the sales: day, ZIP, customer, product.

    Closings with an unreadable day are dropped: they match nothing.
    """
    details = ["product_price_plan", "product_offer", "closing_code"] if with_details else []
    return (closings.select(dates.closing_day("activity_date").alias("sale_day"),
                            F.col("customer_location").alias("customer_zip"),
                            "customer_id", "product_code", *details)
            .where(F.col("sale_day").isNotNull())
            .distinct())


def sale_day_ordinals(sales: DataFrame, start: int = 0) -> DataFrame:
    """Sales per readable sale day, days numbered from ``start`` in date order."""
    per_day = (dated_sales(sales).where(F.col("sale_day").isNotNull())
               .groupBy("sale_day").agg(F.count(F.lit(1)).alias("sales")))
    return ordered.number_keys(per_day, "sale_day", "item", start)


def reconcile_daily(sales: DataFrame, closings: DataFrame, item_start: int = 0) -> DataFrame:
    """Attach plan, offer and closing code to each dated sale; number the sale days.

    Sales without a readable day are left out.  Identical result rows collapse
    to one; a sale matching closings with different codes gives one row each.
    """
    return _reconciled(sales, closing_keys(closings), sale_day_ordinals(sales, item_start))


def _reconciled(sales: DataFrame, keys: DataFrame, day_numbers: DataFrame) -> DataFrame:
    """The reconciliation plan over prepared closing keys and day numbers."""
    dated = dated_sales(sales).where(F.col("sale_day").isNotNull())
    tasks = rows.tasks_for(sales)
    matched = rows.deal_out(dated, tasks, *MATCH_KEYS).join(rows.deal_out(keys, tasks, *MATCH_KEYS), MATCH_KEYS, "left")
    days = F.broadcast(day_numbers.select("sale_day", "item"))
    return (matched.select("sale_day", *[c for c in RESULT_COLUMNS if c != "item"])
            .distinct()
            .join(days, "sale_day")
            .select(*RESULT_COLUMNS))


def undated_sales(sales: DataFrame) -> DataFrame:
    """Sales whose date text is NULL or unreadable, with the reason."""
    return (dated_sales(sales).where(F.col("sale_day").isNull())
            .select(*SALE_COLUMNS,
                    F.when(F.col("activity_date").isNull(), F.lit("missing_date"))
                    .otherwise(F.lit("unreadable_date")).alias("reason")))


def closing_totals_by_group(closings: DataFrame) -> DataFrame:
    """Quantity, discount and net sums of closings over the nine descriptive columns."""
    return closings.groupBy(*CLOSING_GROUP).agg(
        F.sum("product_quantity").alias("product_quantity"),
        F.sum("product_discount").alias("product_discount"),
        F.sum("product_price_net").alias("product_price_net"))


def sales_without_closing(sales: DataFrame, closings: DataFrame) -> DataFrame:
    """Dated sales that no closing matches (an anti join on the four keys)."""
    dated = dated_sales(sales).where(F.col("sale_day").isNotNull())
    return (dated.join(closing_keys(closings, with_details=False), MATCH_KEYS, "left_anti")
            .select(*SALE_COLUMNS, "sale_day"))


def reconciliation_match_rate(sales: DataFrame, closings: DataFrame) -> DataFrame:
    """Per sale day: sales, sales with at least one matching closing, and their share."""
    dated = dated_sales(sales).where(F.col("sale_day").isNotNull())
    keys = closing_keys(closings, with_details=False).withColumn("__hit", F.lit(1))
    return (dated.join(keys, MATCH_KEYS, "left")
            .groupBy("sale_day")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count("__hit").alias("matched"))
            .withColumn("match_rate", F.col("matched") / F.col("sales")))


def reconcile_and_save(spark: SparkSession, sales: DataFrame, closings: DataFrame, db: str,
                       stage_intermediates: bool = False,
                       keep_intermediates: bool = False) -> str:
    """Run the reconciliation as a table job: quarantine, result, optional staging.

    Sales with a NULL or unreadable date go to a quarantine table and the
    result is written as a table, computed over all days in one plan.  With
    ``stage_intermediates`` the day table and the distinct closing keys are
    first written as tables and the result is computed from them (cutting the
    lineage of a long run); they are dropped afterwards unless
    ``keep_intermediates``.  Returns the result table name.
    """
    if stage_intermediates:
        catalog.save_all([(undated_sales(sales), f"{db}.sales_quarantine"),
                          (sale_day_ordinals(sales), f"{db}.tmp_day_count"),
                          (closing_keys(closings), f"{db}.tmp_closing_keys")])
        result = _reconciled(sales, spark.table(f"{db}.tmp_closing_keys"),
                             spark.table(f"{db}.tmp_day_count"))
        catalog.save_table(result, f"{db}.reconciliation")
    else:
        catalog.save_all([(undated_sales(sales), f"{db}.sales_quarantine"),
                          (reconcile_daily(sales, closings), f"{db}.reconciliation")])
    if stage_intermediates and not keep_intermediates:
        catalog.drop_tables(spark, [f"{db}.tmp_day_count", f"{db}.tmp_closing_keys"])
    return f"{db}.reconciliation"


def publish_day(result: DataFrame, path: str, day: dt.date) -> None:
    """Replace one sale day under ``path`` by its rows in ``result``, also when it has none."""
    of_day = result.where(dates.sale_day("activity_date") == F.lit(day))
    of_day.write.mode("overwrite").parquet(f"{path}/sale_day={day.isoformat()}")


def publish_by_day(result: DataFrame, path: str) -> None:
    """Write reconciliation rows partitioned by sale day; only days present are replaced."""
    with_day = result.withColumn("sale_day", dates.sale_day("activity_date"))
    catalog.write_partitioned_path(with_day, path, "sale_day")


def reconciliation_by_closing_code(result: DataFrame, tasks: int = 1) -> DataFrame:
    """Reconciled rows, customers and net amount per sale day and closing code (NULL when
    no closing matched): how the day's sales were closed.

    Customers are told apart in ``tasks`` tasks; see ``rows.tasks_for``.
    """
    keys = ["sale_day", "closing_code", "customer_id"]
    with_day = result.select(dates.sale_day("activity_date").alias("sale_day"), "closing_code", "customer_id", "product_price_net")
    once = (rows.deal_out(with_day, tasks, *keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("product_price_net").alias("net")))
    return (once.groupBy("sale_day", "closing_code")
            .agg(F.sum("n").alias("rows"), F.count("customer_id").alias("customers"), F.sum("net").alias("net")))


# ---------------------------------------------------------------- entry points

def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "new_sales"), read_table(spark, data_dir, "closings")


def run_reconcile_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, closings = _inputs(spark, data_dir)
    db = catalog.attach_library(spark, new_database_name("reconcile"),
                                new_run_dir(spark, "reconcile"))
    return spark.table(reconcile_and_save(spark, sales, closings, db))


def run_reconcile_daily_sales_from_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation with sale days numbered from 1."""
    return reconcile_daily(*_inputs(spark, data_dir), item_start=1)


def run_drop_intermediate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, closings = _inputs(spark, data_dir)
    db = catalog.attach_library(spark, new_database_name("reconcile"),
                                new_run_dir(spark, "reconcile"))
    table = reconcile_and_save(spark, sales, closings, db, stage_intermediates=True)
    return spark.table(table)


def run_reconciliation_by_closing_code(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, closings = _inputs(spark, data_dir)
    return reconciliation_by_closing_code(reconcile_daily(sales, closings), rows.tasks_for(sales))


def run_daily_sale_day_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, _ = _inputs(spark, data_dir)
    return sale_day_ordinals(sales).select("sale_day", "sales", "item")


def run_closing_totals_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    _, closings = _inputs(spark, data_dir)
    return closing_totals_by_group(closings)


def run_sales_without_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_without_closing(*_inputs(spark, data_dir))


def run_reconciliation_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation_match_rate(*_inputs(spark, data_dir))


def run_publish_reconciliation_by_day(spark: SparkSession, data_dir: str,
                                      day: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Publish the whole result by day, rerun one day, and read the folder back."""
    sales, closings = _inputs(spark, data_dir)
    path = new_run_dir(spark, "reconcile_by_day") + "/reconciliation"
    result = reconcile_daily(sales, closings)
    publish_by_day(result, path)
    publish_day(result, path, day)
    schema = result.withColumn("sale_day", dates.sale_day("activity_date")).schema
    back = spark.read.schema(schema).parquet(path)
    return back.select("sale_day", *RESULT_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MATCHED = f"""
WITH s AS (SELECT *, {q.sale_day('activity_date')} AS sale_day FROM new_sales),
  c AS (SELECT *, {q.closing_day('activity_date')} AS closing_day FROM closings),
  days AS (SELECT sale_day, CAST(row_number() OVER (ORDER BY sale_day) - 1 AS INTEGER) AS item
           FROM (SELECT DISTINCT sale_day FROM s WHERE sale_day IS NOT NULL)),
  m AS (SELECT DISTINCT s.sale_day, s.activity_date, s.customer_id, s.customer_zip,
               s.product_category, c.product_price_plan, c.product_offer, s.product_code,
               s.product_quantity, s.product_price, s.product_discount, s.product_price_net,
               c.closing_code
        FROM s LEFT JOIN c ON s.sale_day = c.closing_day AND s.customer_zip = c.customer_location
             AND s.customer_id = c.customer_id AND s.product_code = c.product_code
        WHERE s.sale_day IS NOT NULL)"""

RECONCILE_DAILY_SALES_SQL = f"""{_MATCHED}
SELECT {', '.join('m.' + c for c in RESULT_COLUMNS if c != 'item')}, d.item
FROM m JOIN days d ON m.sale_day = d.sale_day
"""

RECONCILE_DAILY_SALES_FROM_ONE_SQL = f"SELECT * REPLACE (item + 1 AS item) FROM ({RECONCILE_DAILY_SALES_SQL})"

DROP_INTERMEDIATE_TABLES_SQL = RECONCILE_DAILY_SALES_SQL

PUBLISH_RECONCILIATION_BY_DAY_SQL = f"""{_MATCHED}
SELECT m.sale_day, {', '.join('m.' + c for c in RESULT_COLUMNS if c != 'item')}, d.item
FROM m JOIN days d ON m.sale_day = d.sale_day
"""

RECONCILIATION_BY_CLOSING_CODE_SQL = f"""{_MATCHED}
SELECT m.sale_day, m.closing_code, count(*) AS rows, count(DISTINCT m.customer_id) AS customers,
       sum(m.product_price_net) AS net
FROM m GROUP BY 1, 2
"""

DAILY_SALE_DAY_ORDINALS_SQL = f"""
WITH s AS (SELECT {q.sale_day('activity_date')} AS sale_day FROM new_sales)
SELECT sale_day, count(*) AS sales,
       CAST(row_number() OVER (ORDER BY sale_day) - 1 AS INTEGER) AS item
FROM s WHERE sale_day IS NOT NULL GROUP BY sale_day
"""

CLOSING_TOTALS_BY_GROUP_SQL = f"""
SELECT {', '.join(CLOSING_GROUP)}, sum(product_quantity) AS product_quantity,
       sum(product_discount) AS product_discount, sum(product_price_net) AS product_price_net
FROM closings GROUP BY ALL
"""

SALES_WITHOUT_CLOSING_SQL = f"""
WITH s AS (SELECT *, {q.sale_day('activity_date')} AS sale_day FROM new_sales),
  c AS (SELECT *, {q.closing_day('activity_date')} AS closing_day FROM closings)
SELECT {', '.join('s.' + c for c in SALE_COLUMNS)}, s.sale_day FROM s
WHERE s.sale_day IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM c WHERE s.sale_day = c.closing_day AND s.customer_zip = c.customer_location
    AND s.customer_id = c.customer_id AND s.product_code = c.product_code)
"""

RECONCILIATION_MATCH_RATE_SQL = f"""
WITH s AS (SELECT *, {q.sale_day('activity_date')} AS sale_day FROM new_sales),
  c AS (SELECT *, {q.closing_day('activity_date')} AS closing_day FROM closings),
  f AS (SELECT s.sale_day, EXISTS (SELECT 1 FROM c WHERE s.sale_day = c.closing_day
          AND s.customer_zip = c.customer_location AND s.customer_id = c.customer_id
          AND s.product_code = c.product_code) AS hit
        FROM s WHERE s.sale_day IS NOT NULL)
SELECT sale_day, count(*) AS sales, sum(CASE WHEN hit THEN 1 ELSE 0 END) AS matched,
       sum(CASE WHEN hit THEN 1 ELSE 0 END) / count(*) AS match_rate
FROM f GROUP BY sale_day
"""


# ---------------------------------------------------------------- closings text fields

def parse_closing_date_texts(closings: DataFrame) -> DataFrame:
    """Each distinct closing date text (year-day-month) with its parse and row count."""
    texts = (closings.where(F.col("activity_date").isNotNull())
             .groupBy(F.col("activity_date").alias("raw"))
             .agg(F.count(F.lit(1)).alias("rows")))
    t = dates.closing_time("raw")
    return texts.select("raw", t.alias("closing_time"), F.to_date(t).alias("closing_day"),
                        t.isNotNull().alias("valid"), "rows")


def parse_price_plan_numbers(closings: DataFrame) -> DataFrame:
    """Each distinct price plan (NULL included) read as a number when it is a numeric code."""
    plans = closings.groupBy(F.col("product_price_plan").alias("plan")).agg(
        F.count(F.lit(1)).alias("closings"))
    return plans.select("plan", text.digits_as_long("plan", 15).alias("plan_number"), "closings")


def closings_by_day_code(closings: DataFrame) -> DataFrame:
    """Closings per closing day (NULL when the date is unreadable) and closing code as
    stored: rows, distinct customers, quantity and net amount."""
    return (closings.withColumn("closing_day", dates.closing_day("activity_date"))
            .groupBy("closing_day", "closing_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("product_quantity").alias("quantity"),
                 F.sum("product_price_net").alias("net")))


def run_closings_by_day_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return closings_by_day_code(read_table(spark, data_dir, "closings"))


def run_parse_closing_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_closing_date_texts(read_table(spark, data_dir, "closings"))


def run_parse_price_plan_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_price_plan_numbers(read_table(spark, data_dir, "closings"))


PARSE_CLOSING_DATE_TEXTS_SQL = f"""
SELECT activity_date AS raw, {q.closing_time('activity_date')} AS closing_time,
       CAST({q.closing_time('activity_date')} AS DATE) AS closing_day,
       {q.closing_time('activity_date')} IS NOT NULL AS valid, count(*) AS rows
FROM closings WHERE activity_date IS NOT NULL GROUP BY activity_date
"""

CLOSINGS_BY_DAY_CODE_SQL = f"""
SELECT {q.closing_day('activity_date')} AS closing_day, closing_code, count(*) AS rows,
       count(DISTINCT customer_id) AS customers, sum(product_quantity) AS quantity,
       sum(product_price_net) AS net
FROM closings GROUP BY 1, 2
"""

PARSE_PRICE_PLAN_NUMBERS_SQL = """
SELECT product_price_plan AS plan,
       CASE WHEN regexp_full_match(product_price_plan, '[0-9]{1,15}')
            THEN CAST(product_price_plan AS BIGINT) END AS plan_number,
       count(*) AS closings
FROM closings GROUP BY product_price_plan
"""
