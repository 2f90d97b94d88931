"""Jobs over the daily sales feed: date validation, reporting calendars, display
formats, daily and monthly totals, running totals, de-duplication and fills.

Text dates are parsed after grouping wherever the output is per distinct
text or day, so each distinct text is parsed once.  Running totals per
customer first sum the sales of one time, so that a customer with very many
sales orders one row per time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates, text
from reportkit.operators import ordered, rows
from reportkit.plans import reference_sql as q
from reportkit.session import read_table

SALE_COLUMNS = ["activity_date", "customer_id", "customer_zip", "product_category",
                "product_code", "product_quantity", "product_price", "product_discount",
                "product_price_net"]


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales feed table of ``data_dir``."""
    return read_table(spark, data_dir, "new_sales")


def with_sale_time(sales: DataFrame) -> DataFrame:
    """Add ``sale_time`` and ``sale_day`` parsed from the feed's text date."""
    return sales.withColumns({"sale_time": dates.sale_time("activity_date")}) \
        .withColumn("sale_day", F.to_date("sale_time"))


def dated_sales(sales: DataFrame) -> DataFrame:
    """Sales with a readable time only."""
    return with_sale_time(sales).where(F.col("sale_time").isNotNull())


def parse_sale_date_texts(sales: DataFrame) -> DataFrame:
    """Each distinct sale date text with its parse, validity and row count."""
    texts = (sales.where(F.col("activity_date").isNotNull())
             .groupBy(F.col("activity_date").alias("raw")).agg(F.count(F.lit(1)).alias("rows")))
    t = dates.sale_time("raw")
    return texts.select("raw", t.alias("sale_time"), F.to_date(t).alias("sale_day"),
                        t.isNotNull().alias("valid"), "rows")


def distinct_sale_days(sales: DataFrame) -> DataFrame:
    """Each readable sale day once (texts are parsed after de-duplication)."""
    days = (sales.select("activity_date").distinct()
            .select(dates.sale_day("activity_date").alias("sale_day")))
    return days.where(F.col("sale_day").isNotNull()).distinct()


def sales_calendar_columns(sales: DataFrame) -> DataFrame:
    """Reporting calendar attributes of each sale day."""
    d = F.col("sale_day")
    return distinct_sale_days(sales).select(
        "sale_day", F.year(d).alias("year"), F.month(d).alias("month"),
        dates.month_abbr(d).alias("month_abbr"), dates.month_name(d).alias("month_name"),
        dates.month_start(d).alias("month_start"), dates.month_end(d).alias("month_end"),
        F.date_format(d, "yyyyMM").alias("yyyymm"))


def sales_reporting_periods(sales: DataFrame, offset: int = 0) -> DataFrame:
    """Reporting-period labels of each sale day (the month ``offset`` months on and the one
    before it), the block report headers are built from."""
    period = dates.reporting_period("sale_day", offset)
    return distinct_sale_days(sales).select("sale_day", *[c.alias(k) for k, c in period.items()])


def shift_sale_days(sales: DataFrame) -> DataFrame:
    """Day and month arithmetic on each sale day."""
    d = F.col("sale_day")
    return distinct_sale_days(sales).select(
        "sale_day",
        dates.date_shift(d, "day", 5).alias("plus_5_days"),
        dates.date_shift(d, "month", -1).alias("minus_1_month"),
        dates.shift_month(d, -1, "beginning").alias("prev_month_start"),
        dates.shift_month(d, -1, "end").alias("prev_month_end"),
        dates.shift_month(d, 1, "end").alias("next_month_end"))


def named_date_formats(sales: DataFrame) -> DataFrame:
    """Each distinct sale time rendered in the report display formats."""
    times = (sales.select("activity_date").distinct()
             .select(dates.sale_time("activity_date").alias("sale_time"))
             .where(F.col("sale_time").isNotNull()).distinct())
    return times.select("sale_time", *[dates.named_format("sale_time", n).alias(n)
                                       for n in dates.NAMED_FORMATS])


def sale_epoch_roundtrip(sales: DataFrame) -> DataFrame:
    """Sale date texts to epoch seconds (read as UTC) and back to ISO day text."""
    texts = sales.where(F.col("activity_date").isNotNull()).select(
        F.col("activity_date").alias("raw")).distinct()
    parsed = texts.withColumn("__t", dates.sale_time("raw")).where(F.col("__t").isNotNull())
    epoch = dates.epoch_seconds("__t")
    return parsed.select("raw", epoch.alias("epoch_seconds"),
                         dates.epoch_to_iso_day(epoch).alias("iso_day"))


def daily_sales_by_category(sales: DataFrame) -> DataFrame:
    """Per sale day and normalised category: rows, sums and distinct customers."""
    return (dated_sales(sales)
            .groupBy("sale_day", text.normalise_label("product_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("product_quantity").alias("quantity"),
                 F.sum("product_discount").alias("discount"),
                 F.sum("product_price_net").alias("net"),
                 F.count_distinct("customer_id").alias("customers")))


def monthly_sales_report(sales: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Monthly sales per catalogue category with reporting calendar labels.

    The product catalogue is a fixed table of a few hundred rows, so it is
    broadcast: the sales are never shuffled for the lookup.
    """
    lookup = F.broadcast(catalog_df.select("product_code",
                                           F.col("product_category").alias("category")))
    m = dates.month_start("sale_day")
    return (dated_sales(sales).join(lookup, "product_code", "left")
            .groupBy(m.alias("month_start"), "category")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("product_price_net").alias("net"),
                 F.count_distinct("customer_id").alias("customers"))
            .select("month_start", F.date_format("month_start", "MMMyyyy").alias("month_label"),
                    "category", "sales", "net", "customers"))


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One copy of each exactly repeated sale row, with how many copies there were."""
    return sales.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def sales_for_day(sales: DataFrame, day: dt.date) -> DataFrame:
    """Sales whose time falls on ``day`` at any clock time; columns unchanged."""
    return rows.filter_day(sales, dates.sale_day("activity_date"), day).select(*SALE_COLUMNS)


def running_by_customer(sales: DataFrame, value: str, out: str, nulls: str) -> DataFrame:
    """Cumulative ``value`` per customer in sale time order; tied times share a total.

    Sales are summed per customer and time before the running total, so a
    customer with a large share of the feed takes one row per time in it.
    """
    dated = dated_sales(sales).select("customer_id", "sale_time", value)
    return (ordered.running_total_by_value(dated, value, ["customer_id"], "sale_time", out, nulls)
            .select("customer_id", "sale_time", value, out))


def running_net_by_customer(sales: DataFrame) -> DataFrame:
    """Cumulative net sales per customer in sale time order."""
    return running_by_customer(sales, "product_price_net", "running_net", "skip")


def running_discount_nulls_propagate(sales: DataFrame) -> DataFrame:
    """Cumulative discount per customer; a missing discount makes later totals unknown."""
    return running_by_customer(sales, "product_discount", "running_discount", "propagate")


# ---------------------------------------------------------------- entry points

def run_parse_sale_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sale_date_texts(sales_table(spark, data_dir))


def run_sales_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_calendar_columns(sales_table(spark, data_dir))


def run_sales_reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_reporting_periods(sales_table(spark, data_dir))


def run_shift_sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return shift_sale_days(sales_table(spark, data_dir))


def run_named_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_date_formats(sales_table(spark, data_dir))


def run_sale_epoch_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_epoch_roundtrip(sales_table(spark, data_dir))


def run_daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_by_category(sales_table(spark, data_dir))


def run_monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_report(sales_table(spark, data_dir),
                                read_table(spark, data_dir, "product_catalog"))


def run_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_sales(sales_table(spark, data_dir))


def run_sales_null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.null_to_zero(sales_table(spark, data_dir))


def run_sales_for_day(spark: SparkSession, data_dir: str,
                      day: dt.date = dt.date(2024, 1, 17)) -> DataFrame:
    return sales_for_day(sales_table(spark, data_dir), day)


def run_running_net_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_net_by_customer(sales_table(spark, data_dir))


def run_running_discount_nulls_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_discount_nulls_propagate(sales_table(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_T = q.sale_time("activity_date")

PARSE_SALE_DATE_TEXTS_SQL = f"""
SELECT activity_date AS raw, {q.sale_time('activity_date')} AS sale_time,
       CAST({q.sale_time('activity_date')} AS DATE) AS sale_day,
       {q.sale_time('activity_date')} IS NOT NULL AS valid, count(*) AS rows
FROM new_sales WHERE activity_date IS NOT NULL GROUP BY activity_date
"""

_DAYS = f"SELECT DISTINCT CAST({_T} AS DATE) AS sale_day FROM new_sales WHERE {_T} IS NOT NULL"

SALES_CALENDAR_COLUMNS_SQL = f"""
SELECT sale_day, CAST(year(sale_day) AS INTEGER) AS year, CAST(month(sale_day) AS INTEGER) AS month,
       strftime(sale_day, '%b') AS month_abbr, strftime(sale_day, '%B') AS month_name,
       CAST(date_trunc('month', sale_day) AS DATE) AS month_start,
       CAST(last_day(sale_day) AS DATE) AS month_end, strftime(sale_day, '%Y%m') AS yyyymm
FROM ({_DAYS})
"""

SALES_REPORTING_PERIODS_SQL = f"""
SELECT sale_day, strftime(sale_day, '%Y') AS year, strftime(sale_day, '%m') AS month,
       strftime(sale_day, '%b') AS month_name,
       strftime(sale_day - INTERVAL 1 MONTH, '%Y') AS prev_year,
       strftime(sale_day - INTERVAL 1 MONTH, '%m') AS prev_month,
       strftime(sale_day - INTERVAL 1 MONTH, '%b') AS prev_month_name,
       strftime(date_trunc('month', sale_day), '%d%b%Y') AS first_day,
       strftime(last_day(sale_day), '%d%b%Y') AS last_day
FROM ({_DAYS})
"""

SHIFT_SALE_DAYS_SQL = f"""
SELECT sale_day, CAST(sale_day + INTERVAL 5 DAY AS TIMESTAMP) AS plus_5_days,
       CAST(sale_day - INTERVAL 1 MONTH AS TIMESTAMP) AS minus_1_month,
       CAST(date_trunc('month', sale_day - INTERVAL 1 MONTH) AS DATE) AS prev_month_start,
       CAST(last_day(sale_day - INTERVAL 1 MONTH) AS DATE) AS prev_month_end,
       CAST(last_day(date_trunc('month', sale_day) + INTERVAL 1 MONTH) AS DATE) AS next_month_end
FROM ({_DAYS})
"""

NAMED_DATE_FORMATS_SQL = f"""
WITH t AS (SELECT DISTINCT {_T} AS sale_time FROM new_sales WHERE {_T} IS NOT NULL)
SELECT sale_time, strftime(sale_time, '%Y%m') AS yyyymm, strftime(sale_time, '%B') AS month_full,
       upper(strftime(sale_time, '%d%b%Y')) AS eur_date, strftime(sale_time, '%Y%m%d') AS yyyymmdd,
       upper(strftime(sale_time, '%d%b%Y')) AS date9, strftime(sale_time, '%Y-%m-%d') AS iso_date,
       upper(strftime(sale_time, '%d%b%y:%H:%M')) AS dt14,
       strftime(sale_time, '%-I:%M:%S %p') AS ampm,
       strftime(sale_time, '%B %d, %Y') AS long_date,
       strftime(sale_time, '%H:%M:%S') || '.000000' AS clock
FROM t
"""

SALE_EPOCH_ROUNDTRIP_SQL = f"""
SELECT DISTINCT activity_date AS raw, CAST(epoch({_T}) AS BIGINT) AS epoch_seconds,
       strftime({_T}, '%Y-%m-%d') AS iso_day
FROM new_sales WHERE {_T} IS NOT NULL
"""

DAILY_SALES_BY_CATEGORY_SQL = f"""
SELECT CAST({_T} AS DATE) AS sale_day, upper(trim(product_category)) AS category,
       count(*) AS sales, sum(product_quantity) AS quantity, sum(product_discount) AS discount,
       sum(product_price_net) AS net, count(DISTINCT customer_id) AS customers
FROM new_sales WHERE {_T} IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_SALES_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', {_T}) AS DATE) AS month_start,
       strftime(date_trunc('month', {_T}), '%b%Y') AS month_label, c.product_category AS category,
       count(*) AS sales, sum(s.product_price_net) AS net, count(DISTINCT s.customer_id) AS customers
FROM new_sales s LEFT JOIN product_catalog c ON s.product_code = c.product_code
WHERE {_T} IS NOT NULL GROUP BY 1, 2, 3
"""

DISTINCT_SALES_SQL = f"""
SELECT {', '.join(SALE_COLUMNS)}, count(*) AS copies FROM new_sales GROUP BY ALL
"""

SALES_NULL_TO_ZERO_SQL = """
SELECT activity_date, coalesce(customer_id, 0), coalesce(customer_zip, 0), product_category,
       coalesce(product_code, 0), coalesce(product_quantity, 0), coalesce(product_price, 0),
       coalesce(product_discount, 0), coalesce(product_price_net, 0)
FROM new_sales
"""

SALES_FOR_DAY_SQL = f"""
SELECT {', '.join(SALE_COLUMNS)} FROM new_sales WHERE CAST({_T} AS DATE) = DATE '2024-01-17'
"""

RUNNING_NET_BY_CUSTOMER_SQL = f"""
WITH s AS (SELECT customer_id, {_T} AS sale_time, product_price_net FROM new_sales
           WHERE {_T} IS NOT NULL)
SELECT customer_id, sale_time, product_price_net,
       sum(product_price_net) OVER (PARTITION BY customer_id ORDER BY sale_time
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net
FROM s
"""

RUNNING_DISCOUNT_NULLS_PROPAGATE_SQL = f"""
WITH s AS (SELECT customer_id, {_T} AS sale_time, product_discount FROM new_sales
           WHERE {_T} IS NOT NULL)
SELECT customer_id, sale_time, product_discount,
       CASE WHEN count(*) OVER w = count(product_discount) OVER w
            THEN sum(product_discount) OVER w END AS running_discount
FROM s
WINDOW w AS (PARTITION BY customer_id ORDER BY sale_time
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
