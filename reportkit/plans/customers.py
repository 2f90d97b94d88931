"""Customer master and holdings: parameterised lookups, ranks, display fields,
an overview joining every feed, and a split into one dataset per city.

Parameters are bound values, never pasted into SQL: a city or name holding
quotes or SQL is matched as plain text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import text
from reportkit.operators import ordered, params, summarise
from reportkit.session import new_run_dir, read_table
from reportkit.sources import files

SUBSCRIBER_COLUMNS = ["cust_id", "first_name", "last_name", "location", "zip_code",
                      "signup_date"]


def customers_at_location(subscribers: DataFrame, location: str) -> DataFrame:
    """Customers whose city equals a bound value exactly (case, blanks and quotes count)."""
    return params.filter_equals(subscribers, "location", location).select(*SUBSCRIBER_COLUMNS)


def customers_by_last_name(spark: SparkSession, subscribers: DataFrame,
                           last_name: str) -> DataFrame:
    """Customers with an exact last name, through a bound SQL parameter."""
    return params.bound_query(
        spark, "SELECT cust_id, first_name, last_name FROM {subs} WHERE last_name = :last_name",
        {"last_name": last_name}, subs=subscribers)


def customer_product_lookup(subscribers: DataFrame, holdings: DataFrame, location: str,
                            product: str) -> DataFrame:
    """Customers in a city holding a product: filter both sides, then join."""
    s = params.filter_equals(subscribers, "location", location)
    h = params.filter_equals(holdings, "product", product)
    return s.join(h, "cust_id").select("cust_id", "first_name", "last_name", "location",
                                       "product")


def top_holder_profile(subscribers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Master record of every customer tied at the most holdings rows."""
    top = summarise.top_by_count(holdings, "cust_id", "holdings")
    return subscribers.join(top, "cust_id").select(*SUBSCRIBER_COLUMNS, "holdings")


def rank_customers_by_holdings(holdings: DataFrame) -> DataFrame:
    """Customers ranked by holdings rows, ties sharing a rank with gaps after."""
    counts = summarise.count_by(holdings, ["cust_id"], "holdings")
    return summarise.rank_by_count(counts, "holdings", "rank").select("cust_id", "holdings",
                                                                      "rank")


def distinct_customers_per_product(holdings: DataFrame) -> DataFrame:
    """Number of different customers holding each exact product value."""
    return summarise.count_distinct_by(holdings, ["product"], "cust_id", "customers")


def number_holdings_within_customer(holdings: DataFrame) -> DataFrame:
    """Each customer's holdings numbered 1, 2, 3 by date held, then product (NULL first).

    Repeated rows are counted before the numbering, so a customer with very
    many holdings is numbered over different products and days only.
    """
    return ordered.number_counted_rows(
        holdings.select("cust_id", "product", "held_since"), ["cust_id"],
        [F.col("held_since"), F.col("product").asc_nulls_first()], "seq")


def customer_profile_text(subscribers: DataFrame) -> DataFrame:
    """Display fields per customer: padded ZIP, trimmed city, city key, full name, name code."""
    return subscribers.select(
        "cust_id",
        text.zero_pad("zip_code", 5).alias("zip5"),
        text.strip("location").alias("city"),
        text.remove_chars("location", " ").alias("city_key"),
        text.join_text(" ", "first_name", "last_name").alias("full_name"),
        text.fixed_width("last_name", 8).alias("name_code"))


def subscriber_summary_row(subscribers: DataFrame) -> DataFrame:
    """One row of facts about the customer master: count, first and last signup, cities."""
    return subscribers.agg(F.count(F.lit(1)).alias("customers"),
                           F.min("signup_date").alias("first_signup"),
                           F.max("signup_date").alias("last_signup"),
                           F.count_distinct("location").alias("locations"))


def customer_overview(subscribers: DataFrame, holdings: DataFrame, sales: DataFrame,
                      activity: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per customer with holdings, net sales, activity rows and best score.

    Every feed is aggregated to one row per customer before joining, so the
    hot customer is a single row by the time it meets the master.
    """
    h = holdings.groupBy("cust_id").agg(F.count(F.lit(1)).alias("holdings"))
    s = (sales.groupBy(F.col("customer_id").alias("cust_id"))
         .agg(F.sum("product_price_net").alias("sales_net")))
    a = (activity.groupBy(F.col("customer_id").alias("cust_id"))
         .agg(F.count(F.lit(1)).alias("activity_rows")))
    b = (scores.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("cust_id"))
         .agg(F.max("score").alias("best_score")))
    out = subscribers.select("cust_id")
    for part in (h, s, a, b):
        out = out.join(part, "cust_id", "left")
    return out.select("cust_id",
                      F.coalesce("holdings", F.lit(0)).cast("bigint").alias("holdings"),
                      F.coalesce("sales_net", F.lit(0)).cast("bigint").alias("sales_net"),
                      F.coalesce("activity_rows", F.lit(0)).cast("bigint").alias("activity_rows"),
                      "best_score")


# ---------------------------------------------------------------- entry points

def _subs(spark, data_dir):
    return read_table(spark, data_dir, "subscribers")


def _holdings(spark, data_dir):
    return read_table(spark, data_dir, "holdings")


def run_customers_at_location(spark: SparkSession, data_dir: str,
                              location: str = "Corvin") -> DataFrame:
    return customers_at_location(_subs(spark, data_dir), location)


def run_customers_by_last_name(spark: SparkSession, data_dir: str,
                               last_name: str = "O'Brien") -> DataFrame:
    return customers_by_last_name(spark, _subs(spark, data_dir), last_name)


def run_customer_product_lookup(spark: SparkSession, data_dir: str, location: str = "Corvin",
                                product: str = "router") -> DataFrame:
    return customer_product_lookup(_subs(spark, data_dir), _holdings(spark, data_dir),
                                   location, product)


def run_top_holder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_holder_profile(_subs(spark, data_dir), _holdings(spark, data_dir))


def run_rank_customers_by_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_customers_by_holdings(_holdings(spark, data_dir))


def run_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_customers_per_product(_holdings(spark, data_dir))


def run_number_holdings_within_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_holdings_within_customer(_holdings(spark, data_dir))


def run_customer_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profile_text(_subs(spark, data_dir))


def run_subscriber_summary_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_summary_row(_subs(spark, data_dir))


def run_customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_overview(_subs(spark, data_dir), _holdings(spark, data_dir),
                             read_table(spark, data_dir, "new_sales"),
                             read_table(spark, data_dir, "subscriber_activity"),
                             read_table(spark, data_dir, "model_scores"))


def run_customers_by_location_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset folder per exact location value; report rows per dataset."""
    path = new_run_dir(spark, "customers_by_location") + "/subscribers"
    return files.split_by_value(_subs(spark, data_dir), "location", path) \
        .select("location", F.col("rows").alias("customers"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMERS_AT_LOCATION_SQL = "SELECT * FROM subscribers WHERE location = 'Corvin'"
CUSTOMERS_BY_LAST_NAME_SQL = ("SELECT cust_id, first_name, last_name FROM subscribers "
                              "WHERE last_name = 'O''Brien'")
CUSTOMER_PRODUCT_LOOKUP_SQL = """
SELECT s.cust_id, s.first_name, s.last_name, s.location, h.product
FROM subscribers s JOIN holdings h ON s.cust_id = h.cust_id
WHERE s.location = 'Corvin' AND h.product = 'router'
"""
TOP_HOLDER_PROFILE_SQL = """
WITH c AS (SELECT cust_id, count(*) AS holdings FROM holdings GROUP BY cust_id)
SELECT s.*, c.holdings FROM subscribers s JOIN c ON s.cust_id = c.cust_id
WHERE c.holdings = (SELECT max(holdings) FROM c)
"""
RANK_CUSTOMERS_BY_HOLDINGS_SQL = """
SELECT cust_id, count(*) AS holdings, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM holdings GROUP BY cust_id
"""
DISTINCT_CUSTOMERS_PER_PRODUCT_SQL = """
SELECT product, count(DISTINCT cust_id) AS customers FROM holdings GROUP BY product
"""
NUMBER_HOLDINGS_WITHIN_CUSTOMER_SQL = """
SELECT cust_id, product, held_since,
       CAST(row_number() OVER (PARTITION BY cust_id ORDER BY held_since, product NULLS FIRST)
            AS INTEGER) AS seq
FROM holdings
"""
CUSTOMER_PROFILE_TEXT_SQL = """
SELECT cust_id,
       CASE WHEN length(CAST(zip_code AS VARCHAR)) >= 5 THEN CAST(zip_code AS VARCHAR)
            ELSE lpad(CAST(zip_code AS VARCHAR), 5, '0') END AS zip5,
       trim(location, ' ') AS city, replace(location, ' ', '') AS city_key,
       concat_ws(' ', nullif(trim(first_name, ' '), ''), nullif(trim(last_name, ' '), '')) AS full_name,
       substring(last_name, 1, 8) AS name_code
FROM subscribers
"""
SUBSCRIBER_SUMMARY_ROW_SQL = """
SELECT count(*) AS customers, min(signup_date) AS first_signup, max(signup_date) AS last_signup,
       count(DISTINCT location) AS locations FROM subscribers
"""
CUSTOMER_OVERVIEW_SQL = """
SELECT s.cust_id,
  (SELECT count(*) FROM holdings h WHERE h.cust_id = s.cust_id) AS holdings,
  coalesce((SELECT sum(product_price_net) FROM new_sales n WHERE n.customer_id = s.cust_id), 0)
    AS sales_net,
  (SELECT count(*) FROM subscriber_activity a WHERE a.customer_id = s.cust_id) AS activity_rows,
  (SELECT max(score) FROM model_scores m WHERE m.id = s.cust_id) AS best_score
FROM subscribers s
"""
CUSTOMERS_BY_LOCATION_VIEWS_SQL = """
SELECT location, count(*) AS customers FROM subscribers GROUP BY location
"""
