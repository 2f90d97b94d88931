"""Management views of the sales feed: the reporting month against the month before,
class summaries with all subtotals, and bonus days.

Sales are summed per customer, and per day or month, before they are joined or
handed to Python, so a customer with a large share of the feed becomes a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import dates
from reportkit.operators import params, rows, summarise
from reportkit.plans import reference_sql as q
from reportkit.plans.sales import dated_sales
from reportkit.session import read_table

BONUS_AT = 1000
CALL_ROWS = 100_000


def _with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalogue's category; the catalogue is a fixed table of a few hundred products."""
    lookup = products.select("product_code", F.col("product_category").alias("category"))
    return sales.join(F.broadcast(lookup), "product_code", "left")


def set_reporting_months(spark: SparkSession, as_of: dt.date, shift: int) -> None:
    """Set the session variables ``month_before``, ``month_start`` and ``month_after``, all from one row.

    ``as_of`` and ``shift`` are session variables too, with these values as defaults.
    """
    params.declare_variable(spark, "as_of", "DATE", as_of)
    params.declare_variable(spark, "shift", "INT", shift)
    month = F.trunc(params.variable("as_of"), "month")
    params.set_variables(spark, {"month_before": "DATE", "month_start": "DATE", "month_after": "DATE"},
                         spark.range(1).select(*[F.add_months(month, params.variable("shift") + n) for n in (-1, 0, 1)]))


def reporting_month_movement(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: net sales of the reporting month and the one before, and customers kept, gained and lost.

    The months are those of ``set_reporting_months``.  Each customer is reduced to
    one row per category with a flag per month, so the three counts need no
    distinct count.  The result is sorted by net sales, highest first.
    """
    sold = dated_sales(sales).where((F.col("sale_day") >= params.variable("month_before"))
                                    & (F.col("sale_day") < params.variable("month_after")))
    now = F.col("sale_day") >= params.variable("month_start")
    net = F.col("product_price_net")
    customers = (_with_category(sold, products).groupBy("category", "customer_id")
                 .agg(F.sum(F.when(now, net)).alias("net"), F.sum(F.when(~now, net)).alias("net_before"),
                      F.max(now).alias("now"), F.max(~now).alias("before")))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)

    return (customers.groupBy("category")
            .agg(total("net"), total("net_before"), F.count_if(F.col("now") & F.col("before")).alias("kept"),
                 F.count_if(~F.col("before")).alias("gained"), F.count_if(~F.col("now")).alias("lost"))
            .orderBy(F.col("net").desc(), F.asc_nulls_last("category")))


def sales_summary_by_class(sales: DataFrame, products: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Sales, net amount and customers by month, category and city, with every subtotal.

    ``type`` is 4 with the month, plus 2 with the category, plus 1 with the city;
    0 is the overall row.  Sales whose category or city is unknown stay, as NULL.
    """
    classes, keys = ["month_start", "category", "city"], ["customer_id", "month_start", "product_code"]
    sold = dated_sales(sales).select("customer_id", dates.month_start("sale_day").alias("month_start"), "product_code", "product_price_net")
    monthly = (rows.deal_out(sold, rows.tasks_for(sales), *keys).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("n"), F.sum("product_price_net").alias("amount")))
    cities = subscribers.select(F.col("cust_id").alias("customer_id"), F.upper(F.trim("location")).alias("city"))
    tasks = rows.tasks_for(sales, copies=2 ** len(classes))
    classed = (rows.deal_out(_with_category(monthly, products), tasks, "customer_id")
               .join(rows.deal_out(cities, tasks, "customer_id"), "customer_id", "left"))
    return summarise.summary_by_classes(classed, classes, [
        F.sum("n").alias("sales"), F.sum("amount").alias("net"), F.count("customer_id").alias("customers")],
        each="customer_id", sums=["n", "amount"])


def customer_bonus_days(sales: DataFrame, bonus_at: int = BONUS_AT) -> DataFrame:
    """Each customer's sale days with the amount spent since the last bonus, and whether it earns one.

    A bonus is earned when the amount reaches ``bonus_at``; the next day starts
    from nothing.  Where a total starts again depends on all totals before it, which
    no window can state, so the days go through a Python function in order.  A
    customer has one row per day, and a call gets many customers at once, about
    ``CALL_ROWS`` rows.
    """
    def spend(days):
        spent, owner, total = [], None, 0
        for customer, net in zip(days["customer_id"], days["day_net"]):
            total = total + net if customer == owner and total < bonus_at else net
            owner = customer
            spent.append(total)
        return days[["customer_id", "sale_day", "day_net"]].assign(spent=spent, bonus=[s >= bonus_at for s in spent])

    daily = dated_sales(sales).groupBy("customer_id", "sale_day").agg(F.sum("product_price_net").alias("day_net"))
    calls = sales.count() // CALL_ROWS + 1
    return rows.apply_by_group(daily.withColumn("call", F.pmod(F.xxhash64("customer_id"), F.lit(calls))), ["call"],
                               ["customer_id", "sale_day"], spend,
                               "customer_id bigint, sale_day date, day_net bigint, spent bigint, bonus boolean")


# ---------------------------------------------------------------- entry points

def run_reporting_month_movement(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 7, 21),
                                 shift: int = 0) -> DataFrame:
    set_reporting_months(spark, as_of, shift)
    return reporting_month_movement(read_table(spark, data_dir, "new_sales"), read_table(spark, data_dir, "product_catalog"))


def run_sales_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_summary_by_class(*[read_table(spark, data_dir, t) for t in ("new_sales", "product_catalog", "subscribers")])


def run_customer_bonus_days(spark: SparkSession, data_dir: str, bonus_at: int = BONUS_AT) -> DataFrame:
    return customer_bonus_days(read_table(spark, data_dir, "new_sales"), bonus_at)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORTING_MONTH_MOVEMENT_SQL = f"""
WITH s AS (SELECT c.product_category AS category, customer_id, product_price_net AS net, {q.sale_day()} AS day
           FROM new_sales n LEFT JOIN product_catalog c ON n.product_code = c.product_code),
  now AS (SELECT * FROM s WHERE day BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'),
  before AS (SELECT * FROM s WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
  c AS (SELECT DISTINCT category FROM (SELECT * FROM now UNION ALL SELECT * FROM before))
SELECT category, coalesce((SELECT sum(net) FROM now n WHERE n.category IS NOT DISTINCT FROM c.category), 0) AS net,
  coalesce((SELECT sum(net) FROM before n WHERE n.category IS NOT DISTINCT FROM c.category), 0),
  (SELECT count(*) FROM (SELECT customer_id FROM now n WHERE n.category IS NOT DISTINCT FROM c.category
                         INTERSECT SELECT customer_id FROM before n WHERE n.category IS NOT DISTINCT FROM c.category)),
  (SELECT count(*) FROM (SELECT customer_id FROM now n WHERE n.category IS NOT DISTINCT FROM c.category
                         EXCEPT SELECT customer_id FROM before n WHERE n.category IS NOT DISTINCT FROM c.category)),
  (SELECT count(*) FROM (SELECT customer_id FROM before n WHERE n.category IS NOT DISTINCT FROM c.category
                         EXCEPT SELECT customer_id FROM now n WHERE n.category IS NOT DISTINCT FROM c.category))
FROM c ORDER BY net DESC, category NULLS LAST
"""

SALES_SUMMARY_BY_CLASS_SQL = f"""
WITH s AS (SELECT CAST(date_trunc('month', {q.sale_day()}) AS DATE) AS m, c.product_category AS c,
                  upper(trim(b.location, ' ')) AS t, customer_id, product_price_net AS net
           FROM new_sales n LEFT JOIN product_catalog c ON n.product_code = c.product_code
           LEFT JOIN subscribers b ON b.cust_id = n.customer_id WHERE {q.sale_day()} IS NOT NULL)
{' UNION ALL '.join(f'''
SELECT {k}, {'m' if k & 4 else 'NULL'}, {'c' if k & 2 else 'NULL'}, {'t' if k & 1 else 'NULL'},
       count(*), sum(net), count(DISTINCT customer_id) FROM s
{'GROUP BY ' + ', '.join(x for x, bit in (('m', 4), ('c', 2), ('t', 1)) if k & bit) if k else ''}''' for k in range(8))}
"""

CUSTOMER_BONUS_DAYS_SQL = f"""
WITH RECURSIVE t AS (SELECT customer_id, {q.sale_day()} AS sale_day, sum(product_price_net) AS day_net
                     FROM new_sales WHERE {q.sale_day()} IS NOT NULL GROUP BY 1, 2),
d AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_day) AS n FROM t),
r AS (SELECT *, day_net AS spent FROM d WHERE n = 1
  UNION ALL SELECT d.*, d.day_net + CASE WHEN r.spent >= 1000 THEN 0 ELSE r.spent END
  FROM r JOIN d ON d.customer_id = r.customer_id AND d.n = r.n + 1)
SELECT customer_id, sale_day, day_net, spent, spent >= 1000 FROM r
"""
