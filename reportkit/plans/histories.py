"""Customer histories across the feeds: one ledger of all events, the response to
each offer, and what was known about a customer at the start of each month.

All of these look along a customer's days.  Rows are reduced to distinct days, or
to sums per day, before they meet, so that a customer with a large share of a feed
counts with no more rows than the calendar has days.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions import dates
from reportkit.operators import combine, ordered, rows
from reportkit.plans import fulfilment
from reportkit.plans import reference_sql as q
from reportkit.session import read_table
from reportkit.sources import catalog

LEDGER_COLUMNS = ["item", "source", "customer_id", "event_day", "product_code", "code", "amount", "days_since_last"]
# Businesses and the brand they are reported under; every other business is brand Y.
BRANDS = [("retail", "X"), ("media", "X")]
OTHER_BRAND = "Y"
RECENT_DAYS = 90


def customer_event_ledger(sales: DataFrame, closings: DataFrame, history: DataFrame, activity: DataFrame) -> DataFrame:
    """Sales, closings, offer history and account activity in one layout, one row per row.

    ``item`` numbers the source.  ``days_since_last`` counts from the same
    customer's latest earlier day in any of them; it is NULL on the first day and
    for rows without a readable one.
    """
    none = F.lit(None)
    day_and_code = {"product_price_net": "amount", "closing_code": "code", "id": "customer_id",
                    "disposition": "code", "activity": "code"}

    def laid_out(table: DataFrame, source: str, day, kept: list[str]) -> DataFrame:
        named = rows.rename_drop(table, day_and_code, [c for c in table.columns if c not in kept])
        missing = {c: none.cast(t) for c, t in (("product_code", "int"), ("code", "string"), ("amount", "bigint"))
                   if c not in named.columns}
        return named.withColumns({"source": F.lit(source), "event_day": day, **missing}).select(
            "source", "customer_id", "event_day", "product_code", "code", F.col("amount").cast("bigint").alias("amount"))

    ledger = combine.stack_batches([
        laid_out(sales, "sales", dates.sale_day("activity_date"), ["activity_date", "customer_id", "product_code", "product_price_net"]),
        laid_out(closings, "closings", dates.closing_day("activity_date"),
                 ["activity_date", "customer_id", "product_code", "closing_code", "product_price_net"]),
        laid_out(history, "history", dates.iso_day("event_dt"), ["event_dt", "id", "disposition"]),
        laid_out(activity, "activity", dates.iso_day("activity_dt"), ["activity_dt", "customer_id", "activity"])])
    return (ordered.previous_day(ledger, "customer_id", "event_day", "last_day")
            .withColumn("days_since_last", F.datediff("event_day", "last_day")).select(*LEDGER_COLUMNS))


def offer_response_days(history: DataFrame, activity: DataFrame) -> DataFrame:
    """Each offer with the day its customer next opened or closed an account, the offer's day included.

    One response may answer several offers; ``days_to_response`` is NULL where none followed.
    """
    brands = catalog.inline_table(history.sparkSession, BRANDS, "business string, brand string")
    offers = (fulfilment.with_event_day(history)
              .where(F.col("event_day").isNotNull() & (F.col("offer") == fulfilment.OFFER_VALUE)
                     & (F.col("disposition") != fulfilment.GENERATED_DISPOSITION))
              .join(F.broadcast(brands), "business", "left")
              .select("event_day", "id", F.coalesce("brand", F.lit(OTHER_BRAND)).alias("brand"), "disposition").distinct())
    responses = fulfilment.active_pairs(activity).select(F.col("customer_id").alias("id"), F.col("activity_day").alias("event_day"))
    return (ordered.next_on_or_after(offers, responses, "id", "event_day", "response_day")
            .withColumn("days_to_response", F.datediff("response_day", "event_day")))


def customer_month_snapshots(subscribers: DataFrame, holdings: DataFrame, sales: DataFrame, history: DataFrame,
                             activity: DataFrame, year: int = 2024) -> DataFrame:
    """What was known about each customer at the start of each month of ``year`` after signing up.

    ``holdings`` and ``days_since_sale`` look back without limit, ``net_90`` and
    ``offers_90`` over the 90 days before the snapshot.  ``responded`` tells whether
    the customer opened or closed an account in the month that follows; nothing
    else depends on that month.

    Events are first summed over the days that count for the same snapshots, so that a
    customer has few sums, however many events.  Sums and subscribers go to the task of
    their customer once, and only there become a row for each snapshot.  More subscribers
    mean more tasks, not larger ones.
    """
    first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1))

    def stacked(*parts: DataFrame) -> DataFrame:
        return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    held = holdings.select("cust_id", F.col("held_since").alias("day"), F.lit(1).alias("holdings"))
    sold = sales.select(F.col("customer_id").alias("cust_id"), dates.sale_day("activity_date").alias("day"), F.col("product_price_net").alias("net"))
    offered = (history.where(F.col("offer") == fulfilment.OFFER_VALUE)
               .select(F.col("id").alias("cust_id"), dates.iso_day("event_dt").alias("day"), F.lit(1).alias("offers"))
               .where(F.col("day") >= F.date_sub(first, RECENT_DAYS)))
    # ``since`` is the first snapshot after an event, ``recent_until`` the last one less than 91 days after it.
    events = stacked(held, sold.withColumn("last_sale", F.col("day")), offered).where(F.col("day") < last).withColumns({
        "since": F.greatest(dates.shift_month("day", 1), first),
        "recent_until": F.least(dates.month_start(F.date_add("day", RECENT_DAYS)), last)})
    recent = F.col("recent_until") >= F.col("since")
    sums = events.groupBy("cust_id", "since", F.greatest("since", "recent_until").alias("until")).agg(
        F.sum("holdings").alias("holdings"), F.max("last_sale").alias("last_sale"),
        F.sum(F.when(recent, F.col("net"))).alias("net_90"), F.sum(F.when(recent, F.col("offers"))).alias("offers_90"))
    month = dates.month_start("activity_day")
    responses = (fulfilment.active_pairs(activity).where(F.year("activity_day") == year)
                 .select(F.col("customer_id").alias("cust_id"), month.alias("since"), month.alias("until"), F.lit(True).alias("responded")))
    all_months = subscribers.select("cust_id", first.alias("since"), last.alias("until"))

    tasks = rows.tasks_for(subscribers, copies=2 * 12)      # a task holds its snapshots twice: to sum them and to order them
    by_month = (rows.deal_out(stacked(sums, responses, all_months), tasks, "cust_id")
                .withColumn("snapshot_day", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))))
                .groupBy("cust_id", "snapshot_day").agg(
                    F.sum(F.when(F.col("snapshot_day") == F.col("since"), F.col("holdings"))).alias("holdings"),
                    F.max("last_sale").alias("last_sale"), F.sum("net_90").alias("net_90"),
                    F.sum("offers_90").alias("offers_90"), F.max("responded").alias("responded")))
    # A task has few subscribers, one row each, so they are looked up without sorting all months for it.
    signed_up = rows.deal_out(subscribers.select("cust_id", "signup_date"), tasks, "cust_id").hint("shuffle_hash")
    so_far = (Window.partitionBy("cust_id").orderBy("snapshot_day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = by_month.join(signed_up, "cust_id").withColumns({
        "holdings": F.sum("holdings").over(so_far), "last_sale": F.max("last_sale").over(so_far)})
    zero = F.lit(0).cast("bigint")
    return known.where(F.col("snapshot_day") > F.col("signup_date")).select(
        "cust_id", "snapshot_day", *[F.coalesce(c, zero).alias(c) for c in ("holdings", "net_90", "offers_90")],
        F.datediff("snapshot_day", "last_sale").alias("days_since_sale"),
        F.coalesce("responded", F.lit(False)).alias("responded"))


# ---------------------------------------------------------------- entry points

def run_customer_event_ledger(spark: SparkSession, data_dir: str, view: str = "customer_event_ledger") -> DataFrame:
    """The ledger, also readable by the name ``view`` in later queries of the session."""
    return catalog.register_view(customer_event_ledger(*[read_table(spark, data_dir, t) for t in (
        "new_sales", "closings", "report_hist", "subscriber_activity")]), view)


def run_offer_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_response_days(read_table(spark, data_dir, "report_hist"), read_table(spark, data_dir, "subscriber_activity"))


def run_customer_month_snapshots(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return customer_month_snapshots(*[read_table(spark, data_dir, t) for t in (
        "subscribers", "holdings", "new_sales", "report_hist", "subscriber_activity")], year)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_EVENT_LEDGER_SQL = f"""
WITH l AS (
  SELECT 0 AS item, 'sales' AS source, customer_id, {q.sale_day()} AS event_day, product_code, NULL AS code,
         product_price_net AS amount FROM new_sales
  UNION ALL SELECT 1, 'closings', customer_id, {q.closing_day('activity_date')}, product_code, closing_code, product_price_net
  FROM closings
  UNION ALL SELECT 2, 'history', id, {q.iso_day('event_dt')}, NULL, disposition, NULL FROM report_hist
  UNION ALL SELECT 3, 'activity', customer_id, {q.iso_day('activity_dt')}, NULL, activity, NULL FROM subscriber_activity)
SELECT item, source, customer_id, event_day, product_code, code, amount,
       event_day - max(event_day) OVER (PARTITION BY customer_id ORDER BY event_day
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS days_since_last
FROM l WHERE event_day IS NOT NULL
UNION ALL SELECT *, NULL FROM l WHERE event_day IS NULL
"""

OFFER_RESPONSE_DAYS_SQL = f"""
WITH o AS (SELECT DISTINCT {q.iso_day('event_dt')} AS event_day, id,
                  CASE WHEN business IN ('retail', 'media') THEN 'X' ELSE 'Y' END AS brand, disposition
           FROM report_hist WHERE offer = 'offer' AND disposition <> 'generated'),
  r AS (SELECT customer_id, {q.iso_day('activity_dt')} AS day FROM subscriber_activity WHERE activity IN ('OP', 'CL')),
  f AS (SELECT o.*, (SELECT min(day) FROM r WHERE r.customer_id = o.id AND r.day >= o.event_day) AS response_day FROM o)
SELECT *, response_day - event_day FROM f WHERE event_day IS NOT NULL
"""

CUSTOMER_MONTH_SNAPSHOTS_SQL = f"""
WITH g AS (SELECT cust_id, CAST(make_date(2024, m, 1) AS DATE) AS day FROM subscribers, range(1, 13) r(m)
           WHERE make_date(2024, m, 1) > signup_date),
  s AS (SELECT customer_id, {q.sale_day()} AS d, product_price_net AS net FROM new_sales),
  o AS (SELECT id, {q.iso_day('event_dt')} AS d FROM report_hist WHERE offer = 'offer'),
  a AS (SELECT customer_id, {q.iso_day('activity_dt')} AS d FROM subscriber_activity WHERE activity IN ('OP', 'CL'))
SELECT cust_id, day, (SELECT count(*) FROM holdings h WHERE h.cust_id = g.cust_id AND held_since < day),
  coalesce((SELECT sum(net) FROM s WHERE customer_id = g.cust_id AND d < day AND d >= day - 90), 0),
  (SELECT count(*) FROM o WHERE id = g.cust_id AND d < day AND d >= day - 90),
  day - (SELECT max(d) FROM s WHERE customer_id = g.cust_id AND d < day),
  EXISTS (SELECT 1 FROM a WHERE customer_id = g.cust_id AND d >= day AND d <= last_day(day))
FROM g
"""
