"""Lookups along customer histories against plain Python, on small made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reportkit.operators import ordered, rows
from reportkit.plans import accounts, histories
from reportkit.session import read_table
from tests.helpers import scale_dir

DAY = dt.date(2024, 1, 1)


def days(*numbers):
    return [None if n is None else DAY + dt.timedelta(days=n) for n in numbers]


@pytest.fixture(scope="module")
def visits():
    pick = random.Random(6)
    rows = [(pick.choice([1, 1, 1, 2, 3, None]), *days(pick.choice([None, *range(40)])), i) for i in range(200)]
    return rows + rows[:5]


@pytest.fixture(scope="module")
def events():
    pick = random.Random(7)
    return [(pick.choice([1, 2, 4, None]), *days(pick.choice([None, *range(0, 50, 3)]))) for _ in range(60)]


def test_next_event_on_or_after(spark, visits, events):
    got = ordered.next_on_or_after(spark.createDataFrame(visits, "id long, day date, n long"),
                                   spark.createDataFrame(events, "id long, day date"), "id", "day", "next").collect()
    want = [(who, day, n, min((e for other, e in events if who is not None and other == who and day and e and e >= day), default=None))
            for who, day, n in visits]
    assert Counter(map(tuple, got)) == Counter(want)


def test_previous_day(spark, visits):
    got = ordered.previous_day(spark.createDataFrame(visits, "id long, day date, n long"), "id", "day", "before").collect()
    want = [(who, day, n, max((d for other, d, _ in visits if who is not None and other == who and day and d and d < day), default=None))
            for who, day, n in visits]
    assert Counter(map(tuple, got)) == Counter(want)


def test_previous_day_orders_days_not_rows(spark):
    table = spark.range(3000).select(F.lit(1).alias("id"), F.date_add(F.lit(DAY), (F.col("id") % 30).cast("int")).alias("day"))
    plan = ordered.previous_day(table, "id", "day", "before")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate [")      # the distinct days are what the window reads


def test_ledger_is_readable_by_name(spark):
    folder = scale_dir("sf0.001")
    histories.run_customer_event_ledger(spark, folder, "ledger_of_the_test")
    found = dict(spark.sql("SELECT source, count(*) FROM ledger_of_the_test GROUP BY source").collect())
    assert found == {name: read_table(spark, folder, table).count() for name, table in (
        ("sales", "new_sales"), ("closings", "closings"), ("history", "report_hist"), ("activity", "subscriber_activity"))}
    spark.catalog.dropTempView("ledger_of_the_test")


def test_later_events_change_only_the_response_in_a_snapshot(spark):
    folder, first = scale_dir("sf0.001"), "2024-07-01"
    tables = [read_table(spark, folder, t) for t in ("subscribers", "holdings", "new_sales", "report_hist", "subscriber_activity")]
    subscribers, holdings, sales, history, activity = tables
    known = histories.customer_month_snapshots(
        subscribers, holdings.where(F.col("held_since") < first), sales.where(~F.upper("activity_date").rlike("(JUL|AUG|SEP|OCT|NOV|DEC)2024")),
        history.where(F.col("event_dt") < first), activity.where(F.col("activity_dt") < first))
    everything = histories.customer_month_snapshots(*tables)
    upto = F.col("snapshot_day") <= first
    assert everything.where(upto).count() > 500
    assert everything.where(upto).drop("responded").exceptAll(known.where(upto).drop("responded")).isEmpty()


@pytest.fixture(scope="module")
def customers(spark):
    """Tables of few customers with many events, among them repeats, gaps, unreadable days and customers without an entry."""
    pick = random.Random(8)

    def some(n, *made):
        found = [(pick.choice([1, 1, 2, 3, 4, 9]), *[pick.choice(m) for m in made]) for _ in range(n)]
        return found + found[:9]

    day = [dt.date(2021, 5, 31), *[dt.date(2023, 9, 1) + dt.timedelta(days=n) for n in range(0, 520, 3)]]
    text = ["2024-02-30", "", None, *map(str, day)]
    sold = ["31FEB2024:00:00:00", None, *[d.strftime("%d%b%Y:07:30:00") for d in day]]
    return [spark.createDataFrame(*table) for table in (
        ([(1, dt.date(2020, 1, 1)), (2, dt.date(2024, 4, 1)), (3, None), (4, dt.date(2023, 12, 31)), (5, dt.date(2024, 10, 2)), (5, dt.date(2024, 10, 2))],
         "cust_id long, signup_date date"),
        (some(80, day), "cust_id long, held_since date"),
        (some(200, sold, [5, -3, 70]), "customer_id long, activity_date string, product_price_net int"),
        (some(200, text, ["offer", "offer", "Offer", None]), "id long, event_dt string, offer string"),
        (some(60, text, ["OP", "CL", "SUSP", None]), "customer_id long, activity_dt string, activity string"))]


@pytest.mark.parametrize("year", [2024, 2025])
def test_snapshots_of_odd_rows(customers, year):
    subscribers, holdings, sales, history, activity = [[tuple(r) for r in t.collect()] for t in customers]

    def read(text, layout):
        try:
            return dt.datetime.strptime(text or "", layout).date()
        except ValueError:
            return dt.date.max      # later than every snapshot

    sales = [(who, read(day, "%d%b%Y:%H:%M:%S"), net) for who, day, net in sales]
    want = Counter()
    for who, signup in subscribers:
        for day in [dt.date(year, m, 1) for m in range(1, 13) if signup and dt.date(year, m, 1) > signup]:
            recent = day - dt.timedelta(days=90)
            sold = [d for other, d, _ in sales if other == who and d < day]
            want[(who, day, sum(other == who and d < day for other, d in holdings),
                  sum(net for other, d, net in sales if other == who and recent <= d < day),
                  sum(other == who and offer == "offer" and recent <= read(d, "%Y-%m-%d") < day for other, d, offer in history),
                  (day - max(sold)).days if sold else None,
                  any(other == who and code in ("OP", "CL") and read(d, "%Y-%m-%d").replace(day=1) == day for other, d, code in activity))] += 1
    assert Counter(map(tuple, histories.customer_month_snapshots(*customers, year).collect())) == want


def test_snapshots_are_made_where_their_customer_is(customers, monkeypatch):
    monkeypatch.setattr(rows, "TASK_ROWS", 10)
    plan = histories.customer_month_snapshots(*customers)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("explode(") < plan.index("Exchange ")      # no shuffle of a row for every snapshot


def test_account_base_adds_up_and_ignores_repeats(spark):
    # A day with both codes counts as closed; March has no events.
    rows = [("2024-01-05", "OP", 1), ("2024-01-09", "OP", 2), ("2024-01-09", "CL", 2), ("2024-02-01", "OP", 2), ("2024-02-10", "CL", 1),
            ("2024-02-11", "OP", 1), ("2024-04-30", "CL", 2), ("2024-04-30", "SUSP", 1), ("2024-13-01", "OP", 9), (None, "OP", 9)]
    table = spark.createDataFrame(rows + rows, "activity_dt string, activity string, account_id long")
    assert [tuple(r) for r in accounts.account_base_by_month(table).orderBy("month_end").collect()] == [
        (dt.date(2024, 1, 31), 1, 1, 0), (dt.date(2024, 2, 29), 2, 1, 0), (dt.date(2024, 3, 31), 2, 0, 0), (dt.date(2024, 4, 30), 1, 0, 1)]
    assert accounts.account_base_by_month(table.limit(0)).collect() == []
