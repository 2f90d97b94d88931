"""Class summaries, month movement, bonus days, comparisons and profiles on small made-up rows."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from reportkit.operators import combine, params, rows as row_operators, summarise
from reportkit.plans import activity, fulfilment, histories, profile, reconciliation, sales_summaries
from reportkit.session import read_table
from tests.helpers import odd_dir, scale_dir


def test_every_subtotal_matches_a_count(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["a", "b", None]), pick.choice([1, None]), pick.choice(["x", "y"]), pick.randint(-5, 9)) for _ in range(80)]
    got = summarise.summary_by_classes(spark.createDataFrame(rows, "c string, d int, e string, v int"), ["c", "d", "e"],
                                       [F.count(F.lit(1)).alias("n"), F.sum("v").alias("v")]).collect()
    want = {}
    for bits in product([0, 1], repeat=3):
        kind = 4 * bits[0] + 2 * bits[1] + bits[2]
        for row in rows:
            key = (kind, *(v if b else None for v, b in zip(row, bits)))
            n, v = want.get(key, (0, 0))
            want[key] = n + 1, v + row[3]
    assert len(got) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in got} == want
    assert sum(r.type == 4 and r.c is None for r in got) == 1      # the NULL class, beside the overall row


@pytest.mark.parametrize("shift", [0, -2])
def test_movement_is_sorted_and_follows_its_parameters(spark, shift):
    folder = scale_dir("sf0.001")
    rows = sales_summaries.run_reporting_month_movement(spark, folder, dt.date(2024, 5, 31), shift).collect()
    assert rows == sorted(rows, key=lambda r: (-r.net, r.category is None, r.category or ""))
    sold = {}
    category = {r.product_code: r.product_category for r in read_table(spark, folder, "product_catalog").collect()}
    for r in read_table(spark, folder, "new_sales").collect():
        try:
            day = dt.datetime.strptime(r.activity_date or "", "%d%b%Y:%H:%M:%S")
        except ValueError:
            continue
        if len(r.activity_date) == 18:
            sold.setdefault((category.get(r.product_code), day.year, day.month), set()).add(r.customer_id)
    for r in rows:
        now, before = (sold.get((r.category, 2024, 5 + shift + n), set()) for n in (0, -1))
        assert (r.kept, r.gained, r.lost) == (len(now & before), len(now - before), len(before - now))


def test_a_plan_keeps_the_variable_it_was_built_with(spark):
    params.declare_variable(spark, "city", "STRING", "O'Brien \\ Söhne")
    table = spark.createDataFrame([("O'Brien \\ Söhne",), ("x",)], "c string")
    kept = params.filter_by_variable(spark, table, "c", "city")
    spark.sql("SET VAR city = 'x'")
    assert [r.c for r in kept.collect()] == ["O'Brien \\ Söhne"]
    assert [r.c for r in params.filter_by_variable(spark, table, "c", "city").collect()] == ["x"]
    params.reset_variable(spark, "city")
    assert params.filter_by_variable(spark, table, "c", "city").count() == 1


@pytest.mark.parametrize("calls", [1, 100_000])
def test_bonus_days_match_plain_python(spark, calls, monkeypatch):
    monkeypatch.setattr(sales_summaries, "CALL_ROWS", calls)
    pick = random.Random(8)
    rows = [(pick.randint(1, 6), f"{pick.randint(1, 28):02d}{pick.choice(['JAN', 'feb'])}2024:10:00:00", pick.randint(-200, 600)) for _ in range(300)]
    daily = {}
    for customer, text, net in rows:
        key = customer, dt.datetime.strptime(text, "%d%b%Y:%H:%M:%S").date()
        daily[key] = daily.get(key, 0) + net
    want, spent, last = [], 0, None
    for (customer, day), net in sorted(daily.items()):
        spent = spent + net if last == customer and spent < 700 else net
        want.append((customer, day, net, spent, spent >= 700))
        last = customer
    table = spark.createDataFrame(rows, "customer_id long, activity_date string, product_price_net int")
    assert sorted(tuple(r) for r in sales_summaries.customer_bonus_days(table, 700).collect()) == want
    assert sales_summaries.customer_bonus_days(table.limit(0)).collect() == []


def test_compared_tables(spark):
    schema = "a long, b string, v int"
    old = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "z", None), (None, None, 4), (5, "q", 5)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, None, 3), (3, "z", None), (None, None, 4), (6, None, None)], schema)
    assert sorted((tuple(r) for r in combine.compare_tables(old, new, ["a", "b"], "v").collect()), key=str) == [
        (2, None, "changed", 2, 3), (5, "q", "original_only", 5, None), (6, None, "converted_only", None, None)]
    assert combine.compare_tables(old, old, ["a", "b"], "v").collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_converted_offers_account_for_every_offer(spark, folder):
    path = odd_dir() if folder == "odd" else scale_dir(folder)
    history, scores = read_table(spark, path, "report_hist"), read_table(spark, path, "model_scores")
    found = {r.difference: r["count"] for r in fulfilment.compare_converted_offers(history, scores).groupBy("difference").count().collect()}
    old, new = fulfilment.score_offers_keep_unscored(history, scores).count(), fulfilment.score_offers(history, scores).count()
    assert old - found.get("original_only", 0) == new - found.get("converted_only", 0)


def test_profile_of_odd_columns_and_an_empty_table(spark):
    table = spark.createDataFrame([("É", None), ("", -5), ("é", None), ("a", 12)], "`a.b` string, `rows` int")
    assert [tuple(r) for r in profile.profile_table(table, "t").collect()] == [
        ("t", "a.b", 1, "STRING", 4, 0, 4, "", "é"), ("t", "rows", 2, "INT", 4, 2, 2, "-5", "12")]
    assert [tuple(r)[4:] for r in profile.profile_table(table.limit(0), "t").collect()] == [(0, 0, 0, None, None)] * 2


def test_profile_reads_each_table_once(spark):
    plan = profile.run_profile_report_tables(spark, scale_dir("sf0.001"), ["closings"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert "Expand" not in plan      # no copy of each row, all columns wide, for every column


@pytest.mark.parametrize("job", [
    activity.run_activity_counts_by_day_code,
    sales_summaries.run_sales_summary_by_class,
    reconciliation.run_reconciliation_by_closing_code,
    histories.run_customer_month_snapshots,
])
def test_larger_tables_get_more_tasks_and_the_same_rows(spark, monkeypatch, job):
    small = job(spark, odd_dir())
    monkeypatch.setattr(row_operators, "TASK_ROWS", 500)
    large = job(spark, odd_dir())
    assert "REPARTITION_BY_NUM" in large._jdf.queryExecution().executedPlan().toString()
    assert small.count() and small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
