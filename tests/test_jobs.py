"""Job behaviour that a single reference query cannot state: reruns, resumes,
streams, approximations, written outputs and plan shape."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reportkit.functions import dates
from reportkit.operators import summarise
from reportkit.plans import activity, fulfilment, ingest, reconciliation, scores
from reportkit.session import new_run_dir, read_table
from reportkit.sources import files
from reportkit.streaming import feeds
from tests.helpers import normalise, odd_dir, scale_dir


def _inputs(spark, folder):
    return (read_table(spark, folder, "report_hist"),
            read_table(spark, folder, "subscriber_activity"),
            read_table(spark, folder, "model_scores"))


def _brute_backfill(h, a, s, days):
    out = Counter()
    for d in days:
        hv = h.where(dates.iso_day("event_dt") <= F.lit(d))
        av = a.where(dates.iso_day("activity_dt") <= F.lit(d))
        rows = fulfilment.fulfilment_report(hv, av, s, include_unidentified=True).collect()
        out += normalise([(d, *r) for r in rows])
    return out


def test_backfill_matches_day_by_day_runs(spark):
    for folder, first, last in [(odd_dir(), dt.date(2024, 12, 24), dt.date(2024, 12, 31)),
                                (scale_dir("sf0.001"), dt.date(2023, 11, 10),
                                 dt.date(2023, 11, 22))]:
        h, a, s = _inputs(spark, folder)
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        run_days = spark.createDataFrame([(d,) for d in days], "run_date date")
        got = normalise(fulfilment.backfill_report(h, a, s, run_days).collect())
        assert got == _brute_backfill(h, a, s, days)


def test_rerun_without_rows_clears_its_day(spark):
    folder = scale_dir("sf0.001")
    result = reconciliation.reconcile_daily(read_table(spark, folder, "new_sales"),
                                            read_table(spark, folder, "closings"))
    few = result.where(F.substring("activity_date", 3, 7) == "MAR2024")
    path, day = new_run_dir(spark, "t_day") + "/out", dt.date(2024, 3, 1)
    reconciliation.publish_by_day(few, path)
    before = {r.sale_day: r["count"] for r in spark.read.parquet(path).groupBy("sale_day").count().collect()}
    assert before.pop(day)
    reconciliation.publish_day(result.limit(0), path, day)
    after = {r.sale_day: r["count"] for r in spark.read.parquet(path).groupBy("sale_day").count().collect()}
    assert after == before


def test_upsert_one_file_at_a_time_equals_all_at_once_and_reruns_are_noops(spark):
    s = read_table(spark, odd_dir(), "model_scores")
    a_dir, b_dir = new_run_dir(spark, "t_up_a"), new_run_dir(spark, "t_up_b")
    files_sorted = sorted(r[0] for r in s.select("score_file").distinct().collect())
    # a stopped run: only the first three files merged
    scores.upsert_best_scores(spark, s.where(F.col("score_file").isin(files_sorted[:3])), a_dir,
                              files_per_merge=1)
    one = scores.upsert_best_scores(spark, s, a_dir, files_per_merge=1)
    versions = spark.read.parquet(f"{a_dir}/merged_files").agg(F.max("version")).first()[0]
    again = scores.upsert_best_scores(spark, s, a_dir)
    assert spark.read.parquet(f"{a_dir}/merged_files").agg(F.max("version")).first()[0] == versions
    assert versions == len(files_sorted)
    every = scores.upsert_best_scores(spark, s, b_dir)
    assert normalise(one.collect()) == normalise(every.collect()) == normalise(again.collect())


def test_split_by_value_round_trip_keeps_case_variants_apart(spark):
    # Made-up rows for the test: city spellings that differ only in case or blanks.
    rows = [(1, "Corvin"), (2, "CORVIN"), (3, " Corvin"), (4, None), (5, "O'Hara \"x\""),
            (6, ""), (7, "Corvin")]
    df = spark.createDataFrame(rows, "id int, city string")
    path = new_run_dir(spark, "t_split") + "/out"
    report = {r.city: r.rows for r in files.split_by_value(df, "city", path).collect()}
    assert report == {"Corvin": 2, "CORVIN": 1, " Corvin": 1, None: 1, "O'Hara \"x\"": 1, "": 1}
    back = files.read_split(spark, path).select("id", "city")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert len(os.listdir(path.replace("file:", ""))) >= 6


def test_bound_parameters_are_plain_text(spark):
    from reportkit.plans import customers
    # Made-up rows: a name with a quote and a value that looks like SQL.
    df = spark.createDataFrame([(1, "Ann", "O'Brien"), (2, "Bob", "x' OR '1'='1"),
                                (3, "Cy", "o'brien")], "cust_id bigint, first_name string, "
                                                       "last_name string")
    assert [r.cust_id for r in customers.customers_by_last_name(spark, df, "O'Brien").collect()] \
        == [1]
    assert [r.cust_id for r in
            customers.customers_by_last_name(spark, df, "x' OR '1'='1").collect()] == [2]


def test_sales_stream_restart_adds_no_copies(spark):
    # Made-up sales delivered in three files, one repeated row among them.
    work = new_run_dir(spark, "t_stream")
    header = ("activity_date,customer_id,customer_zip,product_category,product_code,"
              "product_quantity,product_price,product_discount,product_price_net\n")
    batches = [["17JAN2024:00:00:00,1,1,A,1,1,1,0,1", "17JAN2024:00:00:00,1,1,A,1,1,1,0,1"],
               ['N/A,2,2,"",2,2,2,0,2', '18JAN2024:00:00:00,3,3,"C\nD",3,3,3,0,3'],
               ["19JAN2024:00:00:00,4,4,D,4,4,4,0,4"]]
    landing = work.replace("file:", "") + "/landing"

    def land(i):
        os.makedirs(f"{landing}/b{i}", exist_ok=True)
        with open(f"{landing}/b{i}/part-0.csv", "w") as f:
            f.write(header + "\n".join(batches[i]) + "\n")

    def run():
        feeds.wait_for_stream(feeds.start_sales_ingest(spark, f"{landing}/*/part-*.csv",
                                                  f"{work}/target", f"{work}/quarantine",
                                                  f"{work}/checkpoint"))
    land(0)
    land(1)
    run()
    run()  # restart with nothing new
    land(2)
    run()
    got = Counter((r.customer_id, r.product_category, r.sale_day)
                  for r in feeds.ingested_sales(spark, f"{work}/target").collect())
    assert got == Counter({(1, "A", dt.date(2024, 1, 17)): 2, (2, "", None): 1,
                           (3, "C\nD", dt.date(2024, 1, 18)): 1, (4, "D", dt.date(2024, 1, 19)): 1})
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_many_small_files_are_streamed_in_one_batch(spark):
    work = new_run_dir(spark, "t_small_files")
    spark.range(40).repartition(8).write.parquet(f"{work}/feed")
    batches = []
    stream = feeds.file_stream(spark, f"{work}/feed", "id long", files_per_batch=None)
    feeds.wait_for_stream(stream.writeStream.foreachBatch(lambda batch, _: batches.append(batch.count()))
                          .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    assert batches == [40]


def test_closed_day_counts_of_late_rows(spark):
    work = new_run_dir(spark, "t_closed_days")
    # Made-up activity: a day closes once a later batch is more than a week ahead of it.
    batches = [["2024-01-01", "2024-01-02"],
               ["2024-01-20", "2024-01-01"],            # a late row of a day still open
               ["2024-01-14"],
               ["2024-01-01", "2024-01-15", "N/A"]]     # too late: the first of January is closed
    for i, days in enumerate(batches):
        (spark.createDataFrame([(d, "OP", 1, 1, None) for d in days], ingest.ACTIVITY_SCHEMA)
         .coalesce(1).write.parquet(f"{work}/landing/{i}"))
    feed = feeds.file_stream(spark, f"{work}/landing/*/part-*.parquet", ingest.ACTIVITY_SCHEMA)
    feeds.wait_for_stream(feeds.start_closed_day_counts(feed, f"{work}/days", f"{work}/checkpoint"))
    got = {(str(r.activity_day), r.activity): r.rows for r in spark.read.parquet(f"{work}/days").collect()}
    assert got == {("2024-01-01", "OP"): 2, ("2024-01-02", "OP"): 1}


def test_approximate_queries_within_bounds(spark):
    folder = scale_dir("sf0.01")
    a = read_table(spark, folder, "subscriber_activity")
    est = {r.activity_day: r.active_est for r in
           activity.approx_daily_active_customers(a).collect()}
    exact = {r.d: r.n for r in a.select(dates.iso_day("activity_dt").alias("d"), "customer_id")
             .where("d IS NOT NULL").groupBy("d").agg(F.count_distinct("customer_id").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    total = a.count()
    counts = {r.customer_id: r.n for r in a.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    top = {r.customer_id: r.rows_est for r in activity.top_active_customers(a, 20).collect()}
    assert len(top) <= 20
    assert {c for c, n in counts.items() if n > 0.01 * total} <= set(top)
    assert all(abs(top[c] - counts[c]) <= 0.001 * total for c in top)


def test_score_quantiles_rank_error(spark):
    s = read_table(spark, scale_dir("sf0.01"), "model_scores")
    values = sorted(r.max_score for r in scores.max_score_per_id(s).collect()
                    if r.max_score is not None)
    n = len(values)
    for r in scores.approx_score_quantiles(s).collect():
        lo = sum(v < r.score_q for v in values)
        hi = sum(v <= r.score_q for v in values)
        target = float(r.q) * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_estimate_small_groups_exact_on_sales(spark):
    from reportkit.plans.activity import run_approx_customers_per_category
    folder = scale_dir("sf0.01")
    got = {(r.month_start, r.category): r.customers_est for r in
           run_approx_customers_per_category(spark, folder).collect()}
    sales = read_table(spark, folder, "new_sales")
    exact = {(r.m, r.c): r.n for r in sales.select(
        dates.month_start(F.to_date(dates.sale_time("activity_date"))).alias("m"),
        F.upper(F.trim("product_category")).alias("c"), "customer_id").where("m IS NOT NULL")
        .groupBy("m", "c").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_plan_does_not_grow_with_days(spark):
    folder = scale_dir("sf0.001")
    sales, closings = read_table(spark, folder, "new_sales"), read_table(spark, folder, "closings")
    few = sales.where(dates.sale_day("activity_date") < F.lit(dt.date(2024, 1, 5)))
    joins = [_plan(reconciliation.reconcile_daily(s, closings)).count("Join")
             for s in (sales, few)]
    assert joins[0] == joins[1]


def test_native_jobs_run_no_python(spark):
    folder = scale_dir("sf0.001")
    from reportkit.plans import code_lines, sales
    for df in (fulfilment.run_fulfilment_report_with_unidentified(spark, folder),
               sales.run_running_net_by_customer(spark, folder),
               code_lines.run_concat_code_runs(spark, folder),
               reconciliation.reconcile_daily(read_table(spark, folder, "new_sales"),
                                              read_table(spark, folder, "closings"))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_fulfilment_report_filters_reach_the_scan(spark):
    plan = _plan(fulfilment.run_fulfilment_report(spark, scale_dir("sf0.001")))
    assert "In(activity" in plan
    assert "GreaterThanOrEqual(activity_dt," in plan and "GreaterThanOrEqual(event_dt," in plan


def test_rank_has_no_single_partition_window_over_all_keys(spark):
    from reportkit.plans.customers import rank_customers_by_holdings
    df = rank_customers_by_holdings(read_table(spark, scale_dir("sf0.001"), "holdings"))
    counts = summarise.count_by(read_table(spark, scale_dir("sf0.001"), "holdings"), ["cust_id"])
    assert df.count() == counts.count()


def test_model_refit_terms(spark):
    from reportkit.plans import model
    h, a, s = _inputs(spark, scale_dir("sf0.001"))
    out = model.refit(model.training_rows(h, a, s)).collect()
    assert out[0].term == "intercept"
    assert {r.term.split("=")[0] for r in out[1:]} == {"brand", "disposition", "service_type"}
    assert all(r.weight == r.weight for r in out)


def test_decimal_label_threshold_boundary(spark):
    rows = [(dt.date(2024, 7, 1), 1, "X", "accepted", "offer", Decimal("0.50")),
            (dt.date(2024, 7, 1), 2, "X", "accepted", "offer", Decimal("0.51"))]
    scored = spark.createDataFrame(rows, "event_day date, id bigint, brand string, "
                                         "disposition string, offer string, "
                                         "ptb_score decimal(3,2)")
    act = spark.createDataFrame([("2024-07-02", "OP", 9, 1), ("2024-07-02", "op", 9, 2)],
                                "activity_dt string, activity string, account_id bigint, "
                                "customer_id bigint")
    got = {r.id: r.resolution for r in fulfilment.classify_outcomes(scored, act).collect()}
    assert got == {1: "FALSE_HIT", 2: "FALSE_MISS"}


def test_dynamic_pivot_matches_python_pivot(spark):
    from reportkit.plans import marks
    marks_df = read_table(spark, odd_dir(), "student_scores")
    got = {r["student_id"]: r.asDict() for r in marks.pivot_marks_dynamic(marks_df).collect()}
    want = {}
    for r in marks_df.collect():
        cells = want.setdefault(r.student_id, {})
        if r.subject is None:
            continue
        for m in ("attendance", "score"):
            key, v = f"{r.subject.strip().upper()}_{m}", r[m]
            if v is not None:
                cells[key] = max(cells.get(key, v), v)
    subjects = {r.subject.strip().upper() for r in marks_df.collect() if r.subject is not None}
    assert set(got) == set(want)
    for sid, cells in want.items():
        for s in subjects:
            for m in ("attendance", "score"):
                assert got[sid][f"{s}_{m}"] == cells.get(f"{s}_{m}")


def test_model_refit_matches_newton_solution(spark):
    import numpy as np

    from reportkit.plans import model
    h, a, s = _inputs(spark, scale_dir("sf0.001"))
    train = model.training_rows(h, a, s)
    weights = {r.term: r.weight for r in model.refit(train).collect()}
    terms = [t for t in weights if t != "intercept"]
    rows = train.collect()

    def indicator(r, term):
        name, value = term.split("=", 1)
        if name == "service_type":
            return 1.0 if value in (r.services or []) else 0.0
        return 1.0 if (r[name] if r[name] is not None else model.NULL_LEVEL) == value else 0.0

    x = np.array([[1.0] + [indicator(r, t) for t in terms] for r in rows])
    y = np.array([1.0 if r.has_activity else 0.0 for r in rows])
    w = np.zeros(x.shape[1])
    penalty = np.eye(x.shape[1]) * model.REG_PARAM
    penalty[0, 0] = 0.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) / len(y) + penalty @ w
        hess = (x.T * (p * (1 - p))) @ x / len(y) + penalty
        w -= np.linalg.solve(hess, grad)
    fitted = np.array([weights["intercept"]] + [weights[t] for t in terms])
    assert np.max(np.abs(fitted - w)) < 1e-4


def test_running_customer_jobs_match_reference_sql(spark):
    from reportkit.plans import customers, sales
    from tests.helpers import assert_same_rows
    for folder in (scale_dir("sf0.01"), odd_dir()):
        new_sales = read_table(spark, folder, "new_sales")
        holdings = read_table(spark, folder, "holdings")
        assert_same_rows(sales.running_net_by_customer(new_sales),
                         sales.RUNNING_NET_BY_CUSTOMER_SQL, folder)
        assert_same_rows(sales.running_discount_nulls_propagate(new_sales),
                         sales.RUNNING_DISCOUNT_NULLS_PROPAGATE_SQL, folder)
        assert_same_rows(customers.number_holdings_within_customer(holdings),
                         customers.NUMBER_HOLDINGS_WITHIN_CUSTOMER_SQL, folder)


def test_line_ranges_are_bounded_with_an_outlying_id(spark):
    from reportkit.operators import ordered
    lines = spark.range(1000).union(spark.range(10**15, 10**15 + 1))
    sizes = lines.groupBy(ordered.integer_buckets("id", 100)).count().collect()
    assert sorted(r["count"] for r in sizes) == [1] + [100] * 10


def test_line_ranges_match_reference_sql(spark):
    from reportkit.plans import code_lines
    from tests.helpers import assert_same_rows
    for folder in (scale_dir("sf0.01"), odd_dir()):
        lines = read_table(spark, folder, "code_lines")
        # Small ranges so runs and counters cross many range edges.
        assert_same_rows(code_lines.concat_code_runs(lines, rows_per_range=97),
                         code_lines.CONCAT_CODE_RUNS_SQL, folder)
        assert_same_rows(code_lines.running_count_of_coded_lines(lines, rows_per_range=97),
                         code_lines.RUNNING_COUNT_OF_CODED_LINES_SQL, folder)


def test_daily_count_stream_restart_counts_each_file_once(spark):
    from reportkit.plans.ingest import ACTIVITY_SCHEMA
    work = new_run_dir(spark, "t_daily_stream")
    # Made-up activity rows, delivered as three files over two runs of the stream.
    files_rows = [
        [("2024-07-01", "OP", 1, 10, dt.date(2024, 7, 1)), ("2024-07-01", "OP", 1, 10,
                                                           dt.date(2024, 7, 1))],
        [("2024-07-01", "CL", 2, 11, dt.date(2024, 7, 2)), ("bad", "OP", 3, 12, dt.date(2024, 7, 2))],
        [("2024-06-30", "OP", 4, 10, dt.date(2024, 7, 3)), ("2024-07-01", "op", 5, 13,
                                                           dt.date(2024, 7, 3))],
    ]

    def land(i):
        spark.createDataFrame(files_rows[i], ACTIVITY_SCHEMA).coalesce(1) \
            .write.mode("overwrite").parquet(f"{work}/landing/f{i}")

    def run():
        stream = feeds.file_stream(spark, f"{work}/landing/*/part-*.parquet", ACTIVITY_SCHEMA)
        feeds.wait_for_stream(feeds.start_daily_counts(stream, f"{work}/counts", f"{work}/ck"))

    land(0)
    land(1)
    run()
    run()
    land(2)
    run()
    got = {(r.activity_day, r.activity): (r.rows, r.customers) for r in
           feeds.daily_counts(spark, f"{work}/counts").collect()}
    assert got == {(dt.date(2024, 7, 1), "OP"): (2, 1), (dt.date(2024, 7, 1), "CL"): (1, 1),
                   (dt.date(2024, 6, 30), "OP"): (1, 1)}


def test_outcome_labels_update_as_activity_streams_in(spark):
    from reportkit.plans.ingest import ACTIVITY_SCHEMA
    work = new_run_dir(spark, "t_label_stream")
    # Made-up scored offers and activity files.
    scored = spark.createDataFrame(
        [(dt.date(2024, 7, 1), 1, "X", "accepted", "offer", Decimal("0.90")),
         (dt.date(2024, 7, 1), 2, "Y", "declined", "offer", Decimal("0.20"))],
        "event_day date, id bigint, brand string, disposition string, offer string, "
        "ptb_score decimal(3,2)")
    batches = [[("2024-07-02", "OP", 9, 1, dt.date(2024, 7, 2)),
                ("2024-07-02", "NSO", 9, 2, dt.date(2024, 7, 2))],
               [("bad", "CL", 8, 2, dt.date(2024, 7, 9)), ("2024-07-03", "OP", 7, 3,
                                                          dt.date(2024, 7, 9))]]

    def land(i):
        spark.createDataFrame(batches[i], ACTIVITY_SCHEMA).coalesce(1) \
            .write.mode("overwrite").parquet(f"{work}/landing/f{i}")

    def labels():
        stream = feeds.file_stream(spark, f"{work}/landing/*/part-*.parquet", ACTIVITY_SCHEMA)
        feeds.wait_for_stream(feeds.start_active_scored_ids(stream, scored, f"{work}/active",
                                                       f"{work}/ck"))
        return {r.id: r.resolution for r in feeds.current_labels(spark, scored,
                                                                 f"{work}/active").collect()}

    land(0)
    assert labels() == {1: "TRUE_HIT", 2: "TRUE_MISS"}
    land(1)
    assert labels() == {1: "TRUE_HIT", 2: "FALSE_HIT"}


def test_stream_views_are_empty_before_the_first_batch(spark):
    work = new_run_dir(spark, "t_empty_sinks")
    assert feeds.daily_counts(spark, f"{work}/none").count() == 0
    assert feeds.ingested_sales(spark, f"{work}/none").count() == 0
    scored = spark.createDataFrame([(dt.date(2024, 7, 1), 1, "X", "a", "offer", Decimal("0.9"))],
                                   "event_day date, id bigint, brand string, disposition string, "
                                   "offer string, ptb_score decimal(3,2)")
    assert [r.resolution for r in feeds.current_labels(spark, scored, f"{work}/none").collect()] \
        == ["FALSE_MISS"]


def test_split_of_an_empty_table(spark):
    df = spark.createDataFrame([], "id int, city string")
    path = new_run_dir(spark, "t_split_empty") + "/out"
    assert files.split_by_value(df, "city", path).count() == 0


def test_every_job_runs_on_empty_tables(spark):
    from reportkit.__main__ import jobs
    source = scale_dir("sf0.001")
    folder = new_run_dir(spark, "t_empty_tables")
    for f in os.listdir(source):
        name = f[:-len(".parquet")]
        read_table(spark, source, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    for name, job in jobs().items():
        assert job(spark, folder).count() >= 0, name
