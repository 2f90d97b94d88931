import random
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reportkit.operators import combine, ordered, reshape, rows, summarise


def test_null_to_zero_keeps_types_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, None, 10, 7123, "2024-01-01", None, 1.5),
         (2, 1001, None, None, None, Decimal("3.00"), None)],
        "cust_id int, product_id bigint, quantity smallint, zip int, d string, "
        "price decimal(5,2), f double")
    once = rows.null_to_zero(df)
    assert [(f.name, f.dataType) for f in once.schema] == [(f.name, f.dataType) for f in df.schema]
    assert [tuple(r) for r in once.collect()] == [(1, 0, 10, 7123, "2024-01-01", None, 1.5),
                                                 (2, 1001, 0, 0, None, Decimal("3.00"), None)]
    assert once.collect() == rows.null_to_zero(once).collect()
    wide = rows.null_to_zero(df, all_numeric=True).collect()
    assert wide[0]["price"] == 0 and wide[1]["f"] == 0.0


def _brute_running(data, nulls):
    out = []
    for cust, t, v in data:
        before = [x for c, tt, x in data if c == cust and tt <= t]
        if nulls == "propagate":
            total = None if any(x is None for x in before) else sum(before)
        else:
            vals = [x for x in before if x is not None]
            total = sum(vals) if vals else None
        out.append((cust, t, v, total))
    return Counter(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 40),
                          st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40),
       st.sampled_from(["skip", "propagate"]))
def test_running_total_bucketed_matches_brute_force(spark, data, nulls):
    df = spark.createDataFrame(data, "cust int, t int, v int")
    got = ordered.running_total(df, "v", ["cust"], ["t"], "run",
                                bucket=F.floor(F.col("t") / 7), nulls=nulls)
    assert Counter(tuple(r) for r in got.select("cust", "t", "v", "run").collect()) == \
        _brute_running(data, nulls)
    plain = ordered.running_total(df, "v", ["cust"], ["t"], "run", nulls=nulls)
    assert Counter(tuple(r) for r in plain.select("cust", "t", "v", "run").collect()) == \
        _brute_running(data, nulls)


def test_number_rows_bucketed_is_a_permutation_in_order(spark):
    random.seed(3)
    data = [(random.choice([1, 1, 1, 2]), random.randint(0, 30), random.choice(["a", None, "b"]))
            for _ in range(80)]
    df = spark.createDataFrame(data, "k int, d int, p string")
    got = ordered.number_rows(df, ["k"], [F.col("d"), F.col("p").asc_nulls_first()], "seq",
                              bucket=F.floor(F.col("d") / 10)).collect()
    for k in (1, 2):
        part = sorted((r.seq, r.d, r.p) for r in got if r.k == k)
        assert [s for s, _, _ in part] == list(range(1, len(part) + 1))
        keys = [(d, "" if p is None else "~" + p) for _, d, p in part]
        assert keys == sorted(keys)


def _brute_runs(lines):
    runs, prev = [], object()
    for line_id, grp, soc in sorted(lines):
        if not runs or grp != prev:
            runs.append([grp, line_id, 0, []])
        prev = grp
        runs[-1][2] += 1
        code = soc.strip(" ") if soc is not None else None
        if code:
            runs[-1][3].append(code)
    return Counter((g, f, n, ",".join(c)) for g, f, n, c in runs)


def test_concat_runs_across_buckets(spark):
    random.seed(7)
    lines, line = [], 0
    for _ in range(40):
        grp = random.choice([1, 2, 3, None])
        for _ in range(random.randint(1, 6)):
            line += random.randint(1, 3)
            lines.append((line, grp, random.choice(["11-1011", " 13-2011 ", "", "  ", None,
                                                    "11-1011"])))
    random.shuffle(lines)
    df = spark.createDataFrame(lines, "line_id bigint, grp bigint, soc string")
    for per_bucket in (5, 1000):
        got = ordered.concat_runs(df, "grp", "soc", "line_id", ",", per_bucket)
        assert Counter(tuple(r) for r in got.select("grp", "first_line", "lines", "codes")
                       .collect()) == _brute_runs(lines)


def test_rank_by_count_gives_gaps_after_ties(spark):
    counts = spark.createDataFrame([(1, 5), (2, 5), (3, 3), (4, 1), (5, 3)], "k int, n bigint")
    got = {r.k: r.rank for r in summarise.rank_by_count(counts, "n").collect()}
    assert got == {1: 1, 2: 1, 3: 3, 5: 3, 4: 5}


def test_top_by_count_keeps_ties_and_handles_empty(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "k int")
    assert sorted(r.k for r in summarise.top_by_count(df, "k").collect()) == [1, 2]
    assert summarise.top_by_count(df.limit(0), "k").count() == 0


def test_concat_distinct_sorted_binary_with_blanks(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, ""), (1, " c"), (2, None),
                                (None, "x")], "g int, v string")
    got = {r.g: r.codes for r in summarise.concat_distinct(df, ["g"], "v", "codes").collect()}
    assert got == {1: ", c,a,b", 2: "", None: "x"}


def test_distinct_estimate_is_exact_for_small_groups(spark):
    data = [("a", i) for i in range(99)] + [("b", i % 7) for i in range(500)] + \
        [("c", i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v int")
    got = {r.g: r.n for r in summarise.distinct_estimate(df, ["g"], "v", "n").collect()}
    assert got["a"] == 99 and got["b"] == 7
    assert abs(got["c"] - 3000) <= 0.05 * 3000


def test_class_summary_with_total_row(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.7), (2, None), (3, 0.1)], "id int, s double")
    got = {(r.level, r.id): (r.mx, r.n) for r in
           summarise.class_summary(df, "id", "s", "mx", "n").collect()}
    assert got == {("id", 1): (0.7, 2), ("id", 2): (None, 1), ("id", 3): (0.1, 1),
                   ("all", None): (0.7, 4)}


def test_match_merge_flags(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    right = spark.createDataFrame([(2, 0.3), (3, 0.9), (None, 0.1)], "id int, s double")
    got = Counter(tuple(r) for r in combine.match_merge(left, right, ["id"], "l", "r")
                  .select("id", "l", "r", "s").collect())
    assert got == Counter([(1, True, False, None), (2, True, True, 0.3), (3, False, True, 0.9),
                           (None, True, False, None), (None, False, True, 0.1)])


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k int, a int")
    b = spark.createDataFrame([(None, "x"), (2, "y")], "k int, b string")
    got = sorted((r.a, r.b) for r in combine.null_safe_join(a, b, ["k"]).collect())
    assert got == [(1, "x"), (2, "y")]


def _marks(spark):
    data = [("Bob", "Math", 90, 92), ("Bob", "History", 92, 87), ("Tom", "Math", 91, 89),
            ("Tom", "History", None, None), ("Tom", "Art", 5, 6)]
    return spark.createDataFrame(data, "first string, subject string, attendance int, score int")


def test_pivots_agree_and_fill(spark):
    df = _marks(spark)
    cond = {r.first: r.asDict() for r in reshape.pivot_conditional(
        df, ["first"], "subject", ["Math", "History"], ["attendance", "score"]).collect()}
    assert cond["Tom"]["history_attendance"] == 0 and cond["Bob"]["math_score"] == 92
    static = {r.first: r.asDict() for r in reshape.pivot_static(
        df, ["first"], "subject", ["Math", "History"], ["attendance"]).collect()}
    assert static["Tom"]["History_attendance"] == 0 and static["Bob"]["Math_attendance"] == 90
    dyn = reshape.pivot_dynamic(df, ["first"], "subject", ["attendance", "score"])
    assert dyn.columns == ["first", "Art_attendance", "Art_score", "History_attendance",
                           "History_score", "Math_attendance", "Math_score"]
    d = {r.first: r.asDict() for r in dyn.collect()}
    assert d["Bob"]["Art_score"] is None and d["Tom"]["Art_score"] == 6


def test_transpose_long_keeps_nulls_and_wide_fills(spark):
    df = _marks(spark)
    long = reshape.transpose_long(df, ["first", "subject"], ["attendance", "score"])
    assert long.count() == 10 and long.where(F.col("value").isNull()).count() == 2
    wide = {r.first: r.asDict() for r in reshape.transpose_wide(
        df, ["first"], "subject", ["Math", "History"], ["attendance", "score"]).collect()}
    assert wide["Tom"]["History_score"] == 0 and wide["Bob"]["History_score"] == 87


def test_group_boundaries_single_row_is_first_and_last(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "x"), (3, "x")], "k int, v string")
    got = Counter((r.k, r.is_first, r.is_last) for r in
                  ordered.group_boundaries(df, ["k"], ["v"]).collect())
    assert got == Counter([(1, True, False), (1, False, True), (2, True, True),
                           (3, True, False), (3, False, True)])


def test_last_in_group_null_group(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None), (3, 5, "b"), (4, 5, "c")],
                               "line bigint, g bigint, v string")
    got = {r.line: r.last for r in ordered.last_in_group(df, "v", ["g"], "line", "last").collect()}
    assert got == {1: None, 2: None, 3: "c", 4: "c"}


def test_stack_batches_numbers_inputs(spark):
    a = spark.createDataFrame([(1,)], "x int")
    got = sorted(tuple(r) for r in combine.stack_batches([a, a, a], "item").collect())
    assert got == [(1, 0), (1, 1), (1, 2)]


def test_recode_first_branch_wins(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    expr = rows.recode([(F.col("x") > 3, "big"), (F.col("x") > 0, "small")])
    assert [r.c for r in df.select(expr.alias("c")).collect()] == ["small", "big", None]


def test_apply_by_group_equals_running_window(spark):
    import pandas as pd
    data = [(1, 3, 10), (1, 1, 5), (1, 2, None), (2, 1, 7), (2, 5, 1)]
    df = spark.createDataFrame(data, "k int, t int, v int")

    def cumulative(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(run=pdf["v"].fillna(0).cumsum().astype("float64"))

    got = rows.apply_by_group(df, ["k"], ["t"], cumulative, "k int, t int, v int, run double")
    window = ordered.running_total(df.fillna(0, ["v"]), "v", ["k"], ["t"], "run")
    assert sorted((r.k, r.t, r.run) for r in got.collect()) == \
        sorted((r.k, r.t, float(r.run)) for r in window.collect())


def test_with_pandas_api_round_trip(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id long, x double")
    out = rows.with_pandas_api(df, lambda p: p.assign(y=p["x"] * 2), index_col="id")
    assert sorted((r.id, r.y) for r in out.collect()) == [(1, 4.0), (2, 6.0)]


def test_session_variables_bind_values(spark):
    from reportkit.operators import params
    df = spark.createDataFrame([("John", 1), ("Jane", 2), ("O'Neil", 3)], "first string, id int")
    params.set_variable(spark, "first_name", "STRING",
                        spark.createDataFrame([("O'Neil",)], "v string"))
    assert [r.id for r in params.filter_by_variable(spark, df, "first", "first_name").collect()] \
        == [3]
    params.set_variables(spark, {"lo": "INT", "hi": "INT"},
                         df.agg(F.min("id"), F.max("id")))
    assert spark.sql("SELECT lo, hi").first() == (1, 3)
    params.reset_variable(spark, "hi")
    assert spark.sql("SELECT hi").first()[0] is None
    view = params.parameterised_view(spark, "people_named", "SELECT * FROM {t} WHERE first = :f",
                                     {"f": "Jane"}, t=df)
    assert [r.id for r in view.collect()] == [2]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 100), st.integers(0, 100)),
                min_size=1, max_size=25, unique_by=lambda t: t[0]),
       st.integers(1, 6))
def test_pivot_forms_agree_on_complete_unique_input(spark, people, parts):
    # Made-up marks: every person has exactly one row per subject, no NULLs.
    rows = [(p, s, a + i, b + i) for p, a, b in people for i, s in enumerate(["Art", "Math"])]
    df = spark.createDataFrame(rows, "p int, subject string, att int, sc int").repartition(parts)
    def name(v, m):
        return f"{v}_{m}"

    cond = reshape.pivot_conditional(df, ["p"], "subject", ["Art", "Math"], ["att", "sc"],
                                     name=name)
    static = reshape.pivot_static(df, ["p"], "subject", ["Art", "Math"], ["att", "sc"])
    dyn = reshape.pivot_dynamic(df, ["p"], "subject", ["att", "sc"])
    cols = ["p", "Art_att", "Art_sc", "Math_att", "Math_sc"]
    a = sorted(tuple(r) for r in cond.select(*cols).collect())
    b = sorted(tuple(int(x) for x in r) for r in static.select(*cols).collect())
    c = sorted(tuple(r) for r in dyn.select(*cols).collect())
    assert a == b == c


def test_results_survive_repartition(spark):
    random.seed(11)
    data = [(random.randint(1, 4), random.randint(0, 50), random.choice([None, 1, 2, 3]))
            for _ in range(200)]
    base = spark.createDataFrame(data, "k int, t int, v int")
    outs = []
    for n in (1, 3, 17):
        df = base.repartition(n)
        run = ordered.running_total(df, "v", ["k"], ["t"], "r", bucket=F.floor(F.col("t") / 9))
        outs.append(Counter(tuple(r) for r in run.select("k", "t", "v", "r").collect()))
    assert outs[0] == outs[1] == outs[2]


def test_running_total_with_null_keys_and_null_order(spark):
    data = [(None, 1, 5), (None, 2, 1), (1, None, 4), (1, 1, 2), (1, 9, 3), (None, None, 7)]
    df = spark.createDataFrame(data, "k int, t int, v int")
    got = ordered.running_total(df, "v", ["k"], ["t"], "r", bucket=F.floor(F.col("t") / 5))
    plain = ordered.running_total(df, "v", ["k"], ["t"], "r")
    assert Counter(tuple(r) for r in got.select("k", "t", "v", "r").collect()) == \
        Counter(tuple(r) for r in plain.select("k", "t", "v", "r").collect())
    numbered = ordered.number_rows(df, ["k"], ["t"], "n", bucket=F.floor(F.col("t") / 5))
    assert sorted((r.k or 0, r.t or -1, r.n) for r in numbered.collect()) == \
        sorted((r.k or 0, r.t or -1, r.n) for r in
               ordered.number_rows(df, ["k"], ["t"], "n").collect())


def test_aggregated_windows_match_row_windows(spark):
    random.seed(5)
    # Made-up feed: key 7 holds most rows, NULL is a key too.
    data = [(7 if random.random() < 0.6 else random.choice([1, 2, None]), random.randint(0, 99),
             random.choice([None, 1, 5, -3])) for _ in range(300)]
    df = spark.createDataFrame(data, "k int, t int, v int")
    for nulls in ("propagate", "skip"):
        plain = ordered.running_total(df, "v", ["k"], ["t"], "r", nulls=nulls)
        summed = ordered.running_total_by_value(df, "v", ["k"], "t", "r", nulls)
        assert Counter(tuple(r) for r in summed.select("k", "t", "v", "r").collect()) == \
            Counter(tuple(r) for r in plain.select("k", "t", "v", "r").collect())
    plain = ordered.number_rows(df, ["k"], ["t", "v"], "n")
    counted = ordered.number_counted_rows(df, ["k"], ["t", "v"], "n")
    assert Counter(tuple(r) for r in counted.select("k", "t", "v", "n").collect()) == \
        Counter(tuple(r) for r in plain.select("k", "t", "v", "n").collect())
