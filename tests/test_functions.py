import datetime as dt

from pyspark.sql import functions as F

from reportkit.functions import dates, text


def _one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_sale_time_is_strict(spark):
    cases = {
        "17JAN2024:00:00:00": dt.datetime(2024, 1, 17),
        "17jan2024:13:40:27": dt.datetime(2024, 1, 17, 13, 40, 27),
        "29FEB2024:09:15:00": dt.datetime(2024, 2, 29, 9, 15),
        "30FEB2024:00:00:00": None, "31NOV2024:00:00:00": None, "00JAN2024:00:00:00": None,
        "  12APR2024:00:00:00": None, "05MAR24:00:00:00": None, "2024-03-05 00:00:00": None,
        "N/A": None, "": None, None: None, "17JAN2024:24:00:00": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "s string") \
        .select("s", dates.sale_time("s").alias("t")).collect()
    assert {r.s: r.t for r in rows} == cases


def test_closing_time_year_day_month(spark):
    cases = {"24-17-01:12:00:00": dt.datetime(2024, 1, 17, 12), "99-17-01:12:00:00":
             dt.datetime(2099, 1, 17, 12), "24-32-01:12:00:00": None, "24-01-13:12:00:00": None,
             "24-29-02:00:00:00": dt.datetime(2024, 2, 29), "23-29-02:00:00:00": None,
             "unknown": None}
    rows = spark.createDataFrame([(k,) for k in cases], "s string") \
        .select("s", dates.closing_time("s").alias("t")).collect()
    assert {r.s: r.t for r in rows} == cases


def test_iso_day_rejects_other_layouts(spark):
    cases = {"2024-07-05": dt.date(2024, 7, 5), "2024/07/05": None, "20240705": None,
             "2024-02-30": None, "01/07/2024": None, "NULL": None, "2024-7-5": None}
    rows = spark.createDataFrame([(k,) for k in cases], "s string") \
        .select("s", dates.iso_day("s").alias("d")).collect()
    assert {r.s: r.d for r in rows} == cases


def test_named_formats(spark):
    ts = dt.datetime(2024, 1, 17, 15, 4, 5)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    got = df.select(*[dates.named_format("t", n).alias(n) for n in dates.NAMED_FORMATS]).first()
    assert got.asDict() == {
        "yyyymm": "202401", "month_full": "January", "eur_date": "17JAN2024",
        "yyyymmdd": "20240117", "date9": "17JAN2024", "iso_date": "2024-01-17",
        "dt14": "17JAN24:15:04", "ampm": "3:04:05 PM", "long_date": "January 17, 2024",
        "clock": "15:04:05.000000"}


def test_date_shift_and_month_alignment(spark):
    assert _one(spark, dt.date(2022, 1, 1), dates.date_shift("s", "day", 5), "s date") == \
        dt.datetime(2022, 1, 6)
    assert _one(spark, dt.date(2022, 3, 11), dates.date_shift("s", "month", -1), "s date") == \
        dt.datetime(2022, 2, 11)
    assert _one(spark, dt.date(2024, 3, 31), dates.date_shift("s", "month", -1), "s date") == \
        dt.datetime(2024, 2, 29)
    assert _one(spark, dt.date(2024, 3, 31), dates.shift_month("s", -1, "end"), "s date") == \
        dt.date(2024, 2, 29)
    assert _one(spark, dt.date(2024, 3, 31), dates.shift_month("s", 1, "beginning"), "s date") == \
        dt.date(2024, 4, 1)


def test_reporting_period_as_of(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),)], "d date")
    got = df.select(*[c.alias(k) for k, c in dates.reporting_period("d").items()]).first()
    assert tuple(got) == ("2024", "01", "Jan", "2023", "12", "Dec", "01Jan2024", "31Jan2024")


def test_epoch_round_trip_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 17, 15, 4, 5)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    e = df.select(dates.epoch_seconds("t").alias("e")).first()["e"]
    assert e == 1705503845
    assert df.select(dates.epoch_to_iso_day(F.lit(e)).alias("d")).first()["d"] == "2024-01-17"


def test_run_stamp_is_fixed(spark):
    cols = dates.run_stamp(dt.datetime(2025, 1, 1, 6, 30, 0))
    got = spark.range(1).select(*[c.alias(k) for k, c in cols.items()]).first()
    assert (got.run_day, got.run_time) == ("2025-01-01", "06-30-00")


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(7234, "  Corvin ", " Ann ", None, "Ünïcödé-Name-Long"), (None, None, "", "", None)],
        "zip int, city string, first string, last string, longname string")
    got = df.select(text.zero_pad("zip", 5).alias("z"), text.strip("city").alias("c"),
                    text.remove_chars("city", " ").alias("k"),
                    text.join_text(" ", "first", "last").alias("n"),
                    text.fixed_width("longname", 8).alias("w")).collect()
    assert tuple(got[0]) == ("07234", "Corvin", "Corvin", "Ann", "Ünïcödé-")
    assert tuple(got[1]) == (None, None, None, "", None)


def test_digits_as_long(spark):
    vals = ["973501132", "DEFAULT", " 12", "-5", "1234567890123456", "123456789012345", None]
    got = spark.createDataFrame([(v,) for v in vals], "s string") \
        .select(text.digits_as_long("s").alias("n")).collect()
    assert [r.n for r in got] == [973501132, None, None, None, None, 123456789012345, None]


def test_folder_key_separates_case_and_blanks(spark):
    vals = ["Retail", "retail", "retail ", "", None, "a/b"]
    got = spark.createDataFrame([(v,) for v in vals], "s string") \
        .select(text.folder_key("s").alias("k")).collect()
    keys = [r.k for r in got]
    assert len(set(keys)) == len(vals)
    assert all(k.isalnum() for k in keys)


def test_dates_need_exactly_the_digits_of_their_layout(spark):
    # Made-up texts: signs, five-digit years and trailing line breaks.
    for parse, good, bad in [
            (dates.parse_day, "2024-07-01", ["+12024-07-01", "-2024-07-01", "12024-07-01", "2024-07-01\n", "2024-7-01"]),
            (dates.sale_time, "17jan2024:00:00:00", ["17JAN+12024:00:00:00", "17JAN-2024:00:00:00", "17JAN24:00:00:00"]),
            (dates.closing_time, "24-17-01:12:00:00", ["+24-17-01:12:00:00", "2024-17-01:12:00:00"])]:
        df = spark.createDataFrame([(t,) for t in [good, *bad]], "t string")
        assert [r[0] is not None for r in df.select(parse("t")).collect()] == [True] + [False] * len(bad)


def test_numbers_and_folder_names_of_odd_texts(spark):
    row = spark.createDataFrame([("123\n", "x" * 5000)], "a string, b string").select(
        text.digits_as_long("a"), text.folder_key("b")).first()
    assert row[0] is None and len(row[1]) < 100
