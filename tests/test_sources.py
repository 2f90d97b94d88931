from reportkit.session import new_run_dir


def test_delimited_and_json_round_trip_with_odd_text(spark):
    from reportkit.sources import files
    # Made-up rows: commas, quotes, blanks and line breaks, non-ASCII, empty text, NULLs.
    rows = [(1, 'a, "quoted" value', " padded ", "Zoë"), (2, None, "", None),
            (3, "O'Brien", "tab\there", "two\nlines")]
    schema = "id bigint, a string, b string, c string"
    df = spark.createDataFrame(rows, schema)
    base = new_run_dir(spark, "t_files")
    for fmt, sep in (("csv", ","), ("tsv", "\t")):
        files.write_delimited(df, f"{base}/{fmt}", sep, files=2)
        back = files.import_files(spark, f"{base}/{fmt}", fmt, schema)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    df.write.mode("overwrite").json(f"{base}/json")
    back = files.import_files(spark, f"{base}/json", "json", schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_split_valid_gives_every_failed_check(spark):
    from pyspark.sql import functions as F

    from reportkit.sources import files
    df = spark.createDataFrame([(1, "x"), (None, "y"), (None, None)], "k int, v string")
    valid, bad = files.split_valid(df, {"missing_key": F.col("k").isNotNull(),
                                        "missing_value": F.col("v").isNotNull()})
    assert [r.k for r in valid.collect()] == [1]
    assert sorted(r.reason for r in bad.collect()) == ["missing_key",
                                                        "missing_key,missing_value"]
