import os

from reportkit.__main__ import jobs, main
from reportkit.session import new_run_dir
from tests.helpers import scale_dir


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) > 60
    assert all(line.split(": ", 1)[1] for line in lines)


def test_run_writes_the_result(spark):
    out = new_run_dir(spark, "t_cli") + "/mark"
    assert main(["run", "report_high_water_mark", "--data", scale_dir("sf0.001"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert os.path.isdir(out.replace("file:", ""))


def test_parameters_reach_the_job(spark):
    import datetime as dt

    from reportkit.__main__ import parse_param
    assert parse_param("run_date=2025-01-02") == ("run_date", dt.date(2025, 1, 2))
    assert parse_param("as_of=2025-01-01T06:30:00") == ("as_of", dt.datetime(2025, 1, 1, 6, 30))
    assert parse_param("location=O'Hara") == ("location", "O'Hara")
    out = new_run_dir(spark, "t_cli") + "/day"
    assert main(["run", "sales_for_day", "--data", scale_dir("sf0.001"), "--out", out,
                 "--param", "day=2024-01-17"]) == 0
    from reportkit.plans import sales
    want = sales.run_sales_for_day(spark, scale_dir("sf0.001"), dt.date(2024, 1, 17)).count()
    assert spark.read.parquet(out).count() == want
