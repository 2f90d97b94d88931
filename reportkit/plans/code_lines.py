"""Occupation code lines: per-group code lists, runs of adjacent lines, running
counters and last values, all in line order.

Line order is a global order over the whole table.  Nothing here sorts the
table in one task: runs and counters are computed inside ranges of line
numbers and stitched together with small per-range tables (see
``operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import ordered, summarise
from reportkit.session import read_table

ROWS_PER_RANGE = 1_000_000  # rows of line order handled by one task


def concat_distinct_codes(lines: DataFrame) -> DataFrame:
    """One comma-separated, sorted string of each group's distinct codes."""
    return summarise.concat_distinct(lines, ["grp"], "soc", "codes")


def concat_code_runs(lines: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Codes of each run of adjacent lines of one group, in line order, repeats kept."""
    return ordered.concat_runs(lines, "grp", "soc", "line_id", ",", rows_per_range) \
        .select("grp", "first_line", "lines", "codes")


def running_count_of_coded_lines(lines: DataFrame,
                                 rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per group, in line order, the number of lines so far carrying a code."""
    grouped = lines.where(F.col("grp").isNotNull())
    bucket = ordered.integer_buckets("line_id", rows_per_range)
    coded = F.nullif(F.trim("soc"), F.lit("")).isNotNull()
    return (ordered.running_count_if(grouped, coded, ["grp"], ["line_id"], "coded_so_far",
                                     bucket=bucket)
            .select("line_id", "grp", "soc", F.col("coded_so_far").cast("bigint")))


def last_code_in_group(lines: DataFrame) -> DataFrame:
    """Each line with the code of its group's last line (largest line id)."""
    return ordered.last_in_group(lines, "soc", ["grp"], "line_id", "last_soc") \
        .select("line_id", "grp", "soc", "last_soc")


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "code_lines")


def run_concat_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return concat_distinct_codes(_lines(spark, data_dir))


def run_concat_code_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return concat_code_runs(_lines(spark, data_dir))


def run_running_count_of_coded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_count_of_coded_lines(_lines(spark, data_dir))


def run_last_code_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_code_in_group(_lines(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CONCAT_DISTINCT_CODES_SQL = """
SELECT grp, coalesce(string_agg(DISTINCT soc, ',' ORDER BY soc COLLATE "C"), '') AS codes
FROM code_lines GROUP BY grp
"""

CONCAT_CODE_RUNS_SQL = """
WITH o AS (SELECT *, lag(grp) OVER (ORDER BY line_id) AS pg,
                  row_number() OVER (ORDER BY line_id) AS rn FROM code_lines),
  s AS (SELECT *, sum(CASE WHEN rn = 1 OR pg IS DISTINCT FROM grp THEN 1 ELSE 0 END)
                  OVER (ORDER BY line_id) AS run FROM o)
SELECT max(grp) AS grp, min(line_id) AS first_line, count(*) AS lines,
       coalesce(string_agg(nullif(trim(soc), ''), ',' ORDER BY line_id), '') AS codes
FROM s GROUP BY run
"""

RUNNING_COUNT_OF_CODED_LINES_SQL = """
SELECT line_id, grp, soc,
       sum(CASE WHEN nullif(trim(soc), '') IS NOT NULL THEN 1 ELSE 0 END)
         OVER (PARTITION BY grp ORDER BY line_id) AS coded_so_far
FROM code_lines WHERE grp IS NOT NULL
"""

LAST_CODE_IN_GROUP_SQL = """
SELECT line_id, grp, soc, last_value(soc) OVER (PARTITION BY grp ORDER BY line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_soc
FROM code_lines
"""
