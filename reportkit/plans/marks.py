"""Student marks: pivots long to wide (three ways), transposes, first/last flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions import text
from reportkit.operators import ordered, reshape
from reportkit.session import read_table

# The subjects reported, in report column order (exact text).
SUBJECTS = ["Math", "History", "Physics", "Biology", "Art", "Music", "Geography", "Literature"]
# Subjects of the two-subject summary.
SUMMARY_SUBJECTS = ["Math", "History"]
MEASURES = ["attendance", "score"]
STUDENT = ["first", "last", "gender", "age"]


def pivot_marks_conditional(marks: DataFrame) -> DataFrame:
    """One row per student, ``subject_measure`` (lower case) by conditional max, 0 if absent."""
    return reshape.pivot_conditional(marks, ["student_id"], "subject", SUBJECTS, MEASURES,
                                     carry=STUDENT, fill=0)


def pivot_marks_static_sum(marks: DataFrame) -> DataFrame:
    """Math and History marks summed per student with NULL measures counted as 0."""
    return reshape.pivot_static(marks, ["student_id", *STUDENT], "subject", SUMMARY_SUBJECTS,
                                MEASURES)


def pivot_marks_dynamic(marks: DataFrame) -> DataFrame:
    """Marks pivoted over every subject found in the data (largest value per cell).

    Spellings that differ in case or outer blanks are one subject, named in upper case.
    """
    marks = marks.withColumn("subject", text.normalise_label("subject"))
    return reshape.pivot_dynamic(marks, ["student_id"], "subject", MEASURES)


def transpose_marks_long(marks: DataFrame) -> DataFrame:
    """Marks as one row per student row and measure, missing values kept."""
    return reshape.transpose_long(marks, ["student_id", "subject"], MEASURES)


def transpose_marks_wide(marks: DataFrame) -> DataFrame:
    """Two-step transpose to Subject_measure columns, gaps filled with zero."""
    return reshape.transpose_wide(marks, ["student_id"], "subject", SUBJECTS, MEASURES,
                                  carry=STUDENT, fill=0)


def student_first_last_flags(marks: DataFrame) -> DataFrame:
    """Each student's rows flagged first and last in subject order."""
    rows = marks.where(F.col("subject").isNotNull())
    return ordered.group_boundaries(
        rows, ["student_id"],
        [F.col("subject"), F.col("attendance").asc_nulls_first(),
         F.col("score").asc_nulls_first()]
    ).select("student_id", "subject", "attendance", "score", "is_first", "is_last")


def _marks(spark, data_dir):
    return read_table(spark, data_dir, "student_scores")


def run_pivot_marks_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_marks_conditional(_marks(spark, data_dir))


def run_pivot_marks_static_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_marks_static_sum(_marks(spark, data_dir))


def run_pivot_marks_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_marks_dynamic(_marks(spark, data_dir))


def run_transpose_marks_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return transpose_marks_long(_marks(spark, data_dir))


def run_transpose_marks_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return transpose_marks_wide(_marks(spark, data_dir))


def run_student_first_last_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_first_last_flags(_marks(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _cells(lower_names: bool) -> str:
    return ",\n  ".join(
        f"coalesce(max({m}) FILTER (WHERE subject = '{s}'), 0) AS "
        f"\"{s.lower() if lower_names else s}_{m}\""
        for s in SUBJECTS for m in MEASURES)


PIVOT_MARKS_CONDITIONAL_SQL = f"""
SELECT student_id, max(first) AS first, max(last) AS last, max(gender) AS gender, max(age) AS age,
  {_cells(True)}
FROM student_scores GROUP BY student_id
"""

TRANSPOSE_MARKS_WIDE_SQL = f"""
SELECT student_id, max(first) AS first, max(last) AS last, max(gender) AS gender, max(age) AS age,
  {_cells(False)}
FROM student_scores GROUP BY student_id
"""

PIVOT_MARKS_STATIC_SUM_SQL = """
SELECT student_id, first, last, gender, age,
  sum(coalesce(attendance, 0)) FILTER (WHERE subject = 'Math') AS Math_attendance,
  sum(coalesce(score, 0)) FILTER (WHERE subject = 'Math') AS Math_score,
  sum(coalesce(attendance, 0)) FILTER (WHERE subject = 'History') AS History_attendance,
  sum(coalesce(score, 0)) FILTER (WHERE subject = 'History') AS History_score
FROM student_scores GROUP BY ALL
"""

TRANSPOSE_MARKS_LONG_SQL = """
SELECT student_id, subject, 'attendance' AS measure, attendance AS value FROM student_scores
UNION ALL
SELECT student_id, subject, 'score', score FROM student_scores
"""

STUDENT_FIRST_LAST_FLAGS_SQL = """
WITH r AS (SELECT student_id, subject, attendance, score,
  row_number() OVER (PARTITION BY student_id ORDER BY subject, attendance NULLS FIRST,
                     score NULLS FIRST) AS rn,
  count(*) OVER (PARTITION BY student_id) AS cnt
  FROM student_scores WHERE subject IS NOT NULL)
SELECT student_id, subject, attendance, score, rn = 1 AS is_first, rn = cnt AS is_last FROM r
"""
