"""The best-score table, released anew after each score file.

Every release is a complete table in a folder of its own.  Readers use one table
name, which is switched to a release once that is written, so they find the
release before or the new one and never a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.session import new_database_name, new_run_dir, read_table
from reportkit.sources import catalog

RELEASE_COLUMNS = "id bigint, best_score decimal(3,2), release int, score_file string, old_score decimal(3,2)"
CHANGES = ["release", "score_file", "id", "change", "old_score", "new_score"]


def next_release(current: DataFrame | None, scores: DataFrame, release: int, score_file: str) -> DataFrame:
    """The best score of every id after one more file.

    Each row keeps the release and the file that last changed it, and the score
    before that.  Rows without an id or a score are skipped; equal and lower scores
    change nothing.
    """
    new = (scores.where(F.col("id").isNotNull() & F.col("score").isNotNull() & (F.col("score_file") == score_file))
           .groupBy("id").agg(F.max("score").alias("new_score")))
    if current is None:
        current = scores.sparkSession.createDataFrame([], RELEASE_COLUMNS)
    better = F.coalesce(F.col("new_score") > F.col("best_score"), F.col("new_score").isNotNull())
    return current.join(new, "id", "full_outer").select(
        "id", F.greatest("best_score", "new_score").alias("best_score"),
        F.when(better, release).otherwise(F.col("release")).alias("release"),
        F.when(better, score_file).otherwise(F.col("score_file")).alias("score_file"),
        F.when(better, F.col("best_score")).otherwise(F.col("old_score")).alias("old_score"))


def release_best_scores(scores: DataFrame, table: str, folder: str) -> DataFrame:
    """Release table ``table`` once for each score file, in the order of their names, and list the changes.

    Releases lie under ``folder``, which must be new.  Returns a row per release and
    id whose score is new (``added``) or higher than in the release before
    (``raised``), read back from the releases.
    """
    spark = scores.sparkSession
    names = sorted(r[0] for r in scores.select("score_file").distinct().collect() if r[0] is not None)
    current, releases = None, []
    for number, name in enumerate(names, 1):
        path = f"{folder}/release_{number:05d}"
        next_release(current, scores, number, name).write.parquet(path)
        if current is None:
            catalog.register_files(spark, table, path)
        else:
            catalog.switch_table(spark, table, path)
        current = spark.table(table)
        releases.append(spark.read.schema(RELEASE_COLUMNS).parquet(path).where(F.col("release") == number))
    changes = spark.createDataFrame([], RELEASE_COLUMNS)
    for changed in releases:
        changes = changes.union(changed)
    change = F.when(F.col("old_score").isNull(), F.lit("added")).otherwise(F.lit("raised"))
    return changes.withColumns({"change": change, "new_score": F.col("best_score")}).select(*CHANGES)


# ---------------------------------------------------------------- entry points

def run_release_best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "best_score_releases")
    library = catalog.attach_library(spark, new_database_name("scores"), f"{folder}/library")
    return release_best_scores(read_table(spark, data_dir, "model_scores"), f"{library}.best_scores", folder)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RELEASE_BEST_SCORES_SQL = """
WITH f AS (SELECT score_file, row_number() OVER (ORDER BY score_file) AS release FROM (SELECT DISTINCT score_file FROM model_scores)),
  b AS (SELECT release, f.score_file, id, max(score) AS score FROM model_scores m JOIN f ON f.score_file = m.score_file
        WHERE id IS NOT NULL AND score IS NOT NULL GROUP BY ALL),
  p AS (SELECT *, max(score) OVER (PARTITION BY id ORDER BY release ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old FROM b)
SELECT release, score_file, id, CASE WHEN old IS NULL THEN 'added' ELSE 'raised' END, old, score
FROM p WHERE old IS NULL OR score > old
"""
