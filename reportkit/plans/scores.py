"""Model score files: best score per customer, class summaries, quantiles, and a
keyed best-score table maintained file by file.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import summarise
from reportkit.plans.fulfilment import best_scores
from reportkit.session import new_run_dir, read_table
from reportkit.sources.files import read_written

DECILES = [Decimal(i) / 10 for i in range(1, 10)]


def max_score_per_id(scores: DataFrame) -> DataFrame:
    """Each customer's highest score across all score files, with its row count."""
    return best_scores(scores).select("id", "max_score", "score_rows")


def score_file_summary(scores: DataFrame, threshold=Decimal("0.50")) -> DataFrame:
    """Load check per score file: rows, distinct ids, missing ids and scores, score
    range, and rows exactly at the report threshold (where labels flip)."""
    return scores.groupBy("score_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("missing_ids"),
        F.count(F.when(F.col("score").isNull(), 1)).alias("missing_scores"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count(F.when(F.col("score") == F.lit(threshold), 1)).alias("at_threshold"))


def score_class_summary(scores: DataFrame) -> DataFrame:
    """Highest score and row count per id, plus an overall row (level 'all')."""
    return summarise.class_summary(scores.where(F.col("id").isNotNull()), "id", "score",
                                   "max_score", "n", totals=True)


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the best score per customer.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    with ``accuracy`` 10000 the rank error is at most 0.01% of the values.
    """
    best = max_score_per_id(scores).where(F.col("max_score").isNotNull())
    qs = F.array(*[F.lit(float(x)) for x in DECILES])
    found = best.agg(F.percentile_approx("max_score", qs, accuracy).alias("v"))
    return found.select(F.posexplode("v").alias("i", "score_q")).select(
        ((F.col("i") + 1) / F.lit(10)).cast("decimal(2,1)").alias("q"),
        F.col("score_q").cast("decimal(3,2)").alias("score_q"))


def merge_best_scores(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of score rows into a keyed best-score table.

    Ids not yet present are inserted; a higher score raises the stored one;
    NULL ids are skipped and NULL scores never replace a value; ``last_file``
    keeps the greatest file name that held the id.  Merging the same batch
    again changes nothing (max is idempotent).
    """
    incoming = (batch.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.max("score").alias("b_score"), F.max("score_file").alias("b_file")))
    if state is None:
        return incoming.select("id", F.col("b_score").alias("best_score"),
                               F.col("b_file").alias("last_file"))
    merged = state.join(incoming, "id", "full_outer")
    return merged.select(
        "id",
        F.greatest("best_score", "b_score").alias("best_score"),
        F.greatest("last_file", "b_file").alias("last_file"))


def upsert_best_scores(spark: SparkSession, scores: DataFrame, table_dir: str,
                       files_per_merge: int | None = None) -> DataFrame:
    """Maintain the best-score table under ``table_dir`` from the score files.

    Batches (one per ``score_file``) are merged in ascending file name order.
    Each merge writes a new version of the table and then records the merged
    files in a log, so a stopped run restarts at the first unmerged file and
    a rerun of a merged file is a no-op.  ``files_per_merge`` groups pending
    files into one merge (all pending files when None); since the merge is a
    max, the result is the same as merging one file at a time.
    """
    log_path = f"{table_dir}/merged_files"
    log = read_written(spark, log_path, "score_file string, version int")
    done = {r["score_file"]: r["version"] for r in log.collect()}
    files = sorted(r[0] for r in scores.select("score_file").distinct().collect())
    pending = [f for f in files if f not in done]
    version = max(done.values(), default=0)
    step = files_per_merge or max(1, len(pending))
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        state = spark.read.parquet(f"{table_dir}/v={version}") if version else None
        merged = merge_best_scores(state, scores.where(F.col("score_file").isin(chunk)))
        version += 1
        merged.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
        spark.createDataFrame([(f, version) for f in chunk], "score_file string, version int") \
            .write.mode("append").parquet(log_path)
    if not version:
        return spark.createDataFrame([], "id bigint, best_score decimal(3,2), last_file string")
    return spark.read.parquet(f"{table_dir}/v={version}")


# ---------------------------------------------------------------- entry points

def _scores(spark, data_dir):
    return read_table(spark, data_dir, "model_scores")


def run_max_score_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_score_per_id(_scores(spark, data_dir))


def run_score_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_file_summary(_scores(spark, data_dir))


def run_score_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_class_summary(_scores(spark, data_dir))


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_score_quantiles(_scores(spark, data_dir))


def run_upsert_best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all score files into the table, then merge them again (a no-op)."""
    scores = _scores(spark, data_dir)
    table_dir = new_run_dir(spark, "best_scores")
    upsert_best_scores(spark, scores, table_dir)
    return upsert_best_scores(spark, scores, table_dir).select("id", "best_score", "last_file")


# ---------------------------------------------------------------- reference SQL (DuckDB)

MAX_SCORE_PER_ID_SQL = """
SELECT id, max(score) AS max_score, count(*) AS score_rows FROM model_scores
WHERE id IS NOT NULL GROUP BY id
"""
SCORE_FILE_SUMMARY_SQL = """
SELECT score_file, count(*) AS rows, count(DISTINCT id) AS ids,
       count(*) FILTER (WHERE id IS NULL) AS missing_ids,
       count(*) FILTER (WHERE score IS NULL) AS missing_scores,
       min(score) AS min_score, max(score) AS max_score,
       count(*) FILTER (WHERE score = 0.50) AS at_threshold
FROM model_scores GROUP BY score_file
"""
SCORE_CLASS_SUMMARY_SQL = """
SELECT 'id' AS level, id, max(score) AS max_score, count(*) AS n FROM model_scores
WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'all', NULL, max(score), count(*) FROM model_scores WHERE id IS NOT NULL
"""
UPSERT_BEST_SCORES_SQL = """
SELECT id, max(score) AS best_score, max(score_file) AS last_file FROM model_scores
WHERE id IS NOT NULL GROUP BY id
"""
