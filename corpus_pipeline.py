"""A training corpus in five stages: clean, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next stage.  All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.mixing import take_mix
from reportkit.llm.near_duplicates import drop_copies
from reportkit.llm.packing import pack_documents, read_tokenizer
from reportkit.llm.personal_data import redact_personal_data
from reportkit.llm.quality import CUT_OFF, fit_quality, quality_score
from reportkit.llm.stored import release_unused, stored
from reportkit.session import read_table

BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few megabytes at a time.

    By default a batch has 10,000 texts, however long they are, and each task
    holds several copies of it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    use_small_batches(spark)
    weights = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(weights) >= CUT_OFF)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id."""
    use_small_batches(spark)
    return drop_copies(docs, percent=80)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    use_small_batches(spark)
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows."""
    use_small_batches(spark)
    return pack_documents(docs, read_tokenizer())


STAGES = [("quality classifier", keep_good_texts), ("near-duplicates", drop_near_duplicates),
          ("personal data", redact), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
        release_unused(spark)
    return docs
