"""Streaming jobs over the activity and sales feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reportkit.functions import dates
from reportkit.plans import fulfilment
from reportkit.plans.ingest import ACTIVITY_SCHEMA, SALES_SCHEMA
from reportkit.plans.sales import SALE_COLUMNS
from reportkit.session import new_run_dir, read_table
from reportkit.sources.files import DELIMITED, read_written

BATCH_BYTES = 256 << 20


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                files_per_batch: int | None = 1, base_path: str | None = None,
                **options) -> DataFrame:
    """A file stream with a declared schema, taking ``files_per_batch`` files per batch.

    With None a batch takes files up to ``BATCH_BYTES``: a feed in many small files
    then needs no batch for each.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    reader = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch
              else reader.option("maxBytesPerTrigger", BATCH_BYTES))
    if base_path:
        reader = reader.option("basePath", base_path)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def table_file_glob(data_dir: str, name: str) -> tuple[str, str]:
    """A stream path for one ``<name>.parquet`` table file inside ``data_dir``.

    A file stream reads a folder; the glob matches just this table's file.
    Returns (path, base path).
    """
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet", data_dir


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``batch_id=<n>``, replacing that partition only."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def wait_for_stream(query: StreamingQuery) -> None:
    """Wait for a stream started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- daily counts

def start_daily_counts(activity: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Per micro-batch counts of openings and closings by (day, code, customer).

    Late rows count in their own activity day whatever batch they arrive in;
    nothing is dropped.  Each batch is pre-aggregated before it is written.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        part = (batch.where(F.col("activity").isin(fulfilment.ACTIVE_CODES))
                .withColumn("activity_day", dates.iso_day("activity_dt"))
                .where(F.col("activity_day").isNotNull())
                .groupBy("activity_day", "activity", "customer_id")
                .agg(F.count(F.lit(1)).alias("rows")))
        write_batch_partition(part, sink, batch_id)

    w = activity.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The running daily counts so far: rows and distinct customers per (day, code)."""
    parts = read_written(spark, sink, "activity_day date, activity string, customer_id bigint, "
                                      "rows bigint, batch_id int")
    return (parts.groupBy("activity_day", "activity")
            .agg(F.sum("rows").alias("rows"), F.count_distinct("customer_id").alias("customers")))


# ---------------------------------------------------------------- watermarked day counts

def start_closed_day_counts(activity: DataFrame, sink: str, checkpoint: str,
                            lateness: str = "7 days") -> StreamingQuery:
    """Daily counts per code, emitted once a day is closed by the watermark.

    The watermark trails the latest activity day seen by ``lateness``.  A row
    is dropped when its day had already closed before the previous batch
    advanced the watermark; a day's count is emitted, once, in the batch
    whose watermark passes the day's end (append mode into a file sink).
    Days still open when the input ends are not emitted.
    """
    events = (activity.withColumn("activity_day", dates.iso_day("activity_dt"))
              .where(F.col("activity_day").isNotNull())
              .withColumn("event_time", F.col("activity_day").cast("timestamp"))
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 day").alias("day"), "activity")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.to_date(F.col("day.start")).alias("activity_day"), "activity", "rows"))
    return (events.writeStream.outputMode("append").format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# ---------------------------------------------------------------- outcome labels

def start_active_scored_ids(activity: DataFrame, scored: DataFrame, sink: str,
                            checkpoint: str) -> StreamingQuery:
    """Record which scored customers have opened or closed an account, as activity arrives.

    A stream-static join against the scored ids (the fixed side) keeps only
    activity of customers the labels depend on.
    """
    ids = scored.select(F.col("id").alias("customer_id"))
    hits = (activity.where(F.col("activity").isin(fulfilment.ACTIVE_CODES))
            .select("customer_id").join(ids, "customer_id", "left_semi"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.distinct(), sink, batch_id)

    return (hits.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_labels(spark: SparkSession, scored: DataFrame, sink: str,
                   threshold=fulfilment.DEFAULT_THRESHOLD) -> DataFrame:
    """Outcome labels of the scored offers given the activity streamed so far."""
    active = read_written(spark, sink, "customer_id bigint, batch_id int") \
        .select(F.col("customer_id").alias("id")).distinct() \
        .withColumn("has_activity", F.lit(True))
    flagged = (scored.join(active, "id", "left")
               .withColumn("has_activity", F.coalesce("has_activity", F.lit(False))))
    return flagged.select(*fulfilment.OFFER_KEY, "ptb_score", "has_activity",
                          fulfilment.resolution(F.col("ptb_score"), F.col("has_activity"),
                                                threshold).alias("resolution"))


# ---------------------------------------------------------------- sales ingest

def start_sales_ingest(spark: SparkSession, landing_glob: str, target: str, quarantine: str,
                       checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Ingest sales CSV files arriving in a folder into a target and a quarantine table.

    Declared schema; progress saved in ``checkpoint`` after every batch; a
    restart resumes with the first file not yet processed.  The target gets
    every row; those without a readable sale day are copied to the quarantine.
    """
    stream = file_stream(spark, landing_glob, SALES_SCHEMA, "csv", files_per_batch,
                         header="true", **DELIMITED)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("sale_day", dates.sale_day("activity_date"))
        write_batch_partition(dated, target, batch_id)
        write_batch_partition(dated.where(F.col("sale_day").isNull()).drop("sale_day"),
                              quarantine, batch_id)

    return (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingested_sales(spark: SparkSession, target: str) -> DataFrame:
    """The sales ingested so far: nine sale columns and ``sale_day``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)
    return read_written(spark, target, schema + ", sale_day date, batch_id int") \
        .select(*SALE_COLUMNS, "sale_day")


# ---------------------------------------------------------------- entry points

def run_stream_activity_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    path, base = table_file_glob(data_dir, "subscriber_activity")
    work = new_run_dir(spark, "stream_daily_counts")
    wait_for_stream(start_daily_counts(file_stream(spark, path, ACTIVITY_SCHEMA, files_per_batch=None, base_path=base),
                                  f"{work}/counts", f"{work}/checkpoint"))
    return daily_counts(spark, f"{work}/counts")


def run_stream_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    path, base = table_file_glob(data_dir, "subscriber_activity")
    work = new_run_dir(spark, "stream_outcome_labels")
    # The fixed side is written once, so micro-batches join a stored table
    # instead of recomputing the scored offers from the history each time.
    fulfilment.score_offers(read_table(spark, data_dir, "report_hist"),
                            read_table(spark, data_dir, "model_scores")) \
        .write.mode("overwrite").parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    wait_for_stream(start_active_scored_ids(file_stream(spark, path, ACTIVITY_SCHEMA, files_per_batch=None, base_path=base),
                                       scored, f"{work}/active", f"{work}/checkpoint"))
    return current_labels(spark, scored, f"{work}/active")


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_ACTIVITY_DAILY_COUNTS_SQL = """
SELECT CAST(try_strptime(activity_dt, '%Y-%m-%d') AS DATE) AS activity_day, activity,
       count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM subscriber_activity
WHERE activity IN ('OP', 'CL') AND regexp_full_match(activity_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(activity_dt, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

STREAM_OUTCOME_LABELS_SQL = fulfilment.CLASSIFY_OUTCOMES_SQL
