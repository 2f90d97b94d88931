"""Model-score fulfilment report.

Which customers did the propensity model score correctly, and whose account
activity did it not see?  Offers come from the report history, scores from
the model score files, outcomes from account activity (openings and
closings).  The report is incremental: it starts at the latest day already in
the report history (the high-water mark) and is published as a replaced
latest snapshot plus a history partition per run date.

Scale notes.  Activity is reduced to distinct (day, customer) pairs and
scores to one row per id before any join, so a hot customer holding a tenth
of the activity feed becomes a few hundred rows before it meets the offers.
The high-water mark is read first, so that the report's days become a filter
on the raw text dates and reach the file scans.  The day-by-day backfill is one
plan over all run days, not one job per day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.functions import dates
from reportkit.operators.combine import compare_tables, match_merge, with_match_flag
from reportkit.plans import reference_sql as q
from reportkit.session import new_database_name, new_run_dir, read_table
from reportkit.sources import catalog

# Activity codes that count as opening or closing an account.
ACTIVE_CODES = ["OP", "CL"]
# Businesses reported under brand X; every other business, NULL included, is brand Y.
BRAND_X_BUSINESSES = ["retail", "media"]
# Report history rows with this offer value are offers (the rest are actions).
OFFER_VALUE = "offer"
# Disposition of offers the system generated itself; they are left out.
GENERATED_DISPOSITION = "generated"
# Outcome labels: HIT/MISS is what happened, TRUE/FALSE whether the model was right.
TRUE_HIT, FALSE_MISS, FALSE_HIT, TRUE_MISS = "TRUE_HIT", "FALSE_MISS", "FALSE_HIT", "TRUE_MISS"
UNDEFINED_HIT = "UNDEFINED_HIT"
# Score given to activity of customers the model did not score.
UNSCORED = Decimal("-1.00")
SCORE_TYPE = "decimal(3,2)"
DEFAULT_THRESHOLD = Decimal("0.5")

REPORT_COLUMNS = ["id", "ptb_score", "resolution"]
OFFER_KEY = ["event_day", "id", "brand", "disposition", "offer"]


# ---------------------------------------------------------------- building blocks

def with_event_day(history: DataFrame) -> DataFrame:
    """Add ``event_day``: the history text date read as ``yyyy-MM-dd`` (NULL when unreadable)."""
    return history.withColumn("event_day", dates.iso_day("event_dt"))


def high_water_mark(history: DataFrame) -> dt.date | None:
    """The latest readable event day of the report history."""
    return with_event_day(history).agg(F.max("event_day")).first()[0]


def within_days(df: DataFrame, text_day: str, first: dt.date | None,
                last: dt.date | None = None) -> DataFrame:
    """Rows whose ``yyyy-MM-dd`` text lies from ``first`` to ``last``; none without ``first``.

    Such texts sort like their days, so the filter needs no parsing and the
    file scan applies it.  Unreadable texts may remain.
    """
    kept = df.where(F.col(text_day) >= F.lit(first.isoformat() if first else None))
    return kept.where(F.col(text_day) <= last.isoformat()) if last else kept


def report_high_water_mark(history: DataFrame) -> DataFrame:
    """One row: the latest readable event day and the number of rows on it.

    Rows are first counted per day (a small table), then reduced to the
    latest day, so the history is read once.
    """
    per_day = (with_event_day(history).where(F.col("event_day").isNotNull())
               .groupBy("event_day").agg(F.count(F.lit(1)).alias("n")))
    return per_day.agg(F.max("event_day").alias("mark"),
                       F.coalesce(F.max_by("n", "event_day"), F.lit(0)).alias("rows_at_mark"))


def active_pairs(activity: DataFrame, codes=ACTIVE_CODES) -> DataFrame:
    """Distinct (activity_day, customer_id) of openings and closings with a readable day."""
    return (activity.where(F.col("activity").isin(codes))
            .select(dates.iso_day("activity_dt").alias("activity_day"), "customer_id")
            .where(F.col("activity_day").isNotNull())
            .distinct())


def active_pairs_since(activity: DataFrame, mark: dt.date | None, inclusive: bool = True) -> DataFrame:
    """The active pairs on or after ``mark``, or only after it; none without a mark."""
    pairs = active_pairs(within_days(activity, "activity_dt", mark))
    return pairs.where(F.col("activity_day") >= F.lit(mark) if inclusive
                       else F.col("activity_day") > F.lit(mark))


def active_customers(activity: DataFrame, codes=ACTIVE_CODES) -> DataFrame:
    """Customers with any opening or closing, whatever its date."""
    return (activity.where(F.col("activity").isin(codes))
            .select(F.col("customer_id").alias("id")).distinct())


def brand(business: Column) -> Column:
    """Brand X for the listed businesses (exact text), Y for every other value and NULL."""
    return F.when(business.isin(BRAND_X_BUSINESSES), F.lit("X")).otherwise(F.lit("Y"))


def offer_rows(history: DataFrame) -> DataFrame:
    """Offer rows of the history with event_day and brand (not yet distinct)."""
    return (with_event_day(history).where(F.col("offer") == F.lit(OFFER_VALUE))
            .select("event_day", "id", brand(F.col("business")).alias("brand"),
                    "disposition", "offer"))


def best_scores(scores: DataFrame) -> DataFrame:
    """Each id's highest score and row count; NULL ids left out.

    ``max_score`` is NULL for an id whose scores are all NULL.
    """
    return (scores.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max("score").alias("max_score"), F.count(F.lit(1)).alias("score_rows")))


def score_offers(history: DataFrame, scores: DataFrame, since: Column | None = None,
                 excluded: str | None = GENERATED_DISPOSITION,
                 keep_unscored: bool = False) -> DataFrame:
    """Distinct offers with brand and the customer's best score.

    Offers whose disposition is NULL or exactly ``excluded`` are dropped, as
    are offers of ids without a score unless ``keep_unscored`` (their score
    is then NULL).  ``since`` restricts to event days on or after a mark.
    """
    offers = offer_rows(history)
    if since is not None:
        offers = offers.where(F.col("event_day") >= since)
    return _score(offers, scores, excluded, keep_unscored).select(*OFFER_KEY, "ptb_score")


def score_offers_keep_unscored(history: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct offers with the customer's best score, NULL where there is none.

    Only offers that the system generated, in any letter case, are dropped.
    """
    generated = F.coalesce(F.lower("disposition") == F.lit(GENERATED_DISPOSITION), F.lit(False))
    best = best_scores(scores).select("id", F.col("max_score").alias("ptb_score"))
    return (offer_rows(history).where(~generated).distinct().join(best, "id", "left")
            .select(*OFFER_KEY, "ptb_score"))


def resolution(score: Column, active: Column, threshold=DEFAULT_THRESHOLD) -> Column:
    """Outcome label from the score against ``threshold`` and whether activity happened."""
    above = score > F.lit(Decimal(str(threshold)))
    return (F.when(above & active, F.lit(TRUE_HIT))
            .when(above, F.lit(FALSE_MISS))
            .when(active, F.lit(FALSE_HIT))
            .otherwise(F.lit(TRUE_MISS)))


def classify_outcomes(scored: DataFrame, activity: DataFrame,
                      threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Label each scored offer by threshold and whether its customer ever opened or
    closed an account (any date).  One output row per scored offer."""
    flagged = with_match_flag(scored, active_customers(activity), ["id"], "has_activity")
    return flagged.select(*OFFER_KEY, "ptb_score", "has_activity",
                          resolution(F.col("ptb_score"), F.col("has_activity"), threshold)
                          .alias("resolution"))


def unidentified_rows(pairs: DataFrame, scored_ids: DataFrame) -> DataFrame:
    """Activity pairs of customers with no scored offer, as UNDEFINED_HIT rows."""
    return (pairs.join(scored_ids.select(F.col("id").alias("customer_id")).distinct(),
                       "customer_id", "left_anti")
            .select("activity_day", F.col("customer_id").alias("id"),
                    F.lit(UNSCORED).cast(SCORE_TYPE).alias("ptb_score"),
                    F.lit(UNDEFINED_HIT).alias("resolution")))


def fulfilment_report(history: DataFrame, activity: DataFrame, scores: DataFrame,
                      include_unidentified: bool = False, inclusive: bool = True,
                      threshold=DEFAULT_THRESHOLD, dedupe_activity: bool = False,
                      reported_to: dt.date | None = None) -> DataFrame:
    """The incremental outcome report: ``id``, ``ptb_score``, ``resolution``.

    The mark is read from the history first; offers and activity are
    extracted from the mark on (``inclusive``: on or after).
    Each kept offer joins every activity pair of its customer (repeats kept,
    one per active day) or stands alone; ``dedupe_activity`` labels each offer
    once however many days its customer was active.  With
    ``include_unidentified`` the activity of customers without a kept offer
    follows as UNDEFINED_HIT rows.  With ``reported_to`` the mark is the latest
    event day up to that day.  No readable mark gives no rows.
    """
    mark = high_water_mark(history.where(F.col("event_dt") <= reported_to.isoformat())
                           if reported_to else history)
    pairs = active_pairs_since(activity, mark, inclusive)
    offers = offer_rows(within_days(history, "event_dt", mark))
    offers = offers.where(F.col("event_day") >= F.lit(mark) if inclusive
                          else F.col("event_day") > F.lit(mark))
    scored = _score(offers, scores)
    return _report_rows(scored, pairs, include_unidentified, threshold, ["id"], dedupe_activity)


def _score(offers: DataFrame, scores: DataFrame,
           excluded: str | None = GENERATED_DISPOSITION, keep_unscored: bool = False) -> DataFrame:
    """Keep offers with a disposition other than ``excluded`` and attach the best score."""
    kept = offers.where(F.col("disposition").isNotNull())
    if excluded is not None:
        kept = kept.where(F.col("disposition") != F.lit(excluded))
    best = (best_scores(scores).where(F.col("max_score").isNotNull())
            .select("id", F.col("max_score").alias("ptb_score")))
    return kept.distinct().join(best, "id", "left" if keep_unscored else "inner")


def _report_rows(scored: DataFrame, pairs: DataFrame, include_unidentified: bool,
                 threshold, keys: list[str], dedupe_activity: bool = False) -> DataFrame:
    """Label scored offers against activity pairs that share ``keys`` (id and any run key).

    One join does both parts of the report: each offer meets every activity
    pair of its customer (or none), and with ``include_unidentified`` the
    pairs no offer matched come out as UNDEFINED_HIT rows (a full outer
    join), so the activity is read and shuffled once.
    """
    extra = [k for k in keys if k != "id"]
    acts = pairs.select(*extra, F.col("customer_id").alias("id"),
                        F.lit(True).alias("__active"))
    if dedupe_activity:
        acts = acts.distinct()
    offers = scored.select(*extra, "id", "ptb_score", F.lit(True).alias("__offer"))
    joined = offers.join(acts, keys, "full_outer" if include_unidentified else "left")
    has_offer = F.col("__offer").isNotNull()
    score = F.when(has_offer, F.col("ptb_score")).otherwise(F.lit(UNSCORED).cast(SCORE_TYPE))
    label = F.when(has_offer, resolution(F.col("ptb_score"), F.col("__active").isNotNull(),
                                         threshold)).otherwise(F.lit(UNDEFINED_HIT))
    return joined.select(*extra, "id", score.alias("ptb_score"), label.alias("resolution"))


def publish_report(report: DataFrame, snapshot_table: str, history_table: str,
                   run_date: dt.date) -> None:
    """Replace the latest snapshot, then put the same rows in history under ``run_date``.

    History is loaded from the snapshot just written, so both hold the same
    rows.  The history partition for ``run_date`` is replaced, never added
    to, so a rerun of a date is safe, also one without rows; other dates stay
    unchanged.
    """
    spark = report.sparkSession
    catalog.save_table(report.select(*REPORT_COLUMNS), snapshot_table)
    catalog.create_partitioned_table(
        spark, history_table,
        "id BIGINT, ptb_score DECIMAL(3,2), resolution STRING, run_date DATE", "run_date")
    catalog.replace_partition(snapshot_table, REPORT_COLUMNS, history_table, "run_date", run_date.isoformat())


def backfill_report(history: DataFrame, activity: DataFrame, scores: DataFrame,
                    run_days: DataFrame) -> DataFrame:
    """The report with unidentified activity for every run day in ``run_days``, in one plan.

    Run d sees history and activity up to day d; its mark is the latest event
    day on or before d, so its offers are those of the mark day and its
    activity the pairs from the mark to d.  Instead of one job per day, each
    offer is joined to the runs whose mark is its day, and each activity day
    to the runs whose window covers it (an expansion of a small day table),
    then all runs are labelled together with the run date as a join key.
    Returns ``run_date``, ``id``, ``ptb_score``, ``resolution``.
    """
    events = (with_event_day(history).where(F.col("event_day").isNotNull())
              .select("event_day").distinct())
    calendar = (run_days.select(F.col("run_date").alias("d"), F.lit(True).alias("is_run"),
                                F.lit(None).cast("date").alias("e"))
                .unionByName(events.select(F.col("event_day").alias("d"),
                                           F.lit(False).alias("is_run"),
                                           F.col("event_day").alias("e"))))
    upto = (Window.orderBy("d", "is_run")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (calendar.withColumn("mark", F.max("e").over(upto))
            .where(F.col("is_run") & F.col("mark").isNotNull())
            .select(F.col("d").alias("run_date"), "mark"))
    first, last = runs.agg(F.min("mark"), F.max("run_date")).first()
    history = within_days(history, "event_dt", first, last)
    activity = within_days(activity, "activity_dt", first, last)
    # Both run tables are bounded by the calendar (run days times the days
    # between a mark and its run), so they are broadcast to the facts.
    run_window = F.broadcast(runs.select("run_date", F.explode(F.sequence("mark", "run_date"))
                                         .alias("activity_day")))
    offers = offer_rows(history).join(
        F.broadcast(runs.select(F.col("mark").alias("event_day"), "run_date")), "event_day")
    scored = _score(offers, scores)
    pairs = active_pairs(activity).join(run_window, "activity_day")
    return _report_rows(scored, pairs, True, DEFAULT_THRESHOLD, ["run_date", "id"]) \
        .select("run_date", *REPORT_COLUMNS)


def backfill_and_publish(spark: SparkSession, history: DataFrame, activity: DataFrame,
                         scores: DataFrame, history_table: str, first: dt.date,
                         last: dt.date) -> None:
    """Publish one history partition per run day from ``first`` to ``last``.

    Resumable: days already published are skipped and the run starts at the
    first unpublished day; the remaining days are computed and committed in
    one job with partition-wise overwrite.  A day without rows gets an empty
    partition, so it counts as published too.
    """
    catalog.create_partitioned_table(
        spark, history_table,
        "id BIGINT, ptb_score DECIMAL(3,2), resolution STRING, run_date DATE", "run_date")
    published = {dt.date.fromisoformat(day) for day in catalog.partition_values(spark, history_table)}
    day, start = first, None
    while day <= last:
        if day not in published:
            start = day
            break
        day += dt.timedelta(days=1)
    if start is None:
        return
    run_days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last))).alias("run_date"))
    rows = backfill_report(history, activity, scores, run_days)
    catalog.overwrite_partitions(rows, history_table)
    catalog.add_partitions(spark, history_table, "run_date", [
        (start + dt.timedelta(days=n)).isoformat() for n in range((last - start).days + 1)])


def outcome_counts_by_threshold(classified: DataFrame, thresholds) -> DataFrame:
    """Confusion counts for several score cut-offs from one pass over the offers.

    The offers are first reduced to counts per (score, has_activity), a table
    of at most a few hundred rows; each threshold's labels are computed from
    that.  Every (threshold, label) pair appears, with 0 when empty.
    """
    spark = classified.sparkSession
    per_score = classified.groupBy("ptb_score", "has_activity").agg(
        F.count(F.lit(1)).alias("n"))
    cuts = F.array(*[F.lit(Decimal(str(t))).cast("decimal(2,1)") for t in thresholds])
    labelled = (per_score.withColumn("threshold", F.explode(cuts))
                .withColumn("resolution", _label_at(F.col("ptb_score"), F.col("has_activity"),
                                                    F.col("threshold")))
                .groupBy("threshold", "resolution").agg(F.sum("n").alias("offers")))
    grid = (spark.range(1)
            .select(F.explode(cuts).alias("threshold"))
            .select("threshold", F.explode(F.array(*[F.lit(x) for x in
                                                     (TRUE_HIT, FALSE_MISS, FALSE_HIT,
                                                      TRUE_MISS)])).alias("resolution")))
    return (grid.join(labelled, ["threshold", "resolution"], "left")
            .select("threshold", "resolution",
                    F.coalesce(F.col("offers"), F.lit(0)).cast("bigint").alias("offers")))


def _label_at(score: Column, active: Column, threshold: Column) -> Column:
    above = score > threshold
    return (F.when(above & active, F.lit(TRUE_HIT)).when(above, F.lit(FALSE_MISS))
            .when(active, F.lit(FALSE_HIT)).otherwise(F.lit(TRUE_MISS)))


def score_decile_hit_rate(classified: DataFrame) -> DataFrame:
    """Share of scored offers whose customer was active, by score band 0..9."""
    band = F.least(F.floor(F.col("ptb_score") * 10), F.lit(9)).cast("int")
    return (classified.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.sum(F.col("has_activity").cast("bigint")).alias("active"))
            .withColumn("hit_rate", F.col("active").cast("double") / F.col("offers")))


def outcomes_by_brand_month(classified: DataFrame) -> DataFrame:
    """Outcome label counts, customers and mean score per month, brand and label."""
    return (classified.groupBy(dates.month_start("event_day").alias("month_start"),
                               "brand", "resolution")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_distinct("id").alias("customers"),
                 F.avg(F.col("ptb_score").cast("double")).alias("avg_score")))


def offer_history_by_day(history: DataFrame) -> DataFrame:
    """Volume of the offer history per readable event day (NULL day for unreadable
    dates): rows, offers, actions, generated offers and distinct customers, the
    view to check each day's feed before the incremental report reads it."""
    offer = F.col("offer") == F.lit(OFFER_VALUE)
    return (with_event_day(history).groupBy("event_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(offer, 1)).alias("offers"),
                 F.count(F.when(F.col("offer") == F.lit("action"), 1)).alias("actions"),
                 F.count(F.when(offer & (F.col("disposition") == F.lit(GENERATED_DISPOSITION)), 1))
                 .alias("generated"),
                 F.count_distinct("id").alias("customers")))


def merge_offers_with_scores(history: DataFrame, scores: DataFrame) -> DataFrame:
    """Full match-merge of offered ids and per-id best scores, flagging each side."""
    left = (history.where((F.col("offer") == F.lit(OFFER_VALUE)) & F.col("id").isNotNull())
            .select("id").distinct())
    right = best_scores(scores).select("id", "max_score")
    return match_merge(left, right, ["id"], "in_offers", "in_scores") \
        .select("id", "in_offers", "in_scores", "max_score")


def compare_converted_offers(history: DataFrame, scores: DataFrame) -> DataFrame:
    """Offers on which ``score_offers`` differs from ``score_offers_keep_unscored``, the original program."""
    return compare_tables(score_offers_keep_unscored(history, scores), score_offers(history, scores), OFFER_KEY, "ptb_score") \
        .withColumnsRenamed({"original_ptb_score": "original_score", "converted_ptb_score": "converted_score"})


# ---------------------------------------------------------------- entry points

def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "report_hist"),
            read_table(spark, data_dir, "subscriber_activity"),
            read_table(spark, data_dir, "model_scores"))


def run_fulfilment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    return fulfilment_report(h, a, s).select(*REPORT_COLUMNS)


def run_fulfilment_report_exclusive(spark: SparkSession, data_dir: str,
                                    reported_to: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """The report over the days after the last one reported by ``reported_to``."""
    return fulfilment_report(*_inputs(spark, data_dir), inclusive=False, reported_to=reported_to)


def run_fulfilment_report_with_unidentified(spark: SparkSession, data_dir: str) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    return fulfilment_report(h, a, s, include_unidentified=True).select(*REPORT_COLUMNS)


def run_report_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_high_water_mark(read_table(spark, data_dir, "report_hist"))


def run_activity_since_mark(spark: SparkSession, data_dir: str,
                            inclusive: bool = True) -> DataFrame:
    h, a, _ = _inputs(spark, data_dir)
    return active_pairs_since(a, high_water_mark(h), inclusive)


def run_score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, s = _inputs(spark, data_dir)
    return score_offers(h, s)


def run_score_offers_keep_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, s = _inputs(spark, data_dir)
    return score_offers_keep_unscored(h, s)


def run_compare_converted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, s = _inputs(spark, data_dir)
    return compare_converted_offers(h, s)


def run_classify_outcomes(spark: SparkSession, data_dir: str,
                          threshold=DEFAULT_THRESHOLD) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    return classify_outcomes(score_offers(h, s), a, threshold)


def run_unidentified_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    return unidentified_rows(active_pairs(a), score_offers(h, s)) \
        .select("activity_day", "id", "ptb_score", "resolution")


def run_outcome_counts_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    cuts = [Decimal(i) / 10 for i in range(1, 10)]
    return outcome_counts_by_threshold(classify_outcomes(score_offers(h, s), a), cuts)


def run_score_decile_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    return score_decile_hit_rate(classify_outcomes(score_offers(h, s), a))


def run_outcomes_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    return outcomes_by_brand_month(classify_outcomes(score_offers(h, s), a))


def run_stamp_report_run(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = dt.datetime(2025, 1, 1, 6, 30, 0)) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    return fulfilment_report(h, a, s).select(*REPORT_COLUMNS).withColumns(dates.run_stamp(as_of))


def run_offer_history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_history_by_day(read_table(spark, data_dir, "report_hist"))


def run_merge_offers_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, s = _inputs(spark, data_dir)
    return merge_offers_with_scores(h, s)


def run_publish_fulfilment_report(spark: SparkSession, data_dir: str,
                                  run_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Publish the report for ``run_date`` twice and read the history back.

    The second publish shows the rerun replaces the date's rows.
    """
    h, a, s = _inputs(spark, data_dir)
    db = catalog.attach_library(spark, new_database_name("fulfilment"),
                                new_run_dir(spark, "fulfilment"))
    report = fulfilment_report(h, a, s, include_unidentified=True)
    for _ in range(2):
        publish_report(report, f"{db}.report_latest", f"{db}.report_history", run_date)
    return spark.table(f"{db}.report_history").select("run_date", *REPORT_COLUMNS)


def run_fulfilment_backfill_by_day(spark: SparkSession, data_dir: str,
                                   first: dt.date = dt.date(2024, 7, 1),
                                   last: dt.date = dt.date(2024, 7, 31)) -> DataFrame:
    h, a, s = _inputs(spark, data_dir)
    db = catalog.attach_library(spark, new_database_name("backfill"),
                                new_run_dir(spark, "backfill"))
    table = f"{db}.report_history"
    backfill_and_publish(spark, h, a, s, table, first, last)
    return spark.table(table).select("run_date", *REPORT_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HIST = f"SELECT *, {q.iso_day('event_dt')} AS event_day FROM report_hist"
_BEST = ("SELECT id, max(score) AS max_score FROM model_scores WHERE id IS NOT NULL "
         "GROUP BY id")
_LABEL = ("CASE WHEN k.ptb_score > 0.5 THEN (CASE WHEN a.customer_id IS NOT NULL "
          "THEN 'TRUE_HIT' ELSE 'FALSE_MISS' END) ELSE (CASE WHEN a.customer_id IS NOT NULL "
          "THEN 'FALSE_HIT' ELSE 'TRUE_MISS' END) END")
_SCORED = f"""
  offers AS (SELECT DISTINCT event_day, id,
                CASE WHEN business IN ('retail', 'media') THEN 'X' ELSE 'Y' END AS brand,
                disposition, offer
             FROM hist WHERE offer = 'offer'),
  best AS ({_BEST}),
  scored AS (SELECT o.*, b.max_score AS ptb_score FROM offers o JOIN best b ON o.id = b.id
             WHERE o.disposition IS NOT NULL AND o.disposition <> 'generated'
               AND b.max_score IS NOT NULL)"""

FULFILMENT_REPORT_SQL = f"""
WITH hist AS ({_HIST}),
  mark AS (SELECT max(event_day) AS m FROM hist),
  act AS (SELECT DISTINCT {q.iso_day('activity_dt')} AS activity_day, customer_id
          FROM subscriber_activity WHERE activity IN ('OP', 'CL')
            AND {q.iso_day('activity_dt')} >= (SELECT m FROM mark)),
  offers AS (SELECT DISTINCT event_day, id,
                CASE WHEN business IN ('retail', 'media') THEN 'X' ELSE 'Y' END AS brand,
                disposition, offer
             FROM hist WHERE offer = 'offer' AND event_day >= (SELECT m FROM mark)),
  best AS ({_BEST}),
  kept AS (SELECT o.*, b.max_score AS ptb_score FROM offers o JOIN best b ON o.id = b.id
           WHERE o.disposition IS NOT NULL AND o.disposition <> 'generated'
             AND b.max_score IS NOT NULL)
SELECT k.id, k.ptb_score, {_LABEL} AS resolution
FROM kept k LEFT JOIN act a ON k.id = a.customer_id
"""

FULFILMENT_REPORT_WITH_UNIDENTIFIED_SQL = f"""
WITH hist AS ({_HIST}),
  mark AS (SELECT max(event_day) AS m FROM hist),
  act AS (SELECT DISTINCT {q.iso_day('activity_dt')} AS activity_day, customer_id
          FROM subscriber_activity WHERE activity IN ('OP', 'CL')
            AND {q.iso_day('activity_dt')} >= (SELECT m FROM mark)),
  offers AS (SELECT DISTINCT event_day, id,
                CASE WHEN business IN ('retail', 'media') THEN 'X' ELSE 'Y' END AS brand,
                disposition, offer
             FROM hist WHERE offer = 'offer' AND event_day >= (SELECT m FROM mark)),
  best AS ({_BEST}),
  kept AS (SELECT o.*, b.max_score AS ptb_score FROM offers o JOIN best b ON o.id = b.id
           WHERE o.disposition IS NOT NULL AND o.disposition <> 'generated'
             AND b.max_score IS NOT NULL)
SELECT k.id, k.ptb_score, {_LABEL} AS resolution
FROM kept k LEFT JOIN act a ON k.id = a.customer_id
UNION ALL
SELECT a.customer_id AS id, CAST(-1.00 AS DECIMAL(3,2)) AS ptb_score, 'UNDEFINED_HIT'
FROM act a WHERE a.customer_id NOT IN (SELECT id FROM kept)
"""

REPORT_HIGH_WATER_MARK_SQL = f"""
WITH hist AS ({_HIST}), mark AS (SELECT max(event_day) AS m FROM hist)
SELECT (SELECT m FROM mark) AS mark,
       (SELECT count(*) FROM hist WHERE event_day = (SELECT m FROM mark)) AS rows_at_mark
"""

ACTIVITY_SINCE_MARK_SQL = f"""
WITH hist AS ({_HIST}), mark AS (SELECT max(event_day) AS m FROM hist)
SELECT DISTINCT {q.iso_day('activity_dt')} AS activity_day, customer_id
FROM subscriber_activity WHERE activity IN ('OP', 'CL')
  AND {q.iso_day('activity_dt')} >= (SELECT m FROM mark)
"""

FULFILMENT_REPORT_EXCLUSIVE_SQL = FULFILMENT_REPORT_SQL.replace(
    ">= (SELECT m FROM mark)", "> (SELECT m FROM mark)").replace(
    "AS m FROM hist", "AS m FROM hist WHERE event_day <= DATE '2024-06-30'")

SCORE_OFFERS_SQL = f"""
WITH hist AS ({_HIST}), {_SCORED}
SELECT event_day, id, brand, disposition, offer, ptb_score FROM scored
"""

SCORE_OFFERS_KEEP_UNSCORED_SQL = f"""
WITH hist AS ({_HIST}), best AS ({_BEST})
SELECT DISTINCT event_day, h.id, CASE WHEN business IN ('retail', 'media') THEN 'X' ELSE 'Y' END AS brand,
       disposition, offer, max_score AS ptb_score
FROM hist h LEFT JOIN best b ON h.id = b.id
WHERE offer = 'offer' AND lower(disposition) IS DISTINCT FROM 'generated'
"""

COMPARE_CONVERTED_OFFERS_SQL = f"""
WITH o AS ({SCORE_OFFERS_KEEP_UNSCORED_SQL}), c AS ({SCORE_OFFERS_SQL}),
  k AS (SELECT event_day, id, brand, disposition, offer FROM o UNION SELECT event_day, id, brand, disposition, offer FROM c),
  j AS (SELECT k.*, o.offer IS NOT NULL AS old, c.offer IS NOT NULL AS new, o.ptb_score AS os, c.ptb_score AS cs FROM k
        LEFT JOIN o ON {' AND '.join(f'k.{x} IS NOT DISTINCT FROM o.{x}' for x in OFFER_KEY)}
        LEFT JOIN c ON {' AND '.join(f'k.{x} IS NOT DISTINCT FROM c.{x}' for x in OFFER_KEY)})
SELECT event_day, id, brand, disposition, offer,
       CASE WHEN NOT new THEN 'original_only' WHEN NOT old THEN 'converted_only' ELSE 'changed' END, os, cs
FROM j WHERE NOT new OR NOT old OR os IS DISTINCT FROM cs
"""

CLASSIFY_OUTCOMES_SQL = f"""
WITH hist AS ({_HIST}), {_SCORED},
  active AS (SELECT DISTINCT customer_id FROM subscriber_activity WHERE activity IN ('OP', 'CL'))
SELECT s.event_day, s.id, s.brand, s.disposition, s.offer, s.ptb_score,
       a.customer_id IS NOT NULL AS has_activity,
       CASE WHEN s.ptb_score > 0.5 THEN (CASE WHEN a.customer_id IS NOT NULL
            THEN 'TRUE_HIT' ELSE 'FALSE_MISS' END)
       ELSE (CASE WHEN a.customer_id IS NOT NULL THEN 'FALSE_HIT' ELSE 'TRUE_MISS' END) END
       AS resolution
FROM scored s LEFT JOIN active a ON s.id = a.customer_id
"""

UNIDENTIFIED_HITS_SQL = f"""
WITH hist AS ({_HIST}), {_SCORED},
  act AS (SELECT DISTINCT {q.iso_day('activity_dt')} AS activity_day, customer_id
          FROM subscriber_activity WHERE activity IN ('OP', 'CL')
            AND {q.iso_day('activity_dt')} IS NOT NULL)
SELECT activity_day, customer_id AS id, CAST(-1.00 AS DECIMAL(3,2)) AS ptb_score,
       'UNDEFINED_HIT' AS resolution
FROM act WHERE customer_id NOT IN (SELECT id FROM scored)
"""

OUTCOME_COUNTS_BY_THRESHOLD_SQL = f"""
WITH classified AS ({CLASSIFY_OUTCOMES_SQL}),
  cuts AS (SELECT CAST(t / 10.0 AS DECIMAL(2,1)) AS threshold FROM range(1, 10) r(t)),
  labels AS (SELECT * FROM (VALUES ('TRUE_HIT'), ('FALSE_MISS'), ('FALSE_HIT'), ('TRUE_MISS'))
             v(resolution)),
  labelled AS (SELECT c.threshold,
       CASE WHEN x.ptb_score > c.threshold THEN (CASE WHEN x.has_activity
            THEN 'TRUE_HIT' ELSE 'FALSE_MISS' END)
       ELSE (CASE WHEN x.has_activity THEN 'FALSE_HIT' ELSE 'TRUE_MISS' END) END AS resolution
       FROM classified x, cuts c)
SELECT c.threshold, l.resolution,
       (SELECT count(*) FROM labelled z WHERE z.threshold = c.threshold
          AND z.resolution = l.resolution) AS offers
FROM cuts c, labels l
"""

SCORE_DECILE_HIT_RATE_SQL = f"""
WITH classified AS ({CLASSIFY_OUTCOMES_SQL})
SELECT CAST(least(floor(ptb_score * 10), 9) AS INTEGER) AS band, count(*) AS offers,
       sum(CASE WHEN has_activity THEN 1 ELSE 0 END) AS active,
       sum(CASE WHEN has_activity THEN 1 ELSE 0 END) / count(*) AS hit_rate
FROM classified GROUP BY 1
"""

OUTCOMES_BY_BRAND_MONTH_SQL = f"""
WITH classified AS ({CLASSIFY_OUTCOMES_SQL})
SELECT CAST(date_trunc('month', event_day) AS DATE) AS month_start, brand, resolution,
       count(*) AS offers, count(DISTINCT id) AS customers,
       avg(CAST(ptb_score AS DOUBLE)) AS avg_score
FROM classified GROUP BY ALL
"""

STAMP_REPORT_RUN_SQL = f"""
SELECT *, '2025-01-01' AS run_day, '06-30-00' AS run_time FROM ({FULFILMENT_REPORT_SQL})
"""

OFFER_HISTORY_BY_DAY_SQL = f"""
SELECT event_day, count(*) AS rows, count(*) FILTER (WHERE offer = 'offer') AS offers,
       count(*) FILTER (WHERE offer = 'action') AS actions,
       count(*) FILTER (WHERE offer = 'offer' AND disposition = 'generated') AS generated,
       count(DISTINCT id) AS customers
FROM ({_HIST}) GROUP BY event_day
"""

MERGE_OFFERS_WITH_SCORES_SQL = f"""
WITH l AS (SELECT DISTINCT id FROM report_hist WHERE offer = 'offer' AND id IS NOT NULL),
  r AS ({_BEST})
SELECT coalesce(l.id, r.id) AS id, l.id IS NOT NULL AS in_offers, r.id IS NOT NULL AS in_scores,
       r.max_score
FROM l FULL OUTER JOIN r ON l.id = r.id
"""

PUBLISH_FULFILMENT_REPORT_SQL = f"""
SELECT DATE '2025-01-01' AS run_date, * FROM ({FULFILMENT_REPORT_WITH_UNIDENTIFIED_SQL})
"""
