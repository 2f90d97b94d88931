"""Refit of the propensity model: how well do offer attributes alone explain
whether a customer opened or closed an account?

Training rows are the scored offers; the label is whether the customer had
any opening or closing.  Features are indicators of the offer's brand, its
disposition, and each service type among the history rows of the offer.

Scale notes.  Every feature is an indicator, so many offers share one
feature vector.  The rows are first reduced to (feature vector, label,
count), a table of at most a few thousand rows whatever the data size, and
the model is fitted on that table with the counts as weights.  The weighted
mean log-loss equals the mean over the original rows, so the fit is the same.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators.combine import null_safe_join
from reportkit.plans import fulfilment
from reportkit.session import read_table

REG_PARAM = 0.01        # weight of half the squared norm of the non-intercept weights
NULL_LEVEL = "NULL"     # name of the level standing for a missing value
TOLERANCE = 1e-10      # optimiser convergence tolerance


def training_rows(history: DataFrame, activity: DataFrame, scores: DataFrame) -> DataFrame:
    """Scored offers with label and the set of service types of their history rows."""
    labelled = fulfilment.classify_outcomes(fulfilment.score_offers(history, scores), activity)
    return null_safe_join(labelled, _offer_services(history), fulfilment.OFFER_KEY, "left") \
        .select(*fulfilment.OFFER_KEY, "has_activity", "services")


def _offer_services(history: DataFrame) -> DataFrame:
    rows = (fulfilment.with_event_day(history)
            .where(F.col("offer") == F.lit(fulfilment.OFFER_VALUE))
            .select("event_day", "id", fulfilment.brand(F.col("business")).alias("brand"),
                    "disposition", "offer",
                    F.coalesce(F.col("service_type"), F.lit(NULL_LEVEL)).alias("service_type")))
    return rows.groupBy(*fulfilment.OFFER_KEY).agg(
        F.array_sort(F.collect_set("service_type")).alias("services"))


def _levels(compact: DataFrame) -> dict[str, list[str]]:
    """Distinct levels of each feature, read in one small job."""
    row = compact.agg(
        F.array_sort(F.collect_set("brand")).alias("brand"),
        F.array_sort(F.collect_set("disposition")).alias("disposition"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("services")))).alias("services"),
    ).first()
    return {k: list(row[k] or []) for k in ("brand", "disposition", "services")}


def _level(c: str):
    return F.coalesce(F.col(c), F.lit(NULL_LEVEL))


def refit(train: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """Fit the logistic model and return one row per term (intercept first) with its weight."""
    spark = train.sparkSession
    compact = (train.select(_level("brand").alias("brand"),
                            _level("disposition").alias("disposition"),
                            F.coalesce("services", F.array()).alias("services"),
                            F.col("has_activity").cast("double").alias("label"))
               .groupBy("brand", "disposition", "services", "label")
               .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    # The compact table is bounded by the number of feature combinations; it is
    # materialised once, as one partition, in the shared checkpoint folder so
    # the level scan and each optimiser pass (one small job per iteration) do
    # not recompute the offers or schedule empty tasks.
    compact = compact.repartition(1).checkpoint()
    if compact.isEmpty():
        # No scored offers: there is nothing to fit.
        return spark.createDataFrame([], "term string, weight double")
    levels = _levels(compact)
    terms, cols = [], []
    for name in ("brand", "disposition"):
        for v in levels[name]:
            terms.append(f"{name}={v}")
            cols.append(F.when(F.col(name) == F.lit(v), 1.0).otherwise(0.0))
    for v in levels["services"]:
        terms.append(f"service_type={v}")
        cols.append(F.when(F.array_contains("services", F.lit(v)), 1.0).otherwise(0.0))
    # Values can differ only in case, so columns get positional names.
    names = [f"x{i}" for i in range(len(cols))]
    design = compact.select("label", "weight", *[c.alias(n) for c, n in zip(cols, names)])
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(design)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               regParam=reg_param, elasticNetParam=0.0, standardization=False,
                               fitIntercept=True, maxIter=1000, tol=TOLERANCE).fit(assembled)
    weights = [("intercept", float(model.intercept))] + \
              [(t, float(w)) for t, w in zip(terms, model.coefficients)]
    return spark.createDataFrame(weights, "term string, weight double")


def run_propensity_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(read_table(spark, data_dir, "report_hist"),
                          read_table(spark, data_dir, "subscriber_activity"),
                          read_table(spark, data_dir, "model_scores"))
    return refit(train)
