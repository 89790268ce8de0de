"""Models built on the customer features: churn prediction, lifetime value, value segments.

Churn model. The rule label (more than 90 days without a purchase) is a
function of recency, so a model trained on today's features would only learn
the rule back. Instead the features are taken as of a cutoff C = anchor − 90
days, from the lines invoiced up to C only, and the label is whether the
customer bought again after C. A random forest (MLlib) learns the label on
four fifths of the customers; the held-out fifth, chosen by a hash of the
customer id, measures the area under the ROC curve.

Lifetime value. A simple, documented formula over the features:
average order value × orders per year (over the customer's tenure) × expected
remaining years, where the expected lifetime is 1 / yearly churn rate and the
churn rate is the share of customers past the 90-day rule. It is an estimate
for ranking and summaries, not a forecast.

Value segments. Customers are named by their spend relative to all
customers: Platinum from the 95th percentile of TotalSpend, Gold from the
75th, Silver from the median, Bronze below. Thresholds are exact quantiles.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import DEFAULT_CHURN_DAYS
from tillroll.functions.timeparse import ntz_literal
from tillroll.operators.features import (
    anchor_of,
    features_upto,
    finish_features,
    identified_lines,
    invoice_rollup,
    timed_rollup,
)
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.scalars import attach_scalars
from tillroll.plans.features import build_features
from tillroll.session import session_is_utc
from tillroll.sources import store
from tillroll.sources.tables import read_invoice_lines

log = logging.getLogger(__name__)

MODEL_FEATURES = ("TotalSpend", "NumOrders", "AvgOrderValue", "RecencyDays")


def churn_training_set(lines: DataFrame, horizon_days: int = DEFAULT_CHURN_DAYS, zone_safe: bool = False) -> DataFrame:
    """Features as of C = anchor − horizon, and ``churned`` = no purchase after C.

    One row per customer with a line at or before C. The lines are scanned
    once: their per-(customer, invoice, time) rollup gives each customer's
    last purchase, the anchor, and the features up to C.
    """
    timed = timed_rollup(lines, zone_safe).persist(StorageLevel.MEMORY_AND_DISK)
    last = timed.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_ts"))
    anchor = timed.agg(F.max("invoice_ts")).first()[0]
    cutoff = anchor - dt.timedelta(days=horizon_days) if anchor else dt.datetime.min
    feats = features_upto(timed, cutoff)
    later = last.select(
        F.col("customer_id").alias("CustomerID"),
        F.when(F.col("last_ts") > ntz_literal(cutoff), 0).otherwise(1).alias("churned"),
    )
    return feats.join(later, "CustomerID").withColumn("churned", F.col("churned").cast("int"))


def held_out_flag(key: str = "CustomerID", seed: int = 42, fraction_denominator: int = 5) -> Column:
    """True for a fixed pseudo-random 1/``fraction_denominator`` of keys (hash of the key)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(fraction_denominator)) == 0


def churn_model(training: DataFrame, seed: int = 42, num_trees: int = 60, max_depth: int = 6) -> tuple[DataFrame, float]:
    """Train a random forest on the non-held-out customers and score everyone.

    Returns (CustomerID, churned, held_out, churn_probability) and the
    held-out area under the ROC curve.
    """
    data = training.select(
        "CustomerID",
        "churned",
        held_out_flag(seed=seed).alias("held_out"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES],
        F.col("AvgOrderValue").isNull().cast("double").alias("no_orders"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    assembler = VectorAssembler(inputCols=[*MODEL_FEATURES, "no_orders"], outputCol="features")
    vectors = assembler.transform(data).withColumn("label", F.col("churned").cast("double"))
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed, labelCol="label")
    model = forest.fit(vectors.where(~F.col("held_out")))
    scored = model.transform(vectors).withColumn("churn_probability", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(
        scored.where(F.col("held_out"))
    )
    out = scored.select("CustomerID", "churned", "held_out", F.col("churn_probability").cast("double"))
    return out, float(auc)


def churn_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and score the churn model; stores the scores and the held-out AUC.

    Without purchases to learn from there are no rows.
    """
    lines = read_invoice_lines(spark, tables_dir)
    training = churn_training_set(lines, zone_safe=not session_is_utc(spark))
    if training.isEmpty():
        return training.select("CustomerID", "churned", F.lit(False).alias("held_out"), F.lit(0.0).alias("churn_probability"))
    scored, auc = churn_model(training)
    log.info("churn model held-out AUC %.4f", auc)
    store.replace(spark.createDataFrame([(auc,)], "held_out_auc double"), "churn_model_quality")
    return store.replace(scored, "churn_scores")


# A shop that has lost nobody yet still expects a customer to stay ten years at most.
LEAST_CHURN = 0.1


def clv_estimate(
    lines: DataFrame,
    churn_days: int = DEFAULT_CHURN_DAYS,
    min_tenure_days: int = 30,
    zone_safe: bool = False,
) -> DataFrame:
    """Per customer: features, tenure, orders per year, expected lifetime and CLV_Estimate.

    The shop's churn rate, with ``LEAST_CHURN`` as its floor, gives the lifetime
    of a customer who has just bought; it halves with every ``churn_days``
    since the last purchase.

    One pass over the lines builds the invoice rollup; first and last
    purchase come from it. The churn rate is one global aggregate, broadcast.
    """
    inv = invoice_rollup(identified_lines(lines, zone_safe))
    customers = (
        inv.groupBy("customer_id")
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("rest").alias("rest"),
            F.count("invoice_no").alias("orders"),
            F.max("last_ts").alias("last_ts"),
            F.min("last_ts").alias("first_ts"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    feats = finish_features(customers, anchor_of(customers), keep=("first_ts", "anchor"))
    churn_rate = feats.agg(
        F.avg(F.when(F.col("RecencyDays") > churn_days, 1.0).otherwise(0.0)).alias("churn_rate")
    )
    tenure = F.timestamp_diff("DAY", F.col("first_ts"), F.col("anchor"))
    years = F.greatest(tenure, F.lit(min_tenure_days)).cast("double") / 365.0
    per_year = F.col("NumOrders").cast("double") / years
    present = F.pow(F.lit(0.5), F.coalesce("RecencyDays", F.lit(0)) / F.lit(float(churn_days)))
    lifetime = present / F.greatest("churn_rate", F.lit(LEAST_CHURN))
    value = F.col("AvgOrderValue") * F.col("orders_per_year") * F.col("expected_lifetime_years")
    return (
        attach_scalars(feats, churn_rate)
        .withColumn("tenure_days", tenure.cast("int"))
        .withColumn("orders_per_year", per_year)
        .withColumn("expected_lifetime_years", lifetime)
        .select(
            "CustomerID",
            "TotalSpend",
            "NumOrders",
            "AvgOrderValue",
            "RecencyDays",
            "tenure_days",
            "orders_per_year",
            "expected_lifetime_years",
            F.greatest(value, F.lit(0.0)).alias("CLV_Estimate"),
        )
    )


def clv_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value estimate of every customer from the raw lines."""
    return clv_estimate(read_invoice_lines(spark, tables_dir), zone_safe=not session_is_utc(spark))


# Value segment names and the TotalSpend percentile at which each starts.
SEGMENT_THRESHOLDS = (("Platinum", 0.95), ("Gold", 0.75), ("Silver", 0.5))
BASE_SEGMENT = "Bronze"


def segment_labels(features: DataFrame) -> DataFrame:
    """Name each customer Bronze, Silver, Gold or Platinum by spend percentile."""
    probs = [p for _, p in SEGMENT_THRESHOLDS]
    names = [f"t{i}" for i in range(len(probs))]
    thresholds = exact_quantiles(
        features.withColumn("__all", F.lit(0)), ["__all"], "TotalSpend", probs, names=names
    ).drop("__all", "n")
    label = F.lit(BASE_SEGMENT)
    for (name, _), col in reversed(list(zip(SEGMENT_THRESHOLDS, names))):
        label = F.when(F.col("TotalSpend") >= F.col(col), F.lit(name)).otherwise(label)
    label = F.when(F.col("TotalSpend").isNull(), F.lit(None).cast("string")).otherwise(label)
    return attach_scalars(features, thresholds).select(
        "CustomerID", "TotalSpend", "NumOrders", "AvgOrderValue", "RecencyDays", label.alias("Segment")
    )


def segment_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, Silver, Gold or Platinum value segment of every customer."""
    return segment_labels(build_features(spark, tables_dir))
