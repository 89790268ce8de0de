"""Per-cluster and per-segment summaries of a customer segment table.

All functions take a segment table with the stored column names
(``customer_id, total_spend, num_orders, avg_order_value, recency_days,
cluster`` and, when supplied, ``churn_risk, clv_estimate, segment``). Fresh
segmentation output with feature names (``CustomerID``, ``TotalSpend``, ...)
is brought to these names by :func:`as_segment_columns`.

Every summary is one grouped aggregation: partial aggregates are combined
map-side, so only one small row per group and map task crosses the shuffle,
however unequal the clusters are. Rows with a NULL group key are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.labels import DEFAULT_CHURN_DAYS, HIGH, churn_label
from tillroll.operators.quantiles import approx_quantiles, exact_quantiles

# Feature and cluster names of built features and segmentation output, mapped
# to the stored segment table's names.
FEATURE_TO_SEGMENT_NAMES = {
    "CustomerID": "customer_id",
    "TotalSpend": "total_spend",
    "NumOrders": "num_orders",
    "AvgOrderValue": "avg_order_value",
    "RecencyDays": "recency_days",
    "Cluster": "cluster",
    "Churn_Risk": "churn_risk",
    "CLV_Estimate": "clv_estimate",
    "Segment": "segment",
}


def as_segment_columns(df: DataFrame) -> DataFrame:
    """Rename feature-style columns to the stored segment table's names."""
    present = {k: v for k, v in FEATURE_TO_SEGMENT_NAMES.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def with_churn_risk(segments: DataFrame, days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Add ``churn_risk`` by the recency rule only when the column is absent.

    Supplied labels always win, even where they contradict recency.
    """
    if "churn_risk" in segments.columns:
        return segments
    return segments.withColumn("churn_risk", churn_label("recency_days", days))


def _high_count():
    return F.count_if(F.coalesce(F.col("churn_risk") == F.lit(HIGH), F.lit(False))).cast("long")


def cluster_summary(segments: DataFrame, days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Per non-null cluster: customers, mean spend, orders, recency, [CLV], high-risk count.

    ``Avg_CLV`` appears only when the table has ``clv_estimate``; the churn
    label is taken as supplied, or derived by the recency rule when absent.
    Ordered by cluster.
    """
    seg = with_churn_risk(segments, days)
    aggs = [
        F.count(F.lit(1)).alias("Num_Customers"),
        F.avg("total_spend").alias("Avg_TotalSpend"),
        F.avg("num_orders").alias("Avg_NumOrders"),
        F.avg("recency_days").alias("Avg_Recency"),
    ]
    if "clv_estimate" in seg.columns:
        aggs.append(F.avg("clv_estimate").alias("Avg_CLV"))
    aggs.append(_high_count().alias("Num_High_ChurnRisk"))
    return (
        seg.where(F.col("cluster").isNotNull())
        .groupBy(F.col("cluster").cast("int").alias("Cluster"))
        .agg(*aggs)
        .orderBy("Cluster")
    )


SEGMENT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("Segment", T.StringType()),
        T.StructField("Num_Customers", T.LongType()),
        T.StructField("Avg_CLV", T.DoubleType()),
    ]
)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per exact, non-null segment text: customers and mean lifetime value.

    A table without a ``segment`` column gives zero rows with the same schema;
    without ``clv_estimate`` the mean is NULL.
    """
    if "segment" not in segments.columns:
        return segments.sparkSession.createDataFrame([], SEGMENT_SUMMARY_SCHEMA)
    clv = F.col("clv_estimate") if "clv_estimate" in segments.columns else F.lit(None).cast("double")
    return (
        segments.where(F.col("segment").isNotNull())
        .groupBy(F.col("segment").alias("Segment"))
        .agg(F.count(F.lit(1)).alias("Num_Customers"), F.avg(clv).alias("Avg_CLV"))
        .orderBy("Segment")
    )


def cluster_segment_crosstab(segments: DataFrame) -> DataFrame:
    """Customers, mean CLV and exact-``High`` count per (cluster, segment text) pair."""
    seg = with_churn_risk(segments)
    return (
        seg.where(F.col("cluster").isNotNull() & F.col("segment").isNotNull())
        .groupBy(F.col("cluster").cast("int").alias("Cluster"), F.col("segment").alias("Segment"))
        .agg(
            F.count(F.lit(1)).alias("Num_Customers"),
            F.avg("clv_estimate").alias("Avg_CLV"),
            _high_count().alias("Num_High_ChurnRisk"),
        )
    )


def cluster_profile(segments: DataFrame, exact: bool = True, accuracy: int = 1_000) -> DataFrame:
    """Per cluster: spend mean/median/sum, orders mean/sum, order value mean, recency mean/median.

    Names are lower case. ``exact=False`` uses sketch medians whose rank is
    within n/accuracy of the exact median's (exact below ``accuracy`` values).
    """
    seg = segments.where(F.col("cluster").isNotNull()).select(
        F.col("cluster").cast("int").alias("cluster"),
        "total_spend",
        "num_orders",
        "avg_order_value",
        "recency_days",
    )
    base = seg.groupBy("cluster").agg(
        F.avg("total_spend").alias("totalspend_mean"),
        F.sum("total_spend").alias("totalspend_sum"),
        F.avg("num_orders").alias("numorders_mean"),
        F.sum("num_orders").cast("long").alias("numorders_sum"),
        F.avg("avg_order_value").alias("avgordervalue_mean"),
        F.avg("recency_days").alias("recencydays_mean"),
    )
    quantiles = exact_quantiles if exact else (lambda *a, **k: approx_quantiles(*a, accuracy=accuracy, **k))
    spend_median = quantiles(seg, ["cluster"], "total_spend", [0.5], names=["totalspend_median"]).drop("n")
    recency_median = quantiles(seg, ["cluster"], "recency_days", [0.5], names=["recencydays_median"]).drop("n")
    return (
        base.join(spend_median, "cluster", "left")
        .join(recency_median, "cluster", "left")
        .select(
            "cluster",
            "totalspend_mean",
            "totalspend_median",
            "totalspend_sum",
            "numorders_mean",
            "numorders_sum",
            "avgordervalue_mean",
            "recencydays_mean",
            "recencydays_median",
        )
    )


def churn_group_profile(features: DataFrame, days: int = DEFAULT_CHURN_DAYS) -> DataFrame:
    """Rule-labelled High/Low groups of built features: counts and feature means."""
    return (
        features.withColumn("Churn_Risk", churn_label("RecencyDays", days))
        .groupBy("Churn_Risk")
        .agg(
            F.count(F.lit(1)).alias("Num_Customers"),
            F.avg("TotalSpend").alias("Avg_TotalSpend"),
            F.avg("NumOrders").alias("Avg_NumOrders"),
            F.avg("AvgOrderValue").alias("Avg_AvgOrderValue"),
            F.avg("RecencyDays").alias("Avg_Recency"),
        )
    )


# Cluster summary of the stored segment table, as DuckDB SQL.
CLUSTER_SUMMARY_SQL = """
SELECT CAST(cluster AS INTEGER) AS Cluster, CAST(count(*) AS BIGINT) AS Num_Customers,
       avg(total_spend) AS Avg_TotalSpend, avg(num_orders) AS Avg_NumOrders,
       avg(recency_days) AS Avg_Recency, avg(clv_estimate) AS Avg_CLV,
       CAST(count(*) FILTER (WHERE churn_risk = 'High') AS BIGINT) AS Num_High_ChurnRisk
FROM customer_segments WHERE cluster IS NOT NULL GROUP BY cluster ORDER BY cluster
"""

# Segment summary of the stored segment table, as DuckDB SQL.
SEGMENT_SUMMARY_SQL = """
SELECT segment AS Segment, CAST(count(*) AS BIGINT) AS Num_Customers, avg(clv_estimate) AS Avg_CLV
FROM customer_segments WHERE segment IS NOT NULL GROUP BY segment ORDER BY segment
"""

# Cluster-by-segment cross tabulation, as DuckDB SQL.
CLUSTER_SEGMENT_CROSSTAB_SQL = """
SELECT CAST(cluster AS INTEGER) AS Cluster, segment AS Segment, CAST(count(*) AS BIGINT) AS Num_Customers,
       avg(clv_estimate) AS Avg_CLV,
       CAST(count(*) FILTER (WHERE churn_risk = 'High') AS BIGINT) AS Num_High_ChurnRisk
FROM customer_segments WHERE cluster IS NOT NULL AND segment IS NOT NULL GROUP BY cluster, segment
"""

# Per-cluster profile with exact interpolated medians, as DuckDB SQL.
CLUSTER_PROFILE_SQL = """
SELECT CAST(cluster AS INTEGER) AS cluster,
       avg(total_spend) AS totalspend_mean, quantile_cont(total_spend, 0.5) AS totalspend_median,
       sum(total_spend) AS totalspend_sum, avg(num_orders) AS numorders_mean,
       CAST(sum(num_orders) AS BIGINT) AS numorders_sum, avg(avg_order_value) AS avgordervalue_mean,
       avg(recency_days) AS recencydays_mean,
       CAST(quantile_cont(recency_days, 0.5) AS DOUBLE) AS recencydays_median
FROM customer_segments WHERE cluster IS NOT NULL GROUP BY cluster
"""
