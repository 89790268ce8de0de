"""Segmentation jobs: z-scores, k-means, elbow curve, the full run and table loads.

The full run builds features from the raw lines, stores them, clusters the
stored features and stores the segments. Each stage reads the previous
stage's stored output, which both cuts the lineage (a lost executor only
recomputes from the last stored table) and keeps the line scan to one pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import segmentation as sg
from tillroll.operators.features import CUSTOMER_FEATURES_SQL, customer_features
from tillroll.operators.merge import merge_segments, segments_from_clusters
from tillroll.operators.summaries import FEATURE_TO_SEGMENT_NAMES, as_segment_columns
from tillroll.plans.features import build_features, features_as_of_job
from tillroll.plans.segments import write_summaries
from tillroll.session import session_is_utc, work_dir
from tillroll.sources import store
from tillroll.sources.files import publish_csv
from tillroll.sources.tables import FEATURES_SCHEMA, RAW_LINE_COLUMNS, read_invoice_lines, read_segments, require_columns

log = logging.getLogger(__name__)

SEGMENTATION_SCHEMA = T.StructType([*FEATURES_SCHEMA.fields, T.StructField("Cluster", T.IntegerType())])
STORED_FEATURES_SCHEMA = T.StructType(
    [T.StructField(FEATURE_TO_SEGMENT_NAMES[f.name], f.dataType) for f in FEATURES_SCHEMA.fields]
)


def _stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build features once, so that later steps read the written rows."""
    return store.parked(build_features(spark, tables_dir), "features")


def customer_segmentation(
    features: DataFrame,
    out_dir: str,
    segments_table: str = "customer_clusters",
    k: int = sg.DEFAULT_K,
    seed: int = sg.DEFAULT_SEED,
    max_k: int = sg.DEFAULT_MAX_K,
) -> DataFrame:
    """Cluster features into ``k`` segments, writing the elbow curve and the stored segments.

    The curve is the file ``<out_dir>/elbow_curve.csv``. Returns the segments
    as stored (one row per customer, ``Cluster`` NULL for customers missing a
    feature).
    """
    clustered, result, elbow = sg.segment_with_elbow(features, k=k, seed=seed, max_k=max_k)
    publish_csv(elbow, f"{out_dir}/elbow_curve.csv", order_by="k")
    log.info("cluster sizes %s, inertia %s", result.sizes, result.inertia)
    return store.replace(clustered, segments_table, SEGMENTATION_SCHEMA)


def customer_segmentation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build features, cluster them with k = 4 and store the segments and elbow curve."""
    features = _stored_features(spark, tables_dir)
    return customer_segmentation(features, out_dir or work_dir(spark, "segmentation"))


def standardized_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the four features as fed to the clustering."""
    return sg.standardized_features(build_features(spark, tables_dir))


def elbow_curve_job(spark: SparkSession, tables_dir: str, max_k: int = sg.DEFAULT_MAX_K) -> DataFrame:
    """Within-cluster sum of squares for k = 2 .. max_k - 1."""
    return sg.elbow_curve(_stored_features(spark, tables_dir), max_k=max_k)


def cluster_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k = 4 centroids in z and original units, with sizes."""
    return sg.cluster_centroids(_stored_features(spark, tables_dir))


def segment_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who moved between segments in the last 90 days.

    Clusters the features as of 90 days ago, stores the fitted model, and
    places today's customers with the stored model, so a cluster number means
    the same then (``Previous_Cluster``) and now (``Cluster``). Lines of the
    last 90 days never influence the model. Customers without a line back
    then, or with a NULL feature, have a NULL cluster for that time.
    """
    then = store.parked(features_as_of_job(spark, tables_dir), "features-then")
    clustered, result = sg.segment_customers(then)
    before = store.parked(clustered, "segments-then").select("CustomerID", F.col("Cluster").alias("Previous_Cluster"))
    model = store.replace(sg.fitted_model(then, result), "segment_model")
    result.assigned.unpersist()

    now = sg.place_customers(build_features(spark, tables_dir), model)
    return now.join(before, "CustomerID", "left").select(*FEATURES_SCHEMA.fieldNames(), "Previous_Cluster", "Cluster")


def fresh_cluster_summary(segments: DataFrame, out_dir: str) -> DataFrame:
    """Summaries of freshly built segments: churn by the recency rule, no CLV column.

    Writes both summary files (the segment summary is empty, as fresh segments
    carry no segment names). Returns the cluster summary.
    """
    return write_summaries(as_segment_columns(segments), out_dir)


def fresh_cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment freshly built features and summarise them per cluster."""
    out = work_dir(spark, "fresh-summary")
    return fresh_cluster_summary(customer_segmentation(_stored_features(spark, tables_dir), out), out)


def etl_full_run(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    features_table: str = "features",
    segments_table: str = "segments",
    zone_safe: bool = False,
) -> DataFrame:
    """The main run: features → stored features → segmentation → stored segments.

    Replaces both stored tables and the files ``features.csv``,
    ``elbow_curve.csv`` and ``segments.csv`` in ``out_dir``. Any failure stops
    the run; no later step runs. A rerun on the same input leaves the same
    stored contents.
    """
    require_columns(lines, RAW_LINE_COLUMNS)
    features = store.replace(customer_features(lines, zone_safe), features_table, FEATURES_SCHEMA)
    publish_csv(features, f"{out_dir}/features.csv")
    segments = customer_segmentation(features, out_dir, segments_table)
    publish_csv(segments, f"{out_dir}/segments.csv")
    return segments


def etl_full_run_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full run over the raw lines, storing under the shared work folder."""
    return etl_full_run(spark, read_invoice_lines(spark, tables_dir), out_dir or work_dir(spark, "etl"), zone_safe=not session_is_utc(spark))


def segment_script_upsert(features: DataFrame, segments_table: str, out_dir: str) -> DataFrame:
    """Cluster the features and upsert them into the stored segment table on customer id.

    Stored rows of clustered customers take the new features and cluster and
    keep their supplied labels; other stored rows stay; new customers are
    added once. Also writes the file ``<out_dir>/segments.csv``. Returns the
    stored table after the upsert.
    """
    segments = customer_segmentation(features, out_dir)
    publish_csv(segments, f"{out_dir}/segments.csv")
    target = features.sparkSession.table(segments_table)
    return store.replace(merge_segments(target, segments_from_clusters(segments)), segments_table)


def segment_script_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster built features and upsert them into a copy of the stored segments."""
    table = "segments_after_script"
    store.replace(read_segments(spark, tables_dir), table)
    return segment_script_upsert(_stored_features(spark, tables_dir), table, work_dir(spark, "segment-script"))


def features_table_append(features: DataFrame, table: str) -> DataFrame:
    """Append built features to a stored features table, creating it when absent.

    Rows are matched to the table's column names (feature names map to the
    stored names); nothing is deduplicated, so a rerun appends again.
    """
    rows = features.withColumnsRenamed({k: v for k, v in FEATURE_TO_SEGMENT_NAMES.items() if k in features.columns})
    return store.append(rows, table, STORED_FEATURES_SCHEMA)


def features_table_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append built features to a features table holding the stored rows."""
    table = "features_history"
    store.replace(read_segments(spark, tables_dir).select(*STORED_FEATURES_SCHEMA.fieldNames()), table, STORED_FEATURES_SCHEMA)
    return features_table_append(build_features(spark, tables_dir), table)


def features_table_replace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the content of a features table that holds older rows with built features."""
    table = "current_features"
    old = read_segments(spark, tables_dir).select(
        *[F.col(FEATURE_TO_SEGMENT_NAMES[f.name]).alias(f.name) for f in FEATURES_SCHEMA.fields]
    )
    store.replace(old, table, FEATURES_SCHEMA)
    return store.replace(build_features(spark, tables_dir), table)


# The stored features table after appending built features to the stored rows, as DuckDB SQL.
FEATURES_TABLE_APPEND_SQL = (
    "SELECT customer_id, total_spend, num_orders, avg_order_value, recency_days FROM customer_segments "
    "UNION ALL SELECT CustomerID, TotalSpend, NumOrders, AvgOrderValue, RecencyDays FROM ("
    + CUSTOMER_FEATURES_SQL
    + ")"
)
