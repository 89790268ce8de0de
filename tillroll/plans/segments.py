"""Jobs over the stored customer segment table: summaries, dashboard and exploration.

The stored table has no key: repeated rows (reloads) and second rows of a
customer all count, as they would in the table's consumers. Supplied labels
(``churn_risk``, ``segment``) are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reporting as rep
from tillroll.operators import statistics as st
from tillroll.operators import summaries as sm
from tillroll.operators.separation import cluster_separation
from tillroll.session import work_dir
from tillroll.sources import store
from tillroll.sources.files import publish_csv, read_csv
from tillroll.sources.tables import lowercase_columns, read_segments, read_table


def _seg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_segments(spark, tables_dir)


def cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster customers, means, CLV and exact-"High" count of the stored segments."""
    return sm.cluster_summary(_seg(spark, tables_dir))


def segment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean CLV per exact segment name of the stored segments."""
    return sm.segment_summary(_seg(spark, tables_dir))


def cluster_segment_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, mean CLV and high-risk count per (cluster, segment name)."""
    return sm.cluster_segment_crosstab(_seg(spark, tables_dir))


def cluster_separation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How clearly the stored clusters differ, by mean silhouette."""
    return cluster_separation(_seg(spark, tables_dir))


def cluster_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster means, sums and exact medians of the stored segments."""
    return sm.cluster_profile(_seg(spark, tables_dir), exact=True)


def approx_cluster_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster profile with sketch medians, for clusters too large to sort exactly."""
    return sm.cluster_profile(_seg(spark, tables_dir), exact=False)


def write_summaries(segments: DataFrame, out_dir: str) -> DataFrame:
    """Write ``summary_metrics.csv`` (ordered by cluster) and ``segment_summary.csv``, replacing older files.

    Returns the cluster summary.
    """
    clusters = store.parked(sm.cluster_summary(segments).coalesce(1), "cluster-summary")
    publish_csv(clusters, f"{out_dir}/summary_metrics.csv", order_by="Cluster")
    publish_csv(sm.segment_summary(segments), f"{out_dir}/segment_summary.csv", order_by="Segment")
    return clusters.orderBy("Cluster")


def summary_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cluster and segment summary files of the stored segments."""
    return write_summaries(_seg(spark, tables_dir), out_dir or work_dir(spark, "summaries"))


# Column names of the published segment file, which the dashboard and the summary script read.
SEGMENTS_FILE_COLUMNS = {
    "customer_id": "CustomerID",
    "total_spend": "TotalSpend",
    "num_orders": "NumOrders",
    "avg_order_value": "AvgOrderValue",
    "recency_days": "RecencyDays",
    "cluster": "Cluster",
    "churn_risk": "Churn_Risk",
    "clv_estimate": "CLV_Estimate",
    "segment": "Segment",
}


def segments_file_export(segments: DataFrame, path: str) -> DataFrame:
    """Publish the stored segments as one CSV file at ``path``; returns the rows read back from it.

    A rerun replaces the file. Empty text reads back as NULL.
    """
    named = segments.withColumnsRenamed(SEGMENTS_FILE_COLUMNS)
    publish_csv(named, path)
    return read_csv(segments.sparkSession, path, named.schema, multi_line=True)


def segments_file_export_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the segment file that the dashboard and the summary script open."""
    return segments_file_export(_seg(spark, tables_dir), path or work_dir(spark, "customer_segments.csv"))


# The published segment file as read back: the stored rows under their new names, as DuckDB SQL.
SEGMENTS_FILE_SQL = """
SELECT customer_id AS CustomerID, total_spend AS TotalSpend, num_orders AS NumOrders, avg_order_value AS AvgOrderValue,
       recency_days AS RecencyDays, cluster AS Cluster, nullif(churn_risk, '') AS Churn_Risk,
       clv_estimate AS CLV_Estimate, nullif(segment, '') AS Segment
FROM customer_segments
"""


def selection_kpis_job(spark: SparkSession, tables_dir: str, cluster: int | None = None) -> DataFrame:
    """Dashboard headline numbers for one cluster, or all clusters when None."""
    return rep.selection_kpis(_seg(spark, tables_dir), cluster)


def kpis_by_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline numbers for "All" and every cluster at once."""
    return rep.kpis_by_selection(_seg(spark, tables_dir))


def value_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and recency ranges of the whole stored table (dashboard axes)."""
    return rep.value_ranges(_seg(spark, tables_dir))


def largest_churn_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the largest exact churn-label group (churn chart axis)."""
    return rep.largest_churn_group(_seg(spark, tables_dir))


def churn_breakdown_job(spark: SparkSession, tables_dir: str, cluster: int | None = None) -> DataFrame:
    """Customers per churn label in the selection, zero-filled over all labels."""
    return rep.churn_breakdown(_seg(spark, tables_dir), cluster)


def churn_by_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled churn-label counts for every cluster."""
    return rep.churn_by_cluster(_seg(spark, tables_dir))


def cluster_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cluster numbers, ascending: the dashboard's choices."""
    return rep.cluster_ids(_seg(spark, tables_dir))


def cluster_selection_job(spark: SparkSession, tables_dir: str, cluster: int | None = None) -> DataFrame:
    """The stored rows of one cluster, or all rows when None."""
    return rep.select_cluster(_seg(spark, tables_dir), cluster)


def spend_recency_points_job(spark: SparkSession, tables_dir: str, cluster: int | None = None) -> DataFrame:
    """Spend-versus-recency scatter points of the selection."""
    return rep.spend_recency_points(_seg(spark, tables_dir), cluster)


def bubble_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter points sized 20 to 300 by lifetime value estimate."""
    return rep.bubble_points(_seg(spark, tables_dir))


def spend_histogram_by_cluster_job(spark: SparkSession, tables_dir: str, cluster: int | None = None) -> DataFrame:
    """Forty-bin spend histogram per cluster on the whole table's range."""
    return rep.spend_histogram_by_cluster(_seg(spark, tables_dir), cluster)


def segments_preview_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by customer id, then the other columns, nulls first (a top-k)."""
    seg = _seg(spark, tables_dir)
    return seg.orderBy(*[F.col(c).asc_nulls_first() for c in seg.columns]).limit(n)


def segments_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, types and non-null counts of the stored segment table."""
    return st.table_profile(read_table(spark, tables_dir, "customer_segments"))


def describe_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric column."""
    return st.describe(_seg(spark, tables_dir), st.SEGMENT_NUMERIC_COLUMNS, exact=True)


def approx_describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics with sketch quartiles, for tables too large to sort."""
    return st.describe(_seg(spark, tables_dir), st.SEGMENT_NUMERIC_COLUMNS, exact=False)


def spend_histogram_job(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin spend histogram over the full range, empty bins kept."""
    return st.histogram(_seg(spark, tables_dir), "total_spend", bins)


def recency_histogram_job(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin recency histogram over the full range, empty bins kept."""
    return st.histogram(_seg(spark, tables_dir), "recency_days", bins)


def spend_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of spend at 200 points."""
    return st.density(_seg(spark, tables_dir), "total_spend")


def recency_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of recency at 200 points."""
    return st.density(_seg(spark, tables_dir), "recency_days")


def box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster box-plot statistics of spend and recency."""
    return st.box_stats(_seg(spark, tables_dir))


def box_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier points of the per-cluster box plots."""
    return st.box_outliers(_seg(spark, tables_dir))


def feature_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the numeric segment columns, pairwise complete."""
    return st.correlations(_seg(spark, tables_dir), st.SEGMENT_NUMERIC_COLUMNS)


def cluster_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Pearson matrix computed within each cluster."""
    return st.correlations(_seg(spark, tables_dir), st.SEGMENT_NUMERIC_COLUMNS, by="cluster")


def dashboard_tables(segments: DataFrame, cluster: int | None = None) -> dict[str, DataFrame]:
    """Every table behind the segment dashboard for one selection.

    Axis ranges, cluster choices and the churn-label domain come from the
    whole table; the rest from the selection. The input is persisted because
    every table reads it.
    """
    seg = segments.persist()
    return {
        "value_ranges": rep.value_ranges(seg),
        "largest_churn_group": rep.largest_churn_group(seg),
        "cluster_ids": rep.cluster_ids(seg),
        "selection_kpis": rep.selection_kpis(seg, cluster),
        "spend_histogram_by_cluster": rep.spend_histogram_by_cluster(seg, cluster),
        "churn_breakdown": rep.churn_breakdown(seg, cluster),
        "spend_recency_points": rep.spend_recency_points(seg, cluster),
    }


def exploration_tables(segments: DataFrame) -> dict[str, DataFrame]:
    """Every table of the segment exploration: statistics, distributions, profile, correlations.

    Column names may differ in case, as some databases hand them over.
    """
    seg = lowercase_columns(segments).persist()
    return {
        "segments_profile": st.table_profile(seg),
        "describe": st.describe(seg, st.SEGMENT_NUMERIC_COLUMNS),
        "spend_histogram": st.histogram(seg, "total_spend"),
        "recency_histogram": st.histogram(seg, "recency_days"),
        "spend_density": st.density(seg, "total_spend"),
        "recency_density": st.density(seg, "recency_days"),
        "spend_recency_points": rep.spend_recency_points(seg),
        "box_stats": st.box_stats(seg),
        "box_outliers": st.box_outliers(seg),
        "cluster_profile": sm.cluster_profile(seg),
        "feature_correlations": st.correlations(seg, st.SEGMENT_NUMERIC_COLUMNS),
        "bubble_points": rep.bubble_points(seg),
    }


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], prefix: str) -> DataFrame:
    """Store each named table as ``<prefix>_<name>``, replacing older rows; return (table, rows)."""
    rows = [(f"{prefix}_{name}", store.replace(df, f"{prefix}_{name}").count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table string, rows long")


def dashboard_tables_job(spark: SparkSession, tables_dir: str, cluster: int | None = None) -> DataFrame:
    """Store the dashboard's tables for one selection; return the list of written tables."""
    tables = dashboard_tables(_seg(spark, tables_dir), cluster)
    return write_tables(spark, tables, "dashboard" if cluster is None else f"dashboard_{cluster}")


def exploration_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the exploration's tables; return the list of written tables."""
    return write_tables(spark, exploration_tables(_seg(spark, tables_dir)), "exploration")


# The first five stored rows by customer id, then every other column, nulls first, as DuckDB SQL.
SEGMENTS_PREVIEW_SQL = """
SELECT * FROM customer_segments
ORDER BY customer_id NULLS FIRST, total_spend NULLS FIRST, num_orders NULLS FIRST, avg_order_value NULLS FIRST,
         recency_days NULLS FIRST, cluster NULLS FIRST, churn_risk NULLS FIRST, clv_estimate NULLS FIRST,
         segment NULLS FIRST
LIMIT 5
"""
