"""Tables behind the segment dashboard.

The dashboard lets a user pick one cluster or all of them. Axis ranges, the
list of choices and the churn-label domain come from the whole, unfiltered
table; headline numbers, the churn breakdown, scatter points and the spend
histogram come from the selection. ``cluster=None`` means all clusters;
cluster 0 is a valid choice, and rows with a NULL cluster are only in "all".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import currency_text, round_half_even
from tillroll.operators.scalars import attach_scalars
from tillroll.operators.statistics import histogram_by


def select_cluster(segments: DataFrame, cluster: int | None = None) -> DataFrame:
    """The rows of one cluster, or every row when ``cluster`` is None."""
    if cluster is None:
        return segments
    return segments.where(F.col("cluster") == F.lit(int(cluster)))


def _kpi_columns(count_col, spend_mean, recency_mean):
    return [
        count_col.cast("long").alias("customers_in_selection"),
        currency_text(spend_mean).alias("avg_total_spend"),
        round_half_even(recency_mean, 2).alias("avg_recency_days"),
    ]


def selection_kpis(segments: DataFrame, cluster: int | None = None) -> DataFrame:
    """One row: customers in the selection, mean spend as money text, mean recency to 2 places."""
    agg = select_cluster(segments, cluster).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("total_spend").alias("spend"),
        F.avg("recency_days").alias("recency"),
    )
    return agg.select(*_kpi_columns(F.col("n"), F.col("spend"), F.col("recency")))


def kpis_by_selection(segments: DataFrame) -> DataFrame:
    """Headline numbers for "All" and for each non-null cluster, in one grouping-sets pass."""
    agg = (
        segments.rollup("cluster")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("n"),
            F.avg("total_spend").alias("spend"),
            F.avg("recency_days").alias("recency"),
        )
        .where((F.col("gid") == 1) | F.col("cluster").isNotNull())
    )
    selection = F.when(F.col("gid") == 1, F.lit("All")).otherwise(F.col("cluster").cast("string"))
    return agg.select(selection.alias("selection"), *_kpi_columns(F.col("n"), F.col("spend"), F.col("recency")))


def value_ranges(segments: DataFrame) -> DataFrame:
    """Smallest and largest spend and recency over the whole table (the dashboard axes)."""
    return segments.agg(
        F.min("total_spend").cast("double").alias("min_total_spend"),
        F.max("total_spend").cast("double").alias("max_total_spend"),
        F.min("recency_days").cast("int").alias("min_recency_days"),
        F.max("recency_days").cast("int").alias("max_recency_days"),
    )


def largest_churn_group(segments: DataFrame) -> DataFrame:
    """Rows in the largest exact churn-label group of the whole table."""
    return (
        segments.where(F.col("churn_risk").isNotNull())
        .groupBy("churn_risk")
        .count()
        .agg(F.max("count").cast("long").alias("max_churn_count"))
    )


def churn_breakdown(segments: DataFrame, cluster: int | None = None) -> DataFrame:
    """Customers per churn label of the whole table, counted in the selection, zero-filled.

    One aggregation over the whole table: grouping by label gives the label
    domain, and a conditional count gives the selection's count, so labels
    that occur only outside the selection come out as 0 without a join.
    """
    in_selection = F.lit(True) if cluster is None else F.coalesce(F.col("cluster") == F.lit(int(cluster)), F.lit(False))
    return (
        segments.where(F.col("churn_risk").isNotNull())
        .groupBy(F.col("churn_risk").alias("Churn_Risk"))
        .agg(F.count_if(in_selection).cast("long").alias("Count"))
        .orderBy("Churn_Risk")
    )


def churn_by_cluster(segments: DataFrame) -> DataFrame:
    """Counts for every (cluster, label) pair of the table's domains, zero-filled.

    The pairs are those of the distinct clusters with the distinct labels, both
    small next to the table; the counts are joined on.
    """
    labels = segments.where(F.col("churn_risk").isNotNull()).select(F.col("churn_risk").alias("Churn_Risk")).distinct()
    clusters = segments.where(F.col("cluster").isNotNull()).select(F.col("cluster").cast("int").alias("Cluster")).distinct()
    grid = clusters.crossJoin(labels)
    counts = (
        segments.where(F.col("cluster").isNotNull() & F.col("churn_risk").isNotNull())
        .groupBy(F.col("cluster").cast("int").alias("Cluster"), F.col("churn_risk").alias("Churn_Risk"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return grid.join(counts, ["Cluster", "Churn_Risk"], "left").select(
        "Cluster", "Churn_Risk", F.coalesce("n", F.lit(0)).cast("long").alias("Count")
    )


def cluster_ids(segments: DataFrame) -> DataFrame:
    """Distinct non-null cluster numbers, ascending."""
    return (
        segments.where(F.col("cluster").isNotNull())
        .select(F.col("cluster").cast("int").alias("Cluster"))
        .distinct()
        .orderBy("Cluster")
    )


def spend_recency_points(segments: DataFrame, cluster: int | None = None) -> DataFrame:
    """Scatter points of the selection: customer, spend, recency and cluster."""
    return select_cluster(segments, cluster).select(
        F.col("customer_id").alias("CustomerID"),
        F.col("total_spend").alias("TotalSpend"),
        F.col("recency_days").alias("RecencyDays"),
        F.col("cluster").cast("int").alias("Cluster"),
    )


def bubble_points(segments: DataFrame, size_col: str = "clv_estimate", sizes=(20.0, 300.0)) -> DataFrame:
    """Scatter points with churn label and a bubble size scaled linearly from ``size_col``.

    The smallest and largest non-null value map to ``sizes``; a constant
    column gives the smallest size, a NULL value a NULL size. The range is a
    one-row aggregate broadcast to every task.
    """
    lo_size, hi_size = float(sizes[0]), float(sizes[1])
    bounds = segments.agg(F.min(size_col).alias("_lo"), F.max(size_col).alias("_hi"))
    v = F.col(size_col).cast("double")
    span = F.col("_hi") - F.col("_lo")
    scaled = F.when(v.isNull(), F.lit(None).cast("double")).when(span == 0, F.lit(lo_size)).otherwise(
        F.lit(lo_size) + F.lit(hi_size - lo_size) * (v - F.col("_lo")) / span
    )
    return attach_scalars(segments, bounds).select(
        F.col("customer_id").alias("CustomerID"),
        F.col("total_spend").alias("TotalSpend"),
        F.col("recency_days").alias("RecencyDays"),
        F.col("cluster").cast("int").alias("Cluster"),
        F.col("churn_risk").alias("Churn_Risk"),
        scaled.alias("bubble_size"),
    )


def spend_histogram_by_cluster(segments: DataFrame, cluster: int | None = None, bins: int = 40) -> DataFrame:
    """Spend histogram of the selection per cluster, on the whole table's spend range."""
    selected = select_cluster(segments, cluster).where(F.col("cluster").isNotNull())
    return histogram_by(
        selected.select(F.col("cluster").cast("int").alias("Cluster"), "total_spend"),
        "total_spend",
        "Cluster",
        bins=bins,
        range_from=segments,
    )


# Headline numbers for every choice, as DuckDB SQL (money text built by hand).
KPIS_BY_SELECTION_SQL = """
WITH g AS (
    SELECT 'All' AS selection, count(*) AS n, avg(total_spend) AS s, avg(recency_days) AS r FROM customer_segments
    UNION ALL
    SELECT CAST(cluster AS VARCHAR), count(*), avg(total_spend), avg(recency_days)
    FROM customer_segments WHERE cluster IS NOT NULL GROUP BY cluster
)
SELECT selection, CAST(n AS BIGINT) AS customers_in_selection,
       CASE WHEN s IS NULL THEN NULL ELSE '$' || format('{:,.2f}', s) END AS avg_total_spend,
       round_even(r * 100, 0) / 100 AS avg_recency_days
FROM g
"""

# Axis ranges of the dashboard, as DuckDB SQL.
VALUE_RANGES_SQL = """
SELECT CAST(min(total_spend) AS DOUBLE) AS min_total_spend, CAST(max(total_spend) AS DOUBLE) AS max_total_spend,
       CAST(min(recency_days) AS INTEGER) AS min_recency_days, CAST(max(recency_days) AS INTEGER) AS max_recency_days
FROM customer_segments
"""

# Largest churn-label group, as DuckDB SQL.
LARGEST_CHURN_GROUP_SQL = """
SELECT CAST(max(c) AS BIGINT) AS max_churn_count
FROM (SELECT count(*) AS c FROM customer_segments WHERE churn_risk IS NOT NULL GROUP BY churn_risk)
"""

# Churn-label counts of the whole table (the "all" selection), as DuckDB SQL.
CHURN_BREAKDOWN_SQL = """
SELECT churn_risk AS Churn_Risk, CAST(count(*) AS BIGINT) AS Count
FROM customer_segments WHERE churn_risk IS NOT NULL GROUP BY churn_risk ORDER BY churn_risk
"""

# Zero-filled churn-label counts per cluster, as DuckDB SQL.
CHURN_BY_CLUSTER_SQL = """
WITH c AS (SELECT DISTINCT CAST(cluster AS INTEGER) AS Cluster FROM customer_segments WHERE cluster IS NOT NULL),
     l AS (SELECT DISTINCT churn_risk AS Churn_Risk FROM customer_segments WHERE churn_risk IS NOT NULL),
     n AS (SELECT CAST(cluster AS INTEGER) AS Cluster, churn_risk AS Churn_Risk, count(*) AS k
           FROM customer_segments WHERE cluster IS NOT NULL AND churn_risk IS NOT NULL GROUP BY ALL)
SELECT c.Cluster, l.Churn_Risk, CAST(coalesce(n.k, 0) AS BIGINT) AS Count
FROM c CROSS JOIN l LEFT JOIN n ON n.Cluster = c.Cluster AND n.Churn_Risk = l.Churn_Risk
"""

# Cluster choices of the dashboard, as DuckDB SQL.
CLUSTER_IDS_SQL = """
SELECT DISTINCT CAST(cluster AS INTEGER) AS Cluster FROM customer_segments WHERE cluster IS NOT NULL ORDER BY 1
"""

# Scatter points of all clusters, as DuckDB SQL.
SPEND_RECENCY_POINTS_SQL = """
SELECT customer_id AS CustomerID, total_spend AS TotalSpend, recency_days AS RecencyDays,
       CAST(cluster AS INTEGER) AS Cluster
FROM customer_segments
"""

# Bubble points scaled from the lifetime-value estimate, as DuckDB SQL.
BUBBLE_POINTS_SQL = """
WITH b AS (SELECT min(clv_estimate) AS lo, max(clv_estimate) AS hi FROM customer_segments)
SELECT customer_id AS CustomerID, total_spend AS TotalSpend, recency_days AS RecencyDays,
       CAST(cluster AS INTEGER) AS Cluster, churn_risk AS Churn_Risk,
       CASE WHEN clv_estimate IS NULL THEN NULL WHEN hi = lo THEN 20.0
            ELSE 20.0 + 280.0 * (clv_estimate - lo) / (hi - lo) END AS bubble_size
FROM customer_segments, b
"""

# The "all" selection's rows, as DuckDB SQL.
CLUSTER_SELECTION_SQL = "SELECT * FROM customer_segments"

# Headline numbers of the "all" selection, as DuckDB SQL.
SELECTION_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS customers_in_selection,
       CASE WHEN avg(total_spend) IS NULL THEN NULL ELSE '$' || format('{:,.2f}', avg(total_spend)) END AS avg_total_spend,
       round_even(avg(recency_days) * 100, 0) / 100 AS avg_recency_days
FROM customer_segments
"""
