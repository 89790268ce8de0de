"""Merging recomputed segment rows into the stored segment table.

An update batch may hold several rows per customer. Only the row with the
latest ``updated_at`` counts; ties are broken by the rest of the row, so the
choice is deterministic and a batch applied in any order, in one go or as a
stream, lands on the same table.

The merge itself is keyed on ``customer_id``: stored rows of updated
customers take the update's feature and cluster columns (NULLs included) and
keep their supplied ``churn_risk``, ``clv_estimate`` and ``segment``; other
stored rows stay as they are, repeats included; customers new to the store
are added once. Applying the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns an update replaces in the stored segment table.
UPDATED_COLUMNS = ("total_spend", "num_orders", "avg_order_value", "recency_days", "cluster")
# Columns supplied by other teams, kept from the stored row.
KEPT_COLUMNS = ("churn_risk", "clv_estimate", "segment")
SEGMENT_COLUMNS = ("customer_id", *UPDATED_COLUMNS, *KEPT_COLUMNS)


def latest_updates(updates: DataFrame) -> DataFrame:
    """One row per customer: its row with the greatest ``updated_at``, taken whole.

    A single map-side combined aggregation of ``max(struct(updated_at, ...))``:
    each map task sends at most one candidate per customer, so a customer with
    many updates never gathers them in one place.
    """
    rest = [c for c in updates.columns if c not in ("customer_id", "updated_at")]
    best = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in rest])).alias("best")
    return (
        updates.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(best)
        .select("customer_id", *[F.col(f"best.{c}").alias(c) for c in rest], F.col("best.updated_at").alias("updated_at"))
    )


def newer_of(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per customer, the later of two latest-update tables (same rule as :func:`latest_updates`)."""
    return latest_updates(a.unionByName(b))


def merge_segments(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply one-row-per-customer ``latest`` updates to the stored segment ``target``.

    Stored rows are matched by a left join on the key (adaptive execution
    broadcasts the update side when it is small, and splits skewed stored
    keys); new customers come from an anti join against the stored keys,
    which are first reduced to distinct values map-side.
    """
    upd = latest.select("customer_id", *[F.col(c).alias(f"__u_{c}") for c in UPDATED_COLUMNS], F.lit(True).alias("__hit"))
    matched = target.join(upd, "customer_id", "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    updated = matched.select(
        "customer_id",
        *[F.when(hit, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) for c in UPDATED_COLUMNS],
        *KEPT_COLUMNS,
    )
    stored_keys = target.select("customer_id").distinct()
    added = latest.join(stored_keys, "customer_id", "left_anti").select(
        "customer_id",
        *UPDATED_COLUMNS,
        *[F.lit(None).cast(t).alias(c) for c, t in (("churn_risk", "string"), ("clv_estimate", "double"), ("segment", "string"))],
    )
    return updated.unionByName(added).select(*SEGMENT_COLUMNS)


def segments_from_clusters(clusters: DataFrame) -> DataFrame:
    """Clustered features (``CustomerID``, ..., ``Cluster``) as segment update rows."""
    return clusters.where(F.col("Cluster").isNotNull()).select(
        F.col("CustomerID").alias("customer_id"),
        F.col("TotalSpend").alias("total_spend"),
        F.col("NumOrders").alias("num_orders"),
        F.col("AvgOrderValue").alias("avg_order_value"),
        F.col("RecencyDays").alias("recency_days"),
        F.col("Cluster").cast("int").alias("cluster"),
    )


# Latest update per customer, as DuckDB SQL (ties broken by the whole row).
LATEST_SEGMENT_UPDATES_SQL = """
SELECT customer_id, total_spend, num_orders, avg_order_value, recency_days, cluster, updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
        total_spend DESC NULLS LAST, num_orders DESC NULLS LAST, avg_order_value DESC NULLS LAST,
        recency_days DESC NULLS LAST, cluster DESC NULLS LAST) AS rn
    FROM segment_updates
) WHERE rn = 1
"""

# The stored segments after merging the latest update of each customer, as DuckDB SQL.
SEGMENTS_UPSERT_SQL = """
WITH u AS (""" + LATEST_SEGMENT_UPDATES_SQL + """)
SELECT t.customer_id,
       CASE WHEN u.customer_id IS NULL THEN t.total_spend ELSE u.total_spend END AS total_spend,
       CASE WHEN u.customer_id IS NULL THEN t.num_orders ELSE u.num_orders END AS num_orders,
       CASE WHEN u.customer_id IS NULL THEN t.avg_order_value ELSE u.avg_order_value END AS avg_order_value,
       CASE WHEN u.customer_id IS NULL THEN t.recency_days ELSE u.recency_days END AS recency_days,
       CASE WHEN u.customer_id IS NULL THEN t.cluster ELSE u.cluster END AS cluster,
       t.churn_risk, t.clv_estimate, t.segment
FROM customer_segments t LEFT JOIN u ON t.customer_id = u.customer_id
UNION ALL
SELECT u.customer_id, u.total_spend, u.num_orders, u.avg_order_value, u.recency_days, u.cluster,
       NULL::VARCHAR, NULL::DOUBLE, NULL::VARCHAR
FROM u WHERE u.customer_id NOT IN (SELECT customer_id FROM customer_segments WHERE customer_id IS NOT NULL)
"""
