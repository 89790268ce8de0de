"""How clearly stored clusters differ: the mean silhouette of their customers.

A silhouette compares a customer's mean distance to its own cluster with that to
the nearest other one. With squared distances, the mean distance to a cluster
follows from the cluster's size, sum and sum of squares, so no pairs of
customers are formed: one pass adds up the clusters, another places the customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.scalars import attach_scalars

MEASURES = ("total_spend", "num_orders", "avg_order_value", "recency_days")


def cluster_separation(segments: DataFrame) -> DataFrame:
    """Rows and mean silhouette per cluster, from -1 to 1 (null when there is only one cluster).

    Measures are z-scored over the rows that have a cluster and all of them; a
    constant measure scores 0. Other rows are left out, repeated rows count.
    """
    rows = segments.dropna(subset=["cluster", *MEASURES]).select("cluster", *[F.col(m).cast("double") for m in MEASURES])
    moments = rows.agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("mean", F.avg), ("spread", F.stddev_pop))])
    scores = [F.when(F.col(f"spread_{m}") > 0, (F.col(m) - F.col(f"mean_{m}")) / F.col(f"spread_{m}")).otherwise(0.0).alias(m) for m in MEASURES]
    placed = attach_scalars(rows, moments).select("cluster", *scores).withColumn("square", sum(F.col(m) * F.col(m) for m in MEASURES))
    clusters = placed.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("square").alias("square"), *[F.sum(m).alias(m) for m in MEASURES])
    # One row that holds a few numbers per cluster.
    placed = attach_scalars(placed, clusters.agg(F.collect_list(F.struct("cluster", "n", "square", *MEASURES)).alias("clusters")))

    def total_distance(c: Column) -> Column:
        """Squared distances from the row to all members of a cluster, its own zero included."""
        return F.greatest(c["n"] * F.col("square") + c["square"] - 2 * sum(F.col(m) * c[m] for m in MEASURES), F.lit(0.0))

    own = F.filter("clusters", lambda c: c["cluster"] == F.col("cluster"))[0]
    others = F.filter("clusters", lambda c: c["cluster"] != F.col("cluster"))
    near = F.array_min(F.transform(others, lambda c: total_distance(c) / c["n"]))
    placed = placed.select("cluster", own["n"].alias("n"), F.try_divide(total_distance(own), own["n"] - 1).alias("a"), near.alias("b"))
    silhouette = F.when(F.col("b").isNull(), None).when((F.col("n") == 1) | (F.greatest("a", "b") == 0), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return placed.groupBy(F.col("cluster").alias("Cluster")).agg(F.count("*").alias("num_rows"), F.avg(silhouette).alias("silhouette"))


# Rows and mean silhouette per cluster, from the distances of all pairs, as DuckDB SQL.
CLUSTER_SEPARATION_SQL = """
WITH kept AS (
    SELECT row_number() OVER () AS id, * FROM customer_segments
    WHERE cluster IS NOT NULL AND total_spend IS NOT NULL AND num_orders IS NOT NULL AND avg_order_value IS NOT NULL AND recency_days IS NOT NULL
), z AS (
    SELECT id, cluster, (total_spend - avg(total_spend) OVER ()) / stddev_pop(total_spend) OVER () AS s,
           (num_orders - avg(num_orders) OVER ()) / stddev_pop(num_orders) OVER () AS o,
           (avg_order_value - avg(avg_order_value) OVER ()) / stddev_pop(avg_order_value) OVER () AS v,
           (recency_days - avg(recency_days) OVER ()) / stddev_pop(recency_days) OVER () AS r
    FROM kept
), means AS (
    SELECT x.id, x.cluster, y.cluster AS other, avg((x.s - y.s) ** 2 + (x.o - y.o) ** 2 + (x.v - y.v) ** 2 + (x.r - y.r) ** 2) AS d
    FROM z x JOIN z y ON x.id <> y.id GROUP BY ALL
), ab AS (
    SELECT z.id, z.cluster, max(d) FILTER (other = z.cluster) AS a, min(d) FILTER (other <> z.cluster) AS b
    FROM z LEFT JOIN means ON z.id = means.id GROUP BY z.id, z.cluster
)
SELECT cluster AS Cluster, count(*) AS num_rows,
       avg(CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM ab GROUP BY cluster
"""
