"""Customer segmentation: z-scores, k-means fixed points, elbow curve, centroids.

Standardization uses each feature's mean and population deviation over the
customers that have all four features (a constant feature scores 0), with no
log transform or trimming. Clustering starts from MLlib's seeded k-means||
and Lloyd iterations, then confirms the result is a k-means fixed point with
exact squared distances: every customer is at least as close to its own
cluster's mean z-vector as to any other. Where floating-point stopping rules
leave a customer on the wrong side, further Lloyd steps run until no customer
moves.

Scale. Only k centroids and k per-cluster sums ever reach the Spark driver. The
scored rows are hash-partitioned by customer into a fixed number of
partitions and sorted, so the same seed gives the same clusters on every run
whatever the input file layout. Each refinement step is one pass with a
map-side combined aggregation of k rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.scalars import attach_scalars
from tillroll.sources.tables import FEATURE_COLUMNS

Z_COLUMNS = ("z_total_spend", "z_num_orders", "z_avg_order_value", "z_recency_days")
DEFAULT_K = 4
DEFAULT_SEED = 42
DEFAULT_MAX_K = 10  # the elbow sweep covers k = 2 .. max_k - 1
# Rows per k-means partition: four doubles and a vector per row, so a few
# hundred thousand rows keep each task well inside executor memory while
# small customer tables are not spread over many near-empty tasks.
ROWS_PER_PARTITION = 200_000


def standardize(
    features: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    z_names: Sequence[str] = Z_COLUMNS,
) -> DataFrame:
    """Add z-scores of ``columns`` (population deviation) as ``z_names``.

    Moments come from the customers with every column non-null, as one
    broadcast row. A customer with any NULL feature gets NULL z-scores.
    """
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    moments = features.where(complete).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"__m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"__d{i}") for i, c in enumerate(columns)],
    )
    zs = []
    for i, (c, z) in enumerate(zip(columns, z_names)):
        m, d = F.col(f"__m{i}"), F.col(f"__d{i}")
        value = F.when(d == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - m) / d)
        zs.append(F.when(complete, value).alias(z))
    return attach_scalars(features, moments).select(*features.columns, *zs)


def standardized_features(features: DataFrame) -> DataFrame:
    """CustomerID and the four z-scores, as fed to the clustering."""
    return standardize(features).select("CustomerID", *Z_COLUMNS)


def _sq_dist(center: Sequence[float], z_cols: Sequence[str]) -> Column:
    total = None
    for c, value in zip(z_cols, center):
        term = (F.col(c) - F.lit(float(value))) * (F.col(c) - F.lit(float(value)))
        total = term if total is None else total + term
    return total


def _assign(centers: list[list[float]], z_cols: Sequence[str], current: str | None) -> tuple[Column, Column]:
    """(nearest cluster, squared distance to it); ties keep ``current``, then the lowest index."""
    dists = [_sq_dist(c, z_cols) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    nearest = F.lit(len(centers) - 1)
    for j in range(len(centers) - 2, -1, -1):
        nearest = F.when(dists[j] <= best, F.lit(j)).otherwise(nearest)
    if current is not None:
        own = F.lit(None).cast("double")
        for j in range(len(centers) - 1, -1, -1):
            own = F.when(F.col(current) == F.lit(j), dists[j]).otherwise(own)
        keep = F.col(current).isNotNull() & (own <= best)
        nearest = F.when(keep, F.col(current)).otherwise(nearest)
    return nearest.cast("int"), best


@dataclass
class KMeansResult:
    """Assigned rows (with ``Cluster``), the centroids and the within-cluster sum of squares."""

    assigned: DataFrame
    centers: list[list[float]]
    sizes: list[int]
    inertia: float


def _cluster_stats(assigned: DataFrame, label: Column, dist: Column, moved: Column | None, z_cols: Sequence[str]) -> dict:
    """One aggregation: per label, size, mean z-vector, squared distances and moves."""
    rows = (
        assigned.select(label.alias("__l"), dist.alias("__d"), (moved if moved is not None else F.lit(0)).alias("__m"), *z_cols)
        .groupBy("__l")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("__d").alias("ss"),
            F.sum("__m").alias("moved"),
            *[F.avg(c).alias(c) for c in z_cols],
        )
        .collect()
    )
    return {r["__l"]: r for r in rows}


def prepare_points(
    scored: DataFrame,
    z_cols: Sequence[str] = Z_COLUMNS,
    key: str = "CustomerID",
    partitions: int | None = None,
) -> DataFrame:
    """Rows with complete z-scores, laid out for k-means and persisted.

    Hash-partitioned by ``key`` into a number of partitions that follows
    from the row count alone (about ``ROWS_PER_PARTITION`` rows each) and
    sorted within them, so MLlib's seeded initialisation sees the same
    layout on every run of the same input, whatever the cluster size; the
    feature vector is assembled once for all fits.
    """
    complete = F.lit(True)
    for c in z_cols:
        complete = complete & F.col(c).isNotNull()
    rows = scored.where(complete)
    parts = partitions or max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
    laid_out = rows.repartition(parts, key).sortWithinPartitions(key)
    points = VectorAssembler(inputCols=list(z_cols), outputCol="__features").transform(laid_out)
    return points.persist(StorageLevel.MEMORY_AND_DISK)


def kmeans_fixed_point(
    scored: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    z_cols: Sequence[str] = Z_COLUMNS,
    key: str = "CustomerID",
    max_iter: int = 300,
    partitions: int | None = None,
    prepared: bool = False,
) -> KMeansResult:
    """Partition rows with non-null z-scores into k non-empty clusters at a k-means fixed point.

    Raises when fewer than k rows can be clustered. Cluster numbers are
    0..k−1, ordered by the centroid's first z coordinate (spend). Each
    refinement step is one pass: it assigns every row to the nearest mean of
    the current partition and, in the same aggregation, counts the rows that
    would move and collects the next means. A step where nothing moves proves
    the fixed point. ``prepared=True`` takes rows from :func:`prepare_points`.
    """
    data = scored if prepared else prepare_points(scored, z_cols, key, partitions)
    n = data.count()
    if n < k:
        raise ValueError(f"k-means needs at least {k} customers with all features; found {n}")

    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__features", predictionCol="__mllib"
    ).fit(data)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:  # MLlib may return fewer centres when points coincide
        centers.append(centers[-1])

    label, dist = _assign(centers, z_cols, None)
    current = data.withColumn("__c", label).persist(StorageLevel.MEMORY_AND_DISK)
    stats = _cluster_stats(current, F.col("__c"), F.lit(0.0), None, z_cols)
    for step in count():
        empty = [j for j in range(k) if j not in stats]
        if empty:
            # Re-seed an empty cluster at the row farthest from its own mean.
            means = [[float(stats[j][c]) for c in z_cols] if j in stats else centers[j] for j in range(k)]
            _, own = _assign(means, z_cols, "__c")
            far = current.withColumn("__d", own).orderBy(F.desc("__d"), F.col(key)).limit(1).collect()[0]
            if far["__d"] > 0:
                for j in empty:
                    means[j] = [float(far[c]) for c in z_cols]
                label, _ = _assign(means, z_cols, None)
            else:
                # All rows lie on their means: a row of the largest cluster moves over, a tie that keeps the fixed point.
                largest = max(stats, key=lambda j: int(stats[j]["n"]))
                one = current.where(F.col("__c") == largest).agg(F.min(key)).first()[0]
                label = F.when(F.col(key) == F.lit(one), F.lit(empty[0])).otherwise(F.col("__c"))
            moved = None
        else:
            means = [[float(stats[j][c]) for c in z_cols] for j in range(k)]
            label, dist = _assign(means, z_cols, "__c")
            moved = F.when(label != F.col("__c"), 1).otherwise(0)
        if moved is not None:
            nxt = _cluster_stats(current, label, dist, moved, z_cols)
            if sum(int(r["moved"]) for r in nxt.values()) == 0:
                centers = means
                break
        new = current.withColumn("__c", label)
        if step % 10 == 9:
            new = new.checkpoint()
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = _cluster_stats(new, F.col("__c"), F.lit(0.0), None, z_cols) if moved is None else nxt
        current.unpersist()
        current = new

    # Number clusters by ascending spend centroid for stable labels.
    order = sorted(range(k), key=lambda j: (centers[j][0], centers[j]))
    relabel = {old: new for new, old in enumerate(order)}
    mapping = F.create_map(*[x for old, new in relabel.items() for x in (F.lit(old), F.lit(new))])
    sizes = [int(stats[old]["n"]) for old in order]
    inertia = float(sum(float(r["ss"]) for r in nxt.values()))
    assigned = current.withColumn("Cluster", mapping[F.col("__c")].cast("int")).drop("__c", "__features")
    if not prepared:
        data.unpersist()
    return KMeansResult(assigned=assigned, centers=[centers[old] for old in order], sizes=sizes, inertia=inertia)


def sweep(
    features: DataFrame,
    ks: Sequence[int],
    seed: int = DEFAULT_SEED,
    parallel_fits: int = 4,
) -> dict[int, KMeansResult]:
    """k-means fixed points for several k over one shared, persisted point set.

    The fits are independent, so up to ``parallel_fits`` run at once as
    concurrent Spark jobs; each returns only centroids, sizes and inertia,
    plus its assigned rows as a lazy frame.
    """
    points = prepare_points(standardize(features))
    # Counting also stores the shared points before concurrent fits read them.
    found = points.count()
    ks = [k for k in ks if k <= max(found, DEFAULT_K)]

    def fit(k: int) -> tuple[int, KMeansResult]:
        return k, kmeans_fixed_point(points, k=k, seed=seed, prepared=True)

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        return dict(pool.map(fit, sorted(set(ks))))


def _with_unscored(features: DataFrame, result: KMeansResult) -> DataFrame:
    clustered = result.assigned.select(*features.columns, "Cluster")
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    unscored = features.where(~complete).withColumn("Cluster", F.lit(None).cast("int"))
    return clustered.unionByName(unscored)


def segment_customers(features: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> tuple[DataFrame, KMeansResult]:
    """Features plus ``Cluster``; customers with a NULL feature get a NULL cluster."""
    result = kmeans_fixed_point(standardize(features), k=k, seed=seed)
    return _with_unscored(features, result), result


def fitted_model(features: DataFrame, result: KMeansResult) -> DataFrame:
    """What placing customers later needs, one row per cluster.

    ``center`` is the cluster's mean z-vector; ``means`` and ``deviations``
    are those of the features over the clustered customers.
    """
    clustered = features.where(" AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS))
    moments = clustered.agg(
        F.array(*[F.avg(F.col(c).cast("double")) for c in FEATURE_COLUMNS]).alias("means"),
        F.array(*[F.stddev_pop(F.col(c).cast("double")) for c in FEATURE_COLUMNS]).alias("deviations"),
    )
    centers = features.sparkSession.createDataFrame(list(enumerate(result.centers)), "Cluster int, center array<double>")
    return attach_scalars(centers, moments)


def place_customers(features: DataFrame, model: DataFrame) -> DataFrame:
    """Features plus the ``Cluster`` of a :func:`fitted_model` whose mean z-vector is nearest.

    Nothing is fitted again. Customers with a NULL feature get a NULL cluster;
    a feature that was constant when the model was fitted scores 0.
    """
    clusters = model.orderBy("Cluster").collect()
    moments = zip(FEATURE_COLUMNS, Z_COLUMNS, clusters[0]["means"], clusters[0]["deviations"], strict=True)
    z = {name: (F.col(c).cast("double") - F.lit(m)) / F.lit(d) if d else F.lit(0.0) for c, name, m, d in moments}
    nearest, _ = _assign([r["center"] for r in clusters], Z_COLUMNS, None)
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS))
    return features.withColumns(z).select(*features.columns, F.when(complete, nearest).alias("Cluster"))


def elbow_curve(features: DataFrame, max_k: int = DEFAULT_MAX_K, seed: int = DEFAULT_SEED, parallel_fits: int = 4) -> DataFrame:
    """Within-cluster sum of squares of a k-means fixed point for k = 2 .. max_k − 1."""
    results = sweep(features, range(2, max_k), seed, parallel_fits)
    rows = [(k, r.inertia) for k, r in sorted(results.items())]
    for r in results.values():
        r.assigned.unpersist()
    return features.sparkSession.createDataFrame(rows, "k int, inertia double")


def segment_with_elbow(
    features: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_k: int = DEFAULT_MAX_K,
    parallel_fits: int = 4,
) -> tuple[DataFrame, KMeansResult, DataFrame]:
    """The segmentation at ``k`` and the elbow curve for k = 2 .. max_k − 1, in one sweep.

    The fit at ``k`` is the sweep's own fit (same seed, same points), so the
    segmentation costs no extra clustering when k lies in the sweep.
    Returns (features plus Cluster, the k result, the elbow curve).
    """
    results = sweep(features, [*range(2, max_k), k], seed, parallel_fits)
    elbow_rows = [(j, r.inertia) for j, r in sorted(results.items()) if 2 <= j < max_k]
    elbow = features.sparkSession.createDataFrame(elbow_rows, "k int, inertia double")
    for j, r in results.items():
        if j != k:
            r.assigned.unpersist()
    return _with_unscored(features, results[k]), results[k], elbow


def cluster_centroids(features: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per cluster: size, mean z-vector and mean unscaled features."""
    z = standardize(features)
    result = kmeans_fixed_point(z, k=k, seed=seed)
    return result.assigned.groupBy("Cluster").agg(
        F.count(F.lit(1)).cast("long").alias("size"),
        *[F.avg(c).alias(c) for c in Z_COLUMNS],
        F.avg("TotalSpend").alias("total_spend"),
        F.avg("NumOrders").alias("num_orders"),
        F.avg("AvgOrderValue").alias("avg_order_value"),
        F.avg("RecencyDays").alias("recency_days"),
    )
