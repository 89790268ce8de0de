import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import segmentation as sg

# Four made-up, well separated customer groups of five (spend, orders, recency).
CENTRES = [(100, 2, 300), (1000, 10, 40), (20000, 80, 5), (90000, 30, 10)]


def grouped_features(spark):
    rows = []
    cid = 0
    for spend, orders, recency in CENTRES:
        for d in range(-2, 3):
            cid += 1
            total = float(spend + 10 * d)
            rows.append((cid, total, orders, total / orders, recency + d))
    return spark.createDataFrame(rows, "CustomerID long, TotalSpend double, NumOrders long, AvgOrderValue double, RecencyDays int")


def assert_fixed_point(assigned, k):
    pdf = assigned.select("Cluster", *sg.Z_COLUMNS).toPandas()
    x = pdf[list(sg.Z_COLUMNS)].to_numpy()
    lab = pdf["Cluster"].to_numpy()
    assert set(lab) == set(range(k))
    means = np.array([x[lab == j].mean(axis=0) for j in range(k)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), lab]
    assert (own <= d.min(axis=1) + 1e-12).all()
    return float(own.sum())


def test_separated_groups_are_recovered(spark):
    feats = grouped_features(spark)
    for parts in (1, 3):
        result = sg.kmeans_fixed_point(sg.standardize(feats), k=4, seed=42, partitions=parts)
        groups = {}
        for r in result.assigned.select("CustomerID", "Cluster").collect():
            groups.setdefault(r["Cluster"], set()).add((r["CustomerID"] - 1) // 5)
        assert sorted(len(v) for v in groups.values()) == [1, 1, 1, 1]
        assert result.inertia == pytest.approx(0.00282855, rel=1e-4)
        assert result.inertia == pytest.approx(assert_fixed_point(result.assigned, 4), rel=1e-9)


def test_segment_customers_keeps_unscored_rows_and_fails_below_k(spark):
    feats = grouped_features(spark).union(
        spark.createDataFrame([(99, 5.0, 0, None, 3)], "CustomerID long, TotalSpend double, NumOrders long, AvgOrderValue double, RecencyDays int")
    )
    clustered, result = sg.segment_customers(feats, k=4)
    got = {r["CustomerID"]: r["Cluster"] for r in clustered.collect()}
    assert len(got) == 21 and got[99] is None and sum(result.sizes) == 20
    with pytest.raises(ValueError, match="at least 4"):
        sg.kmeans_fixed_point(sg.standardize(grouped_features(spark).limit(3)), k=4)


def test_fixed_point_on_real_features(spark, sf001):
    from tillroll.operators.features import customer_features
    from tillroll.sources.tables import read_invoice_lines

    feats = customer_features(read_invoice_lines(spark, sf001))
    z = sg.standardize(feats)
    scored = z.where(F.col("z_total_spend").isNotNull())
    total_ss = scored.select(*[(F.col(c) * F.col(c)).alias(c) for c in sg.Z_COLUMNS]).groupBy().sum().first()
    result = sg.kmeans_fixed_point(z, k=4, seed=42)
    inertia = assert_fixed_point(result.assigned, 4)
    assert 0 < inertia <= sum(total_ss)
    again = sg.kmeans_fixed_point(z, k=4, seed=42)
    first = {r[0]: r[1] for r in result.assigned.select("CustomerID", "Cluster").collect()}
    second = {r[0]: r[1] for r in again.assigned.select("CustomerID", "Cluster").collect()}
    assert first == second


def test_elbow_curve_shape(spark):
    curve = sg.elbow_curve(grouped_features(spark), max_k=6).collect()
    assert [r["k"] for r in curve] == [2, 3, 4, 5]
    assert all(r["inertia"] >= 0 for r in curve)


def test_stored_model_places_customers_without_refitting(spark):
    feats = grouped_features(spark)
    clustered, result = sg.segment_customers(feats)
    model = sg.fitted_model(feats, result)
    placed = {r["CustomerID"]: r["Cluster"] for r in sg.place_customers(feats, model).collect()}
    assert placed == {r["CustomerID"]: r["Cluster"] for r in clustered.collect()}
    # Customer 1 now buys like customer 11; customer 2 has no average order value.
    later = spark.createDataFrame([(1, 20000.0, 80, 250.0, 5), (2, 0.0, 0, None, 3)], feats.schema)
    assert {r["CustomerID"]: r["Cluster"] for r in sg.place_customers(later, model).collect()} == {1: placed[11], 2: None}


def test_segment_migration_against_numpy(spark, sf0001):
    from tillroll.plans.clustering import segment_migration_job
    from tillroll.plans.features import build_features, features_as_of_job

    names = ["TotalSpend", "NumOrders", "AvgOrderValue", "RecencyDays"]
    moved = segment_migration_job(spark, sf0001).toPandas().set_index("CustomerID")
    now = build_features(spark, sf0001).toPandas().set_index("CustomerID")
    assert sorted(moved.index) == sorted(now.index)
    then = features_as_of_job(spark, sf0001).toPandas().set_index("CustomerID").dropna()
    before = moved["Previous_Cluster"].dropna()
    assert sorted(before.index) == sorted(then.index) and set(before) == {0, 1, 2, 3}
    x = then[names].astype(float)
    z = (x - x.mean()) / x.std(ddof=0)
    centers = z.groupby(before.reindex(z.index)).mean().to_numpy()
    today = ((moved[names].astype(float) - x.mean()) / x.std(ddof=0)).dropna()
    nearest = ((today.to_numpy()[:, None, :] - centers[None]) ** 2).sum(-1).argmin(1)
    assert (moved.loc[today.index, "Cluster"].to_numpy() == nearest).all()
    assert moved["Cluster"].isna().sum() == len(moved) - len(today)
