
import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import segments_frame
from tillroll.operators import reporting as rep
from tillroll.operators import statistics as st
from tillroll.operators import summaries as sm
from tillroll.operators.segmentation import standardize
from tillroll.operators.separation import cluster_separation

# Made-up stored segments: eight customers in three clusters, one without a
# segment name and one without a lifetime value.
ROWS = [
    (1, 10.0, 1, 10.0, 10, 0, 20.0, "Bronze"),
    (2, 20.0, 2, 10.0, 90, 0, 40.0, "Bronze"),
    (3, 30.0, 3, 10.0, 91, 0, None, "Silver"),
    (4, 40.0, 4, 10.0, 30, 0, 80.0, "Silver"),
    (5, 500.0, 5, 100.0, 200, 0, 1000.0, "Gold"),
    (6, 100.0, 1, 100.0, 0, 1, 200.0, "Gold"),
    (7, 300.0, 2, 150.0, 4, 1, 600.0, None),
    (8, 50.0, 1, 50.0, 300, 2, 100.0, "Bronze"),
]
SCHEMA = (
    "customer_id long, total_spend double, num_orders long, avg_order_value double, "
    "recency_days int, cluster int, clv_estimate double, segment string"
)


@pytest.fixture(scope="module")
def seg(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def close(a, b, tol=1e-6):
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_cluster_summary_derives_churn_when_absent(seg):
    got = [tuple(r) for r in sm.cluster_summary(seg).collect()]
    assert got == [(0, 5, 120.0, 3.0, 84.2, 285.0, 2), (1, 2, 200.0, 1.5, 2.0, 400.0, 0), (2, 1, 50.0, 1.0, 300.0, 100.0, 1)]


def test_cluster_summary_uses_supplied_labels_exactly(seg):
    labelled = seg.withColumn("churn_risk", F.when(F.col("customer_id") == 1, "High").when(F.col("customer_id") == 2, "high").otherwise(" High"))
    got = {r["Cluster"]: r["Num_High_ChurnRisk"] for r in sm.cluster_summary(labelled).collect()}
    assert got == {0: 1, 1: 0, 2: 0}
    no_clv = sm.cluster_summary(seg.drop("clv_estimate"))
    assert "Avg_CLV" not in no_clv.columns


def test_segment_summary(seg):
    got = [tuple(r) for r in sm.segment_summary(seg).collect()]
    assert [g[:2] for g in got] == [("Bronze", 3), ("Gold", 2), ("Silver", 2)]
    assert close(got[0][2], 160 / 3) and got[1][2] == 600.0 and got[2][2] == 80.0
    empty = sm.segment_summary(seg.drop("segment"))
    assert empty.count() == 0 and empty.columns == ["Segment", "Num_Customers", "Avg_CLV"]


def test_cluster_profile(seg):
    for exact in (True, False):
        r = {x["cluster"]: x for x in sm.cluster_profile(seg, exact=exact).collect()}[0]
        assert (r["totalspend_mean"], r["totalspend_median"], r["totalspend_sum"]) == (120.0, 30.0, 600.0)
        assert (r["numorders_mean"], r["numorders_sum"], r["avgordervalue_mean"]) == (3.0, 15, 28.0)
        assert (r["recencydays_mean"], r["recencydays_median"]) == (84.2, 90.0)


def test_kpis_and_selection(seg):
    assert [tuple(r) for r in rep.selection_kpis(seg).collect()] == [(8, "$131.25", 90.62)]
    assert [tuple(r) for r in rep.selection_kpis(seg, 0).collect()] == [(5, "$120.00", 84.2)]
    assert [tuple(r) for r in rep.selection_kpis(seg, 9).collect()] == [(0, None, None)]
    by = {r["selection"]: tuple(r)[1:] for r in rep.kpis_by_selection(seg).collect()}
    assert by["All"] == (8, "$131.25", 90.62) and by["0"] == (5, "$120.00", 84.2) and set(by) == {"All", "0", "1", "2"}
    assert rep.select_cluster(seg, 0).count() == 5 and rep.select_cluster(seg).count() == 8


def test_ranges_and_churn_tables(seg):
    labelled = sm.with_churn_risk(seg)
    assert tuple(rep.value_ranges(seg).first()) == (10.0, 500.0, 0, 300)
    assert rep.largest_churn_group(labelled).first()[0] == 5
    assert [tuple(r) for r in rep.churn_breakdown(labelled, 1).collect()] == [("High", 0), ("Low", 2)]
    grid = {(r[0], r[1]): r[2] for r in rep.churn_by_cluster(labelled).collect()}
    assert grid == {(0, "High"): 2, (0, "Low"): 3, (1, "High"): 0, (1, "Low"): 2, (2, "High"): 1, (2, "Low"): 0}
    assert [r[0] for r in rep.cluster_ids(seg.union(seg)).collect()] == [0, 1, 2]


def test_bubble_points(seg):
    got = {r["CustomerID"]: r["bubble_size"] for r in rep.bubble_points(sm.with_churn_risk(seg)).collect()}
    assert got[1] == 20.0 and got[5] == 300.0 and got[3] is None
    assert close(got[8], 20 + 280 * 80 / 980)


def test_describe(seg):
    d = {r["column_name"]: r for r in st.describe(seg, ["total_spend", "clv_estimate"]).collect()}["total_spend"]
    assert d["count"] == 8 and close(d["mean"], 131.25) and close(d["std"], 176.346858)
    assert (d["p25"], d["p50"], d["p75"]) == (27.5, 45.0, 150.0)


def test_describe_empty_and_single_value_columns(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a long, b double")
    got = {r["column_name"]: r for r in st.describe(df).collect()}
    assert got["b"]["count"] == 0 and got["b"]["mean"] is None and got["b"]["p50"] is None
    assert got["a"]["std"] == 0.0 and got["a"]["p25"] == 1.0


def test_histogram(seg):
    got = [tuple(r) for r in st.histogram(seg, "total_spend", bins=5).collect()]
    assert [g[1] for g in got] == [10.0, 108.0, 206.0, 304.0, 402.0]
    assert [g[3] for g in got] == [6, 0, 1, 0, 1]
    constant = st.histogram(seg.withColumn("total_spend", F.lit(7.0)), "total_spend", bins=2).collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in constant] == [(6.5, 7.0, 0), (7.0, 7.5, 8)]


def test_density(seg):
    rows = {r["point"]: r for r in st.density(seg, "total_spend", points=200, bins=50).collect()}
    assert len(rows) == 200
    assert close(rows[1]["density"], 0.00243364, 1e-5) and close(rows[200]["density"], 0.00052828, 1e-5)
    n, lo, hi = 8, 10.0, 500.0
    assert close(rows[1]["scaled_density"], rows[1]["density"] * n * (hi - lo) / 50)
    assert st.density(seg.withColumn("total_spend", F.lit(1.0)), "total_spend").count() == 0


def test_box_stats_and_outliers(seg):
    got = {(r["Cluster"], r["measure"]): r for r in st.box_stats(seg).collect()}
    b = got[(0, "total_spend")]
    assert (b["q1"], b["median"], b["q3"], b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (20.0, 30.0, 40.0, 10.0, 40.0, 1)
    outliers = [tuple(r) for r in st.box_outliers(seg).collect()]
    assert (0, "total_spend", 5, 500.0) in outliers


def test_correlations(seg):
    got = {(r[0], r[1]): r[2] for r in st.correlations(seg, list(st.SEGMENT_NUMERIC_COLUMNS)).collect()}
    assert len(got) == 49
    assert close(got[("total_spend", "recency_days")], 0.201519, 1e-5)
    assert close(got[("clv_estimate", "recency_days")], 0.207506, 1e-5)
    assert got[("total_spend", "total_spend")] == 1.0
    assert all(got[(a, b)] == got[(b, a)] for a, b in got)
    per = {(r[0], r[1], r[2]): r[3] for r in st.correlations(seg, list(st.SEGMENT_NUMERIC_COLUMNS), by="cluster").collect()}
    assert per[(0, "cluster", "total_spend")] is None and per[(2, "total_spend", "total_spend")] is None


def test_standardize(seg):
    feats = seg.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("total_spend").alias("TotalSpend"),
        F.col("num_orders").alias("NumOrders"),
        F.col("avg_order_value").alias("AvgOrderValue"),
        F.col("recency_days").alias("RecencyDays"),
    )
    z = {r["CustomerID"]: r for r in standardize(feats).collect()}
    assert close(z[1]["z_total_spend"], -0.735038, 1e-5)
    spend = np.array([r[1] for r in ROWS])
    assert close(float(spend.std()), 164.957381, 1e-6)


def test_table_profile(seg):
    got = {r["column_name"]: tuple(r) for r in st.table_profile(seg).collect()}
    assert got["clv_estimate"] == ("clv_estimate", "double", 7, 8, 8)
    assert got["recency_days"][1] == "int"


def test_separation_of_lone_equal_and_single_clusters(spark):
    def rows(*pairs):
        return segments_frame(spark, [(i, float(x), 1, 1.0, 5, cluster, None, None, None) for i, (cluster, x) in enumerate(pairs)])

    far = {r.Cluster: (r.num_rows, r.silhouette) for r in cluster_separation(rows((0, 1), (0, 2), (7, 900), (None, 5))).collect()}
    assert far[7] == (1, 0.0) and far[0][0] == 2 and far[0][1] > 0.99
    assert {r.silhouette for r in cluster_separation(rows((0, 3), (0, 3), (1, 3), (1, 3))).collect()} == {0.0}
    assert [r.silhouette for r in cluster_separation(rows((0, 1), (0, 2))).collect()] == [None]
    assert cluster_separation(rows((None, 1))).collect() == []
