from tillroll.plans.segments import dashboard_tables, exploration_tables, write_tables
from tillroll.sources.tables import read_segments


def test_dashboard_tables_for_one_cluster(spark, sf001):
    seg = read_segments(spark, sf001)
    tables = dashboard_tables(seg, cluster=0)
    kpis = tables["selection_kpis"].first()
    assert kpis["customers_in_selection"] == seg.where("cluster = 0").count()
    # Axis ranges and choices come from the whole table, not the selection.
    assert tables["value_ranges"].first()["max_total_spend"] == seg.agg({"total_spend": "max"}).first()[0]
    assert [r[0] for r in tables["cluster_ids"].collect()] == sorted(r[0] for r in seg.select("cluster").distinct().collect() if r[0] is not None)
    assert {r["Cluster"] for r in tables["spend_histogram_by_cluster"].collect()} == {0}


def test_exploration_tables_are_stored(spark, sf001):
    seg = read_segments(spark, sf001)
    # Databases may hand the columns over in upper case.
    named_loudly = seg.toDF(*[c.upper() for c in seg.columns])
    manifest = {r["table"]: r["rows"] for r in write_tables(spark, exploration_tables(named_loudly), "explored").collect()}
    assert manifest["explored_spend_histogram"] == 50 and manifest["explored_spend_density"] == 200
    assert manifest["explored_segments_profile"] == len(seg.columns) and manifest["explored_feature_correlations"] == 49
