"""Jobs that cluster freshly built features, and the approximate statistics."""

import os

import pandas as pd
import pytest
from helpers import duck_rows, rows_of

from tillroll.operators.features import CUSTOMER_FEATURES_SQL
from tillroll.plans import clustering, features, models, segments
from tillroll.sources.tables import INVOICE_LINES_SCHEMA


def test_full_run_twice_leaves_the_same_tables(spark, sf0001, scratch):
    first = rows_of(clustering.etl_full_run_job(spark, sf0001, scratch))
    second = rows_of(clustering.etl_full_run_job(spark, sf0001, scratch))
    assert first == second == rows_of(spark.table("segments"))
    expected, _ = duck_rows(sf0001, CUSTOMER_FEATURES_SQL)
    assert rows_of(spark.table("features")) == expected == sorted((r[:5] for r in second), key=repr)
    # Each file is an ordinary CSV file that holds the rows of the last run only.
    assert sorted(f for f in os.listdir(scratch) if not f.startswith(".")) == ["elbow_curve.csv", "features.csv", "segments.csv"]
    assert len(pd.read_csv(f"{scratch}/elbow_curve.csv")) == 8
    assert len(pd.read_csv(f"{scratch}/features.csv")) == len(pd.read_csv(f"{scratch}/segments.csv")) == len(first)


def test_segmentation_script_upserts_every_built_customer(spark, sf0001):
    stored = clustering.segment_script_upsert_job(spark, sf0001)
    built = {r[0] for r in duck_rows(sf0001, CUSTOMER_FEATURES_SQL)[0]}
    before = {r[0] for r in duck_rows(sf0001, "SELECT DISTINCT customer_id FROM customer_segments")[0]}
    assert {r.customer_id for r in stored.select("customer_id").distinct().collect()} == built | before


def test_centroids_and_fresh_summary_count_every_clustered_customer(spark, sf0001):
    complete = len([r for r in duck_rows(sf0001, CUSTOMER_FEATURES_SQL)[0] if None not in r])
    centroids = clustering.cluster_centroids_job(spark, sf0001).collect()
    assert len(centroids) == 4 and sum(r["size"] for r in centroids) == complete
    summary = clustering.fresh_cluster_summary_job(spark, sf0001).collect()
    assert [r.Cluster for r in summary] == [0, 1, 2, 3] and sum(r.Num_Customers for r in summary) == complete


def test_approximate_quartiles_are_near_the_exact_ones(spark, sf001):
    exact = {r.column_name: r for r in segments.describe_segments_job(spark, sf001).collect()}
    for r in segments.approx_describe_job(spark, sf001).collect():
        assert (r["count"], r["min"], r["max"]) == (exact[r.column_name]["count"], exact[r.column_name]["min"], exact[r.column_name]["max"])
        assert r.p25 <= r.p50 <= r.p75
        assert r.p50 == pytest.approx(exact[r.column_name].p50, abs=0.05 * (r.max - r.min))


def test_features_as_of_without_lines(spark, scratch):
    spark.createDataFrame([], INVOICE_LINES_SCHEMA).write.parquet(f"{scratch}/invoice_lines.parquet")
    assert features.features_as_of_job(spark, scratch).count() == 0
    assert models.churn_model_job(spark, scratch).count() == 0
