import datetime as dt

import pytest
from helpers import duck_rows, lines_frame, rows_of

from tillroll.operators import features as feat
from tillroll.operators.quantiles import approx_quantiles
from tillroll.operators.reporting import churn_by_cluster
from tillroll.operators.segmentation import segment_with_elbow
from tillroll.operators.statistics import density
from tillroll.plans import retail
from tillroll.plans.models import clv_estimate
from tillroll.sources.tables import FEATURES_SCHEMA


def line(invoice, customer, date="1/5/2024 9:00", quantity=1, price=2.0, country="France", code="A"):
    return (invoice, code, "made up", quantity, date, price, customer, country)


def test_product_returns(spark, sf0001):
    lines = lines_frame(spark, [line("1", 1, quantity=10), line("C2", 1, quantity=-4), line(None, 1, quantity=2), line("C3", None, quantity=-1, code="B")])
    assert rows_of(retail.product_returns(lines)) == [("A", 12, 4, round(4 / 12, 6)), ("B", 0, 1, None)]
    expected, _ = duck_rows(sf0001, retail.PRODUCT_RETURNS_SQL)
    assert rows_of(retail.product_returns_job(spark, sf0001)) == expected


def described(code, description):
    return ("1", code, description, 1, "1/5/2024 9:00", 2.0, 1, "France")


def test_product_catalog_takes_the_commonest_clean_name(spark):
    names = ["red\u00a0 mug ", "RED MUG", "Mug, red", "Mug, red", "red mug"]
    lines = lines_frame(spark, [described("A", n) for n in names] + [described("B", "zinc"), described("B", "Alum"), described("C", " "), described("C", None)])
    assert rows_of(retail.product_catalog(lines)) == [("A", "RED MUG"), ("B", "ALUM"), ("C", None)]


def test_products_bought_together(spark):
    lines = lines_frame(spark, [line("1", 1), line("1", 1), line("1", 1, code="B"), line("2", None), line("C3", 1), line("C3", 1, code="B"), line("4", 1, code="D", quantity=-1), line(None, 1, code="B")])
    assert rows_of(retail.products_bought_together(lines, one_in=2)) == [("A", "B", 1, 0.5, 1.0), ("B", "A", 1, 1.0, 1.0)]
    assert retail.products_bought_together(lines, one_in=1).count() == 0


def test_sales_by_month(spark):
    lines = lines_frame(spark, [line("1", 1), line("2", 1, "2/5/2024 9:00"), line("2", 2, "2/6/2024 9:00", quantity=3), line("3", 1, None), line("4", None, "TBD", price=None)])
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    expected = [(jan, "new", 2.0, 1, 1), (feb, "returning", 2.0, 1, 1), (feb, "new", 6.0, 1, 1), (None, "unknown", 2.0, 1, 1), (None, "guest", 0.0, 1, 0)]
    assert rows_of(retail.sales_by_month(lines)) == sorted(expected, key=repr)


@pytest.mark.parametrize("job, sql", [
    (retail.product_catalog_job, retail.PRODUCT_CATALOG_SQL),
    (retail.products_bought_together_job, retail.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (retail.sales_by_month_job, retail.SALES_BY_MONTH_SQL),
])
def test_reports_match_sql(spark, sf0001, job, sql):
    assert rows_of(job(spark, sf0001)) == duck_rows(sf0001, sql)[0]


def test_country_summary_folds_spellings(spark):
    lines = lines_frame(
        spark,
        [line("1", 1), line("2", 2, country="france "), line("2", None, country=" France", price=None), line("C3", 1, country="Österreich", quantity=-1)],
    )
    assert rows_of(retail.country_summary(lines)) == [("France", 4.0, 2, 2), ("Österreich", -2.0, 1, 1)]


def test_cohort_retention(spark):
    lines = lines_frame(spark, [line("1", 1), line("2", 2), line("3", 1, "2024-03-31 10:00:00"), line("4", 3, "2/9/2024 9:00"), line("5", None, "TBD"), line("6", 4, None)])
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert [tuple(r) for r in retail.cohort_retention(lines).orderBy("cohort_month", "months_later").collect()] == [
        (jan, 0, 2, 2, 1.0), (jan, 1, 2, 0, 0.0), (jan, 2, 2, 1, 0.5), (feb, 0, 1, 1, 1.0), (feb, 1, 1, 0, 0.0),
    ]


def test_cohort_retention_reads_the_lines_once(spark, scratch):
    lines_frame(spark, [line("1", 1), line("2", 2)]).write.parquet(f"{scratch}/lines")
    found = retail.cohort_retention(spark.read.parquet(f"{scratch}/lines"))
    assert found.count() == 1 and not any(f"{scratch}/lines" in file for file in found.inputFiles())


def test_rfm_scores(spark, sf0001):
    rows = [(i, float(i), 1 if i < 6 else i, 1.0, 100 - i if i else None) for i in range(10)]
    got = {r.CustomerID: r for r in retail.rfm_scores(spark.createDataFrame(rows, FEATURES_SCHEMA)).collect()}
    assert got[0].r_score is None and got[0].rfm_cell is None and got[0].m_score == 1
    assert {got[i].f_score for i in range(6)} == {1} and got[9].rfm_cell == "555" and got[6].f_score == 4
    features = feat.CUSTOMER_FEATURES_SQL
    expected, _ = duck_rows(sf0001, retail.RFM_SCORES_SQL.format(features=features))
    assert rows_of(retail.rfm_scores_job(spark, sf0001)) == expected


def test_fine_prices_are_summed_in_full(spark):
    lines = lines_frame(spark, [line("1", 1, quantity=100_000, price=0.00004), line("2", 2, quantity=1000, price=1.23456)])
    total = {r.CustomerID: r.TotalSpend for r in feat.customer_features(lines).collect()}
    assert total[1] == pytest.approx(4.0) and total[2] == pytest.approx(1234.56)
    upto = feat.features_upto(feat.timed_rollup(lines), dt.datetime(2024, 2, 1))
    assert {r.CustomerID: r.TotalSpend for r in upto.collect()} == pytest.approx(total)


def test_density_keeps_every_point_beside_an_outlier(spark):
    values = spark.range(5000).selectExpr("cast(id % 100 as double) as x").union(spark.createDataFrame([(1e6,)], "x double"))
    rows = density(values, "x").orderBy("point").collect()
    assert [r.point for r in rows] == list(range(1, 201)) and min(r.density for r in rows) == 0.0 < rows[0].density


def test_sketch_quantiles_are_values_from_100_rows_on(spark):
    values = spark.range(500).selectExpr("1 as g", "cast(id * 10 as double) as x")
    assert approx_quantiles(values, ["g"], "x", [0.5]).first()["q0"] % 10 == 0


def test_churn_by_cluster_takes_any_number_of_labels(spark):
    rows = spark.range(12_000).selectExpr("cast(id % 2 as int) as cluster", "concat('label ', id) as churn_risk")
    assert churn_by_cluster(rows).count() == 24_000


def made_up_features(spark, points):
    return spark.createDataFrame([(i, a, b, a / b, r) for i, (a, b, r) in enumerate(points)], FEATURES_SCHEMA)


@pytest.mark.parametrize("points", [[(10.0 * i, i + 1, 7 * i) for i in range(6)], [(10.0, 1, 5)] * 4 + [(500.0, 5, 50)] * 4])
def test_four_clusters_from_few_or_coincident_customers(spark, points):
    assigned, result, elbow = segment_with_elbow(made_up_features(spark, points))
    assert len(result.sizes) == 4 and min(result.sizes) >= 1 and sum(result.sizes) == len(points)
    assert assigned.where("Cluster is not null").count() == len(points) and elbow.count() == min(8, len(points) - 1)


def test_lifetime_value_without_churn_and_by_recency(spark):
    lines = lines_frame(spark, [line("1", 1, "1/1/2024 9:00"), line("2", 1, "3/1/2024 9:00"), line("3", 2, "1/1/2024 9:00"), line("4", 2, "2/1/2024 9:00")])
    value = {r.CustomerID: r.CLV_Estimate for r in clv_estimate(lines).collect()}
    assert value[1] > value[2] > 0


def test_unusual_lines_stand_out_from_their_product(spark):
    # Made-up lines: usual ones, a slipped decimal point, an order a thousand times too large, and codes without a usual price.
    usual = [("1", "12345", None, q, None, 2.0 + q / 10, 7, "x") for q in (1, 2, 3, 4) * 5]
    odd = [("2", "12345", None, 2, None, 220.0, None, "x"), ("C3", "12345", None, -3000, None, 2.2, 7, "x"), ("4", "12345", None, 3, None, 0.02, 7, "x")]
    other = [("5", "POSTAGE", None, 1, None, p, 7, "x") for p in (1.0, 1.0, 900.0)] + [("6", "12345", None, None, None, None, 7, "x"), ("7", "12345", None, 0, None, 0.0, 7, "x")]
    found = {(r.invoice_no, r.unusual): r.times_usual > 1 for r in retail.unusual_lines(lines_frame(spark, usual + odd + other)).collect()}
    assert found == {("2", "unit_price"): True, ("C3", "quantity"): True, ("4", "unit_price"): False}
    assert retail.unusual_lines(lines_frame(spark, [])).collect() == []
