import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows, lines_frame, rows_of
from tillroll.operators import features as feat

# Made-up invoice lines covering repeats, a cancellation, quoted text, a float
# id, the 90/91-day edge, a month-first date, null prices and anonymous lines.
EDGE_LINES = [
    ("100", "A1", "CAFÉ MUG", 2, "12/9/2011 12:00", 5.00, 1, "France"),
    ("100", "B2", 'LAMP 12", RED', 1, "12/9/2011 12:00", 10.00, 1, "France"),
    ("100", "B2", 'LAMP 12", RED', 1, "12/9/2011 12:00", 10.00, 1, "France"),
    ("C101", "A1", "CAFÉ MUG", -1, "12/9/2011 11:00", 5.00, 1, "France"),
    ("102", "A1", None, 4, "12/8/2011 12:01", 2.50, 2, "Spain"),
    ("103", "A1", "MUG", 1, "9/9/2011 12:01", 8.00, 3, "Spain"),
    ("104", "A1", "MUG", 1, "9/9/2011 12:00", 8.00, 4, "Spain"),
    ("C105", "A1", "MUG", -3, "1/2/2011 8:26", 4.00, 5, "Spain"),
    ("106", "A1", "MUG", 1, "12/9/2011 9:00", None, 6, "Spain"),
    ("107", "A1", "MUG", 9, "12/31/2011 9:00", 1.00, None, "Spain"),
    ("108", "A1", "MUG", 9, "not a date", 1.00, None, "Spain"),
]

EXPECTED = [
    (1, 25.0, 2, 12.5, 0),
    (2, 10.0, 1, 10.0, 0),
    (3, 8.0, 1, 8.0, 90),
    (4, 8.0, 1, 8.0, 91),
    (5, -12.0, 1, -12.0, 341),
    (6, 0.0, 1, 0.0, 0),
]


def test_edge_lines(spark):
    out = feat.customer_features(lines_frame(spark, EDGE_LINES))
    assert out.columns == ["CustomerID", "TotalSpend", "NumOrders", "AvgOrderValue", "RecencyDays"]
    assert rows_of(out) == sorted(EXPECTED, key=repr)
    anchor = feat.recency_anchor(lines_frame(spark, EDGE_LINES)).first()
    assert anchor["anchor"] == dt.datetime(2011, 12, 9, 12, 0) and anchor["identified_lines"] == 9


def test_reordered_and_extra_columns_give_the_same_result(spark):
    df = lines_frame(spark, EDGE_LINES).withColumn("extra", F.lit("x"))
    df = df.select(*reversed(df.columns))
    assert rows_of(feat.customer_features(df)) == sorted(EXPECTED, key=repr)


def test_missing_column_fails(spark):
    with pytest.raises(ValueError, match="stock_code"):
        feat.customer_features(lines_frame(spark, EDGE_LINES).drop("stock_code"))


def test_bad_time_on_identified_line_fails(spark):
    rows = EDGE_LINES + [("109", "A1", "MUG", 1, "TBD", 1.0, 7, "Spain")]
    with pytest.raises(Exception, match="invalid invoice_date"):
        feat.customer_features(lines_frame(spark, rows)).collect()
    with pytest.raises(Exception, match="invalid invoice_date"):
        feat.features_as_of(lines_frame(spark, rows), dt.datetime(2011, 10, 1)).collect()


def test_null_invoices_and_null_dates(spark):
    rows = [
        (None, "A1", "MUG", 2, "12/9/2011 12:00", 1.0, 1, "UK"),
        ("200", "A1", "MUG", 1, None, 3.0, 2, "UK"),
        ("201", "A1", "MUG", 1, "12/9/2011 12:00", 3.0, 3, "UK"),
    ]
    got = {r["CustomerID"]: r for r in feat.customer_features(lines_frame(spark, rows)).collect()}
    assert got[1]["NumOrders"] == 0 and got[1]["AvgOrderValue"] is None and got[1]["TotalSpend"] == 2.0
    assert got[2]["RecencyDays"] is None and got[2]["NumOrders"] == 1
    assert got[3]["RecencyDays"] == 0


def test_no_lines_gives_no_rows(spark):
    assert feat.customer_features(lines_frame(spark, [])).count() == 0


def test_features_as_of_uses_only_earlier_lines(spark):
    cut = dt.datetime(2011, 12, 9, 11, 30)
    got = {r["CustomerID"]: tuple(r) for r in feat.features_as_of(lines_frame(spark, EDGE_LINES), cut).collect()}
    assert got[1] == (1, -5.0, 1, -5.0, 0)
    assert got[3][4] == 90 and got[4][4] == 90
    assert 6 in got and got[6][4] == 0
    assert all(r[4] >= 0 for r in got.values())


def test_customer_features_match_sql(spark, sf001):
    from tillroll.sources.tables import read_invoice_lines

    got = rows_of(feat.customer_features(read_invoice_lines(spark, sf001)))
    exp, _ = duck_rows(sf001, feat.CUSTOMER_FEATURES_SQL)
    assert got == exp


def test_two_stage_plan_scans_lines_once(spark, sf001):
    from tillroll.sources.tables import read_invoice_lines

    plan = feat.customer_features(read_invoice_lines(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("InMemoryTableScan") == 2
    assert "ReadSchema: struct<invoice_no:string,quantity:bigint,invoice_date:string,unit_price:double,customer_id:bigint>" in plan


def test_timed_rollup_cut_equals_direct_cut(spark, sf001):
    from tillroll.sources.tables import read_invoice_lines

    for rows in (lines_frame(spark, EDGE_LINES), read_invoice_lines(spark, sf001)):
        timed = feat.timed_rollup(rows)
        for cut in (dt.datetime(2011, 12, 9, 11, 30), dt.datetime(2024, 6, 30, 12, 0)):
            assert rows_of(feat.features_upto(timed, cut)) == rows_of(feat.features_as_of(rows, cut))


def test_plan_shuffles_on_customer_and_invoice_before_customer(spark, sf001):
    from tillroll.sources.tables import read_invoice_lines

    lines = read_invoice_lines(spark, sf001)
    customers = feat.customer_rollup(feat.invoice_rollup(feat.identified_lines(lines)))
    plan = customers._jdf.queryExecution().executedPlan().toString()
    first = plan.find("hashpartitioning(customer_id#")
    assert "hashpartitioning(customer_id" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("invoice_no" in e for e in exchanges) and any("invoice_no" not in e for e in exchanges)
    assert first >= 0 and "PushedFilters: [IsNotNull(customer_id)]" in plan
