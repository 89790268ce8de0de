import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    churn_label,
    currency_text,
    exact_label_is,
    parse_invoice_time,
    require_valid_time,
    round_half_even,
    whole_days_between,
)


def test_parse_both_layouts_and_invalid_text(spark):
    texts = [
        ("3/5/2023 8:22", dt.datetime(2023, 3, 5, 8, 22)),
        ("12/31/2024 19:59", dt.datetime(2024, 12, 31, 19, 59)),
        ("2023-01-01 07:00:00", dt.datetime(2023, 1, 1, 7, 0)),
        ("2/30/2023 8:00", None),
        ("00/00/0000 0:00", None),
        ("2023-13-45 10:00:00", None),
        ("3/5/2023 8:61", None),
        ("", None),
        ("TBD", None),
        ("not a date", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "d string")
    for zone_safe in (False, True):
        got = [r[0] for r in df.select(parse_invoice_time("d", zone_safe)).collect()]
        assert got == [e for _, e in texts]


def test_require_valid_time_fails_only_where_it_applies(spark):
    df = spark.createDataFrame([("TBD", None), ("3/5/2023 8:22", 1)], "d string, c long")
    parsed = parse_invoice_time("d")
    ok = df.select(require_valid_time("d", parsed, F.col("c").isNotNull()).alias("t")).collect()
    assert ok[0][0] is None and ok[1][0] == dt.datetime(2023, 3, 5, 8, 22)
    with pytest.raises(Exception, match="invalid invoice_date"):
        df.select(require_valid_time("d", parsed).alias("t")).collect()


def test_whole_days_count_elapsed_time_not_midnights(spark):
    pairs = [
        (dt.datetime(2011, 9, 9, 12, 1), dt.datetime(2011, 12, 9, 12, 0), 90),
        (dt.datetime(2011, 9, 9, 12, 0), dt.datetime(2011, 12, 9, 12, 0), 91),
        (dt.datetime(2011, 12, 8, 12, 1), dt.datetime(2011, 12, 9, 12, 0), 0),
        (dt.datetime(2011, 1, 2, 8, 26), dt.datetime(2011, 12, 9, 12, 0), 341),
    ]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz, e int")
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [p[2] for p in pairs]


def test_churn_label_threshold_and_nulls(spark):
    df = spark.createDataFrame([(90,), (91,), (None,), (0,)], "r int")
    assert [r[0] for r in df.select(churn_label("r")).collect()] == ["Low", "High", "Low", "Low"]
    assert [r[0] for r in df.select(churn_label("r", days=0)).collect()] == ["High", "High", "Low", "Low"]


def test_exact_label_matching(spark):
    df = spark.createDataFrame([("High",), ("high",), (" High",), (None,)], "l string")
    assert [r[0] for r in df.select(exact_label_is("l")).collect()] == [True, False, False, False]


def test_money_text_and_numpy_rounding(spark):
    values = [1234.5678, -12.5, 0.0, 131.25, 1.005, 1234567.891, 0.125]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(currency_text("v")).collect()]
    assert got == ["$" + format(v, ",.2f") for v in values]
    df2 = spark.createDataFrame([(v,) for v in (90.625, 1.015, 2.675, 0.125, None)], "v double")
    import numpy as np

    got2 = [r[0] for r in df2.select(round_half_even("v", 2)).collect()]
    assert got2[:4] == [float(np.round(v * 100) / 100) for v in (90.625, 1.015, 2.675, 0.125)]
    assert got2[4] is None


def test_ntz_literal_ignores_session_zone(spark):
    from tillroll.functions import ntz_literal

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = dt.datetime(2023, 3, 12, 2, 30, 0, 5)
        got = spark.range(1).select(ntz_literal(value).alias("t")).first()["t"]
        assert got == value
        df = spark.createDataFrame([("3/12/2023 2:30",)], "d string")
        assert df.select(parse_invoice_time("d", zone_safe=True)).first()[0] == dt.datetime(2023, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
