import datetime as dt

import pytest

from tillroll.operators.merge import latest_updates, merge_segments
from tillroll.sources import store
from tillroll.sources.tables import SEGMENT_UPDATES_SCHEMA, SEGMENTS_SCHEMA

SCHEMA = "k long, v double"


def stored(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_append_replace_upsert(spark):
    rows = spark.createDataFrame([(1, 1.0), (2, 2.0)], SCHEMA)
    for _ in range(2):
        store.append(rows, "appended")
        store.replace(rows, "replaced")
    assert stored(spark, "appended") == [(1, 1.0), (1, 1.0), (2, 2.0), (2, 2.0)]
    assert stored(spark, "replaced") == [(1, 1.0), (2, 2.0)]
    reader = spark.table("replaced")
    for _ in range(2):
        store.upsert(spark.createDataFrame([(2, 9.0), (3, 3.0)], SCHEMA), "replaced", ["k"])
    assert stored(spark, "replaced") == [(1, 1.0), (2, 9.0), (3, 3.0)]
    # A job that was already reading still finds the rows it started with.
    assert sorted(tuple(r) for r in reader.collect()) == [(1, 1.0), (2, 2.0)]


def test_replace_keeps_definition(spark):
    store.create(spark, "defined", spark.createDataFrame([], SCHEMA).schema)
    store.replace(spark.createDataFrame([(1, 5, "x")], "v int, k long, extra string"), "defined")
    assert spark.table("defined").dtypes == [("k", "bigint"), ("v", "double")] and stored(spark, "defined") == [(5, 1.0)]
    with pytest.raises(ValueError):
        store.replace(spark.createDataFrame([(1,)], "k long"), "defined")
    assert stored(spark, "defined") == [(5, 1.0)]


def updates_frame(spark, rows):
    return spark.createDataFrame(rows, SEGMENT_UPDATES_SCHEMA)


T1, T2 = dt.datetime(2025, 1, 6, 8), dt.datetime(2025, 1, 9, 8)


def test_latest_updates(spark):
    ups = updates_frame(
        spark,
        [
            (1, 10.0, 1, 10.0, 5, 0, T1),
            (1, 20.0, 2, 10.0, 4, None, T2),
            (1, 20.0, 2, 10.0, 4, None, T2),
            (2, 5.0, 1, None, 9, 1, T1),
            (2, 6.0, 1, 6.0, 9, 1, T1),
        ],
    )
    got = {r["customer_id"]: tuple(r) for r in latest_updates(ups).collect()}
    assert got[1] == (1, 20.0, 2, 10.0, 4, None, T2)
    assert got[2][0] == 2 and got[2][-1] == T1 and got[2][1] in (5.0, 6.0)


def test_merge_semantics(spark):
    target = spark.createDataFrame(
        [
            (1, 1.0, 1, 1.0, 1, 0, "High", 5.0, "Gold"),
            (1, 1.0, 1, 1.0, 1, 0, "High", 5.0, "Gold"),
            (2, 2.0, 2, 1.0, 2, 1, "Low", None, None),
        ],
        SEGMENTS_SCHEMA,
    )
    latest = latest_updates(updates_frame(spark, [(1, 9.0, 3, 3.0, 0, None, T2), (3, 7.0, 1, 7.0, 1, 2, T1)]))
    merged = merge_segments(target, latest)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        (1, 9.0, 3, 3.0, 0, None, "High", 5.0, "Gold"),
        (1, 9.0, 3, 3.0, 0, None, "High", 5.0, "Gold"),
        (2, 2.0, 2, 1.0, 2, 1, "Low", None, None),
        (3, 7.0, 1, 7.0, 1, 2, None, None, None),
    ]
    assert sorted(tuple(r) for r in merge_segments(merged, latest).collect()) == got
