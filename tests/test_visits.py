"""Shopping visits: read from a stream against the whole table, and small cases by hand."""

import datetime as dt

import pytest

from helpers import duck_rows, lines_frame, rows_of
from test_streaming import run_in_two_parts
from tillroll.sources import store
from tillroll.sources.tables import read_invoice_lines
from tillroll.streaming.visits import SHOPPING_VISITS_SQL, shopping_visits, start_visit_stream, timed_orders


def test_streamed_visits_equal_the_whole_table(spark, sf0001, scratch):
    run_in_two_parts(spark, read_invoice_lines(spark, sf0001), scratch, lambda stream, ck: start_visit_stream(stream, "visit_orders", ck))
    spark.catalog.refreshTable("visit_orders")
    expected, _ = duck_rows(sf0001, SHOPPING_VISITS_SQL)
    assert rows_of(shopping_visits(spark.table("visit_orders"))) == expected
    assert len(store.partitions(spark, "visit_orders")) == spark.table("visit_orders").select("batch").distinct().count() > 2
    # Each small micro-batch adds one file, not one for every shuffle partition.
    assert len(spark.table("visit_orders").inputFiles()) == len(store.partitions(spark, "visit_orders"))


def test_visits_by_hand(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 1, 1, hour, minute)
    line = lambda invoice, time, customer=1, quantity=1, price=2.5: (invoice, "x", None, quantity, time and f"1/1/2024 {time}", price, customer, "x")
    rows = [
        line("1", "8:00"), line("2", "11:59"), line("1", "11:59"), line("1", "11:59"),  # one visit, invoice 1 at two times
        line("3", "15:59"), line("C4", "16:00", quantity=-2), line(None, "16:00", price=None),  # exactly four hours later: another visit
        line("5", None), line("6", "9:00", customer=None), line("7", "12:00", customer=2, price=None),
    ]
    lines = lines_frame(spark, rows)
    visits = sorted(tuple(r) for r in shopping_visits(timed_orders(lines)).collect())
    assert visits == [(1, at(8), at(11, 59), 2, 10.0), (1, at(15, 59), at(16), 2, -2.5), (2, at(12), at(12), 1, 0.0)]
    # A late line between both visits joins them.
    joined = shopping_visits(timed_orders(lines).union(timed_orders(lines_frame(spark, [line("8", "13:00")]))))
    assert sorted(tuple(r) for r in joined.collect())[0] == (1, at(8), at(16), 5, 10.0)
    assert shopping_visits(timed_orders(lines.limit(0))).collect() == []


def test_replayed_rows_are_added_once(spark):
    orders = timed_orders(lines_frame(spark, [("1", "x", None, 1, "1/1/2024 9:00", 2.0, 1, "x")]))
    for name in ("a-0", "a-0", "b-0"):
        store.add_partition(orders, "replayed_orders", "batch", name)
    assert spark.table("replayed_orders").count() == 2


def test_invalid_time_stops_the_stream(spark, scratch):
    # A made-up line whose time text is not a time.
    lines_frame(spark, [("1", "x", None, 1, "TBD", 2.0, 1, "x")]).write.parquet(f"{scratch}/in/part-0")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/in/part-0").schema).parquet(f"{scratch}/in/*")
    with pytest.raises(Exception, match="invalid invoice_date"):
        start_visit_stream(stream, "no_orders", f"{scratch}/checkpoint").awaitTermination()
