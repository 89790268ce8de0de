"""Forecasts against held-out weeks and orders, and on lines that leave nothing to learn."""

import datetime as dt

import pytest

from helpers import lines_frame
from tillroll.plans.forecasts import demand_forecast, expected_purchases
from tillroll.sources.tables import read_invoice_lines


def test_expected_orders_beat_the_mean_and_ignore_later_lines(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    forecast, errors = expected_purchases(lines)
    quality = errors.first()
    assert quality.mean_error < 0.7 * quality.simple_guess_error
    rows = {r.CustomerID: r for r in forecast.collect()}
    assert all(r.expected_orders >= 0 and r.actual_orders is not None for r in rows.values())
    # Looking ahead from the end of the data: nothing to compare with yet.
    anchor = dt.datetime(2024, 12, 31, 20)
    ahead, _ = expected_purchases(lines, cutoff=anchor)
    assert {r.actual_orders for r in ahead.collect()} == {None} and ahead.count() >= len(rows)


def test_demand_forecast_beats_repeating_the_last_week(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    forecast, errors = demand_forecast(lines)
    quality = errors.first()
    assert quality.mean_error < quality.simple_guess_error
    weeks = sorted({r.week for r in forecast.select("week").distinct().collect()})
    assert len(weeks) == 8 and all(w.weekday() == 0 for w in weeks) and forecast.count() == 8 * forecast.select("stock_code").distinct().count()
    sold = forecast.where("units_sold IS NOT NULL").groupBy("week").sum("units_sold").collect()
    assert sorted(r.week for r in sold) == weeks[:4]


def test_demand_is_smoothed_by_hand(spark):
    # Made-up sales: 10 units in the first week, none in the second, 30 in the third; the test weeks and the last one follow.
    days = [("1/1/2024", 10), ("1/15/2024", 20), ("1/16/2024", 10), ("1/22/2024", 7), ("2/19/2024", 99)]
    lines = lines_frame(spark, [("1", "x", None, q, f"{d} 9:00", 1.0, None, "x") for d, q in days])
    rows = demand_forecast(lines)[0].orderBy("week").collect()
    before_test = 9.0 + 0.1 * (30 - 9.0)
    assert [r.units_sold for r in rows] == [7, 0, 0, 0, None, None, None, None]
    assert [r.expected_units for r in rows[:4]] == pytest.approx([before_test] * 4)
    assert [r.expected_units for r in rows[4:]] == pytest.approx([(before_test + 0.1 * (7 - before_test)) * 0.9**3] * 4)


def test_nothing_to_learn_from(spark):
    once = lines_frame(spark, [("1", "x", None, 1, "1/1/2024 9:00", 1.0, 5, "x")])
    assert [tuple(r) for r in expected_purchases(once, dt.datetime(2024, 1, 2))[0].collect()] == [(5, 0.0, None)]
    for lines in (once, once.limit(0)):
        assert demand_forecast(lines)[0].collect() == [] and expected_purchases(lines)[0].collect() == []
