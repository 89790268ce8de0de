"""Returns, waits and discounts on small made-up invoices, and returns unit by unit."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from helpers import lines_frame
from tillroll.plans.purchases import customer_discounts, repurchase_curve, returns_to_sales
from tillroll.sources.tables import read_invoice_lines

FORMATS = {True: "%m/%d/%Y %H:%M", False: "%Y-%m-%d %H:%M:%S"}


def one_unit_at_a_time(lines):
    """Every returned unit takes the oldest unit left, as the rows' values without the days."""
    events = defaultdict(Counter)
    for r in lines:
        cancelled = (r.invoice_no or "").startswith("C")
        if r.customer_id is None or r.invoice_date is None or not r.quantity or cancelled != (r.quantity < 0):
            continue
        ts = dt.datetime.strptime(r.invoice_date, FORMATS["/" in r.invoice_date])
        events[r.customer_id, r.stock_code][ts, cancelled, r.invoice_no is None, r.invoice_no or ""] += abs(r.quantity)
    out = Counter()
    for key, group in events.items():
        stock = []  # [invoice, time, units left], oldest first
        for (ts, cancelled, unnumbered, invoice), units in sorted(group.items()):
            invoice = None if unnumbered else invoice
            if not cancelled:
                stock.append([invoice, ts, units])
            while cancelled and units:
                while stock and not stock[0][2]:
                    stock.pop(0)
                taken = min(units, stock[0][2]) if stock else units
                out[(*key, invoice, ts, *(stock[0][:2] if stock else (None, None)))] += taken
                units -= taken
                if stock:
                    stock[0][2] -= taken
    return out


def test_returns_take_the_oldest_units_left(spark, sf0001):
    lines = read_invoice_lines(spark, sf0001)
    got = returns_to_sales(lines).collect()
    assert {tuple(r[:6]): r.units for r in got} == one_unit_at_a_time(lines.collect())
    assert len(got) == len({tuple(r[:6]) for r in got}) and any(r.sold_at for r in got)
    assert all(r.days_kept == (r.returned_at - r.sold_at).days for r in got if r.sold_at)


def test_a_return_never_takes_a_later_sale(spark):
    rows = [("1", 5, "1/1/2024 9:00"), ("C2", -8, "1/2/2024 9:00"), ("3", 4, "1/3/2024 9:00"), (None, 1, "1/3/2024 9:00"), ("C4", -5, "1/9/2024 8:00"), ("C5", -1, None)]
    lines = lines_frame(spark, [(no, "12345", None, q, ts, 1.0, 7, "x") for no, q, ts in rows])
    got = {(r.return_invoice, r.sale_invoice, r.sold_at is None): (r.units, r.days_kept) for r in returns_to_sales(lines).collect()}
    assert got == {("C2", "1", False): (5, 1), ("C2", None, True): (3, None), ("C4", "3", False): (4, 5), ("C4", None, False): (1, 5)}


def test_open_waits_count_for_as_long_as_they_are_known(spark):
    # Customer 1 buys again after 2 days, then not for 3; customer 2 buys once, a day before the end.
    rows = [(1, "1/1/2024 9:00"), (1, "1/3/2024 9:00"), (1, "1/3/2024 9:00"), (2, "1/5/2024 9:00"), (3, "1/6/2024 9:00"), (None, "1/9/2024 9:00")]
    curve = repurchase_curve(lines_frame(spark, [("1", "x", None, 1, ts, 1.0, c, "x") for c, ts in rows])).orderBy("days").collect()
    assert [tuple(r) for r in curve] == [(0, 4, 0, 1.0), (1, 3, 0, 1.0), (2, 2, 1, 0.5), (3, 1, 0, 0.5)]


def test_tables_without_fitting_lines(spark):
    guests = lines_frame(spark, [("1", "12345", None, 1, "not a date", 1.0, None, "x")])
    for job in (returns_to_sales, repurchase_curve, customer_discounts):
        assert job(guests).collect() == []
    with pytest.raises(Exception, match="invalid invoice_date"):
        repurchase_curve(lines_frame(spark, [("1", "12345", None, 1, "not a date", 1.0, 5, "x")])).collect()
