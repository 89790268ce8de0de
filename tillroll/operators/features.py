"""Per-customer recency, frequency and spend features from raw invoice lines.

The features answer "how much, how often and how recently did each customer
buy?":

* ``TotalSpend``: sum of quantity × unit price over all the customer's lines,
  repeated lines and negative (cancelled, discounted) amounts included; 0 when
  every amount is NULL.
* ``NumOrders``: distinct non-null invoice numbers, cancellations included.
* ``AvgOrderValue``: TotalSpend / NumOrders, NULL when there are no orders.
* ``RecencyDays``: whole 24-hour periods from the customer's last invoice time
  to the anchor, the latest invoice time of any identified line.

Plan shape. Lines are aggregated in two stages: first per (customer, invoice),
then per customer. The first shuffle is keyed on both columns, so a wholesale
customer with a third of all lines still spreads over every reducer; the
second stage moves one row per invoice and is combined map-side, so the hot
customer reaches its reducer as one partial row per map task. Distinct
invoices are counted exactly by the grouping itself, with no per-customer set
held in memory. The anchor is a one-row global maximum of the per-customer
rows, joined back as a broadcast scalar. Column pruning makes the anchor's
plan differ from the feature plan, so exchange reuse cannot share the line
scan; instead the customer-level rollup (orders of magnitude smaller than the
lines) is persisted, and both branches read it, so lines are scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import amount_rest, exact_line_amount, money_value
from tillroll.functions.timeparse import ntz_literal, parse_invoice_time, require_valid_time, whole_days_between
from tillroll.operators.scalars import attach_scalars
from tillroll.sources.tables import RAW_LINE_COLUMNS, require_columns


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer; guest sales have no customer_id."""
    return lines.where(F.col("customer_id").isNotNull())


def with_line_amount(lines: DataFrame, name: str = "line_amount") -> DataFrame:
    """Lines plus quantity × unit price as a double; negatives stay negative."""
    return lines.withColumn(name, F.col("quantity").cast("double") * F.col("unit_price").cast("double"))


def identified_lines(lines: DataFrame, zone_safe: bool = False) -> DataFrame:
    """Lines that carry a customer, with parsed ``invoice_ts`` and exact ``amount`` (1/10,000 units).

    Anonymous lines are dropped first, so their time text never matters. An
    identified line whose time text is present but invalid fails the job.
    """
    require_columns(lines, RAW_LINE_COLUMNS)
    parsed = parse_invoice_time(F.col("invoice_date"), zone_safe)
    return drop_anonymous(lines).select(
        F.col("customer_id"),
        F.col("invoice_no"),
        require_valid_time("invoice_date", parsed, F.col("customer_id").isNotNull()).alias("invoice_ts"),
        exact_line_amount("quantity", "unit_price").alias("amount"),
        amount_rest("quantity", "unit_price").alias("rest"),
    )


def invoice_rollup(identified: DataFrame) -> DataFrame:
    """One row per (customer, invoice): exact spend, last time and line count.

    Lines without an invoice number form one group per customer; their spend
    counts, but the group is not an order.
    """
    return identified.groupBy("customer_id", "invoice_no").agg(
        F.sum("amount").alias("spend"),
        F.sum("rest").alias("rest"),
        F.max("invoice_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
    )


def customer_rollup(invoices: DataFrame) -> DataFrame:
    """One row per customer from the invoice rollup: spend, orders, last time."""
    return invoices.groupBy("customer_id").agg(
        F.sum("spend").alias("spend"),
        F.sum("rest").alias("rest"),
        F.count("invoice_no").alias("orders"),
        F.max("last_ts").alias("last_ts"),
    )


def anchor_of(customers: DataFrame, column: str = "last_ts") -> DataFrame:
    """One-row frame holding the latest time over all customers, as ``anchor``."""
    return customers.agg(F.max(column).alias("anchor"))


def finish_features(customers: DataFrame, anchor: DataFrame | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn per-customer rollup rows (spend, rest, orders, last_ts) into feature columns.

    ``anchor`` is a one-row frame with column ``anchor`` or a literal column;
    ``keep`` names further columns (``anchor`` included) to carry along.
    """
    if isinstance(anchor, DataFrame):
        with_anchor = attach_scalars(customers, anchor.select("anchor"))
        anchor_col = F.col("anchor")
    else:
        with_anchor = customers
        anchor_col = anchor
    total = money_value("spend") + F.coalesce("rest", F.lit(0.0))
    orders = F.col("orders").cast("long")
    return with_anchor.select(
        F.col("customer_id").alias("CustomerID"),
        total.alias("TotalSpend"),
        orders.alias("NumOrders"),
        F.try_divide(total, orders.cast("double")).alias("AvgOrderValue"),
        whole_days_between(F.col("last_ts"), anchor_col).alias("RecencyDays"),
        *keep,
    )


def customer_features(
    lines: DataFrame,
    zone_safe: bool = False,
    storage_level: StorageLevel | None = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Raw invoice lines to one feature row per customer (see module docstring).

    ``storage_level`` persists the customer rollup that the anchor and the
    features both read; pass None to recompute it instead.
    """
    customers = customer_rollup(invoice_rollup(identified_lines(lines, zone_safe)))
    if storage_level is not None:
        customers = customers.persist(storage_level)
    return finish_features(customers, anchor_of(customers))


def recency_anchor(lines: DataFrame, zone_safe: bool = False) -> DataFrame:
    """The recency anchor and the number of identified lines, as one row.

    Anonymous lines never move the anchor, whatever their time text; NULL
    times are skipped.
    """
    return identified_lines(lines, zone_safe).agg(
        F.max("invoice_ts").alias("anchor"),
        F.count(F.lit(1)).alias("identified_lines"),
    )


def customer_recency(lines: DataFrame, zone_safe: bool = False) -> DataFrame:
    """Per customer: last purchase time, the global anchor and whole days between."""
    last = (
        identified_lines(lines, zone_safe)
        .groupBy("customer_id")
        .agg(F.max("invoice_ts").alias("last_ts"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return attach_scalars(last, anchor_of(last)).select(
        F.col("customer_id").alias("CustomerID"),
        F.col("last_ts").alias("last_purchase"),
        F.col("anchor"),
        whole_days_between("last_ts", "anchor").alias("RecencyDays"),
    )


def features_as_of(lines: DataFrame, cutoff: dt.datetime | str, zone_safe: bool = False) -> DataFrame:
    """Features from only the lines invoiced at or before ``cutoff``, anchored at it.

    Every identified line is still checked for valid time text. Customers
    without a line up to the cutoff get no row; recency is never negative.
    """
    cut = ntz_literal(cutoff)
    lines_upto = identified_lines(lines, zone_safe).where(F.col("invoice_ts") <= cut)
    customers = customer_rollup(invoice_rollup(lines_upto))
    return finish_features(customers, cut)


def timed_rollup(lines: DataFrame, zone_safe: bool = False) -> DataFrame:
    """One row per (customer, invoice, invoice time) with its exact ``amount``.

    Lines of one invoice normally share one time, so this is about as small
    as the invoice rollup, yet any later cut by invoice time stays exact. It
    lets a job find the anchor and then cut at a time derived from it with a
    single scan of the lines.
    """
    return (
        identified_lines(lines, zone_safe)
        .groupBy("customer_id", "invoice_no", "invoice_ts")
        .agg(F.sum("amount").alias("amount"), F.sum("rest").alias("rest"))
    )


def features_upto(timed: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Features as of ``cutoff`` from a :func:`timed_rollup`; same result as :func:`features_as_of`."""
    cut = ntz_literal(cutoff)
    customers = customer_rollup(invoice_rollup(timed.where(F.col("invoice_ts") <= cut)))
    return finish_features(customers, cut)


def approx_order_counts(lines: DataFrame, log_size: int = 14) -> DataFrame:
    """Per customer, an estimate of distinct invoices.

    One HyperLogLog sketch of 2^``log_size`` registers per customer, built in a
    single map-side combined pass. Repeated lines never change a value, and a
    customer without invoice numbers gets 0.
    """
    require_columns(lines, RAW_LINE_COLUMNS)
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", F.lit(log_size)))
    counts = drop_anonymous(lines).groupBy(F.col("customer_id").alias("CustomerID"))
    return counts.agg(F.coalesce(sketch, F.lit(0)).cast("long").alias("approx_num_orders"))


def line_amounts(lines: DataFrame) -> DataFrame:
    """Every line's amount, quantity × unit price, unrounded; NULL when either is NULL."""
    return with_line_amount(lines).select("invoice_no", "stock_code", "customer_id", "line_amount")


# Features of every customer, as DuckDB SQL over the raw invoice_lines table:
# same parsing, exact decimal spend, whole-day recency from epoch microseconds.
CUSTOMER_FEATURES_SQL = """
WITH parsed AS (
    SELECT customer_id, invoice_no,
           CAST(unit_price AS DECIMAL(18,4)) * CAST(quantity AS DECIMAL(20,0)) AS amount,
           CASE WHEN contains(invoice_date, '/')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM invoice_lines WHERE customer_id IS NOT NULL
), cust AS (
    SELECT customer_id, sum(amount) AS spend, count(DISTINCT invoice_no) AS orders, max(ts) AS last_ts
    FROM parsed GROUP BY customer_id
), anchor AS (SELECT max(last_ts) AS anchor FROM cust)
SELECT customer_id AS CustomerID,
       CAST(coalesce(spend, 0) AS DOUBLE) AS TotalSpend,
       CAST(orders AS BIGINT) AS NumOrders,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(coalesce(spend, 0) AS DOUBLE) / orders END AS AvgOrderValue,
       CAST(floor((epoch_us(anchor) - epoch_us(last_ts)) / 86400000000) AS INTEGER) AS RecencyDays
FROM cust, anchor
"""
