"""Forecasts from the invoice lines: orders per customer and demand per product.

Both forecasts are tested on a last period that they haven't seen, and the test
errors are stored next to those of the obvious simple guess.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.timeparse import ntz_literal, parse_invoice_time, require_valid_time, whole_days_between
from tillroll.operators.scalars import attach_scalars
from tillroll.plans.purchases import is_cancellation, timed_customer_lines
from tillroll.session import session_is_utc
from tillroll.sources import store
from tillroll.sources.tables import read_invoice_lines

HORIZON_DAYS = 90
# Orders are counted over these last days, besides all time.
RECENT_DAYS = 30, 90, 180, 365
TEST_WEEKS = 4
# Weight of the latest week in a product's smoothed demand.
SMOOTHING = 0.1


def order_history(orders: DataFrame, upto: dt.datetime) -> DataFrame:
    """What a customer's orders up to a time say about the next ones; orders after it are not looked at.

    ``orders`` has one row per customer, invoice and time.
    """
    age = whole_days_between("invoice_ts", ntz_literal(upto))
    known = orders.where(F.col("invoice_ts") <= ntz_literal(upto)).groupBy("customer_id", "invoice_no").agg(F.max("invoice_ts").alias("invoice_ts"), F.min("invoice_ts").alias("first_ts"))
    numbered = F.col("invoice_no").isNotNull()
    counts = [F.log1p(F.count(F.when(numbered & (age < days), 1)).cast("double")).alias(f"orders_{days}") for days in RECENT_DAYS]
    return known.groupBy("customer_id").agg(
        F.log1p(F.count(F.when(numbered, 1)).cast("double")).alias("orders"),
        *counts,
        F.log1p(F.min(age).cast("double")).alias("recency"),
        F.log1p(F.max(whole_days_between("first_ts", ntz_literal(upto))).cast("double")).alias("tenure"),
    )


def orders_after(orders: DataFrame, start: dt.datetime, days: int) -> DataFrame:
    """Distinct invoices per customer in the ``days`` days after ``start``."""
    later = (F.col("invoice_ts") > ntz_literal(start)) & (F.col("invoice_ts") <= ntz_literal(start + dt.timedelta(days=days)))
    seen = orders.where(later & F.col("invoice_no").isNotNull()).select("customer_id", "invoice_no").distinct()
    return seen.groupBy("customer_id").agg(F.count("*").alias("actual_orders"))


def expected_purchases(lines: DataFrame, cutoff: dt.datetime | None = None, days: int = HORIZON_DAYS) -> tuple[DataFrame, DataFrame]:
    """Orders that each customer will place in the ``days`` days after ``cutoff``.

    A Poisson regression learns from the period before: what customers had
    ordered ``days`` days before the cutoff against what they ordered by then.
    Without a cutoff it lies ``days`` days before the latest purchase, so the
    forecast can be compared with what came. Customers without any known orders
    to learn from are expected to order nothing.

    Returns the forecast (``actual_orders`` null where the data end too early)
    and one row with its mean absolute error next to that of expecting the mean.
    """
    orders = store.parked(timed_customer_lines(lines).select("customer_id", "invoice_no", "invoice_ts").distinct(), "orders")
    anchor = orders.agg(F.max("invoice_ts")).first()[0] or dt.datetime(1970, 1, 2)
    cutoff = cutoff or anchor - dt.timedelta(days=days)
    before = cutoff - dt.timedelta(days=days)
    now = order_history(orders, cutoff)
    columns = [c for c in now.columns if c != "customer_id"]
    vectors = VectorAssembler(inputCols=columns, outputCol="features")
    training = store.parked(order_history(orders, before).join(orders_after(orders, before, days), "customer_id", "left").fillna(0, ["actual_orders"]), "order-training")
    if training.where("actual_orders > 0").count() > len(columns):
        fit = GeneralizedLinearRegression(family="poisson", link="log", labelCol="actual_orders", regParam=0.01).fit(vectors.transform(training))
        expected = fit.transform(vectors.transform(now)).select("customer_id", F.col("prediction").alias("expected_orders"))
    else:
        expected = now.select("customer_id", F.lit(0.0).alias("expected_orders"))
    came = expected.join(orders_after(orders, cutoff, days), "customer_id", "left").fillna(0, ["actual_orders"])
    known = F.lit(cutoff + dt.timedelta(days=days) <= anchor)
    forecast = store.parked(came.select(F.col("customer_id").alias("CustomerID"), "expected_orders", F.when(known, F.col("actual_orders")).alias("actual_orders")), "expected-orders")
    return forecast, _errors(forecast, "actual_orders", "expected_orders", forecast.agg(F.avg("actual_orders").alias("simple_guess")))


def _errors(forecast: DataFrame, actual: str, expected: str, simple_guess: DataFrame | None = None) -> DataFrame:
    """Mean absolute errors of the forecast and of ``simple_guess``, a column or a one-row frame."""
    rows = forecast if simple_guess is None else attach_scalars(forecast, simple_guess)
    return rows.agg(F.avg(F.abs(F.col(actual) - F.col(expected))).alias("mean_error"), F.avg(F.abs(F.col(actual) - F.col("simple_guess"))).alias("simple_guess_error"))


def smooth(level: Column, units: Column) -> Column:
    """The level after one more week; -1 before the first one."""
    usual = F.when(level > 0, F.least(units, 10 * level)).otherwise(units)
    return F.when(level < 0, units).otherwise(level + SMOOTHING * (usual - level))


def demand_forecast(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Units of every product in the last four finished weeks and the four weeks after them.

    Demand is smoothed week by week from a product's first sale on, weeks without
    a sale included, and the last level is the forecast. The finished weeks are
    forecast without their own sales. Huge single orders, which say little about
    later weeks, count at most as ten times the level so far.

    Returns the forecast and one row with its mean absolute error, by product over
    the test weeks together, next to that of repeating the week before them.
    """
    parsed = parse_invoice_time("invoice_date", zone_safe=not session_is_utc(lines.sparkSession))
    sold_at = require_valid_time("invoice_date", parsed, F.col("customer_id").isNotNull())
    sales = lines.where((F.col("quantity") > 0) & ~is_cancellation()).select("stock_code", F.trunc(sold_at.cast("date"), "week").alias("week"), "quantity")
    weekly = store.parked(sales.where("week IS NOT NULL").groupBy("stock_code", "week").agg(F.sum("quantity").alias("units")), "weekly-units")
    weekly = attach_scalars(weekly, weekly.agg(F.max("week").alias("unfinished"))).where("week < unfinished")

    first_test = F.date_sub("unfinished", 7 * TEST_WEEKS)
    series = weekly.groupBy("stock_code", "unfinished").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units"), F.min("week").alias("first_week"))

    def level(end: str) -> Column:
        """Smoothed demand over the weeks before ``end``, 0 for products not yet sold by then."""
        weeks = F.expr(f"CASE WHEN first_week < {end} THEN sequence(first_week, date_sub({end}, 7), INTERVAL 7 DAYS) ELSE array() END")
        units = F.transform(weeks, lambda w: F.coalesce(F.col("units")[w], F.lit(0)).cast("double"))
        return F.greatest(F.aggregate(units, F.lit(-1.0), smooth), F.lit(0.0))

    levels = series.withColumn("first_test", first_test).withColumns({"tested": level("first_test"), "coming": level("unfinished")})
    weeks = levels.withColumn("week", F.explode(F.expr(f"sequence(first_test, date_add(unfinished, {7 * (TEST_WEEKS - 1)}), INTERVAL 7 DAYS)")))
    is_test = F.col("week") < F.col("unfinished")
    forecast = weeks.select(
        "stock_code",
        "week",
        F.when(is_test, F.coalesce(F.col("units")[F.col("week")], F.lit(0))).alias("units_sold"),
        F.when(is_test, F.col("tested")).otherwise(F.col("coming")).alias("expected_units"),
        (TEST_WEEKS * F.coalesce(F.col("units")[F.date_sub("first_test", 7)], F.lit(0))).alias("simple_guess"),
    )
    forecast = store.parked(forecast, "demand")
    per_code = forecast.where("units_sold IS NOT NULL").groupBy("stock_code").agg(F.sum("units_sold").alias("sold"), F.sum("expected_units").alias("expected"), F.max("simple_guess").alias("simple_guess"))
    return forecast.drop("simple_guess"), _errors(per_code, "sold", "expected")


def expected_purchases_job(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Expected orders of every customer; stores the errors as ``expected_purchases_quality``."""
    forecast, errors = expected_purchases(read_invoice_lines(spark, tables_dir), cutoff)
    store.replace(errors, "expected_purchases_quality")
    return forecast


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected weekly units of every product; stores the errors as ``demand_forecast_quality``."""
    forecast, errors = demand_forecast(read_invoice_lines(spark, tables_dir))
    store.replace(errors, "demand_forecast_quality")
    return forecast
