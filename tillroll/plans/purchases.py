"""What customers do after they have bought: return goods, come back, look for discounts.

All jobs read the raw invoice lines. A sale is a line with a positive quantity
on an invoice that is no cancellation; a return is a line with a negative
quantity on a cancellation (an invoice number that starts with ``C``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.timeparse import parse_invoice_time, require_valid_time, whole_days_between
from tillroll.operators.features import drop_anonymous
from tillroll.operators.scalars import attach_scalars
from tillroll.session import session_is_utc
from tillroll.sources.store import parked
from tillroll.sources.tables import read_invoice_lines


def is_cancellation() -> Column:
    """True for lines of an invoice that cancels an earlier one."""
    return F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))


def timed_customer_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer and a time, with ``invoice_ts``; invalid time text fails the job."""
    parsed = parse_invoice_time("invoice_date", zone_safe=not session_is_utc(lines.sparkSession))
    known = drop_anonymous(lines).withColumn("invoice_ts", require_valid_time("invoice_date", parsed, F.col("customer_id").isNotNull()))
    return known.where(F.col("invoice_ts").isNotNull())


def returns_to_sales(lines: DataFrame) -> DataFrame:
    """Match every returned unit to the oldest unit sold before it that no earlier return took.

    Per customer and product, units are numbered in the order in which they are
    sold and in which they come back. Without returns that precede their sale,
    the n-th returned unit is the n-th sold one. A return that finds too few sold
    units leaves the rest unmatched and takes none of the later sales, so what
    returns have taken by then, not what they brought back, numbers the next ones.

    One row per return and sale that share units, and one for what is left over,
    with a null sale. Rows of one customer and product are ordered by a window, so
    no pairs are formed but the matching ones.
    """
    key = ["customer_id", "stock_code"]
    kind = F.when(is_cancellation() & (F.col("quantity") < 0), -1).when(~is_cancellation() & (F.col("quantity") > 0), 1)
    events = (
        timed_customer_lines(lines)
        .withColumn("kind", kind)
        .where("kind IS NOT NULL")
        .groupBy(*key, "invoice_no", "invoice_ts", "kind")
        .agg(F.abs(F.sum("quantity")).alias("units"))
    )
    # Products without returns need no matching.
    returned = events.where("kind = -1").select(*key).distinct()
    events = parked(events.join(returned, key, "left_semi"), "sales-and-returns")

    in_order = Window.partitionBy(*key).orderBy("invoice_ts", F.desc("kind"), F.col("invoice_no").asc_nulls_last())
    sold = F.sum(F.when(F.col("kind") == 1, F.col("units")).otherwise(0)).over(in_order)
    back = F.sum(F.when(F.col("kind") == -1, F.col("units")).otherwise(0)).over(in_order)
    # Units that had to stay unmatched by now: the largest excess of returns over sales so far.
    unmatched = F.greatest(F.max(F.col("back") - F.col("sold")).over(in_order), F.lit(0))
    events = events.withColumns({"sold": sold, "back": back}).withColumn("unmatched", unmatched)
    before = F.coalesce(F.lag("unmatched").over(in_order), F.lit(0))
    events = events.withColumn("left_over", F.when(F.col("kind") == -1, F.col("unmatched") - before).otherwise(0))

    sales = events.where("kind = 1").select(*key, F.col("invoice_no").alias("sale_invoice"), F.col("invoice_ts").alias("sold_at"), (F.col("sold") - F.col("units")).alias("sale_from"), F.col("sold").alias("sale_to"))
    returns = events.where("kind = -1").select(
        *key,
        F.col("invoice_no").alias("return_invoice"),
        F.col("invoice_ts").alias("returned_at"),
        "left_over",
        (F.col("back") - F.col("unmatched") - F.col("units") + F.col("left_over")).alias("return_from"),
        (F.col("back") - F.col("unmatched")).alias("return_to"),
    )
    return _overlaps(sales, returns, key)


def _overlaps(sales: DataFrame, returns: DataFrame, key: list[str]) -> DataFrame:
    """Rows of returns and sales whose ranges of units overlap, and the units left over.

    Both sides tile the same line of units in order, so a merge of their borders
    gives every overlap: between two neighbouring borders lies one return and one sale.
    """
    sale = F.struct("sale_invoice", "sold_at", "sale_to")
    back = F.struct("return_invoice", "returned_at", "return_to")
    borders = sales.select(*key, F.col("sale_from").alias("unit"), sale.alias("sale"), F.lit(None).alias("back")).union(
        returns.where("return_to > return_from").select(*key, F.col("return_from").alias("unit"), F.lit(None).alias("sale"), back.alias("back"))
    )
    so_far = Window.partitionBy(*key).orderBy("unit").rangeBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy(*key).orderBy("unit")
    spans = borders.groupBy(*key, "unit").agg(F.max("sale").alias("sale"), F.max("back").alias("back"))
    spans = spans.withColumns({"sale": F.last("sale", ignorenulls=True).over(so_far), "back": F.last("back", ignorenulls=True).over(so_far), "next": F.lead("unit").over(ordered)})
    units = F.least("sale.sale_to", "back.return_to", "next") - F.col("unit")
    matched = spans.withColumn("units", units).where("units > 0 AND sale IS NOT NULL AND back IS NOT NULL").select(*key, "back.return_invoice", "back.returned_at", "sale.sale_invoice", "sale.sold_at", "units")
    rest = returns.where("left_over > 0").select(*key, "return_invoice", "returned_at", F.lit(None).cast("string").alias("sale_invoice"), F.lit(None).cast("timestamp_ntz").alias("sold_at"), F.col("left_over").alias("units"))
    return matched.union(rest).select(
        F.col("customer_id").alias("CustomerID"), "stock_code", "return_invoice", "returned_at", "sale_invoice", "sold_at", "units", whole_days_between("sold_at", "returned_at").alias("days_kept")
    )


def repurchase_curve(lines: DataFrame) -> DataFrame:
    """How long customers wait before they buy again, as a Kaplan-Meier curve by whole days.

    Every purchase starts a wait that ends at the customer's next purchase. The
    wait after the last one is still open when the data ends; it counts for as
    long as it is known to have lasted, so recent customers don't look lost.
    ``share_waiting`` is the share that hasn't bought again after so many days.
    """
    purchases = parked(timed_customer_lines(lines).select("customer_id", "invoice_ts").distinct(), "purchases")
    following = F.lead("invoice_ts").over(Window.partitionBy("customer_id").orderBy("invoice_ts"))
    waits = attach_scalars(purchases.withColumn("next_ts", following), purchases.agg(F.max("invoice_ts").alias("anchor")))
    days = whole_days_between("invoice_ts", F.coalesce("next_ts", "anchor"))
    # From here on there is one row per number of days, which the time span of the data bounds.
    per_day = waits.groupBy(days.alias("days")).agg(F.count("*").alias("ended"), F.count("next_ts").alias("bought_again"))
    every_day = per_day.agg(F.max("days").alias("longest")).where("longest IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "longest")).alias("days"))
    from_here = Window.orderBy(F.desc("days"))
    curve = every_day.join(per_day, "days", "left").fillna(0).withColumn("waiting", F.sum("ended").over(from_here))
    stayed = F.product(1 - F.col("bought_again") / F.col("waiting")).over(Window.orderBy("days"))
    return curve.select("days", "waiting", "bought_again", stayed.alias("share_waiting"))


def customer_discounts(lines: DataFrame) -> DataFrame:
    """What each customer paid next to the products' usual prices at the time.

    A product's usual price in a month is the one that most of its sales had (on
    a tie the highest). Each sale is compared with that of the latest earlier
    month with any. ``paid_share`` is below 1 for customers who pay less than usual.
    """
    parsed = parse_invoice_time("invoice_date", zone_safe=not session_is_utc(lines.sparkSession))
    month = F.trunc(require_valid_time("invoice_date", parsed, F.col("customer_id").isNotNull()).cast("date"), "month")
    sold = (F.col("quantity") > 0) & (F.col("unit_price") >= 0) & ~is_cancellation() & F.col("stock_code").rlike("^[0-9]{5}")
    sales = lines.where(sold).select("customer_id", "stock_code", "quantity", "unit_price", month.alias("month")).where("month IS NOT NULL")
    # One row per product, month and price: as many as a price list has, however many sales there are.
    prices = sales.where("unit_price > 0").groupBy("stock_code", "month", "unit_price").agg(F.count("*").alias("n"))
    usual = parked(prices.groupBy("stock_code", "month").agg(F.max(F.struct("n", "unit_price"))["unit_price"].alias("price")), "usual-prices")
    paid = sales.where("customer_id IS NOT NULL").groupBy("customer_id", "stock_code", "month")
    paid = paid.agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("paid"))
    # The latest earlier price of every month in which the product sold.
    months = sales.select("stock_code", "month").distinct().join(usual, ["stock_code", "month"], "left")
    earlier = Window.partitionBy("stock_code").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("usual_price", F.last("price", ignorenulls=True).over(earlier)).where("usual_price IS NOT NULL")
    compared = paid.join(months.select("stock_code", "month", "usual_price"), ["stock_code", "month"])
    totals = compared.groupBy(F.col("customer_id").alias("CustomerID")).agg(F.sum(F.col("units") * F.col("usual_price")).alias("usual_value"), F.sum("paid").alias("paid_value"))
    return totals.withColumn("paid_share", F.col("paid_value") / F.col("usual_value"))


def returns_to_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and the sales they came from."""
    return returns_to_sales(read_invoice_lines(spark, tables_dir))


def repurchase_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of purchases not yet followed by another, by days since."""
    return repurchase_curve(read_invoice_lines(spark, tables_dir))


def customer_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and usual value of each customer's purchases."""
    return customer_discounts(read_invoice_lines(spark, tables_dir))


# The share of purchases not yet followed by another, by days since, as DuckDB SQL.
REPURCHASE_CURVE_SQL = """
WITH purchases AS (
    SELECT DISTINCT customer_id, CASE WHEN contains(invoice_date, '/') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
           ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM invoice_lines WHERE customer_id IS NOT NULL
), waits AS (
    SELECT lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS next_ts, ts, max(ts) OVER () AS anchor
    FROM purchases WHERE ts IS NOT NULL
), spans AS (
    SELECT CAST(floor((epoch_us(coalesce(next_ts, anchor)) - epoch_us(ts)) / 86400000000) AS INTEGER) AS days, next_ts FROM waits
), curve AS (
    SELECT CAST(d AS INTEGER) AS days, (SELECT count(*) FROM spans WHERE spans.days >= d) AS waiting,
           (SELECT count(next_ts) FROM spans WHERE spans.days = d) AS bought_again
    FROM (SELECT unnest(range(0, (SELECT max(days) + 1 FROM spans))) AS d)
)
SELECT days, waiting, bought_again, product(1 - bought_again / waiting) OVER (ORDER BY days) AS share_waiting FROM curve
"""

# Paid and usual value of each customer's purchases, as DuckDB SQL.
CUSTOMER_DISCOUNTS_SQL = """
WITH sales AS (
    SELECT *, date_trunc('month', CASE WHEN contains(invoice_date, '/') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
           ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END) AS month
    FROM invoice_lines
    WHERE quantity > 0 AND unit_price >= 0 AND (invoice_no IS NULL OR invoice_no NOT LIKE 'C%')
      AND regexp_matches(stock_code, '^[0-9]{5}')
), usual AS (
    SELECT stock_code, month, first(unit_price ORDER BY n DESC, unit_price DESC) AS price
    FROM (SELECT stock_code, month, unit_price, count(*) AS n FROM sales WHERE unit_price > 0 AND month IS NOT NULL GROUP BY ALL)
    GROUP BY stock_code, month
), compared AS (
    SELECT s.customer_id, s.quantity, s.unit_price, u.price
    FROM sales s ASOF JOIN usual u ON s.stock_code = u.stock_code AND s.month > u.month
    WHERE s.customer_id IS NOT NULL
)
SELECT customer_id AS CustomerID, sum(quantity * price) AS usual_value, sum(quantity * unit_price) AS paid_value,
       sum(quantity * unit_price) / sum(quantity * price) AS paid_share
FROM compared GROUP BY customer_id
"""
