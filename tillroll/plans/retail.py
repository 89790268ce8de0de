"""Shop reports from the raw invoice lines.

Returns, the product catalogue, products bought together, countries, monthly
sales, retention and RFM scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import amount_rest, exact_line_amount, money_value
from tillroll.functions.timeparse import parse_invoice_time, require_valid_time
from tillroll.operators.features import customer_features, identified_lines
from tillroll.operators.scalars import attach_scalars
from tillroll.session import fresh_dir, session_is_utc
from tillroll.sources.store import parked
from tillroll.sources.tables import read_invoice_lines


def product_returns(lines: DataFrame) -> DataFrame:
    """Units sold and cancelled per stock code, and cancelled per sold (null when none was sold).

    Invoices whose number starts with ``C`` are cancellations; their
    quantities are negative, so the units count positive here.
    """
    cancelled = F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))
    sums = lines.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(~cancelled, F.col("quantity"))), F.lit(0)).cast("long").alias("units_sold"),
        (-F.coalesce(F.sum(F.when(cancelled, F.col("quantity"))), F.lit(0))).cast("long").alias("units_cancelled"),
    )
    return sums.withColumn("cancellation_rate", F.try_divide(F.col("units_cancelled").cast("double"), F.col("units_sold").cast("double")))


def product_catalog(lines: DataFrame) -> DataFrame:
    """One name per stock code: the description that most of its lines have.

    Case and white space don't tell descriptions apart. On a tie the first in
    code point order is taken; a code without any description has a null name.
    """
    words = F.trim(F.regexp_replace(F.upper("description"), r"(?U)\s+", " "))
    names = lines.groupBy("stock_code", F.nullif(words, F.lit("")).alias("name")).agg(F.count("*").alias("n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))
    return names.groupBy("stock_code").agg(best["name"].alias("product_name"))


def products_bought_together(lines: DataFrame, one_in: int = 100) -> DataFrame:
    """Ordered pairs of products that at least one in ``one_in`` baskets hold, with confidence and lift.

    A basket is what one invoice sells; cancellations sell nothing. Products
    that are too rare by themselves are dropped before pairs are formed. At
    most ``one_in`` times the mean basket size remain, however large the table,
    and so bound the pairs of even the largest invoice.
    """
    spark = lines.sparkSession
    sold = lines.where((F.col("quantity") > 0) & ~F.col("invoice_no").startswith("C")).select("invoice_no", "stock_code").distinct()
    path = fresh_dir(spark, "baskets")
    sold.write.parquet(path)
    sold = spark.read.schema(sold.schema).parquet(path)
    total = sold.groupBy("invoice_no").agg(F.lit(1).alias("one")).agg(F.count("*").alias("baskets"))
    counts = attach_scalars(sold.groupBy("stock_code").agg(F.count("*").alias("holding")), total).where(F.col("holding") * one_in >= F.col("baskets"))
    often = sold.join(counts.select("stock_code"), "stock_code")
    other = often.withColumnRenamed("stock_code", "with_stock_code")
    both = often.join(other, "invoice_no").where("stock_code < with_stock_code").groupBy("stock_code", "with_stock_code").agg(F.count("*").alias("baskets_both"))
    both = both.union(both.select("with_stock_code", "stock_code", "baskets_both"))
    with_counts = counts.select(F.col("stock_code").alias("with_stock_code"), F.col("holding").alias("with_holding"))
    pairs = both.join(counts, "stock_code").join(with_counts, "with_stock_code").where(F.col("baskets_both") * one_in >= F.col("baskets"))
    confidence = F.col("baskets_both") / F.col("holding")
    return pairs.select(
        "stock_code", "with_stock_code", "baskets_both", confidence.alias("confidence"), (confidence / (F.col("with_holding") / F.col("baskets"))).alias("lift")
    )


def sales_by_month(lines: DataFrame, zone_safe: bool = False) -> DataFrame:
    """Net spend, invoices and customers per month, for new and returning customers and guests.

    A customer is new in the month of the first purchase. Lines without a time
    have a null month, where customers count as ``unknown``. An identified line
    with an invalid time fails the job. The lines are read once, into a stored
    table of one row per month, customer and invoice.
    """
    spark = lines.sparkSession
    time = require_valid_time("invoice_date", parse_invoice_time("invoice_date", zone_safe), F.col("customer_id").isNotNull())
    invoices = lines.groupBy(F.trunc(time, "month").alias("month"), "customer_id", "invoice_no").agg(
        F.sum(exact_line_amount()).alias("spend"), F.sum(amount_rest()).alias("rest")
    )
    path = fresh_dir(spark, "monthly-invoices")
    invoices.write.parquet(path)
    invoices = spark.read.schema(invoices.schema).parquet(path)
    known = invoices.where("customer_id is not null")
    first = known.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    buyer = F.when(F.col("month").isNull(), "unknown").when(F.col("month") == F.col("first_month"), "new").otherwise("returning")
    known = known.join(first, "customer_id").withColumn("buyer", buyer).drop("first_month")
    guests = invoices.where("customer_id is null").withColumn("buyer", F.lit("guest"))
    return known.unionByName(guests).groupBy("month", "buyer").agg(
        (money_value(F.sum("spend")) + F.coalesce(F.sum("rest"), F.lit(0.0))).alias("net_spend"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )


def country_summary(lines: DataFrame) -> DataFrame:
    """Net spend, customers and invoices per country, whatever its case and outer blanks.

    A country shows the spelling that most of its lines have. Spark counts the
    distinct customers and invoices on those keys first, so one dominant
    country is spread over all tasks.
    """
    spelling = F.regexp_replace("country", r"(?U)^\s+|\s+$", "")
    named = lines.withColumn("spelling", spelling).withColumn("folded", F.lower("spelling"))
    names = named.groupBy("folded", "spelling").count().groupBy("folded").agg(F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias("country"))
    amount = F.col("quantity").cast("double") * F.col("unit_price")
    sums = named.groupBy("folded").agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("net_spend"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
    )
    return sums.join(names, "folded").select("country", "net_spend", "customers", "invoices")


def cohort_retention(lines: DataFrame, zone_safe: bool = False) -> DataFrame:
    """Per month of first purchase, the customers who buy again each later month.

    Months run up to the latest purchase of any customer; those without a
    returning customer have 0.
    """
    bought = identified_lines(lines, zone_safe).where(F.col("invoice_ts").isNotNull())
    months = parked(bought.select("customer_id", F.trunc("invoice_ts", "month").alias("month")).distinct(), "purchase-months")
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    later = F.round(F.months_between("month", "cohort_month")).cast("int")
    active = (
        months.join(first, "customer_id").groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("active_customers"))
    )
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    span = F.round(F.months_between("last_month", "cohort_month")).cast("int")
    grid = sizes.crossJoin(F.broadcast(months.agg(F.max("month").alias("last_month")))).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("months_later")
    )
    filled = grid.join(active, ["cohort_month", "months_later"], "left").withColumn("active_customers", F.coalesce("active_customers", F.lit(0)).cast("long"))
    return filled.select("cohort_month", "months_later", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def _scores(customers: DataFrame, worse_first: Column, name: str) -> DataFrame:
    """``value`` and its score: 1 + the whole part of 5 x (customers with a worse value) / (all with a value).

    Equal values are counted together, dealt to tasks by range and stored;
    the ranges' totals then place each value without one task sorting all.
    """
    spark = customers.sparkSession
    values = customers.select(worse_first.alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    path = fresh_dir(spark, f"rfm-{name}")
    values.repartitionByRange("value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored.groupBy("range").agg(F.sum("n").alias("total"), F.min("value").alias("low"))  # one row per task
    ranges = ranges.withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0))).withColumn("all", F.sum("total").over(Window.partitionBy()))
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return stored.join(F.broadcast(ranges), "range").select("value", (1 + F.floor(5 * worse / F.col("all"))).cast("int").alias(name))


def rfm_scores(features: DataFrame) -> DataFrame:
    """Quintile scores from 1 (worst) to 5 on recency, frequency and spend, and their cell such as 545.

    Customers with equal values share a score; spend is compared in cents. An
    unknown recency gives no recency score and no cell.
    """
    out = features
    measures = {"r_score": -F.col("RecencyDays"), "f_score": F.col("NumOrders"), "m_score": F.round("TotalSpend", 2)}
    for name, worse_first in measures.items():
        out = out.withColumn("value", worse_first).join(_scores(features, worse_first, name), "value", "left").drop("value")
    cell = F.when(F.col("r_score").isNotNull(), F.concat("r_score", "f_score", "m_score"))
    return out.select("CustomerID", "RecencyDays", "NumOrders", "TotalSpend", *measures, cell.alias("rfm_cell"))


def unusual_lines(lines: DataFrame, times: float = 10.0) -> DataFrame:
    """Lines whose quantity or price is probably mistyped, next to what is usual for the product.

    A value is unusual when it is at least ``times`` the product's median and
    lies beyond three times the spread of its middle half, both as ratios, so a
    product that wholesalers also buy has room for large orders. Prices may be
    unusually low in the same way. Cancellations are judged by their units.
    Service codes, which have no usual price, and zero values are left out. A line
    that is unusual in both ways gives two rows.
    """
    goods = lines.where(F.col("stock_code").rlike("^[0-9]{5}")).withColumns({"units": F.abs(F.col("quantity").cast("double")), "price": F.col("unit_price")})
    quartiles = [F.percentile_approx(F.when(F.col(c) > 0, F.col(c)), [0.25, 0.5, 0.75]).alias(f"usual_{c}") for c in ("units", "price")]
    known = goods.join(goods.groupBy("stock_code").agg(*quartiles), "stock_code")

    def factor(value: str) -> Column:
        """How many times the usual value this one is, null when it is nothing unusual."""
        low, middle, high = (F.col(f"usual_{value}")[i] for i in range(3))
        room = F.greatest(F.pow(high / low, F.lit(3.0)), F.lit(1.0))
        above = F.col(value) >= F.greatest(high * room, times * middle)
        below = (F.lit(value) == "price") & (F.col(value) > 0) & (F.col(value) <= F.least(low / room, middle / times))
        return F.when(above | below, F.col(value) / middle)

    findings = F.array(*[F.struct(F.lit(name).alias("unusual"), F.col(f"usual_{c}")[1].alias("usual_value"), factor(c).alias("times_usual")) for c, name in (("units", "quantity"), ("price", "unit_price"))])
    found = known.select(*lines.columns, F.explode(findings).alias("finding")).where("finding.times_usual IS NOT NULL")
    return found.select(*lines.columns, "finding.*")


def unusual_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines whose quantity or price is probably mistyped."""
    return unusual_lines(read_invoice_lines(spark, tables_dir))


def product_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold, cancelled and the cancellation rate of every stock code."""
    return product_returns(read_invoice_lines(spark, tables_dir))


def product_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean name of every stock code."""
    return product_catalog(read_invoice_lines(spark, tables_dir))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that one basket in a hundred holds."""
    return products_bought_together(read_invoice_lines(spark, tables_dir))


def sales_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales to new customers, returning customers and guests."""
    return sales_by_month(read_invoice_lines(spark, tables_dir), zone_safe=not session_is_utc(spark))


def country_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net spend, customers and invoices of every country."""
    return country_summary(read_invoice_lines(spark, tables_dir))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of every monthly customer cohort."""
    return cohort_retention(read_invoice_lines(spark, tables_dir), zone_safe=not session_is_utc(spark))


def rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores of every customer."""
    return rfm_scores(customer_features(read_invoice_lines(spark, tables_dir), zone_safe=not session_is_utc(spark)))


PRODUCT_RETURNS_SQL = """
WITH s AS (SELECT stock_code,
       coalesce(sum(quantity) FILTER (WHERE coalesce(NOT starts_with(invoice_no, 'C'), true)), 0)::BIGINT AS units_sold,
       (-coalesce(sum(quantity) FILTER (WHERE starts_with(invoice_no, 'C')), 0))::BIGINT AS units_cancelled
  FROM invoice_lines GROUP BY stock_code)
SELECT *, CASE WHEN units_sold <> 0 THEN units_cancelled::DOUBLE / units_sold END AS cancellation_rate FROM s
"""

RFM_SCORES_SQL = """
WITH v AS (SELECT CustomerID, RecencyDays, NumOrders, TotalSpend, round(TotalSpend, 2) AS cents FROM ({features})),
s AS (SELECT *,
       CASE WHEN RecencyDays IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY RecencyDays DESC NULLS LAST) - 1) // count(RecencyDays) OVER () END::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY NumOrders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER ())::INT AS m_score FROM v)
SELECT CustomerID, RecencyDays, NumOrders, TotalSpend, r_score, f_score, m_score,
       CASE WHEN r_score IS NOT NULL THEN concat(r_score, f_score, m_score) END AS rfm_cell FROM s
"""

PRODUCT_CATALOG_SQL = r"""
WITH named AS (SELECT stock_code, nullif(trim(regexp_replace(upper(description), '[\s\x{00A0}]+', ' ', 'g')), '') AS name FROM invoice_lines),
counted AS (SELECT stock_code, name, count(*) AS n FROM named GROUP BY ALL)
SELECT stock_code, first(name ORDER BY name IS NULL, n DESC, name) AS product_name FROM counted GROUP BY stock_code
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH sold AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0 AND NOT starts_with(invoice_no, 'C')),
total AS (SELECT count(DISTINCT invoice_no) AS baskets FROM sold),
held AS (SELECT stock_code, count(*) AS n FROM sold GROUP BY stock_code),
pairs AS (SELECT a.stock_code, b.stock_code AS with_stock_code, count(*) AS baskets_both
          FROM sold a JOIN sold b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL)
SELECT p.stock_code, p.with_stock_code, baskets_both, baskets_both / a.n AS confidence, (baskets_both / a.n) / (b.n / baskets) AS lift
FROM pairs p JOIN held a ON p.stock_code = a.stock_code JOIN held b ON p.with_stock_code = b.stock_code, total
WHERE baskets_both * 100 >= baskets
"""

SALES_BY_MONTH_SQL = """
WITH timed AS (
    SELECT *, CAST(date_trunc('month', CASE WHEN contains(invoice_date, '/') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
                                            ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS month
    FROM invoice_lines
), first AS (SELECT customer_id, min(month) AS first_month FROM timed GROUP BY customer_id),
sales AS (
    SELECT t.*, CASE WHEN t.customer_id IS NULL THEN 'guest' WHEN month IS NULL THEN 'unknown' WHEN month = first_month THEN 'new' ELSE 'returning' END AS buyer
    FROM timed t LEFT JOIN first f ON t.customer_id = f.customer_id
)
SELECT month, buyer, CAST(coalesce(sum(CAST(unit_price AS DECIMAL(18,4)) * CAST(quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS net_spend,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY month, buyer
"""
