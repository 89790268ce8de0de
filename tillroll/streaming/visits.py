"""Shopping visits from invoice lines that arrive over time.

A shop may book one purchase as several invoices within a few hours. A visit
joins them: it goes on as long as a customer's next line follows within a gap.

Each micro-batch adds one partition with what its own lines bring per customer,
time and invoice to a table of orders; old lines are never read again. Visits
are computed from that table, so a line counts however late it arrives, and may
extend a visit or join two. A partition is named for its stream and micro-batch
and appears in one step: a micro-batch that is replayed after a stop finds it and
adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import money_value
from tillroll.operators.features import identified_lines
from tillroll.session import plan_by_size, session_is_utc
from tillroll.sources import store

VISIT_GAP = dt.timedelta(hours=4)


def timed_orders(lines: DataFrame) -> DataFrame:
    """Exact spend per customer, invoice time and invoice; lines without a time are left out."""
    known = identified_lines(lines, zone_safe=not session_is_utc(lines.sparkSession)).where("invoice_ts IS NOT NULL")
    return known.groupBy("customer_id", "invoice_ts", "invoice_no").agg(F.sum("amount").alias("spend"), F.sum("rest").alias("rest"))


def start_visit_stream(lines_stream: DataFrame, orders_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds arriving lines to ``orders_table``.

    An identified line with invalid time text stops it with an error.
    """

    def add(lines: DataFrame, batch_id: int) -> None:
        plan_by_size(lines)
        stream_id = lines.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        store.add_partition(timed_orders(lines), orders_table, "batch", f"{stream_id}-{batch_id}")

    writer = lines_stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def shopping_visits(orders: DataFrame, gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """One row per visit from :func:`timed_orders` rows: its times, distinct invoices and net spend.

    Each line of a visit follows the one before by less than ``gap``. Only a
    customer's distinct times are put in order, which the time span bounds however
    much the customer buys; orders then find their visit by customer and time.
    """
    in_order = Window.partitionBy("customer_id").orderBy("invoice_ts")
    times = orders.select("customer_id", "invoice_ts").distinct().withColumn("before", F.lag("invoice_ts").over(in_order))
    goes_on = F.col("invoice_ts") - F.col("before") < F.lit(gap)
    starts = times.withColumn("visit_start", F.when(goes_on, None).otherwise(F.col("invoice_ts")))
    starts = starts.withColumn("visit_start", F.last("visit_start", ignorenulls=True).over(in_order)).drop("before")
    invoices = (
        orders.join(starts, ["customer_id", "invoice_ts"])
        .groupBy("customer_id", "visit_start", "invoice_no")
        .agg(F.max("invoice_ts").alias("last_ts"), F.sum("spend").alias("spend"), F.sum("rest").alias("rest"))
    )
    return invoices.groupBy(F.col("customer_id").alias("CustomerID"), "visit_start").agg(
        F.max("last_ts").alias("visit_end"),
        F.count("invoice_no").alias("invoices"),
        (money_value(F.sum("spend")) + F.coalesce(F.sum("rest"), F.lit(0.0))).alias("net_spend"),
    )


# Shopping visits over the whole table at once, as DuckDB SQL.
SHOPPING_VISITS_SQL = """
WITH timed AS (
    SELECT customer_id, invoice_no, quantity * CAST(unit_price AS DECIMAL(18, 4)) AS amount,
           CASE WHEN contains(invoice_date, '/') THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
           ELSE try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM invoice_lines WHERE customer_id IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) < INTERVAL 4 HOURS THEN 0 ELSE 1 END AS opens
    FROM timed WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY ts) AS visit FROM marked
)
SELECT customer_id AS CustomerID, min(ts) AS visit_start, max(ts) AS visit_end,
       count(DISTINCT invoice_no) AS invoices, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS net_spend
FROM numbered GROUP BY customer_id, visit
"""
