"""Customer features kept current from invoice lines that arrive over time.

As a stream, each micro-batch adds one partition to a table of invoice totals
that belongs to the stream, so an invoice spread over several micro-batches is
one order and old lines are never read again. RecencyDays counts from the latest
invoice time seen so far and so changes for every customer as new lines arrive:
each micro-batch replaces the stored features as a whole, in one step. A
micro-batch that is replayed after a stop finds its partition and adds nothing.

As scheduled runs, each run adds one partition to a table of invoice totals,
named for the run's cutoff. That partition holds only what the lines received
since the last cutoff add, and appears in one step; a repeated run finds it and
adds nothing. Features come from the invoice totals, never from old lines.

Both end with the features of a full rebuild. Late lines count whenever they
arrive; repeated lines count each time, as in a rebuild.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.timeparse import ntz_literal
from tillroll.operators.features import anchor_of, customer_rollup, finish_features, identified_lines, invoice_rollup
from tillroll.session import plan_by_size, session_is_utc
from tillroll.sources import store
from tillroll.sources.tables import FEATURES_SCHEMA, read_invoice_lines

# Text form of a run's cutoff: sorts like the time and needs no escaping in a partition name.
CUTOFF_FORMAT = "%Y%m%dT%H%M%S%f"


def start_feature_stream(lines_stream: DataFrame, features_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``features_table`` current.

    An identified line with invalid time text stops it with an error. After a
    stop the catalog must still have the stream's table of invoice totals.
    """

    spark = lines_stream.sparkSession

    def refresh(lines: DataFrame, batch_id: int) -> None:
        plan_by_size(lines)
        own = lines.sparkSession  # the stream runs in a session of its own
        totals_table = "invoice_totals_" + own.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "_")
        if batch_id > 0 and not own.catalog.tableExists(totals_table):
            raise ValueError(f"{totals_table} is missing, which has what the stream counted before")
        totals = invoice_rollup(identified_lines(lines, zone_safe=not session_is_utc(own)))
        store.add_partition(totals, totals_table, "batch", str(batch_id))
        replace_features(own.table(totals_table), features_table)
        spark.catalog.refreshTable(features_table)

    writer = lines_stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def add_invoice_totals(lines: DataFrame, totals_table: str, cutoff: dt.datetime) -> DataFrame:
    """Add what the lines received after the last run's cutoff and up to ``cutoff`` add per invoice.

    Adds nothing when a run up to ``cutoff`` or later is already there.
    Returns the table of invoice totals, one row per customer, invoice and run.
    """
    spark = lines.sparkSession
    received = F.col("received_at")
    this_run, last_run = cutoff.strftime(CUTOFF_FORMAT), max(store.partitions(spark, totals_table), default=None)
    if last_run is None or this_run > last_run:
        new = received <= ntz_literal(cutoff)
        if last_run is not None:
            new = new & (received > ntz_literal(dt.datetime.strptime(last_run, CUTOFF_FORMAT)))
        totals = invoice_rollup(identified_lines(lines.where(new), zone_safe=not session_is_utc(spark)))
        store.add_partition(totals, totals_table, "cutoff", this_run)
    return spark.table(totals_table)


def replace_features(totals: DataFrame, features_table: str) -> DataFrame:
    """Replace the stored features by those of all invoice totals."""
    invoices = totals.groupBy("customer_id", "invoice_no").agg(
        F.sum("spend").alias("spend"), F.sum("rest").alias("rest"), F.max("last_ts").alias("last_ts")
    )
    customers = store.parked(customer_rollup(invoices), "customer-totals")
    return store.replace(finish_features(customers, anchor_of(customers)), features_table, FEATURES_SCHEMA)


def refresh_features(lines: DataFrame, totals_table: str, features_table: str, cutoff: dt.datetime) -> DataFrame:
    """One scheduled run: count the lines received up to ``cutoff`` and replace the stored features."""
    return replace_features(add_invoice_totals(lines, totals_table, cutoff), features_table)


def run_cutoffs(lines: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` evenly spaced receive-time cutoffs, the last at the latest received_at."""
    r = lines.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


def incremental_features_refresh_job(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    """Refresh stored features in ``runs`` receive-time runs over the raw lines.

    The last run's cutoff is the greatest received_at, so the stored features
    end up equal to a full rebuild. Starts from no invoice totals.
    """
    totals_table = f"invoice_totals_{uuid.uuid4().hex}"
    lines = read_invoice_lines(spark, tables_dir)
    for cutoff in run_cutoffs(lines, runs):
        features = refresh_features(lines, totals_table, "refreshed_features", cutoff)
    return features
