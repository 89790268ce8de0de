"""Applying segment updates that arrive as a stream to the stored segment table.

A table that belongs to the stream holds every customer's latest update so far,
so an older row that arrives later never wins. Each micro-batch first brings that
table up to date, then merges the latest updates of its own customers into the
stored segments; both tables are replaced in one step. Doing either again changes
nothing, so a micro-batch that is replayed after a stop does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.merge import latest_updates, merge_segments, newer_of
from tillroll.session import plan_by_size
from tillroll.sources import store


def start_segment_stream(updates_stream: DataFrame, segments_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the stored segment table current.

    After a stop the catalog must still have the stream's table of latest updates.
    """

    spark = updates_stream.sparkSession

    def merge(updates: DataFrame, batch_id: int) -> None:
        plan_by_size(updates)
        own = updates.sparkSession  # the stream runs in a session of its own
        latest_table = "latest_updates_" + own.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "_")
        if batch_id > 0 and not own.catalog.tableExists(latest_table):
            raise ValueError(f"{latest_table} is missing, which has the latest updates that the stream read before")
        store.create(own, latest_table, updates.schema)
        latest = store.replace(newer_of(own.table(latest_table), updates), latest_table)
        changed = latest.join(updates.select("customer_id").distinct(), "customer_id", "left_semi")
        store.replace(merge_segments(own.table(segments_table), changed), segments_table)
        spark.catalog.refreshTable(segments_table)

    writer = updates_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
