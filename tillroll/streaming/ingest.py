"""Streaming ingest of raw invoice lines into the typed line table.

Every line is parsed and written once, by Spark's own file sink, which records
the files of each finished micro-batch: after a stop or a failure the query
resumes from its checkpoint and readers see each line exactly once. Each line
carries its time status (valid, missing, invalid), by which the quarantine finds
the invalid ones; folders by status would need every line sorted before it is
written. No watermark is set, so no line is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.ingest import INGESTED_LINES_SCHEMA, INVALID, parse_lines, quarantined_lines, typed_lines, with_time_status
from tillroll.session import session_is_utc


def start_ingest_stream(lines_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest into ``out_dir``; progress is checkpointed at ``checkpoint``."""
    ingested = with_time_status(parse_lines(lines_stream, zone_safe=not session_is_utc(lines_stream.sparkSession)))
    writer = ingested.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def read_typed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed line table written so far."""
    return typed_lines(spark.read.schema(INGESTED_LINES_SCHEMA).parquet(out_dir))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined raw lines written so far."""
    return quarantined_lines(spark.read.schema(INGESTED_LINES_SCHEMA).parquet(out_dir).where(F.col("time_status") == INVALID))
