import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows, rows_of
from tillroll.operators.features import customer_features
from tillroll.operators.ingest import parse_lines, typed_lines
from tillroll.sources import store
from tillroll.sources.tables import INVOICE_LINES_SCHEMA, SEGMENT_UPDATES_SCHEMA, SEGMENTS_SCHEMA, read_invoice_lines
from tillroll.streaming import features as sf
from tillroll.streaming import ingest as si
from tillroll.streaming import segments as ss


def land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` landing folders in received_at order."""
    lo, hi = df.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / parts
    for i in range(parts):
        start, end = lo + step * i, lo + step * (i + 1)
        part = df.where((F.col("received_at") >= start) & ((F.col("received_at") < end) if i < parts - 1 else F.lit(True)))
        part.write.parquet(f"{folder}/part-{i:03d}")


def run_in_two_parts(spark, rows, scratch, start, schema=INVOICE_LINES_SCHEMA):
    """Land half of ``rows``, run the stream until it has read them, land the rest and run it again."""
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    land(spark, rows, staging, 4)
    for parts in ((0, 1), (2, 3)):
        for i in parts:
            spark.read.schema(schema).parquet(f"{staging}/part-{i:03d}").write.parquet(f"{landing}/part-{i:03d}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        start(stream, f"{scratch}/checkpoint").awaitTermination()


def test_incremental_runs_equal_full_rebuild(spark, sf0001):
    lines = read_invoice_lines(spark, sf0001)
    cutoffs = sf.run_cutoffs(lines, 3)
    for cut in cutoffs:
        before = rows_of(sf.refresh_features(lines, "run_totals", "run_features", cut))
    assert before == rows_of(customer_features(lines))
    # Repeated runs count no line twice, nor does a run of an earlier cutoff.
    for cut in (cutoffs[-1], cutoffs[1]):
        assert rows_of(sf.refresh_features(lines, "run_totals", "run_features", cut)) == before
    assert spark.sql("SHOW PARTITIONS run_totals").count() == 3


def test_run_without_new_lines_is_remembered(spark, sf0001):
    lines = read_invoice_lines(spark, sf0001)
    lo, hi = sf.run_cutoffs(lines, 2)
    early = lines.where(F.col("received_at") <= F.lit(lo))
    first = rows_of(sf.refresh_features(early, "quiet_totals", "quiet_features", lo))
    assert rows_of(sf.refresh_features(early, "quiet_totals", "quiet_features", hi)) == first
    assert spark.sql("SHOW PARTITIONS quiet_totals").count() == 2


def test_feature_stream_resumes_after_stop(spark, sf0001, scratch):
    lines = read_invoice_lines(spark, sf0001)
    run_in_two_parts(spark, lines, scratch, lambda stream, ck: sf.start_feature_stream(stream, "live_features", ck))
    assert rows_of(spark.table("live_features")) == rows_of(customer_features(lines))
    # A small table is one file, not one for every shuffle partition.
    assert len(spark.table("live_features").inputFiles()) == 1


def test_invalid_time_stops_the_feature_stream(spark, sf0001, scratch):
    lines = read_invoice_lines(spark, sf0001)
    run_in_two_parts(spark, lines, scratch, lambda stream, ck: sf.start_feature_stream(stream, "kept_features", ck))
    before = rows_of(spark.table("kept_features"))
    # A made-up identified line whose time text is not a time.
    bad = lines.limit(1).withColumn("invoice_date", F.lit("31/31/2024 99:99")).withColumn("customer_id", F.lit(1).cast("long"))
    bad.write.parquet(f"{scratch}/landing/part-bad")
    stream = spark.readStream.schema(INVOICE_LINES_SCHEMA).parquet(f"{scratch}/landing/*")
    with pytest.raises(Exception, match="invalid invoice_date"):
        sf.start_feature_stream(stream, "kept_features", f"{scratch}/checkpoint").awaitTermination()
    assert rows_of(spark.table("kept_features")) == before


def test_ingest_stream_writes_each_line_once(spark, sf0001, scratch):
    lines = read_invoice_lines(spark, sf0001)
    out = f"{scratch}/out"
    run_in_two_parts(spark, lines, scratch, lambda stream, ck: si.start_ingest_stream(stream, out, ck))
    assert rows_of(si.read_typed(spark, out)) == rows_of(typed_lines(parse_lines(lines)))
    bad, _ = duck_rows(
        sf0001,
        "SELECT count(*) FROM invoice_lines WHERE invoice_date IS NOT NULL "
        "AND try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NULL "
        "AND try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NULL",
    )
    assert si.read_quarantine(spark, out).count() == bad[0][0] > 0


def test_ingest_stream_writes_lines_of_every_time_status_without_sorting_them(spark, scratch):
    # Made-up lines: a valid, a missing and an invalid time.
    times = ("3/5/2023 8:22", None, "31/31/2023 99:99")
    lines = [("1", "A", "pen", 1, t, 2.0, 1, "France", dt.datetime(2023, 3, 5)) for t in times]
    spark.createDataFrame(lines, INVOICE_LINES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/part-0")
    stream = spark.readStream.schema(INVOICE_LINES_SCHEMA).parquet(f"{scratch}/landing/*")
    si.start_ingest_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert si.read_typed(spark, f"{scratch}/out").where("invoice_ts IS NULL").count() == 2
    assert [r.invoice_date for r in si.read_quarantine(spark, f"{scratch}/out").collect()] == [times[2]]
    # Folders by status would need the lines of each task in order of status.
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".parquet")]) == 1


def test_segment_stream_keeps_no_files_for_each_shuffle_partition(spark, scratch):
    at = dt.datetime(2025, 1, 1)
    segments = spark.createDataFrame([(c, 1.0, 1, 1.0, 5, 0, "Low", 2.0, "Gold") for c in range(40)], SEGMENTS_SCHEMA)
    store.replace(segments, "few_segments")
    # Customer 1's newest update comes first, customer 50 is new, and a row without a customer counts for nobody.
    for i, rows in enumerate(([(1, 9.0, 9, 1.0, 1, 2, at + dt.timedelta(days=2))], [(1, 3.0, 3, 1.0, 1, 1, at), (50, 4.0, 4, 1.0, 1, 3, at), (None, 5.0, 5, 1.0, 1, 3, at)])):
        spark.createDataFrame(rows, SEGMENT_UPDATES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/part-{i}")
        stream = spark.readStream.schema(SEGMENT_UPDATES_SCHEMA).parquet(f"{scratch}/landing/*")
        ss.start_segment_stream(stream, "few_segments", f"{scratch}/checkpoint").awaitTermination()
    live = spark.table("few_segments")
    changed = live.where("cluster > 0").select("customer_id", "total_spend", "segment")
    assert rows_of(changed) == rows_of(spark.createDataFrame([(1, 9.0, "Gold"), (50, 4.0, None)], changed.schema))
    assert live.count() == 41
    # Each micro-batch would write files for every shuffle partition there, however few its updates.
    assert not os.path.exists(f"{scratch}/checkpoint/state")
