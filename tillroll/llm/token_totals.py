"""Token totals by source, language and tokenizer, kept by signed deltas.

A batch of inserted, deleted and recounted documents is summed to one signed
row per group and appended. A commit row then names the attempt that counts
for the batch; totals add up the named attempts only. Running a batch again, or
twice at once, leaves the totals as they are, and an attempt that died before
its commit row never counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import piece_table
from tillroll.llm.common import WORD_TOKENIZER, parked, slices, tokenizer_path
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "attempt string, batch string, source string, lang string, tokenizer string, documents bigint, tokens bigint"
_COMMITS = "batch string, attempt string"


def token_counts(docs: DataFrame, tokenizer: str | None = None, name: str = WORD_TOKENIZER) -> DataFrame:
    """(doc_id, source, lang, text) to doc_id, source, lang, tokenizer and tokens; null text has none."""
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = piece_table(path).texts(part.column(3).to_pylist())[1]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(counts, pa.int64())], names=["doc_id", "source", "lang", "tokens"])

    counted = docs.select("doc_id", "source", "lang", "text").mapInArrow(run, "doc_id bigint, source string, lang string, tokens bigint")
    return counted.select("doc_id", "source", "lang", F.lit(name).alias("tokenizer"), "tokens")


def commit_changes(store: str, batch: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None, revised: DataFrame | None = None) -> None:
    """Add a batch of changes to the totals in ``store``; a committed batch is not added again.

    ``inserted`` and ``deleted`` are token counts as :func:`token_counts` gives
    them; ``revised`` also has ``old_tokens``. Null sources and languages are
    groups of their own. A batch without changes commits nothing but its name.
    """
    parts = []
    if inserted is not None:
        parts.append(inserted.select(*KEYS, F.lit(1).alias("documents"), "tokens"))
    if deleted is not None:
        parts.append(deleted.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens")))
    if revised is not None:
        parts.append(revised.select(*KEYS, F.lit(0).alias("documents"), (F.col("tokens") - F.col("old_tokens")).alias("tokens")))
    if not parts:
        raise ValueError("a batch needs inserted, deleted or revised counts")
    spark = parts[0].sparkSession
    if _read(spark, store, "commits", _COMMITS).where(F.col("batch") == batch).limit(1).count():
        return
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.union(part)
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.select(F.lit(attempt).alias("attempt"), F.lit(batch).alias("batch"), "*").write.mode("append").parquet(f"{store}/deltas")
    spark.createDataFrame([(batch, attempt)], _COMMITS).write.mode("append").parquet(f"{store}/commits")


def _read(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """A table of the store, empty until something is written to it."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{store}/{name}")
    return spark.read.schema(schema).parquet(f"{store}/{name}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer; groups that are down to nothing are left out."""
    counted = _read(spark, store, "commits", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    deltas = _read(spark, store, "deltas", _DELTAS).join(counted, ["batch", "attempt"], "left_semi")
    sums = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")


def token_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all stored documents, which arrive, leave, return and are recounted in several batches."""
    store = fresh_dir(spark, "token-totals")
    counts = parked(token_counts(read_table(spark, tables_dir, "documents")), "token-counts")
    first, second, third = (counts.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == i) for i in range(3))
    for _ in range(2):  # A batch that is delivered twice counts once.
        commit_changes(store, "first", inserted=first)
    commit_changes(store, "second", inserted=second.withColumn("tokens", F.lit(0)), deleted=first)
    commit_changes(store, "third", inserted=third.union(first), revised=second.withColumn("old_tokens", F.lit(0)))
    return token_totals(spark, store)
