"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_dir
from tillroll.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
# Texts of one Arrow batch are worked on in slices of about this many bytes,
# so a Python worker's memory does not follow the length of the documents.
SLICE_BYTES = 3 << 20
# At most so many document ids are sent to all executors; more are joined by shuffle.
MOST_SENT_IDS = 1_000_000


def parked(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and leaves the optimizer free
    to split skewed joins on the result.
    """
    path = fresh_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer's file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and text of every document."""
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, most_chars: int) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out third, as (text, label).

    The choice follows a hash of the id, so it is the same on every run.
    Texts over ``most_chars`` characters are not learned from (they are still
    scored); others take their place. Both bounds keep what reaches the Spark
    driver small.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, most_chars))
    chosen = known.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def keep_rows(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray], most: int = SLICE_BYTES) -> DataFrame:
    """The rows whose text ``keep`` marks true, with all their columns, without a shuffle."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=most):
                yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on doc_id; the ids are sent to all executors only if they are few."""
    few = ids.limit(MOST_SENT_IDS + 1).count() <= MOST_SENT_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", how)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    start, size = 0, 0
    lengths = pc.binary_length(batch.column(batch.schema.get_field_index(column))).to_pylist()
    for i, n in enumerate(lengths):
        size += n or 0
        if size >= most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
