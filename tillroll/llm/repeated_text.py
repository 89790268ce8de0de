"""Removing long passages that occur more than once anywhere in the corpus.

A byte goes when a string of 200 bytes that covers it also starts elsewhere.
Comparing a hash of every such string would take many times the corpus, so the
comparison works on samples and refines them:

1. Every string is filed under its sample, the short piece in it with the
   smallest hash. Equal strings have equal samples, and neighbours mostly share
   theirs, so the text falls into runs of strings with one sample each.
2. A sample that occurs once settles its run: nothing in it is repeated. A run
   that occurs again as a whole settles as well: all of it is.
3. Runs whose sample occurs elsewhere in other surroundings, a few percent at the
   edges of repeated passages, are cut again with longer samples, together with
   one copy of the settled runs they must be compared with. The last samples are
   whole strings, which leaves nothing open.

Texts are stored once, bucketed, so no step shuffles them; what is shuffled are
hashes, and a passage that millions of documents share is counted before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import parked, read_texts, slices
from tillroll.session import fresh_dir

LEAST_BYTES = 200
# Documents are kept in slices of about this size, and hashed in steps of this size.
SLICE_BYTES = 2 << 20
STEP_BYTES = 1 << 20

_SLICES = "slice bigint, doc_id array<bigint>, sizes array<bigint>, text binary"
_RUNS = "slice bigint, at bigint, strings bigint, sample bigint, content bigint, copies int"
_KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

_ODD = np.random.default_rng(200).integers(0, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _rolling(text: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors: ``(sums[end] - sums[start]) * factors[start]`` identifies a string."""
    powers, factors = (np.full(len(text) + 1, np.uint64(b)) for b in (base, pow(base, -1, 1 << 64)))
    powers[0] = factors[0] = 1
    powers, factors = np.cumprod(powers), np.cumprod(factors)
    return np.concatenate([[np.uint64(0)], np.cumsum(_ODD[text] * powers[:-1])]), factors


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def runs(text: np.ndarray, sizes: np.ndarray, sample: int, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut all strings of ``least`` bytes inside the pieces of ``text`` into runs with one sample each.

    ``sizes`` are the lengths of the pieces. Yields arrays of where a run's first
    string starts, how many strings it has, the hash of its sample and that of
    all its bytes. Bounded memory: the text is taken in overlapping steps, which
    may cut a run in two.
    """
    ends = np.cumsum(sizes)
    for begin in range(0, len(text) - least + 1, STEP_BYTES):
        part = text[begin : begin + STEP_BYTES + least - 1]
        (sums, factors), (sums_2, factors_2) = (_rolling(part, base) for base in _BASES)
        starts = len(part) - sample + 1
        hashes = _mixed((sums[sample:] - sums[:-sample]) * factors[:starts])
        # Position in the low bits: the leftmost of equal samples counts.
        bits = np.uint64((1 << (STEP_BYTES + least).bit_length()) - 1)
        chosen = (_lowest((hashes & ~bits) | np.arange(starts, dtype=np.uint64), least - sample + 1) & bits).astype(np.int64)
        at = np.arange(begin, begin + len(chosen))
        at = at[at + least <= ends[np.searchsorted(ends, at, "right")]] - begin
        if len(at):
            chosen = chosen[at]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(at) != 1)]))
            strings = np.diff(np.append(first, len(at)))
            start = at[first]
            content = (sums_2[start + strings - 1 + least] - sums_2[start]) * factors_2[start]
            content = _mixed(content + (chosen[first] - start).astype(np.uint64) * np.uint64(_BASES[0]) + strings.astype(np.uint64))
            yield start + begin, strings, hashes[chosen[first]].view(np.int64), content.view(np.int64)


def _stored_slices(docs: DataFrame) -> DataFrame:
    """The texts as UTF-8 bytes, many documents to a row, bucketed by slice."""
    spark = docs.sparkSession

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                texts = [(t or "").encode() for t in part.column(1).to_pylist()]
                row = [number], [part.column(0).to_pylist()], [list(map(len, texts))], [b"".join(texts)]
                types = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], ["slice", "doc_id", "sizes", "text"])
                number += 1

    path = fresh_dir(spark, "text_slices")
    name = path.rpartition("/")[2].replace("-", "_")
    rows = docs.select("doc_id", "text").mapInArrow(gather, _SLICES)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "slice").option("path", path).saveAsTable(name)
    return spark.table(name)


def _find_runs(pieces: DataFrame, sample: int, least: int) -> DataFrame:
    """The runs of all texts, or of the parts of them that a column ``parts`` names."""
    in_parts = "parts" in pieces.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8)
                sizes = batch.column("sizes")[row].values.to_numpy()
                copies = None
                if in_parts:
                    begin, strings, copies = (batch.column("parts")[row].values.field(f).to_numpy() for f in ("at", "strings", "copies"))
                    sizes = strings + least - 1
                    shift = begin - (np.cumsum(sizes) - sizes)
                    text = text[np.repeat(shift, sizes) + np.arange(sizes.sum())]
                for at, strings, hashes, content in runs(text, sizes, sample, least):
                    known = np.ones(len(at), np.int32)
                    if in_parts:
                        part = np.searchsorted(np.cumsum(sizes), at, "right")
                        at, known = at + shift[part], copies[part]
                    number = np.full(len(at), batch.column("slice")[row].as_py())
                    columns = number, at, strings, hashes, content, known
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slice", "at", "strings", "sample", "content", "copies"])

    return pieces.mapInArrow(find, _RUNS)


def _settle(found: DataFrame, name: str) -> DataFrame:
    """Tell for the runs with a repeated sample whether they are ``repeated`` or ``open``.

    ``copies`` is 2 for a run that is known to be repeated and only there to be
    compared with. A repeated run is also open where others need it for that.
    """
    samples = found.groupBy("sample").agg(F.sum("copies").alias("all"), F.min("copies").alias("least"))
    # Stored first, so that Spark can split the join where one sample has very many runs.
    samples = parked(samples.where("all > 1 AND least = 1").select("sample"), name)
    shared = parked(found.join(samples, "sample", "left_semi"), name)
    whole = shared.groupBy("sample", "content").agg(F.sum("copies").alias("all"), F.min(F.struct("slice", "at")).alias("one"))
    unsure = whole.where("all = 1").select("sample").distinct().withColumn("unsure", F.lit(True))
    told = whole.where("all > 1").join(unsure, "sample", "left")
    repeated = F.col("all").isNotNull()
    compared = repeated & F.col("unsure").isNotNull() & (F.struct("slice", "at") == F.col("one"))
    state = shared.join(told, ["sample", "content"], "left")
    return parked(
        state.select("slice", "at", "strings", (repeated & (F.col("copies") == 1)).alias("repeated"), (~repeated | compared).alias("open"), F.when(repeated, 2).otherwise(1).alias("copies")),
        name,
    )


def without_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``least`` bytes which also starts elsewhere.

    Texts are compared as UTF-8 bytes with all texts, their own included; strings
    never reach across documents. All copies go, the first one too. Returns per
    row of ``docs`` (doc_id, text) its bytes, the removed ones, the spans they
    form and the SHA-256 of the rest. Null texts count as empty; a repeated row is
    a copy like any other; an empty table gives no rows.
    """
    stored = _stored_slices(docs)
    pieces, settled = stored, []
    for sample in (least // 3, least * 4 // 5, least):
        settled.append(_settle(_find_runs(pieces, sample, least), f"runs-{sample}"))
        parts = settled[-1].where("open").groupBy("slice").agg(F.collect_list(F.struct("at", "strings", "copies")).alias("parts"))
        pieces = stored.join(parts, "slice")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, text, spans = (c[row] for c in batch.columns)
                text = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid:
                    at = spans.values.field("at").to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + spans.values.field("strings").to_numpy() + least - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                out = []
                for end, size in zip(np.cumsum(sizes.values.to_numpy()).tolist(), sizes.as_py(), strict=True):
                    own = gone[end - size : end]
                    spans_here = np.count_nonzero(own[1:] > own[:-1]) + int(own[:1].sum())
                    out.append((size, int(own.sum()), spans_here, hashlib.sha256(text[end - size : end][~own]).hexdigest()))
                columns = [ids.values, *(pa.array(c) for c in zip(*out, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    repeated = settled[0].union(settled[1]).union(settled[2]).where("repeated")
    spans = repeated.groupBy("slice").agg(F.collect_list(F.struct("at", "strings")).alias("spans"))
    return stored.join(spans, "slice", "left").select("doc_id", "sizes", "text", "spans").mapInArrow(cut, _KEPT)


def repeated_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents without passages of 200 bytes or more that occur again."""
    return without_repeats(read_texts(spark, tables_dir))
