"""Packing of tokenized documents into training sequences by length patterns.

The plan is made from the histogram of piece lengths alone, which has at most
as many entries as a sequence has tokens: patterns of a few lengths that fill a
sequence are enumerated, non-negative least squares fits how often to repeat
each one, and what rounding leaves over is packed best fit, longest first.
Spark then gives every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.bpe import piece_table
from tillroll.llm.common import parked, read_texts, slices, tokenizer_path

SEQUENCE_TOKENS = 4096
END_ID = 1
PATTERN_BINS = 64
PATTERN_PIECES = 4
# Pieces of one length that one task ranks together.
RANKED_TOGETHER = 100

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Tokenize (doc_id, text), end each document with id 1, and cut those longer than ``size``.

    A null or empty text gives one piece that holds only the end id. A repeated
    row gives its pieces again.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, counts = piece_table(path).texts(part.column(1).to_pylist())
                ids = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // size)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(counts[row] - start, size)
                begin = (np.cumsum(counts) - counts)[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def length_patterns(bins: int, most: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` with at most ``most`` parts, largest part first."""
    out: list[tuple[int, ...]] = []

    def extend(parts: tuple[int, ...], left: int) -> None:
        if left == 0:
            out.append(parts)
        elif len(parts) < most:
            least = -(-left // (most - len(parts)))
            for p in range(min(left, parts[-1] if parts else left), least - 1, -1):
                extend((*parts, p), left - p)

    extend((), bins)
    return out


def nonnegative_fit(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    floor = 1e-9 * max(1.0, float(np.abs(b).sum()))
    for _ in range(steps):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= floor:
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            low = fit <= 0
            if not low.any():
                x[:] = 0
                x[at] = fit
                break
            old = x[at]
            x[at] = old + np.min(old[low] / np.maximum(old[low] - fit[low], 1e-300)) * (fit - old)
            active[at[x[at] <= 1e-12]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


class PackingPlan:
    """Places runs of equally long pieces into runs of equally full sequences.

    Each run says: pieces of ``length`` with ranks from ``rank`` on go to
    sequences from ``sequence`` on, one each, at ``offset``.
    """

    def __init__(self, counts: np.ndarray, size: int):
        self.size = size
        self.left = counts.astype(np.int64).copy()
        self.rank = np.zeros(size + 1, np.int64)
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}

    def _put(self, length: int, first: int, many: int, free: int) -> None:
        self.runs.append((length, int(self.rank[length]), first, self.size - free))
        self.rank[length] += many
        self.left[length] -= many

    def _largest(self, low: int, high: int) -> int:
        """The greatest length in low..high of which pieces are left, or 0."""
        found = np.flatnonzero(self.left[low : high + 1])
        return low + int(found[-1]) if len(found) else 0

    def repeat(self, pattern: tuple[int, ...], times: int, width: int) -> None:
        """Fill new sequences with pieces from the pattern's length bins; the last slot takes the best fit."""
        first_bin = self.left[(pattern[0] - 1) * width + 1 : pattern[0] * width + 1].sum()
        times = int(min(times, first_bin))
        groups = [(self.sequences, times, self.size)] if times else []
        self.sequences += times
        for slot, part in enumerate(pattern):
            following = []
            for first, many, free in groups:
                while many:
                    high = free if slot == len(pattern) - 1 else min(free, part * width)
                    length = self._largest(max(1, (part - 1) * width + 1 - width), high) if high >= 1 else 0
                    if not length:
                        following.append((first, many, free))
                        break
                    n = int(min(many, self.left[length]))
                    self._put(length, first, n, free)
                    following.append((first, n, free - length))
                    first, many = first + n, many - n
            groups = following
        for first, many, free in groups:
            self.open.setdefault(free, []).append((first, many))

    def best_fit(self) -> None:
        """Pack all remaining pieces, longest first, each into the fullest sequence with room."""
        for length in range(self.size, 0, -1):
            while many := int(self.left[length]):
                free = min((f for f in self.open if f >= length), default=0)
                if free:
                    first, room = self.open[free].pop()
                    if not self.open[free]:
                        del self.open[free]
                    n = min(many, room)
                    if n < room:
                        self.open.setdefault(free, []).append((first + n, room - n))
                else:
                    free, first, n = self.size, self.sequences, -(-many // (self.size // length))
                    self.sequences += n
                self._put(length, first, n, free)
                self.open.setdefault(free - length, []).append((first, n))


def plan_packing(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Runs (length, rank, sequence, offset), sorted, for ``counts[length]`` pieces of each length."""
    plan = PackingPlan(counts, size)
    width = -(-size // PATTERN_BINS)
    bins = -(-size // width)
    patterns = length_patterns(bins, PATTERN_PIECES)
    per_bin = np.bincount((np.arange(1, size + 1) - 1) // width, weights=counts[1 : size + 1], minlength=bins)
    uses = np.zeros((bins, len(patterns)))
    for i, pattern in enumerate(patterns):
        for part in pattern:
            uses[part - 1, i] += 1
    times = np.floor(nonnegative_fit(uses, per_bin) + 0.5).astype(np.int64)
    for i in sorted(np.flatnonzero(times), key=lambda i: patterns[i], reverse=True):
        plan.repeat(patterns[i], int(times[i]), width)
    plan.best_fit()
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored pieces of at most ``size`` tokens.

    Sequences are filled from offset 0 without gaps. No pieces give no rows.
    """
    histogram = pieces.groupBy("length").count()
    counts = np.zeros(size + 1, np.int64)
    for length, n in histogram.collect():  # at most ``size`` rows
        counts[length] = n
    runs = plan_packing(counts, size)

    groups = pieces.sparkSession.createDataFrame(
        [(int(n), int(-(-counts[n] // RANKED_TOGETHER))) for n in np.flatnonzero(counts)], "length bigint, groups bigint"
    )
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.col("groups")))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "group").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    among = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("among", F.row_number().over(among) - 1).join(sizes.select("length", "group", "before"), ["length", "group"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(runs[:, 1].max(initial=0)) + 1
        keys = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            run = runs[np.searchsorted(keys, length * span + np.minimum(rank, span - 1), side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("among") + F.col("before")).alias("rank")).mapInArrow(
        place, _PIECES + ", sequence_id bigint, offset bigint"
    )


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack all of (doc_id, text) into sequences of at most ``size`` tokens."""
    return pack_pieces(parked(token_pieces(docs, size, tokenizer), "pieces"), size)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into training sequences of 4096 tokens."""
    return pack_documents(read_texts(spark, tables_dir))
