"""Document quality by a small convolutional network over bytes, in numpy.

Filters run over all bytes of a text; their responses are averaged in
overlapping chunks that cover the whole text, a hidden layer looks at each
chunk, and the strongest response of each hidden unit over all chunks decides.
A bad passage anywhere in a long text is so seen as well as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import held_out, keep_rows, read_texts, slices, training_sample
from tillroll.sources.tables import read_table

GOOD_FROM = 0.5
# Fitted on at most this many labelled documents of at most so many characters; all documents are scored.
FITTED_ON = 2400
FITTED_CHARS = 4000
EPOCHS = 4
BATCH = 24

FILTERS, WIDTH, HIDDEN = 8, 4, 8
HALF = 128
# A byte whose four-byte group was last seen this close before counts as a symbol of its own.
REPEATS = range(2, 21)
GAP = 24
# Bytes of text that one pass works on, a multiple of HALF; each takes some 60 bytes of memory.
SLICE = 1 << 20


class ByteNetwork:
    """Weights and passes; all texts of a call lie in one array of symbols."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.3, (WIDTH, 512, FILTERS)).astype(np.float32)
        self.hidden = rng.normal(0, 0.7, (FILTERS, HIDDEN)).astype(np.float32)
        self.hidden_bias = np.zeros(HIDDEN, np.float32)
        self.out = rng.normal(0, 0.5, HIDDEN).astype(np.float32)
        self.out_bias = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.hidden, self.hidden_bias, self.out, self.out_bias]

    @staticmethod
    def symbols(raw: bytes) -> np.ndarray:
        """Each byte's symbol; the last three are never repeats."""
        seen = np.frombuffer(raw, np.uint8)
        wide = seen.astype(np.uint32)
        group = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
        again = np.zeros(len(seen), bool)
        for k in REPEATS:
            again[k:-3] |= group[k:] == group[:-k]
        return seen + again * np.int64(256)

    def forward(self, texts: list[bytes]) -> tuple[np.ndarray, tuple]:
        """Log-odds of quality 1 for each text, and what the backward pass needs."""
        gap = bytes(GAP)
        lengths = np.array([max(1, len(t)) for t in texts])
        starts = GAP + np.cumsum(lengths + GAP) - (lengths + GAP)
        most, seen = self.strongest(gap + gap.join([t or b"\0" for t in texts]) + gap, starts, lengths)
        return most @ self.out + self.out_bias[0], seen

    def forward_long(self, text: bytes) -> np.float32:
        """Log-odds of one text of any length, read window by window; only the strongest responses are kept.

        Windows overlap by half a chunk and see the bytes around them, so they give the chunks of the whole text.
        """
        most = np.full(HIDDEN, -np.inf, np.float32)
        padded = memoryview(bytes(GAP) + text + bytes(GAP))
        for begin in range(0, max(1, len(text) - HALF), SLICE):
            size = min(len(text) - begin, SLICE + HALF)
            found, _ = self.strongest(padded[begin : begin + size + 2 * GAP], np.array([GAP]), np.array([size]))
            np.maximum(most, found[0], out=most)
        return most @ self.out + self.out_bias[0]

    def strongest(self, raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Each hidden unit's strongest response in every text of ``raw``, and what the backward pass needs."""
        symbols = self.symbols(raw)
        response = self.table[0][symbols[: len(symbols) - WIDTH]]
        for j in range(1, WIDTH):
            response += self.table[j][symbols[j : len(symbols) - WIDTH + j]]
        np.maximum(response, 0, out=response)
        halves = -(-lengths // HALF)
        text = np.repeat(np.arange(len(lengths)), halves)
        place = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)
        begin = starts[text] + place * HALF
        size = np.minimum(HALF, lengths[text] - place * HALF)
        # reduceat sums up to the next index: every second sum is a half, the others lie between two.
        sums = np.add.reduceat(response, np.stack([begin, begin + size], axis=1).ravel(), axis=0)[::2]
        # A chunk is a half and the one after it; a text of a single half is one chunk.
        joined = np.append(text[1:] == text[:-1], False)
        chunk = np.flatnonzero(joined | (halves[text] == 1))
        with_next = joined[chunk][:, None]
        other = np.minimum(chunk + 1, len(text) - 1)
        count = (size[chunk] + size[other] * with_next[:, 0])[:, None].astype(np.float32)
        mean = (sums[chunk] + sums[other] * with_next) / count
        units = np.maximum(mean @ self.hidden + self.hidden_bias, 0)
        first = np.searchsorted(text[chunk], np.arange(len(lengths)))
        most = np.maximum.reduceat(units, first, axis=0)
        return most, (symbols, response, text, begin, size, chunk, other, with_next, count, mean, units, first, most)

    def gradients(self, slope: np.ndarray, seen: tuple) -> list[np.ndarray]:
        """Gradients of the parameters, given the loss's slope for each text's log-odds."""
        symbols, response, text, begin, size, chunk, other, with_next, count, mean, units, first, most = seen
        d_most = slope[:, None] * self.out
        of = text[chunk]
        d_units = np.where((units == most[of]) & (units > 0), d_most[of], 0).astype(np.float32)
        d_sums = np.zeros((len(text), FILTERS), np.float32)
        d_mean = d_units @ self.hidden.T / count
        np.add.at(d_sums, chunk, d_mean)
        np.add.at(d_sums, other, d_mean * with_next)
        at = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
        d_response = np.repeat(d_sums, size, axis=0) * (response[at] > 0)
        table = np.zeros_like(self.table)
        for j in range(WIDTH):
            for f in range(FILTERS):
                table[j, :, f] = np.bincount(symbols[at + j], weights=d_response[:, f], minlength=512)
        return [table, mean.T @ d_units, d_units.sum(0), most.T @ slope, slope.sum(keepdims=True)]

    def score(self, texts: list[str | None]) -> np.ndarray:
        raw = [(t or "").encode() for t in texts]
        short = np.array([len(t) <= SLICE for t in raw], bool)
        z = np.empty(len(raw))
        if short.any():
            z[short] = self.forward([t for t in raw if len(t) <= SLICE])[0]
        z[~short] = [self.forward_long(t) for t in raw if len(t) > SLICE]
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit_quality(texts: list[str], labels: list[int]) -> ByteNetwork:
    """Train on whole texts with both labels weighing the same.

    Without examples of both labels every document scores 0.5.
    """
    net, y = ByteNetwork(), np.array(labels, np.float32)
    if len(set(labels)) < 2:
        net.out[:] = 0
        return net
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    rng = np.random.default_rng(11)
    raw = [t.encode() for t in texts]
    first, second = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    rounds = max(EPOCHS, -(-250 * BATCH // len(raw)))
    steps, step = rounds * -(-len(raw) // BATCH), 0
    for _ in range(rounds):
        order = rng.permutation(len(raw))
        for at in range(0, len(raw), BATCH):
            own = order[at : at + BATCH]
            z, seen = net.forward([raw[i] for i in own])
            slope = (weight[own] * (1 / (1 + np.exp(-np.clip(z, -60, 60))) - y[own]) / len(own)).astype(np.float32)
            step += 1
            rate = 0.02 * (1 - 0.9 * step / steps)
            for p, g, m, v in zip(net.parameters(), net.gradients(slope, seen), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit on a bounded sample of ``labels.quality`` outside the held-out third."""
    rows = training_sample(docs, labels, "quality", FITTED_ON, FITTED_CHARS).collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit_quality([r.text for r in rows], [r.label for r in rows])


def score_quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """(doc_id, text) to (doc_id, score): the probability that a text is good.

    A null or empty text is scored like a single zero byte. Repeated rows are
    scored again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(net.score(part.column(1).to_pylist()))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def only_good(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """The documents that are more likely good than not, with all their columns."""
    return keep_rows(docs, lambda texts: net.score(texts) >= GOOD_FROM, most=SLICE)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a network learned from two thirds of the labels."""
    docs = read_texts(spark, tables_dir)
    scored = score_quality(docs, learn_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
