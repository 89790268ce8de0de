"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not where. Every sentence gets a
probability from its words; a document is toxic if any of its sentences is, so
its score combines theirs by noisy-or. Training on document labels alone pushes
the blame onto the sentences that toxic documents share and clean ones lack,
which is also how offending sentences are located afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import held_out, keep_rows, read_texts, slices, training_sample
from tillroll.llm.tokens import MOST_PIECES, _Codes
from tillroll.sources.tables import read_table

TOXIC_FROM = 0.7
OFFENDING_FROM = 0.5
# Fitted on at most this many labelled documents of at most so many characters; all documents are scored.
FITTED_ON = 5000
FITTED_CHARS = 8000
# A feature counts if so many toxic documents have it, and if it is so much more common there.
LEAST_DOCUMENTS = 3
TELLING = 4
STEPS = 200
RATE = 2.0
PRICE = 0.0004
# Log-odds that telling words add to. While fitting, sentences without any have them too; when scoring, those count nothing.
BIAS = -11.0

_LINE = "\x01"


def word_features(piece: str) -> tuple[str, ...]:
    """What the model sees of a word: the word without outer punctuation, and its beginnings."""
    word = piece.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¿¡«»…").lower()
    return (word, word[:4] + "*", word[:5] + "*", word[:6] + "*") if word else ()


def sentence_pieces(text: str | None) -> list[str]:
    """Words of a text; ``_LINE`` stands for a line feed, which ends a sentence as .!? do."""
    return (text or "").replace("\n", f" {_LINE} ").split()


@dataclass
class SentenceModel:
    """Log-odds of a toxic sentence: a bias plus the weights of its words' features."""

    bias: float
    weights: dict[str, float]
    codes: _Codes = field(default_factory=_Codes)
    values: np.ndarray = field(default_factory=lambda: np.empty(0))
    ends: np.ndarray = field(default_factory=lambda: np.empty(0, bool))

    def __getstate__(self) -> dict:
        return {"bias": self.bias, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def sentences(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of every sentence, its text's position, and its first word's position in the text.

        A sentence without telling words has a probability of exactly 0, so length alone makes no text toxic.
        """
        if len(self.codes) > MOST_PIECES:
            self.codes, self.values, self.ends = _Codes(), np.empty(0), np.empty(0, bool)
        parts = [sentence_pieces(t) for t in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        if len(self.codes) > len(self.values):
            new = list(islice(self.codes, len(self.values), None))
            get = self.weights.get
            self.values = np.concatenate([self.values, [sum(get(f, 0.0) for f in word_features(p)) for p in new]])
            self.ends = np.concatenate([self.ends, [p[-1] in ".!?" + _LINE for p in new]])
        if not len(codes):
            return np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)
        row = np.repeat(np.arange(len(parts)), sizes)
        starts = np.flatnonzero(np.concatenate([[True], self.ends[codes[:-1]] | (row[1:] != row[:-1])]))
        told = np.add.reduceat(self.values[codes], starts)
        return np.where(told > 0, self.bias + told, -np.inf), row[starts], starts - (np.cumsum(sizes) - sizes)[row[starts]]


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def noisy_or(log_odds: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """1 - product of (1 - p) over each row's sentences; 0 for a row without any."""
    return -np.expm1(-np.bincount(row, weights=_softplus(log_odds), minlength=rows))


def fit_toxicity(texts: list[str], labels: list[int]) -> SentenceModel:
    """Fit sentence weights so that the noisy-or of a document's sentences meets its label.

    Without examples of both labels every document scores 0.
    """
    y = np.array(labels, float)
    model = SentenceModel(BIAS, {})
    if len(set(labels)) < 2:
        return model
    # Only the words' numbers are kept, so the Spark driver never holds all texts as lists of words.
    coded = [np.fromiter(map(model.codes.__getitem__, sentence_pieces(t)), np.int64) for t in texts]
    codes = np.concatenate(coded)
    if not len(codes):
        return model
    of = np.repeat(np.arange(len(coded)), list(map(len, coded)))
    ends = np.fromiter((p[-1] in ".!?" + _LINE for p in model.codes), bool, len(model.codes))
    starts = np.flatnonzero(np.concatenate([[True], ends[codes[:-1]] | (of[1:] != of[:-1])]))
    row = of[starts]
    sentence = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))

    names = _Codes()
    features = (x for i, piece in enumerate(model.codes) for f in dict.fromkeys(word_features(piece)) for x in (i, names[f]))
    word, feature = np.fromiter(features, np.int64).reshape(-1, 2).T
    pairs = np.unique(of * np.int64(len(model.codes)) + codes)
    share = []
    for label in (1, 0):
        own = pairs[y[pairs // len(model.codes)] == label] % len(model.codes)
        share.append(np.bincount(feature, weights=np.bincount(own, minlength=len(model.codes))[word], minlength=len(names)) / (y == label).sum())
    telling = (share[0] * y.sum() >= LEAST_DOCUMENTS) & (share[0] > TELLING * share[1])
    word, feature = word[telling[feature]], feature[telling[feature]]

    # Accelerated proximal gradient steps. The price on every unit of weight leaves the blame with
    # the few features that many toxic documents share, not with words that copies of one text share.
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    w = last = np.zeros(len(names))
    for step in range(STEPS):
        ahead = w + (w - last) * step / (step + 3)
        value = np.bincount(word, weights=ahead[feature], minlength=len(model.codes))
        z = model.bias + np.bincount(sentence, weights=value[codes], minlength=len(starts))
        total = np.bincount(row, weights=_softplus(z), minlength=len(y))
        slope = weight * np.where(y == 1, -1 / np.maximum(np.expm1(np.minimum(total, 500)), 1e-6), 1.0)
        dz = slope[row] / (1 + np.exp(-np.clip(z, -60, 60)))
        by_word = np.bincount(codes, weights=dz[sentence], minlength=len(model.codes))
        g = np.bincount(feature, weights=by_word[word], minlength=len(names))
        last, w = w, np.maximum(ahead - RATE * (g + PRICE), 0)
    return SentenceModel(model.bias, {f: float(w[i]) for f, i in names.items() if w[i] > 0})


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit on a bounded sample of ``labels.toxic`` outside the held-out third."""
    rows = training_sample(docs, labels, "toxic", FITTED_ON, FITTED_CHARS).collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit_toxicity([r.text for r in rows], [r.label for r in rows])


def _spans(text: str, firsts: list[int], last: list[int]) -> list[tuple[int, int]]:
    """Character spans of the sentences that begin at the given words and end before the next ones."""
    at = [m.span() for m in re.finditer(r"\n|[^\s\n]+", text)]
    return [(at[a][0], at[min(b, len(at)) - 1][1]) for a, b in zip(firsts, last, strict=True) if a < len(at)]


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """(doc_id, text) to doc_id, score and the offending sentences.

    ``offending`` lists each sentence with a probability of at least 0.5 as
    (start, end, score), in characters of the text. A null or empty text has
    no sentence and scores 0. Repeated rows are scored again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column(1).to_pylist()
                z, row, first = model.sentences(texts)
                score = noisy_or(z, row, len(texts))
                found: list[list[dict]] = [[] for _ in texts]
                following = np.append(np.where(np.append(row[1:], -1) == row, np.append(first[1:], 0), 1 << 60), 0)
                bad = np.flatnonzero(z >= 0)
                for i in np.unique(row[bad]).tolist():
                    own = bad[row[bad] == i]
                    spans = _spans(texts[i], first[own].tolist(), following[own].tolist())
                    found[i] = [{"start": a, "end": b, "score": float(1 / (1 + np.exp(-s)))} for (a, b), s in zip(spans, z[own], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score), pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))], names=["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, offending array<struct<start:int,end:int,score:double>>")


def without_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The documents that score below the limit, with all their columns."""

    def clean(texts: list[str | None]) -> np.ndarray:
        z, row, _ = model.sentences(texts)
        return noisy_or(z, row, len(texts)) < TOXIC_FROM

    return keep_rows(docs, clean)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from two thirds of the labels."""
    docs = read_texts(spark, tables_dir)
    scored = score_toxicity(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")
