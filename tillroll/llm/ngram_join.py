"""Jaccard similarity join of documents on word n-grams, size-aware.

Small sets of n-grams are matched by enumerating their subsets of every size
that a similar partner must share. Large sets are matched through inverted
lists keyed by parts of a set: each set is dealt by hash into parts, and listed
under its fullest ones, one more than a similar set can differ by. Similar sets
so agree on at least one whole listed part, and a part of several n-grams is
seldom shared by others. The boundary between small and large is where a set's
subsets cost more rows than its parts and its check.

Equal sets are joined first and count as one. A list then links its members to
its most central one; only lists that still hold several groups are compared
pair by pair, so a large group of near copies costs about as much as its size,
not its square, and no link between groups is lost. Every link is decided on
the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import by_ids, parked, read_texts, slices
from tillroll.llm.graph import component_roots

WORDS = 3
PERCENT = 90
# Longs of the bit sketch that rules out most pairs before their sets are read.
SKETCH = 16

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[0]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams as sorted 64-bit hashes.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text of fewer words has all of them as its one n-gram; a text
    without words has none.
    """
    parts = [(t or "").encode().lower().split() for t in texts]
    ends = list(accumulate(map(len, parts), initial=0))
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(parts)), np.uint64, ends[-1])
    count = max(0, len(word) - words + 1)
    grams = np.zeros(count, np.uint64)
    for j in range(words):
        grams = _mix(grams * _ODD[1] + word[j : j + count] + _ODD[2])
    out = []
    for a, b in zip(ends, ends[1:], strict=False):
        if b - a >= words:
            out.append(np.unique(grams[a : b - words + 1]))
        else:
            out.append(_mix(np.array([xxhash.xxh3_64_intdigest(b" ".join(parts[len(out)]))] if b > a else [], np.uint64)))
    return out


@cache
def dropped(size: int, percent: int) -> int:
    """How many elements a set of ``size`` can lack in common with a similar set."""
    return size - -(-percent * size // 100)


@cache
def subset_count(size: int, percent: int) -> int:
    return sum(comb(size, r) for r in range(dropped(size, percent) + 1))


def most_apart(size: int, largest: int, percent: int) -> int:
    """How many elements only one of two similar sets can have: one of ``size``, the other of up to ``largest``."""
    return (100 - percent) * (size + min(largest, 100 * size // percent)) // (100 + percent)


@cache
def boundary(percent: int) -> int:
    """The largest small set: up to here, subsets are no more rows than parts plus the set itself."""
    size = 1
    while subset_count(size + 1, percent) <= 2 * most_apart(size + 1, size + 1, percent) + size + 3:
        size += 1
    return size


@cache
def size_class(size: int, percent: int) -> tuple[int, int, int]:
    """(number, smallest size, largest size) of the class of large sets that ``size`` is in.

    Similar sets are in the same class or in neighbouring ones.
    """
    low, number = -(-percent * (boundary(percent) + 1) // 100), 0
    while (high := max(low, low * 10_000 // percent**2)) < size:
        low, number = high + 1, number + 1
    return number, low, high


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which similar sets share at least one."""
    size, out = len(grams), []
    if not size:
        return grams
    if size <= boundary(percent):
        left = np.array([grams.sum()], np.uint64)
        last = np.array([-1])
        for r in range(dropped(size, percent) + 1):
            out.append(_mix(left * _ODD[1] + np.uint64(size - r)))
            if r < dropped(size, percent):
                more = [(left[i] - grams[last[i] + 1 :], np.arange(last[i] + 1, size)) for i in range(len(left))]
                left, last = np.concatenate([m[0] for m in more]), np.concatenate([m[1] for m in more])
    number, low, high = size_class(max(size, 1), percent)
    if size >= low:
        levels = [(number, high)]
        if 100 * size >= percent * (high + 1):
            levels.append((number + 1, size_class(high + 1, percent)[2]))
        for level, largest in levels:
            parts = 2 * most_apart(largest, largest, percent) + 1
            of = ((grams >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            total = np.zeros(parts, np.uint64)
            np.add.at(total, of, grams)
            marks = _mix(_mix(total + np.arange(parts, dtype=np.uint64) * _ODD[2]) + np.uint64((level + 1) * int(_ODD[0]) % 2**64))
            # All sets rank their parts alike, so of two similar sets the one that stops earlier names a part that both list.
            ranked = np.lexsort((marks, np.bincount(of, minlength=parts)))
            out.append(marks[ranked[-1 - most_apart(size, largest, percent) :]])
    return np.concatenate(out)


def _sketch(grams: np.ndarray) -> np.ndarray:
    bits = np.bincount((grams & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


_BITS = [f"s{i}" for i in range(SKETCH)]


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text) to the size, identity, signatures and sketch of each set of n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column(1).to_pylist(), words)
                found = [signatures(s, percent).view(np.int64) for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                sketch = np.stack([_sketch(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found))), *(pa.array(sketch[:, i].copy()) for i in range(SKETCH))],
                    names=["doc_id", "n", "identity", "marks", *_BITS],
                )

    schema = "doc_id bigint, n bigint, identity binary, marks array<bigint>, " + ", ".join(f"{b} bigint" for b in _BITS)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column(1).to_pylist(), words)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))], names=["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, grams array<bigint>")


def _may_link(percent: int) -> Column:
    """False only for pairs that cannot be similar: by their sizes, or as their sketches differ in too many bits."""
    apart = sum((F.bit_count(F.col(f"a.{b}").bitwiseXOR(F.col(f"b.{b}"))) for b in _BITS), F.lit(0))
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    return sizes & (apart * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent))


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the (a, b) pairs whose whole sets are similar."""
    pairs = parked(pairs, "pairs")
    ids = parked(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ids")
    sets = parked(_sets(by_ids(docs, ids, "left_semi"), words), "sets")
    one, other = (sets.select(F.col("doc_id").alias(x), F.col("grams").alias(f"{x}_grams")) for x in "ab")
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - both
    return parked(pairs.join(one, "a").join(other, "b").where(both * 100 >= union * percent).select("a", "b"), "linked")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text) to (doc_id, n_shingles, component_id).

    Documents are linked when their sets of word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id reachable over links. Documents without words, null texts included,
    have 0 n-grams and no links. Repeated rows of a document are returned
    each. An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    known = parked(describe_sets(texts, words, percent), "known")
    first = parked(known.where("n > 0").groupBy("identity").agg(F.min("doc_id").alias("first")), "first")
    repeats = known.select("doc_id", "identity").join(first, "identity").where("doc_id <> first").select("doc_id").distinct()
    unique = by_ids(known.where("n > 0"), parked(repeats, "repeats"), "left_anti")
    posted = unique.select("doc_id", F.explode(F.array_distinct("marks")).alias("mark"))
    lists = posted.groupBy("mark").agg(F.count("*").alias("members")).where("members > 1")
    shared = parked(posted.join(lists, "mark"), "shared")

    # The member that shares the most lists with the most others is the centre of each of its lists.
    weight = shared.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    facts = parked(unique.select("doc_id", "n", *_BITS).join(weight, "doc_id"), "facts")
    heads = parked(shared.join(facts.select("doc_id", "weight"), "doc_id").groupBy("mark").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("head")), "heads")
    rim = parked(shared.join(heads, "mark").where("doc_id <> head"), "rim")
    spokes = rim.select("head", "doc_id").distinct()
    of = lambda pairs, a, b: (
        pairs.join(facts.alias("a"), F.col(a) == F.col("a.doc_id")).join(facts.alias("b"), F.col(b) == F.col("b.doc_id")).where(_may_link(percent))
    )
    near = of(spokes.withColumnsRenamed({"head": "x", "doc_id": "y"}), "x", "y").select(F.col("x").alias("a"), F.col("y").alias("b"))
    links = _linked(near, texts, words, percent)
    roots = component_roots(links)

    # Each list's centre has met all its members. Where the others are not all in one group yet, they meet across the groups.
    placed = facts.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")).drop("weight")
    held = parked(rim.where("members > 2").select("mark", "doc_id").join(placed.select("doc_id", "root"), "doc_id"), "held")
    mixed = held.groupBy("mark").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("mark")
    open_lists = parked(held.select("mark", "doc_id").join(parked(mixed, "mixed"), "mark").join(placed, "doc_id"), "open")
    across = open_lists.alias("a").join(
        open_lists.alias("b"), (F.col("a.mark") == F.col("b.mark")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.root") != F.col("b.root")) & _may_link(percent)
    )
    more = _linked(across.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), texts, words, percent)
    roots = component_roots(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    groups = parked(first.join(roots, F.col("first") == F.col("node"), "left").select("identity", F.coalesce("root", "first").alias("component_id")), "groups")
    return known.select("doc_id", "n", "identity").join(groups, "identity", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Of every group of similar documents, keep the one with the smallest id, with all its columns."""
    groups = parked(similar_documents(docs, words, percent), "similar")
    return by_ids(docs, groups.where("doc_id <> component_id").select("doc_id").distinct(), "left_anti")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_texts(spark, tables_dir))
