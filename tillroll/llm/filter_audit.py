"""How filters that remove documents interact.

Each document is reduced to the set of filters it fails, so everything about
any order of the filters follows from how many documents each set of filters
removes: 32 numbers per part of the corpus. Each filter's fair share of the
removals is the exact solution of a constrained least squares problem over those
sets: the shares of a set come as close as possible to what it removes, under
the weights of the Shapley kernel, and together make up all removals.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import parked
from tillroll.sources.tables import read_table

FILTERS = "ABCDE"
SETS = range(1 << len(FILTERS))
LEAST_WORDS = 200

_COUNTS = "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
_AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _COUNTS)


def failed_filters(text: str = "text") -> Column:
    """The filters A to D that a text fails, as the bits 1, 2, 4 and 8.

    A: fewer than ``LEAST_WORDS`` words. B: fewer than half of the words are
    distinct. C: more than 3% of the characters are capitals A to Z. D: holds
    one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    conditions = (
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        F.col(text).rlike(r"[#$%&*|]"),
    )
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: all, good and toxic ones.

    Filter E rejects every document whose text a smaller doc_id has, in any
    part. Only the first document of each text passes it, so its counts need no
    list of copies. ``docs`` has doc_id, text and lang; null texts and parts
    count as empty, and a repeated row as a copy of the first.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = texts.select("doc_id", "part", failed_filters().alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    rows = parked(failed.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "failed-filters")
    kind = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    signed = (
        rows.groupBy(*kind).agg(F.count("*").alias("n")).withColumn("failed", F.col("failed") + 16)
        .union(first.groupBy(*kind).agg(-F.count("*")).withColumn("failed", F.col("failed") + 16))
        .union(first.groupBy(*kind).agg(F.count("*")))
    )
    return signed.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations given as rows of coefficients and right side."""
    rows = [list(r) for r in rows]
    for i in range(len(rows)):
        at = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[at] = rows[at], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j, row in enumerate(rows):
            if j != i and row[i]:
                rows[j] = [x - row[i] * y for x, y in zip(row, rows[i], strict=True)]
    return [r[-1] for r in rows]


@cache
def _kernel(players: int) -> dict[int, Fraction]:
    """Weights of all sets of players but none and all of them."""
    weights = {s: (s.bit_count(), players - s.bit_count()) for s in range(1, (1 << players) - 1)}
    return {s: Fraction(players - 1, comb(players, inside) * inside * outside) for s, (inside, outside) in weights.items()}


def fair_shares(removed: list[int]) -> list[Fraction]:
    """Each filter's Shapley value, from the documents that each set of filters removes."""
    n = (len(removed) - 1).bit_length()
    weight = _kernel(n)
    equations = [
        [*(sum((w for s, w in weight.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)), Fraction(1), sum((w * removed[s] for s, w in weight.items() if s >> i & 1), Fraction(0))]
        for i in range(n)
    ]
    return solve([*equations, [*[Fraction(1)] * n, Fraction(0), Fraction(removed[-1])]])[:n]


def audit_part(failed: dict[int, tuple[int, int, int]]) -> Iterator[tuple]:
    """All orders and steps of one part, from (all, good, toxic) documents per set of failed filters."""
    lost = [[sum(n[k] for bits, n in failed.items() if bits & s) for s in SETS] for k in range(3)]
    removed, everything = lost[0], sum(n[0] for n in failed.values())
    shares = [int(x * factorial(len(FILTERS))) for x in fair_shares(removed)]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here, good, toxic = (v[after] - v[before] for v in lost)
            alone = removed[-1] - removed[SETS[-1] ^ 1 << i]
            yield "".join(FILTERS[j] for j in order), step, everything - removed[after], here, removed[1 << i] - here, alone, good, toxic, shares[i]
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, per part of the corpus.

    Returns per part (value of ``lang``), order and step the documents that the
    step keeps and removes, ``redundant`` (fail the filter but were gone),
    ``unique_fails`` (fail this filter only), ``good_lost`` and ``toxic_lost``
    (removed here although good, or because toxic, by ``labels``) and ``shapley``
    (what the filter removes, summed over all orders). An empty table has no
    parts and gives no rows.
    """
    per_part = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("failed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "filter_order", "step", *_COUNTS]
        for batch in batches:
            for row in batch.to_pylist():
                failed = {f["failed"]: (f["n"], f["good"], f["toxic"]) for f in row["failed"]}
                columns = zip(*((row["part"], *step) for step in audit_part(failed)), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if name == "step" else None) for name, c in zip(names, columns, strict=True)], names)

    return per_part.mapInArrow(run, _AUDIT)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of the five filters over every stored document."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
