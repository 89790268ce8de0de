"""Exact top-k search by inner product: columnar branch and bound.

Vectors are held component by component. Scores of a block of queries against
a block of candidates grow by a few components at a time; after each step the
mass that is left on both sides bounds what a score can still gain, and pairs
that can no longer reach a query's k-th best score are dropped. The bound never
cuts a true result, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.vector_blocks import blocked, matrix, usable
from tillroll.sources.tables import read_table

TOP = 5
STEP = 16
QUERY_ROWS = 512
CANDIDATE_ROWS = 4096
# Vectors with a larger component are scored in Python's integers, as their products may not fit 64 bits.
LARGE = float(1 << 26)

_RESULT = "query_id bigint, vec_id bigint, score bigint"


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query as (query row, candidate row, score).

    ``columns`` is component-major. All values are whole numbers; sums are
    taken in doubles where those are exact, else in 64-bit integers.
    """
    dims = len(columns)
    exact = np.abs(queries).max(initial=0) * np.abs(columns).max(initial=0) * max(dims, 1) < 2**53
    kind = np.float64 if exact else np.int64
    order = np.argsort(-np.abs(queries).sum(axis=0), kind="stable")
    q, x = queries[:, order].astype(kind), columns[order].astype(kind)
    q_left, x_left = (q.astype(float) ** 2).sum(axis=1), (x.astype(float) ** 2).sum(axis=0)
    score = np.zeros((len(q), x.shape[1]), kind)
    score_own = query_ids[:, None] == ids[None, :]
    kept = min(k + int(score_own.any()), x.shape[1])
    rows = cols = None
    for at in range(0, dims, STEP):
        part = slice(at, at + STEP)
        q_left = q_left - (q[:, part].astype(float) ** 2).sum(axis=1)
        x_left = x_left - (x[part].astype(float) ** 2).sum(axis=0)
        if rows is None:
            score += q[:, part] @ x[part]
            gain = np.sqrt(np.maximum(q_left, 0))[:, None] * np.sqrt(np.maximum(x_left, 0))[None, :] * (1 + 1e-9) + 1e-3
            floor = _kth(score - gain, kept)
            alive = score + gain >= floor[:, None]
            if at + STEP < dims and np.count_nonzero(alive) < alive.size // 4:
                rows, cols = np.nonzero(alive)
                score = score[rows, cols]
        else:
            score = score + np.einsum("ij,ij->i", q[rows, part], x[part, cols].T)
            gain = np.sqrt(np.maximum(q_left, 0))[rows] * np.sqrt(np.maximum(x_left, 0))[cols] * (1 + 1e-9) + 1e-3
            alive = score + gain >= floor[rows]
            rows, cols, score = rows[alive], cols[alive], score[alive]
    if rows is None:
        alive = score >= _kth(score, kept)[:, None]
        rows, cols = np.nonzero(alive)
        score = score[rows, cols]
    other = query_ids[rows] != ids[cols]
    rows, cols, score = rows[other], cols[other], score[other]
    best = np.lexsort((ids[cols], -score, rows))
    rows, cols, score = rows[best], cols[best], score[best]
    first = np.searchsorted(rows, rows)
    top = np.arange(len(rows)) - first < k
    return rows[top], cols[top], score[top].astype(np.int64)


def search_large(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The k best candidates of each query by whole numbers of any size; scores beyond 64 bits become the nearest 64-bit number."""
    most = (1 << 63) - 1
    columns = [[int(v) for v in x] for x in vectors.tolist()]
    for query, own in zip(queries.tolist(), query_ids.tolist(), strict=True):
        q = [int(v) for v in query]
        scores = ((sum(map(mul, q, x)), i) for x, i in zip(columns, ids.tolist(), strict=True) if i != own)
        for score, i in nsmallest(k, scores, key=lambda s: (-s[0], s[1])):
            yield own, i, max(-most - 1, min(most, score))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Candidates that hold the k best of each query, as (query_id, vec_id, score)."""
    large_q, large_x = (np.abs(v).max(axis=1, initial=0) > LARGE for v in (queries, vectors))
    found = []
    if not large_q.all() and not large_x.all():
        rows, cols, score = search_block(queries[~large_q], query_ids[~large_q], np.ascontiguousarray(vectors[~large_x].T), ids[~large_x], k)
        found.append((query_ids[~large_q][rows], ids[~large_x][cols], score))
    for q, x in ((large_q, np.ones(len(ids), bool)), (~large_q, large_x)):
        if q.any() and x.any():
            found.append(np.array(list(search_large(queries[q], query_ids[q], vectors[x], ids[x], k)), np.int64).reshape(-1, 3).T)
    for columns in found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding (whole numbers). Returns query_id,
    rank, vec_id and score; ties go to the smaller vec_id. Only vectors with
    equally many components are compared. Null vectors and those with null or
    non-finite components take no part. A score beyond 64 bits is given as the
    nearest number that fits. Rows that repeat a vec_id count as one vector, the
    smallest. Without queries, or in an empty table, the result is empty.

    Blocks of candidates are dealt over numbered groups, each of which gets all
    queries: one task per group, however many blocks there are.
    """
    known = vectors.where(usable() & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    known = known.withColumn("dims", F.size("embedding"))
    blocks = -(-vectors.count() // CANDIDATE_ROWS)
    groups = max(1, min(blocks, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    candidates = blocked(known, ["dims"], CANDIDATE_ROWS, "candidates")
    candidates = candidates.select("dims", "candidates", F.pmod(F.xxhash64("candidates.vec_id"), F.lit(groups)).cast("int").alias("group"))
    queries = blocked(known.where(is_query), ["dims"], QUERY_ROWS, "queries").select("dims", "queries", every_group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, others in zip(batch.column(0), batch.column(1), strict=True):
                query_ids, q = matrix(one)
                yield from search(q, query_ids, *reversed(matrix(others)), k)

    found = candidates.join(queries, ["dims", "group"]).select("queries", "candidates").mapInArrow(run, _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def vector_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth stored vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = vectors.where(usable()).select("vec_id", whole.alias("embedding"))
    return top_matches(finite, F.col("vec_id") % 50 == 0)
