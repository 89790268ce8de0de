"""Near-duplicate vectors by product quantisation.

A coarse quantiser deals unit vectors to inverted lists; in its list a vector
is held as codes of its residual, one per group of components, with the length
of what the codes miss. A query looks up its distances to all codes once per
list and adds them up. It probes every list that can hold a vector within the
wanted distance, and keeps every vector whose coded distance allows it, so the
exact cosine that decides afterwards sees all true pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import parked
from tillroll.llm.graph import component_roots
from tillroll.llm.vector_blocks import blocked, rows_of, usable
from tillroll.sources.tables import read_table

SIMILAR = 0.98
# The quantisers are fitted on at most this many vectors; all vectors are indexed.
FITTED_ON = 8192
LIST_ROWS = 2000
MOST_LISTS = 1024
CODES = 64
GROUPS = 8
BLOCK_ROWS = 1024


def fit_centres(points: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Plain k-means from the first ``k`` points."""
    centres = points[:k].copy()
    for _ in range(steps):
        own = nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(squared(points, centres), axis=1)


class Quantiser:
    """Coarse centres and residual codes for unit vectors of up to ``dims`` components."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.dims = sample.shape[1]
        self.centres = fit_centres(sample, max(1, min(lists, len(sample))))
        residual = sample - self.centres[nearest(sample, self.centres)]
        self.groups = [g for g in np.array_split(np.arange(self.dims), GROUPS) if len(g)]
        self.books = [fit_centres(residual[:, g], min(CODES, len(sample))) for g in self.groups]

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, its codes, and the length of what they miss."""
        cell = nearest(units, self.centres)
        residual = units - self.centres[cell]
        codes = np.stack([nearest(residual[:, g], b) for g, b in zip(self.groups, self.books, strict=True)], axis=1)
        missed = sum(((residual[:, g] - b[codes[:, i]]) ** 2).sum(1) for i, (g, b) in enumerate(zip(self.groups, self.books, strict=True)))
        return cell, codes.astype(np.uint8), np.sqrt(missed)

    def probes(self, units: np.ndarray, cell: np.ndarray, radius: float) -> np.ndarray:
        """True for every list that can hold a vector within ``radius``.

        A vector of another list lies beyond the plane half-way between the two centres.
        """
        d = squared(units, self.centres)
        apart = np.sqrt(squared(self.centres, self.centres))[cell]
        own = np.take_along_axis(d, cell[:, None], axis=1)
        return d - own <= 2 * radius * apart + 1e-9

    def distances(self, units: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every vector to every coded vector of a list, by table look-up."""
        residual = units - self.centres[cell]
        total = np.zeros((len(units), len(codes)), np.float32)
        for i, (g, b) in enumerate(zip(self.groups, self.books, strict=True)):
            total += squared(residual[:, g], b).astype(np.float32)[:, codes[:, i]]
        return np.sqrt(total)


def _pad(vectors: pa.Array, dims: int) -> np.ndarray:
    """Unit vectors in double precision, filled up with zeros to ``dims`` components."""
    out = np.zeros((len(vectors), dims))
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(dims) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True)
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def _roots(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each of ``ids`` reaches over the links (a, b), given as positions."""
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == root).all():
            return root
        root = new


def near_duplicates(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(vec_id, embedding, label) to one row per vector: n_links, component_id and kept.

    Two vectors are linked when their labels are equal and not null, they have
    equally many components, and their cosine is at least ``similar``. Null and
    zero vectors, and those with null or non-finite components, have no links.
    Vectors that are equal count as one while searching. An empty table gives
    no rows; a repeated row is returned again and counts as another vector.
    """
    spark = vectors.sparkSession
    columns = vectors.select("vec_id", "embedding", "label")
    nonzero = F.exists("embedding", lambda x: x != 0)
    fit = columns.where(usable() & F.col("label").isNotNull() & nonzero)
    alike = parked(fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    count, dims = alike.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return columns.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ON).select("embedding").toArrow()
    index = Quantiser(_pad(sample.column(0).combine_chunks(), dims), min(MOST_LISTS, -(-count // LIST_ROWS)))
    radius = float(np.sqrt(max(0.0, 2 - 2 * similar))) + 1e-6

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, vector, vec_id, copies = batch.columns
            units = _pad(vector, dims)
            cell, codes, missed = index.encode(units)
            probed = index.probes(units, cell, radius)
            offsets = np.concatenate([[0], np.cumsum(probed.sum(1))])
            lists = lambda x, kind: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel(), kind))
            yield pa.RecordBatch.from_arrays(
                [vec_id, copies, label, pa.array(np.diff(vector.offsets.to_numpy()), pa.int32()), pa.array(cell, pa.int32()), lists(codes, pa.int32()), pa.array(missed),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.nonzero(probed)[1], pa.int32())), lists(units, pa.float64())],
                names=["vec_id", "copies", "label", "dims", "cell", "codes", "missed", "probes", "unit"],
            )

    coded = parked(alike.select("label", "embedding", "vec_id", "copies").mapInArrow(
        code, "vec_id bigint, copies bigint, label int, dims int, cell int, codes array<int>, missed double, probes array<int>, unit array<double>"), "codes")
    keys = ["label", "dims", "cell"]
    lists = blocked(coded, keys, BLOCK_ROWS, "held", ("vec_id", "copies", "codes", "missed", "unit"))
    asking = coded.select("vec_id", "copies", "label", "dims", "unit", F.explode("probes").alias("cell"))
    pairs = blocked(asking, keys, BLOCK_ROWS, "asking", ("vec_id", "copies", "unit")).join(lists, keys).select("cell", "asking", "held")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, one, other in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                one, other = one.values, other.values
                q, x = rows_of(one.field("unit")), rows_of(other.field("unit"))
                ids, others = one.field("vec_id").to_numpy(), other.field("vec_id").to_numpy()
                near = index.distances(q, cell, rows_of(other.field("codes"), np.int64)) <= radius + 1e-4 + other.field("missed").to_numpy()
                a, b = np.nonzero(near)
                cosine = (q @ x.T)[a, b] if len(a) > near.size // 50 else np.einsum("ij,ij->i", q[a], x[b])
                linked = (cosine >= similar) & (ids[a] != others[b])
                a, b = a[linked], b[linked]
                links = np.bincount(a, weights=other.field("copies").to_numpy()[b], minlength=len(ids)).astype(np.int64)
                nodes = np.concatenate([ids, others])
                root = _roots(a, len(ids) + b, nodes)
                told = np.concatenate([links > 0, root[len(ids) :] != others])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[told]), pa.array(np.concatenate([links, np.zeros(len(others), np.int64)])[told]), pa.array(root[told])],
                    names=["vec_id", "links", "root"],
                )

    found = parked(pairs.mapInArrow(compare, "vec_id bigint, links bigint, root bigint"), "found")
    roots = component_roots(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = alike.join(links, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "vec_id").alias("root"))
    same = (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    component = F.coalesce("root", "vec_id")
    return columns.join(parked(groups, "groups"), same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all stored vectors with cosine 0.98 or more under one label."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
