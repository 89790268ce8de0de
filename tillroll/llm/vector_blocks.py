"""Blocks of vectors as rows, so that array work runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding") -> Column:
    """True for vectors that are not null and hold only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad, F.lit(False))


def blocked(vectors: DataFrame, keys: list[str], rows: int, name: str, columns: tuple[str, ...] = ("vec_id", "embedding")) -> DataFrame:
    """Gather ``columns`` of the vectors into blocks of about ``rows`` vectors with equal keys.

    Members are dealt by a hash of their id over as many blocks as the count
    of the keys needs, so no block grows with the data or with a hot key.
    """
    counts = vectors.groupBy(*keys).count().withColumn("blocks", F.ceil(F.col("count") / rows)).drop("count")
    dealt = vectors.join(counts, keys).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    return dealt.groupBy(*keys, "block").agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block")


def rows_of(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def matrix(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the (vectors x components) matrix of one block."""
    return members.values.field("vec_id").to_numpy(), rows_of(members.values.field("embedding"))
