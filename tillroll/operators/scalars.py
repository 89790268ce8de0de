"""Attaching one-row aggregates (anchors, ranges, moments) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars`` to every row of ``df``.

    ``scalars`` must be a global aggregate (``df.agg(...)``, optionally
    filtered), which Spark guarantees to be at most one row; it is broadcast,
    so every task reads the few values locally and ``df`` is never shuffled.
    When ``scalars`` has no row (for example the range of an empty column),
    the result has no rows either.
    """
    return df.crossJoin(F.broadcast(scalars))
