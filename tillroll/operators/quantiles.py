"""Exact, interpolated quantiles per group without gathering a group in one task.

Spark's exact ``percentile``/``median`` keeps every distinct value of a group
in one aggregation buffer, so a group holding a third of the table lands on
one task. Here each quantile is found in three bounded steps:

1. One map-side combined pass per group: count, min, max and a GK sketch
   (``percentile_approx``) at q ± 3/accuracy. The sketch's rank error is at
   most n/accuracy, so the two sketch values bracket the ranks needed.
2. A second pass counts, per group and quantile, the values below the bracket
   and the occurrences of each distinct value inside it, in one shuffle. The
   bracket holds about 8·n/accuracy values, and groups smaller than
   2·accuracy use their whole range, so no step holds more than a bounded
   number of values. The input itself is never persisted; it is read twice.
3. A running count over the bracket (a window over bounded rows) finds the
   values at ranks floor(h) and floor(h)+1, h = (n − 1)·q, and interpolates.

The result equals NumPy's and DuckDB's ``quantile_cont`` (linear
interpolation). A bracket that misses its ranks raises instead of returning a
wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000

# Above this many groups the per-group bracket table is joined by shuffle
# rather than broadcast.
BROADCAST_GROUP_LIMIT = 100_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per group, the linearly interpolated quantiles of ``value_col`` at ``probs``.

    NULL values are skipped; a group with no values gets no row. Output
    columns are the group columns, ``n`` and one double column per
    probability (named by ``names`` or ``q0``, ``q1``, ...).
    """
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("exact_quantiles needs at least one group column")
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    eps = 3.0 / accuracy
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())

    # Step 1: counts, ranges and sketch brackets (one map-side combined pass).
    sketch_probs = []
    for p in probs:
        sketch_probs += [max(0.0, p - eps), min(1.0, p + eps)]
    stats = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.percentile_approx("v", sketch_probs, accuracy).alias("sk"),
    )
    small = F.col("n") < F.lit(2 * accuracy)
    brackets = stats.select(
        *group_cols,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.lit(float(p)).alias("p"),
                        F.when(small, F.col("vmin")).otherwise(F.col("sk")[2 * i]).alias("lo"),
                        F.when(small, F.col("vmax")).otherwise(F.col("sk")[2 * i + 1]).alias("hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("b"),
    ).select(*group_cols, "n", "b.*")
    brackets = brackets.withColumn("h", (F.col("n") - 1).cast("double") * F.col("p"))
    brackets = brackets.withColumn("r0", F.floor("h").cast("long")).persist()

    n_groups = brackets.count() // max(1, len(probs))
    side = F.broadcast(brackets) if n_groups <= BROADCAST_GROUP_LIMIT else brackets

    # Step 2: one pass over the values. A value below its bracket is counted
    # under a NULL key, a value inside it under its own value; values above
    # are dropped before the shuffle.
    keys = [*group_cols, "qi"]
    counts = (
        values.join(side.select(*group_cols, "qi", "lo", "hi"), group_cols, "inner")
        .where(F.col("v") <= F.col("hi"))
        .select(*keys, F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("bv"))
        .groupBy(*keys, "bv")
        .agg(F.count(F.lit(1)).alias("c"))
        .persist()
    )
    below = counts.where(F.col("bv").isNull()).select(*keys, F.col("c").alias("below"))
    inside = counts.where(F.col("bv").isNotNull()).select(*keys, F.col("bv").alias("v"), "c")

    # Step 3: running counts over the bracket rows only.
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (
        inside.join(brackets.select(*keys, "n", "h", "r0"), keys)
        .join(below, keys, "left")
        .withColumn("below", F.coalesce("below", F.lit(0)))
        .withColumn("upto", F.col("below") + F.sum("c").over(w))
        .withColumn("from_rank", F.col("upto") - F.col("c"))
    )
    # Value at rank r (0-based) is the row with from_rank <= r < upto.
    r1 = F.least(F.col("r0") + 1, F.col("n") - 1)
    picked = located.groupBy(*keys, "n", "h", "r0").agg(
        F.max(F.when((F.col("from_rank") <= F.col("r0")) & (F.col("r0") < F.col("upto")), F.col("v"))).alias("v0"),
        F.max(F.when((F.col("from_rank") <= r1) & (r1 < F.col("upto")), F.col("v"))).alias("v1"),
    )
    value = F.col("v0") + (F.col("h") - F.col("r0")) * (F.col("v1") - F.col("v0"))
    checked = F.when(
        F.col("v0").isNull() | F.col("v1").isNull(),
        F.raise_error(F.lit("quantile bracket missed its rank; raise the accuracy")),
    ).otherwise(value)
    per_q = picked.select(*group_cols, "n", "qi", checked.cast("double").alias("value"))
    out = per_q.groupBy(*group_cols, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("value"))).alias(names[i]) for i in range(len(probs))]
    )
    return out


# In smaller groups the exact quartiles are as cheap and mean more.
EXACT_BELOW = 100


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int = 1_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per group, GK-sketch quantiles: values whose rank is within n/accuracy of target.

    One map-side combined pass with fixed-size sketches. Groups with fewer
    than ``EXACT_BELOW`` values are answered exactly (interpolated) instead.
    """
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("approx_quantiles needs at least one group column")
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    v = F.col(value_col).cast("double")
    base = df.select(*group_cols, v.alias("v")).where(F.col("v").isNotNull())
    sketch = base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(probs), accuracy).alias("sk"),
    )
    small_groups = sketch.where(F.col("n") < EXACT_BELOW).select(*group_cols)
    exact_small = exact_quantiles(base.join(small_groups, group_cols, "left_semi"), group_cols, "v", probs, names=names)
    large = sketch.where(F.col("n") >= EXACT_BELOW).select(
        *group_cols, "n", *[F.col("sk")[i].alias(names[i]) for i in range(len(probs))]
    )
    return large.unionByName(exact_small)
