"""Distribution statistics: profiles, descriptive statistics, histograms,
kernel densities, box-plot statistics and correlation matrices.

Each statistic is computed where the data lives. Scalars every row needs
(ranges, bandwidths, fences) come from one small aggregate that is broadcast
or read back as one row; no statistic gathers the rows of a table or of a
cluster into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.quantiles import approx_quantiles, exact_quantiles
from tillroll.operators.scalars import attach_scalars

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, non-null count, row and column counts.

    All counts come from a single aggregation pass.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t).alias("data_type"),
                F.col(f"__nn{i}").cast("long").alias("non_null"),
            )
            for i, (c, t) in enumerate(df.dtypes)
        ]
    )
    return counts.select(F.explode(entries).alias("e"), "__rows").select(
        "e.column_name",
        "e.data_type",
        "e.non_null",
        F.col("__rows").cast("long").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
    )


def _long_form(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to (group..., column_name, value double)."""
    return df.select(
        *group_cols,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("kv"),
    ).select(*group_cols, "kv.column_name", "kv.value")


def describe(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int = 1_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column.

    Quartiles interpolate linearly between neighbours at rank (n − 1)·q.
    With ``exact=False`` they are sketch values within n/accuracy ranks.
    A column with no values gives count 0 and NULLs.
    """
    columns = list(columns) if columns else numeric_columns(df)
    long = _long_form(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quantiles = exact_quantiles if exact else (lambda *a, **k: approx_quantiles(*a, accuracy=accuracy, **k))
    quarts = quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"]).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(quarts, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"),
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def _bin_of(v, lo, width, bins: int):
    """Bin number 1..bins of value v for edges lo + b·width, last bin closed.

    The arithmetic guess is corrected against the edges exactly as they are
    reported, so a value on an edge always lands in the bin whose lower edge
    it equals.
    """
    guess = F.least(F.greatest(F.floor((v - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = lo + (guess - 1).cast("double") * width
    upper = lo + guess.cast("double") * width
    return (
        F.when((v < lower) & (guess > 1), guess - 1)
        .when((v >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )


def _range_row(df: DataFrame, col: str) -> DataFrame:
    """One row (lo, hi, width-basis) with a constant range widened by ±0.5."""
    stats = df.agg(F.min(col).cast("double").alias("lo0"), F.max(col).cast("double").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    return stats.where(F.col("lo0").isNotNull()).select(
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )


def histogram_by(
    df: DataFrame,
    col: str,
    by: str | None,
    bins: int = 50,
    range_from: DataFrame | None = None,
) -> DataFrame:
    """Equal-width histogram of ``col`` (per ``by`` group when given), empty bins kept.

    Bins span [lo, hi] of ``range_from`` (default: ``df``); bin b holds values
    from lo + (b−1)·w up to but not including lo + b·w, and the last bin
    also holds hi. Values outside the range are not counted. The range is a
    one-row aggregate joined as a broadcast scalar; counts are one grouped
    aggregation; empty bins come from a ``sequence`` per group, not a join
    with the data.
    """
    rng = _range_row(range_from if range_from is not None else df, col)
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    group = [by] if by else []
    v = F.col(col).cast("double")
    values = attach_scalars(df.where(v.isNotNull()).select(*group, v.alias("v")), rng)
    inside = (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    counts = (
        values.where(inside)
        .select(*group, _bin_of(F.col("v"), F.col("lo"), F.col("w"), bins).alias("bin"))
        .groupBy(*group, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if by:
        groups = df.where(F.col(by).isNotNull()).select(by).distinct()
    else:
        groups = rng.select(F.lit(1).alias("__one"))
    grid = attach_scalars(groups, rng).select(
        *group, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    out = grid.join(counts, [*group, "bin"], "left").select(
        *group,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("count"),
    )
    return out.orderBy(*group, "bin")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of one column over its full range, empty bins kept."""
    return histogram_by(df, col, None, bins=bins)


def density(df: DataFrame, col: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density at ``points`` even points over [min, max].

    Bandwidth h = s·n^(−1/5) (Scott's rule, s the sample deviation). Equal
    values are first counted together, so each distinct value is expanded to
    the grid once with its weight, and only to the grid points its kernel
    reaches in double precision; each map task then emits at most one
    partial sum per grid point; points that no kernel reaches have density 0. ``scaled_density`` multiplies by n·(hi−lo)/bins
    so the curve overlays a ``bins``-bin histogram of counts. Fewer than two
    values, or s = 0, give no rows.
    """
    v = F.col(col).cast("double")
    values = df.where(v.isNotNull()).select(v.alias("x"))
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "n", "lo", "hi", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")
    )
    weighted = values.groupBy("x").agg(F.count(F.lit(1)).alias("wt"))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    # Only grid points within KERNEL_REACH bandwidths of x get a non-zero
    # kernel in double precision; the others would add exactly 0.0, so each
    # value is expanded to its reachable points only.
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(1), F.floor((F.col("x") - reach - F.col("lo")) / step).cast("int") + 1)
    last = F.least(F.lit(points), F.ceil((F.col("x") + reach - F.col("lo")) / step).cast("int") + 1)
    expanded = (
        attach_scalars(weighted, stats)
        .withColumn("__first", first)
        .withColumn("__last", last)
        .where(F.col("__first") <= F.col("__last"))
        .select("wt", "x", "h", "lo", "n", "hi", F.explode(F.sequence("__first", "__last")).alias("point"))
    )
    px = F.col("lo") + (F.col("point") - 1).cast("double") * step
    u = (px - F.col("x")) / F.col("h")
    kernel_sum = expanded.groupBy("point").agg(F.sum(F.col("wt") * F.exp(-u * u / 2)).alias("ksum"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    dens = F.coalesce("ksum", F.lit(0.0)) / norm
    grid = stats.select(F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), "n", "lo", "hi", "h")
    return grid.join(kernel_sum, "point", "left").select(
        F.col("point").cast("int").alias("point"),
        px.alias("x"),
        dens.alias("density"),
        (dens * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("scaled_density"),
    )


BOX_MEASURES = ("total_spend", "recency_days")

# exp(-u*u/2) is exactly 0.0 in double precision beyond |u| of about 38.6.
KERNEL_REACH = 39.0


def _box_long(segments: DataFrame, measures: Sequence[str]) -> DataFrame:
    return segments.where(F.col("cluster").isNotNull()).select(
        F.col("cluster").cast("int").alias("Cluster"),
        F.col("customer_id"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        ).alias("kv"),
    ).select("Cluster", "customer_id", "kv.measure", "kv.value").where(F.col("value").isNotNull())


def _fences(long: DataFrame) -> DataFrame:
    q = exact_quantiles(long, ["Cluster", "measure"], "value", [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    return q.select(
        "Cluster",
        "measure",
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )


def box_stats(segments: DataFrame, measures: Sequence[str] = BOX_MEASURES) -> DataFrame:
    """Per cluster and measure: quartiles, IQR, 1.5·IQR whiskers and outlier count.

    The fences (one row per cluster and measure) are broadcast back to the
    rows; whiskers and outlier counts are then one conditional aggregation.
    """
    long = _box_long(segments, measures)
    fences = _fences(long).persist()
    within = (F.col("value") >= F.col("lo_fence")) & (F.col("value") <= F.col("hi_fence"))
    whiskers = (
        long.join(F.broadcast(fences.select("Cluster", "measure", "lo_fence", "hi_fence")), ["Cluster", "measure"])
        .groupBy("Cluster", "measure")
        .agg(
            F.min(F.when(within, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(within, F.col("value"))).alias("upper_whisker"),
            F.count_if(~within).cast("long").alias("n_outliers"),
        )
    )
    return fences.join(whiskers, ["Cluster", "measure"]).select(
        "Cluster",
        "measure",
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )


def box_outliers(segments: DataFrame, measures: Sequence[str] = BOX_MEASURES) -> DataFrame:
    """Every row and measure whose value lies outside its cluster's 1.5·IQR fences."""
    long = _box_long(segments, measures)
    fences = _fences(long)
    return (
        long.join(F.broadcast(fences.select("Cluster", "measure", "lo_fence", "hi_fence")), ["Cluster", "measure"])
        .where((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence")))
        .select("Cluster", "measure", F.col("customer_id").alias("CustomerID"), "value")
    )


SEGMENT_NUMERIC_COLUMNS = (
    "customer_id",
    "total_spend",
    "num_orders",
    "avg_order_value",
    "recency_days",
    "cluster",
    "clv_estimate",
)


def correlations(df: DataFrame, columns: Sequence[str] | None = None, by: str | None = None) -> DataFrame:
    """Pearson matrix over pairwise complete rows, as (column_a, column_b, r) rows.

    All pairs come from one aggregation of co-moments (``regr_sxy``,
    ``regr_sxx``, ``regr_syy`` skip rows where either value is NULL). r is NULL
    with fewer than two rows or a constant column, the diagonal is exactly 1
    otherwise, and each unordered pair is computed once so r(a, b) = r(b, a).
    With ``by``, one matrix per non-null group.
    """
    columns = list(columns) if columns else numeric_columns(df)
    data = df if by is None else df.where(F.col(by).isNotNull())
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_sxy(ya, xb).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(ya, xb).alias(f"sxx_{i}_{j}"),
                F.regr_syy(ya, xb).alias(f"syy_{i}_{j}"),
            ]
            pairs.append((i, j))
    group = [F.col(by).cast("int").alias("Cluster")] if by else []
    moments = data.groupBy(*group).agg(*aggs) if by else data.agg(*aggs)
    entries = []
    for i, j in pairs:
        sxy, sxx, syy = F.col(f"sxy_{i}_{j}"), F.col(f"sxx_{i}_{j}"), F.col(f"syy_{i}_{j}")
        defined = (sxx > 0) & (syy > 0)
        r = F.when(defined, F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy))
        entries.append(F.struct(F.lit(columns[i]).alias("column_a"), F.lit(columns[j]).alias("column_b"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(columns[j]).alias("column_a"), F.lit(columns[i]).alias("column_b"), r.alias("r")))
    keep = ["Cluster"] if by else []
    return moments.select(*keep, F.explode(F.array(*entries)).alias("e")).select(
        *keep,
        "e.column_a",
        "e.column_b",
        F.when(F.col("e.r").isNotNull(), F.least(F.greatest(F.col("e.r"), F.lit(-1.0)), F.lit(1.0))).alias("r"),
    )


def _histogram_sql(column: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM customer_segments WHERE {column} IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + CAST(i - 1 AS DOUBLE) * ((hi - lo) / {bins}) AS lower,
             lo + CAST(i AS DOUBLE) * ((hi - lo) / {bins}) AS upper, hi
      FROM r, range(1, {bins + 1}) t(i))
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = {bins} AND x <= hi))) AS BIGINT) AS count
FROM b
"""


def _density_sql(column: str, points: int = 200, bins: int = 50) -> str:
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM customer_segments WHERE {column} IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT CAST(i AS INTEGER) AS point, lo + CAST(i - 1 AS DOUBLE) * ((hi - lo) / {points - 1}) AS px,
             n, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, lo, hi
      FROM s, range(1, {points + 1}) t(i) WHERE n >= 2 AND sd > 0)
SELECT point, px AS x,
       sum(exp(-(((px - x) / h) * ((px - x) / h)) / 2)) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-(((px - x) / h) * ((px - x) / h)) / 2)) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / {bins} AS scaled_density
FROM p, v GROUP BY point, px, n, h, lo, hi
"""


# Fifty-bin histograms and 200-point kernel densities of spend and recency, as DuckDB SQL.
SPEND_HISTOGRAM_SQL = _histogram_sql("total_spend", 50)
RECENCY_HISTOGRAM_SQL = _histogram_sql("recency_days", 50)
SPEND_DENSITY_SQL = _density_sql("total_spend")
RECENCY_DENSITY_SQL = _density_sql("recency_days")

# Forty-bin spend histogram per cluster on the whole table's range, as DuckDB SQL.
SPEND_HISTOGRAM_BY_CLUSTER_SQL = """
WITH v AS (SELECT CAST(cluster AS INTEGER) AS Cluster, total_spend AS x FROM customer_segments
           WHERE cluster IS NOT NULL AND total_spend IS NOT NULL),
r AS (SELECT CASE WHEN min(total_spend) = max(total_spend) THEN min(total_spend) - 0.5 ELSE min(total_spend) END AS lo,
             CASE WHEN min(total_spend) = max(total_spend) THEN max(total_spend) + 0.5 ELSE max(total_spend) END AS hi
      FROM customer_segments HAVING count(total_spend) > 0),
c AS (SELECT DISTINCT CAST(cluster AS INTEGER) AS Cluster FROM customer_segments WHERE cluster IS NOT NULL),
b AS (SELECT Cluster, CAST(i AS INTEGER) AS bin, lo + CAST(i - 1 AS DOUBLE) * ((hi - lo) / 40) AS lower,
             lo + CAST(i AS DOUBLE) * ((hi - lo) / 40) AS upper, hi
      FROM c, r, range(1, 41) t(i))
SELECT Cluster, bin, lower, upper,
       CAST((SELECT count(*) FROM v WHERE v.Cluster = b.Cluster AND x >= lower
             AND (x < upper OR (bin = 40 AND x <= hi))) AS BIGINT) AS count
FROM b
"""

# Descriptive statistics of the numeric segment columns, as DuckDB SQL.
DESCRIBE_SEGMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max FROM customer_segments"""
    for c in SEGMENT_NUMERIC_COLUMNS
)

_BOX_LONG_SQL = """
WITH long AS (
    SELECT CAST(cluster AS INTEGER) AS Cluster, customer_id, 'total_spend' AS measure, CAST(total_spend AS DOUBLE) AS value
    FROM customer_segments WHERE cluster IS NOT NULL AND total_spend IS NOT NULL
    UNION ALL
    SELECT CAST(cluster AS INTEGER), customer_id, 'recency_days', CAST(recency_days AS DOUBLE)
    FROM customer_segments WHERE cluster IS NOT NULL AND recency_days IS NOT NULL
), q AS (
    SELECT Cluster, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY Cluster, measure
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q
)"""

# Box-plot statistics of spend and recency per cluster, as DuckDB SQL.
BOX_STATS_SQL = _BOX_LONG_SQL + """
SELECT f.Cluster, f.measure, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, f.iqr,
       min(l.value) FILTER (WHERE l.value >= f.lo_fence AND l.value <= f.hi_fence) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value >= f.lo_fence AND l.value <= f.hi_fence) AS upper_whisker,
       CAST(count(*) FILTER (WHERE l.value < f.lo_fence OR l.value > f.hi_fence) AS BIGINT) AS n_outliers
FROM f JOIN long l ON l.Cluster = f.Cluster AND l.measure = f.measure
GROUP BY f.Cluster, f.measure, f.n, f.q1, f.median, f.q3, f.iqr
"""

# Outlier points of the per-cluster box plots, as DuckDB SQL.
BOX_OUTLIERS_SQL = _BOX_LONG_SQL + """
SELECT l.Cluster, l.measure, l.customer_id AS CustomerID, l.value
FROM long l JOIN f ON l.Cluster = f.Cluster AND l.measure = f.measure
WHERE l.value < f.lo_fence OR l.value > f.hi_fence
"""


def _correlation_sql(by_cluster: bool) -> str:
    cols = SEGMENT_NUMERIC_COLUMNS
    key = "CAST(cluster AS INTEGER) AS Cluster, " if by_cluster else ""
    group = " WHERE cluster IS NOT NULL GROUP BY cluster" if by_cluster else ""
    keep = "Cluster, " if by_cluster else ""
    parts = []
    for a in cols:
        for b in cols:
            ya, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            if a == b:
                r = f"CASE WHEN regr_sxx({ya}, {xb}) > 0 THEN 1.0 END"
            else:
                r = (
                    f"CASE WHEN regr_sxx({ya}, {xb}) > 0 AND regr_syy({ya}, {xb}) > 0 THEN "
                    f"regr_sxy({ya}, {xb}) / sqrt(regr_sxx({ya}, {xb}) * regr_syy({ya}, {xb})) END"
                )
            parts.append(f"SELECT {key}'{a}' AS column_a, '{b}' AS column_b, CAST({r} AS DOUBLE) AS r FROM customer_segments{group}")
    return f"SELECT {keep}column_a, column_b, CASE WHEN r IS NOT NULL THEN least(greatest(r, -1.0), 1.0) END AS r FROM (" + " UNION ALL ".join(parts) + ")"


# Pearson matrices of the numeric segment columns, whole table and per cluster, as DuckDB SQL.
FEATURE_CORRELATIONS_SQL = _correlation_sql(False)
CLUSTER_CORRELATIONS_SQL = _correlation_sql(True)

# Shape and per-column profile of the stored segment table, as DuckDB SQL.
SEGMENTS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count FROM customer_segments"
    for c, t in (
        ("customer_id", "bigint"),
        ("total_spend", "double"),
        ("num_orders", "bigint"),
        ("avg_order_value", "double"),
        ("recency_days", "int"),
        ("cluster", "int"),
        ("churn_risk", "string"),
        ("clv_estimate", "double"),
        ("segment", "string"),
    )
)
