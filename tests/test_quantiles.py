import numpy as np
import pytest

from tillroll.operators.quantiles import approx_quantiles, exact_quantiles


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Group 0 is large and full of ties (a hot value), group 1 is small,
    # group 2 has one value, group 3 only NULLs.
    for v in rng.integers(0, 50, size=6000):
        rows.append((0, float(v)))
    for v in rng.normal(size=9):
        rows.append((1, float(v)))
    rows.append((2, 5.0))
    rows.append((3, None))
    return spark.createDataFrame(rows, "g int, v double"), rows


def numpy_quantiles(rows, g, probs):
    vals = np.array([v for k, v in rows if k == g and v is not None])
    return [float(np.quantile(vals, p)) for p in probs]


def test_exact_matches_numpy_through_brackets(values):
    df, rows = values
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    # A small accuracy forces the sketch-bracket path on group 0.
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=500).collect()}
    assert set(got) == {0, 1, 2}
    for g in (0, 1, 2):
        exp = numpy_quantiles(rows, g, probs)
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(exp, abs=1e-12)
    assert got[0]["n"] == 6000


def test_approx_rank_error_is_bounded(values):
    df, rows = values
    got = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", [0.5], accuracy=1000, names=["m"]).collect()}
    vals = np.sort(np.array([v for k, v in rows if k == 0]))
    n = len(vals)
    lo = np.searchsorted(vals, got[0]["m"], "left")
    hi = np.searchsorted(vals, got[0]["m"], "right") - 1
    target = (n - 1) * 0.5
    assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n
    assert got[1]["m"] == pytest.approx(numpy_quantiles(rows, 1, [0.5])[0])
