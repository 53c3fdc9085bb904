"""The two-pass exact percentile against a brute-force computation, on made-up values."""

import math
import random

import pytest

from cardlake.operators.percentiles import approx_percentile, exact_percentile


def brute(values, p):
    v = sorted(values)
    if not v:
        return None
    r = p * (len(v) - 1)
    lo, hi = v[math.floor(r)], v[math.ceil(r)]
    return lo + (r - math.floor(r)) * (hi - lo)


@pytest.mark.parametrize("p", [0.0, 0.1, 0.5, 0.9, 0.999, 1.0])
def test_grouped_bracket_path_matches_brute_force(spark, p):
    rng = random.Random(7)
    rows = []
    for g, n in [("big", 5000), ("ties", 3000), (None, 1200), ("one", 1)]:
        for _ in range(n):
            value = round(rng.lognormvariate(3, 1), 2) if g != "ties" else float(rng.randint(1, 5))
            rows.append((g, value))
    rows += [("big", None)] * 50
    df = spark.createDataFrame(rows, "g string, v double")
    # a small sketch accuracy forces the bracket path on the larger groups
    got = {r["g"]: (r["n"], r["pct"]) for r in exact_percentile(df, "v", p, by=["g"], accuracy=200, name="pct").collect()}
    for g in ["big", "ties", None, "one"]:
        values = [v for gg, v in rows if gg == g and v is not None]
        assert got[g][0] == len(values)
        assert got[g][1] == pytest.approx(brute(values, p), rel=1e-12)


def test_global_percentile_matches_brute_force(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-100, 1000), 2) for _ in range(20000)] + [5.0] * 3000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_percentile(df, "v", 0.9, accuracy=500, name="pct").first()
    assert row["n"] == len(values)
    assert row["pct"] == pytest.approx(brute(values, 0.9), rel=1e-12)


def test_empty_input_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_percentile(df, "v", 0.9, name="pct").first()["pct"] is None


def test_approximate_percentile_rank_error(spark):
    rng = random.Random(11)
    values = [rng.random() for _ in range(50000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    eps = 0.001
    got = approx_percentile(df, "v", 0.9, eps, name="pct").first()["pct"]
    s = sorted(values)
    n = len(s)
    below_or_equal = sum(1 for v in s if v <= got)
    strictly_below = sum(1 for v in s if v < got)
    assert got in set(values)
    assert below_or_equal >= math.floor((0.9 - eps) * n)
    assert strictly_below <= math.ceil((0.9 + eps) * n)


@pytest.mark.parametrize("p", [0.0, 0.37, 0.9, 1.0])
def test_narrowed_brackets_match_brute_force(spark, p):
    rng = random.Random(19)
    rows = [(g, rng.random() * 1000) for g in ("a", "b", None) for _ in range(4000)]
    rows += [("a", 5.0)] * 500 + [("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    # a tiny limit forces the grid narrowing on every group
    got = {r["g"]: r["pct"] for r in exact_percentile(df, "v", p, by=["g"], accuracy=300, name="pct",
                                                       max_bracket_values=5).collect()}
    for g in ("a", "b", None, "c"):
        assert got[g] == pytest.approx(brute([v for gg, v in rows if gg == g], p), rel=1e-12)
    values = [v for _, v in rows]
    one = exact_percentile(df, "v", p, accuracy=300, name="pct", max_bracket_values=5).first()["pct"]
    assert one == pytest.approx(brute(values, p), rel=1e-12)
