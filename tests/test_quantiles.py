"""Exact distributed quantiles agree with numpy on planted groups.

Small ``window_rows`` and ``buckets`` force the multi-level narrowing that
large groups take, so the path that never ranks a whole group in one task is
checked on data that fits in a test.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from trialframe.operators.stats import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _planted(seed: int = 7) -> list[tuple[str, float | None]]:
    rng = np.random.default_rng(seed)
    rows: list[tuple[str, float | None]] = []
    # One hot group with a third of all rows, many repeats of one value.
    rows += [("hot", float(x)) for x in rng.normal(50, 10, 900)]
    rows += [("hot", 42.0)] * 600
    rows += [("spread", float(x)) for x in rng.uniform(-1e6, 1e6, 1500)]
    rows += [("ties", float(x)) for x in rng.integers(0, 3, 400)]
    rows += [("one", 3.5)]
    rows += [("gaps", None), ("gaps", float("nan")), ("gaps", 1.0), ("gaps", 2.0)]
    rows += [("empty", None), ("empty", float("nan"))]
    return rows


def _expected(rows):
    groups: dict[str, list[float]] = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    return {g: (len(vs), list(np.quantile(np.array(vs), PROBS))) for g, vs in groups.items()}


@pytest.mark.parametrize("window_rows,buckets", [(2_000_000, 256), (40, 4), (7, 2)])
def test_grouped_quantiles_match_numpy(spark, window_rows, buckets):
    rows = _planted()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r["g"]: (r["n"], [r[f"q{i}"] for i in range(len(PROBS))])
        for r in exact_quantiles(df, ["g"], "v", PROBS, window_rows=window_rows, buckets=buckets).collect()
    }
    want = _expected(rows)
    assert set(got) == set(want)
    for g, (n, qs) in want.items():
        assert got[g][0] == n
        assert got[g][1] == pytest.approx(qs, rel=1e-12, abs=1e-9), g


def test_ungrouped_quantiles_match_numpy(spark):
    rows = _planted(11)
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, [], "v", PROBS, window_rows=50, buckets=8).collect()
    values = np.array([v for _, v in rows if v is not None and not math.isnan(v)])
    assert len(got) == 1
    assert got[0]["n"] == len(values)
    assert [got[0][f"q{i}"] for i in range(len(PROBS))] == pytest.approx(list(np.quantile(values, PROBS)))


def test_buckets_must_be_a_power_of_two(spark):
    df = spark.createDataFrame([("a", 1.0)], "g string, v double")
    with pytest.raises(ValueError):
        exact_quantiles(df, ["g"], "v", PROBS, buckets=6)


def test_rows_of_a_large_group_are_narrowed_before_they_meet(spark):
    df = spark.range(3000).selectExpr("if(id < 1, 'one', 'hot') AS g", "double(id) AS v")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = exact_quantiles(df, ["g"], "v", [0.5], window_rows=100, buckets=8)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan
