"""Cultivar responses and trial seasons against SQL, and the rain model against ordinary least squares."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from trialframe.operators.lines import two_sided_p
from trialframe.plans import modelling
from trialframe.plans import responses as r

CASES = [
    (r.yield_residuals, r.YIELD_RESIDUALS_SQL),
    (r.cultivar_adaptability, r.CULTIVAR_ADAPTABILITY_SQL),
    (r.cultivar_stability_by_region, r.CULTIVAR_STABILITY_BY_REGION_SQL),
    (r.flowering_frost_exposure, r.FLOWERING_FROST_EXPOSURE_SQL),
    (r.weather_growing_season_summary, r.WEATHER_GROWING_SEASON_SUMMARY_SQL),
    (r.trial_source_coverage, r.TRIAL_SOURCE_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    root = data_root(scale)
    assert_same(query(spark, root), sql, root)


def test_student_t_chances():
    # Two-sided 5 % points of the published t table.
    for df, t in [(1, 12.7062), (5, 2.5706), (30, 2.0423), (10**6, 1.95997)]:
        assert two_sided_p(np.array([t, -t]), df) == pytest.approx([0.05, 0.05], abs=1e-5)


def test_rain_effects_equal_least_squares(spark):
    rng = np.random.default_rng(5)
    names = np.array(list("abcde"))[rng.integers(0, 5, 200)]
    rain = rng.normal(300, 50, 200)
    y = 100 + 0.5 * rain + 40 * (names == "c") - 0.1 * rain * (names == "d") + rng.normal(0, 5, 200)
    rows = spark.createDataFrame(list(zip(names.tolist(), rain.tolist(), y.tolist(), strict=True)),
                                 "CultivarID string, rain_total double, GrainYield_gm2 double")
    own = (names[:, None] == np.array(list("bcde"))).astype(float)
    x = (rain - rain.mean())[:, None]
    design = np.hstack([np.ones((200, 1)), own, x, own * x])
    inverse = np.linalg.inv(design.T @ design)
    beta = inverse @ design.T @ y
    error = np.sqrt(np.diag(inverse) * ((y - design @ beta) ** 2).sum() / (200 - 10))
    got = {t["term"]: t for t in r.rain_effects(rows, alpha=1.1).collect()}
    assert set(got) == {f"CultivarID[{n}]" for n in "bcde"}
    for i, n in enumerate("bcde", 1):
        assert got[f"CultivarID[{n}]"]["estimate"] == pytest.approx(beta[i])
        assert got[f"CultivarID[{n}]"]["std_error"] == pytest.approx(error[i])
    assert r.rain_effects(rows).first()["term"] == "CultivarID[c]"


def test_model_tables_do_not_read_comments(spark, monkeypatch):
    monkeypatch.setattr(modelling, "_stored", lambda df: df)
    for rows in (modelling.yield_rows, modelling.frost_rows):
        plan = rows(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "GrainYield_gm2" in plan or "FrostDamage" in plan
        assert "GeneralCommentsDoNotUse" not in plan


def test_linear_model_names_levels_and_leaves_one_out(spark):
    out = modelling.linear_yield_model(spark, data_root("sf0.01")).where("kind = 'coefficient'").collect()
    states = {t["name"] for t in out if t["name"].startswith("State_") and not t["name"].endswith("__unknown")}
    found = modelling.yield_rows(spark, data_root("sf0.01")).where("split = 'train' and State is not null").select("State").distinct()
    assert states == {f"State_{s['State']}" for s in found.orderBy("State").collect()[1:]}
