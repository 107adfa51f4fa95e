"""Weather ingest, fusion, soil coercion and trial-table joins agree with their SQL statements."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_result
from trialframe.plans import fusion as f

CASES = [
    (f.weather_file_ingest, f.WEATHER_FILE_INGEST_SQL),
    (f.weather_summary_by_trial, f.WEATHER_SUMMARY_BY_TRIAL_SQL),
    (f.plot_weather_fusion, f.PLOT_WEATHER_FUSION_SQL),
    (f.soil_numeric_coercion, f.SOIL_NUMERIC_COERCION_SQL),
    (f.rain_row_total, f.RAIN_ROW_TOTAL_SQL),
    (f.stack_trial_tables, f.STACK_TRIAL_TABLES_SQL),
    (f.null_safe_trial_join, f.NULL_SAFE_TRIAL_JOIN_SQL),
    (f.fused_trial_table, f.FUSED_TRIAL_TABLE_SQL),
    (f.iqr_feature_bounds, f.IQR_FEATURE_BOUNDS_SQL),
    (f.scenario_grid, f.SCENARIO_GRID_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    root = data_root(scale)
    assert_same(query(spark, root), sql, root)


def test_variance_inflation_matches_least_squares(spark):
    root = data_root("sf0.01")
    got = {r["column_name"]: r["vif"] for r in f.variance_inflation(spark, root).collect()}
    cols = list(f.ENVIRONMENT_FEATURES)
    rows = duckdb_result(f"SELECT {', '.join(cols)} FROM ({f.FUSED_TABLE_SQL})", root).dropna()
    x = rows.to_numpy(dtype=float)
    for j, c in enumerate(cols):
        others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ beta
        r2 = 1 - resid.var() / x[:, j].var()
        assert got[c] == pytest.approx(1 / (1 - r2), rel=1e-6)
