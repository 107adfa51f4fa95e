"""Per-trial measure reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from trialframe.plans import trials as t

CASES = [
    (t.trial_measure_stats, t.TRIAL_MEASURE_STATS_SQL),
    (t.top_trials_by_measure, t.TOP_TRIALS_BY_MEASURE_SQL),
    (t.harvest_length_by_sowing_year, t.HARVEST_LENGTH_BY_SOWING_YEAR_SQL),
    (t.harvest_length_by_region, t.HARVEST_LENGTH_BY_REGION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    root = data_root(scale)
    assert_same(query(spark, root), sql, root)


def test_each_measure_ranks_at_most_fifty_trials(spark):
    df = t.top_trials_by_measure(spark, data_root("sf0.01"))
    counts = {r["measure"]: r["count"] for r in df.groupBy("measure").count().collect()}
    assert set(counts) <= set(t.TRIAL_MEASURES)
    assert all(0 < c <= 50 for c in counts.values())
