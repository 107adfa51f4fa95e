"""Plot-table profiles and summaries agree with their SQL statements."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from trialframe.plans import profiling as p

CASES = [
    (p.table_profile, p.TABLE_PROFILE_SQL),
    (p.missing_report, p.MISSING_REPORT_SQL),
    (p.sparse_column_drop, p.SPARSE_COLUMN_DROP_SQL),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL),
    (p.yield_by_trial_stats, p.YIELD_BY_TRIAL_STATS_SQL),
    (p.mean_yield_by_year_region, p.MEAN_YIELD_BY_YEAR_REGION_SQL),
    (p.frost_label_counts, p.FROST_LABEL_COUNTS_SQL),
    (p.frost_class_weights, p.FROST_CLASS_WEIGHTS_SQL),
    (p.distinct_text_values, p.DISTINCT_TEXT_VALUES_SQL),
    (p.pairwise_correlations, p.PAIRWISE_CORRELATIONS_SQL),
    (p.strongest_pairs, p.STRONGEST_PAIRS_SQL),
    (p.yield_target_correlations, p.YIELD_TARGET_CORRELATIONS_SQL),
    (p.yield_histogram, p.YIELD_HISTOGRAM_SQL),
    (p.yield_density, p.YIELD_DENSITY_SQL),
    (p.yield_box_stats, p.YIELD_BOX_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    root = data_root(scale)
    assert_same(query(spark, root), sql, root)
