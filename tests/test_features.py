"""Feature, demand and split queries against their reference SQL."""

from __future__ import annotations

import pytest

from ridescope.plans import features as f
from tests.conftest import assert_same_rows

CASES = [
    (f.rider_history, f.RIDER_HISTORY_SQL),
    (f.cancel_feature_table, f.CANCEL_FEATURE_TABLE_SQL),
    (f.hourly_demand_table, f.HOURLY_DEMAND_TABLE_SQL),
    (f.daily_demand_table, f.DAILY_DEMAND_TABLE_SQL),
    (f.expected_completions, f.EXPECTED_COMPLETIONS_SQL),
    (f.lagged_completions, f.LAGGED_COMPLETIONS_SQL),
    (f.time_split, f.TIME_SPLIT_SQL),
    (f.random_split, f.RANDOM_SPLIT_SQL),
    (f.class_balance, f.CLASS_BALANCE_SQL),
    (f.standardize, f.STANDARDIZE_SQL),
    (f.history_rule_baseline, f.HISTORY_RULE_BASELINE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
