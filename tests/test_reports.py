"""Report queries against their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from ridescope.plans import reports as r
from tests.conftest import assert_same_rows

CASES = [
    (r.status_counts, r.STATUS_COUNTS_SQL),
    (r.top_statuses, r.TOP_STATUSES_SQL),
    (r.expectation_class, r.EXPECTATION_CLASS_SQL),
    (r.expectation_summary, r.EXPECTATION_SUMMARY_SQL),
    (r.expected_vs_actual, r.EXPECTED_VS_ACTUAL_SQL),
    (r.outcome_timeline, r.OUTCOME_TIMELINE_SQL),
    (r.late_cancel_rate, r.LATE_CANCEL_RATE_SQL),
    (r.rider_cancel_rates, r.RIDER_CANCEL_RATES_SQL),
    (r.status_crosstab, r.STATUS_CROSSTAB_SQL),
    (r.outcome_shares, r.OUTCOME_SHARES_SQL),
    (r.top_n_with_other, r.TOP_N_WITH_OTHER_SQL),
    (r.histogram, r.HISTOGRAM_SQL),
    (r.distinct_periods, r.DISTINCT_PERIODS_SQL),
    (r.period_labels, r.PERIOD_LABELS_SQL),
    (r.location_density, r.LOCATION_DENSITY_SQL),
    (r.location_density_by_time, r.LOCATION_DENSITY_BY_TIME_SQL),
    (r.read_zip_boundaries, r.READ_ZIP_BOUNDARIES_SQL),
    (r.zip_stats, r.ZIP_STATS_SQL),
    (r.zip_choropleth_table, r.ZIP_CHOROPLETH_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
