"""Ride-table queries against their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from ridescope.plans import rides
from tests.conftest import assert_same_rows

CASES = [
    (rides.ingest_ride_extracts, rides.INGEST_RIDE_EXTRACTS_SQL),
    (rides.clean_rides, rides.CLEAN_RIDES_SQL),
    (rides.extract_zip, rides.EXTRACT_ZIP_SQL),
    (rides.ride_distances, rides.RIDE_DISTANCES_SQL),
    (rides.validate_extract_rows, rides.VALIDATE_EXTRACT_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
