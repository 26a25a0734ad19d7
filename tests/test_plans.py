"""Physical-plan properties: JVM-only relational work, pruned scans, pruned
partitions."""

from __future__ import annotations

import pytest

from ridescope.plans import features, reports, rides


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


RELATIONAL = [
    rides.clean_rides,
    rides.validate_extract_rows,
    reports.expected_vs_actual,
    reports.rider_cancel_rates,
    reports.zip_choropleth_table,
    features.rider_history,
    features.hourly_demand_table,
]


@pytest.mark.parametrize("query", RELATIONAL, ids=[q.__name__ for q in RELATIONAL])
def test_no_python_in_relational_plans(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_private_columns_never_scanned(spark, sf001):
    plan = _plan(rides.clean_rides(spark, sf001))
    assert "ReadSchema" in plan or "FileScan" in plan
    for col in ("patientFirstName", "patientPhoneNumber", "vehiclePlateNumber", "careCost"):
        assert col not in plan


def test_latest_version_limits_before_shuffle(spark, sf001):
    plan = _plan(rides.typed_rides(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_staged_day_read_is_pruned(spark, sf001):
    df = rides.stage_table(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_day" in plan or "PartitionFilters: [(pickup_day" in plan or (
        "PartitionFilters" in plan and "pickup_day" in plan
    )
    assert df.count() == df.filter("pickup_day = DATE'2024-05-31'").count()


def test_quarantine_matches_counts(spark, sf001):
    from pyspark.sql import functions as F

    from ridescope.sources.extracts import quarantine_lines, read_extract_tables, validate_extract_rows

    stacked = read_extract_tables(spark, sf001)
    total = validate_extract_rows(stacked).agg(F.sum("bad_lines")).first()[0] or 0
    assert quarantine_lines(stacked).count() == total


def test_append_and_rewind(spark, sf001):
    import uuid

    from ridescope.session import new_run_folder
    from ridescope.sources.tables import append_rows, read_day, replace_table, rewind_table

    rows = spark.createDataFrame(
        [(1, "2024-05-01"), (2, "2024-05-02"), (3, "2024-05-03")], "rideId bigint, d string"
    ).selectExpr("rideId", "CAST(d AS DATE) AS pickup_day")
    name = f"t_{uuid.uuid4().hex[:8]}"
    replace_table(rows, name, new_run_folder(spark, "tables"))
    append_rows(rows.filter("rideId = 3"), name)
    assert read_day(spark, name, "2024-05-03").count() == 2
    assert rewind_table(spark, name, "2024-05-02") == 3
    assert sorted(r.rideId for r in spark.table(name).collect()) == [1]
    assert rewind_table(spark, name, "2024-05-02") == 0
