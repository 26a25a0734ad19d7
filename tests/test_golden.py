"""Small hand-built cases that pin rule boundaries. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridescope.functions.geo import extract_zip
from ridescope.operators.demand import expected_completions, lagged_completions, scheduled_flags
from ridescope.operators.features import rider_history
from ridescope.operators.lifecycle import clean_rides, expectation_class
from ridescope.operators.reports import histogram, top_n_with_other
from ridescope.sources.extracts import INGESTED_COLUMNS

TS = dt.datetime

# id, rider, status, pickup, created, cancelled, create_hours_cat, status_v2,
# expected_status, time_of_day, Scheduled at a 24-hour lag
LIFECYCLE = [
    (1, "A", "Completed", TS(2018, 6, 20, 10), TS(2018, 6, 10, 9), None, "CreatedEarly", "Completed", "CreatedEarlyCompleted", "Morning", 1),
    (2, "A", "Completed", TS(2018, 6, 20, 9), TS(2018, 6, 20, 8), None, "CreatedHourOf", "Completed", "CreatedDayOfCompleted", "Morning", 0),
    (3, "A", "Completed", TS(2018, 6, 20, 8, 59), TS(2018, 6, 20, 7, 58), None, "CreatedDayOf", "Completed", "CreatedDayOfCompleted", "EarlyMorning", 0),
    (4, "A", "Cancelled", TS(2018, 6, 20, 13), TS(2018, 6, 10, 9), TS(2018, 6, 20, 6), "CreatedEarly", "CancelledDayOf", "CreatedEarlyCancelledDayOf", "Afternoon", 1),
    (5, "A", "Cancelled", TS(2018, 6, 20, 0, 20), TS(2018, 6, 10, 9), TS(2018, 6, 19, 23, 40), "CreatedEarly", "CancelledHourOf", "CreatedEarlyCancelledDayOf", "Night", 1),
    (6, "A", "Cancelled", TS(2018, 6, 20, 17, 45), TS(2018, 6, 10, 9), TS(2018, 6, 19, 17, 5), "CreatedEarly", "CancelledEarly", None, "Evening", 1),
    (7, "A", "DriverCancelled", TS(2018, 6, 20, 17), TS(2018, 6, 10, 9), TS(2018, 6, 19, 16, 59), "CreatedEarly", "DriverCancelled", None, "Evening", 0),
    (8, "A", "DriverCancelled", TS(2018, 6, 20, 21), TS(2018, 6, 20, 12), TS(2018, 6, 22, 8), "CreatedDayOf", "CancelledHourOf", "CreatedCancelledDayOf", "Night", 0),
    (9, "A", "Completed", TS(2018, 6, 20, 5), TS(2018, 6, 10, 9), TS(2018, 6, 20, 2), "CreatedEarly", "CancelledDayOf", "CreatedEarlyCancelledDayOf", "EarlyMorning", 1),
    (10, "A", "Cancelled", TS(2018, 6, 20, 12), TS(2018, 6, 10, 9), None, "CreatedEarly", "CancelledEarly", None, "Morning", 1),
    (11, "A", "Completed", TS(2018, 6, 20, 12), TS(2017, 6, 20, 12), None, "CreatedDayOf", "Completed", "CreatedDayOfCompleted", "Morning", 1),
    (12, None, "Completed", TS(2018, 6, 20, 23), TS(2018, 6, 19, 23, 59), None, "CreatedEarly", "Completed", "CreatedEarlyCompleted", "Night", 1),
]


def _typed(spark, rows):
    """Typed ride rows with only lifecycle fields filled."""
    data = []
    for rid, rider, status, pickup, created, cancelled in rows:
        rec = {c: None for c in INGESTED_COLUMNS}
        rec.update(rideId=rid, extract_file="x", status=status, patientMedicalId=rider, pickup_datetime=pickup,
                   created_datetime=created, cancelled_datetime=cancelled)
        data.append(tuple(rec[c] for c in INGESTED_COLUMNS))
    schema = ", ".join(
        f"{c} {'bigint' if c == 'rideId' else 'timestamp' if c.endswith('_datetime') else 'double' if c in ('fromLatitude', 'fromLongitude', 'toLatitude', 'toLongitude', 'estimatedCost') else 'string'}"
        for c in INGESTED_COLUMNS
    )
    return spark.createDataFrame(data, schema)


def test_lifecycle_labels(spark):
    rows = [r[:6] for r in LIFECYCLE]
    rows += [(13, "A", "Completed", TS(2018, 6, 20, 23, 59), TS(2018, 6, 10, 9), None)]
    rows += [(14, "TEST", "Completed", TS(2018, 6, 20, 10), TS(2018, 6, 10, 9), None)]
    clean = clean_rides(_typed(spark, rows))
    flagged = scheduled_flags(clean, 24, "hour").withColumn("expected_status", expectation_class())
    got = {r.rideId: r for r in flagged.collect()}
    assert set(got) == {r[0] for r in LIFECYCLE}
    for rid, *_, cat, v2, exp, tod, sched in LIFECYCLE:
        r = got[rid]
        assert (r.create_hours_cat, r.status_v2, r.time_of_day, r.Scheduled_flag) == (cat, v2, tod, sched), rid
        if v2 in ("Completed", "CancelledDayOf", "CancelledHourOf"):
            assert r.expected_status == exp, rid


def test_rider_history(spark):
    rows = [(1, "A", 1, "Completed"), (2, "A", 1, "CancelledDayOf"), (3, "A", 2, "CancelledHourOf"),
            (4, "A", 2, "Completed"), (5, "A", 5, "Completed"), (6, None, 1, "Completed"), (7, None, 2, "Completed")]
    live = spark.createDataFrame(
        [(i, r, dt.date(2018, 6, d), s) for i, r, d, s in rows], "rideId bigint, patientMedicalId string, pickup_day date, status_v2 string"
    )
    got = {r.rideId: (r.Completed_Count, r.CancelledDayOfPct, r.CancelledHourOfPct) for r in rider_history(live).collect()}
    assert got == {1: (0, 0.0, 0.0), 2: (0, 0.0, 0.0), 3: (1, 0.5, 0.0), 4: (1, 0.5, 0.0), 5: (2, 0.25, 0.25),
                   6: (0, 0.0, 0.0), 7: (0, 0.0, 0.0)}


def test_demand_lags_count_time_and_rows(spark):
    base = TS(2024, 3, 1)
    rows = [(0, 4, 2), (1, 4, 4), (2, 2, 3), (3, 10, 6), (6, 5, 4)]
    series = spark.createDataFrame(
        [(base + dt.timedelta(hours=p), s, c) for p, s, c in rows], "pickup_hour timestamp, Scheduled bigint, Completed bigint"
    )
    out = lagged_completions(expected_completions(series, 2), 2).orderBy("pickup_hour").collect()
    assert [r.exp_Completed_perc for r in out] == pytest.approx([0, 0, 0, 0.5, 0.75])
    assert [r.exp_Completed for r in out] == pytest.approx([0, 0, 0, 5, 3.75])
    assert [r.Completed_lag for r in out] == [0, 0, 2, 4, 3]


def test_risk_levels(spark):
    from ridescope.functions.scores import risk_level

    df = spark.createDataFrame([(0.9,), (0.7,), (0.6,), (0.4,), (0.399,), (None,)], "p double")
    assert [r[0] for r in df.select(risk_level(F.col("p"))).collect()] == ["High", "High", "Moderate", "Moderate", "Low", None]


def test_haversine_and_zip(spark):
    from ridescope.functions.geo import extract_zip, haversine_miles

    d = spark.range(1).select(haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))).first()[0]
    assert d == pytest.approx(69.0976, abs=1e-4)
    cases = [("1 A St, OR 97201, USA", 97201), ("1 A St, OR 97201", 0), ("12345 B St, OR", 0),
             ("Apt 2, 12345 B St, OR 97201", 12345), ("Apt 2, 12345 B St, OR 97201-1234", 97201),
             ("1 A St, MA 02134, USA", 2134), (None, 0)]
    df = spark.createDataFrame(cases, "a string, z int")
    assert [r[0] for r in df.select(extract_zip(F.col("a"))).collect()] == [z for _, z in cases]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (5.0,), (10.0,), (11.0,), (None,)], "x double")
    out = histogram(df, "x", 2, (0.0, 10.0)).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r.rides, r.cumulative) for r in out] == [(1, 0.0, 5.0, 1, 1), (2, 5.0, 10.0, 2, 3)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    out = histogram(const, "x", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.rides) for r in out] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_last_five_digit_run_is_the_zip(spark):
    """A separator belongs to one match only."""
    cases = {
        "x 11111 22222 y": 11111,
        "x 11111, 22222 y": 22222,
        "12 Elm St, Portland, OR 97215": 0,
        "12 Elm St, Portland, OR 97215, USA": 97215,
        "OR 97215-1234": 97215,
        "12345 Elm": 0,
        "no 12345 Elm": 12345,
        "a 00501\nb": 501,
        "a 123456 b": 0,
        "": 0,
        None: 0,
    }
    rows = spark.createDataFrame([(a,) for a in cases], "a string").select("a", extract_zip(F.col("a"))).collect()
    assert dict(map(tuple, rows)) == cases


def test_a_kept_key_named_other_takes_in_the_rest(spark):
    tab = spark.createDataFrame([("Other", "x", 9), ("a", "x", 7), ("b", "x", 2), ("c", "x", 1)], "key_value string, category string, rides bigint")
    assert sorted(map(tuple, top_n_with_other(tab, 2, ["x"]).collect())) == [("Other", "x", 12), ("a", "x", 7)]
    assert sorted(map(tuple, top_n_with_other(tab, 1, ["x"], other_row=False).collect())) == [("Other", "x", 9)]
