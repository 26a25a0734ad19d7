"""Descriptive report queries over the clean ride table.

Each query takes ``(spark, data_dir)``; the ``*_SQL`` constants restate the
default result in plain SQL over the raw tables, for the package's own tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridescope.operators import reports as ops
from ridescope.plans.rides import clean_ride_table
from ridescope.plans.sql_common import with_rides
from ridescope.sources.boundaries import read_zip_boundaries as read_shapes

# Raw statuses whose shares and top-N reports are drawn by default.
SHARE_STATUSES = ["Completed", "Cancelled", "DriverCancelled"]


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per status and per refined status."""
    return ops.status_counts(clean_ride_table(spark, data_dir))


STATUS_COUNTS_SQL = with_rides(
    """
SELECT 'status' AS kind, status AS value, count(rideId) AS rides FROM clean WHERE status IS NOT NULL GROUP BY status
UNION ALL
SELECT 'status_v2', status_v2, count(rideId) FROM clean WHERE status_v2 IS NOT NULL GROUP BY status_v2
"""
)


def top_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four most frequent refined statuses."""
    return ops.top_statuses(clean_ride_table(spark, data_dir), 4)


TOP_STATUSES_SQL = with_rides(
    """
SELECT CAST(row_number() OVER (ORDER BY rides DESC, value) AS INTEGER) AS rank, value, rides
FROM (SELECT status_v2 AS value, count(rideId) AS rides FROM clean WHERE status_v2 IS NOT NULL GROUP BY 1)
ORDER BY rides DESC, value LIMIT 4
"""
)


def expectation_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expectation class of every live ride."""
    return ops.expectation_classes(clean_ride_table(spark, data_dir))


EXPECTATION_CLASS_SQL = with_rides("SELECT rideId, expected_status FROM live")


def expectation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rides and daily average per expectation class."""
    return ops.expectation_summary(clean_ride_table(spark, data_dir))


EXPECTATION_SUMMARY_SQL = with_rides(
    """
SELECT expected_status, count(*) AS rides,
  round_even(count(*) / (SELECT count(DISTINCT pickup_day) FROM live) * 10, 0) / 10 AS per_day
FROM live WHERE expected_status IS NOT NULL GROUP BY expected_status
"""
)


def expected_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day: expected rides from early bookings against completed."""
    return ops.expected_vs_actual(clean_ride_table(spark, data_dir))


EXPECTED_VS_ACTUAL_SQL = with_rides(
    """
SELECT pickup_day,
  count(*) FILTER (WHERE expected_status IN ('CreatedEarlyCompleted', 'CreatedEarlyCancelledDayOf')) AS Expected,
  count(*) FILTER (WHERE expected_status IN ('CreatedEarlyCompleted', 'CreatedDayOfCompleted')) AS Actual
FROM live GROUP BY pickup_day
"""
)


def outcome_timeline(spark: SparkSession, data_dir: str, grain: str = "hour", column: str = "status_v2") -> DataFrame:
    """Ride counts by outcome per pickup period."""
    return ops.outcome_timeline(clean_ride_table(spark, data_dir), grain, column)


OUTCOME_TIMELINE_SQL = with_rides(
    """
SELECT pickup_hour AS period, status_v2 AS category, count(*) AS rides
FROM clean WHERE status_v2 IS NOT NULL GROUP BY 1, 2
"""
)


def late_cancel_rate(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Per pickup day (or hour): live rides and late share."""
    return ops.late_cancel_rate(clean_ride_table(spark, data_dir), grain)


LATE_CANCEL_RATE_SQL = with_rides(
    """
SELECT CAST(pickup_day AS TIMESTAMP) AS period, count(*) AS Live,
  round_even(count(*) FILTER (WHERE status_v2 IN ('CancelledDayOf', 'CancelledHourOf')) / count(*) * 1000, 0) / 1000 AS late_rate
FROM live GROUP BY 1
"""
)


def rider_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider: cancelled share of requests, late share of live rides."""
    return ops.rider_cancel_rates(clean_ride_table(spark, data_dir))


RIDER_CANCEL_RATES_SQL = with_rides(
    """
SELECT patientMedicalId, count(*) AS requests,
  count(*) FILTER (WHERE status = 'Cancelled') / count(*) AS cancel_rate,
  count(*) FILTER (WHERE status_v2 IN ('Completed', 'CancelledDayOf', 'CancelledHourOf')) AS live,
  coalesce(count(*) FILTER (WHERE status_v2 IN ('CancelledDayOf', 'CancelledHourOf'))
    / nullif(count(*) FILTER (WHERE status_v2 IN ('Completed', 'CancelledDayOf', 'CancelledHourOf')), 0), 0.0) AS late_rate
FROM clean WHERE patientMedicalId IS NOT NULL GROUP BY patientMedicalId
"""
)


def status_crosstab(spark: SparkSession, data_dir: str, key: str = "vehicleCompanyName", category: str = "status") -> DataFrame:
    """Ride counts by a grouping key against a category, long form."""
    return ops.crosstab(clean_ride_table(spark, data_dir), key, category)


STATUS_CROSSTAB_SQL = with_rides(
    """
, pairs AS (
  SELECT CAST(vehicleCompanyName AS VARCHAR) AS key_value, CAST(status AS VARCHAR) AS category
  FROM clean WHERE vehicleCompanyName IS NOT NULL AND status IS NOT NULL
)
SELECT k.key_value, c.category, count(p.key_value) AS rides
FROM (SELECT DISTINCT key_value FROM pairs) k
CROSS JOIN (SELECT DISTINCT category FROM pairs) c
LEFT JOIN pairs p ON p.key_value = k.key_value AND p.category = c.category
GROUP BY 1, 2
"""
)


def measure_crosstab(
    spark: SparkSession,
    data_dir: str,
    key: str = "vehicleCompanyName",
    category: str = "status_v2",
    measure: str = "estimatedCost",
    aggregate: str = "mean",
) -> DataFrame:
    """An aggregate of any measure by a grouping key against a category, long form."""
    return ops.crosstab(clean_ride_table(spark, data_dir), key, category, measure, aggregate)


MEASURE_CROSSTAB_SQL = with_rides(
    """
, pairs AS (
  SELECT vehicleCompanyName AS key_value, status_v2 AS category, estimatedCost
  FROM clean WHERE vehicleCompanyName IS NOT NULL AND status_v2 IS NOT NULL
)
SELECT k.key_value, c.category, avg(p.estimatedCost) AS value
FROM (SELECT DISTINCT key_value FROM pairs) k
CROSS JOIN (SELECT DISTINCT category FROM pairs) c
LEFT JOIN pairs p ON p.key_value = k.key_value AND p.category = c.category
GROUP BY 1, 2
"""
)


def outcome_shares(spark: SparkSession, data_dir: str, key: str = "vehicleCompanyName") -> DataFrame:
    """Share of each selected status within each key's selected total."""
    tab = ops.crosstab(clean_ride_table(spark, data_dir), key, "status")
    return ops.outcome_shares(tab, SHARE_STATUSES)


def top_n_with_other(spark: SparkSession, data_dir: str, key: str = "vehicleCompanyName", n: int = 10, other_row: bool = True) -> DataFrame:
    """The n biggest keys of the status cross-tab, the rest folded into Other."""
    tab = ops.crosstab(clean_ride_table(spark, data_dir), key, "status")
    return ops.top_n_with_other(tab, n, SHARE_STATUSES, other_row)


_COMPANY_TAB_SQL = """
pairs AS (
  SELECT CAST(vehicleCompanyName AS VARCHAR) AS key_value, CAST(status AS VARCHAR) AS category
  FROM clean WHERE vehicleCompanyName IS NOT NULL AND status IS NOT NULL
),
tab AS (
  SELECT k.key_value, c.category, count(p.key_value) AS rides
  FROM (SELECT DISTINCT key_value FROM pairs) k
  CROSS JOIN (VALUES ('Completed'), ('Cancelled'), ('DriverCancelled')) c(category)
  LEFT JOIN pairs p ON p.key_value = k.key_value AND p.category = c.category
  GROUP BY 1, 2
)"""

OUTCOME_SHARES_SQL = with_rides(
    ","
    + _COMPANY_TAB_SQL
    + """
SELECT key_value, category,
  CASE WHEN sum(rides) OVER (PARTITION BY key_value) <> 0 THEN rides / sum(rides) OVER (PARTITION BY key_value) END AS share
FROM tab
"""
)

TOP_N_WITH_OTHER_SQL = with_rides(
    ","
    + _COMPANY_TAB_SQL
    + """,
top_keys AS (
  SELECT key_value FROM (SELECT key_value, sum(rides) AS total FROM tab GROUP BY 1)
  ORDER BY total DESC, key_value LIMIT 10
)
SELECT CASE WHEN key_value IN (SELECT key_value FROM top_keys) THEN key_value ELSE 'Other' END AS key_value,
  category, CAST(sum(rides) AS BIGINT) AS rides
FROM tab GROUP BY 1, 2
"""
)


def histogram(
    spark: SparkSession,
    data_dir: str,
    column: str = "hours_warning",
    bins: int = 48,
    value_range: tuple[float, float] | None = (-24.0, 24.0),
    cohort: str | None = "late",
    cumulative: bool = True,
) -> DataFrame:
    """Equal-width histogram of a clean-ride column (default: warning time of
    late cancellations, 48 bins over [-24, 24])."""
    from ridescope.operators.lifecycle import cohort_filter

    clean = clean_ride_table(spark, data_dir)
    if column == "late_rate":
        source = ops.rider_cancel_rates(clean)
    else:
        source = clean.filter(cohort_filter(cohort)) if cohort else clean
    return ops.histogram(source, column, bins, value_range)


HISTOGRAM_SQL = with_rides(
    """
, vals AS (SELECT hours_warning AS x FROM live
           WHERE status_v2 IN ('CancelledDayOf', 'CancelledHourOf') AND hours_warning BETWEEN -24 AND 24),
placed AS (SELECT x, least(greatest(floor((x + 24) / 1.0), 0), 47) AS g FROM vals),
binned AS (
  SELECT CAST(CASE WHEN x < -24 + g * 1.0 THEN g - 1
                   WHEN g + 1 < 48 AND x >= -24 + (g + 1) * 1.0 THEN g + 1 ELSE g END + 1 AS INTEGER) AS bin
  FROM placed),
counts AS (SELECT bin, count(*) AS rides FROM binned GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, -24 + (b.bin - 1) * 1.0 AS lower,
  CASE WHEN b.bin >= 48 THEN 24.0 ELSE -24 + b.bin * 1.0 END AS upper,
  CAST(coalesce(c.rides, 0) AS BIGINT) AS rides,
  CAST(sum(coalesce(c.rides, 0)) OVER (ORDER BY b.bin) AS BIGINT) AS cumulative
FROM range(1, 49) b(bin) LEFT JOIN counts c ON c.bin = b.bin
"""
)


def distinct_periods(spark: SparkSession, data_dir: str, by: str = "pickup_day") -> DataFrame:
    """Distinct pickup days (or hours of day) in order."""
    return ops.distinct_periods(clean_ride_table(spark, data_dir), by)


DISTINCT_PERIODS_SQL = with_rides(
    """
SELECT CAST(p AS VARCHAR) AS period, CAST(row_number() OVER (ORDER BY p) AS INTEGER) AS position,
  count(*) OVER () AS n_periods
FROM (SELECT DISTINCT pickup_day AS p FROM clean)
"""
)


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and hour display labels of every pickup hour."""
    return ops.period_labels(clean_ride_table(spark, data_dir))


PERIOD_LABELS_SQL = with_rides(
    """
SELECT DISTINCT pickup_hour, strftime(pickup_hour, '%Y-%m-%d') AS day_label,
  strftime(pickup_hour, '%b %d at %H:00') AS hour_label
FROM clean
"""
)


def location_density(spark: SparkSession, data_dir: str, end: str = "origin", cohort: str = "completed", cell: float = 0.01) -> DataFrame:
    """Ride origins (or destinations) per 0.01-degree cell for a cohort."""
    return ops.location_density(clean_ride_table(spark, data_dir), end, cohort, cell)


LOCATION_DENSITY_SQL = with_rides(
    """
SELECT CAST(floor(fromLatitude / 0.01) AS BIGINT) AS lat_cell, CAST(floor(fromLongitude / 0.01) AS BIGINT) AS lon_cell,
  count(*) AS rides
FROM clean WHERE status = 'Completed' AND fromLatitude IS NOT NULL AND fromLongitude IS NOT NULL
GROUP BY 1, 2
"""
)


def location_density_by_time(
    spark: SparkSession, data_dir: str, end: str = "origin", cohort: str = "completed", by: str = "hour", cell: float = 0.01
) -> DataFrame:
    """Cell counts of origins (or destinations) per hour of day or pickup day."""
    return ops.location_density(clean_ride_table(spark, data_dir), end, cohort, cell, slice_by=by)


LOCATION_DENSITY_BY_TIME_SQL = with_rides(
    """
SELECT CAST(Hour AS VARCHAR) AS slice,
  CAST(floor(fromLatitude / 0.01) AS BIGINT) AS lat_cell, CAST(floor(fromLongitude / 0.01) AS BIGINT) AS lon_cell,
  count(*) AS rides
FROM clean WHERE status = 'Completed' AND fromLatitude IS NOT NULL AND fromLongitude IS NOT NULL
GROUP BY 1, 2, 3
"""
)


def read_zip_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP boundary features with integer ZIP and geometry text."""
    return read_shapes(spark, data_dir)


READ_ZIP_BOUNDARIES_SQL = """
SELECT feature_id,
  CASE WHEN regexp_full_match(properties.ZIPCODE, '[0-9]{5}') THEN CAST(properties.ZIPCODE AS INTEGER) END AS Zip,
  properties.PO_NAME AS PO_NAME, geometry
FROM zip_boundaries
"""


def zip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin ZIP: completions, completions per day, live rides, late share."""
    return ops.zip_stats(clean_ride_table(spark, data_dir))


_ZIP_STATS_BODY = """
SELECT Zip, count(*) FILTER (WHERE status = 'Completed') AS Completed,
  count(*) FILTER (WHERE status = 'Completed') / (SELECT count(DISTINCT pickup_day) FROM clean) AS Completed_per_day,
  count(*) FILTER (WHERE status_v2 IN ('Completed', 'CancelledDayOf', 'CancelledHourOf')) AS Live,
  count(*) FILTER (WHERE status_v2 IN ('CancelledDayOf', 'CancelledHourOf'))
    / count(*) FILTER (WHERE status_v2 IN ('Completed', 'CancelledDayOf', 'CancelledHourOf')) AS late_rate
FROM clean GROUP BY Zip
HAVING count(*) FILTER (WHERE status_v2 IN ('Completed', 'CancelledDayOf', 'CancelledHourOf')) > 0
"""

ZIP_STATS_SQL = with_rides(_ZIP_STATS_BODY)


def zip_choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZIP shape with its ZIP's ride metrics."""
    return ops.zip_choropleth_table(read_shapes(spark, data_dir), zip_stats(spark, data_dir))


ZIP_CHOROPLETH_TABLE_SQL = with_rides(
    f"""
, stats AS ({_ZIP_STATS_BODY}),
shapes AS ({READ_ZIP_BOUNDARIES_SQL})
SELECT s.feature_id, s.Zip, s.geometry, t.Completed, t.Completed_per_day, t.Live, t.late_rate
FROM shapes s LEFT JOIN stats t ON s.Zip = t.Zip
"""
)
