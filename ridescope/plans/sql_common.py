"""Reference SQL shared by the plans' own checks.

These statements restate, in plain SQL over the raw extract tables, what the
ride queries return. Tests run them in DuckDB and compare with the Spark
results. ``RIDES_SQL`` is a WITH-clause body defining ``stacked``, ``typed``,
``latest`` (one row per ride) and ``clean`` (the clean ride table).
"""

from __future__ import annotations

# Event names in extract column order and their output timestamp names.
_EVENTS = (
    ("pickup", "pickup_datetime"),
    ("appointment", "appt_datetime"),
    ("created", "created_datetime"),
    ("updated", "updated_datetime"),
    ("accepted", "accepted_datetime"),
    ("started", "started_datetime"),
    ("arrived", "arrived_datetime"),
    ("completed", "completed_datetime"),
    ("cancelled", "cancelled_datetime"),
)


def _ts(event: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({event}Date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND regexp_full_match({event}Time, '[0-9]{{1,2}}:[0-9]{{2}}') "
        f"THEN try_strptime({event}Date || ' ' || {event}Time, '%m/%d/%Y %H:%M') END"
    )


_TYPED_TIMES = ",\n    ".join(f"{_ts(e)} AS {name}" for e, name in _EVENTS)

# Unreadable-pair test per event, for the line validator.
BAD_EVENT_SQL = {
    e: (
        f"((coalesce({e}Date, '') <> '' OR coalesce({e}Time, '') <> '') AND ({_ts(e)}) IS NULL)"
    )
    for e, _ in _EVENTS
}

# The last five-digit run between two other characters, else 0.
ZIP_SQL = "coalesce(CAST(regexp_extract_all(fromAddress, '[^0-9]([0-9]{5})[^0-9]', 1)[-1] AS INTEGER), 0)"

RIDES_SQL = f"""
stacked AS (
  SELECT * FROM ride_extract
  UNION ALL BY NAME
  SELECT * FROM ride_extract_legacy
),
typed AS (
  SELECT rideId, extract_file, status, patientMedicalId, rideType,
    {_TYPED_TIMES},
    fromAddress,
    CASE WHEN NOT isnan(fromLatitude) THEN fromLatitude END AS fromLatitude,
    CASE WHEN NOT isnan(fromLongitude) THEN fromLongitude END AS fromLongitude,
    CASE WHEN NOT isnan(toLatitude) THEN toLatitude END AS toLatitude,
    CASE WHEN NOT isnan(toLogitude) THEN toLogitude END AS toLongitude,
    requestedVehicleType, vehicleCompanyName, cancelledReasonType, RideRequestReason,
    CASE WHEN NOT isnan(estimatedCost) THEN estimatedCost END AS estimatedCost,
    rideNotes,
    CASE WHEN driverName <> 'nan nan' THEN driverName END AS driverName,
    CAST(try_strptime(regexp_extract(extract_file, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM stacked
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rideId
      ORDER BY file_date DESC NULLS LAST, updated_datetime DESC NULLS LAST, extract_file DESC NULLS LAST) AS rn
    FROM typed)
  WHERE rn = 1
),
kept AS (
  SELECT *,
    (epoch(created_datetime) - epoch(pickup_datetime)) / 3600.0 AS created_hours_buffer,
    (epoch(cancelled_datetime) - epoch(pickup_datetime)) / 3600.0 AS hours_warning
  FROM latest
  WHERE pickup_datetime IS NOT NULL
    AND NOT (hour(pickup_datetime) = 23 AND minute(pickup_datetime) = 59)
    AND CAST(pickup_datetime AS DATE) < DATE '2024-06-01'
    AND patientMedicalId IS DISTINCT FROM 'TEST'
),
clean AS (
  SELECT rideId, status,
    CASE WHEN hours_warning >= -1 THEN 'CancelledHourOf'
         WHEN day(cancelled_datetime) = day(pickup_datetime) AND month(cancelled_datetime) = month(pickup_datetime) THEN 'CancelledDayOf'
         WHEN status = 'Cancelled' THEN 'CancelledEarly'
         ELSE status END AS status_v2,
    patientMedicalId, pickup_datetime,
    CAST(pickup_datetime AS DATE) AS pickup_day,
    date_trunc('hour', pickup_datetime) AS pickup_hour,
    date_trunc('hour', pickup_datetime) + to_minutes(CAST(minute(pickup_datetime) // 15 * 15 AS BIGINT)) AS pickup_quarter_hour,
    CAST(hour(pickup_datetime) AS INTEGER) AS Hour,
    CAST(minute(pickup_datetime) AS INTEGER) AS Minute,
    CAST(day(pickup_datetime) AS INTEGER) AS Day,
    dayname(pickup_datetime) AS day_of_week,
    CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END AS weekend,
    CASE WHEN hour(pickup_datetime) >= 5 AND hour(pickup_datetime) < 9 THEN 'EarlyMorning'
         WHEN hour(pickup_datetime) >= 9 AND hour(pickup_datetime) < 13 THEN 'Morning'
         WHEN hour(pickup_datetime) >= 13 AND hour(pickup_datetime) < 17 THEN 'Afternoon'
         WHEN hour(pickup_datetime) >= 17 AND hour(pickup_datetime) < 21 THEN 'Evening'
         ELSE 'Night' END AS time_of_day,
    created_hours_buffer, hours_warning,
    CASE WHEN created_hours_buffer >= -1 THEN 'CreatedHourOf'
         WHEN day(created_datetime) = day(pickup_datetime) AND month(created_datetime) = month(pickup_datetime) THEN 'CreatedDayOf'
         ELSE 'CreatedEarly' END AS create_hours_cat,
    CASE WHEN rideType IN ('ondemand', 'on-demand') THEN 1 ELSE 0 END AS on_demand,
    {ZIP_SQL} AS Zip,
    3959.0 * 2 * atan2(sqrt(
        sin(radians(toLatitude - fromLatitude) / 2) * sin(radians(toLatitude - fromLatitude) / 2)
        + cos(radians(fromLatitude)) * cos(radians(toLatitude))
          * sin(radians(toLongitude - fromLongitude) / 2) * sin(radians(toLongitude - fromLongitude) / 2)),
      sqrt(1 - (
        sin(radians(toLatitude - fromLatitude) / 2) * sin(radians(toLatitude - fromLatitude) / 2)
        + cos(radians(fromLatitude)) * cos(radians(toLatitude))
          * sin(radians(toLongitude - fromLongitude) / 2) * sin(radians(toLongitude - fromLongitude) / 2)))) AS to_from_distance,
    3959.0 * 2 * atan2(sqrt(
        sin(radians(45.5122 - fromLatitude) / 2) * sin(radians(45.5122 - fromLatitude) / 2)
        + cos(radians(fromLatitude)) * cos(radians(45.5122))
          * sin(radians(-122.6587 - fromLongitude) / 2) * sin(radians(-122.6587 - fromLongitude) / 2)),
      sqrt(1 - (
        sin(radians(45.5122 - fromLatitude) / 2) * sin(radians(45.5122 - fromLatitude) / 2)
        + cos(radians(fromLatitude)) * cos(radians(45.5122))
          * sin(radians(-122.6587 - fromLongitude) / 2) * sin(radians(-122.6587 - fromLongitude) / 2)))) AS center_city_distance,
    extract_file, appt_datetime, created_datetime, updated_datetime, accepted_datetime, started_datetime,
    arrived_datetime, completed_datetime, cancelled_datetime, fromAddress, fromLatitude, fromLongitude,
    toLatitude, toLongitude, requestedVehicleType, vehicleCompanyName, cancelledReasonType,
    RideRequestReason, estimatedCost, rideNotes, driverName
  FROM kept
),
live AS (
  SELECT *,
    CASE WHEN create_hours_cat = 'CreatedEarly' AND status_v2 = 'Completed' THEN 'CreatedEarlyCompleted'
         WHEN create_hours_cat = 'CreatedEarly' AND status_v2 IN ('CancelledDayOf', 'CancelledHourOf') THEN 'CreatedEarlyCancelledDayOf'
         WHEN create_hours_cat IN ('CreatedDayOf', 'CreatedHourOf') AND status_v2 = 'Completed' THEN 'CreatedDayOfCompleted'
         WHEN create_hours_cat IN ('CreatedDayOf', 'CreatedHourOf') AND status_v2 IN ('CancelledDayOf', 'CancelledHourOf') THEN 'CreatedCancelledDayOf'
    END AS expected_status
  FROM clean
  WHERE status_v2 IN ('Completed', 'CancelledDayOf', 'CancelledHourOf')
)
"""


def with_rides(select: str) -> str:
    """A full statement: the ride CTEs followed by ``select``."""
    return f"WITH {RIDES_SQL}\n{select}"
