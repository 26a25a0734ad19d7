"""Clean ride table and the ride-level labels derived from lifecycle times.

Booking timing (``create_hours_cat``), cancellation timing (``status_v2``),
expectation classes and outcome cohorts are all plain ``when`` chains, so the
whole cleaning step is one map-only stage after ingestion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridescope.functions.geo import CITY_CENTRE, extract_zip, haversine_miles
from ridescope.functions.times import (
    day_floor,
    hour_floor,
    hours_between,
    is_weekend,
    quarter_hour,
    same_day_and_month,
    time_of_day,
    weekday_name,
)

# Rides picking up on or after this day are outside the study.
STUDY_END = dt.date(2024, 6, 1)
# Rider id marking a test booking; test pickups are also placed at 23:59.
TEST_RIDER = "TEST"
TEST_PICKUP = (23, 59)

# Refined statuses that count as a late (same-day or hour-of) cancellation.
LATE_STATUSES = ("CancelledDayOf", "CancelledHourOf")
# Refined statuses of live rides: completed or cancelled late.
LIVE_STATUSES = ("Completed",) + LATE_STATUSES
# Raw statuses of cancelled rides, either side.
CANCELLED_STATUSES = ("Cancelled", "DriverCancelled")
# rideType spellings of on-demand bookings.
ON_DEMAND_TYPES = ("ondemand", "on-demand")

# The four expectation classes of live rides.
EXPECTATION_CLASSES = (
    "CreatedEarlyCompleted",
    "CreatedEarlyCancelledDayOf",
    "CreatedDayOfCompleted",
    "CreatedCancelledDayOf",
)

CLEAN_COLUMNS = (
    "rideId",
    "status",
    "status_v2",
    "patientMedicalId",
    "pickup_datetime",
    "pickup_day",
    "pickup_hour",
    "pickup_quarter_hour",
    "Hour",
    "Minute",
    "Day",
    "day_of_week",
    "weekend",
    "time_of_day",
    "created_hours_buffer",
    "hours_warning",
    "create_hours_cat",
    "on_demand",
    "Zip",
    "to_from_distance",
    "center_city_distance",
)

# Raw ride columns kept in the clean table besides the derived ones.
KEPT_RIDE_COLUMNS = (
    "extract_file",
    "appt_datetime",
    "created_datetime",
    "updated_datetime",
    "accepted_datetime",
    "started_datetime",
    "arrived_datetime",
    "completed_datetime",
    "cancelled_datetime",
    "fromAddress",
    "fromLatitude",
    "fromLongitude",
    "toLatitude",
    "toLongitude",
    "requestedVehicleType",
    "vehicleCompanyName",
    "cancelledReasonType",
    "RideRequestReason",
    "estimatedCost",
    "rideNotes",
)


def booking_timing(created: Column, pickup: Column) -> Column:
    """CreatedHourOf (within the hour before pickup, or any time after),
    else CreatedDayOf (same day and month), else CreatedEarly."""
    buffer = hours_between(created, pickup)
    return (
        F.when(buffer >= -1, "CreatedHourOf")
        .when(same_day_and_month(created, pickup), "CreatedDayOf")
        .otherwise("CreatedEarly")
    )


def cancellation_timing(status: Column, cancelled: Column, pickup: Column) -> Column:
    """CancelledHourOf, CancelledDayOf, CancelledEarly, else the raw status.

    A cancellation stamp overrides any status, Completed included."""
    warning = hours_between(cancelled, pickup)
    return (
        F.when(warning >= -1, "CancelledHourOf")
        .when(same_day_and_month(cancelled, pickup), "CancelledDayOf")
        .when(status == "Cancelled", "CancelledEarly")
        .otherwise(status)
    )


def in_study(study_end: dt.date = STUDY_END) -> Column:
    """Readable pickup before the study end, not a test ride (NULL riders stay)."""
    pickup = F.col("pickup_datetime")
    not_test_time = ~((F.hour(pickup) == TEST_PICKUP[0]) & (F.minute(pickup) == TEST_PICKUP[1]))
    not_test_rider = ~F.col("patientMedicalId").eqNullSafe(TEST_RIDER)
    return (
        pickup.isNotNull()
        & not_test_time
        & (F.to_date(pickup) < F.lit(study_end.isoformat()).cast("date"))
        & not_test_rider
    )


def clean_rides(rides: DataFrame, study_end: dt.date = STUDY_END, centre: tuple[float, float] = CITY_CENTRE) -> DataFrame:
    """Clean ride table from typed rides (one row per ride).

    Drops test rides, rides without a readable pickup and rides outside the
    study, then adds calendar, timing, flag, ZIP and distance columns. Private
    name, phone, plate and fee columns are never carried into it."""
    pickup = F.col("pickup_datetime")
    kept = rides.filter(in_study(study_end))
    return kept.select(
        "rideId",
        "status",
        cancellation_timing(F.col("status"), F.col("cancelled_datetime"), pickup).alias("status_v2"),
        "patientMedicalId",
        "pickup_datetime",
        F.to_date(pickup).alias("pickup_day"),
        hour_floor(pickup).alias("pickup_hour"),
        quarter_hour(pickup).alias("pickup_quarter_hour"),
        F.hour(pickup).alias("Hour"),
        F.minute(pickup).alias("Minute"),
        F.dayofmonth(pickup).alias("Day"),
        weekday_name(pickup).alias("day_of_week"),
        is_weekend(pickup).alias("weekend"),
        time_of_day(F.hour(pickup)).alias("time_of_day"),
        hours_between(F.col("created_datetime"), pickup).alias("created_hours_buffer"),
        hours_between(F.col("cancelled_datetime"), pickup).alias("hours_warning"),
        booking_timing(F.col("created_datetime"), pickup).alias("create_hours_cat"),
        F.when(F.col("rideType").isin(*ON_DEMAND_TYPES), 1).otherwise(0).alias("on_demand"),
        extract_zip(F.col("fromAddress")).alias("Zip"),
        haversine_miles(F.col("fromLatitude"), F.col("fromLongitude"), F.col("toLatitude"), F.col("toLongitude")).alias(
            "to_from_distance"
        ),
        haversine_miles(
            F.col("fromLatitude"), F.col("fromLongitude"), F.lit(centre[0]), F.lit(centre[1])
        ).alias("center_city_distance"),
        *KEPT_RIDE_COLUMNS,
    )


def is_live(status_v2: str = "status_v2") -> Column:
    """Completed or cancelled late."""
    return F.col(status_v2).isin(*LIVE_STATUSES)


def is_late(status_v2: str = "status_v2") -> Column:
    """Cancelled on the pickup day or within the hour."""
    return F.col(status_v2).isin(*LATE_STATUSES)


def cohort_filter(cohort: str) -> Column:
    """Row filter of a named ride cohort.

    completed: status Completed; cancelled: Cancelled or DriverCancelled;
    late: late cancellations; live: completed or late (by status_v2)."""
    if cohort == "completed":
        return F.col("status") == "Completed"
    if cohort == "cancelled":
        return F.col("status").isin(*CANCELLED_STATUSES)
    if cohort == "late":
        return is_late()
    if cohort == "live":
        return is_live()
    raise ValueError(f"unknown cohort {cohort!r}")


def expectation_class(create_hours_cat: str = "create_hours_cat", status_v2: str = "status_v2") -> Column:
    """Booked early or same day, crossed with completed or late; NULL otherwise."""
    create_hours_cat, status_v2 = F.col(create_hours_cat), F.col(status_v2)
    early = create_hours_cat == "CreatedEarly"
    same_day = create_hours_cat.isin("CreatedDayOf", "CreatedHourOf")
    done = status_v2 == "Completed"
    late = status_v2.isin(*LATE_STATUSES)
    return (
        F.when(early & done, "CreatedEarlyCompleted")
        .when(early & late, "CreatedEarlyCancelledDayOf")
        .when(same_day & done, "CreatedDayOfCompleted")
        .when(same_day & late, "CreatedCancelledDayOf")
    )


def live_with_expectation(clean: DataFrame) -> DataFrame:
    """Live rides with their ``expected_status``."""
    return clean.filter(is_live()).withColumn("expected_status", expectation_class())
