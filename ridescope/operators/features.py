"""Point-in-time cancellation features.

Rider history looks only at strictly earlier pickup days. It is computed in
two steps so that no rider's rides ever meet in one task: rides are first
counted per (rider, day) with partial aggregation, then a window runs over
each rider's days (at most one row per calendar day) and the prefix sums are
joined back on (rider, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.times import TIME_OF_DAY_BANDS
from ridescope.operators.lifecycle import LATE_STATUSES, is_late, is_live

# Model rows start after the first two study weeks, once history exists.
FEATURE_START = dt.date(2024, 3, 14)

# The 15 numeric features of the late-cancellation model, in model order.
NUMERIC_FEATURES = (
    "EarlyMorning",
    "Morning",
    "Afternoon",
    "Evening",
    "CreatedDayOf",
    "CreatedHourOf",
    "VehicleAmb",
    "on_demand",
    "weekend",
    "Completed_Count",
    "CancelledDayOfPct",
    "CancelledHourOfPct",
    "estimatedCost",
    "center_city_distance",
    "to_from_distance",
)

FEATURE_COLUMNS = ("rideId",) + NUMERIC_FEATURES + ("rideNotes", "y")
HISTORY_COLUMNS = ("Completed_Count", "CancelledDayOfPct", "CancelledHourOfPct")


HISTORY_COLUMNS = ("Completed_Count", "CancelledDayOfPct", "CancelledHourOfPct")


def with_history(live: DataFrame, rider: str = "patientMedicalId") -> DataFrame:
    """Live rides with the rider's completed count and late-cancellation shares
    over live rides on strictly earlier days; 0 without history.

    Rides without a rider get 0 and are never pooled together."""
    known = live.filter(F.col(rider).isNotNull())
    per_day = known.groupBy(rider, "pickup_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_v2") == "Completed").alias("done"),
        F.count_if(F.col("status_v2") == LATE_STATUSES[0]).alias("day_of"),
        F.count_if(F.col("status_v2") == LATE_STATUSES[1]).alias("hour_of"),
    )
    earlier = Window.partitionBy(rider).orderBy("pickup_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_day.select(
        rider,
        "pickup_day",
        F.sum("n").over(earlier).alias("prev_n"),
        F.sum("done").over(earlier).alias("prev_done"),
        F.sum("day_of").over(earlier).alias("prev_day_of"),
        F.sum("hour_of").over(earlier).alias("prev_hour_of"),
    )
    n = F.col("prev_n")
    return live.join(prior, [rider, "pickup_day"], "left").select(
        *live.columns,
        F.coalesce(F.col("prev_done"), F.lit(0)).cast("bigint").alias("Completed_Count"),
        F.coalesce(F.col("prev_day_of") / n, F.lit(0.0)).alias("CancelledDayOfPct"),
        F.coalesce(F.col("prev_hour_of") / n, F.lit(0.0)).alias("CancelledHourOfPct"),
    )


def rider_history(live: DataFrame, rider: str = "patientMedicalId") -> DataFrame:
    """The history columns alone, per live ride."""
    return with_history(live, rider).select("rideId", *HISTORY_COLUMNS)


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0).cast("int")


# What the features need of a clean ride.
SOURCE_COLUMNS = (
    "rideId",
    "patientMedicalId",
    "pickup_day",
    "status_v2",
    "time_of_day",
    "create_hours_cat",
    "requestedVehicleType",
    "on_demand",
    "weekend",
    "estimatedCost",
    "center_city_distance",
    "to_from_distance",
    "rideNotes",
)


def cancel_features_with_day(clean: DataFrame, start: dt.date = FEATURE_START) -> DataFrame:
    """One row of model features and label per live ride after ``start``, with
    its ``pickup_day``.

    History is computed over all live rides first, then the early weeks are
    cut, so the first kept rides already carry their history. The live rides
    are checkpointed, so that the extracts are read once."""
    live = clean.filter(is_live()).select(*SOURCE_COLUMNS).checkpoint()
    rides = with_history(live).filter(F.col("pickup_day") > F.lit(start.isoformat()).cast("date"))
    tod = [_flag(F.col("time_of_day") == label).alias(label) for _, _, label in TIME_OF_DAY_BANDS]
    return rides.select(
        "rideId",
        *tod,
        _flag(F.col("create_hours_cat") == "CreatedDayOf").alias("CreatedDayOf"),
        _flag(F.col("create_hours_cat") == "CreatedHourOf").alias("CreatedHourOf"),
        _flag(F.col("requestedVehicleType") == "AMB").alias("VehicleAmb"),
        F.col("on_demand").cast("int").alias("on_demand"),
        F.col("weekend").cast("int").alias("weekend"),
        "Completed_Count",
        "CancelledDayOfPct",
        "CancelledHourOfPct",
        "estimatedCost",
        "center_city_distance",
        "to_from_distance",
        F.coalesce(F.col("rideNotes"), F.lit("")).alias("rideNotes"),
        _flag(is_late()).alias("y"),
        "pickup_day",
    )


def cancel_feature_table(clean: DataFrame, start: dt.date = FEATURE_START) -> DataFrame:
    """The feature table as the models take it, without ``pickup_day``."""
    return cancel_features_with_day(clean, start).drop("pickup_day")
