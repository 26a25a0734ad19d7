"""Serving views over the prediction tables: latest day, risk worklist and
summary, utilization, recent forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.functions.scores import RISK_BANDS, LOW_RISK, risk_level, round_half_even
from ridescope.operators.ranking import rank_desc


def latest_day(preds: DataFrame, day: str = "pickup_day") -> DataFrame:
    """Rows whose day equals the table's latest day (all ties kept).

    The maximum is a scalar subquery; on a day-partitioned table the filter
    then prunes to one partition."""
    return preds.filter(F.col(day) == preds.agg(F.max(day)).scalar())


def risk_worklist(ride_preds: DataFrame, clean: DataFrame) -> DataFrame:
    """Latest day's rides ranked by predicted risk, with their risk band."""
    latest = latest_day(ride_preds).select("rideId", "prediction")
    rides = clean.select("rideId", "pickup_datetime", "requestedVehicleType", "RideRequestReason", "status")
    joined = latest.join(rides, "rideId", "inner")
    ranked = rank_desc(joined, "prediction", "rideId")
    return ranked.select(
        "rideId",
        "rank",
        "pickup_datetime",
        "requestedVehicleType",
        "RideRequestReason",
        "prediction",
        risk_level(F.col("prediction")).alias("risk_level"),
        "status",
    )


def risk_summary(ride_preds: DataFrame) -> DataFrame:
    """Low, Moderate and High counts of the latest day and their total."""
    level = risk_level(F.col("prediction"))
    labels = [LOW_RISK] + [label for _, label in reversed(RISK_BANDS)]
    counts = latest_day(ride_preds).agg(*[F.count_if(level == lab).alias(lab) for lab in labels])
    return counts.select(*labels, sum((F.col(lab) for lab in labels), F.lit(0)).cast("bigint").alias("Total"))


def utilization_summary(spark: SparkSession, ride_preds: DataFrame, demand_preds: DataFrame) -> DataFrame:
    """Latest day's ride count and rounded predicted completions, each from its
    own table's latest day."""
    ride_day = ride_preds.agg(F.max("pickup_day")).scalar()
    demand_day = demand_preds.agg(F.max("pickup_day")).scalar()
    rides = latest_day(ride_preds).agg(F.count(F.lit(1))).scalar()
    predicted = latest_day(demand_preds).agg(F.rint(F.sum("prediction")).cast("bigint")).scalar()
    return spark.range(1).select(
        ride_day.alias("ride_day"), rides.alias("rides"), demand_day.alias("demand_day"), predicted.alias("predicted")
    )


def recent_forecast(demand_preds: DataFrame, hours: int = 48, shown: int = 24) -> DataFrame:
    """The latest ``hours`` hourly predictions in time order; outcomes only for
    the older ones (the newest ``hours - shown`` have none yet)."""
    recent = demand_preds.orderBy(F.col("pickup_hour").desc()).limit(hours)
    newest_first = F.row_number().over(Window.orderBy(F.col("pickup_hour").desc()))
    with_pos = recent.select("pickup_hour", "prediction", "outcome", newest_first.alias("_pos"))
    visible = F.when(F.col("_pos") > hours - shown, F.col("outcome"))
    return with_pos.select("pickup_hour", "prediction", visible.cast("bigint").alias("outcome")).orderBy("pickup_hour")
