"""Vehicles on the road at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vehicles_on_road(rides: DataFrame) -> DataFrame:
    """Per clock hour in which a ride starts: rides started, the largest number
    of vehicles on the road at once, and the first moment with that many.

    A ride holds a vehicle from its start up to, but not including, its
    completion. Rides that lack either time, or end no later than they start,
    are left out. Starts and ends are first summed per minute, then hours are
    counted on their own and lifted by what the hours before leave on the road:
    only a series with one row per hour is ever in one task."""
    ran = rides.filter(F.col("completed_datetime") > F.col("started_datetime"))

    def moment(at: str, change: int, started: int):
        return F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), F.lit(started).alias("started"))

    events = ran.select(F.inline(F.array(moment("started_datetime", 1, 1), moment("completed_datetime", -1, 0))))
    minutes = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    minutes = minutes.withColumn("hour", F.date_trunc("hour", "at")).checkpoint()
    hours = minutes.groupBy("hour").agg(F.sum("change").alias("change"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    # An hour's first moment counts even if nothing starts or ends then.
    openings = carried.select(F.col("hour").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("started"), "hour")
    moments = minutes.unionByName(openings).groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = (F.col("carried") + F.sum("change").over(within)).alias("vehicles")
    levels = moments.join(carried, "hour").select("hour", "at", "started", level)
    found = levels.groupBy("hour").agg(
        F.sum("started").alias("rides"), F.max("vehicles").alias("vehicles"), F.min_by("at", F.struct(-F.col("vehicles"), "at")).alias("peak_at")
    )
    return found.filter("rides > 0")
