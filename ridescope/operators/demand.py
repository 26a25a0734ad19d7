"""Demand series: scheduled and completed rides per hour or day, expected
completions known a lag ahead, and row lags.

Rides are reduced to one row per non-empty period with partial aggregation
(one shuffle). The windows then run over that series, which has one row per
calendar hour or day; ``keys`` splits it into independent series (for
example per ZIP) that run in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.times import time_of_day

# Rows dropped at the start of a series before modelling, per grain.
HOURLY_LAG = 24
HOURLY_WARMUP = 336
DAILY_LAG = 7


def _period_index(grain: str, period: Column) -> Column:
    if grain == "hour":
        return F.floor(F.unix_seconds(period) / 3600).cast("bigint")
    return F.unix_date(period).cast("bigint")


def scheduled_flags(clean: DataFrame, lag: int, grain: str = "hour") -> DataFrame:
    """Per ride: Scheduled (booked at least ``lag`` periods ahead and not
    cancelled more than ``lag`` periods ahead) and Completed (raw status).

    Times are floored to the grain before they are compared."""
    if grain == "hour":
        pickup = F.col("pickup_hour")
        created = F.date_trunc("hour", F.col("created_datetime"))
        cancelled = F.date_trunc("hour", F.col("cancelled_datetime"))
        ahead = F.timestamp_diff("HOUR", created, pickup)
        warned = F.timestamp_diff("HOUR", cancelled, pickup)
    elif grain == "day":
        pickup = F.col("pickup_day")
        ahead = F.datediff(pickup, F.to_date("created_datetime"))
        warned = F.datediff(pickup, F.to_date("cancelled_datetime"))
    else:
        raise ValueError(f"unknown grain {grain!r}")
    never_cancelled = F.col("cancelled_datetime").isNull()
    scheduled = F.when((ahead >= lag) & (never_cancelled | (warned <= lag)), 1).otherwise(0)
    completed = F.when(F.col("status") == "Completed", 1).otherwise(0)
    return clean.select("*", scheduled.alias("Scheduled_flag"), completed.alias("Completed_flag"))


def demand_buckets(flagged: DataFrame, grain: str = "hour", keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum the flags per non-empty period (gaps are not filled)."""
    if grain == "hour":
        by = [*keys, "pickup_hour"]
        extra = [F.to_date("pickup_hour").alias("pickup_day"), F.dayofweek("pickup_hour").isin(1, 7).cast("int").alias("weekend"),
                 time_of_day(F.hour("pickup_hour")).alias("time_of_day")]
    else:
        by = [*keys, "pickup_day"]
        extra = [F.dayofweek("pickup_day").isin(1, 7).cast("int").alias("weekend")]
    agg = flagged.groupBy(*by).agg(
        F.sum("Scheduled_flag").cast("bigint").alias("Scheduled"),
        F.sum("Completed_flag").cast("bigint").alias("Completed"),
    )
    return agg.select(*by, *extra, "Scheduled", "Completed")


def expected_completions(series: DataFrame, lag: int, grain: str = "hour", keys: tuple[str, ...] = ()) -> DataFrame:
    """Add exp_Completed_perc (completed over scheduled across periods at least
    ``lag + 1`` periods earlier in time; 0 when none or no scheduled rides) and
    exp_Completed (that ratio times this period's Scheduled)."""
    period = "pickup_hour" if grain == "hour" else "pickup_day"
    idx = _period_index(grain, F.col(period))
    w = Window.partitionBy(*keys).orderBy(idx).rangeBetween(Window.unboundedPreceding, -(lag + 1))
    sched = F.sum("Scheduled").over(w)
    done = F.sum("Completed").over(w)
    ratio = F.when(sched > 0, done / sched).otherwise(F.lit(0.0))
    out = series.withColumn("exp_Completed_perc", ratio)
    return out.withColumn("exp_Completed", F.col("exp_Completed_perc") * F.col("Scheduled"))


def lagged_completions(series: DataFrame, lag: int, grain: str = "hour", keys: tuple[str, ...] = ()) -> DataFrame:
    """Add Completed_lag: Completed ``lag`` rows earlier (rows, not periods), else 0."""
    period = "pickup_hour" if grain == "hour" else "pickup_day"
    w = Window.partitionBy(*keys).orderBy(period)
    return series.withColumn("Completed_lag", F.lag("Completed", lag, 0).over(w).cast("bigint"))


def trim_warmup(series: DataFrame, n: int, grain: str = "hour", keys: tuple[str, ...] = ()) -> DataFrame:
    """Drop the first n rows of each series by time."""
    period = "pickup_hour" if grain == "hour" else "pickup_day"
    w = Window.partitionBy(*keys).orderBy(period)
    return series.withColumn("_row", F.row_number().over(w)).filter(F.col("_row") > n).drop("_row")


def demand_series(clean: DataFrame, lag: int, grain: str = "hour", keys: tuple[str, ...] = ()) -> DataFrame:
    """Full series before the warm-up drop: buckets, expected and lagged completions."""
    series = demand_buckets(scheduled_flags(clean, lag, grain), grain, keys)
    series = expected_completions(series, lag, grain, keys)
    return lagged_completions(series, lag, grain, keys)


HOURLY_COLUMNS = (
    "pickup_hour",
    "pickup_day",
    "weekend",
    "time_of_day",
    "Scheduled",
    "Completed",
    "exp_Completed_perc",
    "exp_Completed",
    "Completed_lag",
)
DAILY_COLUMNS = ("pickup_day", "weekend", "Scheduled", "Completed", "exp_Completed_perc", "exp_Completed", "Completed_lag")


def hourly_demand(clean: DataFrame, lag: int = HOURLY_LAG, warmup: int = HOURLY_WARMUP, keys: tuple[str, ...] = ()) -> DataFrame:
    """Hourly modelling table."""
    return trim_warmup(demand_series(clean, lag, "hour", keys), warmup, "hour", keys).select(*keys, *HOURLY_COLUMNS)


def daily_demand(clean: DataFrame, lag: int = DAILY_LAG, keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily modelling table (warm-up of lag + 1 rows)."""
    return trim_warmup(demand_series(clean, lag, "day", keys), lag + 1, "day", keys).select(*keys, *DAILY_COLUMNS)
