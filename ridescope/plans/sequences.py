"""Sequence-forecast queries over the hourly completion series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators import sequences as sq
from ridescope.operators.demand import HOURLY_LAG, demand_series
from ridescope.operators.splits import ordered_split as split_in_order
from ridescope.plans.features import HOURLY_DEMAND_SQL_CTE
from ridescope.plans.rides import clean_ride_table
from ridescope.plans.sql_common import with_rides

# Share of windows, in time order, used for training.
TRAIN_SHARE = 0.9


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    series = demand_series(clean_ride_table(spark, data_dir), HOURLY_LAG, "hour")
    return sq.sequence_windows(series.select("pickup_hour", "Completed")).checkpoint()


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of 25 consecutive hourly values (Completed + 1)."""
    return _windows(spark, data_dir)


def normalize_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows scaled to changes relative to their first value."""
    return sq.normalize_windows(_windows(spark, data_dir))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 90% of windows in time order train, the rest test."""
    return split_in_order(_windows(spark, data_dir), "start_hour", TRAIN_SHARE).select("start_hour", "split")


def _split_normalized(spark: SparkSession, data_dir: str):
    norm = split_in_order(sq.normalize_windows(_windows(spark, data_dir)), "start_hour", TRAIN_SHARE)
    train = norm.filter(F.col("split") == "train")
    test = norm.filter(F.col("split") == "test")
    return sq.fit_one_step(train), test


def one_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour prediction for each test window from its 24 normalized inputs."""
    model, test = _split_normalized(spark, data_dir)
    return sq.one_step_forecast(model, test)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-step recursive forecasts from every 24th test window."""
    model, test = _split_normalized(spark, data_dir)
    return sq.recursive_forecast(model, test)


def full_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole test period forecast from its first window alone."""
    model, test = _split_normalized(spark, data_dir)
    return sq.full_recursive_forecast(model, test)


_WINDOWS_CTE = (
    HOURLY_DEMAND_SQL_CTE
    + """,
wins AS (
  SELECT pickup_hour AS start_hour,
    list(CAST(Completed + 1 AS DOUBLE)) OVER (ORDER BY pickup_hour ROWS BETWEEN CURRENT ROW AND 24 FOLLOWING) AS "window",
    lead(Completed, 25) OVER (ORDER BY pickup_hour) AS nxt
  FROM series),
windows AS (SELECT start_hour, "window" FROM wins WHERE nxt IS NOT NULL AND len("window") = 25)"""
)

SEQUENCE_WINDOWS_SQL = with_rides(_WINDOWS_CTE + "\nSELECT * FROM windows")
NORMALIZE_WINDOWS_SQL = with_rides(
    _WINDOWS_CTE + '\nSELECT start_hour, list_transform("window", lambda x: x / "window"[1] - 1) AS "window" FROM windows'
)
ORDERED_SPLIT_SQL = with_rides(
    _WINDOWS_CTE
    + """
SELECT start_hour, CASE WHEN row_number() OVER (ORDER BY start_hour) <= round_even(0.9 * (SELECT count(*) FROM windows), 0)
  THEN 'train' ELSE 'test' END AS split
FROM windows"""
)
