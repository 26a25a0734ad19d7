"""Feature, demand-series, split and rule-baseline queries.

Each query takes ``(spark, data_dir)``; ``*_SQL`` constants restate the
results in plain SQL over the raw tables for the package's own tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators import demand as dm
from ridescope.operators import evaluation as ev
from ridescope.operators import features as ft
from ridescope.operators import splits as sp
from ridescope.operators.lifecycle import is_live
from ridescope.plans.rides import clean_ride_table
from ridescope.plans.sql_common import with_rides
from ridescope.sources.tables import written

# Last training hour of the demand forecast.
DEMAND_CUTOFF = "2024-05-09 23:00:00"
# Seed of the train/test split of ride features.
SPLIT_SEED = 0
# Numeric features reported by the standardize query.
STANDARDIZED_REPORT = (
    "estimatedCost",
    "center_city_distance",
    "to_from_distance",
    "Completed_Count",
    "CancelledDayOfPct",
    "CancelledHourOfPct",
)


def rider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider's completed count and late shares over strictly earlier days."""
    clean = clean_ride_table(spark, data_dir)
    return ft.rider_history(clean.filter(is_live()))


_HISTORY_CTE = """
, day_hist AS (
  SELECT rideId, patientMedicalId,
    sum(CASE WHEN status_v2 = 'Completed' THEN 1 ELSE 0 END) OVER w AS c_done,
    sum(CASE WHEN status_v2 = 'CancelledDayOf' THEN 1 ELSE 0 END) OVER w AS c_day,
    sum(CASE WHEN status_v2 = 'CancelledHourOf' THEN 1 ELSE 0 END) OVER w AS c_hour,
    count(*) OVER w AS c_all
  FROM (SELECT *, datediff('day', DATE '1970-01-01', pickup_day) AS epoch_days FROM live)
  WINDOW w AS (PARTITION BY patientMedicalId ORDER BY epoch_days RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
hist AS (
  SELECT l.rideId,
    CAST(CASE WHEN l.patientMedicalId IS NULL THEN 0 ELSE coalesce(h.c_done, 0) END AS BIGINT) AS Completed_Count,
    CASE WHEN l.patientMedicalId IS NULL OR coalesce(h.c_all, 0) = 0 THEN 0.0 ELSE h.c_day / h.c_all END AS CancelledDayOfPct,
    CASE WHEN l.patientMedicalId IS NULL OR coalesce(h.c_all, 0) = 0 THEN 0.0 ELSE h.c_hour / h.c_all END AS CancelledHourOfPct
  FROM live l LEFT JOIN (SELECT * FROM day_hist WHERE patientMedicalId IS NOT NULL) h ON l.rideId = h.rideId
)"""

RIDER_HISTORY_SQL = with_rides(
    _HISTORY_CTE
    + "\nSELECT rideId, Completed_Count, CancelledDayOfPct, CancelledHourOfPct FROM hist"
)

_FEATURES_CTE = (
    _HISTORY_CTE
    + """,
features AS (
  SELECT l.rideId,
    CASE WHEN time_of_day = 'EarlyMorning' THEN 1 ELSE 0 END AS EarlyMorning,
    CASE WHEN time_of_day = 'Morning' THEN 1 ELSE 0 END AS Morning,
    CASE WHEN time_of_day = 'Afternoon' THEN 1 ELSE 0 END AS Afternoon,
    CASE WHEN time_of_day = 'Evening' THEN 1 ELSE 0 END AS Evening,
    CASE WHEN create_hours_cat = 'CreatedDayOf' THEN 1 ELSE 0 END AS CreatedDayOf,
    CASE WHEN create_hours_cat = 'CreatedHourOf' THEN 1 ELSE 0 END AS CreatedHourOf,
    CASE WHEN requestedVehicleType = 'AMB' THEN 1 ELSE 0 END AS VehicleAmb,
    on_demand, weekend, Completed_Count, CancelledDayOfPct, CancelledHourOfPct,
    estimatedCost, center_city_distance, to_from_distance,
    coalesce(rideNotes, '') AS rideNotes,
    CASE WHEN status_v2 IN ('CancelledDayOf', 'CancelledHourOf') THEN 1 ELSE 0 END AS y,
    l.pickup_day
  FROM live l JOIN hist h ON l.rideId = h.rideId
  WHERE l.pickup_day > DATE '2024-03-14'
)"""
)

FEATURE_SELECT = ", ".join(ft.FEATURE_COLUMNS)


def cancel_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation features and label per live ride after the first two weeks."""
    return written(ft.cancel_feature_table(clean_ride_table(spark, data_dir)), "cancel-features")


CANCEL_FEATURE_TABLE_SQL = with_rides(_FEATURES_CTE + f"\nSELECT {FEATURE_SELECT} FROM features")


def hourly_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand modelling table (lag 24 hours, 336 warm-up rows dropped)."""
    return written(dm.hourly_demand(clean_ride_table(spark, data_dir)), "hourly-demand")


def _demand_cte(grain: str, lag: int) -> str:
    if grain == "hour":
        period, idx = "pickup_hour", "CAST(epoch(pickup_hour) // 3600 AS BIGINT)"
        ahead = "datediff('hour', date_trunc('hour', created_datetime), pickup_hour)"
        warned = "datediff('hour', date_trunc('hour', cancelled_datetime), pickup_hour)"
        extra = """CAST(pickup_hour AS DATE) AS pickup_day,
      CASE WHEN isodow(pickup_hour) IN (6, 7) THEN 1 ELSE 0 END AS weekend,
      CASE WHEN hour(pickup_hour) >= 5 AND hour(pickup_hour) < 9 THEN 'EarlyMorning'
           WHEN hour(pickup_hour) >= 9 AND hour(pickup_hour) < 13 THEN 'Morning'
           WHEN hour(pickup_hour) >= 13 AND hour(pickup_hour) < 17 THEN 'Afternoon'
           WHEN hour(pickup_hour) >= 17 AND hour(pickup_hour) < 21 THEN 'Evening' ELSE 'Night' END AS time_of_day,"""
    else:
        period, idx = "pickup_day", "datediff('day', DATE '1970-01-01', pickup_day)"
        ahead = "datediff('day', CAST(created_datetime AS DATE), pickup_day)"
        warned = "datediff('day', CAST(cancelled_datetime AS DATE), pickup_day)"
        extra = "CASE WHEN isodow(pickup_day) IN (6, 7) THEN 1 ELSE 0 END AS weekend,"
    return f"""
, flagged AS (
  SELECT {period},
    CASE WHEN {ahead} >= {lag} AND (cancelled_datetime IS NULL OR {warned} <= {lag}) THEN 1 ELSE 0 END AS s,
    CASE WHEN status = 'Completed' THEN 1 ELSE 0 END AS c
  FROM clean
),
buckets AS (
  SELECT {period}, {extra}
    CAST(sum(s) AS BIGINT) AS Scheduled, CAST(sum(c) AS BIGINT) AS Completed, {idx} AS idx
  FROM flagged GROUP BY {period}
),
series AS (
  SELECT *,
    CASE WHEN sum(Scheduled) OVER w > 0 THEN sum(Completed) OVER w / sum(Scheduled) OVER w ELSE 0.0 END AS exp_Completed_perc,
    CAST(coalesce(lag(Completed, {lag}) OVER (ORDER BY {period}), 0) AS BIGINT) AS Completed_lag,
    row_number() OVER (ORDER BY {period}) AS rn
  FROM buckets
  WINDOW w AS (ORDER BY idx RANGE BETWEEN UNBOUNDED PRECEDING AND {lag + 1} PRECEDING)
)"""


HOURLY_DEMAND_SQL_CTE = _demand_cte("hour", 24)
HOURLY_DEMAND_TABLE_SQL = with_rides(
    HOURLY_DEMAND_SQL_CTE
    + "\nSELECT pickup_hour, pickup_day, weekend, time_of_day, Scheduled, Completed, exp_Completed_perc,"
    " exp_Completed_perc * Scheduled AS exp_Completed, Completed_lag FROM series WHERE rn > 336"
)


def daily_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand modelling table (lag 7 days, 8 warm-up rows dropped)."""
    return written(dm.daily_demand(clean_ride_table(spark, data_dir)), "daily-demand")


DAILY_DEMAND_TABLE_SQL = with_rides(
    _demand_cte("day", 7)
    + "\nSELECT pickup_day, weekend, Scheduled, Completed, exp_Completed_perc,"
    " exp_Completed_perc * Scheduled AS exp_Completed, Completed_lag FROM series WHERE rn > 8"
)


def expected_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected completions per non-empty hour, known 24 hours ahead."""
    series = dm.demand_series(clean_ride_table(spark, data_dir), dm.HOURLY_LAG, "hour")
    return series.select("pickup_hour", "Scheduled", "exp_Completed_perc", "exp_Completed")


EXPECTED_COMPLETIONS_SQL = with_rides(
    HOURLY_DEMAND_SQL_CTE
    + "\nSELECT pickup_hour, Scheduled, exp_Completed_perc, exp_Completed_perc * Scheduled AS exp_Completed FROM series"
)


def lagged_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty hour's completions 24 rows earlier."""
    series = dm.demand_series(clean_ride_table(spark, data_dir), dm.HOURLY_LAG, "hour")
    return series.select("pickup_hour", "Completed", "Completed_lag")


LAGGED_COMPLETIONS_SQL = with_rides(HOURLY_DEMAND_SQL_CTE + "\nSELECT pickup_hour, Completed, Completed_lag FROM series")


def time_split(spark: SparkSession, data_dir: str, cutoff: str = DEMAND_CUTOFF) -> DataFrame:
    """Hourly demand rows split at the training cutoff hour."""
    hourly = dm.hourly_demand(clean_ride_table(spark, data_dir))
    return sp.time_split(hourly, cutoff).select("pickup_hour", "split")


TIME_SPLIT_SQL = with_rides(
    HOURLY_DEMAND_SQL_CTE
    + "\nSELECT pickup_hour, CASE WHEN pickup_hour <= TIMESTAMP '2024-05-09 23:00:00' THEN 'train' ELSE 'test' END AS split"
    " FROM series WHERE rn > 336"
)


def random_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Reproducible 75/25 split of the feature rows by hashed rideId."""
    feats = ft.cancel_feature_table(clean_ride_table(spark, data_dir))
    return sp.random_split(feats.select("rideId"), seed=seed)


_SPLIT_EXPR = (
    "CASE WHEN CAST(concat('0x', substr(md5(concat('0:', CAST(rideId AS VARCHAR))), 1, 8)) AS BIGINT) % 10000 < 2500"
    " THEN 'test' ELSE 'train' END"
)

RANDOM_SPLIT_SQL = with_rides(_FEATURES_CTE + f"\nSELECT rideId, {_SPLIT_EXPR} AS split FROM features")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label in the feature table."""
    return sp.class_balance(ft.cancel_feature_table(clean_ride_table(spark, data_dir)))


CLASS_BALANCE_SQL = with_rides(
    _FEATURES_CTE + "\nSELECT y, count(*) AS rides, count(*) / sum(count(*)) OVER () AS share FROM features GROUP BY y"
)


def standardized_features(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Feature table with split, every numeric feature z-scored on training rows.

    The split feature table is checkpointed to the shared folder first: model
    fits read it many times, and a short lineage keeps recovery cheap."""
    feats = sp.random_split(ft.cancel_feature_table(clean_ride_table(spark, data_dir)), seed=seed).checkpoint()
    params = sp.fit_standardizer(feats.filter(F.col("split") == "train"), list(ft.NUMERIC_FEATURES))
    return sp.apply_standardizer(feats, params)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored numeric features (training mean, population deviation)."""
    return standardized_features(spark, data_dir).select("rideId", *STANDARDIZED_REPORT)


STANDARDIZE_SQL = with_rides(
    _FEATURES_CTE
    + f""",
split AS (SELECT *, {_SPLIT_EXPR} AS split FROM features),
stats AS (
  SELECT """
    + ",\n    ".join(
        f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
        for c in STANDARDIZED_REPORT
    )
    + """
  FROM split WHERE split = 'train'
)
SELECT rideId, """
    + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in STANDARDIZED_REPORT)
    + "\nFROM split, stats"
)


def history_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rule 'late when the rider's past late share is at least 1/2'."""
    feats = ft.cancel_feature_table(clean_ride_table(spark, data_dir))
    rule = F.when(F.col("CancelledDayOfPct") + F.col("CancelledHourOfPct") >= 0.5, 1).otherwise(0)
    return ev.confusion_metrics(feats, rule)


def _confusion_sql(pred: str, source: str) -> str:
    return f"""
SELECT CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS accuracy,
  CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
  CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
  (CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + 1 - CAST(fp AS DOUBLE) / nullif(fp + tn, 0)) / 2 AS auc_hard
FROM (SELECT count(*) FILTER (WHERE {pred} = 1 AND y = 1) AS tp, count(*) FILTER (WHERE {pred} = 1 AND y <> 1) AS fp,
             count(*) FILTER (WHERE {pred} = 0 AND y = 1) AS fn, count(*) FILTER (WHERE {pred} = 0 AND y <> 1) AS tn
      FROM {source})"""


HISTORY_RULE_BASELINE_SQL = with_rides(
    _FEATURES_CTE
    + ",\nruled AS (SELECT *, CASE WHEN CancelledDayOfPct + CancelledHourOfPct >= 0.5 THEN 1 ELSE 0 END AS pred FROM features)"
    + _confusion_sql("pred", "ruled")
)
