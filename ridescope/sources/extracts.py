"""Booking extracts: stacking the two export layouts, reading event times,
keeping the latest version of each ride, and reporting unreadable lines.

Both layouts are read as Parquet tables (``ride_extract`` for the current
layout, ``ride_extract_legacy`` for the older one); ``read_extract_csv`` reads
the same layouts from folders of headed CSV exports, and ``typed_exports`` turns
such folders into a typed table of every record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.functions.times import (
    EVENT_COLUMNS,
    EVENTS,
    event_timestamp,
    event_unreadable,
    file_date,
)
from ridescope.sources.headed_csv import FILE_NAME, read_headed_csv

CURRENT_TABLE = "ride_extract"
LEGACY_TABLE = "ride_extract_legacy"

# Typed ride columns carried beyond the nine timestamps, with their types.
RIDE_TEXT_COLUMNS = (
    "status",
    "patientMedicalId",
    "rideType",
    "fromAddress",
    "requestedVehicleType",
    "vehicleCompanyName",
    "cancelledReasonType",
    "RideRequestReason",
    "rideNotes",
    "driverName",
)
RIDE_NUMBER_COLUMNS = (
    "fromLatitude",
    "fromLongitude",
    "toLatitude",
    "toLongitude",
    "estimatedCost",
)

# Personal and fee columns that never leave ingestion.

# A driver name the dispatch system writes when no driver is assigned.
MISSING_DRIVER = "nan nan"

INGESTED_COLUMNS = (
    ("rideId", "extract_file", "status", "patientMedicalId", "rideType")
    + tuple(EVENT_COLUMNS[e] for e in EVENTS)
    + ("fromAddress", "fromLatitude", "fromLongitude", "toLatitude", "toLongitude")
    + ("requestedVehicleType", "vehicleCompanyName", "cancelledReasonType", "RideRequestReason")
    + ("estimatedCost", "rideNotes", "driverName")
)


def _event_pairs() -> list[str]:
    return [f"{e}{part}" for e in EVENTS for part in ("Date", "Time")]


def _needed_raw_columns() -> list[str]:
    return (
        ["extract_file", "rideId"]
        + list(RIDE_TEXT_COLUMNS)
        + _event_pairs()
        + ["fromLatitude", "fromLongitude", "toLatitude", "toLogitude", "estimatedCost"]
    )


def align_layout(df: DataFrame) -> DataFrame:
    """Select the needed raw columns by name, adding NULL for any a layout lacks.

    Selecting early keeps the Parquet scan to the columns that are used."""
    present = set(df.columns)
    cols = []
    for name in _needed_raw_columns():
        if name in present:
            cols.append(F.col(name))
        elif name in ("fromLatitude", "fromLongitude", "toLatitude", "toLogitude", "estimatedCost"):
            cols.append(F.lit(None).cast("double").alias(name))
        elif name == "rideId":
            cols.append(F.lit(None).cast("bigint").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def stack_layouts(*layouts: DataFrame) -> DataFrame:
    """Stack extract layouts by column name; missing columns become NULL."""
    aligned = [align_layout(df) for df in layouts]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def read_extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extract layouts stacked by name, from ``<data_dir>/<table>.parquet``."""
    current = spark.read.parquet(f"{data_dir}/{CURRENT_TABLE}.parquet")
    legacy = spark.read.parquet(f"{data_dir}/{LEGACY_TABLE}.parquet")
    return stack_layouts(current, legacy)


NUMBER_COLUMNS = ("fromLatitude", "fromLongitude", "toLatitude", "toLogitude", "estimatedCost")


def read_extract_csv(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Headed CSV exports of any layout, as stacked extract lines.

    An unreadable number becomes NULL; odd dates survive to be judged by the
    typed reader."""
    raw = read_headed_csv(spark, folders, _needed_raw_columns())
    kinds = {"rideId": "bigint"} | dict.fromkeys(NUMBER_COLUMNS, "double")
    typed = raw.withColumns({c: F.col(c).try_cast(kind) for c, kind in kinds.items()})
    return typed.withColumn("extract_file", F.coalesce("extract_file", FILE_NAME)).drop(FILE_NAME)


def _not_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def type_versions(stacked: DataFrame) -> DataFrame:
    """Typed ride versions: timestamps read, NaN numbers and the missing
    driver marker turned into NULL, ``toLogitude`` renamed."""
    cols = [F.col("rideId"), F.col("extract_file")]
    cols += [F.col(c) for c in ("status", "patientMedicalId", "rideType")]
    cols += [event_timestamp(F.col(f"{e}Date"), F.col(f"{e}Time")).alias(EVENT_COLUMNS[e]) for e in EVENTS]
    cols += [F.col("fromAddress")]
    cols += [
        _not_nan(F.col("fromLatitude")).alias("fromLatitude"),
        _not_nan(F.col("fromLongitude")).alias("fromLongitude"),
        _not_nan(F.col("toLatitude")).alias("toLatitude"),
        _not_nan(F.col("toLogitude")).alias("toLongitude"),
    ]
    cols += [F.col(c) for c in ("requestedVehicleType", "vehicleCompanyName", "cancelledReasonType", "RideRequestReason")]
    cols += [_not_nan(F.col("estimatedCost")).alias("estimatedCost"), F.col("rideNotes")]
    cols += [F.when(F.col("driverName") != MISSING_DRIVER, F.col("driverName")).alias("driverName")]
    cols += [file_date(F.col("extract_file")).alias("file_date")]
    return stacked.select(*cols)


# Columns of a typed export beyond ids and event times. Names, phone numbers,
# plates and fees are not among them and never leave the files.
EXPORT_TEXTS = RIDE_TEXT_COLUMNS + (
    "toAddress",
    "vehicleType",
    "cancelledReasonMessage",
    "bookedBy",
    "patientNotes",
    "partnerRideId",
    "partnerReferenceCode",
)
EXPORT_NUMBERS = NUMBER_COLUMNS + ("finalCost",)


def typed_exports(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Every record of headed CSV exports with different columns, typed.

    One row per record, repeats kept. Columns are found by header name; what a
    file lacks, an empty field and an unreadable number or time are NULL."""
    raw = read_headed_csv(spark, folders, ["extract_file", "rideId", *EXPORT_TEXTS, *EXPORT_NUMBERS, *_event_pairs()])
    numbers = [_not_nan(F.col(c).try_cast("double")).alias(c) for c in EXPORT_NUMBERS]
    return raw.select(
        F.coalesce("extract_file", FILE_NAME).alias("extract_file"),
        F.col("rideId").try_cast("bigint").alias("rideId"),
        *EXPORT_TEXTS,
        *[event_timestamp(F.col(f"{e}Date"), F.col(f"{e}Time")).alias(EVENT_COLUMNS[e]) for e in EVENTS],
        *numbers,
    ).withColumnRenamed("toLogitude", "toLongitude")


def version_order() -> list[Column]:
    """Newest version first: later file date, then later update time."""
    return [
        F.col("file_date").desc_nulls_last(),
        F.col("updated_datetime").desc_nulls_last(),
        F.col("extract_file").desc_nulls_last(),
    ]


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per ride: its newest version.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most one version per ride it holds.
    Rides are nearly unique keys, so the shuffle on ``rideId`` has no hot key."""
    w = Window.partitionBy("rideId").orderBy(*version_order())
    return versions.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def ingest_ride_extracts(stacked: DataFrame) -> DataFrame:
    """Typed ride table with the latest version of every ride (test rides kept)."""
    return latest_versions(type_versions(stacked)).select(*INGESTED_COLUMNS)


def validate_extract_rows(stacked: DataFrame) -> DataFrame:
    """Count unreadable event times per (extract_file, event).

    Every line counts, repeats included. The nine checks are stacked into one
    long column with ``stack`` so a single hash aggregate does the counting."""
    pairs = ", ".join(f"'{e}', bad_{e}" for e in EVENTS)
    flagged = stacked.select(
        "extract_file",
        *[event_unreadable(F.col(f"{e}Date"), F.col(f"{e}Time")).alias(f"bad_{e}") for e in EVENTS],
    )
    long = flagged.select("extract_file", F.expr(f"stack({len(EVENTS)}, {pairs}) as (event, bad)"))
    return (
        long.filter("bad")
        .groupBy("extract_file", "event")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )


def quarantine_lines(stacked: DataFrame) -> DataFrame:
    """The unreadable lines themselves, one row per (line, event) with reason."""
    pairs = ", ".join(f"'{e}', bad_{e}, {e}Date, {e}Time" for e in EVENTS)
    flagged = stacked.select(
        "extract_file",
        "rideId",
        *[event_unreadable(F.col(f"{e}Date"), F.col(f"{e}Time")).alias(f"bad_{e}") for e in EVENTS],
        *[F.col(f"{e}{p}") for e in EVENTS for p in ("Date", "Time")],
    )
    long = flagged.select(
        "extract_file", "rideId", F.expr(f"stack({len(EVENTS)}, {pairs}) as (event, bad, date_text, time_text)")
    )
    return long.filter("bad").drop("bad").withColumn("reason", F.lit("unreadable date or time"))
