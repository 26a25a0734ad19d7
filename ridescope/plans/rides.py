"""Ride-table queries: ingestion, line validation, the clean ride table and its
ZIP and distance columns.

Each query takes ``(spark, data_dir)`` where ``data_dir`` holds the extract
tables as ``ride_extract.parquet`` and ``ride_extract_legacy.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.functions.geo import CITY_CENTRE, haversine_miles
from ridescope.functions.geo import extract_zip as zip_of
from ridescope.operators.lifecycle import CLEAN_COLUMNS
from ridescope.operators.lifecycle import clean_rides as build_clean_rides
from ridescope.plans.sql_common import BAD_EVENT_SQL, ZIP_SQL, with_rides
from ridescope.session import ensure_utc, new_run_folder
from ridescope.sources.extracts import INGESTED_COLUMNS
from ridescope.sources.extracts import ingest_ride_extracts as ingest
from ridescope.sources.extracts import quarantine_lines, read_extract_tables
from ridescope.sources.tables import read_partitioned, write_partitioned, written


def typed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest typed version of every ride (test rides included)."""
    ensure_utc(spark)
    return ingest(read_extract_tables(spark, data_dir))


def clean_ride_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full clean ride table, every kept and derived column."""
    return build_clean_rides(typed_rides(spark, data_dir))


def ingest_ride_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts stacked by name, times typed, latest version per ride.

    The table is written to the shared folder; the result reads it."""
    return written(typed_rides(spark, data_dir), "typed-rides")


INGEST_RIDE_EXTRACTS_SQL = with_rides(f"SELECT {', '.join(INGESTED_COLUMNS)} FROM latest")


def clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rides: test and out-of-study rides dropped, derived columns added.

    The table is written by pickup day to the shared folder; the result reads it."""
    return written(clean_ride_table(spark, data_dir).select(*CLEAN_COLUMNS), "clean-rides", "pickup_day")


CLEAN_RIDES_SQL = with_rides(f"SELECT {', '.join(CLEAN_COLUMNS)} FROM clean")


def extract_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP code of every ride's origin address (0 when none)."""
    return typed_rides(spark, data_dir).select("rideId", "fromAddress", zip_of(F.col("fromAddress")).alias("Zip"))


EXTRACT_ZIP_SQL = with_rides(f"SELECT rideId, fromAddress, {ZIP_SQL} AS Zip FROM latest")


def ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine miles origin to destination and origin to the city centre."""
    rides = typed_rides(spark, data_dir)
    return rides.select(
        "rideId",
        haversine_miles(F.col("fromLatitude"), F.col("fromLongitude"), F.col("toLatitude"), F.col("toLongitude")).alias(
            "to_from_distance"
        ),
        haversine_miles(F.col("fromLatitude"), F.col("fromLongitude"), F.lit(CITY_CENTRE[0]), F.lit(CITY_CENTRE[1])).alias(
            "center_city_distance"
        ),
    )


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2)"
    )
    return f"3959.0 * 2 * atan2(sqrt({a}), sqrt(1 - ({a})))"


RIDE_DISTANCES_SQL = with_rides(
    f"""
SELECT rideId,
  {_haversine_sql('fromLatitude', 'fromLongitude', 'toLatitude', 'toLongitude')} AS to_from_distance,
  {_haversine_sql('fromLatitude', 'fromLongitude', '45.5122', '-122.6587')} AS center_city_distance
FROM latest
"""
)


def validate_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable event times per export file and event, over every line.

    The bad lines are put into quarantine, a table in the shared folder with
    file, ride, event and reason; the result counts them."""
    ensure_utc(spark)
    bad = written(quarantine_lines(read_extract_tables(spark, data_dir)), "bad-lines")
    return bad.groupBy("extract_file", "event").agg(F.count("*").alias("bad_lines"))


VALIDATE_EXTRACT_ROWS_SQL = with_rides(
    "SELECT extract_file, event, count(*) AS bad_lines FROM ("
    + " UNION ALL ".join(f"SELECT extract_file, '{e}' AS event FROM stacked WHERE {cond}" for e, cond in BAD_EVENT_SQL.items())
    + ") GROUP BY extract_file, event"
)


# Day read back by default from the staged clean ride table.
STAGE_DAY = "2024-05-31"


def stage_table(spark: SparkSession, data_dir: str, day: str = STAGE_DAY) -> DataFrame:
    """Write the clean ride table partitioned by pickup day into a fresh folder
    under the shared folder, and read one day back (partition-pruned)."""
    path = new_run_folder(spark, "clean-rides")
    write_partitioned(clean_ride_table(spark, data_dir), path)
    return read_partitioned(spark, path, day).select("rideId", "pickup_day", "status_v2")


STAGE_TABLE_SQL = with_rides("SELECT rideId, pickup_day, status_v2 FROM clean WHERE pickup_day = DATE '2024-05-31'")
