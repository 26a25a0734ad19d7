"""Day-partitioned tables: staging, replacing, appending by day, rewinding.

Tables are catalog tables stored as Parquet under a caller-given location and
partitioned by ``pickup_day``. Reading one day prunes to that partition.
Replacing a table leaves nothing of the old one; writing a day replaces only
that day, so a replayed day never doubles; rewinding empties whole days, files
included. How much a write replaces is set for that write alone.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.session import new_run_folder

DAY = "pickup_day"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def write_partitioned(df: DataFrame, path: str, day: str = DAY) -> None:
    """Write (replace) a Parquet folder partitioned by day."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day).parquet(path)


def read_partitioned(spark: SparkSession, path: str, day_value: str | None = None, day: str = DAY) -> DataFrame:
    """Read a day-partitioned Parquet folder, optionally one day only (the
    filter on the partition column prunes every other day's files)."""
    df = spark.read.parquet(path)
    if day_value is not None:
        df = df.filter(F.col(day) == F.lit(day_value).cast("date"))
    return df


def written(df: DataFrame, name: str, day: str | None = None) -> DataFrame:
    """Write ``df`` into a new folder of the shared storage and read it back."""
    spark, path = df.sparkSession, new_run_folder(df.sparkSession, name)
    writer = df.write.partitionBy(day) if day else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def table_name(kind: str, folder: str) -> str:
    """The catalog name of the table of a kind in a folder, the same in every process."""
    return f"{kind}_{zlib.crc32(folder.encode()):08x}"


def open_table(spark: SparkSession, name: str, location: str) -> None:
    """Enter the table at ``location`` into the catalog, if this process lacks it."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
        spark.catalog.recoverPartitions(name)


@contextmanager
def _overwriting(spark: SparkSession, mode: str) -> Iterator[None]:
    """Let overwrites replace all partitions or only those with new rows."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def replace_table(df: DataFrame, name: str, location: str, day: str = DAY) -> DataFrame:
    """Create or replace catalog table ``name`` at ``location`` from ``df``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    # Set for the session: an option of the write would stay with the table.
    with _overwriting(spark, "static"):
        df.write.mode("overwrite").partitionBy(day).option("path", location).saveAsTable(name)
    return spark.table(name)


def overwrite_days(df: DataFrame, name: str) -> None:
    """Write ``df`` into table ``name``, replacing exactly the days it holds.

    Columns are matched to the table by name; other days are untouched."""
    spark = df.sparkSession
    cols = spark.table(name).columns
    with _overwriting(spark, "dynamic"):
        df.select(*cols).write.insertInto(name, overwrite=True)


def clear_days(spark: SparkSession, name: str, days: Iterable, day: str = DAY) -> None:
    """Empty the given days of a table, in its files as well as in the catalog."""
    rest = spark.table(name).drop(day)
    nothing = spark.createDataFrame([], rest.schema)
    for value in days:
        stamp = value.isoformat() if isinstance(value, dt.date) else str(value)
        partition = f"PARTITION ({day} = DATE '{stamp}')"
        spark.sql(f"INSERT OVERWRITE TABLE {name} {partition} SELECT * FROM {{nothing}}", nothing=nothing)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to table ``name`` without de-duplicating."""
    spark = df.sparkSession
    cols = spark.table(name).columns
    df.select(*cols).write.insertInto(name, overwrite=False)


def read_day(spark: SparkSession, name: str, day_value: str, day: str = DAY) -> DataFrame:
    """Rows of one day (partition-pruned)."""
    return spark.table(name).filter(F.col(day) == F.lit(day_value).cast("date"))


def rewind_table(spark: SparkSession, name: str, from_day: str, day: str = DAY) -> int:
    """Delete every row with day on or after ``from_day``; return how many.

    Only the affected partitions are read; the days of a table are a
    calendar-bounded list."""
    table = spark.table(name).filter(F.col(day) >= F.lit(from_day).cast("date"))
    counts = table.groupBy(day).count().collect()
    clear_days(spark, name, [r[day] for r in counts], day)
    return sum(r["count"] for r in counts)
