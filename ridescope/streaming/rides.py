"""Keeping the clean ride table current as extract files arrive.

Two tables are maintained under a folder of the shared storage:

* ``versions`` - the version key and pickup day of every ride version that was
  ever the newest (test and out-of-study rides included), partitioned by the
  week of its export file. It is only added to, and an older version arriving
  late can never overwrite a newer one.
* ``clean`` - the clean ride table, partitioned by ``pickup_day``.

Applying a batch of extract lines keeps the versions that are newer than those
known of their rides. Only the pickup days that such a ride leaves or enters are
read (pruned) and written back with dynamic partition overwrite, so what a batch
writes follows the batch and these days, not all rides seen so far. A replayed
batch holds nothing newer and changes nothing. A stream wraps the same merge in
``foreachBatch``; its checkpoint records which files were applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators.lifecycle import clean_rides
from ridescope.sources.extracts import INGESTED_COLUMNS, latest_versions, type_versions
from ridescope.sources.tables import append_rows, clear_days, open_table, overwrite_days, replace_table, table_name, written

DAY = "pickup_day"
# Partitions of the version table: weeks since 1970, -1 for a file without a date.
WEEK = "file_week"


def _newest(stacked: DataFrame) -> DataFrame:
    """The newest typed version of each ride in some extract lines."""
    return latest_versions(type_versions(stacked)).select(*INGESTED_COLUMNS, "file_date")


def _version_keys(versions: DataFrame) -> DataFrame:
    week = F.coalesce(F.floor(F.unix_date("file_date") / 7), F.lit(-1)).cast("int")
    key = F.struct("file_date", "updated_datetime", "extract_file")
    return versions.select("rideId", key.alias("version"), F.to_date("pickup_datetime").alias(DAY), week.alias(WEEK))


def _by_day(clean: DataFrame) -> DataFrame:
    """Rows dealt by pickup day, so that a day gets few files however many tasks write."""
    return clean.hint("rebalance", DAY)


class RideStore:
    """Version and clean-ride tables under ``folder``.

    A store that was built before, by this or another process, is opened again
    by its folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.versions_table = table_name("ride_versions", folder)
        self.clean_table = table_name("clean_rides", folder)

    def open(self) -> None:
        """Make the tables of an existing store known to this process."""
        open_table(self.spark, self.versions_table, f"{self.folder}/versions")
        open_table(self.spark, self.clean_table, f"{self.folder}/clean")

    # -- setup ---------------------------------------------------------------------

    def initialize(self, stacked: DataFrame) -> None:
        """Build both tables from a first set of extract lines."""
        versions = written(_newest(stacked), "ride-versions")
        replace_table(_version_keys(versions), self.versions_table, f"{self.folder}/versions", day=WEEK)
        replace_table(_by_day(clean_rides(versions.drop("file_date"))), self.clean_table, f"{self.folder}/clean", day=DAY)

    # -- merge -----------------------------------------------------------------------

    def apply(self, stacked: DataFrame) -> None:
        """Merge a batch of extract lines (any layout already stacked by name).

        The clean table is written first and the version table last. A batch
        that stopped in between is replayed with the old versions, which still
        know the day from which each ride has to go."""
        known = self.spark.table(self.versions_table)
        incoming = _newest(stacked.filter(F.col("rideId").isNotNull()))
        # Incoming rides lie by id already, so only the known keys move to meet them.
        latest = known.groupBy("rideId").agg(F.max("version").alias("_known"))
        as_new = F.col("_known") >= F.struct("file_date", "updated_datetime", "extract_file")
        newer = incoming.join(latest, "rideId", "left").filter(~F.coalesce(as_new, F.lit(False)))
        newer = written(newer.select(incoming.columns), "newer-versions")
        ids = newer.select("rideId")
        new_clean = clean_rides(newer.drop("file_date"))
        old_days = known.join(ids, "rideId", "left_semi").select(DAY)
        touched = old_days.unionByName(new_clean.select(DAY)).filter(F.col(DAY).isNotNull()).distinct()
        days = {r[0] for r in touched.collect()}
        if days:
            self._rewrite_days(days, ids, new_clean)
        self._write_versions(_version_keys(newer))

    def _rewrite_days(self, days: set, ids: DataFrame, new_clean: DataFrame) -> None:
        stored = self.spark.table(self.clean_table).filter(F.col(DAY).isin(*map(F.lit, days)))
        kept = stored.join(ids, "rideId", "left_anti")
        rewritten = kept.unionByName(new_clean.select(*kept.columns))
        present = {r[0] for r in rewritten.select(DAY).distinct().collect()}
        # New files replace a day's old ones only after all of them are written.
        overwrite_days(_by_day(rewritten), self.clean_table)
        clear_days(self.spark, self.clean_table, days - present)

    def _write_versions(self, newer: DataFrame) -> None:
        append_rows(newer, self.versions_table)
        # A stream's batch has its own session; this one must see the new files too.
        self.spark.catalog.refreshTable(self.versions_table)

    def clean(self) -> DataFrame:
        return self.spark.table(self.clean_table)


def stream_extracts(
    spark: SparkSession,
    store: RideStore,
    source: str,
    schema,
    checkpoint: str,
    files_per_batch: int = 16,
    stop_after_batches: int | None = None,
):
    """Apply every extract file in ``source`` to ``store`` as a stream.

    Runs until the files present now are applied (or, for restart checks, until
    ``stop_after_batches`` batches), then stops; a later call with the same
    checkpoint continues where it stopped without re-applying finished
    batches, and a replayed batch is harmless because merging is idempotent."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    done = {"n": 0}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            raise _Stop()
        store.apply(batch)
        done["n"] += 1

    query = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception as exc:
        if stop_after_batches is None or "_Stop" not in repr(exc) and "_Stop" not in str(exc):
            raise
    return query


class _Stop(Exception):
    """Raised inside a batch to end a run early (used to exercise restarts)."""
