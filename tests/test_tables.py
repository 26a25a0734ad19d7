"""Tables stay right through replacement, rewinding, restarts and mixed files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridescope.operators.lifecycle import CLEAN_COLUMNS, clean_rides
from ridescope.operators.reports import crosstab
from ridescope.session import new_run_folder
from ridescope.sources.extracts import ingest_ride_extracts, read_extract_csv, read_extract_tables, type_versions
from ridescope.sources.tables import replace_table, rewind_table, write_partitioned
from ridescope.streaming.rides import RideStore, stream_extracts
from tests.conftest import rows_of_spark


def days(spark, *ids):
    rows = [(i, dt.date(2024, 5, i)) for i in ids]
    return spark.createDataFrame(rows, "rideId bigint, pickup_day date")


def ids(df):
    return sorted(r["rideId"] for r in df.collect())


def test_replaced_and_deleted_rows_stay_away(spark):
    folder = new_run_folder(spark, "replace")
    replace_table(days(spark, 1, 2, 3), "replaced", folder)
    assert rewind_table(spark, "replaced", "2024-05-02") == 2
    assert ids(spark.table("replaced")) == ids(spark.read.parquet(folder)) == [1]
    replace_table(days(spark, 4), "replaced", folder)
    assert ids(spark.table("replaced")) == ids(spark.read.parquet(folder)) == [4]
    write_partitioned(days(spark, 5, 6), folder)
    write_partitioned(days(spark, 6), folder)
    assert ids(spark.read.parquet(folder)) == [6]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return read_extract_tables(spark, sf001).checkpoint()


def test_store_survives_a_stop_between_its_writes(spark, lines, monkeypatch):
    want = rows_of_spark(clean_rides(ingest_ride_extracts(lines)).select("rideId", "status", "pickup_day"))
    folder = new_run_folder(spark, "store")
    odd_file = F.pmod(F.xxhash64("extract_file"), F.lit(2)) == 1
    RideStore(spark, folder).initialize(lines.filter(odd_file))

    def stop(self, merged):
        raise RuntimeError("stopped between the writes")

    with monkeypatch.context() as patch:
        patch.setattr(RideStore, "_write_versions", stop)
        with pytest.raises(RuntimeError):
            RideStore(spark, folder).apply(lines.filter(~odd_file))
    store = RideStore(spark, folder)
    for table in (store.versions_table, store.clean_table):
        spark.sql(f"DROP TABLE {table}")  # as a new process, which has an empty catalog
    store.open()
    store.apply(lines.filter(~odd_file))
    assert rows_of_spark(store.clean().select("rideId", "status", "pickup_day")) == want


def test_stream_restarts_in_a_new_store(spark, lines):
    folder = new_run_folder(spark, "stream")
    lines.repartition(6, "extract_file").write.parquet(f"{folder}/files")
    store = RideStore(spark, f"{folder}/store")
    store.initialize(lines.limit(0))
    source = (f"{folder}/files", lines.schema, f"{folder}/cursor")
    stream_extracts(spark, store, *source, files_per_batch=2, stop_after_batches=1)
    assert 0 < store.clean().count()
    store = RideStore(spark, f"{folder}/store")
    store.open()
    stream_extracts(spark, store, *source, files_per_batch=2)
    want = clean_rides(ingest_ride_extracts(lines)).select("rideId", "status", "pickup_day")
    assert rows_of_spark(store.clean().select("rideId", "status", "pickup_day")) == rows_of_spark(want)


def test_a_batch_writes_no_more_than_its_own_versions(spark, lines):
    from ridescope.streaming.rides import DAY

    store = RideStore(spark, new_run_folder(spark, "small-batch"))
    store.initialize(lines)
    before = {table: set(spark.table(table).inputFiles()) for table in (store.versions_table, store.clean_table)}
    last = lines.filter(F.col("extract_file") == lines.agg(F.max("extract_file")).first()[0])
    store.apply(last)
    assert all(set(spark.table(table).inputFiles()) == files for table, files in before.items())
    # Made-up next export of one ride.
    ride = store.clean().orderBy("rideId").first()
    newer = lines.filter(F.col("rideId") == ride["rideId"]).limit(1).withColumn("extract_file", F.lit("rides_export_20240701.csv"))
    store.apply(newer.withColumn("status", F.lit("NoShow")))
    assert before[store.versions_table] < set(spark.table(store.versions_table).inputFiles())
    gone = before[store.clean_table] - set(store.clean().inputFiles())
    assert gone and all(f"{DAY}={ride[DAY]}" in name for name in gone)
    assert store.clean().filter(F.col("rideId") == ride["rideId"]).first()["status"] == "NoShow"


def test_a_day_gets_one_file_however_many_tasks_write(spark, lines):
    from ridescope.streaming.rides import DAY

    store = RideStore(spark, new_run_folder(spark, "few-files"))
    odd_file = F.pmod(F.xxhash64("extract_file"), F.lit(2)) == 1
    store.initialize(lines.filter(odd_file))
    store.apply(lines.filter(~odd_file))
    assert len(store.clean().inputFiles()) == store.clean().select(DAY).distinct().count()


def test_crosstab_takes_any_value(spark):
    rows = [("a", "Completed", 2.0), ("a", "completed", 4.0), ("b", "it's `x`", None), ("a", "Completed", 3.0), (None, "z", 1.0)]
    rides = spark.createDataFrame(rows, "k string, c string, cost double")
    got = {(r[0], r[1]): r[2] for r in crosstab(rides, "k", "c").collect()}
    assert got == {
        ("a", "Completed"): 2, ("a", "completed"): 1, ("a", "it's `x`"): 0,
        ("b", "Completed"): 0, ("b", "completed"): 0, ("b", "it's `x`"): 1,
    }
    means = {(r[0], r[1]): r[2] for r in crosstab(rides, "k", "c", "cost", "mean").collect()}
    assert means["a", "Completed"] == 2.5 and means["b", "it's `x`"] is None and len(means) == 6


def test_csv_folder_with_mixed_headers_and_a_bad_number(spark, tmp_path):
    """The bookings are made up for the test."""
    folder = tmp_path / "20230101"
    folder.mkdir()
    (folder / "rides_20240402.csv").write_text("rideId,status,rideType,pickupDate,estimatedCost\n1,Completed,ondemand,4/1/2024,N/A\n")
    (folder / "rides_20240403.csv").write_text("pickupDate,rideType,status,rideId\n4/2/2024,scheduled,Cancelled,2\n")
    got = {r["rideId"]: r for r in type_versions(read_extract_csv(spark, [str(folder)])).collect()}
    assert (got[1]["status"], got[1]["rideType"], got[1]["estimatedCost"]) == ("Completed", "ondemand", None)
    assert (got[2]["status"], got[2]["rideType"]) == ("Cancelled", "scheduled")
    assert got[1]["file_date"] == dt.date(2024, 4, 2)


def test_written_queries_read_back_what_they_computed(spark, sf001):
    from ridescope.plans import rides

    table = rides.clean_rides(spark, sf001)
    assert table.columns == list(CLEAN_COLUMNS) and table.inputFiles()[0].count("pickup_day=") == 1
