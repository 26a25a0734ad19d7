"""Scoring each new day of feed rows as it arrives.

Each day of the feed that is new, or whose files have changed, is announced by
a row in a file of its own, in order of the days. These files are the stream:
a batch is one day, and the stream's checkpoint is the day cursor. The day is
read whole from the feed (a partition-pruned read), scored, and written over the
same day of the prediction table, so a day that is replayed after a restart or a
rewind replaces its rows instead of doubling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators.scoring import Scorer
from ridescope.sources.tables import overwrite_days

DAY = "pickup_day"


def announce_days(spark: SparkSession, feed_path: str, announced: str) -> None:
    """Write a file into ``announced`` for each day that is new or has changed.

    Only the days themselves, which the calendar bounds, reach the driver."""
    feed = spark.read.parquet(feed_path)
    days = feed.groupBy(DAY).agg(F.expr("max(_metadata.file_modification_time)").alias("changed")).where(f"{DAY} IS NOT NULL")
    # Appending nothing makes the folder.
    days.limit(0).coalesce(1).write.mode("append").parquet(announced)
    known = spark.read.schema(days.schema).parquet(announced)
    for row in days.join(known, [DAY, "changed"], "left_anti").orderBy(DAY).collect():
        spark.createDataFrame([row], days.schema).coalesce(1).write.mode("append").parquet(announced)


def score_feed_stream(
    spark: SparkSession,
    feed_path: str,
    target_table: str,
    score_day_rows,
    checkpoint: str,
    wait: bool = True,
):
    """Run the scoring stream over all new days in ``feed_path`` and stop.

    ``score_day_rows`` maps feed rows to prediction-table rows. Returns the
    finished (or, with ``wait=False``, running) streaming query. The announced
    days are kept beside the checkpoint."""
    announced = f"{checkpoint}-days"
    announce_days(spark, feed_path, announced)
    schema = f"{DAY} date, changed timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(announced)

    def each_day(batch: DataFrame, batch_id: int) -> None:
        for row in batch.collect():
            whole = spark.read.parquet(feed_path).filter(F.col(DAY) == F.lit(row[DAY]))
            overwrite_days(score_day_rows(whole), target_table)

    query = (
        stream.writeStream.foreachBatch(each_day)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def score_from_day(spark: SparkSession, feed_path: str, target_table: str, score_day_rows, from_day: str) -> None:
    """Score the feed's days from ``from_day`` on once more, after a rewind.

    The stream's cursor stays where it is; its later days go on from there."""
    rows = spark.read.parquet(feed_path).filter(F.col(DAY) >= F.lit(from_day).cast("date"))
    overwrite_days(score_day_rows(rows), target_table)


def ride_day_scorer(scorer: Scorer):
    """Feed rows to ride prediction rows."""
    from ridescope.operators.scoring import score_rides

    return lambda rows: score_rides(rows, scorer)


def demand_day_scorer(scorer: Scorer):
    """Feed rows to demand prediction rows."""
    from ridescope.operators.scoring import score_demand

    return lambda rows: score_demand(rows, scorer)
