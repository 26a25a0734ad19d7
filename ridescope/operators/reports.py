"""Descriptive reports over the clean ride table.

Every report is a grouped aggregate with map-side partial aggregation, so hot
keys (one facility account holds a large share of rides) are combined before
the shuffle. Study-wide denominators (distinct days) are scalar subqueries,
evaluated once and folded into the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.scores import round_half_even
from ridescope.functions.times import day_floor
from ridescope.operators.lifecycle import (
    LIVE_STATUSES,
    cohort_filter,
    is_late,
    is_live,
    live_with_expectation,
)

# Period column of each time grain.
GRAIN_COLUMNS = {
    "quarter_hour": "pickup_quarter_hour",
    "hour": "pickup_hour",
}


def period_of(grain: str) -> Column:
    """Floored pickup time of a grain (day at midnight, as a timestamp)."""
    if grain == "day":
        return day_floor(F.col("pickup_datetime"))
    if grain in GRAIN_COLUMNS:
        return F.col(GRAIN_COLUMNS[grain])
    raise ValueError(f"unknown grain {grain!r}")


def distinct_days(rides: DataFrame) -> Column:
    """Number of distinct pickup days, as a scalar subquery."""
    return rides.agg(F.count_distinct("pickup_day")).scalar()


def status_counts(clean: DataFrame) -> DataFrame:
    """Rides per raw status and per refined status, in one long table."""
    long = clean.filter(F.col("rideId").isNotNull()).select(
        F.expr("stack(2, 'status', status, 'status_v2', status_v2) as (kind, value)")
    )
    return long.filter(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rides"))


def top_values(counts: DataFrame, n: int, count_col: str = "rides", value_col: str = "value") -> DataFrame:
    """The n largest counts, rank 1 the largest, ties by value ascending.

    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps n
    rows, so nothing unbounded reaches one task."""
    top = counts.orderBy(F.col(count_col).desc(), F.col(value_col).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return top.select(F.row_number().over(w).alias("rank"), value_col, count_col)


def top_statuses(clean: DataFrame, n: int = 4) -> DataFrame:
    """The n most frequent refined statuses."""
    counts = status_counts(clean).filter(F.col("kind") == "status_v2").select("value", "rides")
    return top_values(counts, n)


def expectation_classes(clean: DataFrame) -> DataFrame:
    """Live rides with their expectation class."""
    return live_with_expectation(clean).select("rideId", "expected_status")


def expectation_summary(clean: DataFrame) -> DataFrame:
    """Live rides per expectation class and their daily average."""
    live = live_with_expectation(clean)
    days = distinct_days(live)
    counts = live.filter(F.col("expected_status").isNotNull()).groupBy("expected_status").agg(
        F.count(F.lit(1)).alias("rides")
    )
    return counts.select(
        "expected_status", "rides", round_half_even(F.col("rides") / days, 1).alias("per_day")
    )


def expected_vs_actual(clean: DataFrame) -> DataFrame:
    """Per pickup day: rides expected from early bookings, rides completed."""
    live = live_with_expectation(clean)
    cls = F.col("expected_status")
    return live.groupBy("pickup_day").agg(
        F.count_if(cls.isin("CreatedEarlyCompleted", "CreatedEarlyCancelledDayOf")).alias("Expected"),
        F.count_if(cls.isin("CreatedEarlyCompleted", "CreatedDayOfCompleted")).alias("Actual"),
    )


def outcome_timeline(clean: DataFrame, grain: str = "hour", column: str = "status_v2") -> DataFrame:
    """Ride counts per (period, category); expected_status uses live rides."""
    rides = live_with_expectation(clean) if column == "expected_status" else clean
    return (
        rides.select(period_of(grain).alias("period"), F.col(column).alias("category"))
        .filter(F.col("category").isNotNull())
        .groupBy("period", "category")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def late_cancel_rate(clean: DataFrame, grain: str = "day") -> DataFrame:
    """Per period with a live ride: live rides and the late share (3 places)."""
    live = clean.filter(is_live())
    agg = live.groupBy(period_of(grain).alias("period")).agg(
        F.count(F.lit(1)).alias("Live"), F.count_if(is_late()).alias("late")
    )
    return agg.select("period", "Live", round_half_even(F.col("late") / F.col("Live"), 3).alias("late_rate"))


def rider_cancel_rates(clean: DataFrame) -> DataFrame:
    """Per rider: share of requests cancelled, share of live rides cancelled late."""
    riders = clean.filter(F.col("patientMedicalId").isNotNull())
    agg = riders.groupBy("patientMedicalId").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(is_live()).alias("live"),
        F.count_if(is_late()).alias("late"),
    )
    return agg.select(
        "patientMedicalId",
        "requests",
        (F.col("cancelled") / F.col("requests")).alias("cancel_rate"),
        "live",
        F.coalesce(F.try_divide(F.col("late"), F.col("live")), F.lit(0.0)).alias("late_rate"),
    )


# Grouping keys a cross-tab may use, and the category columns.
CROSSTAB_KEYS = (
    "time_of_day",
    "day_of_week",
    "requestedVehicleType",
    "vehicleCompanyName",
    "patientMedicalId",
    "Zip",
    "create_hours_cat",
    "on_demand",
    "cancelledReasonType",
)
CROSSTAB_CATEGORIES = ("status", "status_v2", "on_demand")


def crosstab(
    rides: DataFrame, key: str, category: str, measure: str | None = None, aggregate: str = "count"
) -> DataFrame:
    """Long cross-tab over all pairs of a key and a category value present.

    Without a measure, ``rides`` counts each pair's rides, 0 for absent pairs.
    With one, ``value`` is its count, sum, mean, min or max over the pair's
    non-null measures. Keys and categories are data, never column names, so
    any value is told from any other. Rides are aggregated once; the pairs are
    filled in from the far smaller result."""
    ways = {"count": F.count, "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max}
    value = F.count(F.lit(1)) if measure is None else ways[aggregate](F.col(measure))
    columns = [F.col(key).cast("string").alias("key_value"), F.col(category).cast("string").alias("category")]
    found = rides.filter(F.col(key).isNotNull() & F.col(category).isNotNull()).groupBy(*columns)
    found = found.agg(value.cast("bigint" if measure is None else "double").alias("value")).checkpoint()
    categories = found.agg(F.collect_set("category").alias("categories")).scalar()
    pairs = found.select("key_value").distinct().select("key_value", F.explode(categories).alias("category"))
    filled = pairs.join(found, ["key_value", "category"], "left")
    if measure is None:
        return filled.select("key_value", "category", F.coalesce("value", F.lit(0)).alias("rides"))
    return filled.fillna(0.0, ["value"]) if aggregate == "count" else filled


def outcome_shares(tab: DataFrame, selected: list[str]) -> DataFrame:
    """Each key's count per selected category over the key's selected total."""
    sel = tab.filter(F.col("category").isin(*selected))
    keys = tab.select("key_value").distinct()
    cats = F.array(*[F.lit(c) for c in selected])
    grid = keys.select("key_value", F.explode(cats).alias("category"))
    filled = grid.join(sel, ["key_value", "category"], "left").select(
        "key_value", "category", F.coalesce("rides", F.lit(0)).alias("rides")
    )
    w = Window.partitionBy("key_value")
    total = F.sum("rides").over(w)
    return filled.select(
        "key_value", "category", F.when(total != 0, F.col("rides") / total).alias("share")
    )


def top_n_with_other(tab: DataFrame, n: int, selected: list[str], other_row: bool = True) -> DataFrame:
    """Keep the n keys with the largest selected total; fold the rest into Other.

    A kept key that is itself named Other takes the rest in, so that each key
    and category has one row. Ranking works on the per-key totals (one row per
    key), through a top-k that keeps n rows per task; the kept keys are
    broadcast (n rows) to split the cross-tab."""
    sel = tab.filter(F.col("category").isin(*selected))
    totals = sel.groupBy("key_value").agg(F.sum("rides").alias("total"))
    kept = totals.orderBy(F.col("total").desc(), F.col("key_value").asc()).limit(n).select("key_value")
    if not other_row:
        return sel.join(F.broadcast(kept), "key_value", "left_semi").select("key_value", "category", "rides")
    marked = sel.join(F.broadcast(kept.withColumn("kept", F.lit(True))), "key_value", "left")
    name = F.when(F.col("kept"), F.col("key_value")).otherwise("Other").alias("key_value")
    return marked.groupBy(name, "category").agg(F.sum("rides").cast("bigint").alias("rides"))


def histogram(
    values: DataFrame,
    column: str,
    bins: int,
    value_range: tuple[float, float] | None = None,
    spark=None,
) -> DataFrame:
    """Equal-width histogram with every bin 1..n, empty ones included.

    Bins are left-closed, the last one also holds its upper edge; values out
    of range and NULLs are dropped. Without a range, the data's min and max are
    used (a constant column widens by 0.5 each way). Bin edges follow
    ``lo + i * (hi - lo) / n`` and each value is checked against its edges, so
    boundary values land where the edges say."""
    x = F.col(column).cast("double")
    vals = values.select(x.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    if value_range is None:
        stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        lo_c = stats.select(F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo"))).scalar()
        hi_c = stats.select(F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi"))).scalar()
    else:
        lo_c, hi_c = F.lit(float(value_range[0])), F.lit(float(value_range[1]))
    step = (hi_c - lo_c) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi_c).otherwise(lo_c + i * step)

    in_range = vals.filter((F.col("x") >= lo_c) & (F.col("x") <= hi_c))
    guess = F.least(F.greatest(F.floor((F.col("x") - lo_c) / step), F.lit(0)), F.lit(bins - 1))
    placed = in_range.select("x", guess.alias("g"))
    fixed = (
        F.when(F.col("x") < edge(F.col("g")), F.col("g") - 1)
        .when((F.col("x") >= edge(F.col("g") + 1)) & (F.col("g") + 1 < bins), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    counts = placed.select((fixed + 1).cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rides"))
    session = spark or values.sparkSession
    grid = session.range(1, bins + 1, numPartitions=1).select(F.col("id").cast("int").alias("bin"))
    filled = grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides")
    )
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "bin",
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        "rides",
        F.sum("rides").over(w).cast("bigint").alias("cumulative"),
    )


def distinct_periods(clean: DataFrame, by: str = "pickup_day") -> DataFrame:
    """Sorted distinct pickup days (or hours of day) with their position.

    The distinct values are a calendar-bounded set (days of the study, or 24
    hours), so the global ordering runs over a handful of rows."""
    col = F.col(by)
    periods = clean.select(col.alias("p")).filter(col.isNotNull()).distinct()
    w = Window.orderBy("p")
    return periods.select(
        F.col("p").cast("string").alias("period"),
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_periods"),
    )


def location_density(
    clean: DataFrame,
    end: str = "origin",
    cohort: str = "completed",
    cell: float = 0.01,
    slice_by: str | None = None,
) -> DataFrame:
    """Ride origins (or destinations) per grid cell for a cohort.

    With ``slice_by`` ('day' or 'hour') the count is also split by pickup day
    (yyyy-MM-dd) or hour of day."""
    from ridescope.functions.geo import grid_cell

    lat, lon = ("fromLatitude", "fromLongitude") if end == "origin" else ("toLatitude", "toLongitude")
    rides = clean.filter(cohort_filter(cohort) & F.col(lat).isNotNull() & F.col(lon).isNotNull())
    cells = [grid_cell(F.col(lat), cell).alias("lat_cell"), grid_cell(F.col(lon), cell).alias("lon_cell")]
    if slice_by is None:
        return rides.groupBy(*cells).agg(F.count(F.lit(1)).alias("rides"))
    if slice_by == "day":
        sl = F.date_format("pickup_day", "yyyy-MM-dd")
    elif slice_by == "hour":
        sl = F.col("Hour").cast("string")
    else:
        raise ValueError(f"unknown slice {slice_by!r}")
    return rides.groupBy(sl.alias("slice"), *cells).agg(F.count(F.lit(1)).alias("rides"))


def period_labels(clean: DataFrame) -> DataFrame:
    """Display labels of every pickup hour present."""
    from ridescope.functions.times import day_label, hour_label

    hours = clean.select("pickup_hour").distinct()
    return hours.select("pickup_hour", day_label(F.col("pickup_hour")).alias("day_label"), hour_label(F.col("pickup_hour")).alias("hour_label"))


def zip_stats(clean: DataFrame) -> DataFrame:
    """Per origin ZIP with a live ride: completions, completions per study day,
    live rides and late share."""
    days = distinct_days(clean)
    agg = clean.groupBy("Zip").agg(
        F.count_if(F.col("status") == "Completed").alias("Completed"),
        F.count_if(F.col("status_v2").isin(*LIVE_STATUSES)).alias("Live"),
        F.count_if(is_late()).alias("late"),
    )
    return agg.filter(F.col("Live") > 0).select(
        "Zip",
        "Completed",
        (F.col("Completed") / days).alias("Completed_per_day"),
        "Live",
        (F.col("late") / F.col("Live")).alias("late_rate"),
    )


# Five-digit codes bound the number of ZIPs, hence the size of a per-ZIP table.
MAX_ZIPS = 100_000


def zip_choropleth_table(shapes: DataFrame, stats: DataFrame) -> DataFrame:
    """Every ZIP shape with its ZIP's metrics (NULL where it has no live ride).

    The per-ZIP table has at most ``MAX_ZIPS`` rows, so it is broadcast."""
    return shapes.select("feature_id", "Zip", "geometry").join(F.broadcast(stats), "Zip", "left").select(
        "feature_id", "Zip", "geometry", "Completed", "Completed_per_day", "Live", "late_rate"
    )
