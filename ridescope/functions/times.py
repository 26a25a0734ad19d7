"""Time expressions: parsing the extract's date/time pairs, calendar parts,
period floors, lead times and display labels.

All functions return ``Column`` expressions, so they stay inside whole-stage
code generation and run wherever Spark places the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine lifecycle events of a ride, in lifecycle order, as named in the
# extract's <event>Date / <event>Time column pairs.
EVENTS = (
    "pickup",
    "appointment",
    "created",
    "updated",
    "accepted",
    "started",
    "arrived",
    "completed",
    "cancelled",
)

# Output name of each event's timestamp (appointment is shortened to appt).
EVENT_COLUMNS = {e: ("appt" if e == "appointment" else e) + "_datetime" for e in EVENTS}

# Accepted shapes: month/day/four-digit year and 24-hour hour:minute, leading
# zeros optional. Anything else (ISO dates, AM/PM suffixes, empty parts) is
# unreadable.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
TIME_SHAPE = r"^[0-9]{1,2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "M/d/yyyy H:mm"

# Time-of-day bands: [start hour, end hour) and label; other hours are Night.
TIME_OF_DAY_BANDS = (
    (5, 9, "EarlyMorning"),
    (9, 13, "Morning"),
    (13, 17, "Afternoon"),
    (17, 21, "Evening"),
)
NIGHT = "Night"


def event_timestamp(date_col: Column, time_col: Column) -> Column:
    """Timestamp from a date and time text pair, or NULL when either part is
    missing, empty, mis-shaped or not a real calendar time."""
    shaped = date_col.rlike(DATE_SHAPE) & time_col.rlike(TIME_SHAPE)
    parsed = F.try_to_timestamp(F.concat_ws(" ", date_col, time_col), F.lit(TIMESTAMP_FORMAT))
    return F.when(shaped, parsed)


def event_unreadable(date_col: Column, time_col: Column) -> Column:
    """True when a pair has some text but does not read as a timestamp.

    Both parts empty or NULL is a missing event, not a bad one."""
    has_text = (F.coalesce(date_col, F.lit("")) != "") | (F.coalesce(time_col, F.lit("")) != "")
    return has_text & event_timestamp(date_col, time_col).isNull()


def file_date(file_col: Column) -> Column:
    """Export day of an extract file, from the YYYYMMDD digits in its name."""
    digits = F.regexp_extract(file_col, r"([0-9]{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def quarter_hour(ts: Column) -> Column:
    """Floor a timestamp to its quarter hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 900) * 900)


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def day_floor(ts: Column) -> Column:
    """Midnight of the timestamp's day, as a timestamp."""
    return F.date_trunc("day", ts)


def hours_between(event: Column, pickup: Column) -> Column:
    """Event minus pickup in fractional hours; negative before pickup."""
    return F.timestamp_diff("SECOND", pickup, event) / F.lit(3600.0)


def time_of_day(hour: Column) -> Column:
    """Label an hour of day with its time-of-day band."""
    expr = None
    for lo, hi, label in TIME_OF_DAY_BANDS:
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def same_day_and_month(a: Column, b: Column) -> Column:
    """Day of month and month agree (the year is not compared)."""
    return (F.dayofmonth(a) == F.dayofmonth(b)) & (F.month(a) == F.month(b))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(ts, "EEEE")


def is_weekend(ts: Column) -> Column:
    """1 for Saturday or Sunday, else 0."""
    return F.when(F.dayofweek(ts).isin(1, 7), 1).otherwise(0).cast("int")


def day_label(ts: Column) -> Column:
    """Day label such as 2024-05-04."""
    return F.date_format(ts, "yyyy-MM-dd")


def hour_label(ts: Column) -> Column:
    """Hour label such as 'May 04 at 13:00'."""
    return F.date_format(ts, "MMM dd 'at' HH:00")
