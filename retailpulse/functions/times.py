"""Time column expressions.

All times are zone-less wall times (TIMESTAMP_NTZ).  Conversions are written so
their result does not depend on the session time zone.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comment times are stored as Pacific standard wall time: epoch seconds shifted by -8 hours.
COMMENT_CLOCK_SHIFT_HOURS = -8

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_to_wall(col, shift_hours: float = 0) -> Column:
    """Epoch seconds (double) as a TIMESTAMP_NTZ wall time, shifted by shift_hours."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.round((c + F.lit(shift_hours * 3600.0)) * 1_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def wall_micros(col) -> Column:
    """A TIMESTAMP_NTZ wall time as microseconds since 1970-01-01 00:00 on the same clock."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)


def event_time(col) -> Column:
    """A TIMESTAMP_NTZ wall time as a TIMESTAMP instant with the same UTC reading.

    Streaming watermarks and windows need TIMESTAMP; this conversion does not
    depend on the session time zone, so 1-day windows align with wall-time days.
    """
    return F.timestamp_micros(wall_micros(col))


def local_time(col, zone: str = "America/Los_Angeles") -> Column:
    """Epoch seconds as wall time in a named zone (daylight saving applied), TIMESTAMP_NTZ.

    A fixed offset such as '-08:00' gives a constant shift.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_wall(col))


def comment_time(col="created_utc") -> Column:
    """Epoch seconds of a forum comment as the stored local wall time (minus 8 hours)."""
    return epoch_to_wall(col, COMMENT_CLOCK_SHIFT_HOURS)


def parse_wall(value) -> _dt.datetime:
    """A 'yyyy-MM-dd[ HH:mm:ss]' text, date or datetime as a naive datetime."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return _dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise ValueError(f"not a wall time: {value!r}")


def parse_day(value) -> _dt.date:
    """A 'yyyy-MM-dd' text, date or datetime as a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return parse_wall(value).date()


def ntz_lit(value) -> Column:
    """A naive datetime (or its text) as a TIMESTAMP_NTZ literal."""
    return F.lit(parse_wall(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def wall_epoch(value) -> float:
    """Epoch seconds of a naive datetime read as UTC wall time."""
    ts = parse_wall(value)
    return (ts - _dt.datetime(1970, 1, 1)).total_seconds()


def text_day(col) -> Column:
    """Date held in the first 10 characters (yyyy-MM-dd) of a text; null when not a valid date."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def day_text(col) -> Column:
    """A date as the stored daily-table text 'yyyy-MM-dd 00:00:00.0000000'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit(" 00:00:00.0000000"))


def midnight(col) -> Column:
    """Midnight of a date as a TIMESTAMP_NTZ."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def folder_stamp(run_time) -> str:
    """Run time as a folder name: spaces and colons replaced by '-'."""
    ts = parse_wall(run_time).strftime("%Y-%m-%d %H:%M:%S")
    return ts.replace(" ", "-").replace(":", "-")
