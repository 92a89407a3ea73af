"""Timestamp arithmetic that is independent of the session time zone.

Timestamps are stored as ``timestamp_ntz`` in UTC. Spark's ``date_format``, ``date_trunc`` and
``timestampdiff`` convert such values through the session time zone, which shifts hours that fall
into a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    format_string,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract,
    timestamp_micros,
    translate,
    unix_date,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def time_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that supports Parquet predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt)}'")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def utc_day(column: str = "ts_utc") -> Column:
    """Return the UTC date of a timestamp column."""
    return col(column).cast("date")


def epoch_hour(ts: Column) -> Column:
    """Return whole hours since the Unix epoch, for range frames and consecutive-hour detection."""
    return unix_date(ts.cast("date")) * 24 + F.hour(ts)


def from_epoch_hour(hour: Column) -> Column:
    """Convert epoch hours to a timestamp; the inverse of :func:`epoch_hour`."""
    return time_literal(_EPOCH) + make_dt_interval(hours=hour.cast("int"))


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function(
        "div", ts - time_literal(_EPOCH), interval_literal(_MICROSECOND)
    )


def event_time(ts: Column) -> Column:
    """Return the same instant as ``timestamp``, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(ts))


def time_text(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return ts.cast("string").substr(1, 19)


def format_month(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return day.cast("string").substr(1, 7)


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``."""
    micros = pmod(epoch_micros(ts), lit(1_000_000))
    return format_string("%s.%06d+00:00", translate(time_text(ts), " ", "T"), micros)


def format_file_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``YYYYMMDDTHHMMSSZ``, as used in raw file names."""
    return concat(translate(time_text(ts), " -:", "T"), lit("Z"))


def parse_hour(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM``; return null for any other input."""
    return when(
        text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def parse_fetch_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; return null for any other input."""
    pattern = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?)\+00:00\z"
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
