"""Display formatting for the dashboard."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, when

from sensorlake.config import LOCAL_OFFSET
from sensorlake.functions.clock import interval_literal, time_text


def format_local_time(ts: Column, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Format a UTC timestamp as ``YYYY-MM-DD HH:MM`` in local time."""
    return time_text(ts + interval_literal(offset)).substr(1, 16)


def age_label(minutes: Column) -> Column:
    """Format an age in whole minutes as relative time. Days are rounded from the rounded hours."""
    hours = floor((minutes + 30) / 60)
    days = floor((hours + 12) / 24)
    return (
        when(hours >= 24, format_string("%d d ago", days))
        .when(minutes >= 60, format_string("%d hr ago", hours))
        .when(minutes >= 1, format_string("%d min ago", minutes))
        .otherwise("just now")
    )
