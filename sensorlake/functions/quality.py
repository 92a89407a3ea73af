"""Row-level data quality rules for readings, deliveries and requests."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from sensorlake.config import MAX_DELIVERY_DELAY, MAX_PLAUSIBLE_PM25
from sensorlake.functions.clock import interval_literal

OK = "OK"
ON_TIME = "on_time"


def first_matching_rule(rules: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first matching rule, or ``default``. Null conditions don't match."""
    (name, condition), *remaining_rules = rules.items()
    label = when(condition, name)
    for name, condition in remaining_rules:
        label = label.when(condition, name)
    return label.otherwise(default)


def is_plausible() -> Column:
    """Return whether PM2.5 is within the valid range for the silver layer."""
    return col("pm2_5").between(0.0, MAX_PLAUSIBLE_PM25)


def passes_quality_checks() -> Column:
    """Return whether PM2.5 is non-null and passes every quality rule."""
    return col("pm2_5").isNotNull() & (quality_flag() == OK)


def quality_flag() -> Column:
    """Return the first failed rule, or ``OK``. PM2.5 is a subset of PM10, so cannot exceed it."""
    pm2_5 = col("pm2_5")
    rules = {
        "NEGATIVE_VALUE": pm2_5 < 0,
        "IMPLAUSIBLE_HIGH": pm2_5 > MAX_PLAUSIBLE_PM25,
        "PM25_EXCEEDS_PM10": pm2_5 > col("pm10"),
    }
    return first_matching_rule(rules, OK)


def classify_timeliness() -> Column:
    """Classify a bronze row by event time vs. fetch time: forecasts are early, backfills late."""
    event_ts = col("ts_utc")
    fetched_at = col("fetched_at_utc")
    rules = {
        "no_time": event_ts.isNull(),
        "early": event_ts > fetched_at,
        "late": fetched_at > event_ts + interval_literal(MAX_DELIVERY_DELAY),
    }
    return first_matching_rule(rules, ON_TIME)


def attempt_succeeded() -> Column:
    """Check for a payload and no error. HTTP status is ignored because failures may return 200."""
    return col("error_text").isNull() & col("payload").isNotNull()
