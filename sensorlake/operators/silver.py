"""Silver layer: one row per city and hour, from the latest fetch with a non-null PM2.5 value.

Step order matters. Nulls are dropped before deduplication and the range check runs after it, so a
refetch with a null value has no effect, while one with an out-of-range value removes the hour.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from sensorlake.config import CITY_ATTRIBUTES, PARTICULATES, POLLUTANTS, READING_KEY
from sensorlake.functions.clock import time_literal
from sensorlake.functions.quality import OK, is_plausible, quality_flag
from sensorlake.operators.ranking import first_per_group


def precedence_columns(pollutants: Iterable[str] = POLLUTANTS) -> list[str]:
    """Return the columns that rank duplicates of a city-hour, sorted descending with nulls last."""
    return ["fetched_at_utc", "filename", *pollutants]


def columns(pollutants: Iterable[str] = POLLUTANTS) -> list[str]:
    """Return the columns of the published table."""
    return [
        "city_slug",
        *CITY_ATTRIBUTES,
        "ts_utc",
        *pollutants,
        "fetched_at_utc",
        "quality_flag",
    ]


def is_dedup_candidate() -> Column:
    """Return whether a bronze row is eligible for deduplication."""
    return col("pm2_5").isNotNull() & col("ts_utc").isNotNull()


def winners(
    bronze: DataFrame,
    pollutants: Iterable[str] = POLLUTANTS,
    tie_breakers: Iterable[str] = (),
    sorted_by: Iterable[str] = (),
) -> DataFrame:
    """Deduplicate to the latest record per city and hour, including implausible and future ones.

    Deduplication is associative, which incremental merges rely on. Pollutant columns not in
    ``pollutants`` are dropped. Any prefix of the full list selects the same values for its columns
    and prunes the rest from the scan and shuffle. ``tie_breakers`` rank otherwise equal rows.

    ``sorted_by`` lists columns derived from city and hour, such as the day. They lead the sort
    order within each task, and input that is already partitioned by them isn't shuffled again.
    """
    pollutants = list(pollutants)
    unused_pollutants = [name for name in POLLUTANTS if name not in pollutants]
    order = [desc(name) for name in (*precedence_columns(pollutants), *tie_breakers)]
    candidates = bronze.drop(*unused_pollutants).filter(is_dedup_candidate())
    return first_per_group(candidates, [*sorted_by, *READING_KEY], order)


def flag_due_records(deduplicated: DataFrame, now: datetime) -> DataFrame:
    """Keep deduplicated records timestamped at or before ``now`` and add ``quality_flag``."""
    due_records = deduplicated.filter(col("ts_utc") <= time_literal(now))
    return due_records.withColumn("quality_flag", quality_flag())


def filter_silver_records(deduplicated: DataFrame, now: datetime) -> DataFrame:
    """Drop future and implausible records. Suspect records are kept and flagged."""
    return flag_due_records(deduplicated, now).filter(is_plausible())


def build(
    bronze: DataFrame, now: datetime, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Build the silver table as of ``now``."""
    return filter_silver_records(winners(bronze, pollutants), now).select(
        *columns(pollutants)
    )


def filter_valid_readings(silver: DataFrame) -> DataFrame:
    """Return the unflagged rows: the *readings* used as input to gold and every analysis."""
    return silver.filter(col("quality_flag") == OK)


def readings(
    bronze: DataFrame, now: datetime, pollutants: Iterable[str] = PARTICULATES
) -> DataFrame:
    """Build valid readings directly from bronze, with particulates only by default."""
    return filter_valid_readings(build(bronze, now, pollutants))


def build_audit_trail(
    bronze: DataFrame, now: datetime, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Return every deduplicated record up to ``now`` with its quality flag and source file.

    ``in_silver`` indicates whether the record is included in the silver table.
    """
    flagged = flag_due_records(winners(bronze, pollutants), now)
    return flagged.select(
        *columns(pollutants), "filename", is_plausible().alias("in_silver")
    )
