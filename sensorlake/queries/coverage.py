"""Queries for data completeness, coverage gaps and backfills."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import coverage
from sensorlake.queries.common import (
    AS_OF,
    LAYERS_SQL,
    NOW_SQL,
    cities,
    measurements,
    readings,
)


def coverage_gaps(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Find gaps in each listed city's valid readings over the last ``days`` complete days."""
    return coverage.find_gaps(
        readings(spark, data_dir, now), cities(spark, data_dir), now, days
    )


GAPS_SQL = f"""
WITH {LAYERS_SQL},
expected AS (
    SELECT city_slug, unnest(range(720)) AS nth, {NOW_SQL}::DATE - 30 + to_hours(nth) AS ts_utc
    FROM cities
),
missing AS (
    SELECT *, nth - row_number() OVER (PARTITION BY city_slug ORDER BY nth) AS island
    FROM expected ANTI JOIN readings USING (city_slug, ts_utc)
)
SELECT city_slug, min(ts_utc) AS gap_start, max(ts_utc) AS gap_end, count(*) AS n_hours
FROM missing GROUP BY city_slug, island
"""


def backfill_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Merge nearby gaps into backfill date ranges to reduce the number of provider requests."""
    return coverage.build_backfill_requests(coverage_gaps(spark, data_dir, now, days))


BACKFILL_REQUESTS_SQL = f"""
WITH gaps AS ({GAPS_SQL}),
openers AS (
    SELECT city_slug, gap_start AS opened FROM gaps g
    WHERE NOT EXISTS (
        SELECT 1 FROM gaps WHERE city_slug = g.city_slug
            AND gap_end < g.gap_start AND gap_end >= g.gap_start::DATE - 2
    )
)
SELECT g.city_slug, opened::DATE AS first_day, max(gap_end)::DATE AS last_day, count(*) AS n_gaps,
    sum(n_hours)::BIGINT AS n_missing
FROM gaps g ASOF JOIN openers o ON g.city_slug = o.city_slug AND gap_start >= opened
GROUP BY ALL
"""


def state_daily_coverage(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the ratio of actual to expected readings per state and day, including empty days."""
    return coverage.compute_state_coverage(
        readings(spark, data_dir, now), cities(spark, data_dir)
    )


STATE_COVERAGE_SQL = f"""
WITH {LAYERS_SQL},
city_days AS (
    SELECT city_slug, day, count(*) AS hours
    FROM readings SEMI JOIN cities USING (city_slug) GROUP BY ALL
),
expected AS (
    SELECT city_slug, state, unnest(
        (SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM city_days)
    )::DATE AS day
    FROM cities
)
SELECT state, day, count(*) AS n_cities, count(hours) AS n_reporting,
    count(*) FILTER (hours = 24) AS n_complete, coalesce(sum(hours), 0)::BIGINT AS n_readings,
    n_readings / (24 * n_cities) AS coverage
FROM expected LEFT JOIN city_days USING (city_slug, day) GROUP BY state, day
"""


def missed_fetch_healing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours recovered by other fetches for each day on which a city was not fetched."""
    return coverage.find_missed_fetches(measurements(spark, data_dir))


MISSED_FETCHES_SQL = """
WITH fetch_days AS (SELECT DISTINCT city_slug, fetched_at_utc::DATE AS day FROM measurements),
missed AS (
    SELECT city_slug,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS missed_day
    FROM fetch_days GROUP BY city_slug
    EXCEPT SELECT * FROM fetch_days
)
SELECT d.city_slug, missed_day, count(DISTINCT ts_utc) AS n_healed, 48 - n_healed AS n_lost
FROM missed d LEFT JOIN measurements m ON m.city_slug = d.city_slug AND pm2_5 IS NOT NULL
    AND ts_utc >= missed_day - 2 AND ts_utc < missed_day
GROUP BY d.city_slug, missed_day
"""
