"""Queries that supply the dashboard's data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import PARTICULATES
from sensorlake.operators import dashboard, gold
from sensorlake.queries.common import (
    AS_OF,
    LAYERS_SQL,
    NOW_SQL,
    readings,
    rounded_sql,
    read_trend,
)
from sensorlake.queries.layers import HOURLY_TREND_SQL, LATEST_SQL
from sensorlake.sources.dataset import read_table

_COLOUR_SQL = """coalesce(
    (SELECT colour FROM category_colours WHERE category = latest.category),
    (SELECT colour FROM category_colours WHERE category = 'Unknown')
)"""


def dashboard_headline(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the city with the highest current NAQI, its colour and the last update time."""
    latest_df = gold.latest(readings(spark, data_dir, now), PARTICULATES)
    return dashboard.build_headline(
        latest_df, read_table(spark, data_dir, "category_colours")
    )


HEADLINE_SQL = f"""
SELECT city_slug, city_name, naqi_pm25, category, {_COLOUR_SQL} AS colour,
    count(*) OVER () AS n_cities, max(ts_utc) OVER () AS last_update,
    strftime(last_update + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M') AS last_update_local
FROM ({LATEST_SQL}) latest
ORDER BY naqi_pm25 DESC, city_slug LIMIT 1
"""


def dashboard_city_cards(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a card per city with its latest reading, category colour and 7-day NAQI series."""
    colours_df = read_table(spark, data_dir, "category_colours")
    return dashboard.build_city_cards(readings(spark, data_dir, now), colours_df, now)


CITY_CARDS_SQL = f"""
SELECT city_slug, city_name, state, ts_utc, pm2_5, naqi_pm25, category, {_COLOUR_SQL} AS colour,
    coalesce(series, []) AS series
FROM ({LATEST_SQL}) latest
LEFT JOIN (
    SELECT city_slug, list(naqi_pm25 ORDER BY ts_utc) AS series
    FROM ({HOURLY_TREND_SQL}) GROUP BY ALL
) USING (city_slug)
"""


def dashboard_sparklines(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each city's sparkline coordinates, scaled to a width of 100 and a height of 30."""
    return dashboard.build_sparklines(read_trend(spark, data_dir, now))


SPARKLINES_SQL = f"""
SELECT city_slug, ts_utc, {rounded_sql("x", 1)} AS x, {rounded_sql("y", 1)} AS y
FROM (
    SELECT city_slug, ts_utc,
        if(count(*) OVER city > 1, 100 * percent_rank() OVER (city ORDER BY ts_utc), NULL) AS x,
        min(naqi_pm25) OVER city AS low, max(naqi_pm25) OVER city AS high,
        30 * (1 - (naqi_pm25 - low) / greatest(high - low, 1)) AS y
    FROM ({HOURLY_TREND_SQL})
    WINDOW city AS (PARTITION BY city_slug)
)
"""


def dashboard_trend_series(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build a trend chart series per city with a label, palette slot and the past week's points."""
    return dashboard.build_trend_series(read_trend(spark, data_dir, now))


TREND_SERIES_SQL = f"""
SELECT city_slug, first(city_name ORDER BY ts_utc) AS label,
    ((row_number() OVER (ORDER BY city_slug) - 1) % 6)::INTEGER AS palette_slot,
    list(struct_pack(x := ts_utc::VARCHAR, y := naqi_pm25) ORDER BY ts_utc) AS points
FROM ({HOURLY_TREND_SQL}) GROUP BY city_slug
"""


def city_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    viewed_after: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Compute the age of each city's latest reading at ``viewed_after`` past the last run."""
    return dashboard.compute_freshness(
        readings(spark, data_dir, now), now + viewed_after
    )


FRESHNESS_SQL = f"""
WITH {LAYERS_SQL},
ages AS (
    SELECT city_slug, ts_utc AS latest_ts,
        date_diff('minute', ts_utc, {NOW_SQL}) + 30 AS age_minutes,
        round(age_minutes / 60)::BIGINT AS hours, round(hours / 24)::BIGINT AS days
    FROM newest
)
SELECT city_slug, latest_ts, age_minutes,
    CASE WHEN age_minutes < 1 THEN 'just now' WHEN age_minutes < 60 THEN age_minutes || ' min ago'
        WHEN hours < 24 THEN hours || ' hr ago' ELSE days || ' d ago' END AS age_label
FROM ages
"""
