"""Queries for air-quality indices not included in the gold tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import POLLUTANTS
from sensorlake.functions.air_index import register_sql_functions
from sensorlake.operators import bands, series
from sensorlake.queries.common import (
    AS_OF,
    CATEGORY_SQL,
    LAYERS_SQL,
    POLLUTANTS_SQL,
    index_sql,
    measurements,
    readings,
    rounded_sql,
)
from sensorlake.sources.dataset import read_table

_VALID_VALUES_SQL = f"""
sound_values AS (
    SELECT * FROM (UNPIVOT readings ON {POLLUTANTS_SQL} INTO NAME pollutant VALUE concentration)
    WHERE concentration >= 0
)"""

# The sub-index is piecewise linear: sum each band's slope times the concentration within that band.
_BAND_SLOPES_SQL = """
climbs AS (
    SELECT pollutant, category, conc_high, lag(conc_high, 1, 0) OVER rising AS foot,
        (index_high - lag(index_high, 1, 0) OVER rising) / (conc_high - foot) AS slope
    FROM index_bands WINDOW rising AS (PARTITION BY pollutant ORDER BY conc_high)
)"""
_SUB_INDEX_SQL = "sum(slope * greatest(least(concentration, conc_high) - foot, 0))"
_BAND_CATEGORY_SQL = "arg_max(category, foot) FILTER (foot = 0 OR foot < concentration)"


def air_index_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the index and category SQL functions to every distinct PM2.5 value in bronze."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT pm2_5, naqi_pm25(pm2_5) AS naqi, naqi_category(naqi_pm25(pm2_5)) AS category, n_rows
        FROM (SELECT pm2_5, count(*) AS n_rows FROM {bronze} GROUP BY pm2_5)
        """,
        bronze=measurements(spark, data_dir),
    )


INDEX_BY_VALUE_SQL = f"""
SELECT pm2_5, if(pm2_5 IS NULL, NULL, {index_sql()}) AS naqi,
    if(pm2_5 IS NULL, 'Unknown', {CATEGORY_SQL}) AS category, n_rows
FROM (SELECT pm2_5, count(*) AS n_rows FROM measurements GROUP BY ALL)
"""


def band_table_index(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each pollutant's hourly sub-index and category from the dataset's breakpoints."""
    bands_df = read_table(spark, data_dir, "index_bands")
    return bands.compute_hourly_sub_indices(
        readings(spark, data_dir, now, POLLUTANTS), bands_df
    )


SUB_INDICES_SQL = f"""
WITH {LAYERS_SQL}, {_VALID_VALUES_SQL}, {_BAND_SLOPES_SQL}
SELECT city_slug, ts_utc, pollutant, concentration, {_SUB_INDEX_SQL} AS sub_index,
    {_BAND_CATEGORY_SQL} AS category
FROM sound_values JOIN climbs USING (pollutant)
GROUP BY ALL
"""


def multi_pollutant_index(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the overall index (maximum sub-index) and dominant pollutant per city and day."""
    bands_df = read_table(spark, data_dir, "index_bands")
    return bands.compute_daily_overall_index(
        readings(spark, data_dir, now, POLLUTANTS), bands_df
    )


OVERALL_INDEX_SQL = f"""
WITH {LAYERS_SQL}, {_VALID_VALUES_SQL}, {_BAND_SLOPES_SQL},
means AS (
    SELECT city_slug, day, pollutant, avg(concentration) AS concentration
    FROM sound_values GROUP BY ALL
),
indexed AS (
    SELECT city_slug, day, pollutant, {_SUB_INDEX_SQL} AS sub_index
    FROM means JOIN climbs USING (pollutant) GROUP BY ALL
)
SELECT city_slug, day, count(*)::INTEGER AS n_pollutants, max(sub_index) AS overall_index,
    min(pollutant) FILTER (sub_index >= worst - 1e-9) AS dominant
FROM (SELECT *, max(sub_index) OVER (PARTITION BY city_slug, day) AS worst FROM indexed)
GROUP BY ALL
"""


def peak_8h_index(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each city's daily peak 8-hour mean of CO and ozone, which a daily mean would hide."""
    bands_df = read_table(spark, data_dir, "index_bands")
    return bands.compute_daily_peak_indices(
        readings(spark, data_dir, now, POLLUTANTS), bands_df
    )


PEAK_INDICES_SQL = f"""
WITH {LAYERS_SQL}, {_VALID_VALUES_SQL}, {_BAND_SLOPES_SQL},
means AS (
    SELECT r.city_slug, r.day, r.ts_utc, pollutant, avg(concentration) AS mean
    FROM (SELECT *, unnest(range(8)) AS back FROM readings) r
    JOIN sound_values v ON v.city_slug = r.city_slug AND v.ts_utc = r.ts_utc - to_hours(back)
    WHERE pollutant IN ('co', 'o3') GROUP BY ALL HAVING count(*) >= 6
),
peaks AS (
    SELECT city_slug, day, pollutant, {rounded_sql("max(mean)", 1)} AS concentration
    FROM means GROUP BY ALL
)
SELECT city_slug, day, pollutant, concentration, {_SUB_INDEX_SQL} AS sub_index,
    {_BAND_CATEGORY_SQL} AS category
FROM peaks JOIN climbs USING (pollutant)
GROUP BY ALL
"""


def rolling_24h_index(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the index of the trailing 24-hour mean PM2.5 for each reading."""
    return series.compute_rolling_index(readings(spark, data_dir, now))


ROLLING_INDEX_SQL = f"""
WITH {LAYERS_SQL}
SELECT *, if(n_hours >= 16, {index_sql("pm2_5_24h")}, NULL) AS naqi_24h
FROM (
    SELECT city_slug, ts_utc, count(*) OVER past AS n_hours,
        if(n_hours >= 16, avg(pm2_5) OVER past, NULL) AS pm2_5_24h
    FROM readings
    WINDOW past AS (PARTITION BY city_slug ORDER BY ts_utc RANGE INTERVAL 23 HOUR PRECEDING)
)
"""
