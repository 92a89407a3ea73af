"""Spatial and regional queries across neighbouring cities."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import regional, spatial
from sensorlake.queries.common import AS_OF, LAYERS_SQL, cities, readings

# Haversine distance in km between rows a and b.
_DISTANCE_SQL = """2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
)))"""

_NEARBY_SQL = f"""
distances AS (
    SELECT a.city_slug AS city_a, b.city_slug AS city_b, {_DISTANCE_SQL} AS km
    FROM cities a JOIN cities b ON a.city_slug <> b.city_slug
),
nearby AS (SELECT * FROM distances WHERE km <= 30)"""


def _correlations_sql(max_lag: int) -> str:
    return f"""
correlations AS (
    SELECT city_a, city_b, lag_hours::INTEGER AS lag_hours, count(*) AS n_matches,
        corr(a.pm2_5, b.pm2_5) AS correlation
    FROM (
        SELECT *, unnest(generate_series(-{max_lag}, {max_lag})) AS lag_hours
        FROM nearby JOIN readings ON city_slug = city_a WHERE city_a < city_b
    ) a
    JOIN readings b ON b.city_slug = city_b AND b.ts_utc = a.ts_utc + to_hours(lag_hours)
    GROUP BY ALL
    HAVING count(*) >= 48 AND min(a.pm2_5) < max(a.pm2_5) AND min(b.pm2_5) < max(b.pm2_5)
)"""


# Connected components over ``nodes`` and bidirectional ``links``, labelled by minimum node.
_COMPONENTS_SQL = """
reached(node, origin) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT target, origin FROM reached JOIN links USING (node) WHERE origin < target
),
components AS (
    SELECT node, min(origin) AS first, count(*) OVER (PARTITION BY min(origin)) AS size
    FROM reached GROUP BY node
)"""


def nearest_cities(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each city's nearest neighbours, for use as fallbacks when it has no data."""
    return spatial.nearest(cities(spark, data_dir), count)


NEAREST_CITIES_SQL = f"""
WITH {_NEARBY_SQL}
SELECT city_a AS city_slug,
    (row_number() OVER (PARTITION BY city_a ORDER BY round(km, 6), city_b))::INTEGER AS place,
    city_b AS neighbour_slug, km AS distance_km
FROM distances QUALIFY place <= 3
"""


def neighbour_consistency(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find outliers relative to same-hour readings from cities within 30 km."""
    return regional.find_spatial_outliers(
        readings(spark, data_dir, now), cities(spark, data_dir)
    )


DISAGREEMENTS_SQL = f"""
WITH {LAYERS_SQL}, {_NEARBY_SQL}
SELECT a.city_slug, a.ts_utc, a.pm2_5, count(*) AS n_neighbours,
    median(b.pm2_5) AS neighbour_median
FROM nearby JOIN readings a ON a.city_slug = city_a
JOIN readings b ON b.city_slug = city_b AND b.ts_utc = a.ts_utc
GROUP BY a.city_slug, a.ts_utc, a.pm2_5
HAVING n_neighbours >= 2 AND abs(a.pm2_5 - neighbour_median) > greatest(50, neighbour_median) + 1e-9
"""


def neighbour_lead_lag(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate the PM2.5 lead or lag in hours for each pair of cities within 30 km."""
    return regional.compute_lead_lag(
        readings(spark, data_dir, now), cities(spark, data_dir)
    )


LEAD_LAG_SQL = f"""
WITH {LAYERS_SQL}, {_NEARBY_SQL}, {_correlations_sql(6)}
SELECT DISTINCT ON (city_a, city_b) * FROM correlations
QUALIFY correlation >= max(correlation) OVER (PARTITION BY city_a, city_b) - 1e-9
ORDER BY lag_hours
"""


def grid_map_daily(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Interpolate daily PM2.5 onto a map grid from the cities within 30 km of each point."""
    return regional.interpolate_grid(
        readings(spark, data_dir, now), cities(spark, data_dir)
    )


GRID_MAP_SQL = f"""
WITH {LAYERS_SQL},
grid AS (
    SELECT lat_step, unnest(range(-720, 720))::INTEGER AS lon_step,
        lat_step / 4 AS latitude, lon_step / 4 AS longitude
    FROM (SELECT unnest(range(-360, 361))::INTEGER AS lat_step)
),
weights AS (
    SELECT city_slug, lat_step, lon_step, {_DISTANCE_SQL} AS km, pow(greatest(km, 1), -2) AS weight
    FROM cities a JOIN grid b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
    WHERE km <= 30
)
SELECT day, lat_step, lon_step, count(*) AS n_cities, sum(weight * mean) / sum(weight) AS pm2_5
FROM (SELECT city_slug, day, avg(pm2_5) AS mean FROM readings GROUP BY ALL)
JOIN weights USING (city_slug) GROUP BY ALL
"""


def smog_events(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Group polluted city-days into events spanning neighbouring cities and consecutive days."""
    return regional.detect_smog_events(
        readings(spark, data_dir, now), cities(spark, data_dir)
    )


SMOG_EVENTS_SQL = f"""
WITH RECURSIVE {LAYERS_SQL}, {_NEARBY_SQL},
nodes AS MATERIALIZED (
    SELECT city_slug, day, row_number() OVER (ORDER BY day, city_slug) AS node
    FROM valid_days SEMI JOIN cities USING (city_slug) WHERE mean > 60 + 1e-9
),
links AS MATERIALIZED (
    SELECT a.node, b.node AS target
    FROM nodes a JOIN nodes b ON a.city_slug = b.city_slug AND abs(a.day - b.day) = 1
    UNION ALL
    SELECT a.node, b.node
    FROM nearby JOIN nodes a ON a.city_slug = city_a
    JOIN nodes b ON b.city_slug = city_b AND b.day = a.day
),
{_COMPONENTS_SQL}
SELECT n.city_slug, n.day, f.day AS event_day, f.city_slug AS event_city, size AS event_size
FROM components JOIN nodes n USING (node) JOIN nodes f ON f.node = first
"""


def airshed_regions(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cluster nearby cities with correlated PM2.5 into airsheds."""
    return regional.cluster_airsheds(
        readings(spark, data_dir, now), cities(spark, data_dir)
    )


AIRSHEDS_SQL = f"""
WITH RECURSIVE {LAYERS_SQL}, {_NEARBY_SQL}, {_correlations_sql(0)},
nodes AS (SELECT city_slug AS node FROM cities),
links AS MATERIALIZED (
    SELECT unnest([city_a, city_b]) AS node, unnest([city_b, city_a]) AS target
    FROM correlations WHERE correlation >= 0.6
),
{_COMPONENTS_SQL}
SELECT node AS city_slug, first AS region, size AS region_size FROM components
"""
