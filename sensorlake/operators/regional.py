"""Spatial analyses that compare the readings of neighbouring cities.

Readings are shuffled between spatial tiles as whole curves, and city pairs are generated only
within a task. Coordinates come from the city list; unlisted cities are excluded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    split,
    unix_date,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.config import READING_KEY, TOLERANCE
from sensorlake.functions.air_index import PM25_LIMIT
from sensorlake.functions.clock import from_epoch_hour
from sensorlake.operators import spatial
from sensorlake.operators.graph import connected_components, find_component_roots
from sensorlake.operators.lags import Correlations, correlate_neighbours
from sensorlake.operators.skew import join_group_totals
from sensorlake.operators.spatial import (
    NEIGHBOURHOOD_KM,
    are_near,
    to_coordinate_matrix,
)
from sensorlake.operators.timeline import (
    with_run_id,
    compute_daily_means,
    build_daily_curves,
)
from sensorlake.session import get_fixed_partition_count
from sensorlake.sources.storage import materialize

# Task sizing: the maximum number of cities checked against their neighbours, the target number of
# curves (which determines the days per task), and the number of values processed at a time.
_HOME_CITIES_PER_TILE = 4096
_CURVES_PER_TASK = 20_000
_VALUES_PER_BLOCK = 1 << 20

_MEDIANS_SCHEMA = pa.schema(
    {
        "city_slug": pa.string(),
        "hour": pa.int64(),
        "pm2_5": pa.float64(),
        "n_neighbours": pa.int64(),
        "neighbour_median": pa.float64(),
    }
)


def find_spatial_outliers(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOURHOOD_KM,
    min_neighbours: int = 2,
    min_difference: float = 50.0,
) -> DataFrame:
    """Return readings that deviate from their neighbours' median.

    The deviation must exceed both the median itself and ``min_difference``.
    """
    city_tiles, tile_pairs = spatial.build_tiling(
        cities, radius_km, _HOME_CITIES_PER_TILE
    )
    n_nearby_cities = F.sum("n_cities").over(Window.partitionBy("other"))
    routes = city_tiles.join(
        tile_pairs.withColumn("n_days", ceil(_CURVES_PER_TASK / n_nearby_cities)),
        "tile",
    )
    curves = (
        build_daily_curves(readings)
        .join(routes.hint("merge"), "city_slug")
        .withColumns({"day": unix_date("day"), "at_home": col("tile") == col("other")})
        .withColumn("period", floor(col("day") / col("n_days")))
        .select("other", "period", "city_slug", "point", "at_home", "day", "curve")
    )

    def compute_medians(group: pa.Table) -> pa.Table:
        batches = _compute_neighbour_medians(
            group.combine_chunks().to_batches()[0], radius_km, min_difference
        )
        return pa.Table.from_batches(batches, _MEDIANS_SCHEMA)

    median = col("neighbour_median")
    threshold = greatest(median, lit(min_difference)) + TOLERANCE
    return (
        curves.repartition(
            get_fixed_partition_count(cities.sparkSession), "other", "period"
        )
        .groupBy("other", "period")
        .applyInArrow(compute_medians, from_arrow_schema(_MEDIANS_SCHEMA))
        .where(col("n_neighbours") >= max(min_neighbours, 1))
        .where(F.abs(col("pm2_5") - median) > threshold)
        .withColumn("ts_utc", from_epoch_hour(col("hour")))
        .select(*READING_KEY, "pm2_5", "n_neighbours", "neighbour_median")
    )


def _compute_neighbour_medians(
    curves: pa.RecordBatch, radius_km: float, min_difference: float
) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour median for each candidate outlier in the home tile.

    Each hour is sorted only once. Values are non-negative, so an outlier must be above the median,
    and therefore at least as far above the hour's minimum. This bound is used to prune candidates.
    """
    slugs = curves["city_slug"].dictionary_encode()
    _, first_row, city_indices = np.unique(
        slugs.indices, return_index=True, return_inverse=True
    )
    days, day_indices = np.unique(curves["day"], return_inverse=True)
    points = to_coordinate_matrix(curves["point"])[first_row]
    values = np.full((len(points), len(days), 24), np.nan)
    values[city_indices, day_indices] = np.reshape(
        np.asarray(curves["curve"].flatten()), (-1, 24)
    )
    values = values.reshape(len(points), -1)
    order = np.argsort(values.T)
    sorted_values = np.sort(values.T)

    hourly_min = sorted_values[:, 0]
    in_home_tile = np.asarray(curves["at_home"])[first_row, None]
    candidates = np.argwhere(
        in_home_tile & (values - hourly_min > np.maximum(hourly_min, min_difference))
    )
    batch_size = max(_VALUES_PER_BLOCK // len(points), 1)
    for start in range(0, len(candidates), batch_size):
        city, hour = candidates[start : start + batch_size].T
        home_cities, home_indices = np.unique(city, return_inverse=True)
        is_neighbour = are_near(points[home_cities], points, radius_km)
        is_neighbour[np.arange(len(home_cities)), home_cities] = False
        running_count = np.cumsum(
            is_neighbour[home_indices[:, None], order[hour]]
            & ~np.isnan(sorted_values[hour]),
            axis=1,
        )
        n_neighbours = running_count[:, -1:]
        median_indices = (
            np.argmax(running_count > rank, axis=1)
            for rank in ((n_neighbours - 1) // 2, n_neighbours // 2)
        )
        arrays = [
            slugs.dictionary.take(city),
            days[hour // 24] * 24 + hour % 24,
            values[city, hour],
            n_neighbours.ravel(),
            sum(sorted_values[hour, idx] for idx in median_indices) / 2,
        ]
        yield pa.record_batch(arrays, schema=_MEDIANS_SCHEMA)


def compute_lead_lag(
    readings: DataFrame,
    cities: DataFrame,
    max_lag: int = 6,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Return the lag with the highest correlation for each pair of neighbouring cities.

    A positive lag means that ``city_a`` leads ``city_b``.
    """

    def select_best_lags(pairs: Correlations) -> pa.Table:
        max_correlation = pairs.correlation.max(axis=0)
        pair_idx = np.flatnonzero(np.isfinite(max_correlation))
        lag_idx = np.argmax(pairs.correlation >= max_correlation - TOLERANCE, axis=0)[
            pair_idx
        ]
        return pa.table(
            {
                "city_a": pairs.slugs.take(pairs.a[pair_idx]),
                "city_b": pairs.slugs.take(pairs.b[pair_idx]),
                "lag_hours": (lag_idx - max_lag).astype(np.int32),
                "n_matches": pairs.n_matches[lag_idx, pair_idx].astype(np.int64),
                "correlation": pairs.correlation[lag_idx, pair_idx],
            }
        )

    schema = "city_a string, city_b string, lag_hours int, n_matches long, correlation double"
    return correlate_neighbours(
        readings, cities, radius_km, max_lag, select_best_lags, schema
    )


def interpolate_grid(
    readings: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Interpolate daily PM2.5 onto a quarter-degree grid by inverse squared distance weighting."""
    weight = 1 / greatest("distance_km", lit(1.0)) ** 2
    weights = spatial.grid_points_within(cities, radius_km).withColumn("weight", weight)
    return (
        compute_daily_means(readings, min_readings=1)
        .join(weights.hint("merge"), "city_slug")
        .groupBy("day", "lat_step", "lon_step")
        .agg(
            count("*").alias("n_cities"),
            (F.sum(col("weight") * col("pm2_5")) / F.sum("weight")).alias("pm2_5"),
        )
    )


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's ``component`` (its own ``node`` if isolated) and the component ``size``."""
    labelled = members.join(components.hint("merge"), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sizes = labelled.groupBy("component").agg(count("*").alias("size"))
    return join_group_totals(labelled, sizes.hint("merge"), ["component"])


def detect_smog_events(
    readings: DataFrame,
    cities: DataFrame,
    threshold: float = PM25_LIMIT["Satisfactory"],
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Group polluted city-days that are adjacent in space or time into events.

    Each event is identified by its first city-day.
    """
    polluted = (
        compute_daily_means(readings)
        .where(col("pm2_5") > threshold + TOLERANCE)
        .join(cities.hint("merge"), "city_slug", "left_semi")
    )
    # A city's consecutive days form one node. Node IDs sort by first day and then by city.
    first_day = F.min("day").over(Window.partitionBy("city_slug", "run"))
    members = materialize(
        with_run_id(polluted, ["city_slug"], "day_no").select(
            "city_slug", "day", concat_ws(" ", first_day, "city_slug").alias("node")
        )
    )
    # Hub IDs sort after every date, so a hub is never chosen as the event ID.
    edges = spatial.explode_hubs(members, cities, ["day"], radius_km).select(
        "node", concat(lit("hub "), "hub").alias("hub")
    )
    event_id_parts = split("component", " ", 2)
    return _with_component(members, connected_components(edges)).select(
        "city_slug",
        "day",
        event_id_parts[0].cast("date").alias("event_day"),
        event_id_parts[1].alias("event_city"),
        col("size").alias("event_size"),
    )


def cluster_airsheds(
    readings: DataFrame,
    cities: DataFrame,
    min_correlation: float = 0.6,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Cluster neighbouring cities with correlated PM2.5 into regions, labelled by smallest slug.

    Each task emits a spanning forest of the edges it finds rather than every correlated pair.
    """

    def build_spanning_forest(pairs: Correlations) -> pa.Table:
        is_correlated = pairs.correlation[0] >= min_correlation
        roots = find_component_roots(
            len(pairs.slugs), pairs.a[is_correlated], pairs.b[is_correlated]
        )
        edges = pa.table({"a": pairs.slugs, "b": pairs.slugs.take(roots)})
        return edges.filter(roots != np.arange(len(roots)))

    edges = correlate_neighbours(
        readings, cities, radius_km, 0, build_spanning_forest, "a string, b string"
    )
    regions = connected_components(edges)
    members = cities.select("city_slug", col("city_slug").alias("node"))
    return _with_component(members, regions).select(
        "city_slug", col("component").alias("region"), col("size").alias("region_size")
    )
