"""Exact neighbour searches among cities.

Coordinates are converted to 3D Cartesian points and indexed on a grid of cubes, whose indices serve
as join keys. A chord is never longer than its great-circle arc, so the cubes around a point contain
all its neighbours.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    concat_ws,
    cos,
    count,
    degrees,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from sensorlake.functions.geo import AXES, EARTH_RADIUS_KM, distance_km, to_cartesian
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.operators.skew import join_group_totals, salted_join
from sensorlake.sources.storage import materialize

NEIGHBOURHOOD_KM = 30.0

# The cube size doubles at each grid level, from one metre until one cube contains the whole Earth.
_MIN_CUBE_SIZE_KM = 0.001
_TOP_LEVEL = math.ceil(math.log2(2 * EARTH_RADIUS_KM / _MIN_CUBE_SIZE_KM))

# Added to the search radius to allow for rounding error and distances treated as ties.
_MARGIN_KM = 1e-5

_CITIES_PER_PART = 500


def _to_cartesian_points(cities: DataFrame) -> DataFrame:
    point = to_cartesian(col("latitude"), col("longitude"))
    return cities.select("city_slug", point.alias("point"))


def _cube_index(coordinate: Column, cube_size: Column) -> Column:
    return floor((coordinate + EARTH_RADIUS_KM) / cube_size)


def _with_cube(points: DataFrame, cube_size: Column) -> DataFrame:
    """Add the x, y and z indices of the cube containing ``point``."""
    return points.withColumns(
        {axis: _cube_index(col("point")[axis], cube_size) for axis in AXES}
    )


def _explode_nearby_cubes(
    points: DataFrame, cube_size: Column, radius: Column
) -> DataFrame:
    """Explode each row into one row per cube that may be within ``radius`` of ``point``."""
    for axis in AXES:
        centre = col("point")[axis]
        extent = radius + _MARGIN_KM
        indices = sequence(
            _cube_index(centre - extent, cube_size),
            _cube_index(centre + extent, cube_size),
        )
        points = points.withColumn(axis, explode(indices))
    return points


def _as_neighbours(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed(
        {"city_slug": "neighbour_slug", "point": "neighbour_point"}
    )


def _join_with_distance(
    queries: DataFrame, indexed: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join query points to the indexed cities in the same cubes and add ``distance_km``."""
    pairs = salted_join(
        queries, _as_neighbours(indexed), join_keys, "neighbour_slug", _CITIES_PER_PART
    )
    return pairs.withColumn(
        "distance_km", distance_km(col("point"), col("neighbour_point"))
    )


def _bounding_box() -> Column:
    """Aggregate points into an axis-aligned bounding box with corners ``low`` and ``high``."""
    corners = {"low": F.min, "high": F.max}
    return struct(
        *(
            struct(*(agg_func(f"point.{axis}").alias(axis) for axis in AXES)).alias(
                name
            )
            for name, agg_func in corners.items()
        )
    )


def _is_near_box(low: str, high: str, radius_km: float) -> Column:
    """Check whether the box from ``low`` to ``high`` may be within ``radius_km`` of ``box``."""
    gaps = (
        f"greatest(box.low.{a} - {high}.{a}, {low}.{a} - box.high.{a}, 0D)"
        for a in AXES
    )
    return sqrt(sum(gap * gap for gap in map(expr, gaps))) <= radius_km + _MARGIN_KM


class Tiling(NamedTuple):
    """A spatial partitioning of cities into tiles.

    ``members`` holds each city's ``point`` and ``tile``. ``reach`` pairs each ``tile`` with every
    ``other`` tile within the search radius, including itself.
    """

    members: DataFrame
    reach: DataFrame


def build_tiling(cities: DataFrame, radius_km: float, tile_cities: int) -> Tiling:
    """Hash-partition the cities in each cube into tiles of up to about ``tile_cities`` cities.

    Cities within ``radius_km`` of each other belong to tiles paired in ``reach``, so data can be
    shuffled once per tile pair instead of once per city pair. Each row of ``reach`` also includes
    its tile's ``n_cities``.
    """
    indexed = _with_cube(_to_cartesian_points(cities), lit(radius_km + _MARGIN_KM))
    tile_counts = indexed.groupBy(*AXES).agg(
        ceil(count("*") / tile_cities).alias("n_tiles")
    )
    tile_id = concat_ws(" ", *AXES, pmod(xxhash64("city_slug"), col("n_tiles")))
    members = materialize(
        join_group_totals(indexed, tile_counts, AXES).withColumn("tile", tile_id)
    )

    tiles = members.groupBy(*AXES, "tile").agg(
        _bounding_box().alias("box"), count("*").alias("n_cities")
    )
    neighbours = tiles.drop("n_cities").withColumnsRenamed(
        {"tile": "other", "box": "theirs"}
    )
    for axis in AXES:
        neighbours = neighbours.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    tile_pairs = (
        tiles.join(neighbours.hint("merge"), list(AXES))
        .filter(_is_near_box("theirs.low", "theirs.high", radius_km))
        .select("tile", "other", "n_cities")
    )
    return Tiling(members.select("city_slug", "point", "tile"), tile_pairs)


def to_coordinate_matrix(points: pa.StructArray) -> np.ndarray:
    return np.column_stack([axis.to_numpy() for axis in points.flatten()])


def are_near(a: np.ndarray, b: np.ndarray, radius_km: float) -> np.ndarray:
    """Return a boolean matrix marking the pairs of points at most ``radius_km`` apart.

    Both inputs use the format returned by :func:`to_coordinate_matrix`.
    """
    return ((a[:, None] - b) ** 2).sum(axis=2) <= _arc_to_chord(radius_km) ** 2


def explode_hubs(
    df: DataFrame,
    cities: DataFrame,
    group_keys: Sequence[str],
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Explode each city row into one row per ``hub`` linking it to nearby rows in its group.

    Shared hubs give the same connected components as all pairs within ``radius_km``, without
    emitting those pairs. A hub is a cube small enough that all its cities are neighbours. A row
    links to a hub if any row of its group in that cube is within the radius.
    """
    cube_size = lit((_arc_to_chord(radius_km) - _MARGIN_KM) / math.sqrt(3))
    points = _to_cartesian_points(cities)
    indexed = _with_cube(points, cube_size)
    n_parts = ceil(count("*") / _CITIES_PER_PART).alias("n_parts")
    boxes = (
        indexed.groupBy(*AXES).agg(_bounding_box().alias("box"), n_parts).hint("merge")
    )
    # Salt queries against dense cubes to limit skew, and replicate a cube's cities for every salt.
    queries = (
        join_group_totals(
            _explode_nearby_cubes(points, cube_size, lit(radius_km)), boxes, AXES
        )
        .filter(_is_near_box("point", "point", radius_km))
        .withColumn("part", pmod(xxhash64("city_slug"), col("n_parts")))
    )
    all_salts = explode(sequence(lit(0), col("n_parts") - 1))
    hub_members = join_group_totals(indexed, boxes, AXES).withColumn("part", all_salts)
    query_rows, member_rows = (
        df.join(side.drop("box", "n_parts").hint("merge"), "city_slug").alias(name)
        for name, side in (("a", queries), ("b", hub_members))
    )
    same_hub = [
        col(f"a.{name}") == col(f"b.{name}") for name in (*group_keys, *AXES, "part")
    ]
    within_radius = distance_km(col("a.point"), col("b.point")) <= radius_km
    return query_rows.join(
        member_rows.hint("merge"), [*same_hub, within_radius], "left_semi"
    ).select(*df.columns, concat_ws(" ", *group_keys, *AXES).alias("hub"))


def nearest(cities: DataFrame, k: int = 3) -> DataFrame:
    """Find each city's ``k`` nearest neighbours, excluding itself, with no distance limit.

    Each point is searched at the finest grid level where its cube contains enough cities. The
    cube's diagonal bounds the distance to the neighbours, so a single pass is exact and produces
    few candidates in both dense and sparse regions. Cities with identical coordinates share one
    search.
    """
    k_with_self = k + 1
    points = _to_cartesian_points(cities)
    candidates = top_n_per_group(points, ["point"], ["city_slug"], k_with_self).drop(
        "place"
    )
    cube_size = _MIN_CUBE_SIZE_KM * F.pow(2.0, "level")
    cube_keys = ["level", *AXES]
    levels = explode(sequence(lit(0), lit(_TOP_LEVEL)))
    indexed = _with_cube(candidates.withColumn("level", levels), cube_size)

    city_count = count("*").over(Window.partitionBy(*cube_keys))
    occupancy = top_n_per_group(
        indexed, cube_keys, ["city_slug"], k_with_self
    ).withColumn("held", city_count)
    queries = (
        occupancy.filter(col("held") < k_with_self)
        .select("point", (col("level") + 1).alias("level"))
        .union(candidates.select("point", lit(0)))
        .groupBy("point")
        .agg(least(F.max("level"), lit(_TOP_LEVEL)).alias("level"))
    )

    diagonal = math.sqrt(3) * cube_size
    order_by = [F.round("distance_km", 6), "neighbour_slug"]
    pairs = _join_with_distance(
        _explode_nearby_cubes(queries, cube_size, diagonal), indexed, cube_keys
    )
    nearby_pairs = pairs.filter(
        col("distance_km") <= _chord_to_arc(diagonal) + _MARGIN_KM
    )
    top_pairs = top_n_per_group(nearby_pairs, ["point"], order_by, k_with_self).drop(
        "place"
    )
    neighbours = points.join(top_pairs, "point").filter(
        col("city_slug") != col("neighbour_slug")
    )
    return top_n_per_group(neighbours, ["city_slug"], order_by, k).select(
        "city_slug", "place", "neighbour_slug", "distance_km"
    )


def _arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(min(arc_km / diameter, math.pi / 2))


def _chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in km."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * asin(least(chord_km / diameter, lit(1.0)))


def grid_points_within(
    cities: DataFrame, radius_km: float = NEIGHBOURHOOD_KM, steps_per_degree: int = 4
) -> DataFrame:
    """Find the points of a regular latitude-longitude grid within ``radius_km`` of each city."""
    angle = (radius_km + _MARGIN_KM) / EARTH_RADIUS_KM
    quadrant_steps = 90 * steps_per_degree
    latitude = col("latitude")
    longitude = col("longitude")
    lat_steps = sequence(
        floor((latitude - math.degrees(angle)) * steps_per_degree),
        ceil((latitude + math.degrees(angle)) * steps_per_degree),
    )
    # A search circle that contains a pole spans all longitudes.
    lon_delta = when(
        F.abs(latitude) + math.degrees(angle) < 90,
        degrees(asin(least(math.sin(angle) / cos(radians(latitude)), lit(1.0)))),
    ).otherwise(180.0)
    west = floor((longitude - lon_delta) * steps_per_degree)
    east = least(
        ceil((longitude + lon_delta) * steps_per_degree), west + 4 * quadrant_steps - 1
    )
    wrapped_step = (
        pmod(col("lon_step") + 2 * quadrant_steps, 4 * quadrant_steps)
        - 2 * quadrant_steps
    )
    grid_point = to_cartesian(
        col("lat_step") / steps_per_degree, col("lon_step") / steps_per_degree
    )
    return (
        cities.withColumn("lat_step", explode(lat_steps))
        .filter(F.abs("lat_step") <= quadrant_steps)
        .withColumn("lon_step", explode(sequence(west, east)))
        .select(
            "city_slug",
            col("lat_step").cast("int"),
            wrapped_step.cast("int").alias("lon_step"),
            distance_km(to_cartesian(latitude, longitude), grid_point).alias(
                "distance_km"
            ),
        )
        .filter(col("distance_km") <= radius_km)
    )
