"""Tests for spatial search and clustering, checked against brute-force implementations."""

from itertools import combinations, product
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from sensorlake.operators import regional, spatial
from sensorlake.operators.graph import connected_components
from sensorlake.operators.skew import salted_join
from tests.builders import at_hour, cities, city, readings
from tests.compare import approx_rows, assert_same_frame, rows


@pytest.fixture(scope="module")
def places():
    """Return coordinates by city slug for a uniformly sampled region plus edge cases.

    The edge cases are a dense cluster, duplicate coordinates, the antimeridian, the North Pole
    and an isolated city.
    """
    rng = np.random.default_rng(2)
    positions = [
        *((20, 80) + rng.uniform(0, 1.6, (40, 2))).tolist(),
        *((20.5, 80.5) + rng.normal(0, 0.001, (10, 2))).tolist(),
        *[(21.0, 81.0)] * 6,
        *[(0.0, 179.95), (0.0, -179.95), (0.1, 180.0), (0.1, -180.0)],
        *[(89.95, 0.0), (89.95, 170.0), (90.0, 33.0), (-50.0, -70.0)],
    ]
    return {f"c{i:02d}": tuple(position) for i, position in enumerate(positions)}


def listed(places):
    return cities(*(city(slug, *position) for slug, position in places.items()))


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a), np.radians(b)
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term, 1)))
    )


def find_nearby_pairs(places):
    return [
        (a, b)
        for a, b in combinations(places, 2)
        if haversine_km(places[a], places[b]) <= 30
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def test_lead_lag_compares_each_nearby_pair_once(spark, places):
    readings_df = readings(**dict.fromkeys(places, range(48)))
    assert rows(
        regional.compute_lead_lag(readings_df, listed(places)), "city_a", "city_b"
    ) == find_nearby_pairs(places)


def test_nearest_finds_neighbours_at_any_distance(spark, places):
    expected = []
    for slug, position in places.items():
        distances = {
            other: haversine_km(position, places[other])
            for other in places
            if other != slug
        }
        nearest = sorted(
            distances, key=lambda other: (round(distances[other], 6), other)
        )[:3]
        expected += [
            (slug, rank, other, distances[other])
            for rank, other in enumerate(nearest, start=1)
        ]
    assert rows(spatial.nearest(listed(places))) == approx_rows(expected)


def test_two_antipodal_cities_have_one_neighbour_each(spark):
    result_df = spatial.nearest(cities(city("a", 10, 20), city("b", -10, -160)))
    antipodal_km = np.pi * 6371
    assert rows(result_df) == approx_rows(
        [("a", 1, "b", antipodal_km), ("b", 1, "a", antipodal_km)]
    )


def test_grid_points_wrap_at_antimeridian_and_pole(spark):
    positions = {"meridian": (0.1, 179.9), "plain": (20.0, 80.0), "pole": (89.9, 10.0)}
    grid_steps = np.mgrid[-360:361, -720:720].reshape(2, -1)
    expected = [
        (slug, *step)
        for slug, position in positions.items()
        for step in grid_steps[
            :, haversine_km(position, grid_steps / 4) <= 30
        ].T.tolist()
    ]
    assert (
        rows(spatial.grid_points_within(listed(positions)).drop("distance_km"))
        == expected
    )


def test_grid_interpolation_weights_by_inverse_squared_distance(spark):
    positions = {"on": (20.0, 80.0), "off": (20.02, 80.0)}
    grid_df = regional.interpolate_grid(
        readings(on=[10, 30], off=[80]), listed(positions)
    )
    weight = haversine_km(*positions.values()) ** -2
    actual = rows(
        grid_df.filter("lat_step = 80 AND lon_step = 320"), "n_cities", "pm2_5"
    )
    assert actual == approx_rows([(2, (20 + 80 * weight) / (1 + weight))])


def test_tiling_avoids_join_explosion_and_matches_brute_force_in_dense_region(spark):
    rng = np.random.default_rng(3)
    positions = (20, 80) + rng.uniform(0, 0.5, (2000, 2))
    values = np.tile(rng.uniform(0, 50, (40, 48)), (50, 1)) + rng.uniform(
        0, 45, (2000, 48)
    )
    slugs = np.array([f"c{i:04d}" for i in range(2000)])
    cities_df = listed(dict(zip(slugs, positions)))
    readings_df = readings(**dict(zip(slugs, values)))
    adjacency = (haversine_km(positions.T[:, :, None], positions.T) <= 30) & ~np.eye(
        2000, dtype=bool
    )

    members_df, halo_df = spatial.build_tiling(cities_df, 30, tile_cities=128)
    assert members_df.join(halo_df, "tile").count() < adjacency.sum() / 30
    assert (
        spatial.explode_hubs(cities_df.select("city_slug"), cities_df, []).count()
        < adjacency.sum() / 30
    )

    correlations = np.corrcoef(values)
    totals_df = regional.compute_lead_lag(readings_df, cities_df, max_lag=0).agg(
        count("*"), F.sum("correlation")
    )
    assert rows(totals_df) == approx_rows(
        [(adjacency.sum() // 2, correlations[adjacency].sum() / 2)]
    )
    airsheds = find_connected_components(
        slugs, slugs[np.argwhere(np.triu(adjacency & (correlations >= 0.6)))]
    )
    assert rows(regional.cluster_airsheds(readings_df, cities_df)) == [
        (slug, *airsheds[slug]) for slug in slugs
    ]
    medians = np.array(
        [np.median(values[neighbours], axis=0) for neighbours in adjacency]
    )
    outliers = np.argwhere(np.abs(values - medians) > np.maximum(medians, 10))
    expected = [
        (slugs[c], at_hour(int(h)), values[c, h], adjacency[c].sum(), medians[c, h])
        for c, h in outliers
    ]
    assert (
        expected
        and rows(
            regional.find_spatial_outliers(readings_df, cities_df, min_difference=10)
        )
        == expected
    )


def test_spatial_outliers_exclude_own_reading_from_neighbour_median(spark, places):
    rng = np.random.default_rng(4)
    series = {
        slug: {hour: float(rng.choice([0, 10, 20, 75, 300])) for hour in range(20, 28)}
        for slug in [*list(places)[3:], "stranger"]
    }
    pairs = find_nearby_pairs(places)
    expected = []
    for slug, hour in product(series, range(20, 28)):
        neighbours = {other for pair in pairs if slug in pair for other in pair} - {
            slug
        }
        nearby_values = [series[other][hour] for other in neighbours if other in series]
        value = series[slug][hour]
        if len(nearby_values) >= 2 and abs(value - median(nearby_values)) > max(
            50, median(nearby_values)
        ):
            expected.append(
                (slug, at_hour(hour), value, len(nearby_values), median(nearby_values))
            )
    assert (
        expected
        and rows(regional.find_spatial_outliers(readings(**series), listed(places)))
        == expected
    )


def test_smog_events_match_brute_force_connected_components(spark, places):
    rng = np.random.default_rng(5)
    polluted = [
        (day, slug) for slug in places for day in range(5) if rng.random() < 0.45
    ]
    series = {
        slug: {
            hour: 61 if (hour // 24, slug) in polluted else 60 for hour in range(5 * 24)
        }
        for slug in places
    }
    edges = [
        ((day, a), (day, b)) for a, b in find_nearby_pairs(places) for day in range(5)
    ]
    edges += [((day, slug), (day + 1, slug)) for day, slug in polluted]
    events = find_connected_components(
        polluted, [edge for edge in edges if set(edge) <= set(polluted)]
    )
    assert rows(regional.detect_smog_events(readings(**series), listed(places))) == [
        (
            slug,
            at_hour(24 * day).date(),
            at_hour(24 * first_day).date(),
            first_city,
            size,
        )
        for (day, slug), ((first_day, first_city), size) in events.items()
    ]


def test_lead_lag_detects_known_lag_and_skips_constant_or_short_series(spark):
    signal = np.random.default_rng(6).uniform(10, 90, 80)
    lagged = {hour + 5: 2 * value for hour, value in enumerate(signal)}
    readings_df = readings(
        a=signal, b=lagged, constant=[7.7] * 91 + [1.1] * 200, short=signal[:47]
    )
    result_df = regional.compute_lead_lag(
        readings_df, cities(*map(city, ["a", "b", "constant", "short"]))
    )
    assert rows(result_df) == approx_rows([("a", "b", 5, 80, 1.0)])


def test_airsheds_are_transitive_and_include_every_city(spark):
    signal = np.random.default_rng(7).uniform(10, 90, 48)
    latitudes = {
        "a": 20.4,
        "b": 20.2,
        "c": 20.0,
        "contrary": 20.0,
        "far": 22.0,
        "mute": 20.0,
    }
    readings_df = readings(
        a=signal, b=signal, c=signal, contrary=100 - signal, far=signal
    )
    airsheds_df = regional.cluster_airsheds(
        readings_df, cities(*(city(*place) for place in latitudes.items()))
    )
    assert rows(airsheds_df) == [
        *((slug, "a", 3) for slug in "abc"),
        *((slug, slug, 1) for slug in ("contrary", "far", "mute")),
    ]


def test_colocated_cities_can_belong_to_different_airsheds(spark):
    signals = np.random.default_rng(9).uniform(10, 90, (5, 48))
    series = {f"c{i:02d}": signals[i % 5] for i in range(20)}
    airsheds_df = regional.cluster_airsheds(
        readings(**series), cities(*map(city, series))
    )
    assert rows(airsheds_df) == [
        (slug, f"c{i % 5:02d}", 4) for i, slug in enumerate(series)
    ]


def test_connected_components_handles_long_chains_across_partitions(spark):
    nodes = [f"n{i:05d}" for i in np.random.default_rng(8).permutation(90_000)]
    chains = [nodes[:60_000], nodes[60_000:]]
    edges = {
        "a": [node for chain in chains for node in chain[1:]],
        "b": [node for chain in chains for node in chain[:-1]],
    }
    components_df = connected_components(spark.createDataFrame(pa.table(edges)))
    sizes_df = components_df.groupBy("component").count()
    assert rows(sizes_df) == sorted((min(chain), len(chain)) for chain in chains)


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(30).select(
        least("id", lit(3)).alias("key"), col("id").alias("a")
    )
    right_df = spark.range(2, 60).select(
        least("id", lit(3)).alias("key"), col("id").alias("b")
    )
    salted_df = salted_join(left_df, right_df, ["key"], "b", part_rows=10)
    assert_same_frame(salted_df, left_df.join(right_df, "key"))
