"""Compute lagged cross-correlations between the PM2.5 series of nearby cities.

City pairs are never shuffled. Spark groups the series by pair of neighbouring tiles, and a few
matrix products then compute the sums for all city pairs in the group at once.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, greatest, least, struct

from sensorlake.functions.clock import epoch_hour
from sensorlake.operators.spatial import are_near, to_coordinate_matrix, build_tiling
from sensorlake.session import get_fixed_partition_count

MIN_COMMON_HOURS = 48

_CITIES_PER_TILE = 128
_HOURS_PER_BLOCK = 512


class Correlations(NamedTuple):
    """Statistics for index pairs ``a`` < ``b`` into the sorted ``slugs``, with one row per lag.

    At lag k, a's hour t is matched with b's hour t + k. The correlation is ``-inf`` if there are
    fewer than ``MIN_COMMON_HOURS`` matches, or if either series is constant over those hours.
    """

    slugs: pa.Array
    a: np.ndarray
    b: np.ndarray
    n_matches: np.ndarray
    correlation: np.ndarray


def correlate_neighbours(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float,
    max_lag: int,
    summarise: Callable[[Correlations], pa.Table],
    schema: str,
) -> DataFrame:
    """Correlate city pairs within ``radius_km`` and apply ``summarise`` to the results.

    Lags are ordered from ``-max_lag`` to ``max_lag``.
    """
    city_tiles, tile_neighbours = build_tiling(cities, radius_km, _CITIES_PER_TILE)
    tile_pairs = tile_neighbours.filter("tile != other OR n_cities > 1").select(
        "tile",
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
    )
    reading = struct(epoch_hour(col("ts_utc")).alias("hour"), "pm2_5")
    series = readings.groupBy("city_slug").agg(collect_list(reading).alias("series"))
    return (
        series.select("city_slug", "series.hour", "series.pm2_5")
        .join(city_tiles.join(tile_pairs, "tile").hint("merge"), "city_slug")
        .repartition(get_fixed_partition_count(cities.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda group: summarise(_correlate(group, radius_km, max_lag)), schema
        )
    )


def _correlate(group: pa.Table, radius_km: float, max_lag: int) -> Correlations:
    group = group.sort_by("city_slug").combine_chunks().to_batches()[0]
    left, right = (
        np.flatnonzero(pc.equal(group["tile"], group[side])) for side in ("low", "high")
    )
    points = to_coordinate_matrix(group["point"])
    is_near = are_near(points[left], points[right], radius_km)
    i, j = np.nonzero(
        np.triu(is_near, 1) if group["low"][0] == group["high"][0] else is_near
    )

    sums = np.zeros((11, 2 * max_lag + 1, len(i)))
    for terms in _iter_term_blocks(group, max_lag) if len(i) else ():
        left_terms = terms[:, left, max_lag : max_lag + _HOURS_PER_BLOCK]
        right_terms = terms[:, right]
        for shift in range(2 * max_lag + 1):
            lagged = right_terms[:, :, shift : shift + _HOURS_PER_BLOCK].transpose(
                0, 2, 1
            )
            products = np.concatenate(
                [
                    left_terms @ lagged[0],
                    left_terms[0] @ lagged,
                    left_terms[1:2] @ lagged[1],
                ]
            )
            sums[:, shift] += products[:, i, j]

    (
        n,
        sum_a,
        sum_aa,
        rank_sum_a,
        rank_sq_sum_a,
        _,
        sum_b,
        sum_bb,
        rank_sum_b,
        rank_sq_sum_b,
        sum_ab,
    ) = sums
    with np.errstate(all="ignore"):
        correlation = (n * sum_ab - sum_a * sum_b) / np.sqrt(
            (n * sum_aa - sum_a * sum_a) * (n * sum_bb - sum_b * sum_b)
        )
        is_valid = (n >= MIN_COMMON_HOURS) & np.isfinite(correlation)
        for rank_sum, rank_sq_sum in (
            (rank_sum_a, rank_sq_sum_a),
            (rank_sum_b, rank_sq_sum_b),
        ):
            is_valid &= (rank_sum % n != 0) | (rank_sq_sum != rank_sum / n * rank_sum)
    stats = np.stack([n, np.where(is_valid, correlation, -np.inf)])
    stats = np.where(left[i] < right[j], stats, stats[:, ::-1])
    return Correlations(
        group["city_slug"], *np.sort([left[i], right[j]], axis=0), *stats
    )


def _iter_term_blocks(group: pa.RecordBatch, padding: int) -> Iterator[np.ndarray]:
    """Yield city-by-hour matrices of 1, x, x^2, rank(x) and rank(x)^2 for each block of hours.

    All terms are 0 for missing readings. Rank sums are exact and used to detect constant series.
    """
    series = [values.values.to_numpy() for values in group["pm2_5"]]
    centred = np.concatenate([values - np.median(values) for values in series])
    ranks = np.concatenate(
        [np.unique(values, return_inverse=True)[1] for values in series]
    )
    terms = np.stack([np.ones(len(ranks)), centred, centred**2, ranks, ranks**2])
    city_idx = np.arange(len(series)).repeat(list(map(len, series)))
    hours = group["hour"].flatten().to_numpy()
    time_order = np.argsort(hours)
    for start in np.unique(hours // _HOURS_PER_BLOCK) * _HOURS_PER_BLOCK - padding:
        block = np.zeros((len(terms), len(series), _HOURS_PER_BLOCK + 2 * padding))
        start_idx, end_idx = np.searchsorted(
            hours, [start, start + block.shape[2]], sorter=time_order
        )
        indices = time_order[start_idx:end_idx]
        block[:, city_idx[indices], hours[indices] - start] = terms[:, indices]
        yield block
