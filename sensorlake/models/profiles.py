"""Cluster cities by the shape of their daily PM2.5 cycle, with k-means.

A single k-means run often converges to a poor local optimum, so the best of several is used. Runs
are initialized with k-means++ and iterated together, so they share each pass over the cities.
"""

import json
from itertools import groupby
from math import dist
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    lit,
    log1p,
    median,
    min_by,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from sensorlake.config import TOLERANCE
from sensorlake.functions.numeric import deterministic_uniform
from sensorlake.session import create_small_dataframe
from sensorlake.sources.storage import materialize

_HOURS_PER_DAY = 24
_N_INITIALIZATIONS = 16

# A run has converged when an iteration reduces its cost by less than this fraction.
_MIN_GAIN = 0.002

_CLUSTERS_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "nearest": pa.int32(),
        "n_cities": pa.int64(),
        "profile": pa.list_(pa.float64()),
    }
)

Centroids = list[list[float]]
CentroidsByStart = dict[int, Centroids]


class Clustering(NamedTuple):
    """Each city's ``cluster`` and ``distance``, and each cluster's mean ``profile``."""

    cities: DataFrame
    clusters: DataFrame


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each city's median PM2.5 by UTC hour, normalized by the mean of the 24 medians."""
    medians = sort_array(collect_list(struct("hour", "median")))["median"]
    # Exact medians gain nothing from map-side aggregation, so shuffle once for both aggregations.
    return (
        readings.repartition("city_slug")
        .groupBy("city_slug", F.hour("ts_utc").alias("hour"))
        .agg(median("pm2_5").alias("median"))
        .groupBy("city_slug")
        .agg(medians.alias("medians"), avg("median").alias("level"))
        .filter((array_size("medians") == _HOURS_PER_DAY) & (col("level") > 0))
        # Round so that cycles with the same shape at different levels yield identical profiles.
        .select(
            "city_slug",
            expr("transform(medians, m -> round(m / level, 12)) AS profile"),
        )
    )


def cluster(profiles: DataFrame, n_clusters: int = 4) -> Clustering:
    """Build deterministic, non-empty clusters, numbered in order of their minimum ``city_slug``."""
    profiles = materialize(profiles)
    centroids, cluster_stats = _fit_kmeans(
        profiles, _init_centroids(profiles, n_clusters)
    )
    indexed_stats = enumerate(sorted(cluster_stats, key=lambda row: row.least_city))
    rows = [
        (cluster_id, row.nearest, row.n_cities, row.profile)
        for cluster_id, row in indexed_stats
    ]
    clusters = create_small_dataframe(profiles.sparkSession, rows, _CLUSTERS_SCHEMA)
    assignments = (
        _with_nearest_centroid(profiles, {0: centroids})
        .join(broadcast(clusters.withColumnRenamed("profile", "mean")), "nearest")
        .select(
            "city_slug",
            "cluster",
            sqrt(_squared_distance(col("mean"))).alias("distance"),
        )
    )
    return Clustering(assignments, clusters.drop("nearest"))


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _with_nearest_centroid(
    profiles: DataFrame, centroids_by_run: CentroidsByStart
) -> DataFrame:
    """Return a row per city and run (``start``) with its ``nearest`` centroid and ``cost``."""
    centroids_json = json.dumps(
        [
            {"start": run, "centres": centroids}
            for run, centroids in centroids_by_run.items()
        ]
    )
    schema = "array<struct<start: int, centres: array<array<double>>>>"
    candidates = transform(
        "centres",
        lambda centroid, i: struct(
            _squared_distance(centroid).alias("cost"), i.alias("nearest")
        ),
    )
    exploded_df = profiles.select("*", inline(from_json(lit(centroids_json), schema)))
    return exploded_df.select("*", inline(array(array_min(candidates)))).drop("centres")


def _init_centroids(profiles: DataFrame, n_clusters: int) -> CentroidsByStart:
    """Initialize each run with k-means++, sampling cities in proportion to their current cost."""
    centroids_by_run = {run: [] for run in range(_N_INITIALIZATIONS)}
    cost = coalesce("cost", lit(1.0))
    for draw in range(n_clusters):
        # Weighted sampling: an exponential variate's chance of being the minimum scales with its rate.
        sampling_key = (
            -log1p(-deterministic_uniform("city_slug", "start", "draw")) / cost
        )
        candidates = (
            _with_nearest_centroid(profiles, centroids_by_run)
            .filter(cost > 0)
            .withColumn("draw", lit(draw))
        )
        for run, centroid in (
            candidates.groupBy("start").agg(min_by("profile", sampling_key)).collect()
        ):
            centroids_by_run[run].append(centroid)
    return centroids_by_run


def _fit_kmeans(
    profiles: DataFrame, centroids_by_run: CentroidsByStart
) -> tuple[Centroids, list[Row]]:
    """Apply Lloyd's algorithm and return the centroids and cluster stats of the lowest-cost run."""
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)))
    fits = {}
    while centroids_by_run:
        stats_df = (
            _with_nearest_centroid(profiles, centroids_by_run)
            .groupBy("start", "nearest")
            .agg(
                count("*").alias("n_cities"),
                F.min("city_slug").alias("least_city"),
                F.sum("cost").alias("cost"),
                mean_profile.alias("profile"),
            )
        )
        unconverged = {}
        for run, rows in groupby(sorted(stats_df.collect()), key=lambda row: row.start):
            centroids, cluster_stats = centroids_by_run[run], list(rows)
            if len(cluster_stats) < len(centroids):
                continue  # A cluster is empty, so keep the previous iteration's result.
            cost = sum(row.cost for row in cluster_stats)
            gain = sum(
                row.n_cities * dist(row.profile, centroids[row.nearest]) ** 2
                for row in cluster_stats
            )
            fits[run] = cost - gain, centroids, cluster_stats
            if gain > _MIN_GAIN * cost + TOLERANCE:
                unconverged[run] = [row.profile for row in cluster_stats]
        centroids_by_run = unconverged
    min_cost = min((cost for cost, *_ in fits.values()), default=0)
    best_fits = (
        fit
        for cost, *fit in fits.values()
        if cost <= min_cost + TOLERANCE * (1 + min_cost)
    )
    return tuple(next(best_fits, ([], [])))
