"""Find earlier days with a similar hourly curve using approximate nearest neighbour search.

An inverted file (IVF) index avoids an all-pairs comparison. Randomly sampled curves serve as cell
centroids. Each curve is assigned to its nearest centroid, and a query probes only its nearest cells.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from sensorlake.functions.numeric import deterministic_uniform
from sensorlake.operators.ranking import first_per_group, top_n_per_group
from sensorlake.operators.timeline import build_daily_curves
from sensorlake.sources.storage import materialize

# The cell count grows with the square root of the number of curves. Centroids are broadcast, and
# would reach the size limit at about eight trillion curves.
_MIN_CELLS = 32
_BROADCAST_BYTES = 2**30

# Approximate maximum number of rows per side (queries and candidates) that a task compares at once.
_TILE_ROWS = 2000

_MATCH_SCHEMA = (
    "city_slug string, day date, match_city string, match_day date, distance double"
)


def find_similar_days(readings: DataFrame, k: int = 5, n_probes: int = 12) -> DataFrame:
    """Find ``k`` earlier complete days that are similar to each city's latest complete day.

    Distances are exact Euclidean distances. Increasing ``n_probes`` improves recall. Only cells
    containing an earlier day are probed, so each query gets ``k`` matches if that many exist.
    """
    complete_days = materialize(
        build_daily_curves(readings).where(col("n_readings") == 24).drop("n_readings")
    )
    centroids = _select_centroids(complete_days)

    # Keep only the earliest k days per identical curve: they match any query a later day would.
    candidates = top_n_per_group(
        complete_days, ["curve"], ["day", "city_slug"], k
    ).drop("place")
    candidates = materialize(
        _with_cells(candidates, centroids, np.full(len(centroids), -np.inf), 1)
    )

    first_days = np.full(len(centroids), np.inf)
    for cell, first_day in (
        candidates.groupBy("cell").agg(F.min(unix_date("day"))).collect()
    ):
        first_days[cell] = first_day
    queries = first_per_group(complete_days, ["city_slug"], [desc("day")])
    queries = materialize(_with_cells(queries, centroids, first_days, max(n_probes, k)))

    matches = _compare_in_tiles(queries, candidates, k)
    return top_n_per_group(
        matches, ["city_slug"], ["distance", "match_city", "match_day"], k
    ).select("city_slug", "day", "place", "match_city", "match_day", "distance")


def _select_centroids(curves: DataFrame) -> np.ndarray:
    n_curves = curves.count()
    n_cells = max(2 * math.isqrt(n_curves), _MIN_CELLS)
    if n_cells * 24 * 8 > _BROADCAST_BYTES:
        raise ValueError(
            f"the centres for {n_curves:,} curves are too large to broadcast"
        )
    sampled = curves.where(
        deterministic_uniform("city_slug", "day") * n_curves < n_cells
    )
    rows = sampled.select("curve").collect()
    return np.unique(np.array([row.curve for row in rows]).reshape(-1, 24), axis=0)


def _with_cells(
    daily_curves: DataFrame, centroids: np.ndarray, first_days: np.ndarray, n_cells: int
) -> DataFrame:
    """Explode each day into its ``n_cells`` nearest cells among those with an earlier first day."""
    broadcast_cells = daily_curves.sparkSession.sparkContext.broadcast(
        (centroids, first_days)
    )
    batch_size = max(_TILE_ROWS**2 // max(len(centroids), 1), 1)

    def find_nearest_cells(curves: pd.Series, day_numbers: pd.Series) -> pd.Series:
        curves = np.stack(curves)
        day_numbers = day_numbers.to_numpy()
        cell_indices: list[np.ndarray] = []
        for start in range(0, len(curves), batch_size):
            batch = slice(start, start + batch_size)
            cell_indices += _find_nearest_indices(
                curves[batch], day_numbers[batch], *broadcast_cells.value, n_cells
            )
        return pd.Series(
            [indices.astype("int32") for indices in cell_indices], dtype=object
        )

    nearest_cells_udf = pandas_udf(find_nearest_cells, "array<int>")
    return daily_curves.withColumn(
        "cell", explode(nearest_cells_udf("curve", unix_date("day")))
    )


def _compare_in_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches per tile. Large cells are split along both sides."""

    def count_parts(df: DataFrame, name: str) -> DataFrame:
        # Safe to broadcast: one row per cell is smaller than the centroids, already size-checked.
        return broadcast(
            df.groupBy("cell").agg(ceil(count("*") / _TILE_ROWS).alias(name))
        )

    def assign_tiles(df: DataFrame, other_df: DataFrame) -> DataFrame:
        with_part_counts = df.join(count_parts(df, "n_own"), "cell").join(
            count_parts(other_df, "n_other"), "cell"
        )
        # Aliasing creates new attributes, so Spark can disambiguate the two sides of the cogroup.
        return with_part_counts.select(
            *(col(name).alias(name) for name in df.columns),
            pmod(xxhash64("city_slug", "day"), col("n_own")).alias("own_part"),
            explode(sequence(lit(0), col("n_other") - 1)).alias("other_part"),
        )

    return (
        assign_tiles(queries, candidates)
        .groupBy("cell", "own_part", "other_part")
        .cogroup(
            assign_tiles(candidates, queries).groupBy("cell", "other_part", "own_part")
        )
        .applyInPandas(
            lambda query_pdf, candidate_pdf: _find_best_matches(
                query_pdf, candidate_pdf, k
            ),
            _MATCH_SCHEMA,
        )
    )


def _find_nearest_indices(
    query_curves: np.ndarray,
    query_days: np.ndarray,
    candidate_curves: np.ndarray,
    candidate_days: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return, for each query, the indices of up to ``k`` nearest candidates from earlier days."""
    # Squared distance without the query's squared norm, which is constant within each row.
    scores = (candidate_curves**2).sum(axis=1) - 2 * query_curves @ candidate_curves.T
    scores[candidate_days >= query_days[:, None]] = np.inf
    top_indices = np.argpartition(scores, min(k, len(candidate_curves)) - 1, axis=1)[
        :, :k
    ]
    is_valid = np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
    return [row[mask] for row, mask in zip(top_indices, is_valid)]


def _find_best_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    query_curves = np.stack(queries["curve"])
    candidate_curves = np.stack(candidates["curve"])
    query_days, candidate_days = (
        pdf["day"].to_numpy("datetime64[D]") for pdf in (queries, candidates)
    )
    nearest_indices = _find_nearest_indices(
        query_curves, query_days, candidate_curves, candidate_days, k
    )
    query_idx = np.repeat(
        np.arange(len(queries)), [len(matches) for matches in nearest_indices]
    )
    match_idx = np.concatenate(nearest_indices)
    return pd.DataFrame(
        {
            "city_slug": queries["city_slug"].to_numpy()[query_idx],
            "day": queries["day"].to_numpy()[query_idx],
            "match_city": candidates["city_slug"].to_numpy()[match_idx],
            "match_day": candidates["day"].to_numpy()[match_idx],
            # Round so that equal distances tie regardless of floating-point summation order.
            "distance": np.linalg.norm(
                query_curves[query_idx] - candidate_curves[match_idx], axis=1
            ).round(10),
        }
    )
