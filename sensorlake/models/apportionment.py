"""Split readings into the contributions of a few pollution sources.

This is a non-negative matrix factorisation: each reading is taken for a sum of source profiles,
each with a strength of its own. It is fitted by alternating least squares. In each pass the tasks
solve for the strengths of all readings, and sum up the two small matrices that the profiles need.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, pandas_udf, struct

from sensorlake.config import POLLUTANTS, READING_KEY
from sensorlake.models.mixtures import filter_complete_readings
from sensorlake.session import create_small_dataframe
from sensorlake.sources.storage import materialize

# Each source, and the pollutants that mark it. The fit starts from these, so that a profile keeps
# its name from run to run, but it is free to move away from them.
SOURCE_MARKERS: Mapping[str, Sequence[str]] = {
    "traffic": ("no2", "co"),
    "dust": ("pm10",),
    "burning": ("pm2_5", "so2"),
    "photochemical": ("o3",),
}

# The fit ends when a pass lowers its cost by less than this share.
_MIN_GAIN = 0.005
_PRIOR_WEIGHT = 1e-3
_EPSILON = 1e-12


class Apportionment(NamedTuple):
    """Each reading's PM2.5 by source, and what each source emits at strength 1."""

    contributions: DataFrame
    profiles: DataFrame


def apportion(
    readings: DataFrame, markers: Mapping[str, Sequence[str]] = SOURCE_MARKERS
) -> Apportionment:
    """Learn the source profiles from all complete readings, and apply them to every reading.

    A reading's source columns and its ``unexplained`` rest add up to its PM2.5, and none is
    negative: sources that would exceed the reading are scaled down together. Pollutants that are
    missing or negative are left out of that reading's fit.
    """
    names = list(POLLUTANTS)
    readings = materialize(readings.select(*READING_KEY, *names))
    complete = filter_complete_readings(readings, names)
    # Each pollutant is measured in units of its mean, so that none outweighs the others.
    units = np.array([mean or 1.0 for mean in complete.agg(*map(avg, names)).first()])
    start = np.array(
        [[1.0 if n in marked else 0.1 for n in names] for marked in markers.values()]
    )
    profiles = _fit_profiles(complete.select(*names), units, start)
    emissions = profiles * units
    sources = list(markers)

    def contributions(values: pd.DataFrame) -> pd.DataFrame:
        found = estimate_source_strengths(values.to_numpy(float) / units, profiles)
        parts = found * emissions[:, names.index("pm2_5")]
        measured = values["pm2_5"].to_numpy()
        scale = np.minimum(measured / np.maximum(parts.sum(axis=1), _EPSILON), 1)
        return pd.DataFrame(parts * scale[:, None], columns=sources)

    solve = pandas_udf(
        contributions, ", ".join(f"{source} double" for source in sources)
    )
    by_source = (
        readings.withColumn("by_source", solve(struct(*names)))
        .select(*READING_KEY, "pm2_5", "by_source.*")
        .withColumn(
            "unexplained", greatest(col("pm2_5") - sum(map(col, sources)), lit(0))
        )
    )
    profile_table = create_small_dataframe(
        readings.sparkSession,
        [(source, *row) for source, row in zip(sources, emissions.tolist())],
        pa.schema({"source": pa.string(), **dict.fromkeys(names, pa.float64())}),
    )
    return Apportionment(by_source, profile_table)


def _fit_profiles(
    complete: DataFrame, units: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Profiles that add up to one each, fitted to every reading's mix of pollutants.

    Any profiles that enclose the mixes explain them equally well. A weak pull towards the mean mix
    picks the tightest of these, and so keeps the result from depending on the start.
    """
    profiles = start / start.sum(axis=1, keepdims=True)
    last_cost = np.inf
    sources = slice(len(start))
    pollutants = slice(len(start), -1)
    while (moments := _compute_moments(complete, units, profiles)) is not None:
        among = moments[sources, sources]
        across = moments[sources, pollutants]
        mean_mix = moments[-1, pollutants]
        explained = (profiles * (2 * across - among @ profiles)).sum()
        pull = _PRIOR_WEIGHT * ((profiles - mean_mix) ** 2).sum()
        cost = moments[pollutants, pollutants].trace() - explained + pull
        if cost >= last_cost * (1 - _MIN_GAIN) - _EPSILON:
            break
        root = np.linalg.cholesky(among + _PRIOR_WEIGHT * np.eye(len(start)))
        targets = np.linalg.solve(root, across + _PRIOR_WEIGHT * mean_mix)
        solved = _solve_nnls(targets.T, root).T + _EPSILON
        profiles = solved / solved.sum(axis=1, keepdims=True)
        last_cost = cost
    return profiles


def _compute_moments(
    complete: DataFrame, units: np.ndarray, profiles: np.ndarray
) -> np.ndarray | None:
    """The mean products among a reading's strengths, its mix and a one; None without readings."""
    size = sum(profiles.shape) + 1

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            values = batch.to_numpy(float) / units
            values = values[values.any(axis=1)]
            mixes = values / values.sum(axis=1, keepdims=True)
            terms = np.column_stack(
                [estimate_source_strengths(mixes, profiles), mixes, np.ones(len(mixes))]
            )
            total += terms.T @ terms
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    parts = complete.mapInPandas(partial_sums, "cell long, value double")
    sums = [value for _, value in sorted(parts.groupBy("cell").sum("value").collect())]
    return np.reshape(sums, (size, size)) / sums[-1] if any(sums) else None


def estimate_source_strengths(values: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Each row's non-negative strengths, from those of its values that are present and sound."""
    sound = values >= 0
    patterns = sound @ (1 << np.arange(values.shape[1]))
    result = np.zeros((len(values), len(profiles)))
    for pattern in np.unique(patterns):
        rows = np.flatnonzero(patterns == pattern)
        columns = sound[rows[0]]
        result[rows] = _solve_nnls(values[rows][:, columns], profiles[:, columns])
    return result


def _solve_nnls(targets: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Exact non-negative least squares for each row: with few sources, every subset is tried."""
    result = np.zeros((len(targets), len(basis)))
    least_error = (targets**2).sum(axis=1)
    for size in range(1, len(basis) + 1):
        for subset in map(list, combinations(range(len(basis)), size)):
            trial = np.zeros_like(result)
            trial[:, subset] = targets @ np.linalg.pinv(basis[subset])
            error = ((targets - trial @ basis) ** 2).sum(axis=1)
            better = (trial >= 0).all(axis=1) & (error < least_error - _EPSILON)
            result[better], least_error[better] = trial[better], error[better]
    return result
