"""Estimate city pollution levels, controlling for day effects, with a two-way fixed-effects model.

Given the day effects, a city's effect is just a mean, so city effects can be eliminated from the
normal equations, leaving one unknown per calendar day. Spark handles all work that scales with the
number of cities; the conjugate gradient solver only operates on vectors with one entry per day.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    inline,
    log1p,
    sort_array,
    struct,
)

from sensorlake.operators.timeline import compute_daily_means
from sensorlake.sources.storage import materialize

_RESIDUAL_TOLERANCE = 1e-13

MatVec = Callable[[np.ndarray], np.ndarray]


def estimate_adjusted_levels(readings: DataFrame) -> DataFrame:
    """Return each city's geometric mean of 1 + daily PM2.5, raw and adjusted for day effects."""
    cities = materialize(
        compute_daily_means(readings)
        .withColumn("y", log1p("pm2_5"))
        .groupBy("city_slug")
        .agg(collect_list(struct("day_no", "y")).alias("days"), avg("y").alias("mean"))
    )
    observations = cities.select("city_slug", "mean", inline("days"))
    daily_df = observations.groupBy("day_no").agg(
        count("*"), F.sum(col("y") - col("mean"))
    )
    days, counts, demeaned_sums = (
        np.array(sorted(daily_df.collect()), float).reshape(-1, 3).T
    )

    # Group cities observed on the same days so each iteration processes each pattern only once.
    day_patterns = materialize(
        cities.groupBy(sort_array("days.day_no").alias("days")).count()
    )
    effects = _solve_conjugate_gradient(
        lambda v: counts * v - _sum_city_means_by_day(day_patterns, days, v),
        demeaned_sums,
        counts,
    )

    # Small enough to broadcast: one row per calendar day, regardless of the number of cities.
    day_effects = pa.table({"day_no": days.astype("int32"), "effect": effects})
    return (
        observations.join(
            broadcast(readings.sparkSession.createDataFrame(day_effects)), "day_no"
        )
        .groupBy("city_slug")
        .agg(
            count("*").alias("n_days"),
            exp(avg("y")).alias("raw_level"),
            exp(avg(col("y") - col("effect"))).alias("adjusted_level"),
        )
    )


def _sum_city_means_by_day(
    day_patterns: DataFrame, days: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Average ``values`` over each city's observed days, then sum over each day's cities."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(days))
        for batch in batches:
            day_indices = np.searchsorted(days, batch["days"].flatten().to_numpy())
            lengths = batch["days"].value_lengths().to_numpy()
            means = (
                np.add.reduceat(values[day_indices], np.cumsum(lengths) - lengths)
                / lengths
            )
            np.add.at(
                total,
                day_indices,
                np.repeat(means * batch["count"].to_numpy(), lengths),
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = day_patterns.mapInArrow(
        compute_partial_sums, "slot long, value double"
    )
    result = np.zeros(len(days))
    for day_index, value in partial_sums.groupBy("slot").sum("value").collect():
        result[day_index] = value
    return result


def _solve_conjugate_gradient(
    matvec: MatVec, rhs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve a linear system by conjugate gradient, preconditioned by daily observation counts.

    Effects are only identified up to a constant within each connected component of days. This
    preconditioner keeps each component's observation-weighted mean effect at zero in every
    iteration, which makes the solution unique.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / counts
    error = residual @ direction
    for _ in range(10 * len(rhs) + 1):
        if error <= _RESIDUAL_TOLERANCE**2 * counts.sum():
            return solution
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        solution += step_size * direction
        residual -= step_size * matvec_result
        prev_error = error
        error = residual @ (residual / counts)
        direction = residual / counts + error / prev_error * direction
    raise ArithmeticError("the day effects did not converge")
