"""Trend estimation and change point detection for each city's daily mean PM2.5."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pandas_udf, sort_array, struct

from sensorlake.config import TOLERANCE
from sensorlake.operators.timeline import compute_daily_means

_SLOPES_PER_BLOCK = 1 << 20

# Splits whose squared errors are within this tolerance are treated as ties.
_SPLIT_TOLERANCE = 1e-6

_SLOPE_FIELDS = {"slope_per_day": "double", "n_rising": "long", "n_falling": "long"}


def compute_trend_slopes(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute each city's Theil-Sen trend: the median slope over all pairs of valid days.

    A city's daily means are passed to a pandas UDF as one array, so the pairs are never
    materialized as rows.
    """
    result_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SLOPE_FIELDS.items()
    )
    slopes_udf = pandas_udf(_summarise_cities, result_schema)
    return (
        compute_daily_means(readings)
        .groupBy("city_slug")
        .agg(
            F.count("*").alias("n_days"),
            sort_array(collect_list(struct("day_no", "pm2_5"))).alias("days"),
        )
        .where(col("n_days") >= min_days)
        .withColumn("slopes", slopes_udf(col("days.day_no"), col("days.pm2_5")))
        .select("city_slug", "n_days", "slopes.*")
    )


def detect_level_shifts(readings: DataFrame, min_segment_days: int = 3) -> DataFrame:
    """Find the least-squares change point that splits each city's valid days into two segments."""
    city_window = Window.partitionBy("city_slug").orderBy("day")
    preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_before = col("n_before")
    n_after = col("n_days") - col("n_before")
    # The reduction in squared error from a split; the best split has the largest gain.
    gain = (
        n_before
        * n_after
        / col("n_days")
        * (col("mean_after") - col("mean_before")) ** 2
    )
    split = struct(col("day").alias("shift_day"), "mean_before", "mean_after")
    return (
        compute_daily_means(readings)
        .withColumns(
            {
                "n_before": F.count("*").over(preceding_window),
                "sum_before": F.sum("pm2_5").over(preceding_window),
                "n_days": F.count("*").over(full_window),
                "total": F.sum("pm2_5").over(full_window),
            }
        )
        .where((n_before >= min_segment_days) & (n_after >= min_segment_days))
        .withColumns(
            {
                "mean_before": col("sum_before") / n_before,
                "mean_after": (col("total") - col("sum_before")) / n_after,
            }
        )
        .withColumn("is_best", gain >= F.max(gain).over(full_window) - _SPLIT_TOLERANCE)
        .where("is_best")
        .groupBy("city_slug", "n_days")
        .agg(F.min(split).alias("split"))
        .select("city_slug", "n_days", "split.*")
    )


def _summarise_slopes(days: np.ndarray, values: np.ndarray) -> tuple[float, int, int]:
    """Return the median pairwise slope and the counts of positive and negative slopes.

    Slopes are computed in blocks to limit memory use.
    """
    block_size = max(_SLOPES_PER_BLOCK // len(days), 1)

    def iter_slope_blocks() -> Iterator[np.ndarray]:
        for start in range(0, len(days), block_size):
            dx, dy = (
                arr[start:] - arr[start : start + block_size, None]
                for arr in (days, values)
            )
            yield dy[dx > 0] / dx[dx > 0]

    n_pairs = len(days) * (len(days) - 1) // 2
    median_ranks = {(n_pairs - 1) // 2, n_pairs // 2}
    median = np.mean(
        [_quickselect(iter_slope_blocks, n_pairs, rank) for rank in median_ranks]
    )
    n_rising, n_falling = np.sum(
        [((s > TOLERANCE).sum(), (s < -TOLERANCE).sum()) for s in iter_slope_blocks()],
        0,
    )
    return median, n_rising, n_falling


def _quickselect(
    iter_blocks: Callable[[], Iterator[np.ndarray]], count: int, rank: int
) -> float:
    """Return the value at zero-based ``rank`` among ``count`` values streamed in blocks.

    The pivot is the weighted median of each block's value at the same quantile. This gives a close
    first estimate and bounds the number of passes at O(log count).
    """
    low, high = -np.inf, np.inf

    def iter_remaining() -> Iterator[np.ndarray]:
        return filter(
            len, (block[(low < block) & (block < high)] for block in iter_blocks())
        )

    while True:
        pivot_candidates = []
        for block in iter_remaining():
            block_rank = rank * len(block) // count
            pivot_candidates.append(
                (np.partition(block, block_rank)[block_rank], len(block))
            )
        pivots, weights = zip(*sorted(pivot_candidates))
        pivot = pivots[np.searchsorted(np.cumsum(weights), count / 2)]
        n_less, n_less_equal = np.sum(
            [((s < pivot).sum(), (s <= pivot).sum()) for s in iter_remaining()], 0
        )
        if rank < n_less:
            high, count = pivot, n_less
        elif rank >= n_less_equal:
            low, count, rank = pivot, count - n_less_equal, rank - n_less_equal
        else:
            return pivot


def _summarise_cities(day_lists: pd.Series, value_lists: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_summarise_slopes, day_lists, value_lists), columns=list(_SLOPE_FIELDS)
    )
