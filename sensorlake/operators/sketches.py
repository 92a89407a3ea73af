"""Network-wide statistics from mergeable sketches that each task builds independently."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
)

from sensorlake.config import POLLUTANTS, READING_KEY
from sensorlake.functions.clock import format_month, utc_day
from sensorlake.operators.analysis import ALL, PERCENTILES

# 2**14 registers: 8 KB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size retains about 25 KB of values, with a rank error of at most 0.3%.
_KLL_SIZE = 1000


def estimate_state_percentiles(
    readings: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Estimate each pollutant's percentiles per state, and overall by merging the state sketches."""
    state_sketches = readings.groupBy("state").agg(
        *(kll_sketch_agg_double(name, _KLL_SIZE).alias(name) for name in pollutants)
    )
    is_total = col("level") == "total"
    percentiles = kll_sketch_get_quantile_double(
        "sketch", lit(list(PERCENTILES.values()))
    )
    return (
        state_sketches.unpivot("state", list(pollutants), "pollutant", "sketch")
        .groupingSets([["state", "pollutant"], ["pollutant"]], "state", "pollutant")
        .agg(
            when(grouping("state") == 1, "total").otherwise("state").alias("level"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .filter(col("n_values") > 0)
        .select(
            "level",
            when(is_total, ALL).otherwise(col("state")).alias("state"),
            "pollutant",
            "n_values",
            *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def build_daily_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of city-hours and cities per fetch day."""
    return (
        bronze.filter(col("ts_utc").isNotNull())
        .groupBy(utc_day("fetched_at_utc").alias("fetch_day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64(*READING_KEY), _HLL_BITS).alias("city_hours"),
            hll_sketch_agg(xxhash64("city_slug"), _HLL_BITS).alias("cities"),
        )
    )


def estimate_distinct_by_month(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_sketches` output into monthly and overall distinct count estimates."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"est_{name}")
        for name in ("city_hours", "cities")
    ]
    return (
        sketches.withColumn("period", format_month(col("fetch_day")))
        .rollup("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
        .fillna({"period": ALL})
    )


def find_heavy_hitters(bronze: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the cities that account for at least ``min_share`` of all bronze rows.

    Partial counts per city are cheap enough that no sketch is needed, so the results are exact.
    """
    return (
        bronze.groupBy("city_slug")
        .agg(count("*").alias("est_rows"))
        .withColumn("n_total", bronze.agg(count("*")).scalar())
        .filter(col("est_rows") >= min_share * col("n_total"))
    )
