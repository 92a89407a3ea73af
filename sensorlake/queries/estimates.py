"""Approximate queries that trade some accuracy for much lower compute cost."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.config import POLLUTANTS
from sensorlake.operators import similarity, sketches
from sensorlake.queries.common import AS_OF, measurements, output, readings
from sensorlake.sources.parquet import write_table


def approx_state_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Estimate percentiles of each pollutant, per state and for the whole network."""
    return sketches.estimate_state_percentiles(
        readings(spark, data_dir, now, POLLUTANTS)
    )


def approx_distinct_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per fetch day and use the sketches to estimate duplication in bronze."""
    daily_df = sketches.build_daily_sketches(measurements(spark, data_dir))
    return sketches.estimate_distinct_by_month(
        write_table(daily_df, output(spark, out_dir).path("sketches"))
    )


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cities estimated to account for at least 0.4% of bronze rows."""
    return sketches.find_heavy_hitters(measurements(spark, data_dir))


HEAVY_CITIES_SQL = """
SELECT city_slug, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM measurements GROUP BY city_slug QUALIFY est_rows >= 0.004 * n_total
"""


def approx_similar_days(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """For each city's latest complete day, find five similar earlier days from any city."""
    return similarity.find_similar_days(readings(spark, data_dir, now))
