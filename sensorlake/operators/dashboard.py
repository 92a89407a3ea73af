"""Build render-ready datasets for each dashboard component.

Arrays are collected per city over the trend period, so each has at most 169 elements.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    lit,
    map_from_entries,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from sensorlake.functions.air_index import CATEGORIES, UNKNOWN, pm25_category
from sensorlake.functions.clock import epoch_micros, time_literal, time_text
from sensorlake.functions.display import age_label, format_local_time
from sensorlake.functions.numeric import round_half_away
from sensorlake.operators import gold
from sensorlake.operators.ranking import with_global_rank

SPARKLINE_WIDTH = 100.0
SPARKLINE_HEIGHT = 30.0
PALETTE_SIZE = 6


def with_colour(df: DataFrame, colours: DataFrame) -> DataFrame:
    """Add the ``colour`` for each row's category, falling back to the ``Unknown`` colour."""
    colour_map = (
        colours.filter(col("category").isin(*CATEGORIES, UNKNOWN))
        .agg(map_from_entries(collect_set(struct("category", "colour"))))
        .scalar()
    )
    colour = coalesce(col("colour")[col("category")], col("colour")[UNKNOWN])
    return df.withColumn("colour", colour_map).withColumn("colour", colour)


def build_headline(latest: DataFrame, colours: DataFrame) -> DataFrame:
    """Return the highest-index city and the last update time, or no rows if ``latest`` is empty."""
    display_cols = ["city_slug", "city_name", "naqi_pm25", "category"]
    summary = latest.agg(
        F.min(struct(-col("naqi_pm25"), *display_cols)).alias("worst"),
        count("*").alias("n_cities"),
        F.max("ts_utc").alias("last_update"),
    ).filter(col("n_cities") > 0)
    return with_colour(
        summary.select("worst.*", "n_cities", "last_update"), colours
    ).select(
        *display_cols,
        "colour",
        "n_cities",
        "last_update",
        format_local_time(col("last_update")).alias("last_update_local"),
    )


def build_city_cards(
    readings: DataFrame, colours: DataFrame, now: datetime
) -> DataFrame:
    """Return each city's latest reading and index series (empty if it has no recent readings)."""
    point = when(gold.is_in_trend_window(now), struct("ts_utc", gold.rounded_index()))
    city_summaries = readings.groupBy("city_slug").agg(
        max_by(struct("city_name", "state", "ts_utc", "pm2_5"), "ts_utc").alias(
            "newest"
        ),
        sort_array(collect_list(point))["naqi_pm25"].alias("series"),
    )
    cards = city_summaries.select("city_slug", "newest.*", "series").withColumn(
        "category", pm25_category()
    )
    return with_colour(cards, colours).select(
        "city_slug",
        "city_name",
        "state",
        "ts_utc",
        gold.shown("pm2_5"),
        gold.rounded_index(),
        "category",
        "colour",
        "series",
    )


def build_sparklines(trend: DataFrame) -> DataFrame:
    """Scale each city's trend to sparkline coordinates; y increases downwards, as in SVG."""
    city_window = Window.partitionBy("city_slug").orderBy("ts_utc")
    full_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    low = F.min("naqi_pm25").over(full_window)
    high = F.max("naqi_pm25").over(full_window)
    position = row_number().over(city_window) - 1
    max_position = count("*").over(full_window) - 1
    height = (
        SPARKLINE_HEIGHT * (col("naqi_pm25") - low) / greatest(high - low, lit(1.0))
    )
    points = trend.withColumns(
        {
            "x": try_divide(SPARKLINE_WIDTH * position, max_position),
            "y": SPARKLINE_HEIGHT - height,
        }
    )
    rounded_coords = [round_half_away(axis, 1).alias(axis) for axis in ("x", "y")]
    return points.select("city_slug", "ts_utc", *rounded_coords)


def build_trend_series(trend: DataFrame) -> DataFrame:
    """Build one trend chart dataset per city, with a label, palette slot and ordered points."""
    point = struct(time_text(col("ts_utc")).alias("x"), col("naqi_pm25").alias("y"))
    datasets = trend.groupBy("city_slug").agg(
        min_by("city_name", "ts_utc").alias("label"),
        sort_array(collect_list(point)).alias("points"),
    )
    slot = ((col("place") - 1) % PALETTE_SIZE).cast("int").alias("palette_slot")
    return with_global_rank(datasets, ["city_slug"]).select(
        "city_slug", "label", slot, "points"
    )


def compute_freshness(readings: DataFrame, viewed_at: datetime) -> DataFrame:
    """Compute the age of each city's latest reading at ``viewed_at``, in minutes and as a label."""
    age_micros = epoch_micros(time_literal(viewed_at)) - epoch_micros(col("latest_ts"))
    return (
        readings.groupBy("city_slug")
        .agg(F.max("ts_utc").alias("latest_ts"))
        .withColumn("age_minutes", floor(age_micros / 60e6 + 0.5))
        .withColumn("age_label", age_label(col("age_minutes")))
    )
