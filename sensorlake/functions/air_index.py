"""The PM2.5 air-quality index and its categories, for the DataFrame API and Spark SQL.

Both forms are generated from one breakpoint table to keep them consistent. Arguments are SQL
expressions, usually just a column name.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr


class Band(NamedTuple):
    """An index category and its upper breakpoint. Each band starts where the previous one ends."""

    category: str
    concentration: int
    index_value: int


# India's national PM2.5 index breakpoints: category, upper concentration bound (µg/m³) and
# index at that bound. The last band is open-ended and extrapolates linearly past its breakpoint.
PM25_SCALE = (
    Band("Good", 30, 50),
    Band("Satisfactory", 60, 100),
    Band("Moderate", 90, 200),
    Band("Poor", 120, 300),
    Band("Very Poor", 250, 400),
    Band("Severe", 380, 500),
)

# Concentrations are capped at this value, giving a maximum index of about 592.
PM25_SATURATION = 500

UNKNOWN = "Unknown"
CATEGORIES = tuple(band.category for band in PM25_SCALE)

# Inclusive PM2.5 upper bound per category.
PM25_LIMIT = {band.category: band.concentration for band in PM25_SCALE[:-1]}


def _band_case_sql(
    value: str, upper_bounds: Sequence[int], results: Sequence[str], if_null: str
) -> str:
    """Build a CASE over inclusive upper bounds; values above all bounds get the last result."""
    when_clauses = " ".join(
        f"WHEN ({value}) <= {bound} THEN {result}"
        for bound, result in zip(upper_bounds, results)
    )
    return f"CASE {when_clauses} WHEN ({value}) > {upper_bounds[-1]} THEN {results[-1]} ELSE {if_null} END"


def pm25_index_sql(concentration: str = "pm2_5") -> str:
    """Return :func:`pm25_index` as a SQL string, for use inside a larger expression."""
    capped = f"least({concentration}, {PM25_SATURATION}D)"
    interpolations = [
        f"{lower.index_value}D + ({capped} - {lower.concentration}D)"
        f" * {upper.index_value - lower.index_value}D / {upper.concentration - lower.concentration}D"
        for lower, upper in zip((Band(UNKNOWN, 0, 0), *PM25_SCALE), PM25_SCALE)
    ]
    return _band_case_sql(
        concentration, list(PM25_LIMIT.values()), interpolations, "NULL"
    )


def _category_sql(value: str, upper_bounds: Sequence[int]) -> str:
    return _band_case_sql(
        value, upper_bounds, [f"'{name}'" for name in CATEGORIES], f"'{UNKNOWN}'"
    )


def pm25_index(concentration: str = "pm2_5") -> Column:
    """Return the unrounded index for a PM2.5 concentration, or null for null input."""
    return expr(pm25_index_sql(concentration))


def pm25_category(concentration: str = "pm2_5") -> Column:
    """Return the category of an unrounded PM2.5 concentration, or ``Unknown`` for null input."""
    return expr(_category_sql(concentration, list(PM25_LIMIT.values())))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``naqi_pm25(concentration)`` and ``naqi_category(index)`` in the session.

    They are SQL functions, which Spark inlines into the calling query.
    """
    index_bounds = [band.index_value for band in PM25_SCALE[:-1]]
    for name, return_type, body in (
        ("naqi_pm25", "DOUBLE", pm25_index_sql("x")),
        ("naqi_category", "STRING", _category_sql("x", index_bounds)),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x DOUBLE)"
            f" RETURNS {return_type} RETURN {body}"
        )
