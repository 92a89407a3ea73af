"""Rounding and statistics whose results don't depend on how the rows were partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    covar_pop,
    explode,
    shiftrightunsigned,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from sensorlake.config import TOLERANCE

# Doubles at or above this magnitude have no fractional part to round.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def round_half_away(expr: str, decimals: int = 0) -> Column:
    """Round a SQL expression half away from zero, detecting ties to within ``TOLERANCE``."""
    scaled = f"(abs({expr}) + {TOLERANCE}D) * 1e{decimals}"
    rounded = f"bigint(sign({expr})) * floor({scaled} + 0.5D)"
    return F.expr(
        f"if({scaled} < {_DOUBLE_INTEGER_THRESHOLD}D, {rounded} / 1e{decimals}, {expr})"
    )


def has_multiple_values(column: str) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike a zero-variance check."""
    return F.min(column) < F.max(column)


def pearson(a: str, b: str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    stddev_product = sqrt(var_pop(a) * var_pop(b))
    return when(
        has_multiple_values(a) & has_multiple_values(b),
        try_divide(covar_pop(a, b), stddev_product),
    )


def deterministic_uniform(*keys: str) -> Column:
    """Hash the key columns to a pseudorandom value in [0, 1) that is stable across runs."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst won't inline it into filters."""
    return explode(array(expr))
