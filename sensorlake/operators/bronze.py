"""Bronze layer: all fetched values, typed and tagged with their source file."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline

from sensorlake import schemas
from sensorlake.config import CITY_ATTRIBUTES, POLLUTANTS
from sensorlake.functions.clock import parse_hour
from sensorlake.operators import snapshots


def flatten(parsed: DataFrame, pollutants: Mapping[str, str] = POLLUTANTS) -> DataFrame:
    """Explode each usable snapshot's hourly arrays into rows, padding shorter arrays with nulls.

    Stateless and shuffle-free, so it also works on streaming DataFrames.
    """
    source_fields = {"ts_utc": "time", **pollutants}
    zipped_arrays = arrays_zip(
        *(
            snapshots.hourly_array_or_empty(field).alias(column)
            for column, field in source_fields.items()
        )
    )
    metadata_cols = [
        f"snapshot.{name}" for name in ("city_slug", *CITY_ATTRIBUTES, "source")
    ]
    return (
        parsed.filter(snapshots.is_usable())
        .select(*metadata_cols, "fetched_at_utc", "filename", inline(zipped_arrays))
        .withColumn("ts_utc", parse_hour(col("ts_utc")))
        .select(*schemas.bronze(pollutants).names)
    )


def unpivot_pollutants(
    wide_df: DataFrame, pollutants: Iterable[str] = POLLUTANTS, keep_nulls: bool = False
) -> DataFrame:
    """Unpivot the pollutant columns into rows of ``pollutant`` and ``concentration``."""
    names = list(pollutants)
    # Unlike ``unpivot``, ``stack`` preserves the input partitioning.
    stack_args = ", ".join(f"'{name}', `{name}`" for name in names)
    stack_expr = expr(
        f"stack({len(names)}, {stack_args}) AS (pollutant, concentration)"
    )
    long_df = wide_df.select(*wide_df.drop(*names).columns, stack_expr)
    return long_df if keep_nulls else long_df.filter(col("concentration").isNotNull())
