"""Ranking operators that avoid shuffling an entire table or skewed group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from sensorlake.sources.storage import materialize

# ``monotonically_increasing_id`` stores the row number in its lower bits and the partition ID in
# its upper bits.
_ROW_BITS = 33

Columns = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each map task before the shuffle (``WindowGroupLimit``), so a skewed
    group shuffles only ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def with_global_rank(df: DataFrame, order_by: Columns) -> DataFrame:
    """Add ``place``, the 1-based row number in a total ordering of the DataFrame.

    After a distributed sort, each partition's row numbers are offset by the cumulative size of
    the preceding partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", monotonically_increasing_id())
    )
    partition_id = shiftright("place", _ROW_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    local_idx = col("place").bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn("place", lit(list(offsets))[partition_id] + local_idx)
