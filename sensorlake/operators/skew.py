"""Join helpers for low-cardinality or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Count a lookup table and mark it for broadcast if small. Larger tables use a shuffle join."""
    return broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_group_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates when group sizes may be heavily skewed.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle, so
    ``totals`` is rebalanced to add one.
    """
    return df.join(totals.hint("rebalance"), list(keys), how)


def salted_join(
    other_df: DataFrame,
    skewed_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    part_rows: int,
) -> DataFrame:
    """Inner join with salting, limiting a task to about ``part_rows`` rows per ``skewed_df`` key.

    Rows with a hot key are spread across salt buckets by a hash of ``salt_by``, and matching rows
    of ``other_df`` are replicated to every bucket. Adaptive query execution only handles skew when
    a partition's input is large; it cannot detect that a small input will produce a large output.
    """
    hot_keys = (
        skewed_df.groupBy(*keys)
        .agg(ceil(count("*") / part_rows).alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    n_parts = coalesce("n_parts", lit(1))
    salted = skewed_df.join(hot_keys, list(keys), "left").withColumn(
        "part", pmod(xxhash64(salt_by), n_parts)
    )
    replicated = other_df.join(hot_keys, list(keys), "left").withColumn(
        "part", explode(sequence(lit(0).cast("long"), n_parts - 1))
    )
    # Force a sort-merge join: size estimates ignore exploded rows and could trigger a broadcast.
    joined = replicated.drop("n_parts").join(
        salted.drop("n_parts").hint("merge"), [*keys, "part"]
    )
    return joined.drop("part")


def with_chunks(
    df: DataFrame, keys: Sequence[str], split_by: str, chunk_rows: int
) -> DataFrame:
    """Split each multi-row group into ``n_chunks`` chunks of up to about ``chunk_rows`` rows.

    A row's ``chunk`` is assigned by a hash of ``split_by``. Single-row groups are dropped because
    they have no pairs to compare.
    """
    group_sizes = df.groupBy(*keys).count().filter(col("count") > 1)
    chunk_counts = group_sizes.select(
        *keys, ceil(col("count") / chunk_rows).cast("int").alias("n_chunks")
    )
    chunk = pmod(xxhash64(split_by), col("n_chunks")).cast("int")
    return join_group_totals(df, chunk_counts, keys).withColumn("chunk", chunk)
