"""Per-group operations that stay parallel under data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Number of largest groups to salt in a join; any other group holds less than 1% of the rows.
MAX_HOT_GROUPS = 100
# Maximum number of salt buckets per hot group.
SALT_BUCKETS = 256
# Maximum number of tasks per input split when repartitioning a small input.
TASKS_PER_SPLIT = 8


def salt() -> Column:
    """Return a salt below ``SALT_BUCKETS`` based on the partition ID, so even identical rows can be spread out."""
    return spark_partition_id() % SALT_BUCKETS


def fingerprint(hashes: Column | str) -> Column:
    """Aggregate a multiset of row hashes into an order-independent checksum of 16 hex digits."""
    total = F.sum(
        (col(hashes) if isinstance(hashes, str) else hashes).cast("decimal(28,0)")
    )
    return lower(lpad(F.hex(xxhash64(total, count("*"))), 16, "0"))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``rank``.

    Spark pushes limits of up to 1000 down to the map side, so each map task shuffles
    at most ``limit`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    group: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to the materialized ``summaries`` (one row per group), salting the largest groups.

    ``size`` names the column of ``summaries`` that holds each group's row count. ``how`` is ``inner`` or ``left``.
    """
    key = xxhash64(*group)
    hot_groups = (
        summaries.orderBy(desc(size)).limit(MAX_HOT_GROUPS).select(key).collect()
    )
    is_hot = key.isin([key_hash for (key_hash,) in hot_groups])
    salted = df.withColumn("salt", when(is_hot, salt()).otherwise(0))
    replicated = summaries.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0)))
    )
    return salted.join(replicated, [*group, "salt"], how).drop("salt")


def repartition_if_few_splits(
    df: DataFrame, nonempty_fraction: float = 1.0
) -> DataFrame:
    """Repartition a scan with too few input splits, so an expensive downstream step can use idle cores.

    ``nonempty_fraction`` is the fraction of splits expected to contain rows after filtering. Large inputs
    have enough splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = math.ceil(df.rdd.getNumPartitions() * nonempty_fraction)
    return (
        df.repartition(min(cores, splits * TASKS_PER_SPLIT))
        if 0 < splits <= cores // 2
        else df
    )
