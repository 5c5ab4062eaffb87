"""Join helpers: salting for hot keys, and Bloom filtering to avoid shuffling rows that cannot match."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from visitmill.operators.groups import SALT_BUCKETS

# Maximum number of keys to salt in a join; any key beyond this limit holds less than 0.2% of the rows.
MAX_HOT_KEYS = 500
# Hot key detection samples one in this many rows. It affects only a join's partitioning, never its result.
SAMPLE_STEP = 32
# Salt buckets are hashed to tasks and may collide, so they are made this many times smaller than a task's share.
PARTS_PER_TASK = 4
# Maximum Bloom filter size in 64-bit words, enough for about 20 million keys.
BLOOM_FILTER_WORDS = 1 << 21
# Maximum row count for broadcasting a narrow numeric table.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized numeric table unless it exceeds ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df``, without shuffling it, to the rows whose join key ``on`` may occur in ``keys``.

    The Bloom filter's size is bounded regardless of the number of keys. False positives are possible, so an
    exact join must follow. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 18), lit(BLOOM_FILTER_WORDS))
    one = lit(1).cast("long")
    bits = [
        call_function(
            "shiftleft", one, shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (0, 6, 12)
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    probed = df.withColumn("filter_word", word_index).join(
        broadcast(bloom_filter), "filter_word"
    )
    return probed.filter(mask.bitwiseAND(col("filter_bits")) == mask).select(
        *df.columns
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, grouped by their number of salt buckets (a power of two)."""

    by_parts: Mapping[int, list[int]]

    @classmethod
    def of(
        cls, df: DataFrame, on: Sequence[str], largest_part: float = math.inf
    ) -> HotKeys:
        """Sample ``df`` to find keys whose row count exceeds the average partition size or ``largest_part``."""
        counts = (
            df.select(xxhash64(*on).alias("key"))
            .sample(1 / SAMPLE_STEP, seed=0)
            .rollup("key")
            .count()
        )
        top_counts = (
            counts.filter(col("count") > 2)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        estimated_sizes = {
            key_hash: count * SAMPLE_STEP for key_hash, count in top_counts
        }
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        threshold = min(
            math.ceil(estimated_sizes.pop(None, 0) / num_partitions), largest_part
        )
        keys_by_bucket_count = defaultdict(list)
        for key_hash, size in estimated_sizes.items():
            if size > threshold:
                keys_by_bucket_count[
                    min(
                        2 ** math.ceil(math.log2(PARTS_PER_TASK * size / threshold)),
                        SALT_BUCKETS,
                    )
                ].append(key_hash)
        return cls(keys_by_bucket_count)

    def parts(self, on: Sequence[str]) -> Column:
        """Return the number of salt buckets for the key in the ``on`` columns, or 1 if it is not hot."""
        key_hash = xxhash64(*on)
        return coalesce(
            *[
                when(key_hash.isin(hashes), num_buckets)
                for num_buckets, hashes in self.by_parts.items()
            ],
            lit(1),
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner, left, semi or anti equi-join, salting hot keys in ``left`` and replicating them in ``right``.

        Rows are assigned to salt buckets by a hash of ``spread_by``, which defaults to all columns of ``left``.
        """
        if not self.by_parts:
            return left.join(right, list(on), how)
        num_buckets = self.parts(on)
        salted = left.withColumn(
            "key_part",
            pmod(xxhash64(*(spread_by or left.columns)), num_buckets).cast("int"),
        )
        replicated = right.withColumn(
            "key_part", explode(sequence(lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*on, "key_part"], how).drop("key_part")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    largest_part: float = math.inf,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join, salting the :class:`HotKeys` of ``left``. It is scanned twice, so it should be cheap or materialized."""
    return HotKeys.of(left, on, largest_part).join(left, right, on, how, spread_by)
