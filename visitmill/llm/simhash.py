"""64-bit SimHash fingerprints and two exact Hamming-distance neighbour searches.

Both searches expect distinct fingerprints. Exact duplicates therefore add no cost, and a fingerprint's neighbour
count is bounded by the size of the Hamming ball, however large its near-duplicate group is.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    when,
    xxhash64,
)

from visitmill.operators.joins import salted_join

BITS = 64
# Buckets with more fingerprints than this are split across tasks.
BUCKET_PART = 1024
# Pigeonhole keys are made long enough that, on average, at most this many unrelated fingerprints share a key.
BUCKET_LOAD = 64


def simhash(
    features: DataFrame, keys: Sequence[str], *extra_aggs: Column, width: int = 32
) -> DataFrame:
    """Group by ``keys`` and compute ``fingerprint``, the bitwise majority of the ``feature`` hashes by ``weight`` (ties give 0).

    The 64 counters of ``width`` bits each are packed into ``width`` longs, so the weights of one fingerprint
    must sum to less than 2^(width - 1). Any ``extra_aggs`` are computed in the same pass.
    """
    lane_mask = f"{sum(1 << bit for bit in range(0, BITS, width))}L"
    guard_bit = width - 2
    counters = [
        expr(f"sum((shiftright(feature, {bit}) & {lane_mask}) * weight) AS count_{bit}")
        for bit in range(width)
    ]
    # Adding this bias carries into a counter's guard bit if and only if the counter exceeds half the total weight.
    bias = expr(
        f"({2**guard_bit - 1} - shiftright(sum(weight), 1)) * {lane_mask} AS bias"
    )
    bit_exprs = [
        f"shiftleft(shiftright(count_{bit} + bias, {guard_bit}) & {lane_mask}, {bit})"
        for bit in range(width)
    ]
    fingerprints = (
        features.groupBy(*keys)
        .agg(*extra_aggs, bias, *counters)
        .withColumn("fingerprint", expr(" | ".join(bit_exprs)))
    )
    return fingerprints.drop("bias", *[f"count_{bit}" for bit in range(width)])


def multi_index_neighbours(
    fingerprints: DataFrame, max_distance: int, segments: int = 2
) -> DataFrame:
    """Return each pair (``a``, ``b``) of distinct fingerprints within Hamming distance ``max_distance`` exactly once.

    Such a pair differs by at most ``max_distance // segments`` bits in some segment. The Hamming ball of that
    radius is enumerated around each segment and used to probe an index of all segments. Probing only values
    up to the segment's own halves the probes, since the remaining pairs are found from the other side.
    """
    radius = max_distance // segments
    masks = _segment_masks(segments)
    table = _explode_table_keys(fingerprints, masks)
    flip_mask = explode(
        array(*[_to_long_array(_hamming_ball(mask, radius)) for mask in masks])[
            col("table")
        ]
    )
    flipped = table.withColumn("flip", flip_mask).withColumn(
        "probe", col("key").bitwiseXOR(col("flip"))
    )
    probes = flipped.filter(col("probe") <= col("key")).selectExpr(
        "table", "probe AS key", "a AS b", "flip"
    )
    candidates = _join_probes(table, probes)
    return _filter_by_hamming_distance(
        candidates.filter((col("flip") != 0) | (col("a") < col("b"))),
        masks,
        radius,
        max_distance,
    )


def pigeonhole_neighbours(
    fingerprints: DataFrame, max_distance: int, blocks: int | None = None
) -> DataFrame:
    """Return each pair (``a``, ``b``) of distinct fingerprints within Hamming distance ``max_distance`` exactly once.

    Such a pair agrees on at least ``blocks - max_distance`` blocks, so each combination of that many is a join key.
    More blocks give more and longer keys but the same pairs; the default depends on the number of fingerprints.
    """
    blocks = blocks or _choose_block_count(fingerprints.count(), max_distance)
    masks = [
        sum(subset)
        for subset in combinations(_segment_masks(blocks), blocks - max_distance)
    ]
    table = _explode_table_keys(fingerprints, masks)
    candidates = _join_probes(table, table.withColumnRenamed("a", "b"))
    return _filter_by_hamming_distance(
        candidates.filter(col("a") < col("b")), masks, 0, max_distance
    )


def _choose_block_count(count: int, max_distance: int) -> int:
    blocks = max_distance + 1
    while count > BUCKET_LOAD * 2 ** (BITS * (blocks - max_distance) / blocks):
        blocks += 1
    return blocks


def _segment_masks(count: int) -> list[int]:
    return [
        (1 << high) - (1 << low)
        for low, high in pairwise(BITS * i // count for i in range(count + 1))
    ]


def _hamming_ball(mask: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the bits set in ``mask``."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    return [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]


def _to_long_array(patterns: Sequence[int]) -> Column:
    """Convert bit patterns to a Spark array of signed longs."""
    return expr(
        f"array({', '.join(f'{bits - (bits >> 63 << 64)}L' for bits in patterns)})"
    )


def _explode_table_keys(fingerprints: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Emit one row per fingerprint ``a`` and hash ``table``, with the fingerprint's masked bits as ``key``."""
    entries = fingerprints.select(
        col("fingerprint").alias("a"),
        posexplode(_to_long_array(masks)).alias("table", "mask"),
    )
    return entries.select("table", col("a").bitwiseAND(col("mask")).alias("key"), "a")


def _join_probes(table: DataFrame, probes: DataFrame) -> DataFrame:
    """Force a sort-merge join instead of a broadcast, since both exploded sides are far larger than Spark estimates.

    Table and key are hashed into a single long join key, which Spark can sort without full row comparisons.
    """
    table, probes = (
        df.withColumn("key", xxhash64("table", "key")) for df in (table, probes)
    )
    return salted_join(
        table.hint("merge"), probes.drop("table"), ["key"], largest_part=BUCKET_PART
    )


def _filter_by_hamming_distance(
    candidates: DataFrame, masks: Sequence[int], radius: int, max_distance: int
) -> DataFrame:
    """Keep candidates within ``max_distance`` over all bits, deduplicating each pair to its first matching table."""
    diff_bits = col("a").bitwiseXOR(col("b"))
    table_matches = [
        bit_count(diff_bits.bitwiseAND(_to_long_array([mask])[0])) <= radius
        for mask in masks
    ]
    first_table = coalesce(
        *[
            when(is_match, table_index)
            for table_index, is_match in enumerate(table_matches)
        ]
    )
    return candidates.filter(
        (bit_count(diff_bits) <= max_distance) & (col("table") == first_table)
    ).select("a", "b")
