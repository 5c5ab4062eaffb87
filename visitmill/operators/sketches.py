"""Approximate aggregations using fixed-size, mergeable sketches. Only sketches are shuffled, never the ids.

Each scan task builds its own sketches. They are merged in two stages, first by ``salt``, so that no
single task has to merge them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from visitmill.functions import visit
from visitmill.functions.clock import (
    DAY,
    local_day,
    week_start,
    month_label,
    month_start,
    time_label,
)
from visitmill.operators.groups import salt
from visitmill.schema import PAGE_PATH, START, VISITOR_ID

# 2^16 registers (32 KB) and 2^16 hashes (512 KB) both give a standard error of 0.4%.
HLL_PRECISION = 16
THETA_PRECISION = 16
# The rank error of a percentile is at most 1 / PERCENTILE_ACCURACY of the day's visits.
PERCENTILE_ACCURACY = 1000
# Enough counters to keep the error of a page's estimate below 0.04% of all hits.
PAGE_COUNTERS = 10_000


def _visitor_hash() -> Column:
    """Hash the visitor id so that empty strings, which sketches ignore, are still counted."""
    return xxhash64(VISITOR_ID)


def daily_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of visitors per local ``day``."""
    valid_visits = visits.filter(visit.has_visitor_and_start()).select(
        VISITOR_ID, local_day(START).alias("day")
    )
    return (
        valid_visits.withColumn("salt", salt())
        .groupBy("day", "salt")
        .agg(hll_sketch_agg(_visitor_hash(), HLL_PRECISION).alias("sketch"))
        .groupBy("day")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def visitor_rollups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per day, week, month and overall, using only the daily sketches."""
    labels = {
        "day": time_label("day", DAY),
        "week": time_label(week_start("day"), DAY),
        "month": month_label("day"),
        "all": lit("all"),
    }
    periods = sketches.withColumns(labels).unpivot(
        "sketch", list(labels), "grain", "period"
    )
    return periods.groupBy("grain", "period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    )


def duration_percentiles(
    visits: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the daily count and approximate duration percentiles of non-bounce visits."""
    durations = visits.filter(visit.has_valid_start()).select(
        local_day(START).alias("day"), visit.engaged_ms().alias("ms")
    )
    estimates = percentile_approx(
        "ms", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    columns = [
        estimates[index].alias(f"p{percentile}_ms")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        durations.filter(col("ms").isNotNull())
        .groupBy("day")
        .agg(count("*").alias("visits"), *columns)
    )


def heavy_hitter_pages(visits: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the pages with at least ``min_share`` of each month's hits, as estimated by a frequent-items sketch.

    With the default threshold, every page with at least 0.2% of the hits is reported, and none with less than 0.1%.
    """
    with_month = visits.filter(visit.has_valid_start()).withColumn(
        "month", month_start(local_day(START))
    )
    hits = with_month.select(
        "month", explode(visit.page_paths()).alias(PAGE_PATH)
    ).filter(col(PAGE_PATH).isNotNull())
    # Upper bound on the number of pages that can reach min_share.
    max_pages = int(2 / min_share)
    max_items_tracked = lit(max(PAGE_COUNTERS, max_pages))
    sketch = call_function("approx_top_k_accumulate", col(PAGE_PATH), max_items_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_k = call_function("approx_top_k_estimate", merged, lit(max_pages))
    return (
        hits.withColumn("salt", salt())
        .groupBy("month", "salt")
        .agg(sketch.alias("sketch"), count("*").alias("hits"))
        .groupBy("month")
        .agg(top_k.alias("leaders"), F.sum("hits").alias("total_hits"))
        .select(
            month_label("month").alias("month"),
            inline("leaders").alias(PAGE_PATH, "hits"),
            "total_hits",
        )
        .filter(col("hits") >= min_share * col("total_hits"))
    )


def source_overlap(visits: DataFrame, num_sources: int = 10) -> DataFrame:
    """Estimate the visitors in the union (``reach``) and intersection (``shared``) of each pair of top sources."""
    visitor_sources = visits.select(VISITOR_ID, "trafficSource.source").dropna()
    top_sources = (
        visitor_sources.groupBy("source")
        .count()
        .orderBy(desc("count"), "source")
        .limit(num_sources)
    )
    sketches = (
        visitor_sources.join(broadcast(top_sources), "source", "semi")
        .withColumn("salt", salt())
        .groupBy("source", "salt")
        .agg(theta_sketch_agg(_visitor_hash(), THETA_PRECISION).alias("sketch"))
        .groupBy("source")
        .agg(theta_union_agg("sketch", THETA_PRECISION).alias("sketch"))
    )
    pairs = (
        sketches.agg(sort_array(collect_list(struct("source", "sketch"))).alias("all"))
        .select("all", posexplode("all").alias("index", "a"))
        .select("a", explode(F.slice("all", col("index") + 2, num_sources)).alias("b"))
    )
    reach = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", THETA_PRECISION))
    shared = theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch"))
    return pairs.select(
        col("a.source").alias("source_a"),
        col("b.source").alias("source_b"),
        reach.alias("reach"),
        least(shared, reach).alias("shared"),
    )
