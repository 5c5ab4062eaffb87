"""Page view metrics. Hits are attributed to the start date of their visit, even if they occur after midnight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    flatten,
    get,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    size,
    split,
    substring_index,
    transform,
    try_subtract,
    when,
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
from visitmill.operators.groups import top_per_group
from visitmill.schema import PAGE_PATH, START

TOP_PAGES = 10
SECTION_DEPTH = 3
# Depth of the sections listed in the site's menu, such as /shop/bags.
MENU_DEPTH = 2
CHECKOUT = {
    "cart": "/cart",
    "address": "/checkout/address",
    "payment": "/checkout/payment",
    "done": "/checkout/done",
}


def count_hits(visits: DataFrame, **periods: Column) -> DataFrame:
    """Return the hit ``count`` per period and ``pagePath``; null paths form one group."""
    with_periods = visits.filter(visit.has_valid_start()).withColumns(periods)
    return (
        with_periods.select(*periods, explode(visit.page_paths()).alias(PAGE_PATH))
        .groupBy(*periods, PAGE_PATH)
        .count()
    )


def page_hits(visits: DataFrame) -> DataFrame:
    """Count hits per local day (``date``, as ``yyyyMMdd``) and page."""
    return count_hits(visits, date=local_day(START)).withColumn(
        "date", time_label("date", DAY)
    )


def rank_pages(
    counts: DataFrame, period_cols: Sequence[str], limit: int = TOP_PAGES
) -> DataFrame:
    """Return each period's top rows by ``count``, ranked from 1; ties are broken by ascending path, nulls first."""
    return top_per_group(counts, period_cols, [desc("count"), PAGE_PATH], limit)


def top_pages(visits: DataFrame, limit: int = TOP_PAGES) -> DataFrame:
    """Return the pages with the most hits for each local day."""
    return rank_pages(count_hits(visits, date=local_day(START)), ["date"], limit)


def weekly_page_movers(visits: DataFrame, limit: int = TOP_PAGES) -> DataFrame:
    """Return the pages with the largest week-over-week increase (``up``) and decrease (``down``) in hits.

    A week is included only if both it and the previous week have visits.
    """
    week = week_start(local_day(START))

    def with_previous_week(counts: DataFrame, *keys: str) -> DataFrame:
        shifted = counts.withColumn("shift", explode(lit([0, 7])))
        return shifted.groupBy(date_add("week", "shift").alias("week"), *keys).agg(
            F.sum(when(col("shift") == 0, col("count")).otherwise(0)).alias("hits"),
            F.sum(when(col("shift") == 7, col("count")).otherwise(0)).alias(
                "previous_hits"
            ),
        )

    weekly_visits = with_previous_week(
        visits.filter(visit.has_valid_start()).groupBy(week.alias("week")).count()
    )
    comparable_weeks = weekly_visits.filter(least("hits", "previous_hits") > 0).select(
        "week"
    )
    change = col("hits") - col("previous_hits")
    page_changes = (
        with_previous_week(
            count_hits(visits, week=week).filter(col(PAGE_PATH).isNotNull()), PAGE_PATH
        )
        .filter(change != 0)
        .join(broadcast(comparable_weeks), "week", "semi")
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
    )
    ranked = top_per_group(
        page_changes, ["week", "direction"], [F.abs(change).desc(), PAGE_PATH], limit
    )
    return ranked.select(
        "week", "direction", "rank", PAGE_PATH, "hits", "previous_hits"
    )


def deepest_section(path: Column, depth: int = SECTION_DEPTH) -> Column:
    """Truncate a path to its first ``depth`` non-empty segments, dropping the query and fragment, e.g. ``/shop/bags``."""
    base_path = substring_index(substring_index(path, "?", 1), "#", 1)
    normalized = concat(
        lit("/"),
        array_join(F.slice(array_remove(split(base_path, "/"), ""), 1, depth), "/"),
    )
    # Fast path: most paths have no empty segments and do not need to be split.
    is_normalized = (
        path.startswith("/") & ~path.contains("//") & ~base_path.endswith("/")
    )
    return when(is_normalized, substring_index(base_path, "/", depth + 1)).otherwise(
        normalized
    )


def _with_parents(sections: Column) -> Column:
    """Return a deduplicated array of the given sections and all their ancestors."""

    def path_prefixes(section: Column) -> Column:
        return array(
            lit("/"),
            *[
                substring_index(section, "/", depth + 2)
                for depth in range(SECTION_DEPTH)
            ],
        )

    return array_distinct(flatten(transform(array_distinct(sections), path_prefixes)))


def section_rollup(visits: DataFrame) -> DataFrame:
    """Roll up monthly hits and visits for ``/`` and each site section down to ``SECTION_DEPTH``.

    Sections are deduplicated within each visit's row, so counting visits needs no visit id and
    only partial aggregates are shuffled.
    """
    visit_sections = visits.filter(visit.has_valid_start()).select(
        month_start(local_day(START)).alias("month"),
        transform(
            array_compact(visit.page_paths()), lambda path: deepest_section(path)
        ).alias("deepest"),
    )
    combined_sections = concat("deepest", _with_parents(col("deepest")))
    is_hit = col("index") < col("hit_count")
    section_counts = (
        visit_sections.select(
            "month",
            size("deepest").alias("hit_count"),
            posexplode(combined_sections).alias("index", "own"),
        )
        .groupBy("month", "own")
        .agg(count_if(is_hit).alias("hits"), count_if(~is_hit).alias("visits"))
    )
    totals = (
        section_counts.withColumn("section", explode(_with_parents(array("own"))))
        .groupBy("month", "section")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(when(col("section") == col("own"), col("visits"))).alias("visits"),
        )
    )
    depth = regexp_count("section", lit("/[^/]"))
    return totals.select(
        month_label("month").alias("month"),
        "section",
        depth.alias("depth"),
        "hits",
        "visits",
    )


def page_engagement(visits: DataFrame) -> DataFrame:
    """Compute hits, visits, entrances, exits, bounces and mean dwell time (until the next hit) per page.

    Each visit's hit paths are concatenated with its distinct pages, so one aggregation counts both hits and visits.
    """
    index, times = col("index"), col("times")
    exploded = visits.select(
        col("hits.time").alias("times"),
        visit.is_bounce().alias("bounced"),
        concat(visit.page_paths(), visit.distinct_pages()).alias("paths"),
    ).select("times", "bounced", posexplode_outer("paths").alias("index", PAGE_PATH))
    dwell_ms = try_subtract(get(times, index + 1), get(times, index))
    return (
        exploded.filter(col(PAGE_PATH).isNotNull())
        .groupBy(PAGE_PATH)
        .agg(
            count_if(index < size(times)).alias("hits"),
            count_if(index >= size(times)).alias("visits"),
            count_if(index == 0).alias("entrances"),
            count_if(index == size(times) - 1).alias("exits"),
            count_if((index == 0) & col("bounced")).alias("bounces"),
            (avg(when(dwell_ms >= 0, dwell_ms)) / 1000).alias("mean_dwell_seconds"),
        )
    )


def funnel(visits: DataFrame, stages: dict[str, str] = CHECKOUT) -> DataFrame:
    """Count the visits that reach each of the ``stages`` in order, per day and device category.

    Each stage gets its own column. Other hits may occur between stages.
    """
    stage_paths = lit(list(stages.values()))
    stages_reached = aggregate(
        visit.page_paths(),
        lit(0),
        lambda acc, path: when(path == get(stage_paths, acc), acc + 1).otherwise(acc),
    )
    return (
        visits.filter(visit.has_valid_start())
        .select(
            local_day(START).alias("day"),
            col(visit.DIMENSIONS["category"]).alias("category"),
            stages_reached.alias("passed"),
        )
        .groupBy("day", "category")
        .agg(
            count("*").alias("visits"),
            *[
                count_if(col("passed") > index).alias(name)
                for index, name in enumerate(stages)
            ],
        )
    )
