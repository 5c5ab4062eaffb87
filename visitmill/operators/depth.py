"""Click depth of each page, measured from the front page."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from visitmill.operators.joins import HotKeys
from visitmill.operators.navigation import count_links, iteration_session
from visitmill.schema import PAGE_PATH
from visitmill.sources.scratch import (
    reopen_in_session,
    materialize,
    materialize_and_count,
)

FRONT_PAGE = "/start"

# Number of BFS levels to accumulate before pruning the links to visited pages.
LEVELS_PER_CHECKPOINT = 4


def _expand_frontier(
    links: DataFrame, recent_levels: list[DataFrame], hot_sources: HotKeys
) -> DataFrame:
    """Return the pages linked from the last level that are not in ``recent_levels``, with their predecessor ``via``."""
    candidates = hot_sources.join(
        links, recent_levels[-1].select(col(PAGE_PATH).alias("via")), ["via"]
    ).withColumn("is_new", lit(True))
    visited = reduce(DataFrame.union, recent_levels).withColumn("is_new", lit(False))
    pages = (
        candidates.unionByName(visited)
        .groupBy(PAGE_PATH)
        .agg(F.min("via").alias("via"), F.min("is_new").alias("is_new"))
    )
    return pages.filter("is_new").drop("is_new")


def click_depth(visits: DataFrame, origin: str = FRONT_PAGE) -> DataFrame:
    """Compute each page's shortest-path distance from ``origin`` (``depth``) and its predecessor (``via``).

    Ties go to the lexicographically smallest predecessor, and both columns are null for unreachable pages.
    This is a breadth-first search without a depth limit. Joins on hub pages are salted, and links to visited
    pages are pruned periodically, so deep levels process only the few remaining links.
    """
    link_counts, num_links = materialize_and_count(count_links(visits))
    transitions = reopen_in_session(
        link_counts, iteration_session(visits.sparkSession, num_links)
    )
    links = transitions.filter(col("target").isNotNull()).selectExpr(
        "source AS via", f"target AS {PAGE_PATH}"
    )
    hot_sources = HotKeys.of(links, ["via"])
    hot_targets = HotKeys.of(links, [PAGE_PATH])
    start = transitions.filter(col("source") == origin).selectExpr(
        f"source AS {PAGE_PATH}", "cast(null AS string) AS via"
    )
    (frontier, frontier_size), levels, recent_levels = (
        materialize_and_count(start.distinct()),
        [],
        [],
    )
    while True:
        levels.append(frontier.withColumn("depth", lit(len(levels))))
        if not frontier_size:
            break
        recent_levels.append(frontier)
        if len(recent_levels) == LEVELS_PER_CHECKPOINT:
            links = materialize(
                hot_targets.join(
                    links,
                    reduce(DataFrame.union, recent_levels),
                    [PAGE_PATH],
                    "left_anti",
                )
            )
            recent_levels = [frontier]
        frontier, frontier_size = materialize_and_count(
            _expand_frontier(links, recent_levels, hot_sources)
        )
    pages = link_counts.select(col("source").alias(PAGE_PATH)).distinct()
    return pages.join(reduce(DataFrame.union, levels), PAGE_PATH, "left").select(
        PAGE_PATH, "depth", "via"
    )
