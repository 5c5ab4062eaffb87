"""Page and navigation queries over the loaded visits."""

from pyspark.sql import DataFrame, SparkSession

from visitmill.operators import (
    communities,
    depth,
    importance,
    navigation,
    pages,
    patterns,
)
from visitmill.sources.dataset import read_visits


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by hit count for each local day."""
    return pages.top_pages(read_visits(spark, data_dir))


def weekly_page_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest week-over-week increases and the ten largest decreases in page hits for each week."""
    return pages.weekly_page_movers(read_visits(spark, data_dir))


def section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly hits and visits by URL path prefix, up to three levels deep."""
    return pages.section_rollup(read_visits(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits, visits, entrances, exits, bounces and dwell time per page."""
    return pages.page_engagement(read_visits(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits that reach each checkout step in order, per day and device category."""
    return pages.funnel(read_visits(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each page to each other page."""
    return navigation.page_transitions(read_visits(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page in the transition graph."""
    return importance.page_importance(read_visits(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from the home page to each page in the transition graph."""
    return depth.click_depth(read_visits(spark, data_dir))


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page communities in the transition graph and return them alongside the site's menu sections."""
    return communities.page_communities(read_visits(spark, data_dir))


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page pairs that frequently co-occur in a visit, with their lift."""
    return patterns.pages_viewed_together(read_visits(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequential patterns of two to four pages within visits."""
    return patterns.frequent_page_sequences(read_visits(spark, data_dir))
