"""Sketch-based approximate queries over the loaded visits."""

from pyspark.sql import DataFrame, SparkSession

from visitmill.operators import sketches
from visitmill.sources.dataset import read_visits
from visitmill.sources.scratch import new_scratch_folder, materialize


def approx_visitor_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct visitors per day, week, month and overall."""
    daily_sketches = sketches.daily_visitor_sketches(read_visits(spark, data_dir))
    return sketches.visitor_rollups(
        materialize(daily_sketches, new_scratch_folder(spark, "visitor_sketches"))
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of visit duration per day."""
    return sketches.duration_percentiles(read_visits(spark, data_dir))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter pages using bounded memory."""
    return sketches.heavy_hitter_pages(read_visits(spark, data_dir))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise visitor overlap among the top ten traffic sources."""
    return sketches.source_overlap(read_visits(spark, data_dir))
