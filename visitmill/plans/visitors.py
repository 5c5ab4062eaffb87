"""Visitor behavior and attribution queries over the loaded visits."""

from pyspark.sql import DataFrame, SparkSession

from visitmill.operators import attribution, visitors
from visitmill.sources.dataset import read_visits


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lifetime summary per visitor."""
    return visitors.visitor_profiles(read_visits(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return visitors.weekly_retention(read_visits(spark, data_dir))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-day, 7-day and 28-day active visitor counts for every day."""
    return visitors.rolling_active_visitors(read_visits(spark, data_dir))


def stitch_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each visitor's visits into continuous sessions."""
    return visitors.stitch_visits(read_visits(spark, data_dir))


def heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with five or more visits in a day, which suggests a bot or a shared ID."""
    return visitors.heavy_visitors(read_visits(spark, data_dir))


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute completed checkouts to sources using first-touch, last-touch and linear models."""
    return attribution.conversion_attribution(read_visits(spark, data_dir))


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of completed checkouts that would be lost by removing each top source."""
    return attribution.source_removal_effect(read_visits(spark, data_dir))
