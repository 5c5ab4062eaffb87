"""Traffic and audience metrics over the full history of loaded visits."""

from pyspark.sql import DataFrame, SparkSession

from visitmill.config import DateRange
from visitmill.functions.clock import HOUR, MINUTE
from visitmill.operators import audience, facts, traffic
from visitmill.plans.dates import REPORT_DATES
from visitmill.sources.dataset import read_visits


def visit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per visit."""
    return facts.visit_facts(read_visits(spark, data_dir))


def hit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per hit."""
    return facts.hit_facts(read_visits(spark, data_dir))


def traffic_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and distinct visitors per local minute."""
    return traffic.traffic_per_period(read_visits(spark, data_dir), MINUTE)


def traffic_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and distinct visitors per local hour."""
    return traffic.traffic_per_period(read_visits(spark, data_dir), HOUR)


def mean_visit_seconds_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit duration per local hour, excluding bounces."""
    return traffic.mean_duration(read_visits(spark, data_dir), HOUR)


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily dashboard metrics: visits, visitors, new visitors, hits, bounce rate and mean duration."""
    return traffic.daily_overview(read_visits(spark, data_dir))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active visits and peak per-second concurrency for each minute."""
    return traffic.concurrent_visits(read_visits(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by comparing each hour with the same hour of the week in the previous four weeks."""
    return traffic.traffic_anomalies(read_visits(spark, data_dir))


def device_visits_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per local hour for each operating system and each browser."""
    return audience.device_visits_hourly(read_visits(spark, data_dir))


def country_day_matrix(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Pivot visit counts into one row per country and one column per day."""
    return audience.country_day_matrix(read_visits(spark, data_dir), dates.days())


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct operating systems, browsers, device categories and countries with first and last seen dates."""
    return audience.dimension_values(read_visits(spark, data_dir))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of visits, visitors, bounces and duration by month, country, device category and source."""
    return audience.audience_cube(read_visits(spark, data_dir))
