"""Queries that write the standard reports for the loaded visits and return the written rows."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from visitmill.jobs import reports, shaping
from visitmill.jobs.reports import ReportRun, Report
from visitmill.operators import referrals, traffic
from visitmill.plans.dates import REPORT_DATES
from visitmill.session import run_in_parallel
from visitmill.sources.dataset import read_visits
from visitmill.sources.flow_documents import read_documents
from visitmill.sources.scratch import new_scratch_folder


def _written(
    spark: SparkSession, data_dir: str, report: Report, day: date = REPORT_DATES.stop
) -> DataFrame:
    report_run = ReportRun(new_scratch_folder(spark, report.name), day)
    report_run.write(report, read_visits(spark, data_dir))
    return report_run.read(report)


def visits_per_hour(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATES.stop
) -> DataFrame:
    """Count visits per local hour on the given day."""
    return _written(spark, data_dir, reports.VISITS_PER_HOUR, day)


def visitors_per_hour(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATES.stop
) -> DataFrame:
    """Count distinct visitors per local hour on the given day."""
    return _written(spark, data_dir, reports.VISITORS_PER_HOUR, day)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by local hour of day across all days."""
    return _written(spark, data_dir, reports.HOUR_PROFILE)


def visits_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per local day and operating system."""
    return _written(spark, data_dir, reports.OPERATING_SYSTEMS)


def visits_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per local day and browser."""
    return _written(spark, data_dir, reports.BROWSERS)


def visits_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per local day and country."""
    return _written(spark, data_dir, reports.COUNTRIES)


def mean_visit_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean visit duration per local day, excluding bounces."""
    return _written(spark, data_dir, reports.DURATION)


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per local day and page."""
    return _written(spark, data_dir, reports.PAGE_HITS)


def chart_series(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATES.stop
) -> DataFrame:
    """Write the five line chart reports and read them back as typed time series."""
    report_run = ReportRun(new_scratch_folder(spark, "charts"), day)
    visits = read_visits(spark, data_dir)
    chart_reports = (
        *reports.DAILY_REPORTS,
        reports.OPERATING_SYSTEMS,
        reports.BROWSERS,
        reports.DURATION,
    )
    run_in_parallel(
        spark, [partial(report_run.write, report, visits) for report in chart_reports]
    )
    return shaping.build_chart_series(report_run)


def bar_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two bar chart reports and read them back as ordered, stacked segments."""
    report_run = ReportRun(new_scratch_folder(spark, "bar_charts"), REPORT_DATES.stop)
    visits = read_visits(spark, data_dir)
    run_in_parallel(
        spark,
        [
            partial(report_run.write, report, visits)
            for report in (reports.HOUR_PROFILE, reports.COUNTRIES)
        ],
    )
    return shaping.build_bar_segments(report_run)


def referral_flow(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATES.stop
) -> DataFrame:
    """Count a day's visits by source and landing page, grouping values outside each top five as "other"."""
    counts = referrals.count_referrals(
        traffic.filter_by_day(read_visits(spark, data_dir), day)
    )
    return referrals.flow_links(counts).drop("day")


def referral_nodes(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATES.stop
) -> DataFrame:
    """Write the referral flow document for the given day and return its nodes in order."""
    report_run = ReportRun(new_scratch_folder(spark, "referral_nodes"), day)
    report_run.write_flow(read_visits(spark, data_dir))
    nodes = report_run.read_flow().select(
        posexplode("nodes.name").alias("index", "name")
    )
    return nodes.select((col("index") + 1).alias("position"), "name")


def referral_flow_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the referral flow documents for all days and return their links."""
    output_dir = new_scratch_folder(spark, "referral_backfill")
    reports.backfill_referral_flow(read_visits(spark, data_dir), output_dir)
    return read_documents(output_dir).select("day", inline("links"))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sources and top five landing pages per day, with visit counts and ranks."""
    return referrals.rank_names(referrals.count_referrals(read_visits(spark, data_dir)))
