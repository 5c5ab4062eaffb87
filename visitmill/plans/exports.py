"""Queries that run batch jobs on the export files and reports archived in the data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lit, substr
from pyspark.sql.types import StructType

from visitmill.config import DateRange, JobConfig
from visitmill.functions import visit
from visitmill.functions.clock import DAY, time_label
from visitmill.jobs import (
    analyses,
    comparison,
    incremental,
    reports,
    restating,
    rewriting,
    shaping,
)
from visitmill.jobs.reports import ReportRun, Report
from visitmill.operators import audits, shapes
from visitmill.operators.groups import repartition_if_few_splits
from visitmill.operators.parsing import valid_page_records
from visitmill.plans.dates import REPORT_DATES, TRAFFIC_EXPORT_DATES
from visitmill.schema import PAGE_PATH, START, VISITOR_ID
from visitmill.sources.dataset import export_archive_path, read_table, read_visits
from visitmill.sources.exports import is_delivered, file_name_in_range, read_exports
from visitmill.sources.flow_documents import FLOW_REPORT, document_name
from visitmill.sources.scratch import new_scratch_folder

_OUT = "out"


def _generate_reports(
    spark: SparkSession, data_dir: str, dates: DateRange, daily: bool, monthly: bool
) -> ReportRun:
    config = JobConfig(dates, daily, monthly, export_archive_path(data_dir))
    return reports.run_reports(config, new_scratch_folder(spark, "reports") / _OUT)


def _union_reports(
    report_run: ReportRun, written_reports: Sequence[Report], schema: str
) -> DataFrame:
    """Read and union reports in long format (``report``, ``time``, optional ``label``, ``value``), cast to ``schema``."""

    def read_long_format(report: Report) -> DataFrame:
        df = report_run.read(report)
        column_names = (
            ("time", "label", "value") if len(df.columns) == 3 else ("time", "value")
        )
        return (
            df.toDF(*column_names)
            .withColumn("report", lit(report.name))
            .to(StructType.fromDDL(schema))
        )

    return reduce(DataFrame.union, map(read_long_format, written_reports))


def run_reports(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Write all nine reports for the exports in a date range and return their names, paths and row counts."""
    report_run = _generate_reports(spark, data_dir, dates, daily=True, monthly=True)
    outputs = [
        (report.name, report_run.folder_name(report), report_run.read(report))
        for report in reports.DAILY_REPORTS + reports.MONTHLY_REPORTS
    ]
    outputs.append((FLOW_REPORT, document_name(dates.stop), report_run.read_flow()))
    summaries = [
        df.agg(
            lit(name).alias("report"),
            lit(f"{_OUT}/{path}").alias("path"),
            count("*").alias("row_count"),
        )
        for name, path, df in outputs
    ]
    return reduce(DataFrame.union, summaries)


def daily_reports(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Write the stop date's hourly visits, hourly visitors and referral flow, and return all their rows."""
    report_run = _generate_reports(spark, data_dir, dates, daily=True, monthly=False)
    hourly_counts = _union_reports(
        report_run,
        reports.DAILY_REPORTS,
        "report string, time string, source string, target string, value bigint",
    )
    links = report_run.read_flow().select(
        lit(FLOW_REPORT).alias("report"), inline("links")
    )
    return hourly_counts.unionByName(links, allowMissingColumns=True)


def monthly_reports(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Write the hour-of-day, OS, browser, country, duration and page reports, and return their rows."""
    report_run = _generate_reports(spark, data_dir, dates, daily=False, monthly=True)
    return _union_reports(
        report_run,
        reports.MONTHLY_REPORTS,
        "report string, time string, label string, value double",
    )


def traffic_range_exports(
    spark: SparkSession, data_dir: str, dates: DateRange = TRAFFIC_EXPORT_DATES
) -> DataFrame:
    """Write and return visit and visitor counts per hour and minute, plus the hour-of-day profile, for a date range."""
    report_run = reports.export_traffic_range(
        export_archive_path(data_dir), dates, new_scratch_folder(spark, "traffic")
    )
    return _union_reports(
        report_run,
        reports.TRAFFIC_RANGE_REPORTS,
        "report string, time string, value bigint",
    )


def load_session_files(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Load the exports in a date range into a visits table partitioned by day and return the flattened rows."""
    table = incremental.loaded_visits(new_scratch_folder(spark, "loaded_visits"))
    incremental.load_exports(
        read_exports(spark, export_archive_path(data_dir), file_name_in_range(dates)),
        table,
    )
    return table.read().select(
        "file_name",
        "day",
        VISITOR_ID,
        START,
        "device.*",
        "geoNetwork.*",
        "trafficSource.*",
        visit.hit_count().alias("hit_count"),
        visit.landing_page().alias("landing_page"),
        visit.last_hit_ms().alias("last_hit_ms"),
    )


def notebook_analyses(
    spark: SparkSession, data_dir: str, dates: DateRange = TRAFFIC_EXPORT_DATES
) -> DataFrame:
    """Load the exports in a date range and return hourly OS, browser and duration metrics and daily top pages."""
    return analyses.analyse_exports(
        export_archive_path(data_dir),
        dates,
        new_scratch_folder(spark, "analysed_visits"),
    )


def merge_reexported_visits(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Upsert the exports in a date range into a copy of the loaded visits and return each visit with its origin."""
    table = incremental.open_merged_visits(
        new_scratch_folder(spark, "merged_visits"), read_visits(spark, data_dir)
    )
    incremental.merge_exports(
        read_exports(
            spark,
            export_archive_path(data_dir),
            file_name_in_range(dates),
            numbered=True,
        ),
        table,
    )
    summary_cols = [
        visit.hit_count().alias("hit_count"),
        visit.landing_page().alias("landing_page"),
    ]
    return table.read().select(VISITOR_ID, START, "origin", *summary_cols)


def restate_reports(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Write the loaded visits and four daily reports, upsert the exports in a date range, and return old and new counts."""
    base_dir = new_scratch_folder(spark, "restated")
    visits_table = incremental.open_merged_visits(
        base_dir / "visits", read_visits(spark, data_dir)
    )
    lines = read_exports(
        spark, export_archive_path(data_dir), file_name_in_range(dates), numbered=True
    )
    return restating.restate_reports(
        lines, visits_table, restating.open_reports_table(base_dir / "reports")
    )


def refresh_page_report(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Write the page report for the loaded visits, then incrementally add the exports in a date range followed by the rest."""
    table = incremental.page_report(
        new_scratch_folder(spark, "page_report"), read_visits(spark, data_dir)
    )
    delivered_lines = read_exports(spark, export_archive_path(data_dir), is_delivered())
    incremental.add_to_page_report(
        delivered_lines.filter(file_name_in_range(dates)), table
    )
    incremental.add_to_page_report(delivered_lines, table)
    return table.read().select(
        time_label("day", DAY).alias("date"), PAGE_PATH, "count", "added"
    )


def sort_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each export file sorted by visit start time."""
    lines = read_exports(spark, export_archive_path(data_dir), numbered=True)
    return rewriting.sort_files(lines, new_scratch_folder(spark, "sorted_exports"))


def sample_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create test files by sampling every 100th line of each export file."""
    lines = read_exports(spark, export_archive_path(data_dir), numbered=True)
    return rewriting.sample_files(lines, new_scratch_folder(spark, "sampled_exports"))


def export_file_audit(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Count the blank, invalid, duplicate and misdated lines in each export file."""
    return audits.audit_export_files(
        repartition_if_few_splits(read_exports(spark, export_archive_path(data_dir))),
        file_name_in_range(dates),
    )


def export_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every nested field observed in the export files, with its data types per file."""
    return shapes.profile_schema(
        repartition_if_few_splits(read_exports(spark, export_archive_path(data_dir)))
    )


def _read_report_lines(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    lines = read_table(spark, data_dir, "page_report_lines").filter(
        col("folder").startswith(f"{run}/")
    )
    return lines.select(substr("folder", lit(len(run) + 2)).alias("report"), "line")


def top_pages_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top ten pages per day from the current run's stored page reports."""
    lines = _read_report_lines(spark, data_dir, _OUT).filter(
        col("report").startswith(reports.PAGE_HITS.name)
    )
    return shaping.write_page_ranking(
        valid_page_records(lines), new_scratch_folder(spark, "page_ranking")
    )


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page report records that differ between the current and previous runs."""
    lines_per_run = [_read_report_lines(spark, data_dir, run) for run in (_OUT, "prev")]
    differences, _ = comparison.compare_page_reports(
        *lines_per_run, new_scratch_folder(spark, "report_diff")
    )
    return differences
