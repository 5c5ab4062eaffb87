"""Subcommand handlers. Each resolves its input and output locations and runs one job.

Each handler's docstring is used as its CLI help text.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from visitmill.config import DateRange, JobConfig
from visitmill.jobs import (
    analyses,
    comparison,
    incremental,
    repair,
    reports,
    restating,
    rewriting,
    shaping,
)
from visitmill.plans.catalog import QUERIES
from visitmill.sources.csv_reports import write_report
from visitmill.sources.dataset import open_visits
from visitmill.sources.day_table import GRACE_UPDATES, DayTable
from visitmill.sources.exports import (
    is_archive,
    is_delivered,
    file_name_in_range,
    read_exports,
)
from visitmill.sources.line_files import stream_lines
from visitmill.sources.paths import SharedPath
from visitmill.sources.serving import ParquetServingTable, ServingTable, SqlServingTable
from visitmill.sources.topics import open_topic
from visitmill.streaming import feed, minute_counts, report_views, visitor_views
from visitmill.streaming.batches import await_queries

VIEWS = {
    "archive": visitor_views.VisitArchive,
    "distinct-visits": visitor_views.DistinctVisits,
    "active-visitors": visitor_views.ActiveVisitors,
    "sessions": visitor_views.VisitorSessions,
    "top-pages": report_views.TopPages,
    "referral-flow": report_views.ReferralFlow,
    "spike-alerts": report_views.SpikeAlerts,
}
RETURNING_VIEW = "returning-visits"


def _load_history(spark: SparkSession, location: str | None) -> DataFrame | None:
    return open_visits(SharedPath(spark, location)) if location else None


def _open_serving_table(spark: SparkSession, location: str) -> ServingTable:
    """Open a Parquet or JDBC serving table. JDBC settings come from a file to keep passwords off the command line."""
    if not location.endswith(".json"):
        return ParquetServingTable(SharedPath(spark, location))
    properties = json.loads(SharedPath(spark, location).read_text())
    if "url" not in properties or "table" not in properties:
        raise ValueError(f"{location} must name the database's 'url' and 'table'")
    return SqlServingTable(
        spark, properties.pop("url"), properties.pop("table"), properties
    )


def write_reports(
    spark: SparkSession, config: str, out: str = "out", label: str = ""
) -> None:
    """Write the daily and monthly reports enabled in a job config."""
    job_config = JobConfig.from_json(SharedPath(spark, config).read_text())
    reports.run_reports(job_config, SharedPath(spark, out), label)


def write_traffic(
    spark: SparkSession,
    exports: str,
    start_date: date,
    stop_date: date,
    out: str = "out",
) -> None:
    """Write visits and visitors per hour and per minute for a date range of export files."""
    reports.export_traffic_range(
        exports, DateRange(start_date, stop_date), SharedPath(spark, out)
    )


def write_chart_data(
    spark: SparkSession,
    run: str,
    start_date: date,
    stop_date: date,
    out: str,
    label: str = "",
) -> None:
    """Build time series, bar chart and country matrix data from stored reports."""
    report_run = reports.ReportRun(SharedPath(spark, run), stop_date, label)
    shaping.write_chart_data(
        report_run, DateRange(start_date, stop_date), SharedPath(spark, out)
    )


def rank_pages(spark: SparkSession, run: str, out: str) -> None:
    """Write each day's ten most visited pages, based on stored page reports."""
    shaping.write_page_ranking(
        shaping.read_page_records(SharedPath(spark, run)), SharedPath(spark, out)
    )


def check_run(spark: SparkSession, run: str, stop_date: date, label: str = "") -> int:
    """Reconcile visit totals across the daily and monthly reports; exit with status 1 if they differ."""
    totals = comparison.check_totals(
        reports.ReportRun(SharedPath(spark, run), stop_date, label)
    )
    totals.orderBy("consistent", desc("period")).show()
    return 0 if totals.filter("not consistent").isEmpty() else 1


def compare_runs(spark: SparkSession, run: str, earlier_run: str, out: str) -> int:
    """Compare the reports of two runs, ignoring row order; exit with status 1 if they differ."""
    differences, verdicts = comparison.compare_runs(
        *[SharedPath(spark, path) for path in (run, earlier_run, out)]
    )
    verdicts.show(truncate=False)
    return 0 if differences.isEmpty() else 1


def load(
    spark: SparkSession, exports: str, start_date: date, stop_date: date, table: str
) -> None:
    """Load each export file in a date range exactly once into a visit table partitioned by day."""
    lines = read_exports(
        spark, exports, file_name_in_range(DateRange(start_date, stop_date)), dated=True
    )
    incremental.load_exports(lines, incremental.loaded_visits(SharedPath(spark, table)))


def analyse(
    spark: SparkSession,
    exports: str,
    start_date: date,
    stop_date: date,
    table: str,
    out: str,
) -> None:
    """Run load for a date range, then write hourly OS, browser and duration metrics and daily top pages."""
    output_path = SharedPath(spark, out).unused()
    results = analyses.analyse_exports(
        exports, DateRange(start_date, stop_date), SharedPath(spark, table)
    )
    write_report(results, output_path, ["analysis", "time", "rank", "label"])


def merge(
    spark: SparkSession,
    exports: str,
    start_date: date,
    stop_date: date,
    table: str,
    history: str | None = None,
) -> None:
    """Upsert the export files in a date range into a visit table, replacing older versions of their visits."""
    lines = read_exports(
        spark,
        exports,
        file_name_in_range(DateRange(start_date, stop_date)),
        numbered=True,
        dated=True,
    )
    incremental.merge_exports(
        lines,
        incremental.open_merged_visits(
            SharedPath(spark, table), _load_history(spark, history)
        ),
    )


def restate(
    spark: SparkSession,
    exports: str,
    start_date: date,
    stop_date: date,
    table: str,
    report_table: str,
    history: str | None = None,
) -> None:
    """Run merge for a date range, restate the stored daily reports, and show the counts that changed."""
    lines = read_exports(
        spark,
        exports,
        file_name_in_range(DateRange(start_date, stop_date)),
        numbered=True,
        dated=True,
    )
    visits_table = incremental.open_merged_visits(
        SharedPath(spark, table), _load_history(spark, history)
    )
    counts = restating.restate_reports(
        lines,
        visits_table,
        restating.open_reports_table(SharedPath(spark, report_table)),
    )
    abs_change = F.abs(col("new_count") - col("old_count"))
    counts.filter(abs_change > 0).orderBy(
        abs_change.desc(), "report", "time", "label"
    ).show(truncate=False)


def list_superseded(
    spark: SparkSession, table: str, keep_updates: int = GRACE_UPDATES
) -> None:
    """List the folders of a day-partitioned table that contain only superseded rows and can be deleted."""
    for folder in DayTable(SharedPath(spark, table), "day date").superseded(
        max(keep_updates, 0)
    ):
        print(folder)


def refresh_pages(
    spark: SparkSession, exports: str, table: str, history: str | None = None
) -> None:
    """Update the stored daily page report with export files delivered since the last run."""
    report = incremental.page_report(
        SharedPath(spark, table), _load_history(spark, history)
    )
    incremental.add_to_page_report(
        read_exports(spark, exports, is_delivered(), dated=True), report
    )


def sort(spark: SparkSession, exports: str, out: str) -> None:
    """Rewrite each export file sorted by visit start time."""
    rewriting.sort_files(
        read_exports(spark, exports, numbered=True), SharedPath(spark, out)
    )


def sample(
    spark: SparkSession, exports: str, out: str, every: int = rewriting.SAMPLE_STEP
) -> None:
    """Sample the export files to create small test files."""
    lines = read_exports(spark, exports, numbered=True)
    rewriting.sample_files(
        lines, SharedPath(spark, out), every, has_gaps=is_archive(exports)
    )


def replay(
    spark: SparkSession,
    exports: str,
    start_date: date,
    stop_date: date,
    visits: str,
    home: str,
    once: bool = False,
) -> None:
    """Publish lines from the export files in a date range to the visit topic as the files arrive."""
    lines = stream_lines(SharedPath(spark, exports)).filter(
        file_name_in_range(DateRange(start_date, stop_date))
    )
    await_queries(
        [feed.start_replay(lines, open_topic(spark, visits), SharedPath(spark, home))],
        once,
    )


def feed_in_order(
    spark: SparkSession,
    exports: str,
    start_date: date,
    stop_date: date,
    visits: str,
    home: str,
    slice_rows: int = feed.SLICE_ROWS,
) -> None:
    """Publish lines from the export files in a date range to the visit topic, ordered by visit start time."""
    lines = read_exports(
        spark, exports, file_name_in_range(DateRange(start_date, stop_date))
    )
    feed.feed_exports(
        lines, open_topic(spark, visits), SharedPath(spark, home), slice_rows
    )


def count(
    spark: SparkSession, visits: str, updates: str, home: str, once: bool = False
) -> None:
    """Count visits per minute, allowing ten minutes of lateness, and publish the changed counts."""
    topics = open_topic(spark, visits), open_topic(spark, updates)
    await_queries(
        minute_counts.start_count_publisher(*topics, SharedPath(spark, home)), once
    )


def serve(
    spark: SparkSession, updates: str, serving: str, home: str, once: bool = False
) -> None:
    """Upsert published minute counts into the serving table."""
    table = _open_serving_table(spark, serving)
    await_queries(
        [
            minute_counts.start_upserts(
                open_topic(spark, updates), table, SharedPath(spark, home)
            )
        ],
        once,
    )


def live(
    spark: SparkSession,
    visits: str,
    updates: str,
    serving: str,
    home: str,
    once: bool = False,
) -> None:
    """Run count and serve in one application."""
    topics = open_topic(spark, visits), open_topic(spark, updates)
    await_queries(
        minute_counts.start_streaming_pipeline(
            *topics, _open_serving_table(spark, serving), SharedPath(spark, home)
        ),
        once,
    )


def repair_counts(spark: SparkSession, visits: str, serving: str) -> None:
    """Recount the visits retained in the topic without a lateness limit and correct the serving table."""
    result = repair.repair_minute_counts(
        open_topic(spark, visits).retained(spark), _open_serving_table(spark, serving)
    )
    result.groupBy("action").agg(F.count("*").alias("minutes")).show()


def keep_view(
    spark: SparkSession,
    view: str,
    visits: str,
    home: str,
    history: str | None = None,
    once: bool = False,
) -> None:
    """Maintain a materialized view of the visit topic, including all late-arriving visits."""
    if view in VIEWS:
        live_view = VIEWS[view](SharedPath(spark, home))
    elif history:
        live_view = visitor_views.ReturningVisits(
            SharedPath(spark, home), _load_history(spark, history)
        )
    else:
        raise ValueError(f"the view {view} needs --history")
    await_queries(live_view.follow(open_topic(spark, visits).subscribe(spark)), once)


def watch_exports(
    spark: SparkSession, exports: str, home: str, once: bool = False
) -> None:
    """Update the daily OS, browser and country reports as export files arrive."""
    lines = stream_lines(SharedPath(spark, exports)).filter(is_delivered())
    await_queries(
        report_views.DailyBreakdowns(SharedPath(spark, home)).follow(lines), once
    )


def run_query(
    spark: SparkSession, name: str, data: str, out: str | None = None
) -> None:
    """Run a predefined query and write its result as Parquet or, without --out, show the first rows."""
    result = QUERIES[name](spark, data)
    if out:
        with SharedPath(spark, out).publishing() as staging_path:
            result.write.parquet(str(staging_path))
    else:
        result.show(truncate=False)
