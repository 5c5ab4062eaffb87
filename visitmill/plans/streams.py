"""Run the streaming jobs until the retained topics and archived exports are fully consumed.

Retained messages are replayed in arrival order in size-limited batches, and the job processes each batch before
the next is published. Late messages therefore arrive after results have been written, as they do in production.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from visitmill.config import DateRange
from visitmill.jobs import repair
from visitmill.operators import audits
from visitmill.operators.groups import repartition_if_few_splits
from visitmill.plans.dates import REPORT_DATES
from visitmill.sources.dataset import export_archive_path, read_table, read_visits
from visitmill.sources.exports import is_delivered, file_name_in_range, read_exports
from visitmill.sources.line_files import stream_lines, write_lines
from visitmill.sources.paths import SharedPath
from visitmill.sources.scratch import new_scratch_folder, materialize
from visitmill.sources.serving import (
    ParquetServingTable,
    SqlServingTable,
    get_database_url,
)
from visitmill.sources.topics import FolderTopic
from visitmill.streaming import feed, minute_counts, report_views, visitor_views
from visitmill.streaming.batches import running
from visitmill.streaming.live_view import LiveView


def _copy_serving_table(data_dir: str, home: SharedPath) -> ParquetServingTable:
    return ParquetServingTable(
        home / "served_minutes", read_table(home.spark, data_dir, "served_minutes")
    )


def _copy_serving_table_to_database(
    spark: SparkSession, data_dir: str
) -> SqlServingTable:
    table = SqlServingTable(
        spark, get_database_url(spark), f"visits_per_minute_{uuid4().hex[:12]}"
    )
    table.create(read_table(spark, data_dir, "served_minutes"))
    return table


def _export_stream(data_dir: str, file_filter: Column, home: SharedPath) -> DataFrame:
    """Extract the matching archived files into a directory and read it as a stream."""
    lines = read_exports(
        home.spark, export_archive_path(data_dir), file_filter, numbered=True
    )
    export_dir = home / "exports"
    write_lines(lines, export_dir, "line_no")
    return stream_lines(export_dir).filter(file_filter)


def _run_live_view(view: LiveView, data_dir: str) -> DataFrame:
    """Replay the entire visit topic through the view and return its result."""
    topic = FolderTopic(view.home / "visits")
    messages = read_table(view.home.spark, data_dir, "visit_messages")
    with running(view.follow(topic.subscribe(view.home.spark))) as process_available:
        feed.feed_retained(
            messages, topic, view.home / "feed", after_lot=process_available
        )
    return view.result()


def replay_session_files(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Publish lines from the export files in a date range, using the visit start as the message timestamp."""
    work_dir = new_scratch_folder(spark, "replay")
    topic = FolderTopic(work_dir / "visits")
    with running(
        [
            feed.start_replay(
                _export_stream(data_dir, file_name_in_range(dates), work_dir),
                topic,
                work_dir,
            )
        ]
    ) as process_available:
        process_available()
    return feed.replayed_lines(topic.retained(spark))


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count for each minute, with ten minutes of allowed lateness."""
    work_dir = new_scratch_folder(spark, "minute_counts")
    visit_topic = FolderTopic(work_dir / "visits")
    count_topic = FolderTopic(work_dir / "updates")
    with running(
        minute_counts.start_count_publisher(visit_topic, count_topic, work_dir)
    ) as process_available:
        feed.feed_retained(
            read_table(spark, data_dir, "visit_messages"),
            visit_topic,
            work_dir / "feed",
            after_lot=process_available,
        )
    return minute_counts.get_latest_counts(count_topic.retained(spark))


def upsert_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after upserting all count updates, keeping the latest arrival for each minute."""
    work_dir = new_scratch_folder(spark, "upserts")
    count_topic = FolderTopic(work_dir / "updates")
    table = _copy_serving_table(data_dir, work_dir)
    with running(
        [minute_counts.start_upserts(count_topic, table, work_dir)]
    ) as process_available:
        feed.feed_retained(
            read_table(spark, data_dir, "count_messages"),
            count_topic,
            work_dir / "feed",
            after_lot=process_available,
        )
    return table.read()


def live_counts_end_to_end(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORT_DATES
) -> DataFrame:
    """Replay export files in time order, upsert the per-minute counts and return the serving table."""
    work_dir = new_scratch_folder(spark, "live_counts")
    visit_topic = FolderTopic(work_dir / "visits")
    table = _copy_serving_table(data_dir, work_dir)
    lines = read_exports(
        spark, export_archive_path(data_dir), file_name_in_range(dates)
    )
    with running(
        minute_counts.start_streaming_pipeline(
            visit_topic, FolderTopic(work_dir / "updates"), table, work_dir
        )
    ) as process_available:
        feed.feed_exports(
            lines, visit_topic, work_dir / "feed", after_lot=process_available
        )
    return table.read()


def broker_to_database_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the production streaming pipeline: visit topic, count topic and JDBC upserts into a SQL table.

    File-backed topics replace the broker. A new table is created in the database at ``spark.visitmill.databaseUrl``;
    local sessions can fall back to an embedded database. The ``live`` command runs the same jobs continuously.
    """
    work_dir = new_scratch_folder(spark, "database_counts")
    visit_topic = FolderTopic(work_dir / "visits")
    table = _copy_serving_table_to_database(spark, data_dir)
    with running(
        minute_counts.start_streaming_pipeline(
            visit_topic, FolderTopic(work_dir / "updates"), table, work_dir
        )
    ) as process_available:
        feed.feed_retained(
            read_table(spark, data_dir, "visit_messages"),
            visit_topic,
            work_dir / "feed",
            after_lot=process_available,
        )
    return materialize(table.read(), work_dir / "result")


def repair_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the retained visit topic without a lateness limit and correct a copy of the serving table."""
    table = _copy_serving_table(data_dir, new_scratch_folder(spark, "repair"))
    return repair.repair_minute_counts(
        read_table(spark, data_dir, "visit_messages"), table
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness in the visit topic and identify minutes the streaming job may have undercounted."""
    return audits.audit_late_messages(
        repartition_if_few_splits(read_table(spark, data_dir, "visit_messages"))
    )


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per hour found in both the topic and the export files, or in only one of them."""
    lines = read_exports(spark, export_archive_path(data_dir))
    messages = read_table(spark, data_dir, "visit_messages")
    return audits.reconcile_feed(
        repartition_if_few_splits(lines), repartition_if_few_splits(messages)
    )


def rejected_input_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records from the export files and both topics by rejection reason."""
    topic_dfs = [
        repartition_if_few_splits(read_table(spark, data_dir, name))
        for name in ("visit_messages", "count_messages")
    ]
    return audits.count_problems(
        repartition_if_few_splits(read_exports(spark, export_archive_path(data_dir))),
        *topic_dfs,
    )


def stream_archive_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid messages from the visit topic and quarantine invalid ones."""
    return _run_live_view(
        visitor_views.VisitArchive(new_scratch_folder(spark, "archive")), data_dir
    )


def stream_deduplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered visits from the visit topic."""
    return _run_live_view(
        visitor_views.DistinctVisits(new_scratch_folder(spark, "distinct_visits")),
        data_dir,
    )


def stream_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and distinct visitors in 30-minute windows that slide every 5 minutes."""
    return _run_live_view(
        visitor_views.ActiveVisitors(new_scratch_folder(spark, "active_visitors")),
        data_dir,
    )


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten pages per hour from the visit stream."""
    return _run_live_view(
        report_views.TopPages(new_scratch_folder(spark, "top_pages")), data_dir
    )


def stream_referral_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's referral flow as its top five sources and targets change."""
    return _run_live_view(
        report_views.ReferralFlow(new_scratch_folder(spark, "referral_flow")), data_dir
    )


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's visits with a 30-minute inactivity gap, merging sessions linked by late visits."""
    return _run_live_view(
        visitor_views.VisitorSessions(new_scratch_folder(spark, "sessions")), data_dir
    )


def stream_returning_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly visits by returning, new and unknown visitors, classified using the loaded visit history."""
    view = visitor_views.ReturningVisits(
        new_scratch_folder(spark, "returning"), read_visits(spark, data_dir)
    )
    return _run_live_view(view, data_dir)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes with more than three times the visit rate of the preceding 30 minutes."""
    return _run_live_view(
        report_views.SpikeAlerts(new_scratch_folder(spark, "spikes")), data_dir
    )


def stream_daily_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily operating system, browser and country reports as export files arrive."""
    view = report_views.DailyBreakdowns(new_scratch_folder(spark, "breakdowns"))
    with running(
        view.follow(_export_stream(data_dir, is_delivered(), view.home))
    ) as process_available:
        process_available()
    return view.result()
