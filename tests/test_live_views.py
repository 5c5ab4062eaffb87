"""Test that a live view that crashes between writes and resumes matches an uninterrupted run."""

from functools import partial

import pytest

from tests.background import run_ahead
from tests.builders import (
    local_to_epoch,
    make_df,
    make_message,
    epoch_to_utc,
    visit,
    write_export,
)
from tests.compare import collect_sorted_rows
from visitmill.plans import streams_sql
from visitmill.sources.dataset import read_table
from visitmill.sources.day_table import DayTable
from visitmill.sources.line_files import stream_lines
from visitmill.sources.quarantine import Quarantine
from visitmill.sources.scratch import new_scratch_folder
from visitmill.sources.topics import FolderTopic
from visitmill.streaming import report_views, visitor_views
from visitmill.streaming.batches import await_queries, running
from visitmill.streaming.live_view import LiveView, StatefulView

EXPECTED_SQL = {
    visitor_views.VisitArchive: streams_sql.STREAM_ARCHIVE_VISITS,
    visitor_views.DistinctVisits: streams_sql.STREAM_DEDUPLICATE_VISITS,
    visitor_views.ActiveVisitors: streams_sql.STREAM_ACTIVE_VISITORS,
    visitor_views.VisitorSessions: streams_sql.STREAM_VISITOR_SESSIONS,
    visitor_views.ReturningVisits: streams_sql.STREAM_RETURNING_VISITS,
    report_views.TopPages: streams_sql.STREAM_TOP_PAGES,
    report_views.ReferralFlow: streams_sql.STREAM_REFERRAL_FLOW,
    report_views.SpikeAlerts: streams_sql.STREAM_SPIKE_ALERTS,
}
MIDNIGHT = local_to_epoch("2016-08-07")


def apply_batch_and_collect(
    view: LiveView, batch_id: int, *start_seconds: int
) -> list[tuple]:
    """Process a batch of visits starting `start_seconds` after midnight and return the view's sorted rows."""
    messages = [
        make_message(offset, visit(MIDNIGHT + second))
        for offset, second in enumerate(start_seconds)
    ]
    topic = FolderTopic(view.home / "visits")
    spark = view.home.spark
    topic.publish(make_df(spark, messages, "visit_messages"), f"lot-{batch_id}")
    await_queries(view.follow(topic.subscribe(spark)), once=True)
    return collect_sorted_rows(view.result())


@pytest.fixture(scope="module")
def rows_touched(request, spark):
    """Count the table rows a view reads and writes for one visit, after 300 and after 3000 visits that day."""

    def measure_row_io(kind: type[LiveView]) -> list[int]:
        view_dir = new_scratch_folder(spark, "view")
        row_counts = []
        batch_totals = []
        visits = [
            visit(MIDNIGHT + n % 300, f"visitor {n}", [f"/{n:04}"], source=f"{n:04}")
            for n in range(3000)
        ]
        view = (
            kind(view_dir, make_df(spark, visits))
            if kind is visitor_views.ReturningVisits
            else kind(view_dir)
        )

        def record_row_count(df):
            row_counts.append(df.count())
            return df

        for table in [
            value for value in vars(view).values() if isinstance(value, DayTable)
        ]:
            table._scan = lambda pieces, scan=table._scan: record_row_count(
                scan(pieces)
            )
            table._commit = lambda df, *args, commit=table._commit: commit(
                record_row_count(df), *args
            )
        topic = FolderTopic(view_dir / "visits")
        with running(view.follow(topic.subscribe(spark))) as process_available:
            for batch_id, batch in enumerate(
                [visits[:300], visits[:1], visits[300:], visits[:1]]
            ):
                row_counts.clear()
                messages = [make_message(*entry) for entry in enumerate(batch)]
                topic.publish(
                    make_df(spark, messages, "visit_messages"), f"lot-{batch_id}"
                )
                process_available()
                batch_totals.append(sum(row_counts))
        return batch_totals[1::2]

    with run_ahead(
        request,
        test_a_batch_costs_no_more_on_a_full_day,
        lambda kind: partial(measure_row_io, kind),
    ) as result:
        yield result


@pytest.mark.parametrize(
    "kind", [kind for kind in EXPECTED_SQL if issubclass(kind, StatefulView)]
)
def test_a_batch_costs_no_more_on_a_full_day(request, rows_touched, kind):
    low_volume_io, high_volume_io = rows_touched(request)
    assert low_volume_io == high_volume_io < 60


def test_late_visit_merges_two_sessions_across_midnight(folder):
    view = visitor_views.VisitorSessions(folder)
    first_start = MIDNIGHT - 1801
    second_start = MIDNIGHT + 1799
    assert apply_batch_and_collect(view, 0, -1801, 1799) == [
        ("1", first_start, first_start, 1),
        ("1", second_start, second_start, 1),
    ]
    assert apply_batch_and_collect(view, 1, -1) == [("1", first_start, second_start, 3)]


def test_sessions_are_merged_in_jvm_state_store(spark, folder):
    view = visitor_views.VisitorSessions(folder)
    topic = FolderTopic(folder / "visits")
    captured_batches = []
    original_update = view.update
    view.update = lambda df, batch: captured_batches.append(
        df.collect()
    ) or original_update(df, batch)
    with running(queries := view.follow(topic.subscribe(spark))) as process_available:
        for batch_id, second in enumerate([0, 3600, 1800, 1800]):
            topic.publish(
                make_df(
                    spark,
                    [make_message(batch_id, visit(MIDNIGHT + second))],
                    "visit_messages",
                ),
                f"lot-{batch_id}",
            )
            process_available()
        operators = {
            state.operatorName
            for progress in queries[-1].recentProgress
            for state in progress.stateOperators
        }
    assert collect_sorted_rows(view.result()) == [("1", MIDNIGHT, MIDNIGHT + 3600, 4)]
    assert operators == {"stateStoreSave"}
    assert [row.known.spans for row in captured_batches[-1]] == [
        [(MIDNIGHT, MIDNIGHT + 3600, 4)]
    ]
    assert len((folder / "condensed").names("after-")) == 2


def test_late_visits_update_then_retract_next_day_alert(folder):
    view = report_views.SpikeAlerts(folder)
    assert apply_batch_and_collect(view, 0, 0, 0, 59) == [
        (epoch_to_utc(MIDNIGHT), 3, 0)
    ]
    assert apply_batch_and_collect(view, 1, *range(-1740, 0, 60)) == [
        (epoch_to_utc(MIDNIGHT), 3, 29)
    ]
    assert apply_batch_and_collect(view, 2, -1800) == []


def test_file_stream_reads_each_file_once(folder, tmp_path):
    view = report_views.DailyBreakdowns(folder)
    for filename in ("20160807.json", "20160801.json"):
        # The malformed line is synthetic test data.
        write_export(
            tmp_path / "exports",
            filename,
            [visit(MIDNIGHT, browser=None), "", "cut off"],
        )
        await_queries(view.follow(stream_lines(folder / "exports")), once=True)
    labels = {"country_dist": "Utopia", "popular_browser": None, "popular_os": "Plan"}
    assert collect_sorted_rows(view.result()) == [
        (report, "20160807", label, 2) for report, label in labels.items()
    ]
    assert (
        collect_sorted_rows(Quarantine(folder).read("line string"))
        == [("cut off",)] * 2
    )
