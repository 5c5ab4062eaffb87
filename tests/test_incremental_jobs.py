"""Incremental jobs ingest each export file exactly once. The malformed lines are synthetic test data."""

import os
from datetime import date

import pytest

from tests.builders import make_df, visit, write_export
from tests.compare import collect_sorted_rows, list_visible_files
from visitmill.functions.visit import landing_page
from visitmill.jobs import incremental, restating
from visitmill.schema import VISIT_SCHEMA
from visitmill.session import create_local_df
from visitmill.sources import day_table
from visitmill.sources.day_table import DayTable
from visitmill.sources.exports import read_exports
from visitmill.sources.quarantine import Quarantine

FIRST, SECOND = date(2016, 8, 1), date(2016, 8, 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes an export file and returns the lines of all exports written so far."""

    def add_export(name: str, *lines):
        write_export(tmp_path / "exports", name, lines)
        return read_exports(spark, str(tmp_path / "exports"), numbered=True, dated=True)

    return add_export


@pytest.mark.parametrize("moment", ["before", "after"])
def test_load_retry_after_crash_appends_each_visit_once(
    deliver, folder, crashes, moment
):
    record = visit("2016-08-01 10:00", "007", ["/start", None], ms=12)
    lines_df = deliver("20160801.json", record, record, "[]")
    table = incremental.loaded_visits(folder / "visits")
    with crashes.expect(moment, table.folder / "version="):
        incremental.load_exports(lines_df, table)
    incremental.load_exports(lines_df, table)
    assert incremental.load_exports(lines_df, table) == []
    assert table.read([FIRST]).select(*VISIT_SCHEMA.names).toArrow().to_pylist() == [
        record,
        record,
    ]
    assert collect_sorted_rows(Quarantine(table.folder).read("line string")) == [
        ("[]",)
    ]


def test_merge_keeps_latest_record_regardless_of_file_arrival_order(
    spark, deliver, folder
):
    history = [visit("2016-08-01", "a"), visit(None, "z")] + [
        visit("2016-08-02", "a"),
        visit("2016-08-02", "c"),
    ] * 2
    table = incremental.open_merged_visits(folder / "visits", make_df(spark, history))
    unaffected_files = sorted(table.read([FIRST, None]).inputFiles())

    def make_update(visitor_id: str | None, page: str):
        return visit("2016-08-02", visitor_id, [page])

    incremental.merge_exports(
        deliver(
            "20160803.json",
            make_update("a", "/3"),
            make_update("a", "/4"),
            make_update(None, "/5"),
        ),
        table,
    )
    lines_df = deliver(
        "20160802.json",
        make_update("a", "/1"),
        make_update("b", "/2"),
        make_update(None, "/5"),
    )
    assert incremental.merge_exports(lines_df, table) == ["ga_sessions_20160802.json"]
    assert incremental.merge_exports(lines_df, table) == []
    assert collect_sorted_rows(
        table.read().select("fullVisitorId", "origin", landing_page())
    ) == [
        *[(None, "inserted", "/5")] * 2,
        ("a", "kept", "/start"),
        ("a", "replaced", "/4"),
        ("b", "inserted", "/2"),
        *[("c", "kept", "/start")] * 2,
        ("z", "kept", "/start"),
    ]
    assert sorted(table.read([FIRST, None]).inputFiles()) == unaffected_files


def test_redelivered_file_replaces_its_visits(deliver, folder):
    table = incremental.open_merged_visits(folder / "visits")
    original_visits = [
        visit("2016-08-01", None),
        visit("2016-08-02", "b"),
        visit("2016-08-02", "a", ["/wrong"]),
    ]
    incremental.merge_exports(deliver("20160802.json", *original_visits), table)
    lines_df = deliver(
        "20160802.json",
        visit("2016-08-02", "a", ["/right"]),
        visit("2016-08-02", None, ["/moved"]),
    )
    assert incremental.merge_exports(lines_df, table) == ["ga_sessions_20160802.json"]
    assert incremental.merge_exports(lines_df, table) == []
    expected = [(None, "/moved"), ("a", "/right"), ("b", "/start")]
    assert (
        collect_sorted_rows(table.read().select("fullVisitorId", landing_page()))
        == expected
    )


@pytest.mark.parametrize(
    ("open_table", "job"),
    [
        (incremental.loaded_visits, incremental.load_exports),
        (incremental.page_report, incremental.add_to_page_report),
    ],
)
def test_append_only_job_skips_identical_file_and_rejects_changed_file(
    deliver, folder, open_table, job
):
    table = open_table(folder / "table")
    job(deliver("20160801.json", visit("2016-08-01")), table)
    assert job(deliver("20160801.json", visit("2016-08-01")), table) == []
    with pytest.raises(ValueError, match="other versions of ga_sessions_20160801.json"):
        job(deliver("20160801.json", visit("2016-08-01", "other")), table)


def test_skips_file_with_unchanged_modification_time(spark, deliver, folder, tmp_path):
    table = incremental.loaded_visits(folder / "visits")
    export_path = tmp_path / "exports/ga_sessions_20160801.json"
    incremental.load_exports(deliver("20160801.json", visit("2016-08-01")), table)
    mtime_ns = export_path.stat().st_mtime_ns
    export_path.write_text("would be refused if it were read")
    os.utime(export_path, ns=(mtime_ns, mtime_ns))
    assert (
        incremental.load_exports(
            read_exports(spark, str(export_path.parent), dated=True), table
        )
        == []
    )


@pytest.mark.parametrize(
    "output", ["visits/version=0000000002", "reports/version=0000000002"]
)
def test_restates_reports_only_for_affected_days_even_after_crash(
    spark, deliver, folder, crashes, output
):
    history_df = make_df(
        spark, [visit("2016-08-01", "a"), visit("2016-08-02", "a", browser="Old")]
    )
    visits = incremental.open_merged_visits(folder / "visits", history_df)
    reports = restating.open_reports_table(folder / "reports")
    lines_df = deliver("20160802.json", visit("2016-08-02", "a", browser="New"))
    with crashes.expect("after", folder / output):
        restating.restate_reports(lines_df, visits, reports)
    restating.restate_reports(lines_df, visits, reports)
    counts_df = restating.restate_reports(
        deliver("20160802.json", visit("2016-08-02", "a")), visits, reports
    )
    changed_df = counts_df.filter("old_count <> new_count").drop("report", "time")
    assert collect_sorted_rows(changed_df) == [("Kite", 0, 1), ("New", 1, 0)]
    assert collect_sorted_rows(
        reports.read([SECOND]).drop("day")
    ) == collect_sorted_rows(reports.read([FIRST]).drop("day"))
    assert reports.days_written_after(1) == {SECOND}


def test_superseded_lists_folders_unreferenced_by_recent_versions(spark, folder):
    schema = "day date, number int"
    table = DayTable(folder, schema)
    table.append(create_local_df(spark, [(FIRST, 0), (SECOND, 0)], schema))
    for number in range(3):
        DayTable(folder, schema).replace_days(
            [SECOND], create_local_df(spark, [(SECOND, number)], schema)
        )
    oldest_paths = [
        f"{folder}/version=0000000001/day={SECOND}",
        f"{folder}/version=0000000002",
    ]
    assert list(map(str, table.superseded(keep_updates=1))) == oldest_paths
    assert list(map(str, table.superseded(keep_updates=0))) == [
        *oldest_paths,
        f"{folder}/version=0000000003",
    ]


def test_page_report_counts_each_file_once(spark, deliver, folder, crashes):
    def open_report() -> DayTable:
        return incremental.page_report(
            folder / "pages", make_df(spark, [visit("2016-08-01"), visit("2016-08-02")])
        )

    unaffected_files = open_report().read([FIRST]).inputFiles()
    with crashes.expect("after", folder / "pages/version="):
        incremental.add_to_page_report(
            deliver("20160802.json", visit("2016-08-02")), open_report()
        )
    incremental.add_to_page_report(
        deliver("20160809.json", visit("2016-08-02", pages=[None])), open_report()
    )
    assert collect_sorted_rows(open_report().read()) == [
        (FIRST, "/start", 1, 0),
        (SECOND, None, 1, 1),
        (SECOND, "/start", 2, 1),
    ]
    assert open_report().read([FIRST]).inputFiles() == unaffected_files


def test_table_compacts_in_tiers_and_vacuums_only_its_own_versions(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(day_table, "PIECES_PER_MERGE", 2)
    monkeypatch.setattr(day_table, "GRACE_UPDATES", 1)
    schema = "day date, number int"
    DayTable(folder, schema).append(create_local_df(spark, [(FIRST, 0)], schema))
    table = DayTable(folder, schema)
    snapshot_df, file_counts = table.read(), []
    for number in range(1, 7):
        table.append(create_local_df(spark, [(FIRST, number)], schema))
        file_counts.append(len(table.read().inputFiles()))
    assert collect_sorted_rows(table.read()) == [(FIRST, number) for number in range(7)]
    assert file_counts == [2, 1, 2, 3, 2, 1]
    assert [
        int(name.removeprefix("version=")) for name in list_visible_files(tmp_path)
    ] == [1, 3, 6, 7]
    assert collect_sorted_rows(snapshot_df) == [(FIRST, 0)]
