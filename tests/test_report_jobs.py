"""End-to-end tests from export files to written reports. Malformed lines and corrupt files are synthetic."""

import gzip
import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.builders import to_json_line, visit, write_export
from tests.compare import read_report_lines, collect_sorted_rows, list_visible_files
from visitmill.config import DateRange, JobConfig
from visitmill.jobs import comparison, reports, shaping
from visitmill.session import clone_session, create_local_df
from visitmill.sources.csv_reports import read_report, write_report
from visitmill.sources.dataset import read_visits
from visitmill.sources.flow_documents import read_documents
from visitmill.sources.quarantine import Quarantine

DATES = DateRange(date(2016, 8, 6), date(2016, 8, 7))


@pytest.fixture
def config(tmp_path) -> JobConfig:
    export_dir = tmp_path / "exports"
    write_export(
        export_dir,
        "20160806.json",
        [visit("2016-08-07 01:00", browser="iKite"), "", '{"cut off'],
    )
    write_export(
        export_dir,
        "20160807.json",
        [visit("2016-08-07 01:59", browser=None, ms=1500), {"visitStartTime": "1"}],
    )
    out_of_range_line = to_json_line(
        visit("2016-07-01 09:00", browser='Ké, "the" best ')
    )
    (export_dir / "ga_sessions_20160806.json.gz").write_bytes(
        gzip.compress(out_of_range_line.encode())
    )
    for excluded_suffix in ("20160805.json.gz", "20160807.json.gz"):
        (export_dir / f"ga_sessions_{excluded_suffix}").write_text(
            "not gzip, so reading this file would fail the job"
        )
    return JobConfig(DATES, daily=True, monthly=True, folder=str(export_dir))


def test_run_writes_all_reports_and_quarantines_invalid_lines(config, folder, tmp_path):
    reports.run_reports(config, folder / "out")
    out_dir = tmp_path / "out"
    expected = {
        "visit_per_hour": ["time,visits", "2016080701,2"],
        "visitor_per_hour": ["time,visitors", "2016080701,1"],
        "hourly_visit_pattern": ["time,visits", "01,2", "09,1"],
        "popular_os": ["time,os,count", "20160701,Plan,1", "20160807,Plan,2"],
        "popular_browser": [
            "time,browser,count",
            '20160701,"Ké, ""the"" best ",1',
            "20160807,,1",
            "20160807,iKite,1",
        ],
        "average_visit_duration": ["time,duration", "20160807,1.5"],
    }
    assert {
        name: read_report_lines(out_dir / f"{name}20160807") for name in expected
    } == expected
    assert sorted(read_report_lines(out_dir / "country_dist20160807")[1:]) == [
        "20160701,Utopia,1",
        "20160807,Utopia,2",
    ]
    assert sorted(read_report_lines(out_dir / "popular_page20160807")[1:]) == [
        "20160701,/start,1",
        "20160807,/start,2",
    ]
    assert json.loads((out_dir / "referral_path20160807.json").read_text()) == {
        "nodes": [
            {"name": name}
            for name in ("search", "/start", "other source", "other target")
        ],
        "links": [{"source": "search", "target": "/start", "value": 2}],
    }
    assert collect_sorted_rows(
        Quarantine(folder / "out").read("file_name string, line string, problem string")
    ) == [
        ("ga_sessions_20160806.json", '{"cut off', "not a JSON object"),
        ("ga_sessions_20160807.json", '{"visitStartTime": "1"}', "no usable start"),
    ]
    with pytest.raises(FileExistsError, match="already written"):
        reports.run_reports(config, folder / "out")


def test_empty_input_writes_header_only_reports(config, folder, tmp_path):
    report_run = reports.run_reports(
        replace(config, dates=DateRange(date(2017, 1, 1), date(2017, 1, 1))),
        folder / "out",
    )
    for report in reports.DAILY_REPORTS + reports.MONTHLY_REPORTS:
        assert read_report_lines(tmp_path / "out" / report_run.folder_name(report)) == [
            ",".join(report_run.read(report).columns)
        ]
    document = json.loads((tmp_path / "out/referral_path20170101.json").read_text())
    assert document == {
        "nodes": [{"name": "other source"}, {"name": "other target"}],
        "links": [],
    }


def test_interrupted_run_leaves_no_partial_report_and_can_resume(
    config, folder, tmp_path, crashes
):
    daily_config = replace(config, monthly=False)
    out_dir = tmp_path / "out"
    with crashes.expect("before", folder / "out/visitor_per_hour"):
        reports.run_reports(daily_config, folder / "out")
    assert list_visible_files(out_dir) == [
        "quarantine",
        "referral_path20160807.json",
        "visit_per_hour20160807",
    ]
    committed_files = list_visible_files(out_dir / "visit_per_hour20160807")

    with pytest.raises(FileExistsError, match="other dates"):
        reports.run_reports(
            replace(daily_config, dates=DateRange(DATES.stop, DATES.stop)),
            folder / "out",
        )
    reports.run_reports(daily_config, folder / "out")
    assert read_report_lines(out_dir / "visitor_per_hour20160807") == [
        "time,visitors",
        "2016080701,1",
    ]
    assert list_visible_files(out_dir / "visit_per_hour20160807") == committed_files
    assert Quarantine(folder / "out").read("line string").count() == 2


def test_totals_check_detects_reports_built_from_different_exports(
    config, folder, tmp_path
):
    reports.run_reports(replace(config, monthly=False), folder / "out")
    write_export(
        tmp_path / "exports", "20160806.json.late", [visit("2016-08-07 23:00")]
    )
    assert collect_sorted_rows(
        comparison.check_totals(reports.run_reports(config, folder / "out"))
    ) == [
        ("20160701", 1, 1, 1, None, None, None, True),
        ("20160807", 3, 3, 3, 2, None, 2, False),
        ("all", 4, 4, 4, None, 4, None, True),
    ]


def test_sorted_multipart_report_round_trips_special_strings(spark, folder, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "#",
        "01",
        "\\",
        '\\"',
        "a\r\nb",
        "a,b",
        "null",
        "\ufeff",
        "～",
        "🎁",
    ]
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    rows = list(enumerate(texts))
    write_report(
        create_local_df(session, rows[::-1], "place int, text string"),
        folder / "report",
        ["place"],
    )
    assert (
        collect_sorted_rows(read_report(folder / "report", "place int, text string"))
        == rows
    )
    part_files = sorted((tmp_path / "report").glob("*.csv"))
    first_keys = [
        int(path.read_text().splitlines()[1].split(",")[0]) for path in part_files
    ]
    assert len(part_files) > 1 and first_keys == sorted(first_keys)


def test_chart_point_with_invalid_time_keeps_its_value(folder, tmp_path):
    csv_by_report = {
        "visit_per_hour": "time,visits\n2016080701,2\nsoon,3\n",
        "visitor_per_hour": "time,visitors\n",
        "popular_os": 'time,os,count\n20160807,,1\n20160807,"",1\n',
        "popular_browser": "time,browser,count\n",
        "average_visit_duration": "time,duration\n",
    }
    for name, text in csv_by_report.items():
        (tmp_path / f"{name}20160807").mkdir()
        (tmp_path / f"{name}20160807/part.csv").write_text(text)
    assert collect_sorted_rows(
        shaping.build_chart_series(reports.ReportRun(folder, DATES.stop))
    ) == [
        ("visit_per_hour", "visits", None, 3.0),
        ("visit_per_hour", "visits", datetime(2016, 8, 7, 1), 2.0),
    ]


def test_comparison_returns_status_for_every_page_report(spark, folder):
    current = [
        ("same", "20160630,,1"),
        ("same", "20160630,/a,2"),
        ("changed", "20160630,/a,2"),
        ("empty", ""),
    ]
    previous = [
        ("same", '20160630,"/a",02'),
        ("same", "20160630,,1"),
        ("changed", "20160630,/a,3"),
    ]
    run_dfs = [
        create_local_df(spark, lines, "report string, line string")
        for lines in (current, previous)
    ]
    _, status_df = comparison.compare_page_reports(*run_dfs, folder)
    assert collect_sorted_rows(status_df) == [
        ("changed", 2, "fail"),
        ("empty", 0, "pass"),
        ("same", 0, "pass"),
    ]


def test_backfill_rerun_overwrites_documents(spark, awkward_dir, folder, tmp_path):
    visits = read_visits(spark, awkward_dir)
    reports.backfill_referral_flow(visits, folder)
    file_names = list_visible_files(tmp_path)
    original_docs = {row.day: row for row in read_documents(folder).collect()}
    reports.backfill_referral_flow(visits.union(visits), folder)
    assert (
        list_visible_files(tmp_path)
        == file_names
        == sorted(f"referral_path{day:%Y%m%d}.json" for day in original_docs)
    )
    for day, nodes, links in read_documents(folder).collect():
        assert links == [
            (source, target, 2 * value)
            for source, target, value in original_docs[day].links
        ]
        assert {endpoint for link in links for endpoint in link[:2]} <= {
            node.name for node in nodes
        }
