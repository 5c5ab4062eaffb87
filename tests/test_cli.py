"""End-to-end tests for the CLI commands, chained as an operator would run them."""

import json
import shlex
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.builders import local_to_epoch, make_df, epoch_to_utc, visit, write_export
from tests.compare import read_report_lines, collect_sorted_rows, list_visible_files
from visitmill import cli
from visitmill.config import DateRange, JobConfig
from visitmill.jobs import incremental
from visitmill.plans.catalog import QUERIES
from visitmill.sources import serving
from visitmill.streaming import report_views, visitor_views

START = local_to_epoch("2016-08-07 09:00")
RANGE_ARGS = "--exports {0}/exports --start-date 20160806 --stop-date 20160807"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command and asserts its exit status. ``{0}`` expands to ``tmp_path``."""
    write_export(
        tmp_path / "exports",
        "20160807.json",
        [visit(START + 1, "b", ["/cart"] * 2, ms=3000), visit(START)],
    )

    def run_command(command: str, status: int = 0) -> None:
        assert cli.main(shlex.split(command.format(tmp_path))) == status

    return run_command


def write_config(folder: Path, **overrides) -> None:
    config = {
        "start_date": "20160806",
        "stop_date": "20160807",
        "daily": True,
        "monthly": True,
    }
    (folder / "job.json").write_text(
        json.dumps({**config, "folder": str(folder / "exports"), **overrides})
    )


def test_reports_are_written_charted_ranked_and_compared(run, tmp_path):
    write_config(tmp_path, daily=False)
    run("reports --config {0}/job.json --out {0}/out --label 201608")
    assert len(list_visible_files(tmp_path / "out")) == 6
    write_config(tmp_path)
    run("reports --config {0}/job.json --out {0}/out --label 201608")
    assert {"popular_os201608", "visit_per_hour20160807"} < set(
        list_visible_files(tmp_path / "out")
    )
    run("reports --config {0}/job.json --out {0}/out --label 201608", status=2)

    run(
        "charts --run {0}/out --label 201608 --start-date 20160806 --stop-date 20160807 --out {0}/charts"
    )
    assert read_report_lines(tmp_path / "charts/countries") == [
        "country,d20160806,d20160807",
        "Utopia,,2",
    ]
    assert "visit_per_hour,visits,2016-08-07T09:00:00.000,2.0" in read_report_lines(
        tmp_path / "charts/series"
    )
    expected_bars = [
        "country_dist,Utopia,2016-08-07,1,0,2",
        "hourly_visit_pattern,09,,1,0,2",
    ]
    assert read_report_lines(tmp_path / "charts/bars")[1:] == expected_bars
    run("rank-pages --run {0}/out --out {0}/ranking")
    assert read_report_lines(tmp_path / "ranking")[1:] == [
        "2016-08-07,/cart,2,1",
        "2016-08-07,/start,1,2",
    ]

    run("check --run {0}/out --label 201608 --stop-date 20160807")
    run("diff --run {0}/out --earlier-run {0}/out --out {0}/same")
    assert [
        line.partition(",")[2]
        for line in read_report_lines(tmp_path / "same/verdicts")[1:]
    ] == ["0,pass"] * 9
    shutil.copytree(
        tmp_path / "out",
        tmp_path / "earlier",
        ignore=shutil.ignore_patterns("*.crc", "popular_os*"),
    )
    (tmp_path / "earlier/popular_page201608/more.csv").write_text(
        "date,pagePath,count\n20160807,/start,01\n"
    )
    report_path = tmp_path / "earlier/referral_path20160807.json"
    report_path.write_text(report_path.read_text().replace("/cart", "/bag"))
    run("diff --run {0}/out --earlier-run {0}/earlier --out {0}/changed", status=1)
    assert [
        line
        for line in read_report_lines(tmp_path / "changed/verdicts")
        if line.endswith("fail")
    ] == [
        "popular_os201608,1,fail",
        "popular_page201608,1,fail",
        "referral_path20160807.json,4,fail",
    ]


def test_export_files_are_aggregated_sorted_and_sampled(run, tmp_path):
    run(f"traffic {RANGE_ARGS} --out {{0}}/out")
    assert read_report_lines(tmp_path / "out/visitorsPerMin20160806to20160807") == [
        "time,visitors",
        "201608070900,2",
    ]
    run("sort --exports {0}/exports --out {0}/out")
    run("sort --exports {0}/exports --out {0}/out", status=2)
    run("sample --exports {0}/out/sorted --every 2 --out {0}/out")
    (part_file,) = tmp_path.glob("out/sampled/*/part-*")
    assert json.loads(part_file.read_text())["fullVisitorId"] == "b"


def test_sort_preserves_name_of_single_input_file(run, tmp_path):
    run("sort --exports {0}/exports/ga_sessions_20160807.json --out {0}/out")
    assert list_visible_files(tmp_path / "out/sorted") == [
        "_SUCCESS",
        "file_name=ga_sessions_20160807.json",
    ]


def test_rank_pages_preserves_multiline_path(run, tmp_path):
    (tmp_path / "out/popular_page201608").mkdir(parents=True)
    csv_text = 'date,pagePath,count\n20160807,"/a\nb",9\n20160807,/short\n20160807,/long,5,5\n20160807,/c,1\n'
    (tmp_path / "out/popular_page201608/part.csv").write_text(csv_text)
    run("rank-pages --run {0}/out --out {0}/ranking")
    assert read_report_lines(tmp_path / "ranking")[1:] == [
        '2016-08-07,"/a',
        'b",9,1',
        "2016-08-07,/c,1,2",
    ]


def test_queries_run_on_table_merged_twice(run, tmp_path, spark, capsys):
    run(f"merge {RANGE_ARGS} --table {{0}}/web_visits.parquet")
    write_export(tmp_path / "exports", "20160806.json", [visit(START, "c")])
    run(
        f"restate {RANGE_ARGS} --table {{0}}/web_visits.parquet --report-table {{0}}/reports"
    )
    run("query --name visits_by_os --data {0} --out {0}/systems")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "systems"))) == [
        ("20160807", "Plan", 3)
    ]
    run("superseded --table {0}/web_visits.parquet --keep-updates 0")
    assert capsys.readouterr().out.endswith(
        f"\n{tmp_path}/web_visits.parquet/version=0000000001\n"
    )


def test_analyse_is_idempotent_for_same_date_range(run, tmp_path):
    for out in ("first", "second"):
        run(f"analyse {RANGE_ARGS} --table {{0}}/visits --out {{0}}/{out}")
        assert read_report_lines(tmp_path / out)[1:3] == [
            "browser,2016-08-07T09:00:00.000,Kite,2.0,",
            "duration,2016-08-07T09:00:00.000,,3.0,",
        ]


def test_tables_are_loaded_merged_and_refreshed(spark, run, folder):
    make_df(spark, [visit(START)]).write.parquet(str(folder / "history"))
    run(f"load {RANGE_ARGS} --table {{0}}/loaded")
    assert incremental.loaded_visits(folder / "loaded").read().count() == 2
    run(f"merge {RANGE_ARGS} --table {{0}}/merged --history {{0}}/history")
    origins_df = (
        incremental.open_merged_visits(folder / "merged").read().select("origin")
    )
    assert collect_sorted_rows(origins_df) == [("inserted",), ("replaced",)]
    run("refresh-pages --exports {0}/exports --table {0}/pages --history {0}/history")
    assert collect_sorted_rows(
        incremental.page_report(folder / "pages").read().drop("day")
    ) == [("/cart", 2, 2), ("/start", 2, 1)]


def test_replayed_visits_are_counted_served_and_repaired(run, folder):
    run(f"replay {RANGE_ARGS} --visits {{0}}/visits --home {{0}}/replay --once")
    run("count --visits {0}/visits --updates {0}/updates --home {0}/count --once")
    run("serve --updates {0}/updates --serving {0}/served --home {0}/serve --once")
    table = serving.ParquetServingTable(folder / "served")
    assert collect_sorted_rows(table.read()) == [(epoch_to_utc(START), 2)]
    run(f"feed {RANGE_ARGS} --visits {{0}}/visits --home {{0}}/feed --slice-rows 1")
    run("repair --visits {0}/visits --serving {0}/served")
    assert collect_sorted_rows(table.read()) == [(epoch_to_utc(START), 4)]


def test_live_pipeline_and_views_consume_topic(spark, run, folder, tmp_path):
    url = serving.new_embedded_database_url(spark)
    table = serving.SqlServingTable(spark, url, "served")
    table.create(make_df(spark, [], "served_minutes"))
    (tmp_path / "database.json").write_text(json.dumps({"url": url, "table": "served"}))
    run(f"feed {RANGE_ARGS} --visits {{0}}/visits --home {{0}}/feed")
    run(
        "live --visits {0}/visits --updates {0}/updates --serving {0}/database.json --home {0}/live --once"
    )
    assert collect_sorted_rows(table.read()) == [(epoch_to_utc(START), 2)]

    run("view --view sessions --visits {0}/visits --home {0}/sessions --once")
    assert visitor_views.VisitorSessions(folder / "sessions").result().count() == 2
    run(
        "view --view returning-visits --visits {0}/visits --home {0}/returning --once",
        status=2,
    )
    run("watch --exports {0}/exports --home {0}/breakdowns --once")
    assert report_views.DailyBreakdowns(folder / "breakdowns").result().count() == 3


def test_query_prints_or_writes_result(spark, run, awkward_dir, tmp_path, capsys):
    run(f"query --name traffic_per_hour --data {awkward_dir}")
    assert "visitors" in capsys.readouterr().out
    run(f"query --name visit_facts --data {awkward_dir} --out {{0}}/facts")
    assert spark.read.parquet(str(tmp_path / "facts")).count() == 541


@pytest.mark.parametrize(
    "mistake", [{"daily": "yes"}, {"stop_date": "201608"}, {"stop_date": "20160101"}]
)
def test_rejects_invalid_config_with_error_message(run, tmp_path, capsys, mistake):
    run("reports --config {0}/missing.json", status=2)
    write_config(tmp_path, **mistake)
    run("reports --config {0}/job.json --out {0}/out", status=2)
    assert capsys.readouterr().err.count("visitmill reports: ") == 2


def test_all_queries_are_listed_with_descriptions_and_mentioned_in_readme(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*QUERIES, *cli.COMMANDS] if f"`{name}`" not in readme
    ] == []


def test_example_config_is_valid():
    config = JobConfig.from_json(
        (Path(__file__).parents[1] / "examples/job.json").read_text()
    )
    assert config == JobConfig(
        DateRange(date(2016, 8, 1), date(2016, 8, 7)), True, True, "exports"
    )
