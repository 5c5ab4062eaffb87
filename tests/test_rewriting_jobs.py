"""Test sorting and sampling of export files that span many input splits. Malformed lines are synthetic."""

import json
import random

import pytest

from tests.builders import write_export
from tests.compare import collect_sorted_rows
from visitmill.jobs import rewriting
from visitmill.session import clone_session
from visitmill.sources.exports import read_exports
from visitmill.sources.quarantine import Quarantine

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": 9000,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
UNSORTABLE_LINES = ["", " cut off ", '{"visitStartTime":"5"}']


@pytest.fixture(scope="module")
def session(spark):
    return clone_session(spark, SMALL_PARTITIONS_CONF)


@pytest.fixture
def files(tmp_path) -> dict[str, list[str]]:
    rng = random.Random(3)
    random_lines = [
        f' {{"n":"{rng.choice("aZé～🎁")}","visitStartTime":{rng.randrange(-5, 40)}}}\t\r'
        for _ in range(2000)
    ]
    contents = {
        "20160801.json": random_lines + ['{"visitStartTime":7}'] * 1000,
        "a+b=100% (2).json": random_lines[:199],
        "x": [],
    }
    contents["20160801.json"] += UNSORTABLE_LINES
    for name, lines in contents.items():
        rng.shuffle(lines)
        write_export(tmp_path / "in put", name, lines)
    return {f"ga_sessions_{name}": lines for name, lines in contents.items()}


def number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return sorted(
        (name, *entry)
        for name, lines in files.items()
        for entry in enumerate(lines, start=1)
    )


def test_sorting_orders_by_start_time_then_text_and_is_idempotent(
    session, files, folder, tmp_path
):
    def sort_lines(lines: list[str]) -> list[str]:
        stripped = [line.strip() for line in lines if line not in UNSORTABLE_LINES]
        return sorted(
            stripped, key=lambda line: (json.loads(line)["visitStartTime"], line)
        )

    expected = {name: sort_lines(lines) for name, lines in files.items()}
    for in_dir, out_dir in (("in put", "once"), ("once/sorted", "twice")):
        result = rewriting.sort_files(
            read_exports(session, str(folder / in_dir), numbered=True), folder / out_dir
        )
        assert collect_sorted_rows(result.drop("visitStartTime")) == number_lines(
            expected
        )
    assert collect_sorted_rows(
        read_exports(session, str(folder / "twice/sorted"), numbered=True)
    ) == number_lines(expected)

    part_files = sorted(
        (tmp_path / "once/sorted/file_name=ga_sessions_20160801.json").glob("part-*")
    )
    assert len(part_files) > 4
    assert (
        "".join(path.read_text() for path in part_files)
        == "\n".join(expected["ga_sessions_20160801.json"]) + "\n"
    )
    assert collect_sorted_rows(Quarantine(folder / "once").read("line string")) == [
        (line,) for line in UNSORTABLE_LINES
    ]


@pytest.mark.parametrize("has_gaps", [False, True])
def test_sampling_keeps_every_hundredth_line_in_order(session, files, folder, has_gaps):
    lines_df = read_exports(session, str(folder / "in put"), numbered=True)
    result = rewriting.sample_files(lines_df, folder, has_gaps=has_gaps)
    assert collect_sorted_rows(result) == [
        row for row in number_lines(files) if row[1] % 100 == 0
    ]
    written_df = read_exports(session, str(folder / "sampled"), numbered=True)
    assert collect_sorted_rows(written_df) == number_lines(
        {name: lines[99::100] for name, lines in files.items()}
    )
