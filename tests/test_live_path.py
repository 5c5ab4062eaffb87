"""Tests for the feed, minute counter and serving table. Corrupt messages and broker addresses are synthetic."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from tests.builders import (
    local_to_epoch,
    make_df,
    make_message,
    epoch_to_utc,
    visit,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from visitmill.jobs.repair import repair_minute_counts
from visitmill.operators.parsing import parse_count_updates, parse_visit_keys
from visitmill.plans import streams, streams_sql
from visitmill.session import BATCH_BYTES_KEY, clone_session, create_local_df
from visitmill.sources import serving, topics
from visitmill.sources.dataset import read_table
from visitmill.sources.quarantine import Quarantine
from visitmill.sources.topics import FolderTopic
from visitmill.streaming import minute_counts
from visitmill.streaming.batches import running

# 12:00 UTC.
NOON = local_to_epoch("2016-08-07 05:00")


def minute_timestamp(minute_offset: int) -> datetime:
    return epoch_to_utc(NOON + 60 * minute_offset)


@pytest.fixture(params=["parquet", "sql"])
def table(request, spark, folder) -> serving.ServingTable:
    initial_df = make_df(
        spark,
        [
            {"begin": minute_timestamp(0), "num": 50},
            {"begin": minute_timestamp(9), "num": None},
        ],
        "served_minutes",
    )
    if request.param == "parquet":
        return serving.ParquetServingTable(folder / "served", initial_df)
    sql_table = serving.SqlServingTable(
        spark, serving.new_embedded_database_url(spark), "served"
    )
    sql_table.create(initial_df)
    return sql_table


def test_counter_publishes_updates_closes_old_windows_and_resumes(
    spark, folder, caplog
):
    visits_topic = FolderTopic(folder / "visits")
    updates_topic = FolderTopic(folder / "updates")
    consumed = []

    def send(process_available, *values) -> dict[str, int]:
        records = [
            visit(NOON + value) if isinstance(value, int) else value for value in values
        ]
        messages_df = make_df(
            spark,
            [make_message(*entry) for entry in enumerate(records)],
            "visit_messages",
        )
        visits_topic.publish(
            messages_df.select("value"), f"lot-{len(visits_topic.folder.names())}"
        )
        process_available()
        published = (
            updates_topic.retained(spark)
            .orderBy(*topics.ARRIVAL_ORDER)
            .collect()[len(consumed) :]
        )
        consumed.extend(published)
        return {
            update["begin"]: update["num"]
            for update in (json.loads(row.value) for row in published)
        }

    with running(
        minute_counts.start_count_publisher(visits_topic, updates_topic, folder)
    ) as process_available:
        assert send(process_available, 0, 59, 60, b"\xff") == {
            "2016-08-07T12:00:00.000Z": 2,
            "2016-08-07T12:01:00.000Z": 1,
        }
        assert send(process_available, 719) == {"2016-08-07T12:11:00.000Z": 1}
    with running(
        minute_counts.start_count_publisher(visits_topic, updates_topic, folder)
    ) as process_available:
        assert send(process_available, None) == {}
        assert send(process_available, 59, 60) == {"2016-08-07T12:01:00.000Z": 2}
    assert collect_sorted_rows(Quarantine(folder).read("value binary")) == [
        (None,),
        (b"\xff",),
    ]
    assert caplog.text.count("came too late for 1 closed windows") == 1


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_minute_counts_drop_only_late_visits(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = dict(collect_sorted_rows(streams.stream_minute_counts(spark, data_dir)))
    for window_start, message_count, late_count, _ in run_sql(
        streams_sql.LATE_MESSAGE_AUDIT, data_dir
    )[1]:
        assert (
            message_count - late_count <= counts.pop(window_start, 0) <= message_count
        )
    assert not counts


def test_end_to_end_pipeline_serves_published_counts(spark, awkward_dir):
    expected = dict(
        collect_sorted_rows(read_table(spark, awkward_dir, "served_minutes"))
    )
    expected.update(
        collect_sorted_rows(streams.stream_minute_counts(spark, awkward_dir))
    )
    assert collect_sorted_rows(
        streams.broker_to_database_counts(spark, awkward_dir)
    ) == sorted(expected.items())


def test_database_counts_exclude_late_visits_for_closed_windows(spark, tmp_path):
    seconds = [0, 30, 3600, 3601, 3660, 3661, 10, 3602, 3720]
    messages = [
        make_message(offset, visit(NOON + second))
        for offset, second in enumerate(seconds)
    ]
    initial_rows = [
        {"begin": minute_timestamp(0), "num": 50},
        {"begin": minute_timestamp(9), "num": 4},
    ]
    data_dir = write_tables(
        tmp_path, visit_messages=messages, served_minutes=initial_rows
    )
    counts_df = streams.broker_to_database_counts(spark, data_dir)
    assert collect_sorted_rows(counts_df) == [
        (minute_timestamp(0), 2),
        (minute_timestamp(9), 4),
        (minute_timestamp(60), 3),
        (minute_timestamp(61), 2),
        (minute_timestamp(62), 1),
    ]


def test_database_url_is_required_on_a_cluster():
    with pytest.raises(ValueError, match=serving.DATABASE_URL_KEY):
        serving.get_database_url(
            SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf={})
        )


@pytest.mark.parametrize("name", ["replay_session_files", "stream_daily_breakdowns"])
def test_results_match_sql_with_one_export_file_per_batch(spark, awkward_dir, name):
    result_df = getattr(streams, name)(
        clone_session(spark, {BATCH_BYTES_KEY: 1}), awkward_dir
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        run_sql(getattr(streams_sql, name.upper()), awkward_dir)[1],
    )


def test_upsert_keeps_latest_arrival_and_is_idempotent(spark, table):
    def make_update(
        offset: int, minute_offset: int, count: int, arrival_second: int, partition: int
    ):
        return make_message(
            offset,
            {"begin": minute_timestamp(minute_offset).isoformat(), "num": count},
            arrival_second,
            partition,
        )

    messages = [
        make_update(9, 0, 70, arrival_second=1, partition=1),
        make_update(1, 0, 3, arrival_second=2, partition=0),
    ]
    messages += [
        make_update(5, 1, 8, arrival_second=3, partition=0),
        make_update(2, 1, 6, arrival_second=3, partition=1),
    ]
    for _ in range(2):
        table.upsert(parse_count_updates(make_df(spark, messages, "count_messages")))
        assert collect_sorted_rows(table.read()) == [
            (minute_timestamp(0), 3),
            (minute_timestamp(1), 6),
            (minute_timestamp(9), None),
        ]


def test_upsert_ignores_stale_update_in_later_batch(spark, table):
    for arrival_second, count, expected in [
        (5, 7, 7),
        (4, 6, 7),
        (-(10**10), 5, 7),
        (6, 2, 2),
    ]:
        update = make_message(
            0, {"begin": minute_timestamp(0).isoformat(), "num": count}, arrival_second
        )
        table.upsert(parse_count_updates(make_df(spark, [update], "count_messages")))
        assert collect_sorted_rows(table.read())[0] == (minute_timestamp(0), expected)


def test_repair_is_idempotent(spark, table):
    messages_df = make_df(
        spark,
        [make_message(second, visit(NOON + second)) for second in (0, 1, 60)],
        "visit_messages",
    )
    unchanged_row = (minute_timestamp(9), None, None, "kept")
    first_run, second_run = (
        collect_sorted_rows(repair_minute_counts(messages_df, table)) for _ in range(2)
    )
    assert first_run == [
        (minute_timestamp(0), 50, 2, "updated"),
        (minute_timestamp(1), None, 1, "inserted"),
        unchanged_row,
    ]
    assert second_run == [
        (minute_timestamp(0), 2, 2, "confirmed"),
        (minute_timestamp(1), 1, 1, "confirmed"),
        unchanged_row,
    ]
    assert collect_sorted_rows(table.read()) == [
        (minute_timestamp(0), 2),
        (minute_timestamp(1), 1),
        (minute_timestamp(9), None),
    ]


def test_parses_kafka_url_into_connector_options(spark):
    topic = topics.open_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/visits?startingOffsets=latest"
    )
    common_options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "startingOffsets": "latest",
    }
    assert topic.read_options() == {**common_options, "subscribe": "visits"}
    assert topic.write_options() == {**common_options, "topic": "visits"}
    assert (
        topics.open_topic(spark, "kafka://one.invalid:9092/visits").read_options()[
            "startingOffsets"
        ]
        == "earliest"
    )
    with pytest.raises(ValueError, match="expected kafka://"):
        topics.open_topic(spark, "kafka://one.invalid:9092")


def test_converts_records_to_and_from_kafka_schema(spark):
    outgoing_df = create_local_df(
        spark,
        [("k", b"v", {"h": "x"})],
        "key string, value binary, headers map<string, string>",
    )
    assert topics.to_kafka_records(outgoing_df).collect() == [
        ("k", b"v", [("h", b"x")])
    ]
    incoming_df = create_local_df(
        spark, [(b"v", 2, 7)], "value binary, partition int, offset bigint"
    )
    messages_df = topics.from_kafka_records(
        incoming_df.withColumn("timestamp", timestamp_seconds(lit(NOON)))
    )
    assert (
        ", ".join(" ".join(column) for column in messages_df.dtypes)
        == topics.MESSAGE_SCHEMA
    )
    assert collect_sorted_rows(messages_df) == [(2, 7, minute_timestamp(0), b"v")]


def test_mysql_uses_dialect_specific_upsert():
    assert "ON DUPLICATE KEY UPDATE" in serving.merge_statement(
        "jdbc:mysql://db.invalid/site", "served", "staged"
    )
    assert serving.merge_statement(
        "jdbc:postgresql://db.invalid/site", "served", "staged"
    ).startswith("MERGE INTO")
