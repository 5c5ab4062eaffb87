"""The streaming pipeline: count visits per minute, publish changed counts and upsert them into the serving table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from visitmill.functions.clock import MINUTE, floor_to
from visitmill.operators.audits import LATENESS_LIMIT
from visitmill.operators.parsing import (
    parse_count_updates,
    parse_visit_keys,
    clear_raw_if_valid,
)
from visitmill.schema import START, VISITOR_ID
from visitmill.sources.paths import SharedPath
from visitmill.sources.serving import ServingTable, latest_counts
from visitmill.sources.topics import Topic
from visitmill.streaming.batches import Batch, consume, consume_with_state

# The state holds only open one-minute windows, so it stays small at any message rate.
# With a single stateful operator, Spark closes a window immediately rather than one batch later.
_COUNTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def _parse_starts(messages: DataFrame) -> DataFrame:
    return clear_raw_if_valid(parse_visit_keys(messages, "value"), "value").drop(
        VISITOR_ID
    )


def _aggregate_minute_counts(visits: DataFrame) -> DataFrame:
    """Count a batch's visits per minute. Each minute keeps its latest start time, which is all the watermark needs."""
    max_event_time = timestamp_seconds(F.max(START)).alias("event_time")
    return visits.groupBy(floor_to(START, MINUTE).alias("minute")).agg(
        max_event_time, count("*").alias("visits")
    )


def running_counts(minutes: DataFrame, lateness: int = LATENESS_LIMIT) -> DataFrame:
    """Return ``begin`` and ``num`` per minute of visit start; each window closes ``lateness`` seconds after its end."""
    windows = minutes.withWatermark("event_time", f"{lateness} seconds").groupBy(
        window("event_time", "1 minute")
    )
    return windows.agg(F.sum("visits").alias("num")).select(
        col("window.start").alias("begin"), "num"
    )


def serialize_count_updates(counts: DataFrame) -> DataFrame:
    """Serialize counts as JSON with ``begin`` in UTC, keyed by minute so Kafka keeps each minute's updates in order."""
    value = to_json(struct("begin", "num"), {"timeZone": "UTC"})
    return counts.select(
        unix_seconds("begin").cast("string").alias("key"),
        value.cast("binary").alias("value"),
    )


def get_latest_counts(updates: DataFrame) -> DataFrame:
    """Return the latest published count for each minute, with ``begin`` as a timezone-aware timestamp."""
    begin = concat(col("begin").cast("string"), lit("Z")).cast("timestamp")
    return latest_counts(parse_count_updates(updates).filter("valid")).withColumn(
        "begin", begin
    )


def start_count_publisher(
    visits: Topic, updates_topic: Topic, home: SharedPath
) -> list[StreamingQuery]:
    """Publish running totals for the minutes updated by each batch of visits, and log any dropped late data."""

    def publish_counts(updated_counts: DataFrame, batch: Batch) -> None:
        updates_topic.publish(serialize_count_updates(updated_counts), batch.name)

    transforms = _parse_starts, _aggregate_minute_counts, running_counts
    return consume_with_state(
        visits.subscribe(home.spark),
        home,
        *transforms,
        publish_counts,
        _COUNTER_SETTINGS,
    )


def start_upserts(
    updates_topic: Topic, table: ServingTable, home: SharedPath
) -> StreamingQuery:
    """Upsert count updates into the serving table, starting from the topic's earliest offset."""
    return consume(
        updates_topic.subscribe(home.spark),
        home,
        parse_count_updates,
        lambda valid_df, _: table.upsert(valid_df),
    )


def start_streaming_pipeline(
    visits: Topic, updates_topic: Topic, table: ServingTable, home: SharedPath
) -> list[StreamingQuery]:
    """Start the count publisher and the upsert query. Each has its own checkpoint and resumes independently."""
    return [
        *start_count_publisher(visits, updates_topic, home / "counter"),
        start_upserts(updates_topic, table, home / "upserts"),
    ]
