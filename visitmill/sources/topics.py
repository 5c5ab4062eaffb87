"""Message topics backed by Kafka or emulated with a folder of Parquet segments.

Published rows have a binary ``value`` and may have a ``key`` and ``headers`` (a map of strings). Consumed
rows have ``partition_id``, ``msg_offset``, ``arrived_at`` and ``value``.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    map_entries,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from visitmill.session import batch_bytes
from visitmill.sources.line_files import ANY_FILE_AGE
from visitmill.sources.paths import SharedPath

ARRIVAL_ORDER = ("arrived_at", "partition_id", "msg_offset")

MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp, value binary"
)
RECORD_SCHEMA = f"{MESSAGE_SCHEMA}, key string, headers map<string, string>"

# Assumed message size, needed because the Kafka source limits batches by message count rather than bytes.
_MESSAGE_BYTES = 1000


def with_arrival_metadata(records: DataFrame, batch_name: str) -> DataFrame:
    """Add arrival metadata and apply ``RECORD_SCHEMA``. Each batch is one topic partition, with offsets in row order.

    Records read from another topic keep their existing arrival metadata.
    """
    if "arrived_at" not in records.columns:
        arrival_columns = (
            current_timestamp(),
            shiftrightunsigned(xxhash64(lit(batch_name)), 1),
            monotonically_increasing_id(),
        )
        records = records.withColumns(dict(zip(ARRIVAL_ORDER, arrival_columns)))
    return records.to(StructType.fromDDL(RECORD_SCHEMA))


class Topic(Protocol):
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, in micro-batches of bounded size."""

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently retained in the topic."""

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Publish ``records`` as the batch identified by ``batch_name``."""

    def take_over(self, file: SharedPath, batch_name: str) -> None:
        """Append a Parquet file of :func:`with_arrival_metadata` records to the topic in order, and move the file."""


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic. Each batch is published atomically, and only once, as a file or subfolder."""

    folder: SharedPath

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, **ANY_FILE_AGE
        )
        return reader.option("maxBytesPerTrigger", batch_bytes(spark)).parquet(
            str(self.folder.make_folder())
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages, including their ``key`` and ``headers``."""
        reader = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(str(self.folder.make_folder()))

    def publish(self, records: DataFrame, batch_name: str) -> None:
        segment = self.folder / batch_name
        if not segment.exists():
            with segment.publishing() as staging_path:
                with_arrival_metadata(records, batch_name).write.parquet(
                    str(staging_path)
                )

    def take_over(self, file: SharedPath, batch_name: str) -> None:
        """Move the file into the topic with a unique modification time (in ms), since streams order files by it."""
        file.touch(time.time_ns() // 10**6)
        file.move_to(self.folder.make_folder() / f"{batch_name}.parquet")
        time.sleep(0.001)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Delivery is at-least-once: task or batch retries resend."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", batch_bytes(spark) // _MESSAGE_BYTES + 1
        )
        return from_kafka_records(
            reader.format("kafka").options(**self.read_options()).load()
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, records: DataFrame, batch_name: str) -> None:
        to_kafka_records(records).write.format("kafka").options(
            **self.write_options()
        ).save()

    def take_over(self, file: SharedPath, batch_name: str) -> None:
        self.publish(
            file.spark.read.parquet(str(file))
            .coalesce(1)
            .sortWithinPartitions(*ARRIVAL_ORDER),
            batch_name,
        )
        file.move_to(file.parent / f"_sent-{batch_name}")

    def read_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from the Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        "value",
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records to the schema expected by the Kafka sink."""
    records = records.select(
        *[name for name in ("key", "value", "headers") if name in records.columns]
    )
    if "headers" in records.columns:
        return records.withColumn(
            "headers", map_entries(col("headers").cast("map<string, binary>"))
        )
    return records


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name[?option=value&...]``, otherwise a folder topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(SharedPath(spark, address))
    parsed_url = urlsplit(address)
    if not parsed_url.netloc or not parsed_url.path[1:]:
        raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(
        parsed_url.netloc, parsed_url.path[1:], dict(parse_qsl(parsed_url.query))
    )
