"""Shared streaming utilities: micro-batch handling, quarantining invalid rows and query lifecycle management.

After a crash, Spark replays the unfinished batch. Every output is written atomically under the batch's
name or together with its number, so retries are idempotent and write only the missing outputs.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from visitmill.session import cached, run_in_parallel, clone_session, create_local_df
from visitmill.sources.day_table import DayTable, Progress
from visitmill.sources.line_files import ANY_FILE_AGE
from visitmill.sources.paths import SharedPath
from visitmill.sources.quarantine import Quarantine

log = logging.getLogger(__name__)

# Session config key for the trigger interval. If unset, micro-batches run back to back.
BATCH_INTERVAL_KEY = "spark.visitmill.batchInterval"

# For unbounded state: store it in RocksDB on the executors' disks and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Subfolder of a job's home folder that holds the pre-aggregated input of its stateful query.
_PREAGGREGATED_FOLDER = "condensed"


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``stream`` identifies the checkpoint, since batch numbers restart at 0 for each new checkpoint."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"batch-{self.stream}-{self.number:010d}"

    @property
    def progress(self) -> Progress:
        return {self.stream: self.number}

    def is_in(self, table: DayTable) -> bool:
        """Return whether this batch's :attr:`progress` has already been committed to the table."""
        return table.progress().get(self.stream, -1) >= self.number


BatchHandler = Callable[[DataFrame, Batch], None]
Transform = Callable[[DataFrame], DataFrame]


def start_batches(
    stream: DataFrame, checkpoint_path: SharedPath, handler: BatchHandler
) -> StreamingQuery:
    """Start or resume a query that passes the new or updated rows of each batch to ``handler``."""
    stream_id = (checkpoint_path / "_identity").remembered_text(
        lambda: uuid4().hex[:12]
    )
    return (
        stream.writeStream.outputMode("update")
        .trigger(
            processingTime=stream.sparkSession.conf.get(BATCH_INTERVAL_KEY, "0 seconds")
        )
        .option("checkpointLocation", str(checkpoint_path))
        .foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, Batch(stream_id, batch_id))
        )
        .start()
    )


def consume(
    stream: DataFrame, home: SharedPath, parse: Transform, handler: BatchHandler
) -> StreamingQuery:
    """Parse each batch once, quarantine invalid rows in their raw form, and pass any valid rows to ``handler``.

    ``home`` holds the job's checkpoint and quarantine.
    """
    is_valid = col("valid")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df) as parsed_df:
            valid_count, invalid_count = parsed_df.agg(
                count_if(is_valid), count_if(~is_valid)
            ).first()
            log.info(
                "%s: batch %d has %d valid and %d invalid rows",
                home,
                batch.number,
                valid_count,
                invalid_count,
            )
            tasks = (
                [partial(handler, parsed_df.filter(is_valid), batch)]
                if valid_count
                else []
            )
            if invalid_count:
                tasks.append(
                    partial(
                        Quarantine(home).keep, parsed_df, stream.columns, batch.name
                    )
                )
            run_in_parallel(batch_df.sparkSession, tasks)

    return start_batches(parse(stream), home / "checkpoint", process_batch)


def consume_with_state(
    stream: DataFrame,
    home: SharedPath,
    parse: Transform,
    preaggregate: Transform,
    stateful_transform: Transform,
    handler: BatchHandler,
    settings: Mapping[str, str | int],
    initial_df: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Like :func:`consume`, but apply a stateful transformation to the valid rows before calling ``handler``.

    A stateful query has only one sink, so it cannot also quarantine rows. One query therefore parses each batch and
    writes the output of ``preaggregate`` to a folder. A second, configured with ``settings``, reads that folder,
    applies ``stateful_transform`` and passes the changes to ``handler``. The first waits for the second to keep
    their batches aligned. The pre-aggregated rows in ``initial_df`` seed the state once, before any other input.
    """
    folder = (home / _PREAGGREGATED_FOLDER).make_folder()
    written_paths = []

    def process_state_changes(changes_df: DataFrame, batch: Batch) -> None:
        # Always evaluate the batch so that the state is updated, even if an earlier attempt already wrote its output.
        with cached(changes_df):
            if changes_df.count():
                handler(changes_df, batch)
        # Both queries have finished all but the latest batch, so the older ones are safe to delete.
        while len(written_paths) > 1:
            written_paths.pop(0).discard()

    def forward_to_stateful_query(valid_df: DataFrame, batch: Batch) -> None:
        if not (batch_path := folder / batch.name).exists():
            with batch_path.publishing() as staging_path:
                preaggregate(valid_df).write.parquet(str(staging_path))
                written_paths.append(batch_path)
        stateful_query.processAllAvailable()
        progress = stateful_query.lastProgress
        if late_count := progress and sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning(
                "%s: batch %d came too late for %d closed windows",
                home,
                batch.number,
                late_count,
            )

    schema = preaggregate(parse(create_local_df(home.spark, [], stream.schema))).schema
    if initial_df is not None and not (folder / "initial").exists():
        with (folder / "initial").publishing() as staging_path:
            initial_df.write.parquet(str(staging_path))
    trigger_settings = {
        BATCH_INTERVAL_KEY: "0 seconds",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    reader = clone_session(
        home.spark, {**settings, **trigger_settings}
    ).readStream.schema(schema)
    preaggregated_df = reader.options(recursiveFileLookup=True, **ANY_FILE_AGE).parquet(
        str(folder)
    )
    stateful_query = start_batches(
        stateful_transform(preaggregated_df), home / "state", process_state_changes
    )
    return [consume(stream, home, parse, forward_to_stateful_query), stateful_query]


class StateFeedback:
    """Lets a :func:`consume_with_state` handler feed rows that an aggregation cannot compute back into the state."""

    def __init__(self, home: SharedPath) -> None:
        self._folder = home / _PREAGGREGATED_FOLDER
        self._written: list[SharedPath] = []

    def send(self, feedback_df: DataFrame, batch: Batch) -> None:
        """Add ``feedback_df`` to the next batch's input. Call this before the write that commits ``batch``."""
        if (feedback_path := self._folder / f"after-{batch.name}").exists():
            return
        with feedback_path.publishing() as staging_path:
            feedback_df.write.parquet(str(staging_path))
        self._written.append(feedback_path)
        # Keep the previous feedback too: it may be input to this batch, which would be replayed after a crash.
        while len(self._written) > 2:
            self._written.pop(0).discard()


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Callable[[], None]]:
    """Keep the queries running for the duration of the block and stop them on exit.

    Yields a function that blocks until they have processed all available input. List upstream queries first.
    """

    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        yield process_all_available
    finally:
        for query in queries:
            query.stop()


def await_queries(queries: Sequence[StreamingQuery], once: bool = False) -> None:
    """Wait until any query stops or fails or, with ``once``, all available input is processed; then stop them all."""
    with running(queries) as process_all_available:
        if once:
            process_all_available()
        # Poll in Python instead of blocking in the JVM so that an interrupt stops the queries cleanly.
        while not once and all(query.isActive for query in queries):
            time.sleep(1)
        for query in queries:
            if error := query.exception():
                raise error
