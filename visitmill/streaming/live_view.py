"""Tables updated incrementally from a stream of visits, counting every visit no matter how late it arrives.

The cost of a batch depends on its own size, not on the data already stored for its days. Per-visitor, per-page
and per-source data is held in keyed state, where a batch looks up only its own keys. Each table is either
append-only or has a bounded number of rows per day. Since lateness is unbounded, state is never evicted.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from visitmill.functions.clock import local_day
from visitmill.operators.parsing import parse_visit_keys, clear_raw_if_valid
from visitmill.schema import START
from visitmill.sources.day_table import DayTable
from visitmill.sources.paths import SharedPath
from visitmill.streaming.batches import (
    LARGE_STATE_SETTINGS,
    Batch,
    consume,
    consume_with_state,
)

# Batches are heavily skewed toward the current day, so spread each day across several write tasks.
BUCKETS_PER_DAY = 8


def shift_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Return the dates obtained by adding each of ``offsets`` (in days) to each of ``days``."""
    return {day + timedelta(days=offset) for day in days for offset in offsets}


def _with_day(visits: DataFrame) -> DataFrame:
    return visits.withColumn("day", local_day(START))


class LiveView(ABC):
    """A result table with subclass-defined ``columns``, stored under ``home`` with the job's other data."""

    columns: str

    def __init__(self, home: SharedPath) -> None:
        self.home = home
        self.table = self._day_table("result", self.columns)

    def follow(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start or resume the streaming queries that maintain the view."""
        return [
            consume(
                stream,
                self.home,
                self.parse,
                lambda visits, batch: self.apply(_with_day(visits), batch),
            )
        ]

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Validate the rows and add the visit fields that the view needs."""
        return clear_raw_if_valid(parse_visit_keys(raw_df, "value"), "value")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply a batch unless it is already committed. ``batch_df`` must have a ``day`` column."""
        if not batch.is_in(self.table):
            self.update(batch_df, batch)

    @abstractmethod
    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write the batch to all tables. Write ``self.table`` last, since it records the batch as committed."""

    def result(self) -> DataFrame:
        """Return the view as of the last committed batch."""
        return self.table.read().drop("day")

    def _day_table(self, name: str, columns: str) -> DayTable:
        return DayTable(self.home / name, f"day date, {columns}", BUCKETS_PER_DAY)


class StatefulView(LiveView):
    """A view updated from each batch's changes to Spark's keyed state, rather than directly from its visits.

    The number of state partitions is fixed at the cluster's core count when the view is first started.
    """

    # Pre-aggregated rows that seed the state.
    initial: DataFrame | None = None

    def follow(self, stream: DataFrame) -> list[StreamingQuery]:
        settings = {
            **LARGE_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": self.home.spark.sparkContext.defaultParallelism,
        }
        transforms = (
            self.parse,
            lambda visits: self.condense(_with_day(visits)),
            self.track,
        )
        return consume_with_state(
            stream, self.home, *transforms, self.apply, settings, self.initial
        )

    @abstractmethod
    def condense(self, visits: DataFrame) -> DataFrame:
        """Pre-aggregate a batch of valid visits for the stateful query, so that each key has only a few rows."""

    @abstractmethod
    def track(self, preaggregated_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation to the pre-aggregated stream. Runs in update output mode."""
