"""A versioned, day-partitioned Parquet table with atomic commits, so that jobs can resume after a crash.

Spark's partition overwrite deletes old files before moving new ones in, and cannot commit input progress
with the data. Here each commit writes its partitions to a new ``version=N`` directory, together with a small
manifest of all partition locations and the job's progress, and publishes them with a single rename.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from visitmill.session import create_local_df
from visitmill.sources.paths import SharedPath

Day = date | None
Progress = Mapping[str, Any]

# Tiered compaction: this many same-level segments of a partition are merged into one at the next level.
PIECES_PER_MERGE = 16
# Unreferenced versions are retained for this many commits, as readers may still be using them.
GRACE_UPDATES = 16

_NO_DAY = "day=__HIVE_DEFAULT_PARTITION__"


class _Segment(NamedTuple):
    """The rows written to one day partition by ``version``. ``merges`` is the compaction level."""

    version: int
    merges: int


_SegmentsByDay = Mapping[str, list[_Segment]]


class _Manifest(NamedTuple):
    version: int
    pieces: _SegmentsByDay
    progress: Progress


def collect_distinct_days(df: DataFrame) -> list[Day]:
    """Collect the distinct ``day`` values. The result size is bounded by the number of days, not rows."""
    return [row.day for row in df.select("day").distinct().collect()]


class DayTable:
    """A table partitioned by a nullable ``day`` column. Supports a single writer and concurrent readers.

    On write, each day's rows are hashed into ``shares_per_day`` buckets; Spark coalesces small shuffle partitions
    and splits large ones. Pass None to skip the shuffle when the input is roughly in time order.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        shares_per_day: int | None = 1,
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._shares_per_day = shares_per_day
        self._last_used: dict[int, int] = {}

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._index().version

    def exists(self) -> bool:
        return self.version() > 0

    def progress(self) -> Progress:
        """Return the committed progress metadata, which records the input already processed."""
        return self._index().progress

    def days(self) -> list[date]:
        """Return the non-null days that have rows, in ascending order."""
        return sorted(self.days_written_after(0))

    def days_written_after(self, version: int) -> set[date]:
        partitions = {
            name
            for name, segments in self._index().pieces.items()
            if segments[-1].version > version
        }
        return {
            date.fromisoformat(name.removeprefix("day="))
            for name in partitions - {_NO_DAY}
        }

    def superseded(self, keep_updates: int = GRACE_UPDATES) -> list[SharedPath]:
        """Return directories that have been unreferenced for the last ``keep_updates`` commits and can be deleted."""
        latest, referenced = self.version(), set()
        versions = [
            int(name.removeprefix("version=")) for name in self.folder.names("version=")
        ]
        for version in (
            version for version in versions if version >= latest - keep_updates
        ):
            segments_by_day = self._index_in(self._version(version)).pieces
            referenced.update(
                (segment.version, name)
                for name in segments_by_day
                for segment in segments_by_day[name]
            )
        expired_paths = []
        for version in (
            version for version in versions if version < latest - keep_updates
        ):
            version_dir = self._version(version)
            expired = [
                name
                for name in version_dir.names("day=")
                if (version, name) not in referenced
            ]
            expired_paths += (
                [version_dir]
                if expired == version_dir.names("day=")
                else [version_dir / name for name in expired]
            )
        return expired_paths

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read a snapshot of the given days (all by default). Later commits are not visible in the result."""
        return self._scan(
            self._index().pieces if days is None else self._pieces_of(days)
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows to their day partitions, compacting segments when the threshold is reached."""
        recent_segments = {
            name: segments[-PIECES_PER_MERGE:]
            for name, segments in self._index().pieces.items()
        }
        to_compact = {
            name: segments
            for name, segments in recent_segments.items()
            if len(segments) == PIECES_PER_MERGE
            and segments[0].merges == segments[-1].merges
        }
        df = df.select(*self.schema.names)
        self._commit(
            df.unionByName(self._scan(to_compact)) if to_compact else df,
            to_compact,
            progress,
        )

    def replace_days(
        self, days: Iterable[Day], df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Files in other partitions are not modified."""
        self._commit(df.select(*self.schema.names), self._pieces_of(days), progress)

    def add_to_totals(
        self,
        days: Collection[Day],
        increments: DataFrame,
        measures: Sequence[str],
        progress: Progress,
    ) -> None:
        """Merge ``increments`` into the stored totals for ``days``, summing ``measures`` by all other columns."""
        keys = [name for name in self.schema.names if name not in measures]
        combined = self.read(days).unionByName(increments.select(*self.schema.names))
        self.replace_days(
            days,
            combined.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in measures]
            ),
            progress,
        )

    def _version(self, version: int) -> SharedPath:
        return self.folder / f"version={version:010d}"

    def _index(self) -> _Manifest:
        latest = self.folder.last_name("version=")
        return self._index_in(self.folder / latest) if latest else _Manifest(0, {}, {})

    def _index_in(self, version: SharedPath) -> _Manifest:
        payload = json.loads((version / "_index.json").read_text())
        segments_by_day = {
            name: [_Segment(*segment) for segment in segments]
            for name, segments in payload["pieces"].items()
        }
        return _Manifest(payload["version"], segments_by_day, payload["progress"])

    def _pieces_of(self, days: Iterable[Day]) -> _SegmentsByDay:
        partitions = {f"day={day.isoformat()}" if day else _NO_DAY for day in days}
        return {
            name: segments
            for name, segments in self._index().pieces.items()
            if name in partitions
        }

    def _scan(self, segments_by_day: _SegmentsByDay) -> DataFrame:
        spark = self.folder.spark
        paths = [
            str(self._version(segment.version) / name)
            for name, segments in segments_by_day.items()
            for segment in segments
        ]
        if not paths:
            return create_local_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", str(self.folder))
        return reader.parquet(*paths).select(*self.schema.names)

    def _commit(
        self, df: DataFrame, replaced: _SegmentsByDay, progress: Progress | None
    ) -> None:
        previous_manifest = self._index()
        new_version = previous_manifest.version + 1
        segments_by_day = {
            name: retained
            for name, segments in previous_manifest.pieces.items()
            if (
                retained := [
                    segment
                    for segment in segments
                    if segment not in replaced.get(name, [])
                ]
            )
        }
        if self._shares_per_day:
            bucket = pmod(F.hash(*df.columns), lit(self._shares_per_day))
            df = (
                df.withColumn("share", bucket)
                .hint("rebalance", "day", "share")
                .drop("share")
            )
        with self._version(new_version).publishing() as staging_dir:
            df.write.partitionBy("day").parquet(str(staging_dir))
            for name in staging_dir.names("day="):
                compaction_level = (
                    replaced[name][0].merges + 1 if name in replaced else 0
                )
                segments_by_day.setdefault(name, []).append(
                    _Segment(new_version, compaction_level)
                )
            manifest = _Manifest(
                new_version,
                segments_by_day,
                {**previous_manifest.progress, **(progress or {})},
            )
            (staging_dir / "_index.json").write_text(json.dumps(manifest._asdict()))
        self._last_used[new_version] = new_version
        self._drop_unused_own_versions(manifest)

    def _drop_unused_own_versions(self, manifest: _Manifest) -> None:
        referenced_versions = {
            segment.version
            for segments in manifest.pieces.values()
            for segment in segments
        }
        for version, last_used in list(self._last_used.items()):
            if version in referenced_versions:
                self._last_used[version] = manifest.version
            elif manifest.version - last_used > GRACE_UPDATES:
                self._version(version).discard()
                del self._last_used[version]
