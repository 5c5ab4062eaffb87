"""Ingestion step shared by all jobs that read export files: parse them once and quarantine invalid lines."""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from visitmill.functions.clock import local_day
from visitmill.operators.groups import fingerprint, repartition_if_few_splits
from visitmill.operators.parsing import parse_visit_lines, clear_raw_if_valid
from visitmill.schema import START
from visitmill.sources.exports import MODIFICATION_TIME
from visitmill.sources.paths import SharedPath
from visitmill.sources.quarantine import Quarantine
from visitmill.sources.scratch import shared_folder, materialize

log = logging.getLogger(__name__)


class FileVersion(NamedTuple):
    """A file's content fingerprint and, if known, its modification time in epoch milliseconds."""

    content: str
    modified: int | None


@dataclass(frozen=True)
class IngestBatch:
    """Valid ``visits`` with ``file_name`` and local ``day`` columns, their distinct ``days`` and all ``files`` read."""

    visits: DataFrame
    days: list[date]
    files: dict[str, FileVersion]


def _with_version_columns(lines: DataFrame) -> DataFrame:
    line_hash = xxhash64(
        *[name for name in ("line_no", "line") if name in lines.columns]
    )
    mtime_ms = (
        unix_millis(MODIFICATION_TIME)
        if MODIFICATION_TIME in lines.columns
        else lit(None).cast("bigint")
    )
    return lines.withColumns({"line_hash": line_hash, "modified": mtime_ms}).drop(
        MODIFICATION_TIME
    )


def _version() -> Column:
    return struct(fingerprint("line_hash"), F.max("modified")).alias("version")


def compute_file_versions(lines: DataFrame) -> dict[str, FileVersion]:
    """Compute each file's version without parsing it. Line order affects the fingerprint if lines are numbered."""
    versions = _with_version_columns(lines).groupBy("file_name").agg(_version())
    return {name: FileVersion(*version) for name, version in versions.collect()}


@contextmanager
def intake(
    lines: DataFrame, output: SharedPath, needs_hits: Column | bool = True
) -> Iterator[IngestBatch]:
    """Parse export lines into a temporary Parquet table that exists for the duration of the ``with`` block.

    The JSON is parsed only once, and each downstream query reads only the columns it needs.
    Hits make up most of the data, so they are retained only for visits matching ``needs_hits``.
    Invalid non-blank lines are quarantined under ``output``.
    """
    is_valid, day = col("valid"), local_day(START)
    is_rejected = ~is_valid & ~col("blank")
    parsed = clear_raw_if_valid(
        parse_visit_lines(_with_version_columns(repartition_if_few_splits(lines))),
        "line",
    )
    with shared_folder(lines.sparkSession).temporary_child("intake") as temp_folder:
        parsed = materialize(
            parsed.withColumn("hits", when(lit(needs_hits), col("hits"))), temp_folder
        )
        aggregations = [
            collect_set(when(is_valid, day)),
            count_if(is_valid),
            count_if(is_rejected),
        ]
        file_stats = parsed.groupBy("file_name").agg(_version(), *aggregations)
        file_stats = sorted(
            file_stats.toDF("name", "version", "days", "visits", "rejects").collect()
        )
        files = {row.name: FileVersion(*row.version) for row in file_stats}
        visit_count = sum(row.visits for row in file_stats)
        rejected_count = sum(row.rejects for row in file_stats)
        log.info(
            "%d export files hold %d visits and %d invalid lines",
            len(files),
            visit_count,
            rejected_count,
        )
        if rejected_count:
            batch_id = hashlib.sha256(
                repr([(name, files[name].content) for name in files]).encode()
            ).hexdigest()[:16]
            Quarantine(output).keep(
                parsed.filter(is_rejected),
                lines.drop(MODIFICATION_TIME).columns,
                f"files-{batch_id}",
            )
        valid_visits = parsed.filter(is_valid).drop(
            "valid", "problem", "blank", "line", "line_hash", "modified"
        )
        yield IngestBatch(
            valid_visits.withColumn("day", day),
            sorted({day for row in file_stats for day in row.days}),
            files,
        )
