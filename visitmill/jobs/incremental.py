"""Jobs that incrementally update a stored table from export files.

File names and fingerprints are committed atomically with their rows. Each job is therefore idempotent: it can
be rerun with the same or additional files, or after a crash, and ingests every file exactly once. A previously
ingested file whose content has changed is merged again; append-only jobs reject it.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    from_json,
    lit,
    map_contains_key,
    struct,
    try_element_at,
    unix_millis,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType, StructType

from visitmill.functions.clock import local_day
from visitmill.functions.visit import has_valid_start
from visitmill.jobs.intake import (
    IngestBatch,
    FileVersion,
    compute_file_versions,
    intake,
)
from visitmill.operators.groups import join_summaries
from visitmill.operators.pages import count_hits
from visitmill.schema import START, VISIT_SCHEMA, VISITOR_ID, struct_of
from visitmill.sources.day_table import DayTable, Progress, collect_distinct_days
from visitmill.sources.exports import MODIFICATION_TIME
from visitmill.sources.paths import SharedPath
from visitmill.sources.scratch import materialize

_LOADED_SCHEMA = StructType(
    [*VISIT_SCHEMA, *struct_of(file_name=StringType(), day=DateType())]
)
_MERGED_SCHEMA = StructType(
    [*_LOADED_SCHEMA, *struct_of(line_no=LongType(), origin=StringType())]
)


def _find_changed_files(
    lines: DataFrame, known_files: Mapping[str, FileVersion], mtime_map: Column
) -> list[str]:
    """Return the known files whose content changed. Files whose mtime still matches ``mtime_map`` are not read."""
    candidates = lines.filter(map_contains_key(mtime_map, col("file_name")))
    if MODIFICATION_TIME in lines.columns:
        candidates = candidates.filter(
            ~unix_millis(MODIFICATION_TIME).eqNullSafe(
                try_element_at(mtime_map, "file_name")
            )
        )
    return sorted(
        name
        for name, version in compute_file_versions(candidates).items()
        if version.content != known_files[name].content
    )


def _ingest_files(
    lines: DataFrame,
    table: DayTable,
    apply_batch: Callable[[IngestBatch, Progress], None],
    takes_changes: bool = False,
) -> list[str]:
    """Call ``apply_batch`` with the visits from new or changed files and return the file names."""
    known_files = {
        name: FileVersion(*version)
        for name, version in table.progress().get("files", {}).items()
    }
    mtimes_json = json.dumps(
        {name: version.modified for name, version in known_files.items()}
    )
    mtime_map = from_json(lit(mtimes_json), "map<string, bigint>")
    changed_files = (
        _find_changed_files(lines, known_files, mtime_map) if known_files else []
    )
    if changed_files and not takes_changes:
        raise ValueError(
            f"{table.folder} holds other versions of {', '.join(changed_files)}; only a merge can replace them"
        )
    should_ingest = ~map_contains_key(mtime_map, col("file_name")) | col(
        "file_name"
    ).isin(changed_files)
    with intake(lines.filter(should_ingest), table.folder) as batch:
        if batch.files:
            apply_batch(batch, {"files": known_files | batch.files})
        return list(batch.files)


def loaded_visits(folder: SharedPath) -> DayTable:
    """Open the target table of :func:`load_exports`: full visit records with ``file_name`` and local ``day``."""
    return DayTable(folder, _LOADED_SCHEMA, shares_per_day=None)


def load_exports(lines: DataFrame, table: DayTable) -> list[str]:
    """Append the visits from new files without deduplicating them."""
    return _ingest_files(
        lines.drop("line_no"),
        table,
        lambda batch, progress: table.append(batch.visits, progress),
    )


def open_merged_visits(
    folder: SharedPath, history: DataFrame | None = None
) -> DayTable:
    """Open the target table of :func:`merge_exports`, seeding it from ``history`` if it does not exist."""
    table = DayTable(folder, _MERGED_SCHEMA, shares_per_day=None)
    if history is not None and not table.exists():
        day = when(has_valid_start(), local_day(START))
        table.append(
            history.withColumns({"day": day, "origin": lit("kept")}).to(_MERGED_SCHEMA)
        )
    return table


def merge_exports(numbered_lines: DataFrame, table: DayTable) -> list[str]:
    """Upsert visits from new and changed files by visitor ID and start time, rewriting only affected day partitions.

    For each key, the row with the greatest file name and line number is kept, regardless of which run ingested
    it. Its ``origin`` is ``replaced`` if the key was in the history and ``inserted`` otherwise; unchanged history
    rows are ``kept``. Visits with a null visitor ID never match.

    Rows from a changed file take precedence over those from its previous version. Visits found only in the
    previous version are retained, except those with a null visitor ID, which would otherwise be duplicated.
    """
    merge_keys = [VISITOR_ID, START]
    row_version = when(
        col("file_name").isNotNull(), struct("file_name", "is_new", "line_no")
    )

    def upsert_batch(batch: IngestBatch, progress: Progress) -> None:
        changed_files = sorted(batch.files.keys() & table.progress().get("files", {}))
        is_stale = col(VISITOR_ID).isNull() & col("file_name").isin(
            changed_files
        ).eqNullSafe(True)
        affected_days = {
            *batch.days,
            *(
                collect_distinct_days(table.read().filter(is_stale))
                if changed_files
                else []
            ),
        }
        incoming = batch.visits.withColumns(
            {"origin": lit("inserted"), "is_new": lit(True)}
        )
        combined = (
            table.read(affected_days)
            .filter(~is_stale)
            .withColumn("is_new", lit(False))
            .unionByName(incoming)
        )
        # Only the few duplicate keys need resolving, and the latest version is found without reading visit payloads.
        versions = combined.groupBy(*merge_keys).agg(
            F.max(row_version).alias("winner"),
            bool_or(col("origin") != "inserted").alias("in_history"),
            count("*").alias("versions"),
        )
        duplicate_keys = materialize(versions.filter(col("versions") > 1))
        merged = (
            join_summaries(
                combined, duplicate_keys, merge_keys, size="versions", how="left"
            )
            .filter(col("winner").isNull() | (col("winner") == row_version))
            .withColumn(
                "origin",
                when(row_version.isNotNull() & col("in_history"), "replaced").otherwise(
                    col("origin")
                ),
            )
        )
        table.replace_days(affected_days, merged, progress)

    return _ingest_files(numbered_lines, table, upsert_batch, takes_changes=True)


def page_report(folder: SharedPath, history: DataFrame | None = None) -> DayTable:
    """Open the target table of :func:`add_to_page_report`, seeding a new table with hit counts from ``history``."""
    table = DayTable(folder, "day date, pagePath string, count bigint, added bigint")
    if history is not None and not table.exists():
        table.append(
            count_hits(history, day=local_day(START)).withColumn(
                "added", lit(0).cast("bigint")
            )
        )
    return table


def add_to_page_report(lines: DataFrame, table: DayTable) -> list[str]:
    """Add the hits from new files to ``count`` and ``added``, rewriting only affected day partitions."""

    def add_hit_counts(batch: IngestBatch, progress: Progress) -> None:
        hit_counts = count_hits(batch.visits, day=col("day")).withColumn(
            "added", col("count")
        )
        table.add_to_totals(batch.days, hit_counts, ["count", "added"], progress)

    return _ingest_files(lines.drop("line_no"), table, add_hit_counts)
