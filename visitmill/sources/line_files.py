"""Read and write folders of text files as DataFrames with one row per line.

A logical file is either a plain (possibly compressed) file directly in the folder, or a partition folder
``file_name=<name>`` whose part files are concatenated in name order. Jobs write the partitioned
form to avoid sending a whole file through a single task. Lines are delimited by line feeds.

``file_name`` is derived from file metadata, so filtering on it prunes files without reading them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    instr,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from visitmill.session import batch_bytes, clone_session
from visitmill.sources.paths import SharedPath
from visitmill.sources.scratch import materialize

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_PARTS_PREFIX = "file_name="

# By default, a file stream skips files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def _unescape(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _relative_path(folder: SharedPath) -> Column:
    """Return each file's path relative to ``folder``, or to its parent if ``folder`` is a single file."""
    root = (folder.parent if folder.is_file() else folder).uri_path().rstrip("/") + "/"
    path = col("_metadata.file_path")
    return _unescape(substr(path, instr(path, root) + len(root)))


def _file_name(folder: SharedPath) -> Column:
    """Return the logical file name, or null for files in unrelated subfolders."""
    path = _relative_path(folder)
    partition_value = _unescape(
        substr(substring_index(path, "/", 1), lit(len(_PARTS_PREFIX) + 1))
    )
    return (
        when(~path.contains("/"), path)
        .when(path.startswith(_PARTS_PREFIX), partition_value)
        .alias("file_name")
    )


def _select_lines(
    text_df: DataFrame, folder: SharedPath, metadata_fields: Sequence[str] = ()
) -> DataFrame:
    lines = text_df.select(
        _file_name(folder),
        col("value").alias("line"),
        *[f"_metadata.{name}" for name in metadata_fields],
    )
    return lines.filter(col("file_name").isNotNull())


def read_lines(folder: SharedPath, metadata_fields: Sequence[str] = ()) -> DataFrame:
    """Read ``file_name``, ``line`` and the requested file metadata fields for every line in the folder."""
    return _select_lines(
        folder.spark.read.options(**_TEXT_OPTIONS).text(str(folder)),
        folder,
        metadata_fields,
    )


def stream_lines(folder: SharedPath) -> DataFrame:
    """Stream the same rows as :func:`read_lines`, picking up files as they arrive, oldest first."""
    reader = folder.spark.readStream.options(**_TEXT_OPTIONS, **ANY_FILE_AGE)
    return _select_lines(
        reader.option("maxBytesPerTrigger", batch_bytes(folder.spark)).text(
            str(folder)
        ),
        folder,
    )


def read_numbered_lines(
    folder: SharedPath, file_filter: Column, metadata_fields: Sequence[str] = ()
) -> DataFrame:
    """Read ``file_name``, ``line_no`` (1-based) and ``line`` from the files matching ``file_filter``.

    The files are scanned twice to avoid a sort: once to count the lines in each split, and once to offset
    each line's position within its split by the line count of earlier splits. Split sizes normally depend
    on the number of cores, so they are pinned in case executors are added or removed between the scans.
    """
    parallelism = folder.spark.sparkContext.defaultParallelism
    session = clone_session(
        folder.spark, {"spark.sql.files.minPartitionNum": parallelism}
    )
    split_keys = ["file_path", "file_block_start"]
    text_df = session.read.options(**_TEXT_OPTIONS).text(str(folder))
    lines = _select_lines(text_df, folder, [*split_keys, *metadata_fields]).filter(
        file_filter
    )
    lines = lines.withColumn("row_id", monotonically_increasing_id())
    split_sizes = lines.groupBy("file_name", *split_keys).agg(
        count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    split_offsets = materialize(
        split_sizes.select(*split_keys, (last_line_no - col("last_id")).alias("shift"))
    )
    return lines.join(split_offsets, split_keys).selectExpr(
        "file_name", "row_id + shift AS line_no", "line", *metadata_fields
    )


def write_lines(lines: DataFrame, folder: SharedPath, sort_column: str) -> None:
    """Write lines as text partitioned by ``file_name``, publishing the folder atomically.

    Each part file is sorted by ``sort_column``. The order holds across part files if ``lines`` is range-partitioned.
    """
    sorted_lines = lines.sortWithinPartitions("file_name", sort_column).select(
        "file_name", "line"
    )
    with folder.publishing() as staging_path:
        sorted_lines.write.partitionBy("file_name").text(str(staging_path))
