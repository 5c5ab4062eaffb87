"""Read and filter the daily export files (JSON Lines, one visit per line)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from visitmill.config import DateRange
from visitmill.sources.line_files import read_lines, read_numbered_lines
from visitmill.sources.paths import SharedPath

# File name of a daily export.
EXPORT_NAME_TEMPLATE = "ga_sessions_{day:%Y%m%d}.json"

ARCHIVED_LINE_SCHEMA = "file_name string, line_no bigint, line string"
MODIFICATION_TIME = "file_modification_time"


def file_name_in_range(date_range: DateRange) -> Column:
    """Return a filter for file names that contain ``json`` and sort between the first and last day's export names.

    This also matches copies such as ``*.json.bak``, except for copies of the last day's export.
    """
    file_name = col("file_name")
    return file_name.between(
        EXPORT_NAME_TEMPLATE.format(day=date_range.start),
        EXPORT_NAME_TEMPLATE.format(day=date_range.stop),
    ) & file_name.contains("json")


def is_delivered() -> Column:
    """Return a filter on ``file_name`` that matches completed exports, excluding backups and partial uploads."""
    return col("file_name").endswith(".json")


def is_archive(location: str) -> bool:
    """Return whether ``location`` is a Parquet archive (one row per line) rather than a folder of export files."""
    return location.rstrip("/").endswith(".parquet")


def read_exports(
    spark: SparkSession,
    location: str,
    file_filter: Column | None = None,
    numbered: bool = False,
    dated: bool = False,
) -> DataFrame:
    """Read ``file_name`` and ``line``, plus ``line_no`` if ``numbered``, from the files matching ``file_filter``.

    ``location`` is an export file, a folder of exports or a Parquet archive. Archived line numbers may have gaps.
    If ``dated``, non-archive reads include the ``MODIFICATION_TIME`` column, which can be filtered on to prune files.
    """
    folder = SharedPath(spark, location)
    file_filter = lit(True) if file_filter is None else file_filter
    if not folder.exists():
        raise FileNotFoundError(f"{location} does not exist")
    if is_archive(location):
        lines = (
            spark.read.schema(ARCHIVED_LINE_SCHEMA)
            .parquet(location)
            .filter(file_filter)
        )
        return lines if numbered else lines.drop("line_no")
    metadata_fields = [MODIFICATION_TIME] if dated else []
    if numbered:
        return read_numbered_lines(folder, file_filter, metadata_fields)
    return read_lines(folder, metadata_fields).filter(file_filter)
