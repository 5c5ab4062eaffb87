"""Schemas and readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``.

``web_visits``         the loaded visits: plain Parquet, or a table maintained by ``load`` or ``merge``
``session_lines``      archived export files, one row per line
``page_report_lines``  archived CSV page reports, one row per line
``visit_messages``     the retained visit topic
``count_messages``     the retained topic of per-minute counts
``served_minutes``     the serving table
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from visitmill.schema import VISIT_SCHEMA, struct_of
from visitmill.sources.day_table import DayTable
from visitmill.sources.exports import ARCHIVED_LINE_SCHEMA
from visitmill.sources.paths import SharedPath
from visitmill.sources.topics import MESSAGE_SCHEMA

SCHEMAS = {
    "web_visits": VISIT_SCHEMA,
    "session_lines": ARCHIVED_LINE_SCHEMA,
    "page_report_lines": f"folder string, {ARCHIVED_LINE_SCHEMA}",
    "visit_messages": MESSAGE_SCHEMA,
    "count_messages": MESSAGE_SCHEMA,
    "served_minutes": "begin timestamp_ntz, num bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def open_visits(folder: SharedPath) -> DataFrame:
    """Read visits from the latest snapshot of a day-partitioned table, falling back to plain Parquet."""
    table = DayTable(folder, StructType([*VISIT_SCHEMA, *struct_of(day=DateType())]))
    return (
        table.read().drop("day")
        if table.exists()
        else folder.spark.read.schema(VISIT_SCHEMA).parquet(str(folder))
    )


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_visits(SharedPath(spark, data_dir) / "web_visits.parquet")


def export_archive_path(data_dir: str) -> str:
    """Return the path of the export archive, which the jobs accept in place of an export directory."""
    return f"{data_dir}/session_lines.parquet"
