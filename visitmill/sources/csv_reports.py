"""Read and write CSV reports as directories of part files with headers. Strings round-trip unchanged.

Quotes are escaped by doubling, whitespace is preserved, null is an empty field and an empty string is ``""``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from visitmill.sources.paths import SharedPath

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_ORIGIN_FILE = "_ORIGIN"


def write_report(
    report: DataFrame,
    folder: SharedPath,
    sort_cols: Sequence[str] = (),
    origin: str = "",
) -> None:
    """Write a report atomically, never overwriting an existing one.

    If ``sort_cols`` is given, rows are sorted by those columns, nulls first, across part files in name order.
    An empty report is a single header-only part file. ``origin`` is lineage metadata describing the input.
    """
    output_df = report.orderBy(*sort_cols) if sort_cols else report
    with folder.publishing() as staging_dir:
        output_df.write.options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False
        ).csv(str(staging_dir))
        if origin:
            (staging_dir / _ORIGIN_FILE).write_text(origin)


def read_report_origin(folder: SharedPath) -> str:
    """Return the origin recorded by :func:`write_report`, or an empty string if there is none."""
    return (
        (folder / _ORIGIN_FILE).read_text() if (folder / _ORIGIN_FILE).exists() else ""
    )


def read_report(folder: SharedPath, schema: StructType | str) -> DataFrame:
    """Read all part files of a report with an explicit schema, so that values like ``01`` remain strings.

    If the schema has a ``misfit`` column, it holds the raw text of each malformed record.
    """
    # Override nullValue: with the default (an empty string), quoted empty fields would also be read as null.
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
    )
    return reader.option("columnNameOfCorruptRecord", "misfit").csv(str(folder))
