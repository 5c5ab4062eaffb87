"""Read and write referral flows as daily JSON files of nodes and links for a Sankey chart."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from visitmill.functions.clock import DAY, parse_time_label, time_label
from visitmill.sources.paths import SharedPath

FLOW_REPORT = "referral_path"

_SCHEMA = "nodes array<struct<name: string>>, links array<struct<source: string, target: string, value: bigint>>"


def document_name(day: date) -> str:
    return f"{FLOW_REPORT}{day:%Y%m%d}.json"


def write_documents(documents: DataFrame, folder: SharedPath) -> None:
    """Write ``nodes`` and ``links`` to one file per ``day``, atomically replacing any existing file for that day."""
    with folder.temporary_child("_draft") as staging_path:
        documents.withColumn("day", time_label("day", DAY)).write.partitionBy(
            "day"
        ).json(str(staging_path))
        for partition in staging_path.names("day="):
            (part_file,) = (staging_path / partition).names("part-")
            (staging_path / partition / part_file).supersede(
                folder / f"{FLOW_REPORT}{partition.removeprefix('day=')}.json"
            )


def read_document(file: SharedPath) -> DataFrame:
    """Read a document as a single row of ``nodes`` and ``links``."""
    return file.spark.read.schema(_SCHEMA).json(str(file))


def read_documents(folder: SharedPath) -> DataFrame:
    """Read ``day``, ``nodes`` and ``links`` for every document in the folder."""
    documents = (
        folder.spark.read.schema(_SCHEMA)
        .option("pathGlobFilter", f"{FLOW_REPORT}*.json")
        .json(str(folder))
    )
    day_label = col("_metadata.file_name").substr(len(FLOW_REPORT) + 1, 8)
    return documents.select(
        parse_time_label(day_label, DAY).cast("date").alias("day"), "nodes", "links"
    )
