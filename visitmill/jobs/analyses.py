"""Exploratory analysis of a date range of export files: operating systems, browsers, visit duration and top pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from visitmill.config import DateRange
from visitmill.functions.clock import HOUR, local_time
from visitmill.functions.visit import DIMENSIONS
from visitmill.jobs import incremental
from visitmill.operators import audience, pages, traffic
from visitmill.schema import PAGE_PATH, START
from visitmill.sources.exports import file_name_in_range, read_exports
from visitmill.sources.paths import SharedPath

_ANALYSIS_SCHEMA = (
    "analysis string, time timestamp_ntz, label string, value double, rank int"
)


def analyse_visits(visits: DataFrame) -> DataFrame:
    """Return the union of hourly visits by ``os`` and ``browser``, hourly mean ``duration`` and daily ``top_pages``."""
    device_dims = {name: DIMENSIONS[name] for name in ("os", "browser")}
    by_device, durations, top_pages = (
        df.to(StructType.fromDDL(_ANALYSIS_SCHEMA))
        for df in (
            audience.breakdowns(visits, local_time(START, HOUR), device_dims).toDF(
                "time", "analysis", "label", "value"
            ),
            traffic.mean_duration(visits, HOUR)
            .toDF("time", "value")
            .withColumn("analysis", lit("duration")),
            pages.top_pages(visits).selectExpr(
                "'top_pages' AS analysis",
                "date::timestamp_ntz AS time",
                f"{PAGE_PATH} AS label",
                "count AS value",
                "rank",
            ),
        )
    )
    return by_device.union(durations).union(top_pages)


def analyse_exports(
    exports: str, dates: DateRange, table_folder: SharedPath
) -> DataFrame:
    """Load new files in the date range into the visit table at ``table_folder``, then analyse the range's visits.

    The table persists after the job and supports any query on loaded visits.
    """
    table = incremental.loaded_visits(table_folder)
    incremental.load_exports(
        read_exports(
            table_folder.spark, exports, file_name_in_range(dates), dated=True
        ),
        table,
    )
    return analyse_visits(table.read().filter(file_name_in_range(dates)))
