"""Keep the stored daily reports in sync with the visits table as re-exports are merged into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from visitmill.functions.clock import DAY, time_label
from visitmill.jobs import incremental, reports
from visitmill.operators.pages import count_hits
from visitmill.schema import PAGE_PATH
from visitmill.sources.day_table import DayTable
from visitmill.sources.paths import SharedPath


def open_reports_table(folder: SharedPath) -> DayTable:
    """Open the table that holds the daily OS, browser, country and page reports."""
    return DayTable(folder, "day date, report string, label string, count bigint")


def recount_changed_days(visits: DayTable, reports_table: DayTable) -> None:
    """Recompute the reports for the days of ``visits`` that changed since the last processed version.

    That version is stored with the counts, so it does not matter which run changed the visits or whether it finished.
    """
    version = visits.version()
    processed_version = reports_table.progress().get("visits_version", 0)
    if version != processed_version:
        days = visits.days_written_after(processed_version) | {
            *reports_table.days()
        } - {*visits.days()}
        changed = visits.read(days)
        hits = count_hits(changed, day=col("day")).select(
            "day", lit(reports.PAGE_HITS.name), PAGE_PATH, "count"
        )
        reports_table.replace_days(
            days,
            reports.daily_breakdowns(changed).union(hits),
            {"visits_version": version},
        )


def restate_reports(
    numbered_lines: DataFrame, visits: DayTable, reports_table: DayTable
) -> DataFrame:
    """Merge export files into ``visits`` and update the affected reports in ``reports_table``.

    Returns each ``report``, ``time`` and ``label`` with its ``old_count`` before this run and its ``new_count``.
    """
    if not reports_table.exists():
        recount_changed_days(visits, reports_table)
    before = reports_table.read().withColumnRenamed("count", "old_count")
    incremental.merge_exports(numbered_lines, visits)
    recount_changed_days(visits, reports_table)
    unioned = before.unionByName(
        reports_table.read().withColumnRenamed("count", "new_count"),
        allowMissingColumns=True,
    )
    agg_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("old_count", "new_count")
    ]
    return unioned.groupBy("report", time_label("day", DAY).alias("time"), "label").agg(
        *agg_exprs
    )
