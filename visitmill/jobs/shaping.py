"""Jobs that derive chart data and the daily page ranking from existing reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lit, nullif

from visitmill.config import DateRange
from visitmill.functions.clock import DAY, HOUR, parse_time_label
from visitmill.jobs import reports
from visitmill.jobs.reports import ReportRun, Report
from visitmill.operators.audience import pivot_days
from visitmill.operators.pages import rank_pages
from visitmill.operators.parsing import PAGE_FIELDS_SCHEMA, parse_page_fields
from visitmill.sources.csv_reports import read_report, write_report
from visitmill.sources.paths import SharedPath


def build_chart_series(run: ReportRun) -> DataFrame:
    """Build the points (``chart``, ``series``, ``time``, ``value``) of the five line charts from their reports.

    Unparseable times become null. Operating systems and browsers with a null or empty name are dropped.
    """

    def read_series(
        report: Report, step: int, series: Column, value_col: str
    ) -> DataFrame:
        return run.read(report).select(
            lit(report.name).alias("chart"),
            series.alias("series"),
            parse_time_label("time", step).alias("time"),
            col(value_col).cast("double").alias("value"),
        )

    charts = [
        read_series(reports.VISITS_PER_HOUR, HOUR, lit("visits"), "visits"),
        read_series(reports.VISITORS_PER_HOUR, HOUR, lit("visitors"), "visitors"),
        read_series(reports.OPERATING_SYSTEMS, DAY, col("os"), "count"),
        read_series(reports.BROWSERS, DAY, col("browser"), "count"),
        read_series(reports.DURATION, DAY, lit("duration"), "duration"),
    ]
    return reduce(DataFrame.union, charts).filter(col("series") != "")


def build_bar_segments(run: ReportRun) -> DataFrame:
    """Build the segments of the two bar charts: visits by hour of day, and by country stacked by ``day``.

    Each ``bar`` has a 1-based ``position`` in name order, and each segment starts at ``base`` with height
    ``value``. Countries with a null or empty name are grouped into the first bar.
    """
    hours = run.read(reports.HOUR_PROFILE).select(
        lit(reports.HOUR_PROFILE.name), "time", lit(None), "visits"
    )
    countries = run.read(reports.COUNTRIES).select(
        lit(reports.COUNTRIES.name).alias("chart"),
        nullif("country", lit("")).alias("bar"),
        parse_time_label("time", DAY).cast("date").alias("day"),
        "count",
    )
    segments = (
        countries.union(hours)
        .groupBy("chart", "bar", "day")
        .agg(F.sum("count").alias("value"))
    )
    position = dense_rank().over(Window.partitionBy("chart").orderBy("bar"))
    base = F.sum("value").over(Window.partitionBy("chart", "bar").orderBy("day")) - col(
        "value"
    )
    return segments.select(
        "chart", "bar", "day", position.alias("position"), base.alias("base"), "value"
    )


def write_chart_data(run: ReportRun, dates: DateRange, output_dir: SharedPath) -> None:
    """Write the chart datasets: the line ``series``, the ``bars``, and the ``countries`` pivoted by day."""
    write_report(
        build_chart_series(run), output_dir / "series", ["chart", "series", "time"]
    )
    write_report(
        build_bar_segments(run), output_dir / "bars", ["chart", "position", "day"]
    )
    write_report(
        pivot_days(run.read(reports.COUNTRIES), "country", dates.days()),
        output_dir / "countries",
        ["country"],
    )


def read_page_records(run_dir: SharedPath) -> DataFrame:
    """Read the valid records of all page reports in ``run_dir``, including those with a multiline page path."""
    page_reports = [
        read_report(run_dir / name, PAGE_FIELDS_SCHEMA)
        for name in run_dir.names(reports.PAGE_HITS.name)
    ]
    if not page_reports:
        raise FileNotFoundError(f"there are no page reports in {run_dir}")
    return (
        parse_page_fields(reduce(DataFrame.union, page_reports))
        .filter("valid")
        .drop("valid", "problem")
    )


def write_page_ranking(records: DataFrame, output_dir: SharedPath) -> DataFrame:
    """Write and return the top ten page report records per day. Duplicate records are not summed."""
    ranking = rank_pages(records, ["date"])
    write_report(ranking, output_dir, ["date", "rank"])
    return read_report(output_dir, ranking.schema)
