"""Jobs that build the CSV reports and the referral document from a date range of export files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from visitmill.config import DateRange, JobConfig
from visitmill.functions.clock import HOUR, MINUTE, local_day
from visitmill.functions.visit import DIMENSIONS, starts_between
from visitmill.jobs.intake import intake
from visitmill.operators import audience, pages, referrals, traffic
from visitmill.schema import START
from visitmill.session import run_in_parallel
from visitmill.sources.csv_reports import read_report, read_report_origin, write_report
from visitmill.sources.exports import file_name_in_range, read_exports
from visitmill.sources.flow_documents import (
    document_name,
    read_document,
    write_documents,
)
from visitmill.sources.paths import SharedPath


@dataclass(frozen=True)
class Report:
    """A CSV report definition: the transformation that builds it from visits, its schema, and its sort order."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    schema: str
    order: tuple[str, ...] = ()
    stop_date_only: bool = False
    reads_hits: bool = False


def _visits_report(name: str, step: int) -> Report:
    return Report(
        name,
        partial(traffic.visits_per_period, step=step),
        "time string, visits bigint",
        ("time",),
    )


def _visitors_report(name: str, step: int) -> Report:
    return Report(
        name,
        partial(traffic.visitors_per_period, step=step),
        "time string, visitors bigint",
        ("time",),
    )


def _breakdown_report(name: str, dimension: str) -> Report:
    schema = f"time string, {dimension} string, count bigint"
    return Report(
        name,
        partial(audience.daily_breakdown, dimension=dimension),
        schema,
        ("time", dimension),
    )


# Report definitions. Downstream consumers depend on these folder and column names.
VISITS_PER_HOUR = replace(_visits_report("visit_per_hour", HOUR), stop_date_only=True)
VISITORS_PER_HOUR = replace(
    _visitors_report("visitor_per_hour", HOUR), stop_date_only=True
)
HOUR_PROFILE = Report(
    "hourly_visit_pattern",
    traffic.hour_of_day_profile,
    "time string, visits bigint",
    ("time",),
)
OPERATING_SYSTEMS = _breakdown_report("popular_os", "os")
BROWSERS = _breakdown_report("popular_browser", "browser")
COUNTRIES = replace(_breakdown_report("country_dist", "country"), order=())
DURATION = Report(
    "average_visit_duration",
    traffic.daily_mean_duration,
    "time string, duration double",
    reads_hits=True,
)
PAGE_HITS = Report(
    "popular_page",
    pages.page_hits,
    "date string, pagePath string, count bigint",
    reads_hits=True,
)

DAILY_REPORTS = (VISITS_PER_HOUR, VISITORS_PER_HOUR)
MONTHLY_REPORTS = (
    HOUR_PROFILE,
    OPERATING_SYSTEMS,
    BROWSERS,
    COUNTRIES,
    DURATION,
    PAGE_HITS,
)
TRAFFIC_RANGE_REPORTS = (
    _visits_report("visitsPerHour", HOUR),
    _visitors_report("visitorsPerHour", HOUR),
    _visits_report("visitsPerMin", MINUTE),
    _visitors_report("visitorsPerMin", MINUTE),
    replace(HOUR_PROFILE, name="visitsPattern"),
)


def daily_breakdowns(visits: DataFrame) -> DataFrame:
    """Compute the OS, browser and country reports in one scan, as ``day``, ``report``, ``label`` and ``count``."""
    dimensions = {
        OPERATING_SYSTEMS.name: "os",
        BROWSERS.name: "browser",
        COUNTRIES.name: "country",
    }
    fields = {report: DIMENSIONS[dimension] for report, dimension in dimensions.items()}
    return audience.breakdowns(visits, local_day(START), fields).toDF(
        "day", "report", "label", "count"
    )


@dataclass(frozen=True)
class ReportRun:
    """The reports of one run, stored under ``out`` in folders named by report and stop date.

    If set, ``label`` (such as the month) replaces the date for reports that cover the full date range.
    """

    out: SharedPath
    stop_date: date
    label: str = ""

    def folder_name(self, report: Report) -> str:
        use_label = self.label and not report.stop_date_only
        return report.name + (self.label if use_label else f"{self.stop_date:%Y%m%d}")

    def folder(self, report: Report) -> SharedPath:
        return self.out / self.folder_name(report)

    def write(self, report: Report, visits: DataFrame, origin: str = "") -> None:
        report_visits = (
            traffic.filter_by_day(visits, self.stop_date)
            if report.stop_date_only
            else visits
        )
        write_report(
            report.build(report_visits), self.folder(report), report.order, origin
        )

    def write_flow(self, visits: DataFrame) -> None:
        """Write the referral document for the stop date."""
        write_documents(referrals.day_document(visits, self.stop_date), self.out)

    def read(self, report: Report) -> DataFrame:
        return read_report(self.folder(report), report.schema)

    def read_flow(self) -> DataFrame:
        return read_document(self.out / document_name(self.stop_date))


def run_reports(
    config: JobConfig, output_dir: SharedPath, label: str = ""
) -> ReportRun:
    """Write the daily reports, the monthly reports or both, depending on ``config``.

    Rerunning an interrupted run writes only the missing output. Raises ``FileExistsError`` rather than
    overwriting the reports of a completed run or of a run over a different date range.
    """
    run = ReportRun(output_dir, config.dates.stop, label)
    reports = (DAILY_REPORTS if config.daily else ()) + (
        MONTHLY_REPORTS if config.monthly else ()
    )
    if reports:
        _write_report_run(
            run, reports, config.folder, config.dates, with_flow=config.daily
        )
    return run


def export_traffic_range(
    exports_dir: str, dates: DateRange, output_dir: SharedPath
) -> ReportRun:
    """Write visits and visitors per hour and per minute, and the hour-of-day profile, labelled by date range."""
    run = ReportRun(output_dir, dates.stop, str(dates))
    _write_report_run(run, TRAFFIC_RANGE_REPORTS, exports_dir, dates, with_flow=False)
    return run


def backfill_referral_flow(visits: DataFrame, output_dir: SharedPath) -> None:
    """Write or overwrite the referral document for every day that has visits."""
    documents = referrals.flow_documents(referrals.count_referrals(visits))
    # Repartition explicitly: the documents are so small that Spark would write all the files in a single task.
    write_documents(
        documents.repartition(output_dir.spark.sparkContext.defaultParallelism, "day"),
        output_dir,
    )


def _missing_reports(
    run: ReportRun, reports: Sequence[Report], dates: DateRange
) -> list[Report]:
    """Return the reports not yet written, raising if an existing report covers a different date range."""
    existing = [report for report in reports if run.folder(report).exists()]
    for report in existing:
        if read_report_origin(run.folder(report)) != str(dates):
            raise FileExistsError(
                f"{run.folder(report)} belongs to a run over other dates than {dates}"
            )
    return [report for report in reports if report not in existing]


def _has_referral_flow(run: ReportRun) -> bool:
    """Check for this run's referral document. A document without any daily report is left over from another run."""
    has_document = (run.out / document_name(run.stop_date)).exists()
    return has_document and any(run.folder(report).exists() for report in DAILY_REPORTS)


def _write_report_run(
    run: ReportRun,
    reports: Sequence[Report],
    exports_dir: str,
    dates: DateRange,
    with_flow: bool,
) -> None:
    out = run.out
    missing = _missing_reports(run, reports, dates)
    needs_flow = with_flow and not _has_referral_flow(run)
    if not missing and not needs_flow:
        raise FileExistsError(
            f"the run over {dates} has already written its reports to {out}"
        )

    needs_hits = lit(any(report.reads_hits for report in missing))
    if needs_flow:
        needs_hits |= starts_between(dates.stop, dates.stop)
    with intake(
        read_exports(out.spark, exports_dir, file_name_in_range(dates)), out, needs_hits
    ) as ingested:
        writes = [partial(run.write_flow, ingested.visits)] if needs_flow else []
        writes += [
            partial(run.write, report, ingested.visits, str(dates))
            for report in missing
        ]
        run_in_parallel(out.spark, writes)
