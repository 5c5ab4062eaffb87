"""Reconcile the stored reports of a run with each other or with those of an earlier run.

Runs are compared as multisets of records. A comparison writes and returns ``differences`` and ``verdicts``,
which holds a pass/fail result for each report.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from visitmill.jobs import reports
from visitmill.operators.audits import count_both
from visitmill.operators.parsing import valid_page_records
from visitmill.session import create_local_df
from visitmill.sources.csv_reports import read_report, write_report
from visitmill.sources.flow_documents import FLOW_REPORT, read_document
from visitmill.sources.paths import SharedPath


def check_totals(report_run: reports.ReportRun) -> DataFrame:
    """Return each report's visit total per ``period`` (a day or ``all``) and whether the totals are ``consistent``.

    Totals differ if part of a report was lost, or if the exports changed before an interrupted run was resumed.
    """
    stop_day = f"{report_run.stop_date:%Y%m%d}"
    overall_period = "all"
    period_by_report = {
        reports.VISITS_PER_HOUR.name: stop_day,
        FLOW_REPORT: stop_day,
        reports.HOUR_PROFILE.name: overall_period,
    }
    counts = {
        report.name: report_run.read(report).select(
            explode(array("time", lit(overall_period))), "count"
        )
        for report in (reports.OPERATING_SYSTEMS, reports.BROWSERS, reports.COUNTRIES)
    }
    for report in (reports.VISITS_PER_HOUR, reports.HOUR_PROFILE):
        counts[report.name] = report_run.read(report).select(
            lit(period_by_report[report.name]), "visits"
        )
    counts[FLOW_REPORT] = report_run.read_flow().select(
        lit(stop_day), explode("links.value")
    )

    def sum_report_visits(name: str) -> Column:
        """Sum the report's visits, returning null for periods it does not cover."""
        total = zeroifnull(F.sum(when(col("report") == name, col("visits"))))
        return (
            when(col("period") == period_by_report[name], total)
            if name in period_by_report
            else total
        )

    report_dfs = [
        df.toDF("period", "visits").withColumn("report", lit(name))
        for name, df in counts.items()
    ]
    totals = (
        reduce(DataFrame.union, report_dfs)
        .groupBy("period")
        .agg(*[sum_report_visits(name).alias(name) for name in counts])
    )
    return totals.withColumn("consistent", least(*counts) == greatest(*counts))


def compare_page_reports(
    current: DataFrame, previous: DataFrame, out: SharedPath
) -> tuple[DataFrame, DataFrame]:
    """Compare page reports given as rows of ``report`` and ``line``, skipping lines that are not valid records."""
    report_names = current.select("report").union(previous.select("report"))
    return _write_comparison(
        valid_page_records(current, "report"),
        valid_page_records(previous, "report"),
        report_names,
        out,
    )


def compare_runs(
    current: SharedPath, previous: SharedPath, out: SharedPath
) -> tuple[DataFrame, DataFrame]:
    """Compare all reports and referral documents in two output folders, serializing each ``record`` as JSON."""
    runs = [_records_by_report(folder) for folder in (current, previous)]
    report_names = create_local_df(
        out.spark, [(name,) for run in runs for name in run], "report string"
    )
    return _write_comparison(
        *[reduce(DataFrame.union, run.values()) for run in runs], report_names, out
    )


def _records_by_report(run_folder: SharedPath) -> dict[str, DataFrame]:
    schemas = {
        report.name: report.schema
        for report in reports.DAILY_REPORTS
        + reports.MONTHLY_REPORTS
        + reports.TRAFFIC_RANGE_REPORTS
    }
    records = {
        name: read_report(run_folder / name, schema).select(to_json(struct("*")))
        for prefix, schema in schemas.items()
        for name in run_folder.names(prefix)
    }
    nodes = transform(
        "nodes", lambda node, index: to_json(node.withField("position", index + 1))
    )
    links = transform("links", lambda link: to_json(link))
    for name in run_folder.names(FLOW_REPORT):
        records[name] = read_document(run_folder / name).select(
            explode(concat(nodes, links))
        )
    if not records:
        raise FileNotFoundError(f"there are no reports in {run_folder}")
    return {
        name: df.select(lit(name), "*").toDF("report", "record")
        for name, df in records.items()
    }


def _write_comparison(
    current: DataFrame, previous: DataFrame, report_names: DataFrame, out: SharedPath
) -> tuple[DataFrame, DataFrame]:
    differences = count_both(current, previous).filter(
        col("out_rows") != col("prev_rows")
    )
    write_report(differences, out / "differences")
    differences = read_report(out / "differences", differences.schema)

    combined = report_names.unionByName(
        differences.select("report", "out_rows"), allowMissingColumns=True
    )
    diff_counts = combined.groupBy("report").agg(count("out_rows").alias("differences"))
    verdicts = diff_counts.withColumn(
        "verdict", when(col("differences") == 0, "pass").otherwise("fail")
    )
    write_report(verdicts, out / "verdicts", ["report"])
    return differences, read_report(out / "verdicts", verdicts.schema)
