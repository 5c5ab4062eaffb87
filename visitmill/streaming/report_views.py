"""Streaming versions of the reports: top pages, referral flow, traffic spikes and daily breakdowns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitmill.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    local_day,
    period_start,
    time_label,
)
from visitmill.jobs import reports
from visitmill.operators import pages, referrals
from visitmill.operators.parsing import (
    is_blank_line,
    parse_visit_lines,
    parse_visit_pages,
    clear_raw_if_valid,
)
from visitmill.schema import PAGE_PATH, START
from visitmill.sources.day_table import collect_distinct_days
from visitmill.sources.paths import SharedPath
from visitmill.streaming.batches import Batch
from visitmill.streaming.live_view import LiveView, StatefulView, shift_days


def _get_top_n_candidates(
    top_n_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str], total_col: str
) -> DataFrame:
    """Combine the current top N with the updated totals, setting ``led`` for keys already in the top N.

    Totals never decrease, so no other key can enter the top N.
    """
    combined_df = top_n_df.withColumn("led", lit(True)).unionByName(
        updates_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*key_cols).agg(
        F.max(total_col).alias(total_col), (count("led") > 0).alias("led")
    )


class TopPages(StatefulView):
    """Top ten pages by hit count for each hour. The state store holds hit counts per hour and page."""

    columns = "begin timestamp, rank int, pagePath string, count bigint"

    def parse(self, df: DataFrame) -> DataFrame:
        return clear_raw_if_valid(parse_visit_pages(df, "value"), "value")

    def condense(self, visits_df: DataFrame) -> DataFrame:
        return pages.count_hits(
            visits_df, day=col("day"), begin=period_start(START, HOUR)
        )

    def track(self, hit_counts_df: DataFrame) -> DataFrame:
        return hit_counts_df.groupBy("day", "begin", PAGE_PATH).agg(
            F.sum("count").alias("count")
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        days = collect_distinct_days(batch_df)
        candidates_df = _get_top_n_candidates(
            self.table.read(days), batch_df, ["day", "begin", PAGE_PATH], "count"
        )
        self.table.replace_days(
            days, pages.rank_pages(candidates_df, ["begin"]), batch.progress
        )


class ReferralFlow(StatefulView):
    """Daily referral flow, grouped by the day's top five sources and landing pages by cumulative visits.

    The state store holds visit totals per source and landing page. Each micro-batch is grouped and added to the
    flow incrementally. A day is recomputed from its stored counts only when a new name enters its top five.
    """

    columns = "source string, target string, value bigint"

    def __init__(self, home: SharedPath) -> None:
        super().__init__(home)
        self._counts = self._day_table("counts", self.columns)
        self._leaders = self._day_table(
            "leaders", "side string, name string, visits bigint, rank int, led boolean"
        )

    def parse(self, df: DataFrame) -> DataFrame:
        return clear_raw_if_valid(parse_visit_pages(df, "value"), "value")

    def condense(self, visits_df: DataFrame) -> DataFrame:
        return referrals.count_referrals(visits_df)

    def track(self, counts_df: DataFrame) -> DataFrame:
        return referrals.name_totals(counts_df).unionByName(
            counts_df, allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        days = collect_distinct_days(batch_df)
        is_total = col("side").isNotNull()
        counts_df = batch_df.filter(~is_total).select(*self._counts.schema.names)
        if not batch.is_in(self._counts):
            self._counts.append(counts_df, batch.progress)
        if not batch.is_in(self._leaders):
            candidates_df = _get_top_n_candidates(
                self._leaders.read(days),
                batch_df.filter(is_total),
                ["day", "side", "name"],
                "visits",
            )
            self._leaders.replace_days(
                days, referrals.rank_totals(candidates_df), batch.progress
            )
        top_n_df = self._leaders.read(days)
        days_to_recompute = collect_distinct_days(top_n_df.filter(~col("led")))
        incremental_df = (
            self.table.read(days)
            .unionByName(counts_df)
            .filter(~col("day").isin(days_to_recompute))
        )
        flow_df = referrals.flow_links(
            incremental_df.unionByName(self._counts.read(days_to_recompute)), top_n_df
        )
        self.table.replace_days(days, flow_df, batch.progress)

    def result(self) -> DataFrame:
        return self.table.read()


class SpikeAlerts(LiveView):
    """Alerts for per-minute traffic spikes.

    A spike has at least ``MIN_VISITS`` visits and exceeds ``FACTOR`` times the per-minute average of the preceding
    ``BASELINE_MINUTES``. Late-arriving visits can create, update or retract alerts, including on the following day.
    """

    MIN_VISITS = 3
    FACTOR = 3
    BASELINE_MINUTES = 30

    columns = "begin timestamp, num bigint, previous bigint"

    def __init__(self, home: SharedPath) -> None:
        super().__init__(home)
        self._counts = self._day_table("counts", "minute bigint, count bigint")

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        days = collect_distinct_days(batch_df)
        if not batch.is_in(self._counts):
            minute_counts_df = batch_df.groupBy(
                "day", floor_to(START, MINUTE).alias("minute")
            ).count()
            self._counts.add_to_totals(
                days, minute_counts_df, ["count"], batch.progress
            )
        affected_days = shift_days(days, 0, 1)
        alerts_df = self._alerts(self._counts.read(shift_days(days, -1, 0, 1)))
        self.table.replace_days(
            affected_days,
            alerts_df.filter(col("day").isin(affected_days)),
            batch.progress,
        )

    def _alerts(self, minute_counts_df: DataFrame) -> DataFrame:
        lag_minutes = col("age")
        visit_count = col("num")
        return (
            minute_counts_df.withColumn(
                "age", explode(sequence(lit(0), lit(self.BASELINE_MINUTES)))
            )
            .groupBy((col("minute") + lag_minutes * MINUTE).alias("minute"))
            .agg(
                F.sum(when(lag_minutes == 0, col("count"))).alias("num"),
                F.sum(when(lag_minutes > 0, col("count")).otherwise(0)).alias(
                    "previous"
                ),
            )
            .filter(
                (visit_count >= self.MIN_VISITS)
                & (visit_count * self.BASELINE_MINUTES > self.FACTOR * col("previous"))
            )
            .withColumns(
                {"day": local_day("minute"), "begin": timestamp_seconds("minute")}
            )
        )


class DailyBreakdowns(LiveView):
    """Daily operating system, browser and country reports, read from a stream of export lines instead of a topic."""

    columns = "report string, time string, label string, count bigint"

    def follow(self, stream_df: DataFrame) -> list[StreamingQuery]:
        return super().follow(stream_df.filter(~is_blank_line()))

    def parse(self, df: DataFrame) -> DataFrame:
        return clear_raw_if_valid(parse_visit_lines(df), "line").drop(
            "trafficSource", "hits"
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        counts_df = reports.daily_breakdowns(batch_df).withColumn(
            "time", time_label("day", DAY)
        )
        self.table.add_to_totals(
            collect_distinct_days(batch_df), counts_df, ["count"], batch.progress
        )
