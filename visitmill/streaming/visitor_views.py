"""Streaming views of individual visits and visitor activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from visitmill.functions.clock import HOUR, MINUTE, floor_to, local_day, period_start
from visitmill.operators.groups import top_per_group
from visitmill.operators.joins import salted_join
from visitmill.operators.parsing import parse_visit_keys
from visitmill.operators.visitors import merge_spans
from visitmill.schema import START, VISITOR_ID
from visitmill.session import cached
from visitmill.sources.day_table import collect_distinct_days
from visitmill.sources.paths import SharedPath
from visitmill.sources.quarantine import Quarantine
from visitmill.sources.topics import ARRIVAL_ORDER
from visitmill.streaming.batches import Batch, StateFeedback
from visitmill.streaming.live_view import LiveView, StatefulView


class VisitArchive(LiveView):
    """Archive of valid messages with their start time and visitor ID. Invalid messages remain in quarantine."""

    columns = "partition_id bigint, msg_offset bigint, event_time timestamp, visitorId string, value binary"

    def parse(self, df: DataFrame) -> DataFrame:
        return parse_visit_keys(df, "value")

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        decoded_df = batch_df.withColumns(
            {"event_time": timestamp_seconds(START), "visitorId": col(VISITOR_ID)}
        )
        self.table.append(decoded_df, batch.progress)

    def result(self) -> DataFrame:
        """Return one row per archived or quarantined message, with a ``valid`` flag."""
        valid_df = self.table.read().withColumn("valid", lit(True))
        invalid_df = (
            Quarantine(self.home)
            .read("partition_id bigint, msg_offset bigint")
            .withColumn("valid", lit(False))
        )
        combined_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
        return combined_df.select(
            "partition_id", "msg_offset", "valid", "event_time", "visitorId"
        )


class DistinctVisits(StatefulView):
    """Messages deduplicated by visitor ID and start time, keeping the first to arrive.

    The state store holds the keys seen so far. Messages with a null visitor ID are always kept.
    """

    columns = "partition_id bigint, msg_offset bigint, fullVisitorId string, visitStartTime bigint, value binary"

    def parse(self, df: DataFrame) -> DataFrame:
        return parse_visit_keys(df, "value")

    def condense(self, visits_df: DataFrame) -> DataFrame:
        deduplicated_df = top_per_group(
            visits_df.filter(col(VISITOR_ID).isNotNull()),
            [VISITOR_ID, START],
            ARRIVAL_ORDER,
            1,
        )
        return (
            deduplicated_df.drop("rank")
            .unionByName(visits_df.filter(col(VISITOR_ID).isNull()))
            .select(*self.table.schema.names)
        )

    def track(self, visits_df: DataFrame) -> DataFrame:
        has_visitor_id = col(VISITOR_ID).isNotNull()
        return (
            visits_df.filter(has_visitor_id)
            .dropDuplicates([VISITOR_ID, START])
            .unionByName(visits_df.filter(~has_visitor_id))
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append(batch_df, batch.progress)

    def result(self) -> DataFrame:
        return super().result().drop("value")


class ActiveVisitors(StatefulView):
    """Visit counts and exact distinct visitor counts over ``LENGTH``-second windows sliding every ``SLIDE`` seconds.

    The state store holds each window's visitor IDs, so a visitor is counted only by the first micro-batch in
    which they appear in that window.
    """

    LENGTH = 30 * MINUTE
    SLIDE = 5 * MINUTE

    columns = "begin timestamp, visits bigint, visitors bigint"

    def condense(self, visits_df: DataFrame) -> DataFrame:
        return visits_df.groupBy(
            VISITOR_ID, floor_to(START, self.SLIDE).alias("slot")
        ).agg(count("*").alias("visits"))

    def track(self, slot_counts_df: DataFrame) -> DataFrame:
        window_starts = sequence(
            col("slot") - self.LENGTH + self.SLIDE, "slot", lit(self.SLIDE)
        )
        windowed_df = slot_counts_df.select(
            explode(window_starts).alias("begin"), VISITOR_ID, "visits"
        )
        new_visitors_df = (
            windowed_df.drop("visits")
            .dropDuplicates()
            .selectExpr("begin", "0L AS visits", "1L AS visitors")
        )
        return new_visitors_df.union(windowed_df.selectExpr("begin", "visits", "0L"))

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        increments_df = batch_df.withColumns(
            {"day": local_day("begin"), "begin": timestamp_seconds("begin")}
        )
        self.table.add_to_totals(
            collect_distinct_days(increments_df),
            increments_df,
            ["visits", "visitors"],
            batch.progress,
        )


class VisitorSessions(StatefulView):
    """Per-visitor sessions in which consecutive visits are at most ``SESSION_GAP`` apart.

    The state store holds each visitor's sessions (at most 48 per day). Each micro-batch looks up its visitors'
    existing sessions, merges in the new ones and feeds the result back into the state. The table is an append-only
    changelog: ``sign`` is 1 for a new session and -1 to retract a session that was extended or merged.
    """

    columns = "fullVisitorId string, first bigint, last bigint, visits bigint, sign int"

    def __init__(self, home: SharedPath) -> None:
        super().__init__(home)
        self._feedback = StateFeedback(home)

    def condense(self, visits_df: DataFrame) -> DataFrame:
        spans_df = visits_df.selectExpr(
            VISITOR_ID, f"{START} AS first", f"{START} AS last", "1 AS visits"
        )
        null_state = lit(None).cast(
            "struct<visits bigint, spans array<struct<first bigint, last bigint, visits bigint>>>"
        )
        return merge_spans(
            spans_df.filter(col(VISITOR_ID).isNotNull()), ["visits"]
        ).withColumn("known", null_state)

    def track(self, sessions_df: DataFrame) -> DataFrame:
        """Return each visitor's latest state along with the incoming sessions.

        A visitor's latest feedback record has the highest visit count, so ``max`` selects it.
        """
        state_df = sessions_df.groupBy(VISITOR_ID).agg(F.max("known").alias("known"))
        return state_df.unionByName(
            sessions_df.filter("known IS NULL"), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        incoming_df = batch_df.filter(col("visits") > 0).drop("known")
        if incoming_df.isEmpty():
            return
        existing_df = batch_df.select(VISITOR_ID, inline("known.spans"))
        with cached(
            merge_spans(
                existing_df.unionByName(incoming_df).repartition(VISITOR_ID), ["visits"]
            )
        ) as merged_df:
            spans = collect_list(struct("first", "last", "visits")).alias("spans")
            updated_state = struct(F.sum("visits").alias("visits"), spans).alias(
                "known"
            )
            self._feedback.send(merged_df.groupBy(VISITOR_ID).agg(updated_state), batch)
            signed_df = merged_df.withColumn("sign", lit(1)).unionByName(
                existing_df.withColumn("sign", lit(-1))
            )
            changes_df = (
                signed_df.groupBy(*merged_df.columns)
                .agg(F.sum("sign").cast("int").alias("sign"))
                .filter("sign <> 0")
            )
            self.table.append(
                changes_df.withColumn("day", local_day("last")), batch.progress
            )

    def result(self) -> DataFrame:
        sessions_df = (
            super()
            .result()
            .groupBy(VISITOR_ID, "first", "last", "visits")
            .agg(F.sum("sign").alias("sign"))
        )
        return (
            sessions_df.filter(col("sign") > 0)
            .drop("sign")
            .toDF(VISITOR_ID, "first_start", "last_start", "visits")
        )


class ReturningVisits(StatefulView):
    """Hourly visit counts by visitor type (``kind``).

    A visit is ``unknown`` if its visitor ID is null, ``returning`` if ``history`` has an earlier visit by the same
    visitor, and ``new`` otherwise. The state is initialized once, when the view first starts, with each visitor's
    earliest start time in ``history``.
    """

    columns = "begin timestamp, kind string, visits bigint"

    def __init__(self, home: SharedPath, history: DataFrame) -> None:
        super().__init__(home)
        self.initial = (
            history.select(VISITOR_ID, START)
            .dropna()
            .groupBy(VISITOR_ID)
            .agg(F.min(START).alias("first_seen"))
        )

    def condense(self, visits_df: DataFrame) -> DataFrame:
        visit_counts_df = visits_df.groupBy("day", VISITOR_ID, START).agg(
            count("*").alias("visits")
        )
        return visit_counts_df.withColumn("first_seen", lit(None).cast("bigint"))

    def track(self, visit_counts_df: DataFrame) -> DataFrame:
        """Return each visitor's ``first_seen`` state along with the incoming visit counts.

        In update output mode, the aggregation emits state only for visitors in the current micro-batch.
        """
        state_df = visit_counts_df.groupBy(VISITOR_ID).agg(
            F.min("first_seen").alias("first_seen")
        )
        return state_df.unionByName(
            visit_counts_df.filter(col("visits") > 0), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        visit_counts_df = batch_df.filter(col("visits") > 0).drop("first_seen")
        visitor_type = (
            when(col(VISITOR_ID).isNull(), "unknown")
            .when(col("first_seen") < col(START), "returning")
            .otherwise("new")
        )
        hourly_counts_df = (
            salted_join(
                visit_counts_df,
                batch_df.select(VISITOR_ID, "first_seen").dropna(),
                [VISITOR_ID],
                "left",
            )
            .groupBy(
                "day",
                period_start(START, HOUR).alias("begin"),
                visitor_type.alias("kind"),
            )
            .agg(F.sum("visits").alias("visits"))
        )
        self.table.add_to_totals(
            collect_distinct_days(visit_counts_df),
            hourly_counts_df,
            ["visits"],
            batch.progress,
        )
