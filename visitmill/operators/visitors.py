"""Visitor analytics: profiles, retention, active visitor counts, sessionization and bot detection.

Visits can be heavily skewed toward a single visitor ID. Each operator therefore pre-aggregates
visits into time buckets in parallel before applying per-visitor window functions, so window
partition sizes are bounded by the time range rather than the number of visits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from visitmill.functions import visit
from visitmill.functions.clock import (
    MINUTE,
    day_number,
    floor_to,
    local_day,
    week_start,
)
from visitmill.operators.traffic import date_spine
from visitmill.schema import START, VISITOR_ID
from visitmill.sources.scratch import materialize

SESSION_GAP = 30 * MINUTE
BURST_SPAN = 10 * MINUTE


def visitor_profiles(visits: DataFrame) -> DataFrame:
    """Return lifetime metrics per visitor, breaking ties for first source and most used browser lexicographically."""
    valid_visits = visits.dropna(subset=[VISITOR_ID, START])
    daily_stats = valid_visits.groupBy(VISITOR_ID, day_number(START)).agg(
        F.min(struct(START, visit.referral_label().alias("label"))).alias("first"),
        F.max(START).alias("last_start"),
        count("*").alias("visits"),
        F.sum(visit.hit_count()).alias("hits"),
        F.sum(visit.time_spent_ms()).alias("total_ms"),
    )
    lifetime_stats = daily_stats.groupBy(VISITOR_ID).agg(
        F.min("first")[START].alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("visits").alias("visits"),
        count("*").alias("active_days"),
        F.sum("hits").alias("hits"),
        F.sum("total_ms").alias("total_ms"),
        F.min("first")["label"].alias("first_source"),
    )
    browser_counts = (
        valid_visits.select(VISITOR_ID, "device.browser")
        .dropna()
        .groupBy(VISITOR_ID, "browser")
        .count()
    )
    top_browsers = browser_counts.groupBy(VISITOR_ID).agg(
        F.min(struct(-col("count"), "browser"))["browser"].alias("usual_browser")
    )
    return lifetime_stats.join(top_browsers, VISITOR_ID, "left")


def weekly_retention(visits: DataFrame) -> DataFrame:
    """Count the visitors first seen in ``cohort_week`` who are active ``weeks_since`` weeks later."""
    visitor_weeks = visits.filter(visit.has_visitor_and_start()).select(
        VISITOR_ID, week_start(local_day(START)).alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        visitor_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(VISITOR_ID)))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("share", col("visitors") / col("cohort_size"))
    )


def rolling_active_visitors(
    visits: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct visitor counts (``active_N``) for the N-day window ending on each day.

    Each active day counts only until the visitor's next active day. This avoids double counting
    and allows aggregating the intervals before exploding them into days.
    """
    active_days = (
        visits.filter(visit.has_visitor_and_start())
        .select(VISITOR_ID, local_day(START).alias("day"))
        .distinct()
    )
    days_until_next = datediff(
        lead("day").over(Window.partitionBy(VISITOR_ID).orderBy("day")), "day"
    )
    intervals = active_days.select(
        "day", least(days_until_next, lit(max(window_sizes))).alias("length")
    )
    interval_counts = materialize(intervals.groupBy("day", "length").count())
    active_counts = (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            *[
                F.sum(when(col("age") < size, col("count"))).alias(f"active_{size}")
                for size in window_sizes
            ]
        )
    )
    return date_spine(interval_counts).join(active_counts, "day", "left").fillna(0)


def merge_spans(
    spans: DataFrame, metric_cols: Sequence[str], gap: int = SESSION_GAP
) -> DataFrame:
    """Merge each visitor's spans (``first`` to ``last``, in epoch seconds) that are at most ``gap`` apart.

    ``metric_cols`` are summed. Spans starting in the same ``gap``-second bucket always belong to the
    same session, so they are pre-aggregated and the window processes at most one row per bucket.
    """
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    agg_exprs = [F.min("first").alias("first"), F.max("last").alias("last"), *sum_exprs]
    bucketed_spans = spans.groupBy(VISITOR_ID, floor_to("first", gap)).agg(*agg_exprs)
    visitor_window = Window.partitionBy(VISITOR_ID).orderBy("first")
    latest_end = F.max("last").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_spans.withColumn("opens", col("first") - latest_end > gap)
        .withColumn("session", count_if("opens").over(visitor_window))
        .groupBy(VISITOR_ID, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def stitch_visits(visits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each visitor's visits with an inactivity timeout of ``gap`` seconds after the last hit."""
    spans = visits.filter(visit.has_visitor_and_sortable_start()).select(
        VISITOR_ID,
        col(START).alias("first"),
        (col(START) + visit.time_spent_seconds()).alias("last"),
        lit(1).alias("visits"),
        visit.hit_count().alias("hits"),
    )
    sessions = merge_spans(spans, ["visits", "hits"], gap)
    return sessions.withColumnsRenamed(
        {"first": "session_start", "last": "session_end"}
    )


def heavy_visitors(visits: DataFrame, min_visits: int = 5) -> DataFrame:
    """Return daily traffic share, bounces and peak 10-minute visits for visitors with at least ``min_visits`` that day."""
    dated_visits = visits.filter(visit.has_valid_start()).withColumn(
        "day", local_day(START)
    )
    counts_per_second = (
        dated_visits.filter(col(VISITOR_ID).isNotNull())
        .groupBy("day", VISITOR_ID, START)
        .agg(count("*").alias("visits"), count_if(visit.is_bounce()).alias("bounces"))
    )
    # Subtracting two running sums takes a single pass, whereas a sliding frame is recomputed for each row.
    visitor_day_window = Window.partitionBy("day", VISITOR_ID).orderBy(START)
    visits_before_burst = F.sum("visits").over(
        visitor_day_window.rangeBetween(Window.unboundedPreceding, -BURST_SPAN)
    )
    heavy_visitor_stats = (
        counts_per_second.withColumn(
            "burst",
            F.sum("visits").over(visitor_day_window) - zeroifnull(visits_before_burst),
        )
        .groupBy("day", VISITOR_ID)
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("bounces").alias("bounces"),
            F.max("burst").alias("peak_10min"),
        )
        .filter(col("visits") >= min_visits)
    )
    daily_totals = broadcast(dated_visits.groupBy("day").count())
    share = (col("visits") / col("count")).alias("share")
    return heavy_visitor_stats.join(daily_totals, "day").select(
        "day", VISITOR_ID, "visits", share, "bounces", "peak_10min"
    )
