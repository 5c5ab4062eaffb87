"""Attribution of completed checkouts to traffic sources.

A visitor's visits are ordered by start time, then non-converting first, then source. A journey is a
sequence of consecutive visits that ends with a conversion or with the visitor's last visit.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lag, lead, lit, struct, when

from visitmill.functions import visit
from visitmill.functions.clock import DAY, floor_to
from visitmill.operators.groups import join_summaries
from visitmill.operators.ordered import with_running_sum
from visitmill.operators.pages import CHECKOUT
from visitmill.operators.referrals import OTHER_LABELS
from visitmill.schema import START, VISITOR_ID
from visitmill.session import create_local_df
from visitmill.sources.scratch import materialize

GOAL_PAGE = CHECKOUT["done"]

_TOUCH_ORDER = (START, "converts", "source")


def _extract_touches(visits: DataFrame, source: Column, goal: str) -> DataFrame:
    """Select each visit's visitor ID, start time, ``converts`` flag and ``source``."""
    valid_visits = visits.filter(visit.has_visitor_and_sortable_start())
    return valid_visits.select(
        VISITOR_ID,
        START,
        visit.has_page_hit(goal).alias("converts"),
        source.alias("source"),
    )


def _count_touches(touches: DataFrame) -> DataFrame:
    """Collapse touches with the same visitor and sort key into one row with a ``count``."""
    return touches.groupBy(VISITOR_ID, *_TOUCH_ORDER).count()


def _filter_to_last_conversion(touches: DataFrame) -> DataFrame:
    """Keep touches up to each visitor's last conversion. Most visitors never convert, so this avoids sorting them."""
    last_conversion = F.max(when(col("converts"), col(START)))
    converters = (
        touches.groupBy(VISITOR_ID)
        .agg(last_conversion.alias("until"), F.count("*").alias("visits"))
        .dropna()
    )
    return join_summaries(
        touches, materialize(converters), [VISITOR_ID], size="visits"
    ).filter(col(START) <= col("until"))


def conversion_attribution(visits: DataFrame, goal: str = GOAL_PAGE) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of converting journeys per source."""
    converts = col("converts")
    count = col("count")
    journey_keys = [VISITOR_ID, "journey"]
    touches = _count_touches(
        _filter_to_last_conversion(
            _extract_touches(visits, visit.referral_label(), goal)
        )
    )
    touches = touches.withColumn("closes", converts.cast("int"))
    numbered = with_running_sum(
        touches, [VISITOR_ID], _TOUCH_ORDER, "closes", "closed_so_far"
    )
    # Among duplicate converting visits, the first ends the current journey; the rest are single-visit journeys.
    journey_sources = materialize(
        numbered.withColumn("journey", col("closed_so_far") - col("closes"))
        .groupBy(*journey_keys, "source")
        .agg(
            F.sum(when(converts, 1).otherwise(count)).alias("visits"),
            F.sum(when(converts, count - 1).otherwise(0)).alias("alone"),
            F.sum("closes").alias("closes"),
            F.min(col(START) * 2 + col("closes")).alias("earliest"),
        )
    )
    journeys = journey_sources.groupBy(*journey_keys).agg(
        F.sum("visits").alias("length"),
        F.sum("closes").alias("closed"),
        F.min(struct("earliest", "source"))["source"].alias("opener"),
        F.count("*").alias("sources"),
    )
    is_first_touch = (col("opener") == col("source")).cast("int")
    return (
        join_summaries(
            journey_sources,
            materialize(journeys.filter(col("closed") > 0)),
            journey_keys,
            size="sources",
        )
        .groupBy("source")
        .agg(
            F.sum(col("alone") + is_first_touch).alias("first_touch"),
            F.sum(col("alone") + col("closes")).alias("last_touch"),
            F.sum(col("alone") + col("visits") / col("length")).alias("linear"),
        )
    )


def _count_channel_transitions(touches: DataFrame) -> DataFrame:
    """Count visits by ``source``, ``converts`` and the journey's ``previous`` source, if any.

    To limit skew, the first window is partitioned by visitor and day, so its size is bounded by the number of
    seconds and channels. Only each day's first and last touch enter the second, per-visitor window.
    """
    outgoing_source = when(~col("converts"), col("source"))
    day_window = Window.partitionBy(VISITOR_ID, floor_to(START, DAY)).orderBy(
        *_TOUCH_ORDER
    )
    is_first = lag(START).over(day_window).isNull()
    is_last = lead(START).over(day_window).isNull()
    lagged = touches.withColumns(
        {
            "previous": lag(outgoing_source).over(day_window),
            "opens": is_first,
            "closes": is_last,
        }
    )
    across_days = (
        lagged.filter(col("opens") | col("closes"))
        .withColumn(
            "previous",
            lag(outgoing_source).over(
                Window.partitionBy(VISITOR_ID).orderBy(*_TOUCH_ORDER)
            ),
        )
        .filter("opens")
    )
    first_transition = struct("previous", lit(1).cast("bigint").alias("moves"))
    duplicate_transitions = struct(
        outgoing_source.alias("previous"), (col("count") - 1).alias("moves")
    )
    return (
        lagged.filter(~col("opens"))
        .unionByName(across_days)
        .select(
            "source", "converts", inline(array(first_transition, duplicate_transitions))
        )
        .groupBy("previous", "source", "converts")
        .agg(F.sum("moves").alias("moves"))
    )


def source_removal_effect(
    visits: DataFrame, num_channels: int = 5, goal: str = GOAL_PAGE
) -> DataFrame:
    """Compute each channel's Markov chain removal effect: the share of conversions lost without it.

    The ``num_channels`` most frequent sources each form a channel, and the rest are grouped into one more.
    Spark counts the transitions; the chain has one state per channel and is solved in closed form on the driver.
    """
    source = col("trafficSource.source")
    source_counts = (
        visits.filter(visit.has_visitor_and_sortable_start() & source.isNotNull())
        .groupBy(source.alias("source"))
        .count()
    )
    top_sources = [
        row.source
        for row in source_counts.orderBy(desc("count"), "source")
        .limit(num_channels)
        .collect()
    ]
    channel = when(source.isin(top_sources), source).otherwise(OTHER_LABELS["source"])
    transitions = _count_channel_transitions(
        _count_touches(_extract_touches(visits, channel, goal))
    ).collect()

    names = sorted({transition.source for transition in transitions})
    entries = np.zeros(len(names))
    conversions = np.zeros(len(names))
    transition_counts = np.zeros((len(names), len(names)))
    for previous, current, converts, count in transitions:
        target_counts = (
            entries if previous is None else transition_counts[names.index(previous)]
        )
        target_counts[names.index(current)] += count
        conversions[names.index(current)] += count * converts
    totals = entries + transition_counts.sum(axis=0)

    def compute_expected_conversions(removed_channel: str | None) -> float:
        row_scale = np.array([name != removed_channel for name in names]) / totals
        conversion_probs = np.linalg.solve(
            np.eye(len(names)) - transition_counts * row_scale[:, None],
            conversions * row_scale,
        )
        return float(entries @ conversion_probs)

    effects = [
        (
            1 - compute_expected_conversions(name) / compute_expected_conversions(None)
            if conversions.any()
            else None
        )
        for name in names
    ]
    rows = list(zip(names, map(int, totals), effects))
    return create_local_df(
        visits.sparkSession, rows, "channel string, visits bigint, effect double"
    )
