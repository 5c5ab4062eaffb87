"""Traffic metrics over time: visit counts, visitor counts and visit duration.

Each row counts as one visit; rows are not deduplicated. Visits without a start time are excluded.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hour,
    inline,
    lead,
    least,
    lit,
    lpad,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    to_date,
    when,
    zeroifnull,
)

from visitmill.functions import visit
from visitmill.functions.clock import (
    DAY,
    HOUR,
    MAX_EPOCH_SECONDS,
    MINUTE,
    floor_to,
    local_day,
    local_time,
    time_label,
)
from visitmill.schema import START, VISITOR_ID
from visitmill.sources.scratch import materialize

# Each hour is compared with the same hour at these lags, in days.
BASELINE_LAGS = (7, 14, 21, 28)


def filter_by_day(visits: DataFrame, day: date) -> DataFrame:
    """Return the visits that start on the given local day."""
    return visits.filter(visit.starts_between(day, day))


def visits_per_period(visits: DataFrame, step: int) -> DataFrame:
    """Return ``time`` and ``visits`` for each local minute, hour or day that has visits."""
    counts = (
        visits.filter(visit.has_valid_start())
        .groupBy(local_time(START, step).alias("time"))
        .count()
    )
    return counts.select(
        time_label("time", step).alias("time"), col("count").alias("visits")
    )


def traffic_per_period(visits: DataFrame, step: int) -> DataFrame:
    """Return :func:`visits_per_period` plus the exact count of distinct ``visitors``; null ids count as one visitor."""
    by_visitor = (
        visits.filter(visit.has_valid_start())
        .groupBy(local_time(START, step).alias("time"), VISITOR_ID)
        .count()
    )
    totals = by_visitor.groupBy("time").agg(
        F.sum("count").alias("visits"), count("*").alias("visitors")
    )
    return totals.withColumn("time", time_label("time", step))


def visitors_per_period(visits: DataFrame, step: int) -> DataFrame:
    """Return the ``time`` and ``visitors`` columns of :func:`traffic_per_period`."""
    return traffic_per_period(visits, step).drop("visits")


def hour_of_day_profile(visits: DataFrame) -> DataFrame:
    """Count visits by local hour of day (``00`` to ``23``), rolled up from the hourly counts of all days."""
    hourly = visits_per_period(visits, HOUR)
    return hourly.groupBy(col("time").substr(9, 2).alias("time")).agg(
        F.sum("visits").alias("visits")
    )


def mean_duration(visits: DataFrame, step: int) -> DataFrame:
    """Compute the mean duration of non-bounce visits in seconds; ``time`` is the local start time of the period."""
    visit_durations = visits.filter(visit.has_valid_start()).withColumns(
        {"time": local_time(START, step), "ms": visit.engaged_ms()}
    )
    duration = visit.mean_seconds(visit.exact_sum("ms"), count("*"))
    return (
        visit_durations.filter(col("ms").isNotNull())
        .groupBy("time")
        .agg(duration.alias("duration"))
    )


def daily_mean_duration(visits: DataFrame) -> DataFrame:
    """Compute :func:`mean_duration` per day, with ``time`` formatted as ``yyyyMMdd``."""
    return mean_duration(visits, DAY).withColumn("time", time_label("time", DAY))


def daily_overview(visits: DataFrame) -> DataFrame:
    """Compute daily visits, visitors, new visitors, hits, bounce rate and mean duration in seconds."""
    visitor_days = (
        visits.filter(visit.has_valid_start())
        .groupBy(VISITOR_ID, local_day(START).alias("day"))
        .agg(
            count("*").alias("visits"),
            F.sum(visit.hit_count()).alias("hits"),
            count_if(visit.is_bounce()).alias("bounces"),
            count(visit.engaged_ms()).alias("engaged"),
            visit.exact_sum(visit.engaged_ms()).alias("total_ms"),
        )
    )
    # Each window partition has at most one row per day, which limits skew from very active visitors.
    is_first_day = col("day") == F.min("day").over(Window.partitionBy(VISITOR_ID))
    return (
        visitor_days.withColumn("is_new", is_first_day & col(VISITOR_ID).isNotNull())
        .groupBy("day")
        .agg(
            F.sum("visits").alias("visits"),
            count("*").alias("visitors"),
            count_if("is_new").alias("new_visitors"),
            F.sum("hits").alias("hits"),
            (F.sum("bounces") / F.sum("visits")).alias("bounce_rate"),
            visit.mean_seconds(F.sum("total_ms"), F.sum("engaged")).alias(
                "mean_seconds"
            ),
        )
    )


def concurrent_visits(visits: DataFrame) -> DataFrame:
    """Count the visits that overlap each minute (``active``) and their maximum concurrency (``peak``).

    A visit lasts from its start through the second of its last hit, capped at one day. Visits are split
    at hour boundaries, so each hour's running total is independent and, after aggregating changes per
    second, covers at most 3600 rows. Any start time whose minute fits in a timestamp is included.
    """
    intervals = visits.filter(
        col(START).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    ).select(
        col(START).alias("first"),
        (col(START) + least(visit.time_spent_seconds(), lit(DAY))).alias("last"),
    )
    hourly_intervals = intervals.withColumn(
        "hour", explode(sequence(floor_to("first", HOUR), "last", lit(HOUR)))
    )
    hour_end = col("hour") + HOUR
    start_event = struct(
        greatest("first", "hour").alias("second"), lit(1).alias("change")
    )
    end_event = struct((col("last") + 1).alias("second"), lit(-1).alias("change"))
    changes = (
        hourly_intervals.select("hour", inline(array(start_event, end_event)))
        .filter(col("second") < hour_end)
        .groupBy("hour", "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("arrivals"),
        )
    )
    hour_window = Window.partitionBy("hour").orderBy("second")
    running_totals = changes.withColumns(
        {
            "running": F.sum("change").over(hour_window),
            "until": coalesce(lead("second").over(hour_window), hour_end) - 1,
        }
    )
    minutes = running_totals.filter(col("running") > 0).withColumn(
        "minute", explode(sequence(floor_to("second", MINUTE), "until", lit(MINUTE)))
    )
    # Active visits are either in progress in the minute's first second or start later in that minute.
    active_increment = when(col("second") <= col("minute"), col("running")).otherwise(
        col("arrivals")
    )
    totals = minutes.groupBy("hour", "minute").agg(
        F.sum(active_increment).alias("active"), F.max("running").alias("peak")
    )
    return totals.select(timestamp_seconds("minute").alias("begin"), "active", "peak")


def date_spine(df: DataFrame, skip_days: int = 0) -> DataFrame:
    """Generate every ``day`` from the earliest to the latest in ``df``, omitting the first ``skip_days``."""
    bounds = df.agg(
        date_add(F.min("day"), skip_days).alias("first"), F.max("day").alias("last")
    )
    return bounds.filter(col("first") <= col("last")).select(
        explode(sequence("first", "last")).alias("day")
    )


def traffic_anomalies(visits: DataFrame) -> DataFrame:
    """Detect anomalies by comparing each local hour with the median of the same hour in the previous four weeks.

    Hours without visits count as 0, so outages show as drops. The first four weeks have no baseline.
    """
    hourly = (
        visits.filter(visit.has_valid_start())
        .groupBy(local_time(START, HOUR).alias("time"))
        .count()
    )
    hourly = materialize(
        hourly.select(to_date("time").alias("day"), hour("time").alias("hour"), "count")
    )
    lag = col("lag")
    lagged_counts = (
        hourly.withColumn("lag", explode(lit([0, *BASELINE_LAGS])))
        .groupBy(date_add("day", lag).alias("day"), "hour")
        .agg(
            *[
                F.sum(when(lag == days, col("count"))).alias(f"lag_{days}")
                for days in (0, *BASELINE_LAGS)
            ]
        )
    )
    hour_spine = date_spine(hourly, max(BASELINE_LAGS)).withColumn(
        "hour", explode(sequence(lit(0), lit(23)))
    )
    baseline_counts = sort_array(
        array(*[zeroifnull(f"lag_{days}") for days in BASELINE_LAGS])
    )
    actual = zeroifnull("lag_0")
    expected = (baseline_counts[1] + baseline_counts[2]) / 2
    anomaly_label = (
        when(actual > 2 * expected + 3, "spike")
        .when(expected > 2 * actual + 3, "drop")
        .otherwise("normal")
    )
    return hour_spine.join(lagged_counts, ["day", "hour"], "left").select(
        concat(time_label("day", DAY), lpad("hour", 2, "0")).alias("time"),
        actual.alias("visits"),
        expected.alias("expected"),
        anomaly_label.alias("verdict"),
    )
