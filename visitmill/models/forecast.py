"""Week-ahead forecast of hourly visits per country."""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from visitmill.functions import visit
from visitmill.functions.clock import DAY, HOUR, local_time, time_label
from visitmill.schema import START
from visitmill.sources.scratch import materialize

WEEK_HOURS = 7 * 24
# Exponential decay factor per week of age, used to estimate a country's level.
WEEKLY_DECAY = 0.6
# Weight, in visits, of the site-wide prior used to smooth a country's hour-of-day profile.
PATTERN_PRIOR_VISITS = 200


def _smoothed_shares(counts: dict[int, float], num_bins: int) -> list[float]:
    """Normalize counts to shares, with add-one smoothing so that no share is zero."""
    total = sum(counts.values()) + num_bins
    return [(counts.get(index, 0) + 1) / total for index in range(num_bins)]


def _weekday_shares(daily_counts: dict[int, int]) -> list[float]:
    """Return each weekday's share of weekly visits, using medians for robustness to campaigns and outages."""
    history = range(min(daily_counts, default=0), 0)
    medians = {}
    for weekday in range(7):
        days = [day for day in history if day % 7 == weekday] or history
        medians[weekday] = (
            median(daily_counts.get(day, 0) for day in days) if days else 0
        )
    return _smoothed_shares(medians, 7)


def forecast_week(visits: DataFrame, first_day: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` visits for the 168 hours from ``first_day``, per previously seen country.

    The forecast is the product of the country's recent weekly level, the site-wide weekday share and the country's
    hour-of-day share. It uses only data from before ``first_day``.
    """
    valid_visits = visits.filter(
        visit.has_valid_start() & visit.starts_before(first_day + timedelta(days=7))
    )
    counts = valid_visits.groupBy(
        "geoNetwork.country", local_time(START, HOUR).alias("time")
    ).count()
    day = col("day")
    hour = col("hour")
    count = col("count")
    day_offset = datediff(col("time").cast("date"), lit(first_day))
    hourly_counts = materialize(
        counts.withColumns({"day": day_offset, "hour": F.hour("time")})
    )

    # Collects only one row per historical day and one per hour of day.
    marginals = hourly_counts.filter(day < 0).groupingSets(
        [["day"], ["hour"]], "day", "hour"
    )
    site_totals = marginals.agg(F.sum(count).alias("visits")).collect()
    daily_counts = {row.day: row.visits for row in site_totals if row.hour is None}
    site_profile = lit(
        _smoothed_shares(
            {row.hour: row.visits for row in site_totals if row.day is None}, 24
        )
    )
    total_weight = sum(
        WEEKLY_DECAY ** ((-offset - 1) // 7)
        for offset in range(min(daily_counts, default=-1), 0)
    )

    # Slots 0 to 167 are the forecast hours; slots -24 to -1 aggregate the history by hour of day.
    slots = hourly_counts.groupBy(
        "country", (greatest(day, lit(-1)) * 24 + hour).alias("slot")
    ).agg(
        F.sum(count).alias("count"),
        F.sum(when(day < 0, count * F.pow(WEEKLY_DECAY, floor((-day - 1) / 7)))).alias(
            "weighted"
        ),
    )
    country_stats = slots.groupBy("country").agg(
        (F.sum("weighted") * 7 / total_weight).alias("level"),
        F.sum(when(col("slot") < 0, count)).alias("past"),
        map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
    )
    forecast_hours = (
        country_stats.filter(col("past") > 0)
        .withColumn("slot", explode(sequence(lit(0), lit(WEEK_HOURS - 1))))
        .withColumns(
            {"day": floor(col("slot") / 24).cast("int"), "hour": col("slot") % 24}
        )
    )
    observed_visits = zeroifnull(col("by_slot")[hour - 24])
    hour_share = (observed_visits + PATTERN_PRIOR_VISITS * site_profile[hour]) / (
        col("past") + PATTERN_PRIOR_VISITS
    )
    return forecast_hours.select(
        "country",
        concat(
            time_label(date_add(lit(first_day), day), DAY), lpad(hour, 2, "0")
        ).alias("time"),
        zeroifnull(col("by_slot")[col("slot")]).alias("actual"),
        (col("level") * lit(_weekday_shares(daily_counts))[day] * hour_share).alias(
            "forecast"
        ),
    )
