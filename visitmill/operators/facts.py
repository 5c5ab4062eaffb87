"""Flattened views of the nested visits, for analysts and tools that cannot read structs. None requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    substring,
    timestamp_micros,
    try_add,
    try_multiply,
    when,
)

from visitmill.functions import visit
from visitmill.functions.clock import HOUR, SECOND, local_time, time_label
from visitmill.schema import PAGE_PATH, START, VISITOR_ID


def _start_label(step: int) -> Column:
    return time_label(local_time(when(visit.has_valid_start(), col(START)), step), step)


def visit_facts(visits: DataFrame) -> DataFrame:
    """Return one row per visit with local time keys, device, country, referral label, landing page and duration."""
    return visits.withColumn("local_time", _start_label(SECOND)).select(
        VISITOR_ID,
        START,
        "local_time",
        substring("local_time", 1, 8).alias("local_day"),
        substring("local_time", 1, 10).alias("local_hour"),
        "device.browser",
        "device.deviceCategory",
        "device.isMobile",
        col("device.operatingSystem").alias("os"),
        "geoNetwork.country",
        visit.referral_label().alias("referral_label"),
        visit.landing_page().alias("landing_page"),
        visit.last_hit_ms().alias("last_hit_ms"),
    )


def hit_facts(visits: DataFrame) -> DataFrame:
    """Return one row per hit with its visit keys, 1-based position in the visit, page path and timestamp."""
    keyed = visits.select(
        VISITOR_ID, START, _start_label(HOUR).alias("local_hour"), "hits"
    )
    epoch_ms = try_add(try_multiply(START, lit(1000)), "hit.time")
    return keyed.select(
        VISITOR_ID, START, "local_hour", posexplode("hits").alias("index", "hit")
    ).select(
        VISITOR_ID,
        START,
        "local_hour",
        (col("index") + 1).alias("hit_no"),
        col("hit.page.pagePath").alias(PAGE_PATH),
        timestamp_micros(try_multiply(epoch_ms, lit(1000))).alias("hit_at"),
    )
