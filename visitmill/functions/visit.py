"""Column expressions for a single visit. All handle null structs, null hits and empty arrays.

Each accesses ``hits`` through a single leaf field (``hits.time`` or ``hits.page.pagePath``), so that
Parquet scans can prune the other.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    nullif,
    try_divide,
    try_element_at,
)

from visitmill.functions.clock import local_midnight
from visitmill.schema import START, VISITOR_ID

# Epoch seconds of 0001-01-02 and 9999-12-31. Start times outside this range cannot be formatted as yyyyMMdd.
_CALENDAR_BOUNDS = (-62_135_510_400, 253_402_214_400)
# Start times up to this magnitude can be doubled and subtracted without overflow, even if they are in nanoseconds.
_MAX_START_TIME = 2**61

DIMENSIONS = {
    "os": "device.operatingSystem",
    "browser": "device.browser",
    "category": "device.deviceCategory",
    "country": "geoNetwork.country",
}


def has_valid_start() -> Column:
    """Check whether the visit's start time is within the supported date range."""
    return col(START).between(*_CALENDAR_BOUNDS)


def has_visitor_and_start() -> Column:
    """Check whether the visit has a visitor ID and a valid start time."""
    return col(VISITOR_ID).isNotNull() & has_valid_start()


def has_visitor_and_sortable_start() -> Column:
    """Check whether the visit has a visitor ID and a sortable start time, which need not map to a valid date."""
    return col(VISITOR_ID).isNotNull() & col(START).between(
        -_MAX_START_TIME, _MAX_START_TIME
    )


def starts_before(day: date) -> Column:
    """Check whether the visit starts before the local ``day``. The plain comparison allows predicate pushdown."""
    return col(START) < local_midnight(day)


def starts_between(start_date: date, stop_date: date) -> Column:
    """Check whether the visit's local start date is between ``start_date`` and ``stop_date``, inclusive."""
    return ~starts_before(start_date) & starts_before(stop_date + timedelta(days=1))


def page_paths() -> Column:
    """Return the page path of each hit in array order, with null for hits without a path."""
    return col("hits.page.pagePath")


def distinct_pages() -> Column:
    """Return the visit's distinct non-null page paths."""
    return array_except(page_paths(), array(lit(None).cast("string")))


def landing_page() -> Column:
    """Return the page path of the first hit."""
    return get(page_paths(), 0)


def hit_count() -> Column:
    """Return the number of hits, or 0 if the array is null."""
    return coalesce(array_size("hits.time"), lit(0))


def last_hit_ms() -> Column:
    """Return the visit duration in milliseconds: the time of the last hit, which is not necessarily the maximum."""
    return try_element_at("hits.time", lit(-1))


def time_spent_ms() -> Column:
    """Return the visit duration in milliseconds, treating null or negative values as 0."""
    return greatest(last_hit_ms(), lit(0))


def time_spent_seconds() -> Column:
    """Return :func:`time_spent_ms` truncated to whole seconds."""
    return call_function("div", time_spent_ms(), lit(1000))


def is_bounce() -> Column:
    """Check whether the visit duration is 0, returning null if it is unknown."""
    return last_hit_ms() == 0


def engaged_ms() -> Column:
    """Return the visit duration in milliseconds, or null for a bounce."""
    return nullif(last_hit_ms(), lit(0))


def exact_sum(value: Column | str) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow on extreme values."""
    return F.sum(
        (col(value) if isinstance(value, str) else value).cast("decimal(19,0)")
    )


def mean_seconds(total_ms: Column, visit_count: Column) -> Column:
    """Return the mean duration in seconds, or null for zero visits. Division order affects floating-point rounding."""
    return try_divide(total_ms.cast("double") / 1000, visit_count)


def has_page_hit(path: str) -> Column:
    """Check whether any hit has the given page path."""
    return coalesce(array_contains(page_paths(), path), lit(False))


def referral_label() -> Column:
    """Concatenate the traffic source (``None`` if unknown) and its referral path, treating ``/`` as empty."""
    path = nullif(col("trafficSource.referralPath"), lit("/"))
    return concat(
        coalesce("trafficSource.source", lit("None")), coalesce(path, lit(""))
    )
