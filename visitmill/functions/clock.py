"""Expressions for the site's local time, independent of the session and system time zones.

Spark's ``date_format``, ``date_trunc`` and timestamp casts all depend on the session time zone.
These expressions apply the UTC offset to epoch seconds once, then use only arithmetic, dates and
``timestamp_ntz`` values. Reports group by those values and format them as strings afterwards.
"""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    lpad,
    minute,
    month,
    pmod,
    regexp_replace,
    rpad,
    second,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    year,
)

SITE_TIMEZONE = "US/Pacific"

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400
# Maximum epoch seconds that fit in a timestamp, less a safety margin of a few days.
MAX_EPOCH_SECONDS = 2**63 // 10**6 - 10 * DAY

# Length of the yyyyMMddHHmmss prefix for each granularity.
_LABEL_WIDTH = {DAY: 8, HOUR: 10, MINUTE: 12, SECOND: 14}


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return _to_column(value) - pmod(value, lit(step))


def period_start(seconds: Column | str, step: int) -> Column:
    """Return the start timestamp of the epoch-aligned ``step``-second window containing epoch ``seconds``."""
    return timestamp_seconds(floor_to(seconds, step))


def to_ntz_timestamp(seconds: Column | str) -> Column:
    """Convert ``seconds`` since 1970-01-01 00:00 to a ``timestamp_ntz``."""
    return expr("timestamp_ntz '1970-01-01 00:00:00'") + _to_column(seconds).cast(
        "interval second"
    )


def _local_seconds(seconds: Column | str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), SITE_TIMEZONE))


def local_time(seconds: Column | str, step: int = SECOND) -> Column:
    """Convert epoch ``seconds`` to local wall-clock time, truncated to a multiple of ``step``.

    Both occurrences of the repeated hour at the end of DST map to the same local time, so they are grouped together.
    """
    return to_ntz_timestamp(floor_to(_local_seconds(seconds), step))


def local_day(seconds: Column | str) -> Column:
    """Convert epoch ``seconds`` to a local date."""
    return date_from_unix_date(floor(_local_seconds(seconds) / DAY).cast("int"))


def day_number(seconds: Column | str) -> Column:
    """Convert epoch ``seconds`` to local days since 1970, falling back to UTC outside the timestamp range."""
    seconds = _to_column(seconds)
    local_seconds = when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), _local_seconds(seconds)
    ).otherwise(seconds)
    return call_function("div", local_seconds, lit(DAY)) - (
        local_seconds % DAY < 0
    ).cast("int")


def local_midnight(day: date) -> int:
    """Return the start of the local ``day`` in epoch seconds."""
    return int(datetime.combine(day, time(), ZoneInfo(SITE_TIMEZONE)).timestamp())


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")


def time_label(value: Column | str, step: int) -> Column:
    """Format a date or local time as ``yyyyMMddHHmmss``, truncated to the granularity of ``step``."""
    width = _LABEL_WIDTH[step]
    digits = year(value).cast("bigint")
    for extract_field in (month, F.day, hour, minute, second)[: (width - 4) // 2]:
        digits = digits * 100 + extract_field(value)
    return lpad(digits.cast("string"), width, "0")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyyMM``."""
    return time_label(day, DAY).substr(1, 6)


def parse_time_label(label: Column | str, step: int) -> Column:
    """Parse a :func:`time_label` string into a ``timestamp_ntz``, returning null if it is invalid."""
    label = _to_column(label)
    digits = rpad(label, _LABEL_WIDTH[SECOND], "0")
    formatted = regexp_replace(
        digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return when(
        label.rlike(rf"\A(?!0000)[0-9]{{{_LABEL_WIDTH[step]}}}\z"),
        formatted.try_cast("timestamp_ntz"),
    )
