"""Tests that local time conversions match Python's zoneinfo regardless of the Spark session time zone."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import concat_ws

from tests.builders import local_to_epoch
from tests.compare import collect_sorted_rows
from visitmill.functions import clock
from visitmill.functions.clock import DAY, HOUR, MINUTE, SECOND
from visitmill.session import clone_session, create_local_df

# Covers both DST transitions, a year boundary, the Unix epoch, and a DST transition in the test session's time zone.
BOUNDARY_TIMES = [
    "2016-03-13 03:00",
    "2016-11-06 01:00",
    "2017-01-01 00:00",
    "1969-12-31 16:00",
    "2016-10-02 02:30",
]
EPOCH_SECONDS = [
    local_to_epoch(boundary) + offset
    for boundary in BOUNDARY_TIMES
    for offset in range(-7201, 7202, 600)
]


@pytest.mark.parametrize(
    "zone", ["UTC", "US/Pacific", "Asia/Kathmandu", "Australia/Adelaide"]
)
def test_labels_and_days_use_site_time_zone(spark, zone):
    session = clone_session(spark, {"spark.sql.session.timeZone": zone})
    label_cols = [
        clock.time_label(clock.local_time("second", step), step)
        for step in (SECOND, MINUTE, HOUR, DAY)
    ]
    seconds_df = create_local_df(
        session, [(second,) for second in EPOCH_SECONDS], "second bigint"
    )
    actual = collect_sorted_rows(
        seconds_df.select(
            "second", clock.local_day("second"), concat_ws(" ", *label_cols)
        )
    )
    local_times = {
        second: datetime.fromtimestamp(second, ZoneInfo("US/Pacific"))
        for second in sorted(EPOCH_SECONDS)
    }
    pattern = "%Y%m%d%H%M%S %Y%m%d%H%M %Y%m%d%H %Y%m%d"
    assert actual == [
        (second, time.date(), time.strftime(pattern))
        for second, time in local_times.items()
    ]


def test_dst_end_day_has_25_hours():
    assert (
        clock.local_midnight(date(2016, 11, 7))
        - clock.local_midnight(date(2016, 11, 6))
        == 25 * HOUR
    )


def test_invalid_time_label_parses_to_null(spark):
    expected = {
        "2016100202": datetime(2016, 10, 2, 2),
        "2016022923": datetime(2016, 2, 29, 23),
    }
    expected |= dict.fromkeys(
        [
            "2015022900",
            "2016080724",
            "20160807",
            "201608070100",
            "2016-08-07",
            "",
            "n/a",
            None,
        ]
    )
    labels_df = create_local_df(spark, [(label,) for label in expected], "label string")
    assert (
        dict(
            collect_sorted_rows(
                labels_df.select("label", clock.parse_time_label("label", HOUR))
            )
        )
        == expected
    )
