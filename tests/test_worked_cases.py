"""Test operators on small inputs with hand-computed results. 2016-08-01 is a Monday."""

from datetime import date

from pyspark.sql.functions import col, unix_seconds

from tests.builders import local_to_epoch, make_df, epoch_to_utc, visit
from tests.compare import assert_same_rows, collect_sorted_rows
from visitmill.operators import audience, pages, traffic, visitors

MONDAY = date(2016, 8, 1)
NEXT_MONDAY = date(2016, 8, 8)
NOON = local_to_epoch("2016-08-01 12:00")


def test_concurrent_visits_overlap_across_hour_boundary(spark):
    visits = [
        visit(NOON - 10, ms=70_999),
        visit(NOON - 30, ms=19_000),
        visit(NOON + 60, ms=-5),
        visit(NOON + 61),
    ]
    expected = [
        (epoch_to_utc(NOON - 60), 2, 1),
        (epoch_to_utc(NOON), 1, 1),
        (epoch_to_utc(NOON + 60), 3, 2),
    ]
    assert (
        collect_sorted_rows(traffic.concurrent_visits(make_df(spark, visits)))
        == expected
    )


def test_start_times_in_wrong_unit_are_included_when_no_date_is_formatted(spark):
    visits = make_df(
        spark,
        [
            visit(start)
            for start in (NOON, NOON + 1, NOON * 1000, -(2**63), 2**63 - 1, None)
        ],
    )
    profile_df = visitors.visitor_profiles(visits).select(
        "first_start", "last_start", "visits", "active_days"
    )
    assert collect_sorted_rows(profile_df) == [(-(2**63), 2**63 - 1, 5, 4)]
    concurrency_df = traffic.concurrent_visits(visits).select(
        unix_seconds("begin"), "active"
    )
    assert collect_sorted_rows(concurrency_df) == [(NOON, 2), (NOON * 1000, 1)]


def test_anomaly_baseline_is_four_week_median(spark):
    counts = {"01 09": 1, "08 09": 4, "15 09": 5, "22 09": 30, "29 10": 4, "29 11": 3}
    visits = [
        visit(f"2016-08-{hour}:00")
        for hour, count in counts.items()
        for _ in range(count)
    ]
    rows = collect_sorted_rows(traffic.traffic_anomalies(make_df(spark, visits)))
    assert rows[9:12] == [
        ("2016082909", 0, 4.5, "drop"),
        ("2016082910", 4, 0, "spike"),
        ("2016082911", 3, 0, "normal"),
    ]
    assert len(rows) == 24


def test_page_movers_require_previous_week(spark):
    paths_by_day = {
        "01": ["/gone", "/gone", "/same", "/b"],
        "14": ["/same", "/b", "/b", "/a", None],
        "22": ["/late"],
    }
    visits = [
        visit(f"2016-08-{day}", pages=paths) for day, paths in paths_by_day.items()
    ]
    assert collect_sorted_rows(pages.weekly_page_movers(make_df(spark, visits))) == [
        (NEXT_MONDAY, "down", 1, "/gone", 0, 2),
        (NEXT_MONDAY, "up", 1, "/a", 1, 0),
        (NEXT_MONDAY, "up", 2, "/b", 2, 1),
    ]


def test_section_rollup_counts_distinct_visits_up_to_depth_three(spark):
    visits = [
        visit(NOON, pages=["/a/b/c/d", "//a/b?x=/y", "/#z"]),
        visit(NOON, pages=["a", None]),
    ]
    sections = [("/", 0, 4, 2), ("/a", 1, 3, 2), ("/a/b", 2, 2, 1), ("/a/b/c", 3, 1, 1)]
    assert collect_sorted_rows(pages.section_rollup(make_df(spark, visits))) == [
        ("201608", *section) for section in sections
    ]


def test_engagement_excludes_negative_dwell_time(spark):
    page_views = [(0, "/a"), (4000, "/b"), (1000, "/a"), (3000, "/b")]
    hits = [{"time": ms, "page": {"pagePath": page}} for ms, page in page_views]
    visits = [{"hits": hits}, visit(None, pages=["/a"])]
    expected = [("/a", 3, 2, 2, 1, 1, 3.0), ("/b", 2, 1, 0, 1, 0, None)]
    assert (
        collect_sorted_rows(pages.page_engagement(make_df(spark, visits))) == expected
    )


def test_funnel_requires_stages_in_order(spark):
    cart, address, payment, done = pages.CHECKOUT.values()
    routes = [
        [cart, "/x", address, payment, cart, done],
        [cart, payment, address, done],
        [address, cart],
        [done],
    ]
    funnel = pages.funnel(
        make_df(spark, [visit(NOON, pages=route) for route in routes])
    )
    assert collect_sorted_rows(funnel) == [(MONDAY, "desktop", 4, 3, 2, 1, 1)]


def test_retention_counts_calendar_weeks(spark):
    activity = [
        ("07 23:59", "a"),
        ("08 00:00", "a"),
        ("09 00:00", "a"),
        ("01 00:00", "b"),
        ("22 00:00", "b"),
    ]
    visits = [
        visit(f"2016-08-{time}", visitor_id)
        for time, visitor_id in [*activity, ("14 00:00", "c"), ("14 00:00", None)]
    ]
    expected = [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 1, 1, 2, 0.5),
        (MONDAY, 3, 1, 2, 0.5),
        (NEXT_MONDAY, 0, 1, 1, 1.0),
    ]
    assert (
        collect_sorted_rows(visitors.weekly_retention(make_df(spark, visits)))
        == expected
    )


def test_active_visitors_use_7_and_28_day_rolling_windows(spark):
    visits = [
        visit(f"2016-08-{day:02}", visitor_id)
        for day, visitor_id in [(1, "a"), (1, "b"), (2, "a"), (30, "c")]
    ]
    active_counts = [
        (2, 2, 2),
        (1, 2, 2),
        *[(0, 2, 2)] * 5,
        (0, 1, 2),
        *[(0, 0, 2)] * 20,
        (0, 0, 1),
        (1, 1, 1),
    ]
    expected = [
        (date(2016, 8, day), *counts)
        for day, counts in enumerate(active_counts, start=1)
    ]
    assert (
        collect_sorted_rows(visitors.rolling_active_visitors(make_df(spark, visits)))
        == expected
    )


def test_heavy_visitor_burst_spans_less_than_600_seconds(spark):
    visits = [
        visit(NOON + offset, "robot", ms=offset) for offset in (0, 0, 599, 600, 5000)
    ]
    visits += [visit(NOON, None)] * 11 + [visit(NOON, "keen")] * 4
    assert collect_sorted_rows(visitors.heavy_visitors(make_df(spark, visits))) == [
        (MONDAY, "robot", 5, 0.25, 2, 3)
    ]


def test_cube_counts_multi_country_visitor_once_per_total(spark):
    rows = [
        ("a", "Here", 0),
        ("a", None, 3000),
        ("b", "Here", 1000),
        (None, "Here", None),
        (None, None, 0),
    ]
    cube = audience.audience_cube(
        make_df(
            spark,
            [
                visit(NOON, visitor_id, ms=ms, country=country)
                for visitor_id, country, ms in rows
            ],
        )
    )
    assert cube.count() == 8 * 2 + 8
    assert_same_rows(
        collect_sorted_rows(cube.filter(col("grain").isin("0000", "0100", "1011"))),
        [
            ("0000", None, None, None, None, 5, 3, 2, 2.0),
            ("0100", None, None, None, None, 2, 2, 1, 3.0),
            ("0100", None, "Here", None, None, 3, 3, 1, 1.0),
            ("1011", "201608", None, "desktop", "search", 5, 3, 2, 2.0),
        ],
    )
