"""Test the business rules of the standard reports on small inputs with hand-computed results."""

from collections import Counter
from datetime import date

from tests.builders import local_to_epoch, make_df, visit
from tests.compare import collect_sorted_rows
from visitmill.functions.clock import HOUR
from visitmill.operators import (
    attribution,
    audience,
    facts,
    pages,
    referrals,
    traffic,
    visitors,
)
from visitmill.sources.dataset import read_visits

DAY = date(2016, 8, 7)
NOON = "2016-08-07 12:00"


def test_day_filter_uses_local_midnight_boundaries(spark):
    start_times = [
        local_to_epoch("2016-08-07") - 1,
        local_to_epoch("2016-08-07"),
        local_to_epoch("2016-08-08") - 1,
        local_to_epoch("2016-08-08"),
        None,
    ]
    day_visits = traffic.filter_by_day(make_df(spark, map(visit, start_times)), DAY)
    assert collect_sorted_rows(traffic.visits_per_period(day_visits, HOUR)) == [
        ("2016080700", 1),
        ("2016080723", 1),
    ]


def test_repeated_dst_hour_is_merged_and_null_visitor_ids_count_once(spark):
    first_start = local_to_epoch("2016-11-06 01:30")
    visits = [
        visit(start, visitor_id)
        for start in (first_start, first_start + HOUR)
        for visitor_id in ("7", "07", None)
    ]
    assert collect_sorted_rows(
        traffic.traffic_per_period(make_df(spark, visits), HOUR)
    ) == [("2016110601", 6, 3)]


def test_mean_duration_excludes_bounces_and_uses_exact_sum(spark):
    durations_ms = [3_015_008, *[1] * 7, 2**63 - 1, 3 - 2**63, 0, None]
    visits = [visit(NOON, ms=duration) for duration in durations_ms] + [
        visit(NOON, pages=[])
    ]
    assert collect_sorted_rows(traffic.daily_mean_duration(make_df(spark, visits))) == [
        ("20160807", 301.50169999999997)
    ]


def test_out_of_range_start_times_do_not_raise(spark):
    visits = make_df(
        spark, [visit(start, ms=2**62) for start in (2**63 - 1, -(2**63), NOON)]
    )
    assert [row[:2] for row in collect_sorted_rows(traffic.daily_overview(visits))] == [
        (DAY, 1)
    ]
    assert [row[2] for row in collect_sorted_rows(facts.visit_facts(visits))] == [
        None,
        "20160807120000",
        None,
    ]
    assert [row[-1] for row in collect_sorted_rows(facts.hit_facts(visits))] == [
        None
    ] * 3


def test_millisecond_start_time_is_included_when_only_order_matters(spark):
    visits = make_df(
        spark,
        [
            visit(NOON, source="mail"),
            visit(local_to_epoch(NOON) * 1000, pages=["/checkout/done"]),
        ],
    )
    assert collect_sorted_rows(attribution.conversion_attribution(visits)) == [
        ("mail", 1, 0, 0.5),
        ("search", 0, 1, 0.5),
    ]
    assert [row[1] for row in collect_sorted_rows(visitors.stitch_visits(visits))] == [
        local_to_epoch(NOON),
        local_to_epoch(NOON) * 1000,
    ]


def test_top_pages_break_ties_by_path_with_nulls_first(spark):
    visits = make_df(spark, [visit(NOON, pages=["/z", "/z", "/b", "/a", None, "/B"])])
    assert [
        row[1:] for row in collect_sorted_rows(pages.top_pages(visits, limit=3))
    ] == [(None, 1, 2), ("/B", 1, 3), ("/z", 2, 1)]


def test_referral_document_groups_nodes_outside_top_five_as_other(spark):
    visits = [visit(NOON, source=source) for source in "gfedcb"]
    visits += [visit(NOON, source=None, referral_path="/", pages=[])] * 3
    visits += [visit(NOON, source="", referral_path="/start")] * 2
    (document,) = referrals.day_document(make_df(spark, visits), DAY).collect()
    expected_names = [
        "None",
        "/start",
        "b",
        "c",
        "d",
        "/start",
        "other source",
        "other target",
    ]
    assert [node.name for node in document.nodes] == expected_names
    assert {(link.source, link.target): link.value for link in document.links} == {
        ("None", "other target"): 3,
        ("/start", "/start"): 2,
        **{(source, "/start"): 1 for source in "bcd"},
        ("other source", "/start"): 3,
    }


def test_visit_totals_reconcile_across_reports(spark, awkward_dir):
    visits = read_visits(spark, awkward_dir)

    def sum_by_day(report_df) -> Counter:
        return sum(
            (
                Counter({str(row[0]).replace("-", "")[:8]: row[-1]})
                for row in collect_sorted_rows(report_df)
            ),
            Counter(),
        )

    totals = sum_by_day(traffic.visits_per_period(visits, HOUR))
    for dimension in ("os", "browser", "country"):
        assert sum_by_day(audience.daily_breakdown(visits, dimension)) == totals
    assert sum_by_day(referrals.flow_links(referrals.count_referrals(visits))) == totals
    assert (
        sum(
            count
            for _, count in collect_sorted_rows(traffic.hour_of_day_profile(visits))
        )
        == totals.total()
        > 0
    )
