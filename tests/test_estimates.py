"""Approximate queries stay within their error bounds, even when the input far exceeds the sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    floor,
    lit,
    rand,
    randn,
    struct,
)

from tests.builders import local_to_epoch
from tests.compare import collect_sorted_rows, run_sql
from visitmill.plans import estimates
from visitmill.plans.common_sql import KNOWN_VISITS, VISITS

pytestmark = pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"]
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write a high-cardinality dataset: four days, 300,000 visitors and a long tail of pages."""
    output_dir = tmp_path_factory.mktemp("crowded")
    row_id = col("id")
    page = concat(lit("/"), floor(exp(rand(1) * 14)))
    hit = struct(
        (randn(2) * 9000).cast("bigint").alias("time"),
        struct(page.alias("pagePath")).alias("page"),
    )
    visits_df = spark.range(450_000).select(
        (row_id % 300_001).cast("string").alias("fullVisitorId"),
        (local_to_epoch("2016-07-30") + row_id % (4 * 86400)).alias("visitStartTime"),
        struct(
            (row_id % 3).cast("string").alias("source"), lit("/").alias("referralPath")
        ).alias("trafficSource"),
        array(hit).alias("hits"),
    )
    visits_df.write.parquet(str(output_dir / "web_visits.parquet"))
    return str(output_dir)


@pytest.fixture
def data_dir(request, data) -> str:
    return request.getfixturevalue(data)


def query_values_by_key(sql: str, data_dir: str) -> dict:
    """Run a query that selects (key, value) pairs and return the sorted values for each key."""
    groups = defaultdict(list)
    for key, value in run_sql(sql, data_dir)[1]:
        groups[key].append(value)
    return groups


def test_visitor_rollups_are_within_five_percent(spark, data_dir):
    period_exprs = {
        "day": "strftime(day, '%Y%m%d')",
        "week": "strftime(date_trunc('week', day), '%Y%m%d')",
    }
    period_exprs |= {"month": "strftime(day, '%Y%m')", "all": "'all'"}
    counts_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {period_expr}, count(DISTINCT fullVisitorId) FROM known GROUP BY 2"
        for grain, period_expr in period_exprs.items()
    )
    exact = {
        row[:2]: row[2]
        for row in run_sql(f"WITH {KNOWN_VISITS} {counts_sql}", data_dir)[1]
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            estimates.approx_visitor_rollups(spark, data_dir)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    durations = query_values_by_key(
        f"WITH {VISITS} SELECT day, last_ms FROM visits WHERE last_ms <> 0", data_dir
    )
    rows = collect_sorted_rows(estimates.approx_duration_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (day, len(values)) for day, values in durations.items()
    ]
    for day, visit_count, *percentiles in rows:
        assert percentiles == sorted(percentiles)
        for q, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            rank_lo = bisect_left(durations[day], value)
            rank_hi = bisect_right(durations[day], value)
            assert (
                rank_lo < rank_hi
                and rank_lo <= (q + 0.01) * visit_count
                and rank_hi >= (q - 0.01) * visit_count
            )


def test_heavy_pages_include_all_heavy_hitters_and_exclude_infrequent_pages(
    spark, data_dir
):
    _, exact = run_sql(
        f"""WITH {VISITS} SELECT month, page, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM (SELECT strftime(day, '%Y%m') AS month, unnest(paths) AS page FROM visits)
        WHERE page IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_pages(spark, data_dir))
    }
    for month, page, hits, total in exact:
        if (month, page) in reported:
            estimate, total_hits = reported.pop((month, page))
            assert hits >= 0.001 * total >= abs(estimate - hits) and total_hits == total
        else:
            assert hits < 0.002 * total
    assert not reported


def test_source_overlap_error_is_within_three_percent_of_reach(spark, data_dir):
    visitor_ids = query_values_by_key(
        "SELECT trafficSource.source AS s, fullVisitorId AS v FROM web_visits WHERE s IS NOT NULL AND v IS NOT NULL",
        data_dir,
    )
    top_sources = sorted(
        visitor_ids, key=lambda source: (-len(visitor_ids[source]), source)
    )[:10]
    rows = collect_sorted_rows(estimates.approx_source_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(top_sources), 2))
    for a, b, reach, overlap in rows:
        exact_reach = len({*visitor_ids[a]} | {*visitor_ids[b]})
        exact_overlap = len({*visitor_ids[a]} & {*visitor_ids[b]})
        assert 0 <= overlap <= reach
        assert (reach, overlap) == pytest.approx(
            (exact_reach, exact_overlap), abs=max(0.03 * exact_reach, 2)
        )
