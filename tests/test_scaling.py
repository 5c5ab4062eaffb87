"""Test query scalability: column pruning, filter pushdown, JVM-only execution and skew handling."""

import math
import re
from functools import partial
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, zeroifnull

from tests.builders import make_df, visit
from tests.compare import collect_sorted_rows
from visitmill.operators import (
    audience,
    communities,
    depth,
    groups,
    importance,
    joins,
    navigation,
    ordered,
)
from visitmill.plans import estimates, pages, reports, traffic, visitors
from visitmill.session import clone_session
from visitmill.sources import scratch

NUM_ROWS = 24_000

# Leaf fields of the visit schema that each query is expected to scan.
EXPECTED_SCAN_FIELDS = {
    traffic.traffic_per_minute: "fullVisitorId visitStartTime",
    traffic.mean_visit_seconds_hourly: "visitStartTime time",
    traffic.device_visits_hourly: "visitStartTime browser operatingSystem",
    traffic.country_day_matrix: "visitStartTime country",
    traffic.daily_overview: "fullVisitorId visitStartTime time",
    traffic.concurrent_visits: "visitStartTime time",
    traffic.audience_cube: "fullVisitorId visitStartTime country deviceCategory source time",
    reports.referral_flow: "visitStartTime source referralPath pagePath",
    pages.top_pages: "visitStartTime pagePath",
    pages.weekly_page_movers: "visitStartTime pagePath",
    pages.section_rollup: "visitStartTime pagePath",
    pages.page_engagement: "time pagePath",
    pages.checkout_funnel: "visitStartTime deviceCategory pagePath",
    visitors.stitch_visits: "fullVisitorId visitStartTime time",
    visitors.heavy_visitors: "fullVisitorId visitStartTime time",
    estimates.approx_heavy_pages: "visitStartTime pagePath",
    estimates.approx_source_overlap: "fullVisitorId source",
}


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Put half of the rows in group 0. Auto-broadcast and partition coalescing are disabled to mimic large data."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    row_id = col("id")
    columns = {
        "group": when(row_id % 2 == 0, 0).otherwise(row_id % 999),
        "value": row_id * 7919 % 1009 - 500,
    }
    return (
        clone_session(spark, conf)
        .range(NUM_ROWS, numPartitions=64)
        .withColumns(columns)
    )


@pytest.fixture
def on_write(spark, monkeypatch):
    """Return a function that registers a callback to run on each DataFrame before it is written."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    return lambda callback: monkeypatch.setattr(
        df_class, "write", property(lambda df: callback(df) or get_writer(df))
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_share(df: DataFrame) -> float:
    sizes = [
        count
        for _, count in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("query", EXPECTED_SCAN_FIELDS)
def test_query_prunes_columns_and_runs_in_jvm(
    spark, sample_dir, capsys, on_write, query
):
    on_write(lambda df: df.explain("formatted"))
    plan = get_query_plan(query(spark, sample_dir), capsys)
    read_schemas = " ".join(
        re.findall(r"web_visits.parquet\]\n(?:\w+Filters: .*\n)*ReadSchema: (.*)", plan)
    )
    assert set(re.findall(r"(\w+):(?:string|bigint|boolean)", read_schemas)) == set(
        EXPECTED_SCAN_FIELDS[query].split()
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [reports.referral_flow, traffic.country_day_matrix])
def test_local_date_filter_is_pushed_down(spark, sample_dir, capsys, query):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(visitStartTime,147\d+\), LessThan\(visitStartTime,147\d+\)",
        get_query_plan(query(spark, sample_dir), capsys),
    )


def test_summary_join_salts_hot_key_and_matches_plain_join(skewed):
    summaries = scratch.materialize(skewed.groupBy("group").count())
    salted_df = groups.join_summaries(skewed, summaries, ["group"], size="count")
    plain_df = skewed.join(summaries, "group")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(plain_df)
    assert max_partition_share(salted_df) < 0.25 and max_partition_share(plain_df) > 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_detects_hot_key_and_matches_plain_join(skewed, how):
    right_df = skewed.filter("id < 700 AND (id = 0 OR `group` % 3 > 0)").select(
        "group", col("id").alias("partner")
    )
    salted_df = joins.salted_join(skewed, right_df, ["group"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(right_df, "group", how)
    )
    assert max_partition_share(salted_df) < 0.25


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(skewed):
    matching_df = skewed.filter(col("id") % 100 == 0)
    filtered_rows = collect_sorted_rows(
        joins.bloom_prefilter(skewed, matching_df, ["id", "group"])
    )
    assert (
        set(collect_sorted_rows(matching_df)) <= set(filtered_rows)
        and len(filtered_rows) < 0.011 * NUM_ROWS
    )


@pytest.mark.parametrize(
    "operator",
    [
        partial(importance.page_importance, max_error=math.inf, links_per_task=1000),
        communities.page_communities,
        depth.click_depth,
    ],
)
def test_hub_page_does_not_skew_join_keys(skewed, monkeypatch, operator):
    num_visits = 2000
    original_join = type(skewed).join
    key_shares = []
    records = [visit(0, pages=["/start", f"/{n}", "/start"]) for n in range(num_visits)]
    visits = make_df(skewed.sparkSession, records)

    def spy_on_join(df: DataFrame, other: DataFrame, on, *how) -> DataFrame:
        (max_key_count,) = (
            df.groupBy(on).count().agg(zeroifnull(F.max("count"))).first()
        )
        key_shares.append(max_key_count / num_visits)
        return original_join(df, other, on, *how)

    monkeypatch.setattr(navigation, "MIN_LINKS_PER_TASK", 500)
    monkeypatch.setattr(type(skewed), "join", spy_on_join)
    operator(visits)
    assert 0 < max(key_shares) < 0.15


def test_cube_splits_hot_visitor_across_partitions_without_double_counting(
    skewed, monkeypatch
):
    visits = make_df(
        skewed.sparkSession,
        [visit(0, str(n) if n % 2 else None, country=str(n)) for n in range(2000)],
    )
    original_fn = audience._with_varying_axes
    cell_dfs = []
    monkeypatch.setattr(
        audience,
        "_with_varying_axes",
        lambda *args: cell_dfs.append(original_fn(*args)) or cell_dfs[0],
    )
    totals = (
        audience.audience_cube(visits)
        .filter(col("grain").isin("0000", "1011"))
        .select("visits", "visitors")
    )
    assert collect_sorted_rows(totals) == [(2000, 1001)] * 2
    assert max_partition_share(cell_dfs[0].filter(col("varying") >= 0)) < 0.25


@pytest.mark.parametrize("size", [1000, 4000])
def test_cube_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    original_fn = audience._with_varying_axes
    cell_dfs = []
    monkeypatch.setattr(
        audience,
        "_with_varying_axes",
        lambda *args: cell_dfs.append(original_fn(*args)) or cell_dfs[0],
    )
    monkeypatch.setattr(audience, "VISITS_PER_TASK", 100, raising=False)
    cube = audience.audience_cube(
        make_df(spark, [visit(0, str(n // 2), country=str(n % 7)) for n in range(size)])
    )
    assert collect_sorted_rows(
        cube.filter("grain = '0000'").select("visits", "visitors")
    ) == [(size, size // 2)]
    assert max_partition_share(cell_dfs[0].filter(col("varying") >= 0)) * size < 200


def test_positions_are_consecutive_across_partitions(skewed):
    sorted_df = ordered.sort_into_slices(skewed, ["group", "id"])
    assert max_partition_share(sorted_df) < 0.25
    hot_key_df = ordered.with_positions(sorted_df, "group").filter(col("group") == 0)
    assert [
        position
        for _, position in collect_sorted_rows(hot_key_df.select("id", "position"))
    ] == list(range(1, hot_key_df.count() + 1))


@pytest.mark.parametrize(
    ("operator", "fold"),
    [(ordered.with_running_sum, None), (ordered.with_running_max, max)],
)
def test_running_aggregates_accumulate_across_partitions(skewed, operator, fold):
    rows = collect_sorted_rows(
        operator(skewed, ["group"], ["id"], "value", "so_far").select(
            "group", "id", "value", "so_far"
        )
    )
    assert len(rows) == NUM_ROWS
    for group in (0, 1, 998):
        values, running_values = zip(*[row[2:] for row in rows if row[0] == group])
        assert running_values == tuple(accumulate(values, fold))


def test_materialize_writes_to_checkpoint_dir(spark):
    (scratch_dir,) = {
        path.rpartition("/stored-")[0]
        for path in scratch.materialize(spark.range(3)).inputFiles()
    }
    assert scratch_dir.endswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
