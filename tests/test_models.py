"""Models are evaluated on held-out visits, which must not leak into training."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    local_to_epoch,
    make_df,
    get_last_hit_ms,
    get_page_paths,
    read_records,
    visit,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from visitmill.functions.visit import starts_before
from visitmill.models import (
    bounce,
    fitting,
    forecast,
    next_page,
    recommendations,
    returning,
    segments,
)
from visitmill.plans import predictions
from visitmill.plans.common_sql import ALL_VISITS, KNOWN_VISITS, VISITS
from visitmill.plans.dates import FORECAST_WEEK, MODEL_CUTOFF
from visitmill.sources.dataset import read_visits

CUTOFF = local_to_epoch("2016-10-17 00:00")
parametrize_datasets = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


def log_loss(probabilities, labels) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


@parametrize_datasets
def test_bounce_model_beats_base_rate(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labeled = [
        (
            record["fullVisitorId"],
            record["visitStartTime"],
            get_last_hit_ms(record) == 0,
        )
        for record in read_records(data_dir)
        if None not in (record["visitStartTime"], get_last_hit_ms(record))
    ]
    scored = collect_sorted_rows(predictions.bounce_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in scored], [row for row in labeled if row[1] >= CUTOFF]
    )
    bounced = np.array([row[2] for row in scored])
    probabilities = np.array([row[3] for row in scored])
    assert 0 < probabilities.min() and probabilities.max() < 1
    if data == "sample_dir":
        base_rate = np.mean([row[2] for row in labeled if row[1] < CUTOFF])
        assert log_loss(probabilities, bounced) < 0.96 * log_loss(base_rate, bounced)


def test_bounce_score_ignores_post_landing_activity(spark):
    train_visits = [visit("2016-08-01", source="ads")] * 60 + [
        visit("2016-08-01", source="mail", ms=900)
    ] * 60
    test_visits = [
        visit("2016-09-01", "ads, bounced", source="ads"),
        visit("2016-09-01", "ads, stayed", ["/start", "/cart"], ms=5000, source="ads"),
        visit("2016-09-01", "mail", source="mail"),
        visit("2016-09-01", "unseen", source="radio"),
        {"fullVisitorId": "all null"},
    ]
    scored_df = bounce.score(
        bounce.train(make_df(spark, train_visits)), make_df(spark, test_visits)
    )
    probabilities = dict(
        collect_sorted_rows(scored_df.select("fullVisitorId", "probability"))
    )
    assert (
        probabilities["mail"]
        < probabilities["unseen"]
        < probabilities["ads, bounced"]
        == probabilities["ads, stayed"]
    )
    assert 0 < probabilities["all null"] < 1


@parametrize_datasets
def test_return_model_ranks_returning_visitors_higher(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored = collect_sorted_rows(predictions.return_model(spark, data_dir))
    _, expected = run_sql(
        f"""WITH {KNOWN_VISITS}
        SELECT fullVisitorId, count(*) FILTER (day < '2016-10-17') AS n,
               bool_or(day BETWEEN '2016-10-17' AND '2016-11-13')
        FROM known GROUP BY 1 HAVING n > 0""",
        data_dir,
    )
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 <= row[3] <= 1 for row in scored)
    if data == "sample_dir":
        returned = np.array([row[2] for row in scored])
        ranks = pd.Series([row[3] for row in scored]).rank()
        assert (ranks[returned].mean() - (returned.sum() + 1) / 2) / (
            ~returned
        ).sum() >= 0.6
        history_df = read_visits(spark, data_dir).where(starts_before(MODEL_CUTOFF))
        assert [
            row[3]
            for row in collect_sorted_rows(
                returning.predict_returns(history_df, MODEL_CUTOFF)
            )
        ] == [row[3] for row in scored]


@parametrize_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)

    def count_hourly_visits(lag_days: int) -> Counter:
        hour_expr = f"strftime(started + INTERVAL {lag_days} DAY, '%Y%m%d%H')"
        return Counter(
            run_sql(
                f"WITH {VISITS} SELECT geoNetwork.country, {hour_expr} FROM visits",
                data_dir,
            )[1]
        )

    counts = count_hourly_visits(0)
    prior_week_counts = count_hourly_visits(7)
    countries = {country for country, hour in counts if hour < "20161107"}
    hours = [f"201611{day:02}{hour:02}" for day in range(7, 14) for hour in range(24)]
    rows = collect_sorted_rows(predictions.hourly_visit_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(c, hour, counts[c, hour]) for c in countries for hour in hours],
    )
    actual = np.array([row[2] for row in rows])
    predicted = np.array([row[3] for row in rows])
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    history_df = read_visits(spark, data_dir).where(starts_before(FORECAST_WEEK))
    history_only_forecast = collect_sorted_rows(
        forecast.forecast_week(history_df, FORECAST_WEEK)
    )
    assert [row[3] for row in history_only_forecast] == pytest.approx(
        predicted, rel=1e-12
    )
    if data == "sample_dir":
        baseline = np.array([prior_week_counts[row[:2]] for row in rows])
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
        assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_extrapolates_short_constant_history(spark):
    history = [
        visit(f"2016-08-0{day} {hour:02}:10") for day in (5, 6, 7) for hour in range(24)
    ] * 2
    rows = collect_sorted_rows(
        forecast.forecast_week(make_df(spark, history), date(2016, 8, 8))
    )
    assert [row[3] for row in rows] == pytest.approx([2.0] * 168)


def test_weekly_seasonality_uses_full_history(spark):
    week_starts = [
        date(2016, 8, 8) - timedelta(weeks=weeks_ago) for weeks_ago in range(1, 41)
    ]
    history = [
        visit(f"{monday + timedelta(days=day)} 12:00")
        for monday in week_starts
        for day in range(7)
    ]
    history += [visit(f"{monday} 12:00") for monday in week_starts[16:]] * 8
    rows = collect_sorted_rows(
        forecast.forecast_week(make_df(spark, history), date(2016, 8, 8))
    )
    assert rows[12][3] == pytest.approx(5 * rows[24 + 12][3])


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 1)
    for query in (
        predictions.bounce_model,
        predictions.return_model,
        predictions.visitor_segments,
    ):
        with pytest.raises(ArithmeticError, match="did not converge"):
            query(spark, awkward_dir)


@parametrize_datasets
def test_segments_are_compact_and_stable(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_sorted_rows(predictions.visitor_segments(spark, data_dir))
    _, expected = run_sql(
        f"""WITH {ALL_VISITS} SELECT fullVisitorId, count(*), sum(hit_count), sum(greatest(last_ms, 0))
        FROM all_visits WHERE fullVisitorId IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    assert_same_rows([row[:4] for row in rows], expected)
    features, labels = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.25 * (features**2).sum()
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )


def test_visitors_with_identical_features_share_a_segment(spark):
    rows = collect_sorted_rows(
        segments.visitor_segments(
            make_df(spark, [visit(None, str(i)) for i in range(4)])
        )
    )
    assert rows == [(str(i), 1, 1, 0, 0) for i in range(4)]


@parametrize_datasets
def test_recommendations_beat_popularity_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    seen = defaultdict(set)
    held_out = defaultdict(set)
    for record in read_records(data_dir):
        if None not in (record["fullVisitorId"], record["visitStartTime"]):
            for page in set(get_page_paths(record)) - {None}:
                (seen if record["visitStartTime"] < CUTOFF else held_out)[
                    record["fullVisitorId"]
                ].add(page)
    viewer_counts = Counter(page for pages in seen.values() for page in pages)
    recommended = defaultdict(list)
    for visitor, rank, page in collect_sorted_rows(
        predictions.page_recommendations(spark, data_dir)
    ):
        assert (
            page in viewer_counts
            and page not in seen[visitor]
            and page not in recommended[visitor]
        )
        recommended[visitor].append(page)
        assert rank == len(recommended[visitor])
    assert all(
        len(recommended[visitor]) == min(5, len(viewer_counts) - len(pages))
        for visitor, pages in seen.items()
    )
    if data == "sample_dir":
        popular = sorted(viewer_counts, key=lambda page: (-viewer_counts[page], page))
        baseline = {
            visitor: list(islice((p for p in popular if p not in pages), 5))
            for visitor, pages in seen.items()
        }
        hits_at_5 = [
            sum(not held_out[visitor].isdisjoint(recs[visitor]) for visitor in seen)
            for recs in (recommended, baseline)
        ]
        assert hits_at_5[0] > hits_at_5[1]


def test_recommendations_prefer_pages_from_similar_visitors(spark):
    visits = [
        visit(0, f"tea {i}", ["/shop/tea/green", "/shop/tea/black"]) for i in range(2)
    ]
    visits += [visit(0, f"hat {i}", ["/shop/hats/red"]) for i in range(9)]
    visits += [visit(0, "me", ["/shop/tea/green"])]
    recommended_df = recommendations.recommend_pages(make_df(spark, visits)).where(
        col("fullVisitorId") == "me"
    )
    assert collect_sorted_rows(recommended_df) == [
        ("me", 1, "/shop/tea/black"),
        ("me", 2, "/shop/hats/red"),
    ]


def test_highly_active_visitor_gets_low_ranked_pages_from_similar_visitors(spark):
    tea_pages = [f"/shop/tea/{i:02}" for i in range(80)]
    visits = [visit(0, "me", tea_pages[:62]), visit(0, "connoisseur", tea_pages)]
    visits += [
        visit(0, f"hat {i}", [f"/shop/hats/{hat}" for hat in range(5)])
        for i in range(9)
    ]
    recommended_df = recommendations.recommend_pages(make_df(spark, visits)).where(
        col("fullVisitorId") == "me"
    )
    assert collect_sorted_rows(recommended_df) == [
        ("me", *entry) for entry in enumerate(tea_pages[62:67], start=1)
    ]


def test_recommends_all_unseen_pages_when_few_remain(spark):
    pages = [f"/shop/tea/{i:03}" for i in range(100)]
    unseen_pages = [pages[40], pages[41], pages[99]]
    visits = [
        visit(0, "crawler", pages),
        visit(0, "me", [page for page in pages if page not in unseen_pages]),
    ]
    expected = [("me", *entry) for entry in enumerate(unseen_pages, start=1)]
    assert (
        collect_sorted_rows(recommendations.recommend_pages(make_df(spark, visits)))
        == expected
    )


@parametrize_datasets
def test_next_page_predictions_beat_most_frequent_target_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train_pages = set()
    target_counts = Counter()
    test_counts = defaultdict(Counter)
    for record in read_records(data_dir):
        transitions = [
            (a, b)
            for a, b in pairwise(get_page_paths(record))
            if None not in (a, b) and a != b
        ]
        if record["visitStartTime"] is None:
            continue
        if record["visitStartTime"] < CUTOFF:
            train_pages.update(set(get_page_paths(record)) - {None})
            target_counts.update(target for _, target in transitions)
        else:
            for source, target in transitions:
                test_counts[source][target] += 1
    rows = collect_sorted_rows(predictions.next_page_model(spark, data_dir))
    assert [row[0] for row in rows] == sorted(test_counts)
    for page, transitions, *predicted, correct in rows:
        assert len(set(predicted) & train_pages - {page}) == 3
        assert (transitions, correct) == (
            test_counts[page].total(),
            sum(test_counts[page][prediction] for prediction in predicted),
        )
    if data == "sample_dir":
        baseline_correct = sum(
            counts[target]
            for counts in test_counts.values()
            for target, _ in target_counts.most_common(3)
        )
        assert sum(row[-1] for row in rows) >= 1.5 * baseline_correct


def test_next_page_predictions_are_null_only_when_candidates_are_exhausted(spark):
    visits = [
        visit("2016-08-01", pages=["/a", "/b"]),
        visit("2016-11-01", pages=["/new", "/a", "/b"]),
    ]
    rows = collect_sorted_rows(next_page.evaluate(make_df(spark, visits), MODEL_CUTOFF))
    assert rows == [("/a", 1, "/b", None, None, 1), ("/new", 1, "/b", "/a", None, 1)]


@pytest.mark.parametrize(
    "query",
    [
        predictions.bounce_model,
        predictions.return_model,
        predictions.hourly_visit_forecast,
        predictions.visitor_segments,
        predictions.page_recommendations,
        predictions.next_page_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
