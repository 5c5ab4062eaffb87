"""Check page pairs and sequences against brute-force enumeration, using many short visits and a few very long ones."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.builders import make_df, visit
from tests.compare import assert_same_rows, collect_sorted_rows
from visitmill.operators import patterns

PAGES = [f"/{number}" for number in range(30)]


@pytest.fixture(scope="module")
def routes() -> list[list[str | None]]:
    rng = random.Random(11)
    weights = [1 / rank for rank in range(1, len(PAGES) + 2)]
    short_routes = [
        rng.choices([*PAGES, None], weights, k=rng.randrange(7)) for _ in range(400)
    ]
    return (
        short_routes
        + short_routes[:20]
        + [rng.sample(PAGES, length) for length in (30, 30, 25, 20, 15, 12)]
    )


@pytest.fixture(scope="module")
def visits(spark, routes):
    return make_df(
        spark, [visit(None, pages=route) for route in routes] + [{"hits": None}]
    )


def test_pair_counts_are_exact_without_expanding_longest_visits(routes, visits):
    baskets = [sorted(set(route) - {None}) for route in routes]
    num_visits = len(routes) + 1
    page_counts = Counter(page for basket in baskets for page in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            page_counts[a],
            page_counts[b],
            count * num_visits / (page_counts[a] * page_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= num_visits / 50
    ]
    assert_same_rows(
        collect_sorted_rows(patterns.pages_viewed_together(visits, one_visit_in=50)),
        expected,
    )
    assert 20 < len(expected) < len(pair_counts)


def test_sequences_count_each_visit_once_and_allow_repeated_pages(routes, visits):
    sequence_counts = Counter(
        seq
        for route in routes
        for length in (2, 3, 4)
        for seq in set(combinations(route, length))
    )
    frequent = {
        seq: count
        for seq, count in sequence_counts.items()
        if None not in seq and count >= 5
    }
    expected = [
        (*seq, *[None] * (4 - len(seq)), count) for seq, count in frequent.items()
    ]
    assert_same_rows(
        collect_sorted_rows(patterns.frequent_page_sequences(visits, min_visits=1)),
        expected,
    )
    assert ("/0", "/0", "/0") in frequent and max(map(len, frequent)) == 4
