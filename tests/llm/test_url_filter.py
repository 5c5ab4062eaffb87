"""Tests for URL filtering against brute-force matching of every rule to every URL. All hosts are fictitious."""

import random

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import large_data_session
from visitmill.llm.queries import URL_RULES
from visitmill.llm.url_filter import RULE_SCHEMA, filter_urls
from visitmill.session import create_local_df

PAGE_SCHEMA = "page_id long, url string"


def collect_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = create_local_df(spark, list(enumerate(urls)), PAGE_SCHEMA)
    return [
        row[1:]
        for row in collect_sorted_rows(
            filter_urls(pages_df, create_local_df(spark, rules, RULE_SCHEMA), **options)
        )
    ]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    spark, prefix_bytes
):
    rng = random.Random(9)

    def random_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "test"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [(*random_host_path(), rng.choice(["allow", "block"])) for _ in range(300)]
    host_paths = [random_host_path() for _ in range(900)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for h, p, v in matching_rules),
            default=("unsure", None),
        )
        expected.append((host, path, rule, verdict))
    urls = [f"https://{host}{path}" for host, path in host_paths]
    assert (
        collect_url_verdicts(
            large_data_session(spark),
            urls,
            rules,
            default="unsure",
            prefix_bytes=prefix_bytes,
        )
        == expected
    )


def test_handles_url_edge_cases(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/Año?x=/en/1#y": (
            "www.example.org",
            "/es/Año",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?go=x://a.com/de/": ("example.org", "", None, "allow"),
        "://É.com/de/\n"
        + "x" * 100_000: ("É.com", "/de/\n" + "x" * 100_000, "com/de/", "block"),
        "file:///de/": ("", "/de/", None, "allow"),
    }
    assert collect_url_verdicts(spark, expected, URL_RULES) == list(expected.values())


def test_handles_rule_and_row_edge_cases(spark):
    rules = [
        ("TEST", None, "block"),
        (None, "/", "block"),
        ("a.tes", "t/", "allow"),
        ("a.test", "/", None),
    ] * 2
    pages = [
        (1, "x://a.test/", "mine"),
        (1, "x://a.test/", "mine"),
        (None, "x://test", None),
        (None, "x://b", None),
    ]
    pages, rules = create_local_df(
        spark, pages, f"{PAGE_SCHEMA}, verdict string"
    ), create_local_df(spark, rules, RULE_SCHEMA)
    blocked = [
        (None, "test", "", "test", "block"),
        *[(1, "a.test", "/", "test", "block")] * 2,
    ]
    assert collect_sorted_rows(filter_urls(pages, rules)) == [
        (None, "b", "", None, "allow"),
        *blocked,
    ]
    assert [
        row[3:] for row in collect_sorted_rows(filter_urls(pages, rules.limit(0)))
    ] == [(None, "allow")] * 4
    assert collect_sorted_rows(filter_urls(pages.limit(0), rules)) == []
