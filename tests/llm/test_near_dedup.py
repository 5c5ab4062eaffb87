"""Tests for SimHash fingerprints, both neighbour searches and connected components against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    large_data_session,
    collect_by_doc_id,
    make_documents,
    random_words,
    reference_simhash,
    reference_components,
)
from visitmill.llm import simhash
from visitmill.llm.components import connected_components
from visitmill.llm.near_dedup import find_near_duplicates
from visitmill.session import create_local_df
from visitmill.sources.scratch import materialize


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    return reference_simhash(
        [(xxh64_intdigest(b" ".join(shingle), 42), 1) for shingle in shingles]
    )


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "two words",
        "a b c",
        "a b c d",
        "a a a a a",
    ]
    for _ in range(4):
        words = random_words(rng, 300)
        for _ in range(25):
            words[rng.randrange(300)] = "changed"
            texts += [" ".join(words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = list(reference_components(range(len(texts)), edges).values())
    result_df = materialize(
        find_near_duplicates(make_documents(large_data_session(spark), texts))
    )
    assert [
        value % 2**64 for value in collect_by_doc_id(result_df, "fingerprint")
    ] == fingerprints
    assert collect_by_doc_id(result_df, "component_id") == expected
    assert collect_by_doc_id(result_df, "group_size") == [
        expected.count(component) for component in expected
    ]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in enumerate(expected)
    )


@pytest.mark.parametrize(
    ("search", "distance", "parts"),
    [
        (simhash.multi_index_neighbours, 3, 2),
        (simhash.multi_index_neighbours, 5, 2),
        (simhash.multi_index_neighbours, 4, 3),
        (simhash.pigeonhole_neighbours, 3, None),
        (simhash.pigeonhole_neighbours, 3, 6),
    ],
)
def test_search_finds_each_neighbour_pair_once_with_split_buckets(
    spark, monkeypatch, search, distance, parts
):
    monkeypatch.setattr(simhash, "BUCKET_PART", 8)
    rng = random.Random(5)
    centres = [0, 2**63, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for centre in centres
        for n in range(150)
    }
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = create_local_df(
        large_data_session(spark), [(value,) for value in signed], "fingerprint long"
    )
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in search(fingerprints_df, distance, parts).collect()
        )
        == expected
    )


def test_pigeonhole_block_count_grows_with_fingerprint_count():
    assert [
        simhash._choose_block_count(count, 3) for count in (0, 10**6, 10**9, 10**11)
    ] == [4, 4, 5, 6]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1000, leaf) for leaf in range(1001, 1500)),
        (-1, -1),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(130)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert actual.keys() == expected.keys()
    assert all(
        expected[label] == expected[node] and label == actual[expected[node]]
        for node, label in actual.items()
    )
