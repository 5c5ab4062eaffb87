"""Test detection of exact and edited license notices in synthetic text."""

import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.corpora import (
    large_data_session,
    collect_by_doc_id,
    make_documents,
    edit_distance,
    random_words,
)
from visitmill.llm.license_templates import NOTICES, Template
from visitmill.llm.licenses import closest_span, scan_licenses
from visitmill.session import create_local_df


def collect_license_spans(spark, texts, *args) -> list[list[tuple]]:
    return [
        list(map(tuple, spans))
        for spans in collect_by_doc_id(
            scan_licenses(make_documents(spark, texts), *args), "spans"
        )
    ]


def test_closest_span_minimizes_edit_distance():
    rng = np.random.default_rng(7)
    for words, template_words in zip(
        rng.integers(5, size=(100, 12)), rng.integers(4, size=(100, 7))
    ):
        first, last, edits = closest_span(words, template_words)
        spans = (
            words[start:stop]
            for start, stop in combinations_with_replacement(range(13), 2)
        )
        assert (
            edits
            == edit_distance(words[first : last + 1], template_words)
            == min(edit_distance(s, template_words) for s in spans)
        )


def test_license_names_match_every_occurrence_and_require_exact_words(spark):
    texts = [
        "MIT License, mit\n-license",
        "mit the license; submit license; mit licenseé",
        "x General_Public LICENSE",
    ]
    assert collect_license_spans(spark, texts) == [
        [(0, 1, "mit-name", "mit", 1.0), (2, 3, "mit-name", "mit", 1.0)],
        [],
        [(1, 3, "gpl-name", "gpl", 1.0)],
    ]


def test_detects_edited_notices_with_correct_similarity(spark):
    rng, texts, expected = random.Random(8), [], []
    for notice in NOTICES[:-1]:
        words = re.findall(r"\w+", notice.text.lower())
        edited = [
            *words[:4],
            "inserted",
            "twice",
            *words[4:9],
            *words[10:14],
            "changed",
            *words[15:],
        ]
        for copy in (words, edited):
            texts.append(
                " ".join([*random_words(rng, 50), *copy, *random_words(rng, 9)])
            )
            similarity = 1 - edit_distance(copy, words) / max(len(copy), len(words))
            expected.append(
                [
                    (
                        50,
                        49 + len(copy),
                        notice.name,
                        notice.label,
                        pytest.approx(similarity),
                    )
                ]
            )
    assert collect_license_spans(spark, texts, NOTICES) == expected


def test_span_includes_words_between_nearby_edits_and_beyond_outermost_seeds(spark):
    words = [f"w{i}" for i in range(24)]
    copies = [
        [
            word if pos not in (8, 10, 12, 15) else "changed"
            for pos, word in enumerate(words)
        ],
        [*words[:2], "inserted", *words[2:22], words[23]],
        [words[0], *words[2:22], "inserted", "twice", *words[22:]],
    ]
    texts = [
        " ".join(["far"] * padding + copy + ["far"] * padding)
        for copy in copies
        for padding in (0, 7)
    ]
    expected = [
        [
            (
                padding,
                padding + len(copy) - 1,
                "counting",
                "test",
                pytest.approx(1 - edits / max(len(copy), 24)),
            )
        ]
        for copy, edits in zip(copies, (4, 2, 3))
        for padding in (0, 7)
    ]
    assert (
        collect_license_spans(
            spark, texts, [Template("counting", "test", " ".join(words))]
        )
        == expected
    )


def test_detects_randomly_edited_copies_above_threshold_with_correct_similarity(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(28)]
    copies = []
    for _ in range(300):
        copies.append(list(words))
        for _ in range(rng.randint(1, 11)):
            pos = rng.randrange(len(copies[-1]))
            copies[-1][pos : pos + 1] = rng.choice(
                [[], ["changed"], ["inserted", copies[-1][pos]]]
            )

    def reference_similarity(span: list[str]) -> float:
        return 1 - edit_distance(span, words) / max(len(span), len(words))

    texts = [[*random_words(rng, 20), *copy, *random_words(rng, 20)] for copy in copies]
    spans_per_doc = collect_license_spans(
        large_data_session(spark),
        map(" ".join, texts),
        [Template("counting", "test", " ".join(words))],
    )
    for copy, text, spans in zip(copies, texts, spans_per_doc, strict=True):
        assert spans or reference_similarity(copy) < 0.75
        for first, last, _, _, actual_similarity in spans:
            assert (
                0.75
                <= actual_similarity
                == pytest.approx(reference_similarity(text[first : last + 1]))
            )


def test_verifies_edited_notice_in_duplicate_and_null_id_rows(spark):
    text = (
        "This is free and quite unencumbered software released into the public domain"
    )
    docs = create_local_df(
        spark,
        [(1, text), (1, text), (None, text), (1, f"So {text}")],
        "doc_id long, text string",
    )
    rows = scan_licenses(docs).select("doc_id", "spans.last_word").collect()
    assert sorted(rows, key=str) == [(1, [11]), (1, [11]), (1, [12]), (None, [11])]


def test_matches_adjacent_copies_separately_and_rejects_scattered_or_reordered_fragments(
    spark,
):
    words = [f"w{i}" for i in range(16)]
    template = Template("counting", "test", " ".join(words), 0.7)
    scattered = " far far far far far far ".join(
        " ".join(words[pos : pos + 4]) for pos in range(0, 16, 4)
    )
    reordered = " ".join([*words[4:8], *words[:4], *words[12:], *words[8:12]])
    assert collect_license_spans(
        spark,
        [" ".join(words * 2), scattered, reordered, " ".join(words[:8])],
        [template],
    ) == [
        [(0, 15, "counting", "test", 1.0), (16, 31, "counting", "test", 1.0)],
        *[[]] * 3,
    ]


def test_template_requires_words_and_positive_min_similarity(spark):
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(make_documents(spark, []), [Template("none", "none", "...")])
    with pytest.raises(ValueError, match="min_similarity"):
        scan_licenses(
            make_documents(spark, []), [Template("any", "any", "some words", 0)]
        )
