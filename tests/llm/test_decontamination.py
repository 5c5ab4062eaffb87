"""Test Smith-Waterman against a reference implementation, and detection of benchmark items in synthetic text."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    large_data_session,
    collect_by_doc_id,
    make_documents,
    random_words,
)
from visitmill.llm import decontamination
from visitmill.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_contamination,
    smith_waterman,
)
from visitmill.session import create_local_df


def make_benchmark(spark, items):
    return create_local_df(spark, list(enumerate(items)), "item_id long, text string")


def reference_alignment_score(item, passage) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for a in item:
        prev_row, row = row, [0]
        for j, b in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if a == b else MISMATCH),
                    prev_row[j + 1] + GAP,
                    row[j] + GAP,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def test_smith_waterman_returns_optimal_score_and_matching_span():
    rng = np.random.default_rng(3)
    items = rng.integers(5, size=(200, 12))
    passages = rng.integers(6, size=(200, 30))
    for item, passage, score, first, last in zip(
        items, passages, *smith_waterman(items, passages)
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[first : last + 1])
        )


@pytest.mark.parametrize(
    ("length", "width"), [(1, 1), (12, 30), (30, 7), (63, 63), (64, 90)]
)
def test_score_only_alignment_matches_full_alignment(length, width):
    rng = np.random.default_rng(4)
    items = rng.integers(4, size=(100, length))
    passages = rng.integers(5, size=(100, width))
    items[0], passages[0] = 0, 0
    assert (
        decontamination.alignment_scores(items, passages).tolist()
        == smith_waterman(items, passages)[0].tolist()
    )


def test_detects_edited_copy_without_long_exact_match_in_many_documents(spark):
    rng = random.Random(21)
    item = random_words(rng, 40)
    edited = [word if pos % 7 else "other" for pos, word in enumerate(item, 1)]
    texts = [" ".join([f"before{i}", *edited, f"after{i}"]) for i in range(300)]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, [" ".join(item)])
    )
    assert (
        collect_by_doc_id(result_df, "matches")
        == [
            [
                (
                    0,
                    1,
                    40,
                    pytest.approx(reference_alignment_score(item, edited) / MATCH / 40),
                )
            ]
        ]
        * 300
    )


def test_flags_exact_edited_and_partial_copies_but_not_clean_texts(spark):
    rng = random.Random(17)
    items = [random_words(rng, count) for count in (30, 40, 200, 5)]
    reworded = [word if pos % 5 else "other" for pos, word in enumerate(items[1], 1)]
    contaminated = [
        (0, items[0]),
        (0, items[0]),
        (0, [*items[0][:10], "put", "in", *items[0][10:20], *items[0][23:]]),
        (1, reworded[:-1]),
        (2, items[2][90:105]),
        (3, items[3]),
    ]
    clean = [
        [],
        items[0][:6],
        items[3][:4],
        items[1][::-1],
        *(random_words(rng, 500) for _ in range(40)),
    ]
    texts = [
        " ".join(["x"] * 3000 + words + ["y"] * 700)
        for words in [*(words for _, words in contaminated), *clean]
    ]
    texts[1] = texts[1].upper().replace(" ", ",\n")
    session = large_data_session(spark)
    result_df = find_contamination(
        make_documents(session, texts),
        make_benchmark(session, [*map(" ".join, items), None, "x x"]),
    )
    expected = [
        (
            True,
            1,
            item_id,
            pytest.approx(
                reference_alignment_score(items[item_id], words)
                / MATCH
                / len(items[item_id])
            ),
            3000,
            2999 + len(words),
        )
        for item_id, words in contaminated
    ]
    assert [row[2:-1] for row in sorted(result_df.collect())] == expected + [
        (False, 0, None, 0, None, None)
    ] * len(clean)


def test_keeps_seeds_of_frequently_leaked_item_but_skips_common_phrase(
    spark, monkeypatch
):
    rng = random.Random(18)
    phrase = "which of the following"
    captured_dfs = []
    item = f"{phrase} {' '.join(random_words(rng, 20))}"
    long_item = random_words(rng, 80)
    snippets = [item] * 60 + [" ".join(long_item[30:45])] * 60 + [phrase] * 300
    texts = [
        f"{' '.join(random_words(rng, 20))} and so {snippet} it goes"
        for snippet in snippets
    ]
    original_alignments = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda *args: captured_dfs.append(original_alignments(*args))
        or captured_dfs[0],
    )
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, [item, " ".join(long_item)])
    )
    assert collect_by_doc_id(result_df, "contaminated") == [True] * 120 + [False] * 300
    assert captured_dfs[0].count() < 150


def test_fully_aligns_gapped_copy_extending_far_beyond_single_seed(spark):
    item = [f"w{i}" for i in range(30)]
    gapped_copy = [
        *item[:3],
        *(token for word in item[3:] for token in ("inserted", word)),
    ]
    for words, copy in ((item, gapped_copy), (item[::-1], gapped_copy[::-1])):
        docs = make_documents(spark, [" ".join(["x"] * 100 + copy + ["y"] * 100)])
        result_df = find_contamination(
            docs, make_benchmark(spark, [" ".join(words)])
        ).select("score", "first_word", "last_word")
        assert result_df.collect() == [
            (
                pytest.approx(reference_alignment_score(words, copy) / MATCH / 30),
                100,
                99 + len(copy),
            )
        ]


def test_long_item_does_not_extend_passages_of_short_item(spark, monkeypatch):
    short_item = [f"s{i}" for i in range(20)]
    long_item = [f"l{i}" for i in range(1500)]
    captured_dfs = []
    copies = [short_item, long_item, [*long_item[:700], *short_item, *long_item[700:]]]
    texts = [" ".join(["x"] * 2000 + words + ["y"] * 2000) for words in copies]
    original_passages = decontamination._passages
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda *args, **kwargs: captured_dfs.append(original_passages(*args, **kwargs))
        or captured_dfs[0],
    )
    result_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, [" ".join(short_item), " ".join(long_item)]),
    )
    assert collect_by_doc_id(result_df, "matches") == [
        [(0, 2000, 2019, 1.0)],
        [(1, 2000, 3499, 1.0)],
        [
            (0, 2700, 2719, 1.0),
            (1, 2000, 3519, pytest.approx(1 + 20 * GAP / MATCH / 1500)),
        ],
    ]
    assert max(
        len(passage.words) for passage in captured_dfs[0].filter("doc_id = 0").collect()
    ) < 6 * len(short_item)


def test_ties_resolve_to_lowest_item_id_and_empty_benchmark_flags_nothing(spark):
    text = " ".join(random_words(random.Random(19), 20))
    docs = make_documents(spark, [text])
    result_df = find_contamination(
        docs, make_benchmark(spark, [text, text]).union(make_benchmark(spark, [text]))
    )
    assert result_df.select("n_items", "item_id", "matches").collect() == [
        (2, 0, [(0, 0, 19, 1.0), (1, 0, 19, 1.0)])
    ]
    assert collect_by_doc_id(
        find_contamination(docs, make_benchmark(spark, [])), "contaminated"
    ) == [False]
