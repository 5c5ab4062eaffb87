"""Tests for importance resampling on clean and deliberately corrupted synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_doc_id, make_documents, random_text
from visitmill.llm import quality
from visitmill.llm.quality import resample_by_importance

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split() for _ in range(5)),
]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(10)
    clean = [random_text(rng, rng.randint(2, 30)) for _ in range(700)]
    return (
        clean[:500],
        clean[500:],
        [
            corrupt(random_text(rng, 8))
            for corrupt in TEXT_CORRUPTIONS
            for _ in range(12)
        ],
    )


def test_drops_corrupted_texts_and_keeps_clean_texts_not_in_target(spark, corpus):
    target, clean, corrupted = corpus
    result_df = resample_by_importance(
        make_documents(spark, clean + corrupted), make_documents(spark, target)
    )
    assert collect_by_doc_id(result_df, "kept") == [True] * len(clean) + [False] * len(
        corrupted
    )


def test_keeps_all_documents_in_clean_corpus(spark, corpus):
    target, clean, _ = corpus
    assert all(
        collect_by_doc_id(
            resample_by_importance(
                make_documents(spark, target + clean), make_documents(spark, target)
            ),
            "kept",
        )
    )


def test_weights_are_likelihood_ratios_and_top_sample_keys_are_selected(spark, corpus):
    target = corpus[0][:50]
    raw = corpus[1][:40] + corpus[2]

    def count_ngrams(text: str) -> np.ndarray:
        return np.bincount(
            quality.bucket_ngrams(pa.array([text]), 512)[1], minlength=512
        )

    log_ratios = quality.log_ratios(
        sum(map(count_ngrams, target)), sum(map(count_ngrams, raw))
    )
    rows = sorted(
        resample_by_importance(
            make_documents(spark, raw), make_documents(spark, target), 25, buckets=512
        ).collect()
    )
    expected = [
        quality.NOMINAL_GRAMS * np.average(log_ratios, weights=count_ngrams(text))
        for text in raw
    ]
    assert [row.log_weight for row in rows] == pytest.approx(expected)
    assert [row.kept for row in sorted(rows, key=lambda row: -row.sample_key)] == [
        True
    ] * 25 + [False] * 51


def test_samples_in_proportion_to_importance_weight(spark):
    docs_df = make_documents(spark, ["one", "two"] * 10_000)
    target_df = make_documents(spark, ["one"] * 1002 + ["two"] * 998)
    counts_df = (
        resample_by_importance(docs_df, target_df, keep=1000, buckets=64)
        .filter("kept")
        .groupBy("log_weight")
        .count()
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = sorted(
        counts_df.collect()
    )
    assert (
        2
        < np.exp(high_log_weight - low_log_weight)
        == pytest.approx(high_count / low_count, rel=0.2)
    )


def test_tokenizes_words_and_punctuation_without_cross_document_bigrams():
    row_indices, _ = quality.bucket_ngrams(pa.array(["Qué, tal?!", "", "x"]), 64)
    assert np.bincount(row_indices).tolist() == [4 + 3, 0, 1]


def test_empty_target_gives_seeded_uniform_sample(spark):
    docs_df = make_documents(spark, ["same text"] * 60)
    sample_dfs = [
        resample_by_importance(docs_df, docs_df.limit(0), keep=30, seed=seed)
        for seed in (1, 1, 2)
    ]
    baseline, same_seed, other_seed = (
        collect_by_doc_id(df, "kept") for df in sample_dfs
    )
    assert (
        baseline == same_seed != other_seed and sum(baseline) == sum(other_seed) == 30
    )
    assert collect_by_doc_id(sample_dfs[0], "log_weight") == pytest.approx([0] * 60)
