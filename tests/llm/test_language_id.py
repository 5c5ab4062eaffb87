"""Test word-to-n-gram backoff against a count-based reference, and held-out accuracy on synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SYLLABLES, collect_by_doc_id, make_documents, random_text
from visitmill.llm import language_id
from visitmill.llm.language_id import (
    identify_languages,
    train_language_model,
    score_words,
)
from visitmill.session import create_local_df

EXAMPLE_SCHEMA = "lang string, text string"
LANGUAGES = {
    "aa": SYLLABLES[:20],
    "bb": SYLLABLES[12:],
    "cc": "да не ко ша ли ба ю".split(),
}


def test_scores_known_words_directly_and_backs_off_to_longest_known_ngrams(spark):
    texts = {"de": "der die das der straße", "en": "the die the this street"}
    max_features = 1000

    def extract_features(word: str, order: int) -> list[str]:
        return (
            [f" {word} "[pos : pos + order] for pos in range(len(word) + 3 - order)]
            if order
            else [word]
        )

    def reference_scores(word: str) -> np.ndarray:
        for order in (0, 4, 3, 2, 1):
            counts = [
                Counter(f for w in text.split() for f in extract_features(w, order))
                for text in texts.values()
            ]
            known_features = [
                f
                for f in extract_features(word, order)
                if any(f in lang_counts for lang_counts in counts)
            ]
            if known_features:
                gains = [
                    [
                        c[f] and math.log(2 * c[f] / c.total() * max_features / 10)
                        for c in counts
                    ]
                    for f in known_features
                ]
                return np.mean(gains, axis=0)
        return np.zeros(2)

    words = ["der", "die", "these", "dax", "xax", "xßx", "q", "日本"]
    model = train_language_model(
        create_local_df(spark, list(texts.items()), EXAMPLE_SCHEMA),
        max_features=max_features,
    )
    assert score_words(pa.array(words), model) == pytest.approx(
        np.array([reference_scores(word) for word in words]), rel=1e-5
    )


@pytest.mark.parametrize("max_features", [3000, 4_000_000])
def test_model_classifies_held_out_sentences_within_feature_limit(
    spark, monkeypatch, max_features
):
    monkeypatch.setattr(language_id, "CELLS", 300)
    rng = random.Random(20)
    examples = [
        (lang, random_text(rng, 10, syllables))
        for lang, syllables in LANGUAGES.items()
        for _ in range(20)
    ]
    examples += [(None, "ba be"), ("dd", None)]
    model = train_language_model(
        create_local_df(spark, examples, EXAMPLE_SCHEMA), max_features=max_features
    )
    assert (
        model.languages == list(LANGUAGES) and len(model.gains.values) <= max_features
    )
    expected_langs = rng.choices(list(LANGUAGES), k=300)
    result_df = identify_languages(
        make_documents(
            spark,
            [random_text(rng, 1, LANGUAGES[lang]).upper() for lang in expected_langs],
        ),
        model,
    )
    assert (
        np.mean(np.array(collect_by_doc_id(result_df, "lang_pred")) == expected_langs)
        >= 0.99
    )


def test_invalid_utf8_bytes_are_word_separators(spark):
    # The invalid byte is deliberate test data.
    docs = spark.sql(
        "SELECT 1L AS doc_id, 'aa' AS lang, cast(X'6261FF6265' AS string) AS text"
    )
    assert collect_by_doc_id(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == ["aa"]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    examples = create_local_df(spark, [("b", "same"), ("a", "same")], EXAMPLE_SCHEMA)
    docs = make_documents(spark, ["same", "日本", "12 ½ … \u0301!\u0301", None])
    result_df = identify_languages(docs, train_language_model(examples))
    assert [row[2:] for row in sorted(result_df.collect())] == [
        ("a", 0.5),
        ("a", 0.5),
        ("und", 0),
        ("und", 0),
    ]
    assert (
        collect_by_doc_id(
            identify_languages(docs, train_language_model(examples.limit(0))),
            "lang_pred",
        )
        == ["und"] * 4
    )
