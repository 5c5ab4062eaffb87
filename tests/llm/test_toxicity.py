"""Tests for the string kernel against brute force, and for held-out accuracy. The toxic texts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_doc_id, make_documents, random_text
from visitmill.llm.string_kernel import (
    Landmarks,
    SubsequenceKernel,
    fit_linear_svm,
    fit_nystrom_svm,
)
from visitmill.llm.toxicity import score_toxicity, train_toxicity_model
from visitmill.session import create_local_df

INSULTS = ["idiot", "stupid", "moron", "worthless"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(
    rng: random.Random, sentences: int, insults: list[str]
) -> str:
    words = random_text(rng, sentences).split()
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labelled_texts(
    rng: random.Random, count: int, sentences: int
) -> tuple[list[str], list[int]]:
    labels = [int(i % 4 == 0) for i in range(count)]
    return [
        make_text_with_insults(
            rng, sentences, rng.choices(INSULTS, k=toxic * rng.randint(1, 2))
        )
        for toxic in labels
    ], labels


def train_model(spark, texts, labels, **options):
    return train_toxicity_model(
        make_documents(spark, texts),
        create_local_df(spark, list(enumerate(labels)), LABEL_SCHEMA),
        **options,
    )


def predict_labels(spark, model, texts) -> list[int]:
    return [
        int(score >= 0.5)
        for score in collect_by_doc_id(
            score_toxicity(make_documents(spark, texts), model), "score"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark, *make_labelled_texts(random.Random(11), 600, sentences=1), landmarks=64
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(length=2, max_gaps=9, decay=0.5, degree=1)],
)
def test_kernel_matches_subsequence_enumeration(kernel):
    def get_subsequence_weights(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for positions in combinations(range(len(padded)), kernel.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[pos] for pos in positions)] += kernel.decay**gaps
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * get_subsequence_weights(right)[subseq]
            for subseq, weight in get_subsequence_weights(left).items()
        )

    words = ["idiot", "idiiot", "a", "aaaaaa", "écœuré", "toidi"]
    cosines = np.array(
        [[dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) for b in words] for a in words]
    )
    assert Landmarks(words, kernel).matrix(pa.array(words)) == pytest.approx(
        cosines**kernel.degree, abs=1e-5
    )


def test_linear_svm_converges_to_zero_gradient():
    features = np.random.default_rng(1).normal(size=(300, 4))
    signs = np.sign(features @ [1, -2, 0, 1] + 0.5)
    weights = np.r_[fit_linear_svm(features[:, :3], signs > 0, cost=2.0)]
    signed_features = np.c_[features[:, :3], np.ones(300)] * signs[:, None]
    assert weights == pytest.approx(
        2.0 * np.maximum(1 - signed_features @ weights, 0) @ signed_features, abs=0.05
    )


def test_nystrom_svm_is_exact_when_all_examples_are_landmarks():
    features = np.random.default_rng(2).normal(size=(60, 5))
    is_positive = features[:, 0] > 0.2
    gram_matrix = features @ features.T
    weights, intercept = fit_linear_svm(features, is_positive, 1.0)
    coefficients, nystrom_intercept = fit_nystrom_svm(
        gram_matrix, is_positive, gram_matrix, 1.0
    )
    assert gram_matrix @ coefficients + nystrom_intercept == pytest.approx(
        features @ weights + intercept, abs=0.01
    )


def test_classifies_held_out_sentences(spark, model):
    texts, labels = make_labelled_texts(random.Random(12), 400, sentences=1)
    assert predict_labels(spark, model, texts) == labels


def test_detects_obfuscated_insults(spark, model):
    with_separators = ["IDIOT!", "i.d.i.o.t", "id-i*ot", "s t u p i d", "mor1on"]
    obfuscated = [*with_separators, "stuupid", "worthlesss", "worthkless", "idiots"]
    rng = random.Random(13)
    assert predict_labels(
        spark, model, [make_text_with_insults(rng, 1, [word]) for word in obfuscated]
    ) == [1] * len(obfuscated)


def test_trains_on_document_level_labels_with_bounded_sample(spark):
    model = train_model(
        spark,
        *make_labelled_texts(random.Random(14), 600, sentences=12),
        max_texts=120,
        landmarks=64,
    )
    texts, labels = make_labelled_texts(random.Random(15), 300, sentences=12)
    assert np.mean(np.array(predict_labels(spark, model, texts)) == labels) >= 0.99


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(22)
    (texts, labels), toxic_text = make_labelled_texts(
        rng, 400, sentences=12
    ), make_text_with_insults(rng, 150, INSULTS)
    near_duplicates = [f"{toxic_text} {random_text(rng, 1)}" for _ in range(200)]
    model = train_model(
        spark,
        texts + near_duplicates,
        labels + [1] * len(near_duplicates),
        landmarks=64,
    )
    texts, labels = make_labelled_texts(rng, 300, sentences=12)
    assert np.mean(np.array(predict_labels(spark, model, texts)) == labels) >= 0.99


def test_scores_long_text_without_truncation(spark, model):
    text = random_text(random.Random(16), 5000)
    scored_df = score_toxicity(
        make_documents(spark, [text, f"{text} You idiot.\nSuch a moron"]), model
    )
    assert collect_by_doc_id(scored_df, "toxic_sentences") == [0, 2]


@pytest.mark.parametrize("labels", [[], [None, None], [0, 0], [1, 1]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    texts = ["you idiot", "good day"]
    assert predict_labels(spark, train_model(spark, texts, labels), texts) == [0, 0]
