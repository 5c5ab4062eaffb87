"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its character n-grams at the highest order that has a match in the model.
(Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016.)
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log

from visitmill.llm.batches import (
    PortableBroadcast,
    SparseTable,
    Tokens,
    hash_ngrams,
    hash_strings,
    map_chunks,
    to_code_points,
    tokenize,
)
from visitmill.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_texts, text_or_empty
from visitmill.session import create_local_df
from visitmill.sources.scratch import materialize

UNDETERMINED = "und"
# Sanity limit on distinct labels: any more than this cannot all be languages.
MAX_LANGUAGES = 10_000
# Approximate number of (word, language) pairs scored per batch.
CELLS = 1 << 20


class LanguageModel(NamedTuple):
    """Per-language log frequency of each word or n-gram, stored as the gain over an unseen feature."""

    languages: list[str]
    gains: SparseTable
    longest_gram: int


def train_language_model(
    examples: DataFrame, max_ngram_order: int = 4, max_features: int = 4_000_000
) -> LanguageModel:
    """Train on the word and character n-gram counts of each ``text`` with a ``lang``, including duplicate rows.

    The model is broadcast, so it must not grow with the corpus. ``max_features`` is split evenly across
    (language, feature order) pairs, and each keeps the features with a relative frequency of at least 1 / its share.
    """
    labelled = examples.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    word_counts = map_chunks(
        labelled, _count_words, "lang string, text string, count long"
    )
    word_counts = word_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    schema = "lang string, order int, feature long, count long"
    features = map_chunks(
        word_counts, lambda chunk: _count_features(chunk, max_ngram_order), schema
    )
    feature_counts = materialize(
        features.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))
    )
    totals = (
        feature_counts.groupBy("lang", "order")
        .sum("count")
        .take(MAX_LANGUAGES * (max_ngram_order + 1) + 1)
    )
    languages = sorted({lang for lang, _, _ in totals})
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    min_frequency = max(len(totals), 1) / max_features
    totals = broadcast(
        create_local_df(
            examples.sparkSession, totals, "lang string, order int, total long"
        )
    )
    ratios = feature_counts.join(totals, ["lang", "order"]).withColumn(
        "ratio", col("count") / col("total") / min_frequency
    )
    # Smoothing: a feature missing from a language is treated as having half the minimum frequency.
    retained = (
        ratios.filter("ratio >= 1")
        .select("lang", "feature", log(2 * col("ratio")).alias("gain"))
        .toArrow()
    )
    lang_indices = pc.index_in(
        retained["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    gains = SparseTable(
        retained["feature"].to_numpy(),
        lang_indices,
        retained["gain"].to_numpy(),
        len(languages),
    )
    return LanguageModel(languages, gains, max_ngram_order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the predicted language ``lang_pred`` and a ``score`` in [0, 1] per row.

    Words are lowercased runs of letters. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model is empty. Ties go to the language that sorts first. The score is the predicted language's
    softmax probability, with the square root of the word count as temperature because words are not independent.
    Duplicate rows and rows with a null id are processed like any other.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def predict_chunk(chunk: pa.RecordBatch) -> list:
        words = _words(chunk["text"])
        word_counts = np.bincount(words.rows, minlength=chunk.num_rows)
        scores = (
            _score_texts(words, chunk.num_rows, broadcast_model.value)
            / np.sqrt(np.maximum(word_counts, 1))[:, None]
        )
        max_scores = scores.max(axis=1, initial=0)
        has_prediction = (word_counts > 0) & bool(broadcast_model.value.languages)
        lang_indices = np.where(
            has_prediction, np.c_[scores, max_scores].argmax(axis=1), -1
        )
        confidence = has_prediction / np.maximum(
            np.exp(scores - max_scores[:, None]).sum(axis=1), 1
        )
        return [
            *chunk.select(DOC_KEY).columns,
            np.array([*broadcast_model.value.languages, UNDETERMINED], object)[
                lang_indices
            ],
            confidence,
        ]

    return map_chunks(
        select_texts(docs),
        predict_chunk,
        f"{DOC_KEY_SCHEMA}, lang_pred string, score double",
    )


def score_words(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's gain per language, backing off to successively shorter n-grams for unseen words."""
    scores, match_counts = model.gains.sums(
        np.arange(len(words)), hash_strings(words), np.ones(len(words)), len(words)
    )
    oov_indices = np.flatnonzero(match_counts == 0)
    for order in range(model.longest_gram, 0, -1):
        code_points, rows = to_code_points(words.take(oov_indices))
        positions, hashes = hash_ngrams(code_points, rows, range(order))
        gain_sums, match_counts = model.gains.sums(
            rows[positions], hashes, np.ones(len(positions)), len(oov_indices)
        )
        scores[oov_indices] = gain_sums / np.maximum(match_counts, 1)[:, None]
        oov_indices = oov_indices[match_counts == 0]
    return scores


def _words(texts: pa.Array) -> Tokens:
    non_letter_pattern = r"^\pM+|[^\pL\pM]\PL*"
    return tokenize(
        texts,
        lambda tokens: pc.replace_substring_regex(
            pc.utf8_lower(tokens), non_letter_pattern, " "
        ),
    )


def _count_words(chunk: pa.RecordBatch) -> list:
    words = _words(chunk["text"])
    langs = chunk["lang"].dictionary_encode()
    occurrences = pa.table({"lang": langs.indices.take(words.rows), "word": words.ids})
    counts = occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    lang_ids, word_ids, word_counts = (
        counts[name].to_numpy() for name in ("lang", "word", "count_all")
    )
    return [
        langs.dictionary.take(lang_ids),
        words.vocabulary.take(word_ids),
        word_counts,
    ]


def _count_features(words: pa.RecordBatch, max_ngram_order: int) -> list:
    """Count whole words (as order 0) and their character n-grams of each order, per language."""
    code_points, rows = to_code_points(words["text"])
    features_by_order = [(np.arange(words.num_rows), hash_strings(words["text"]))]
    for order in range(1, max_ngram_order + 1):
        positions, hashes = hash_ngrams(code_points, rows, range(order))
        features_by_order.append((rows[positions], hashes))
    word_indices, features = map(np.concatenate, zip(*features_by_order))
    orders = np.repeat(
        np.arange(len(features_by_order)),
        [len(hashes) for _, hashes in features_by_order],
    )
    occurrences = pa.table(words.select(["lang", "count"]).take(word_indices))
    occurrences = occurrences.append_column("order", [orders]).append_column(
        "feature", [features]
    )
    counts = occurrences.group_by(
        ["lang", "order", "feature"], use_threads=False
    ).aggregate([("count", "sum")])
    return [
        counts[name].combine_chunks()
        for name in ("lang", "order", "feature", "count_sum")
    ]


def _score_texts(words: Tokens, num_texts: int, model: LanguageModel) -> np.ndarray:
    """Sum word scores per text and language. The vocabulary is batched to bound memory with many languages."""
    totals = np.zeros((num_texts, len(model.languages)))
    batch_size = CELLS // max(len(model.languages), 1)
    for start in range(0, len(words.vocabulary), batch_size):
        in_batch = (words.ids >= start) & (words.ids < start + batch_size)
        rows = words.rows[in_batch]
        word_ids = words.ids[in_batch] - start
        for lang_index, scores in enumerate(
            score_words(words.vocabulary.slice(start, batch_size), model).T
        ):
            totals[:, lang_index] += np.bincount(rows, scores[word_ids], num_texts)
    return totals
