"""Toxicity classification using a sentence-level SVM with a subsequence string kernel and Nystrom landmarks.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs, so toxic words
are still detected when characters are inserted into them. Because the kernel is additive, the trained model
evaluates it only once per distinct word, and scoring a corpus takes a single pass with no shuffle.
"""

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    length,
    log,
    regexp_replace,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from visitmill.llm.batches import (
    Tokens,
    lists_by_row,
    map_chunks,
    find_run_starts,
    tokenize,
)
from visitmill.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_texts, text_or_empty
from visitmill.llm.string_kernel import (
    KernelExpansion,
    Landmarks,
    SubsequenceKernel,
    fit_linear_svm,
    fit_nystrom_svm,
)
from visitmill.operators.groups import top_per_group
from visitmill.operators.joins import bloom_prefilter
from visitmill.session import create_local_df
from visitmill.sources.scratch import materialize

# Longer spans with no sentence terminator or line break are split into sentences of this many words.
MAX_SENTENCE_WORDS = 32
# Landmarks are sent to every task, so words longer than this are scored but never used as landmarks.
MAX_LANDMARK_LENGTH = 40
# Size of the bottom-k sketch of word hashes used to deduplicate labelled texts.
SKETCH_WORDS = 4
# Minimum log-likelihood ratio for a cue candidate. The top-ranked candidate of each toxic text is exempt.
LIKELIHOOD_RATIO_THRESHOLD = 9
# Maximum cue candidates per toxic text, so that no single text dominates landmark selection.
CUES_PER_TEXT = 3
# Training set limits: toxic sentences per cue word, and hard negatives per landmark.
SENTENCES_PER_CUE = 12
LOOK_ALIKES_PER_LANDMARK = 12
# The score is sigmoid(SIGMOID_SLOPE * margin).
SIGMOID_SLOPE = 3
_EXAMPLE_SCHEMA = "features binary, toxic boolean"


class SentenceClassifier(NamedTuple):
    """A sentence-level SVM whose margin is ``intercept`` plus the score (``pull``) of each distinct word."""

    pull: KernelExpansion
    intercept: float

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features, toxic sentence count and word count of each text.

        The three features are the maximum sentence margin, the log count of words that are toxic on their own
        and, if there are any such words, the log length of the text.
        """
        words, text_indices = _tokenize_sentences(texts)
        word_scores = self.pull(words.vocabulary)[words.ids]
        margins = (
            np.bincount(words.rows, word_scores, len(text_indices)) + self.intercept
        )
        max_margins = np.full(len(texts), -1.0)
        np.maximum.at(max_margins, text_indices, np.minimum(margins, 1))
        toxic_counts = np.bincount(
            text_indices[words.rows],
            np.clip(word_scores + self.intercept + 0.5, 0, 1),
            len(texts),
        )
        word_counts = np.bincount(text_indices[words.rows], minlength=len(texts))
        features = np.c_[
            max_margins,
            np.log1p(toxic_counts),
            np.minimum(toxic_counts, 1) * np.log1p(word_counts),
        ]
        return (
            features,
            np.bincount(text_indices[margins >= 0], minlength=len(texts)),
            word_counts,
        )


class ToxicityModel(NamedTuple):
    """A sentence classifier and the linear model that combines its features into a text-level margin."""

    machine: SentenceClassifier
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    landmarks: int = 512,
    cost: float = 10.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on texts labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), using at most ``max_texts`` per class.

    Texts may be single sentences or whole documents. Every sentence of a clean text is treated as clean. A sentence
    of a toxic text is treated as toxic if it contains a cue, a word that discriminates toxic texts from clean ones.
    Up to half of the ``landmarks`` are cues; the rest are hard negatives, the clean words most similar to them.
    The sentence classifier is fitted to a bounded sample of sentences near that decision boundary, augmented with
    obfuscated copies of the toxic ones. A text-level model then learns from the labelled texts how many toxic
    words make a text of a given length toxic.

    Null ids and labels are ignored, and an id with several labels takes the highest. Texts are deduplicated.
    If either class is missing there are no cues, and the model classifies every text as clean.
    """
    sentences = materialize(_sample_labelled_sentences(docs, labels, max_texts))
    doc_words = sentences.select(
        "doc_id", "toxic", explode(array_distinct(flatten("sentences"))).alias("text")
    )
    word_stats = doc_words.groupBy("text").agg(
        count_if("toxic").alias("toxic"), count("*").alias("texts")
    )
    word_stats = materialize(word_stats.filter(length("text") <= MAX_LANDMARK_LENGTH))
    cues = _select_cue_words(sentences, doc_words, word_stats, landmarks // 2)
    if not cues:
        return ToxicityModel(
            SentenceClassifier(
                KernelExpansion(Landmarks([], kernel), np.zeros(0)), -1.0
            ),
            np.zeros(3),
            -1.0,
        )
    hard_negatives = _find_hard_negatives(
        word_stats, Landmarks(cues, kernel), landmarks * LOOK_ALIKES_PER_LANDMARK
    )
    basis = Landmarks([*cues, *hard_negatives][:landmarks], kernel)
    kernel_matrix, is_toxic = _collect_kernel_features(
        _select_training_sentences(sentences, cues, hard_negatives), basis
    )
    coefficients, intercept = fit_nystrom_svm(
        kernel_matrix, is_toxic, basis.matrix(basis.words), cost
    )
    classifier = SentenceClassifier(KernelExpansion(basis, coefficients), intercept)
    return ToxicityModel(
        classifier,
        *fit_linear_svm(*_collect_text_features(sentences, classifier), cost),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, the toxicity ``score`` and the ``toxic_sentences`` count for each row.

    Scores range from 0 to 1, and 0.5 or above means toxic. Null texts and texts with no words score 0.
    Case and non-letter characters within a word are ignored, and space-separated letters are read as one word.
    Duplicate rows and rows with a null id are scored normally.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        features, toxic_sentences, word_counts = model.machine.measure(batch["text"])
        scores = (
            1
            + np.tanh(SIGMOID_SLOPE * (features @ model.weights + model.intercept) / 2)
        ) / 2
        return [
            *batch.select(DOC_KEY).columns,
            np.where(word_counts > 0, scores, 0),
            toxic_sentences,
        ]

    texts = select_texts(docs).withColumn("text", _collapse_spaced_letters(col("text")))
    return map_chunks(
        texts, score_batch, f"{DOC_KEY_SCHEMA}, score double, toxic_sentences long"
    )


def _collapse_spaced_letters(text: Column) -> Column:
    """Remove the spaces between single letters."""
    return regexp_replace(text, r" (?=\p{L}(?!\p{L}))(?<=(?<!\S)\p{L} )", "")


def _tokenize_sentences(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return each sentence's distinct words, with one row per sentence, and the index of its source text."""

    def normalize(raw_tokens: pa.Array) -> pa.Array:
        terminator = pc.if_else(pc.match_substring_regex(raw_tokens, "[.!?]$"), ".", "")
        return pc.binary_join_element_wise(
            pc.replace_substring_regex(pc.utf8_lower(raw_tokens), r"\PL+", ""),
            terminator,
            " ",
        )

    tokens = tokenize(pc.replace_substring(texts, "\n", " . "), normalize)
    is_word = tokens.ids != tokens.vocabulary.index(".").as_py()
    ids = tokens.ids[is_word]
    rows = tokens.rows[is_word]
    run_starts = find_run_starts(rows, np.cumsum(~is_word)[is_word])
    is_start = (
        np.arange(len(ids))
        - np.repeat(run_starts, np.diff(run_starts, append=len(ids)))
    ) % MAX_SENTENCE_WORDS == 0
    packed = np.sort(np.cumsum(is_start) - 1 << 32 | ids)
    packed = packed[find_run_starts(packed)]
    return Tokens(tokens.vocabulary, packed & 0xFFFFFFFF, packed >> 32), rows[is_start]


def _sample_labelled_sentences(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Sample labelled texts by hash, deduplicate them and return ``doc_id``, ``toxic`` and tokenized ``sentences``."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    toxic, clean = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_texts)
        for label in (True, False)
    )
    sample = docs.select("doc_id", "text").join(broadcast(toxic.union(clean)), "doc_id")

    def split_sentences(batch: pa.RecordBatch) -> list:
        words, text_indices = _tokenize_sentences(batch["text"])
        sentences = lists_by_row(
            words.vocabulary.take(words.ids), words.rows, len(text_indices)
        )
        return [
            batch["doc_id"],
            batch["toxic"],
            lists_by_row(sentences, text_indices, batch.num_rows),
        ]

    schema = "doc_id long, toxic boolean, sentences array<array<string>>"
    texts = map_chunks(
        sample.withColumn("text", _collapse_spaced_letters(text_or_empty())),
        split_sentences,
        schema,
    )
    hashes = sort_array(
        array_distinct(transform(flatten("sentences"), lambda word: xxhash64(word)))
    )
    sketched = texts.withColumn("sketch", xxhash64(F.slice(hashes, 1, SKETCH_WORDS)))
    return top_per_group(sketched, ["sketch", "toxic"], ["doc_id"], 1).select(
        *texts.columns
    )


def _select_cue_words(
    sentences: DataFrame, doc_words: DataFrame, word_stats: DataFrame, limit: int
) -> list[str]:
    """Return the words that most often rank among a toxic text's top candidates by log-likelihood ratio."""
    (base_rate,) = sentences.agg(avg(col("toxic").cast("int"))).first()
    if base_rate in (None, 0, 1):
        return []
    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")
    rate = col("toxic") / col("texts")
    llr = toxic_count * log(rate / base_rate) + zeroifnull(
        clean_count * log((1 - rate) / (1 - base_rate))
    )
    candidates = word_stats.filter(rate > (1 + base_rate) / 2).select(
        "text", llr.alias("evidence")
    )
    occurrences = bloom_prefilter(
        doc_words.filter("toxic").drop("toxic"), candidates, ["text"]
    ).join(candidates, "text")
    top_words = top_per_group(
        occurrences, ["doc_id"], [desc("evidence"), "text"], CUES_PER_TEXT
    )
    top_words = top_words.filter(
        (col("rank") == 1) | (col("evidence") >= LIKELIHOOD_RATIO_THRESHOLD)
    )
    return [
        word
        for word, _ in top_words.groupBy("text")
        .count()
        .orderBy(desc("count"), "text")
        .take(limit)
    ]


def _find_hard_negatives(
    word_stats: DataFrame, cues: Landmarks, limit: int
) -> list[str]:
    """Return the words from clean texts that a model fitted only to the cues would most likely mistake for cues."""
    scorer = KernelExpansion(
        cues,
        np.linalg.lstsq(
            cues.matrix(cues.words).astype(np.float64), np.ones(len(cues.words))
        )[0],
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        return [batch["text"], scorer(batch["text"]).round(4)]

    clean_words = word_stats.filter(
        (col("toxic") < col("texts")) & ~col("text").isin(cues.words.to_pylist())
    )
    similarities = map_chunks(
        clean_words.select("text"), score_batch, "text string, likeness double"
    )
    return [
        word for word, _ in similarities.orderBy(desc("likeness"), "text").take(limit)
    ]


def _select_training_sentences(
    sentences: DataFrame, cues: list[str], hard_negatives: list[str]
) -> DataFrame:
    """Sample a few toxic sentences per cue and one clean one per hard negative, as ``word``, ``toxic`` and ``text``."""
    target_words = [(word, True) for word in cues] + [
        (word, False) for word in hard_negatives
    ]
    target_words = broadcast(
        create_local_df(
            sentences.sparkSession, target_words, "word string, toxic boolean"
        )
    )
    occurrences = sentences.select(
        "toxic", explode("sentences").alias("words")
    ).withColumn("word", explode("words"))
    occurrences = occurrences.join(target_words, ["word", "toxic"]).select(
        "word", "toxic", array_join("words", " ").alias("text")
    )
    sampled = top_per_group(
        occurrences, ["word"], [xxhash64("word", "text")], SENTENCES_PER_CUE
    )
    return sampled.filter(col("toxic") | (col("rank") == 1))


def _collect_kernel_features(
    examples: DataFrame, landmarks: Landmarks
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the landmark kernel values and labels of the examples and of obfuscated copies of the toxic ones."""

    def extract_features(batch: pa.RecordBatch) -> list:
        rows = batch.to_pylist()
        obfuscated = [
            _obfuscate_cue(row["text"], row["word"]) for row in rows if row["toxic"]
        ]
        texts = pa.array([row["text"] for row in rows] + obfuscated)
        features = []
        for start in range(0, len(texts), 100):
            words = tokenize(texts.slice(start, 100), lambda tokens: tokens)
            features.extend(
                np.add.reduceat(
                    landmarks.matrix(words.vocabulary)[words.ids],
                    find_run_starts(words.rows),
                )
            )
        return [
            [row.tobytes() for row in features],
            [row["toxic"] for row in rows] + [True] * len(obfuscated),
        ]

    return _collect_examples(map_chunks(examples, extract_features, _EXAMPLE_SCHEMA))


def _collect_text_features(
    sentences: DataFrame, classifier: SentenceClassifier
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the text-level features and labels of the sampled texts."""

    def extract_features(batch: pa.RecordBatch) -> list:
        return [
            [
                row.tobytes()
                for row in classifier.measure(batch["text"])[0].astype(np.float32)
            ],
            batch["toxic"],
        ]

    text = array_join(
        transform("sentences", lambda words: array_join(words, " ")), "\n"
    )
    return _collect_examples(
        map_chunks(
            sentences.select("toxic", text.alias("text")),
            extract_features,
            _EXAMPLE_SCHEMA,
        )
    )


def _collect_examples(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded set of examples as a feature matrix and labels, in an order independent of partitioning."""
    table = df.toArrow()
    examples = sorted(zip(table["features"].to_pylist(), table["toxic"].to_pylist()))
    features = np.frombuffer(b"".join(row for row, _ in examples), np.float32)
    return features.reshape(len(examples), -1), np.array(
        [is_toxic for _, is_toxic in examples]
    )


def _obfuscate_cue(sentence: str, cue: str) -> str:
    """Insert a letter into the sentence's cue word, choosing the position and letter from the sentence's hash."""
    sentence_hash = crc32(sentence.encode())
    position = 1 + sentence_hash % max(len(cue) - 1, 1)
    obfuscated = (
        cue[:position]
        + (cue[position - 1], "x", "q", "z")[sentence_hash >> 16 & 3]
        + cue[position:]
    )
    return " ".join(obfuscated if word == cue else word for word in sentence.split(" "))
