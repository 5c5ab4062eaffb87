"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target and one on the
full raw corpus. A document's importance weight is its likelihood ratio. Adding Gumbel noise to the log ratios
and taking the top k samples k documents without replacement in proportion to their weights.
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023.)
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from visitmill.llm.batches import hash_ngrams, map_chunks, tokenize
from visitmill.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_texts, text_or_empty
from visitmill.operators.ordered import sort_into_slices, with_positions
from visitmill.sources.scratch import materialize

# Log weights are normalised to this many n-grams, since raw log ratios mostly reflect document length.
NOMINAL_GRAMS = 256
# Sentinel hash for a token that repeats one of the previous two, so repetition is one feature regardless of the word.
_REPEAT = 0


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    keep: int | None = None,
    tolerance: float = 0.25,
    buckets: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Sample ``keep`` documents that resemble the ``text`` column of ``target``.

    ``keep`` defaults to the number of documents whose mean log ratio per n-gram is at least
    ``-tolerance``, so a clean corpus is kept in full and a noisy one shrinks by its number of low-quality documents.

    Returns ``doc_id``, ``text_hash``, ``log_weight``, ``sample_key`` (with Gumbel noise) and ``kept`` for every input row.
    Null or blank texts have a null weight and are never sampled. The noise is derived from ``seed``, id and text, so runs
    are reproducible and duplicate rows are sampled together. An empty target gives log weights of 0 and a uniform sample.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    raw_counts = _bucket_counts(docs, buckets)
    target_counts = _bucket_counts(target, buckets)
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12) + 0.5) / 2**52
    weighted = _compute_log_weights(
        select_texts(docs), log_ratios(target_counts, raw_counts)
    )
    scored = materialize(
        weighted.withColumn("sample_key", col("log_weight") - log(-log(uniform)))
    )
    if keep is None:
        keep = scored.filter(col("log_weight") >= -tolerance * NOMINAL_GRAMS).count()
    return scored.withColumn(
        "kept",
        coalesce(col("sample_key") >= _top_k_threshold(scored, keep), lit(False)),
    )


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return log(target / raw) per bucket. The target may be small, so its model is smoothed towards the raw one."""
    buckets = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def bucket_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram of case-sensitive words and punctuation runs."""
    tokens = tokenize(
        texts,
        lambda strings: pc.replace_substring_regex(strings, r"[^\pL\pM\pN]+", r" \0 "),
    )
    hashes = tokens.hashes()
    for lag in (1, 2):
        is_repeat = (tokens.ids[lag:] == tokens.ids[:-lag]) & (
            tokens.rows[lag:] == tokens.rows[:-lag]
        )
        hashes[lag:][is_repeat] = _REPEAT
    positions, bigrams = hash_ngrams(hashes, tokens.rows, (0, 1))
    return np.r_[tokens.rows, tokens.rows[positions]], np.r_[hashes, bigrams] % buckets


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_ngrams(chunk: pa.RecordBatch) -> list:
        return [
            np.arange(buckets),
            np.bincount(bucket_ngrams(chunk["text"], buckets)[1], minlength=buckets),
        ]

    partial_counts = map_chunks(
        docs.select(text_or_empty().alias("text")),
        count_ngrams,
        "bucket int, grams long",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("grams").alias("grams")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["grams"].to_numpy(), buckets)


def _compute_log_weights(texts: DataFrame, bucket_log_ratios: np.ndarray) -> DataFrame:
    def score_chunk(chunk: pa.RecordBatch) -> list:
        row_indices, bucket_ids = bucket_ngrams(chunk["text"], len(bucket_log_ratios))
        ngram_counts = np.bincount(row_indices, minlength=chunk.num_rows)
        means = np.bincount(
            row_indices, bucket_log_ratios[bucket_ids], chunk.num_rows
        ) / np.maximum(ngram_counts, 1)
        return [
            *chunk.select(DOC_KEY).columns,
            pa.array(means * NOMINAL_GRAMS, mask=ngram_counts == 0),
        ]

    return map_chunks(texts, score_chunk, f"{DOC_KEY_SCHEMA}, log_weight double")


def _top_k_threshold(scored: DataFrame, keep: int) -> float:
    """Return the smallest of the top ``keep`` sample keys, using a distributed sort of the keys only."""
    ranked = with_positions(
        sort_into_slices(scored.select("sample_key").dropna(), [desc("sample_key")])
    )
    (cutoff,) = ranked.filter(col("position") <= keep).agg(F.min("sample_key")).first()
    return math.inf if cutoff is None else cutoff
