"""License detection using n-gram matching and diagonal voting.

Each word n-gram of a text is joined to its positions in the templates, and each match votes for a diagonal (text
position minus template position). An exact copy puts all its votes on one diagonal, while insertions and deletions
shift later votes to nearby diagonals. Votes alone confirm an exact match. Only texts with enough votes for a
fuzzy match are reread and shuffled to verify the span by edit distance.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from visitmill.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    ascii_lower,
    join_docs,
    select_texts,
)
from visitmill.llm.license_templates import TEMPLATES, Template
from visitmill.operators.joins import bloom_prefilter
from visitmill.session import create_local_df
from visitmill.sources.scratch import materialize

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000
_TEMPLATE_SCHEMA = "template string, label string, least double, wording array<string>, grams int, quorum int"
_SPAN_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, template string, first_word long, last_word long, edits long"
)
# An alignment cost packs three counts, most significant first: edits, unmatched template words and span length.
_EDIT, _MISS = 1 << 42, 1 << 21


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Find word spans that share an n-gram with a template and meet its similarity threshold.

    Returns ``doc_id``, ``text_hash``, ``n_words`` and ``spans`` for every row. Spans are in text order, each with
    ``first_word`` and ``last_word`` (zero-based), ``template``, ``label`` and ``similarity``: 1 minus the word edit
    distance divided by the length of the longer of span and template. Boundaries follow :func:`closest_span`.
    A template shorter than ``ngram_size`` is a single n-gram. Null and empty texts have no words and no spans.
    Duplicate rows and rows with a null id are processed like any other.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts, (template_ngrams, template_info) = select_texts(
        docs
    ), _build_template_tables(docs.sparkSession, templates, ngram_size)
    min_ngram_size = min(
        [ngram_size, *(len(_words(template)) for template in templates)]
    )
    ngram_matches = materialize(
        _match_ngrams(texts, template_ngrams, ngram_size, min_ngram_size)
    )
    bands = materialize(
        _find_candidate_bands(
            ngram_matches.filter(col("template").isNotNull()), template_info
        )
    )
    exact_matches = (
        bands.filter("verbatim").drop("verbatim").withColumn("edits", lit(0))
    )
    alignments = exact_matches.unionByName(
        _verify_candidates(texts, bands.filter("NOT verbatim"), template_info)
    ).join(template_info, "template")
    max_length = greatest(size("wording"), col("last_word") - col("first_word") + 1)
    matches = alignments.withColumn("similarity", 1 - col("edits") / max_length).filter(
        "similarity >= least - 1e-9"
    )
    span = struct("first_word", "last_word", "template", "label", "similarity")
    spans = matches.groupBy(*DOC_KEY).agg(sort_array(collect_set(span)).alias("spans"))
    word_counts = ngram_matches.filter(col("template").isNull()).select(
        *DOC_KEY, col("at").cast("long").alias("n_words")
    )
    return join_docs(word_counts, spans, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _words(template: Template) -> list[str]:
    return re.findall(WORD_PATTERN, template.text.encode().lower().decode())


def _text_words() -> Column:
    return regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0).alias("words")


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> list[DataFrame]:
    """Build two broadcast lookup tables: template n-grams with their offsets, and per-template metadata."""
    word_counts = [len(_words(template)) for template in templates]
    if (
        0 in word_counts
        or sum(word_counts) > MAX_TEMPLATE_WORDS
        or len({template.name for template in templates}) < len(word_counts)
    ):
        raise ValueError(
            f"templates need distinct names, a word each and at most {MAX_TEMPLATE_WORDS} words in all"
        )
    if not all(0 < template.min_similarity <= 1 for template in templates):
        raise ValueError("min_similarity must be above 0 and at most 1")
    ngram_rows, template_rows = [], []
    for template in templates:
        words, min_similarity = _words(template), float(template.min_similarity)
        num_ngrams = max(len(words) - ngram_size + 1, 1)
        ngram_rows += [
            (template.name, offset, words[offset : offset + ngram_size])
            for offset in range(num_ngrams)
        ]
        # A substitution or deletion costs at most n votes. An insertion costs n - 1, but raises the edit budget.
        min_votes = num_ngrams - int(
            len(words)
            * (1 - min_similarity)
            * max(ngram_size, (ngram_size - 1) / min_similarity)
            + 1e-9
        )
        template_rows.append(
            (
                template.name,
                template.label,
                min_similarity,
                words,
                num_ngrams,
                min_votes,
            )
        )
    return [
        broadcast(
            create_local_df(
                spark, ngram_rows, "template string, offset int, gram array<string>"
            )
        ),
        broadcast(create_local_df(spark, template_rows, _TEMPLATE_SCHEMA)),
    ]


def _match_ngrams(
    texts: DataFrame, template_ngrams: DataFrame, ngram_size: int, min_ngram_size: int
) -> DataFrame:
    """Return a row per template n-gram match at position ``at``, plus an end-of-text row with a null template.

    The join key is a hash of the first ``min_ngram_size`` words; comparing the full n-gram confirms the match.
    """
    with_sentinel = texts.select(*DOC_KEY, _text_words()).withColumn(
        "words", concat("words", array(lit("")))
    )
    shifted_words = [
        F.slice("words", i + 1, size("words")).alias(f"word_{i}")
        for i in range(ngram_size)
    ]
    text_ngrams = with_sentinel.select(
        *DOC_KEY, posexplode(arrays_zip(*shifted_words)).alias("at", "seen")
    )
    word_cols = [col(f"seen.word_{i}") for i in range(ngram_size)]
    same_hash = xxhash64(*word_cols[:min_ngram_size]) == xxhash64(
        *[get("gram", i) for i in range(min_ngram_size)]
    )
    same_words = F.slice(array(*word_cols), 1, size("gram")) == col("gram")
    matched = text_ngrams.join(template_ngrams, same_hash & same_words, "left").filter(
        col("template").isNotNull() | (word_cols[0] == "")
    )
    return matched.select(
        *DOC_KEY, "at", "template", (col("at") - col("offset")).alias("diagonal")
    )


def _find_candidate_bands(
    ngram_matches: DataFrame, template_info: DataFrame
) -> DataFrame:
    """Return each diagonal with the most votes in its band, if the band's total meets the minimum for a match.

    A band covers the diagonals within the template's edit budget, so the diagonals of an exact phrase never merge.
    ``first_word`` and ``last_word`` assume an unedited copy on that diagonal, and are exact if it is ``verbatim``.
    """
    diagonals = ngram_matches.groupBy(*DOC_KEY, "template", "diagonal").agg(
        size(collect_set("at")).alias("votes")
    )
    max_edits = floor(size("wording") * (1 - col("least")) + 1e-9)
    vote_counts = diagonals.join(template_info, "template").withColumns(
        {"size": size("wording"), "width": max_edits + 0.5}
    )
    band_window = (
        Window.partitionBy(*DOC_KEY, "template")
        .orderBy(col("diagonal") / col("width"))
        .rangeBetween(-1, 1)
    )
    rank_key = struct("votes", (-col("diagonal")).alias("earliness"))
    is_candidate = (F.max(rank_key).over(band_window) == rank_key) & (
        F.sum("votes").over(band_window) >= col("quorum")
    )
    bands = vote_counts.withColumn("elected", is_candidate).filter("elected")
    span_bounds = ["diagonal AS first_word", "diagonal + size - 1 AS last_word"]
    return bands.selectExpr(
        *DOC_KEY, "template", *span_bounds, "votes = grams AS verbatim"
    )


def _verify_candidates(
    texts: DataFrame, bands: DataFrame, template_info: DataFrame
) -> DataFrame:
    """Return the closest span around each band and its ``edits``. Each text is tokenized once for all its bands."""
    doc_key = struct(*DOC_KEY).alias("doc")
    bands_by_doc = bands.groupBy(doc_key).agg(
        collect_list(struct("template", "first_word", "last_word")).alias("bands")
    )
    candidate_texts = (
        bloom_prefilter(texts, bands, DOC_KEY)
        .select(doc_key, "text")
        .dropDuplicates(["doc"])
    )
    tokenized = (
        candidate_texts.join(bands_by_doc, "doc")
        .select("doc.*", "bands", _text_words())
        .select(*DOC_KEY, "words", inline("bands"))
    )
    max_insertions = ceil(size("wording") * (1 / col("least") - 1))
    start = greatest(col("first_word") - max_insertions, lit(0))
    excerpt = F.slice(
        "words",
        (start + 1).cast("int"),
        (col("last_word") + max_insertions + 1 - start).cast("int"),
    )
    excerpts = tokenized.join(template_info, "template").withColumns(
        {"start": start, "words": excerpt}
    )
    return excerpts.select(
        *DOC_KEY, "template", "start", "words", "wording"
    ).mapInArrow(_find_closest_spans, _SPAN_SCHEMA)


def _find_closest_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, template_words = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("words", "wording")
        )
        first, last, edits = np.array(list(map(closest_span, words, template_words))).T
        start = batch["start"].to_numpy()
        spans = batch.select([*DOC_KEY, "template"])
        names = [*spans.schema.names, "first_word", "last_word", "edits"]
        yield pa.record_batch(
            [*spans.columns, start + first, start + last, edits.copy()], names=names
        )


def closest_span(words: np.ndarray, wording: np.ndarray) -> tuple[int, int, int]:
    """Return the first index, last index and edit distance of the span of ``words`` closest to ``wording``.

    Ties are broken by most matched template words, then shortest span, then earliest position.
    """
    insertion_costs = np.arange(len(words) + 1) * (_EDIT + 1)
    costs = np.zeros(len(words) + 1, np.int64)
    for word in wording:
        substitution_costs = costs[:-1] + np.where(words == word, 1, _EDIT + _MISS + 1)
        costs += _EDIT + _MISS
        costs[1:] = np.minimum(costs[1:], substitution_costs)
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    stop = costs.argmin()
    return stop - costs[stop] % _MISS, stop - 1, costs[stop] // _EDIT
