"""Detect benchmark contamination in training documents using n-gram seeds and local alignment.

Every benchmark n-gram is a seed, regardless of its document frequency.
A single pass extracts the passages around seed hits, each sized to fit the longest possible match of their items.
Passages are joined to items on the seeds, and word-level Smith-Waterman alignment scores each distinct pair,
so substitutions, insertions and deletions only lower a match's score.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from visitmill.llm.batches import (
    hash_ngrams,
    lists_by_row,
    map_chunks,
    concat_ranges,
    find_run_starts,
    tokenize,
)
from visitmill.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_docs,
    select_texts,
    text_or_empty,
)
from visitmill.operators.joins import salted_join
from visitmill.sources.scratch import materialize

# Alignment scores for a matching word, a substituted word, and an inserted or deleted word.
MATCH, MISMATCH, GAP = 2, -1, -1
# An alignment must score at least as much as this many consecutive matching words, unless it matches a whole item.
SURE_RUN = 8
# Size, in 64-bit words, of the Bloom filter that prefilters n-grams before any shuffle.
SIEVE_WORDS = 1 << 20
# Approximate number of matrix cells processed per vectorized alignment step.
CELLS = 1 << 17


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    *,
    min_score: float = 0.5,
    long_run: int = 13,
) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a ``benchmark`` item (``item_id``, ``text``).

    Case and punctuation are ignored. ``score`` is the raw alignment score divided by that of a verbatim copy.
    An alignment is a match if it reaches ``min_score`` or the raw score of ``long_run`` matching words, which catches
    excerpts of long items. A match is found if it shares ``seed_words`` consecutive words with the item,
    regardless of what other documents contain.

    Returns, for every row, ``doc_id``, ``text_hash``, ``contaminated``, ``n_items``, and the best alignment's
    ``item_id``, ``score``, ``first_word`` and ``last_word`` (0-based). Ties go to the smaller id, then the earlier
    position. ``matches`` holds the same fields for every matched item. Clean, null and empty texts get score 0 and
    null match fields. Items shorter than a seed never match, and duplicate items count once.
    Duplicate rows and rows with a null id are evaluated like any other.
    Long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    texts = select_texts(docs)
    length = size("item_words")
    threshold = (
        least(length, greatest(least(length * min_score, lit(long_run)), lit(SURE_RUN)))
        * MATCH
    )
    items = materialize(
        _prepare_benchmark_items(benchmark, seed_words).withColumn(
            "needed", ceil(threshold)
        )
    )
    # The longest possible match has all of the item's words plus as many insertions as the threshold allows.
    span = length + floor((col("needed") - length * MATCH) / GAP)
    seeds = materialize(
        items.select(
            "item", span.alias("reach"), explode(array_distinct("grams")).alias("gram")
        )
    )
    passages = materialize(
        _passages(texts, _build_bloom_filter(seeds), seed_words).withColumn(
            "passage", xxhash64("words")
        )
    )
    matches = materialize(
        _alignments(passages, seeds.drop("reach"), items).filter("points >= needed")
    )
    return _build_contamination_report(
        texts.select(*DOC_KEY),
        salted_join(
            passages.select(*DOC_KEY, "start", "passage"), matches, ["passage"]
        ),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenize(
        texts,
        lambda vocab: pc.replace_substring_regex(
            pc.utf8_lower(vocab), r"[^\pL\pM\pN]+", " "
        ),
    )
    return tokens.hashes(), tokens.rows


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def tokenize_items(chunk: pa.RecordBatch) -> list:
        words, rows = _hash_words(chunk["text"])
        positions, hashes = hash_ngrams(words, rows, range(seed_words))
        word_lists = lists_by_row(words.astype(np.int32), rows, chunk.num_rows)
        return [
            chunk["item_id"],
            word_lists,
            lists_by_row(hashes, rows[positions], chunk.num_rows),
        ]

    distinct_items = benchmark.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    items = map_chunks(
        distinct_items,
        tokenize_items,
        "item_id long, item_words array<int>, grams array<long>",
    )
    return items.withColumn("item", xxhash64("item_id", "grams"))


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a fixed-size Bloom filter of every ``gram`` in ``seeds``, with the maximum ``reach`` per 64-bit slot.

    False positives are removed by the exact joins that follow.
    """
    by_slot = seeds.groupBy(pmod(shiftright("gram", 6), lit(SIEVE_WORDS)))
    slot_table = by_slot.agg(
        expr("bit_or(shiftleft(1L, cast(gram & 63 AS int)))"), F.max("reach")
    ).toArrow()
    slots, *values = (column.to_numpy() for column in slot_table.columns)
    bits = np.zeros(SIEVE_WORDS, np.int64)
    spans = np.zeros(SIEVE_WORDS, np.int32)
    bits[slots], spans[slots] = values
    return seeds.sparkSession.sparkContext.broadcast((bits, spans))


def _probe_bloom_filter(
    words: np.ndarray, rows: np.ndarray, sieve: Broadcast, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return the position, hash and maximum match span of each n-gram that passes the Bloom filter."""
    (bits, spans), (positions, hashes) = sieve.value, hash_ngrams(
        words, rows, range(seed_words)
    )
    slots = hashes >> 6 & len(bits) - 1
    hits = np.flatnonzero(bits[slots] >> (hashes & 63) & 1)
    return positions[hits], hashes[hits], spans[slots[hits]]


def _passages(texts: DataFrame, sieve: Broadcast, seed_words: int) -> DataFrame:
    """Extract a passage (``start``, ``words``) around each group of nearby ``seeds`` with similar maximum spans."""

    def extract(chunk: pa.RecordBatch) -> list:
        words, rows = _hash_words(chunk["text"])
        hits = _probe_bloom_filter(words, rows, sieve, seed_words)
        positions, hashes, spans = np.array(hits)[
            :, np.argsort(_bit_lengths(hits[2]), kind="stable")
        ]
        doc_offsets = np.searchsorted(rows, np.arange(chunk.num_rows + 1))
        span_bits = _bit_lengths(spans)
        window_ids = (positions - doc_offsets[rows[positions]]) >> (span_bits + 1)
        runs = find_run_starts(span_bits, rows[positions], window_ids)
        seed_counts = np.diff(runs, append=len(positions))
        doc_rows = rows[positions[runs]]
        run_ids = np.arange(len(runs))
        starts = np.maximum(
            np.minimum.reduceat(positions - spans, runs), doc_offsets[doc_rows]
        )
        sizes = (
            np.minimum(
                np.maximum.reduceat(positions + spans, runs), doc_offsets[doc_rows + 1]
            )
            - starts
        )
        return [
            *chunk.select(DOC_KEY).take(doc_rows).columns,
            starts - doc_offsets[doc_rows],
            lists_by_row(
                words[concat_ranges(starts, sizes)].astype(np.int32),
                np.repeat(run_ids, sizes),
                len(runs),
            ),
            lists_by_row(hashes, np.repeat(run_ids, seed_counts), len(runs)),
        ]

    return map_chunks(
        texts,
        extract,
        f"{DOC_KEY_SCHEMA}, start long, words array<int>, seeds array<long>",
    )


def _bit_lengths(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1]


def _alignments(passages: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Find the best local alignment of each distinct passage with each item that shares a seed and enough words.

    The ``first`` and ``last`` positions are -1 for alignments that score below the ``needed`` threshold.
    """
    seed_hits = salted_join(
        passages.select("passage", explode("seeds").alias("gram")), seeds, ["gram"]
    )
    pairs = salted_join(
        materialize(seed_hits.select("passage", "item").distinct()),
        items.drop("grams"),
        ["item"],
    )
    pairs = pairs.join(passages.select("passage", "words").distinct(), "passage")
    # Item words missing from the passage cannot contribute to the score, which gives an upper bound for pruning.
    upper_bound = (
        size("item_words") - size(array_except("item_words", "words"))
    ) * MATCH
    schema = "passage long, item_id long, item_length int, needed long, points long, first long, last long"
    return pairs.filter(upper_bound >= col("needed")).mapInArrow(_align, schema)


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passthrough_cols = ["passage", "item_id", "item_length", "needed"]
    for batch in batches:
        for pairs in _batch_by_length(
            batch.append_column(
                "item_length", pc.list_value_length(batch["item_words"])
            )
        ):
            items = _pad_lists(pairs["item_words"], 1 << 32)
            passages = _pad_lists(pairs["words"], 1 << 33)
            scores = alignment_scores(items, passages)
            bounds = np.full((2, pairs.num_rows), -1)
            is_match = scores >= pairs["needed"].to_numpy()
            if is_match.any():
                bounds[:, is_match] = smith_waterman(
                    items[is_match], passages[is_match]
                )[1:]
            columns = [*pairs.select(passthrough_cols).columns, scores, *bounds]
            yield pa.record_batch(
                columns, names=[*passthrough_cols, "points", "first", "last"]
            )


def _batch_by_length(pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in batches of similar length to minimize padding during alignment."""
    bit_lengths = _bit_lengths(pc.list_value_length(pairs["words"]).to_numpy())
    for bit_length in np.unique(bit_lengths):
        bucket, batch_size = pairs.filter(bit_lengths == bit_length).sort_by(
            "item_length"
        ), max(CELLS >> bit_length, 1)
        yield from (
            bucket.slice(offset, batch_size)
            for offset in range(0, bucket.num_rows, batch_size)
        )


def _pad_lists(lists: pa.ListArray, pad_value: int) -> np.ndarray:
    sizes = pc.list_value_length(lists).to_numpy()
    padded = np.full((len(lists), sizes.max()), pad_value, np.int64)
    padded[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    return padded


def alignment_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Compute only the :func:`smith_waterman` scores, one antidiagonal at a time in the smallest dtype that fits."""
    (num_pairs, length), width = items.shape, passages.shape[1]
    items = items.T.copy()
    reversed_passages = passages.T[::-1].copy()
    dtype = np.min_scalar_type(-MATCH * (length + 1)).type
    prev2, prev, curr, best, zeros = np.zeros((5, length + 1, num_pairs), dtype)
    for diagonal in range(length + width - 1):
        low = max(diagonal - width + 1, 0)
        high = min(diagonal + 1, length)
        shift = width - 1 - diagonal
        above = slice(low, high)
        rows = slice(low + 1, high + 1)
        is_equal = items[above] == reversed_passages[low + shift : high + shift]
        diag_scores = prev2[above] + (is_equal * dtype(MATCH - MISMATCH) + MISMATCH)
        np.maximum(
            np.maximum(diag_scores, zeros[rows]),
            np.maximum(prev[above], prev[rows]) + GAP,
            out=curr[rows],
        )
        np.maximum(best[rows], curr[rows], out=best[rows])
        prev2, prev, curr = prev, curr, prev2
    return best.max(axis=0).astype(np.int64)


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item-passage pair's best local alignment score and its first and last position in the passage.

    Each cell packs its score into the high 32 bits and its alignment's start position into the low 32 bits. With a
    linear gap penalty, the gaps along a whole matrix row are computed with a single cumulative maximum.
    """
    num_pairs, width = passages.shape
    initial_cells = np.arange(width + 1)
    gap_penalties = initial_cells * (GAP << 32)
    cells = np.tile(initial_cells, (num_pairs, 1))
    best = np.zeros(num_pairs, np.int64)
    last = np.zeros(num_pairs, np.int64)
    for word in items.T:
        diag_scores = cells[:, :-1] + np.where(
            passages == word[:, None], MATCH << 32, MISMATCH << 32
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diag_scores, cells[:, 1:] + (GAP << 32)), initial_cells[1:]
        )
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        ends = (cells >> 32).argmax(axis=1)
        row_best = cells[np.arange(num_pairs), ends]
        improved = row_best >> 32 > best >> 32
        best[improved], last[improved] = row_best[improved], ends[improved] - 1
    return best >> 32, best & 0xFFFFFFFF, last


def _build_contamination_report(
    doc_keys: DataFrame, alignments: DataFrame
) -> DataFrame:
    rank = (-col("points") / (MATCH * col("item_length"))).alias("rank")
    bounds = [
        (col("start") + col(bound)).alias(f"{bound}_word")
        for bound in ("first", "last")
    ]
    per_item = alignments.groupBy(*DOC_KEY, "item_id").agg(
        F.min(struct(rank, "item_id", *bounds)).alias("best")
    )
    per_doc = per_item.groupBy(*DOC_KEY).agg(
        sort_array(collect_list("best")).alias("found")
    )
    matches = transform(
        coalesce("found", array()),
        lambda match: match.withField("score", -match["rank"]).dropFields("rank"),
    )
    report = join_docs(doc_keys, per_doc, "left").withColumn("matches", matches)
    return report.withColumn("best", get("matches", 0)).select(
        *DOC_KEY,
        col("best").isNotNull().alias("contaminated"),
        size("matches").alias("n_items"),
        "best.item_id",
        zeroifnull("best.score").alias("score"),
        "best.first_word",
        "best.last_word",
        "matches",
    )
