"""Candidate generation for lines within a small word edit distance, using prefix filtering on their rarest bigrams.

A bigram is two consecutive words, with line boundaries counted as words. An edit breaks at most two bigrams, so a
line that indexes a few more than its edits can break shares the rarest intact ones with every similar line.
Samples determine which bigrams are indexed, which affects the cost of the search but never its recall.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    expr,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    when,
    xxhash64,
)

from visitmill.sources.scratch import materialize

# At or above this similarity, the allowed edits cannot break every bigram of a line.
_MIN_SIMILARITY = 0.51
# Number of indexed bigrams two lines must share, which rarely happens by chance.
_MIN_SHARED_BIGRAMS = 3
# A bigram is dense (``crowded``) above this many entries from similar-length lines, excluding one line that may repeat it.
_NEIGHBOURS = 16
# Maximum number of frequent bigrams taken from a sample.
_MAX_FREQUENT_BIGRAMS = 1 << 18
# Size of the constant arrays used to look up common words and bigrams by hash.
_NUM_SLOTS = 1 << 16
# An entry is a packed long: 40 bits for the bigram, then this many each for line length and position in the line.
_FIELD_BITS = 12
# Larger lengths and positions are clamped to this value.
_FIELD_MASK = (1 << _FIELD_BITS) - 1
# Sentinel entry for a hot bigram. No real entry has a line length of 0.
_BLANK = 0
# Frequency level of a common phrase, higher than the sum of any two word levels.
_PHRASE_LEVEL = 127
# Bit width of a bigram's rank: seven bits for its frequency level, then part of its hash.
_RANK_BITS = 30


def allowed_edits(size: Column, min_similarity: float) -> Column:
    """Return the maximum word edit distance from a line of ``size`` words to a similar line of at most that length."""
    return (size * (1 - min_similarity) + 1e-9).cast("int")


def find_bigram_candidates(
    lines: DataFrame, sample: DataFrame, common_words: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidate line pairs (``a``, ``b``) and each ``line`` that needs a fallback search.

    Any two similar lines either form a candidate pair or both go to the fallback. ``lines`` and its ``sample`` have
    the columns ``line``, ``normal`` (space-joined words) and ``size`` (word count). ``common_words`` has ``word``
    (a word hash) and ``count``.

    A line goes to the fallback if it indexes two or more dense bigrams. If it indexes just one, it may share that
    with any line that has a dense bigram, so such a pair needs one fewer match. The pair is still generated, since
    similar lines share at least two bigrams.
    """
    if min_similarity < _MIN_SIMILARITY:
        return lines.selectExpr("line AS a", "line AS b").limit(0), lines.select("line")
    word_levels = _log_frequency_array(common_words)
    phrase_bitmap = _build_bitmap(
        _find_frequent_bigrams(
            _build_bigram_index(sample, word_levels, None, min_similarity), 2
        )
    )
    hot_bigrams = materialize(
        _find_frequent_bigrams(
            _build_bigram_index(sample, word_levels, phrase_bitmap, min_similarity),
            _NEIGHBOURS // 2,
        )
    )
    posting_lists = _build_posting_lists(
        _build_bigram_index(lines, word_levels, phrase_bitmap, min_similarity),
        hot_bigrams,
        min_similarity,
    )
    overlap_counts = (
        _generate_bigram_pairs(posting_lists, min_similarity)
        .groupBy("a", "b", "needed")
        .count()
    )
    candidates = materialize(overlap_counts.filter("a = b OR count >= needed - 1"))
    non_self_pairs = candidates.filter("a <> b")
    dense_counts = candidates.filter("a = b").selectExpr("a AS line", "count")
    borderline_pairs = (
        non_self_pairs.filter("count < needed")
        .join(dense_counts.toDF("a", "of_a"), "a")
        .join(dense_counts.toDF("b", "of_b"), "b")
    )
    pairs = (
        non_self_pairs.filter("count >= needed")
        .select("a", "b")
        .union(borderline_pairs.filter("least(of_a, of_b) = 1").select("a", "b"))
    )
    return pairs, dense_counts.filter("count > 1").select("line")


def _unpack_bigram(entry: Column | str) -> Column:
    return shiftright(entry, 2 * _FIELD_BITS)


def _unpack_size(entry: Column) -> Column:
    return shiftright(entry, _FIELD_BITS).bitwiseAND(_FIELD_MASK)


def _passes_position_filter(
    shorter: Column, longer: Column, min_similarity: float
) -> Column:
    """Check that the edit budget covers the word count differences before and after the entries' shared bigram."""
    prefix_diff = longer.bitwiseAND(_FIELD_MASK) - shorter.bitwiseAND(_FIELD_MASK)
    suffix_diff = _unpack_size(longer) - _unpack_size(shorter) - prefix_diff
    return (
        F.abs(prefix_diff) + F.abs(suffix_diff)
        <= allowed_edits(_unpack_size(longer), min_similarity)
    ) | (_unpack_size(longer) == _FIELD_MASK)


def _slot(hash_value: Column) -> Column:
    return hash_value.bitwiseAND(_NUM_SLOTS - 1).cast("int")


def _constant_array(slots: DataFrame) -> Column:
    """Collect (slot, value) rows into an array literal, filling missing slots with 0."""
    values = dict(slots.collect())
    return split(
        lit(" ".join(str(values.get(slot, 0)) for slot in range(_NUM_SLOTS))), " "
    ).cast("array<long>")


def _log_frequency_array(common_words: DataFrame) -> Column:
    """Build a constant array of log-scaled counts per slot. A line boundary counts as the most frequent word."""
    boundary_count = common_words.agg(
        xxhash64(lit("")), coalesce(F.max("count"), lit(1))
    )
    slots = (
        common_words.select("word", "count")
        .union(boundary_count)
        .groupBy(_slot(col("word")))
    )
    return _constant_array(slots.agg(least(floor(2 * log2(F.sum("count"))), lit(63))))


def _find_frequent_bigrams(entries: DataFrame, min_count: int) -> DataFrame:
    counts = (
        entries.groupBy(_unpack_bigram("entry").alias("bigram"))
        .count()
        .filter(col("count") >= min_count)
    )
    return counts.orderBy(desc("count")).limit(_MAX_FREQUENT_BIGRAMS).select("bigram")


def _build_bitmap(bigrams: DataFrame) -> Column:
    """Build a bitmap as a constant array, in which each bigram sets one of a slot's 16 bits."""
    slots = bigrams.groupBy(_slot(shiftright("bigram", 4)))
    return _constant_array(
        slots.agg(expr("bit_or(shiftleft(1, cast(bigram & 15 AS int)))"))
    )


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def _build_bigram_index(
    lines: DataFrame,
    word_levels: Column,
    phrase_bitmap: Column | None,
    min_similarity: float,
) -> DataFrame:
    """Return an (``entry``, ``line``) row for each of a line's rarest bigrams, taking repeats in position order.

    A bigram's frequency is estimated from its words unless it is in ``phrase_bitmap``, since a phrase can be common
    even if its words are rare. Higher-order array functions are interpreted, so bigrams are exploded into rows.
    Sorting a partition by line and rank keeps each line in its own row range, with the rarest before ``prefix_end``.
    """
    size = col("size")
    position = col("at")
    bigram = col("bigram")
    tokenized = lines.select(
        "line", "size", split(concat("normal", lit(" ")), " ").alias("words")
    )
    exploded = tokenized.select(
        "line", "size", "words", posexplode_outer("words").alias("at", "word")
    )
    # The trailing empty word also serves as the boundary before the first word.
    prev_word = get("words", when(position > 0, position - 1).otherwise(size))
    hashed = exploded.withColumns(
        {
            "first": xxhash64(prev_word),
            "second": xxhash64("word"),
            "row": _row_index_in_partition(),
        }
    )
    bigrams = hashed.withColumn("bigram", _unpack_bigram(xxhash64("first", "second")))
    level = get(word_levels, _slot(col("first"))) + get(
        word_levels, _slot(col("second"))
    )
    if phrase_bitmap is not None:
        is_phrase = (
            getbit(
                get(phrase_bitmap, _slot(shiftright(bigram, 4))),
                bigram.bitwiseAND(15).cast("int"),
            )
            == 1
        )
        level = when(is_phrase, _PHRASE_LEVEL).otherwise(level)
    rank = shiftleft(level, _RANK_BITS - 7).bitwiseOR(
        bigram.bitwiseAND((1 << _RANK_BITS - 7) - 1)
    )
    # A longer line may allow more edits, but each inserted word breaks only one bigram of this line.
    max_broken = greatest(
        2 * allowed_edits(size, min_similarity),
        2 * allowed_edits(size + 1, min_similarity) - 1,
    )
    prefix_end = (
        col("row") - position + least(max_broken + _MIN_SHARED_BIGRAMS, size + 1)
    )
    bigram_and_size = shiftleft(bigram, _FIELD_BITS).bitwiseOR(
        least(size, lit(_FIELD_MASK))
    )
    entry = shiftleft(bigram_and_size, _FIELD_BITS).bitwiseOR(
        least(position, lit(_FIELD_MASK))
    )
    ranked = bigrams.select(
        shiftleft(prefix_end, _RANK_BITS).bitwiseOR(rank).alias("order"),
        entry.alias("entry"),
        "line",
    )
    ordered = ranked.sortWithinPartitions("order", "entry").withColumn(
        "row", _row_index_in_partition()
    )
    return ordered.filter(col("row") < shiftright("order", _RANK_BITS)).select(
        "entry", "line"
    )


def _build_posting_lists(
    entries: DataFrame, hot_bigrams: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``entries``, their ``lines`` and a ``crowded`` (dense) flag for each bigram indexed more than once.

    ``host`` is one of the lines; in a large posting list, it is the line with a majority of the entries, if any.
    ``hot_bigrams`` have too many entries for one task, so these are replaced with a sentinel and grouped by line
    instead, into lists flagged as dense.
    """
    entries = entries.join(
        broadcast(hot_bigrams), _unpack_bigram("entry") == col("bigram"), "left"
    )
    entries = entries.select(
        when(col("bigram").isNull(), col("entry")).otherwise(_BLANK).alias("entry"),
        "line",
    )
    is_hot = col("entry") == _BLANK
    partition_key = when(is_hot, col("line")).otherwise(_unpack_bigram("entry"))
    # Most bigrams are indexed only once, and filtering them out by count is cheaper than collecting them.
    with_counts = entries.repartition(partition_key).withColumn("key", partition_key)
    with_counts = with_counts.withColumn(
        "listed", count("*").over(Window.partitionBy("key"))
    )
    grouped = with_counts.filter((col("listed") > 1) | is_hot).groupBy("key")
    # A single aggregation keeps both arrays aligned, and primitive arrays are much cheaper than an array of structs.
    posting_lists = grouped.agg(
        collect_list("entry").alias("entries"), collect_list("line").alias("lines")
    )
    is_large = F.size("lines") > _NEIGHBOURS
    middle_index = shiftright(F.size("lines"), 1)
    posting_lists = posting_lists.withColumn(
        "host",
        get(when(is_large, sort_array("lines")).otherwise(col("lines")), middle_index),
    )
    non_host_entries = F.filter(
        "entries", lambda _, index: get("lines", index) != col("host")
    )
    posting_lists = posting_lists.withColumn(
        "guests", when(is_large, sort_array(non_host_entries)).otherwise(array())
    )

    def is_dense_window(end_index: Column) -> Column:
        min_size = _unpack_size(get("guests", end_index - _NEIGHBOURS))
        max_size = _unpack_size(get("guests", end_index))
        return max_size - min_size <= allowed_edits(max_size, min_similarity)

    last_index = F.size("guests") - 1
    is_dense = (last_index >= _NEIGHBOURS) & exists(
        sequence(lit(_NEIGHBOURS), last_index), is_dense_window
    )
    return posting_lists.select(
        "entries",
        "lines",
        "host",
        (array_contains("entries", _BLANK) | is_dense).alias("crowded"),
    )


def _generate_bigram_pairs(
    posting_lists: DataFrame, min_similarity: float
) -> DataFrame:
    """Emit lines (``a``, ``b``) once per shared bigram that passes the position filter, with the overlap ``needed``.

    Entries of the ``host`` line are not paired with each other. For a dense bigram, a line is paired only with
    itself, as a marker, and with the list's smallest line, which links most near-duplicates before the fallback search.
    """
    is_dense = col("crowded")
    self_index = col("own")
    other_index = col("other")
    min_line_index = (array_position("lines", array_min("lines")) - 1).cast("int")
    indexed = posting_lists.withColumns(
        {"first": min_line_index, "everyone": sequence(lit(0), F.size("lines") - 1)}
    )
    postings = indexed.select("*", posexplode_outer("lines").alias("own", "line"))
    other_indices = when(is_dense, array(self_index, "first")).otherwise(
        col("everyone")
    )
    pairs = postings.filter("crowded OR line <> host").select(
        "*", posexplode_outer(other_indices).alias("turn", "other")
    )
    line = col("line")
    other_line = get("lines", other_index)
    shorter, longer = (
        fn(get("entries", self_index), get("entries", other_index))
        for fn in (least, greatest)
    )
    is_canonical_pair = (other_line < line) | (~is_dense & (other_line == col("host")))
    candidates = pairs.filter(
        (is_dense & (col("turn") == 0))
        | (is_canonical_pair & _passes_position_filter(shorter, longer, min_similarity))
    )
    min_intact = (
        _unpack_size(longer)
        + 1
        - 2 * allowed_edits(_unpack_size(longer), min_similarity)
    )
    min_overlap = when(line == other_line, 0).otherwise(
        least(min_intact, lit(_MIN_SHARED_BIGRAMS))
    )
    return candidates.select(
        least(line, other_line).alias("a"),
        greatest(line, other_line).alias("b"),
        min_overlap.alias("needed"),
    )
