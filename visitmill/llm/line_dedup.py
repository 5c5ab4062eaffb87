"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

Most candidate pairs are found through the rare bigrams that similar lines share. Lines with too many bigram matches
are instead compared among themselves, using their rarest words and a bit sketch. Neither search has false negatives.
The line numbers to keep are joined back per document, which avoids skewed joins on frequent lines.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    bit_count,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from visitmill.llm.components import connected_components
from visitmill.llm.corpus import DOC_KEY, join_docs, select_texts
from visitmill.llm.line_bigrams import allowed_edits, find_bigram_candidates
from visitmill.llm.simhash import simhash
from visitmill.operators.joins import SAMPLE_STEP, HotKeys, bloom_prefilter, salted_join
from visitmill.sources.scratch import releasing_shuffles, shared_folder, materialize

# Letters, marks and digits. Listing a-z first skips the Unicode lookup for most characters.
_WORD_CHARACTER, _WORD_OR_SPACE = (
    rf"[[{ascii_lowercase}{extra}][\p{{L}}\p{{M}}\p{{N}}]]" for extra in ("", " ")
)
# A run of space-separated words. Matching a whole run is much cheaper than matching each word.
_WORD_RUN = f"{_WORD_CHARACTER}{_WORD_OR_SPACE}*(?<! )"
# Range of code points, starting at U+10000, used to encode words for the edit distance.
_FIRST_SYMBOL, _SYMBOLS = 0x10000, 1 << 20
# Number of most frequent sampled words that rank after all others. Affects search cost only, never the results.
_COMMON_WORDS = 1 << 18
# Columns holding a line's bit sketch. Each word in the line flips one bit.
_SKETCH = [f"sketch_{i}" for i in range(4)]
# A word that indexes more lines than this is assigned a leader line.
_CROWD = 256
# Number of reference lines sampled per word. The leader is the line whose sketch is closest to theirs.
_PANEL = 8
# If a word indexes more lines than this, its comparisons are split across tasks.
_LINES_PER_TASK = 4096
# A comparison batch shuffles about one value per two corpus words, or this many values, whichever is larger.
_BATCH_NUMBERS = 1 << 24


def dedup_lines(
    docs: DataFrame, max_distance: int | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and line number, of each connected component of similar lines.

    Lines are normalised to lowercase words, with every number replaced by 0. Two lines match if their edit
    similarity (1 - word edit distance / word count of the longer line) is at least ``min_similarity``; all such
    matches are found. If ``max_distance`` is set, their SimHashes must also be within that Hamming distance.

    Returns ``doc_id``, ``text_hash``, the remaining ``text``, ``n_lines`` and ``n_removed`` for every input row.
    Lines without words are kept, and a null or empty text counts as one such line. Null ids sort last.
    Duplicate rows are treated as the same document and get the same result.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    spark = docs.sparkSession
    texts = select_texts(docs)
    with releasing_shuffles(spark), shared_folder(spark).temporary_child(
        "lines"
    ) as temp_dir:
        lines = materialize(_distinct_lines(texts), temp_dir, compression="zstd")
        duplicates = _find_duplicate_lines(lines, max_distance, min_similarity)
        flagged = lines.selectExpr("place.*", "false AS beaten").union(
            duplicates.selectExpr("place.*", "true")
        )
        kept_line_nos = array_except(
            collect_list("line_no"), collect_list(when(col("beaten"), col("line_no")))
        )
        # A document's lines are spread across all partitions, so map-side aggregation would not help.
        kept_lines = materialize(
            flagged.repartition(*DOC_KEY)
            .groupBy(*DOC_KEY)
            .agg(kept_line_nos.alias("firsts"))
        )
    return _rebuild_texts(texts, kept_lines)


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "raw")
    )


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Add ``normal``: the lowercased words of ``raw``, joined by single spaces, with every number replaced by 0."""
    word_runs = concat_ws(" ", regexp_extract_all(lower("raw"), lit(_WORD_RUN), 0))
    needs_cleanup = reduce(
        or_, [col("runs").contains(substring) for substring in ("  ", *digits)]
    )
    cleaned = regexp_replace(regexp_replace("runs", "[0-9]+", "0"), "  +", " ")
    return lines.withColumn("runs", word_runs).withColumn(
        "normal", when(needs_cleanup, cleaned).otherwise(col("runs"))
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each non-empty ``normal`` form with its first position (``place``), word count (``size``) and id (``line``)."""
    position = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY, "line_no")
    grouped = _normalize_lines(_explode_lines(texts)).groupBy(
        xxhash64("normal").alias("line")
    )
    distinct = grouped.agg(
        F.min(position).alias("place"), first("normal").alias("normal")
    ).filter("normal <> ''")
    word_count = octet_length("normal") - octet_length(replace("normal", lit(" "))) + 1
    return distinct.withColumns(
        {"size": word_count, "line": monotonically_increasing_id()}
    )


def _semi_join_lines(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Filter ``lines`` to the distinct ``line_ids`` by inner join; Spark would push a semi join below the Bloom filter."""
    return bloom_prefilter(lines, line_ids, ["line"]).join(line_ids, "line")


def _sketched(
    lines: DataFrame, common_words: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each ``line`` with its word count (``size``), bit sketch and ``rarest`` words.

    Prefix filtering: taking one more word than the allowed edits ensures similar lines both include their rarest shared word.
    """
    tokens = lines.repartition("line").select(
        "line", explode(split("normal", " ")).alias("spelling")
    )
    with_counts = tokens.withColumn("word", xxhash64("spelling")).join(
        broadcast(common_words), "word", "left"
    )
    # Pack a word's id and sort key into one long: frequency ascending, then length descending.
    rank = expr(
        "shiftleft(least(coalesce(count, 0L), 8388607L), 40)"
        " | shiftleft(greatest(31L - octet_length(spelling), 0L), 35) | shiftrightunsigned(word, 29)"
    )
    bit_mask = expr("shiftleft(1L, cast(word & 63 AS int))")
    sketch_index = pmod(shiftright("word", 6), lit(len(_SKETCH)))
    sketch = [
        bit_xor(when(sketch_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_SKETCH)
    ]
    per_line = with_counts.groupBy("line").agg(
        *sketch, collect_list(rank).alias("words")
    )
    rarest = array_distinct(
        F.slice(
            sort_array("words"), 1, allowed_edits(F.size("words"), min_similarity) + 1
        )
    )
    return per_line.withColumns({"size": F.size("words"), "rarest": rarest}).drop(
        "words"
    )


def _find_common_words(sample: DataFrame) -> DataFrame:
    tokens = sample.select(explode_outer(split("normal", " ")).alias("spelling"))
    counts = (
        tokens.groupBy(xxhash64("spelling").alias("word")).count().filter("count > 1")
    )
    return materialize(counts.orderBy(desc("count")).limit(_COMMON_WORDS))


def _hash_line_words(lines: DataFrame, with_fingerprint: bool) -> DataFrame:
    """Hash each line's ``words``, optionally adding a SimHash ``fingerprint`` of its distinct words weighted by length."""
    tokens = split("normal", " ")
    hashed = lines.select(
        "line", transform(tokens, lambda word: xxhash64(word)).alias("words")
    )
    if not with_fingerprint:
        return hashed
    words = lines.select("line", explode(array_distinct(tokens)).alias("word"))
    features = words.withColumns(
        {"feature": xxhash64("word"), "weight": octet_length("word")}
    )
    return hashed.join(simhash(features, ["line"]), "line")


def _find_duplicate_lines(
    lines: DataFrame, max_distance: int | None, min_similarity: float
) -> DataFrame:
    """Return the ``place`` of each distinct line that matches an earlier one, directly or transitively.

    Lines indexed by a frequent word are first compared with one leader, which clusters large sets of near-duplicates.
    A cluster (``cell``) is already connected, so pairs within it are skipped. The remaining pairs can far
    outnumber the lines, so they are compared in batches, with only one batch on disk at a time.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _links(pairs, lines, max_distance, min_similarity)

    # Skip lines so short that even inserting one word would put them below the similarity threshold.
    eligible = lines.filter(allowed_edits(col("size") + 1, min_similarity) > 0)
    sample = materialize(eligible.drop("place").sample(1 / SAMPLE_STEP, seed=0))
    common_words = _find_common_words(sample)
    pairs, unresolved_ids = find_bigram_candidates(
        eligible, sample, common_words, min_similarity
    )
    sketches = materialize(
        _sketched(_semi_join_lines(lines, unresolved_ids), common_words, min_similarity)
    )
    clusters = connected_components(
        verify_pairs(pairs.union(_pairs_with_leaders(sketches, min_similarity)))
    )
    clusters = materialize(clusters.toDF("line", "cell"))
    members = sketches.join(clusters, "line", "left")
    batches = _split_pair_batches(_pairs_across_cells(members, min_similarity), lines)
    cluster_edges = [
        materialize(
            verify_pairs(batch).selectExpr("cell_a AS a", "cell_b AS b").distinct()
        )
        for batch in batches
    ]
    components = connected_components(reduce(DataFrame.union, cluster_edges)).toDF(
        "node", "group"
    )
    candidates = bloom_prefilter(
        lines, clusters.select("line").union(unresolved_ids), ["line"]
    ).join(clusters, "line", "left")
    nodes = candidates.select("place", "cell", coalesce("cell", "line").alias("node"))
    labelled = salted_join(nodes, components, ["node"], "left").select(
        "place", coalesce("group", "cell").alias("group")
    )
    grouped = materialize(labelled.filter(col("group").isNotNull()))
    first_positions = grouped.groupBy("group").agg(F.min("place").alias("winner"))
    with_first_position = salted_join(grouped, first_positions, ["group"])
    return with_first_position.filter(col("place") != col("winner")).select("place")


def _index_by_rare_words(lines: DataFrame, side: str) -> DataFrame:
    """Build an inverted index with one row per line and rare ``word``, holding the line in a struct named ``side``."""
    return lines.select(
        explode("rarest").alias("word"),
        struct(*lines.drop("rarest").columns).alias(side),
    )


def _sketch_hamming_distance(left: Column, right: Column) -> Column:
    return sum(bit_count(left[name].bitwiseXOR(right[name])) for name in _SKETCH)


def _may_be_similar(min_similarity: float) -> Column:
    """Build a prefilter for pairs: each edit changes the length by at most one word and the sketch by at most two bits."""
    max_edits = allowed_edits(greatest("a.size", "b.size"), min_similarity)
    return (F.abs(col("a.size") - col("b.size")) <= max_edits) & (
        _sketch_hamming_distance(col("a"), col("b")) <= 2 * max_edits
    )


def _pairs_with_leaders(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each frequent word's lines with a central leader, as edited copies are closer to the original than to each other."""
    postings = _index_by_rare_words(lines, "a")
    sample = _index_by_rare_words(lines.sample(1 / SAMPLE_STEP, seed=0), "a")
    random_lines = [
        min_by("a", xxhash64("a.line", lit(seed))) for seed in range(_PANEL)
    ]
    word_stats = sample.groupBy("word").agg(
        array(*random_lines).alias("panel"), count("*").alias("lines")
    )
    reference_lines = materialize(
        word_stats.filter(col("lines") * SAMPLE_STEP > _CROWD).drop("lines")
    )
    frequent_postings = bloom_prefilter(postings, reference_lines, ["word"])
    hot_keys = HotKeys.of(frequent_postings, ["word"])
    distance = sum(
        _sketch_hamming_distance(col("a"), col("panel")[i]) for i in range(_PANEL)
    )
    scored = hot_keys.join(frequent_postings, reference_lines, ["word"]).select(
        "word", struct(distance, "a").alias("rated")
    )
    leaders = materialize(scored.groupBy("word").agg(F.min("rated")["a"].alias("b")))
    pairs = hot_keys.join(frequent_postings, leaders, ["word"]).filter(
        "a.line <> b.line"
    )
    return pairs.filter(_may_be_similar(min_similarity)).selectExpr(
        "a.line AS a", "b.line AS b"
    )


def _pairs_across_cells(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate pairs from different clusters (``cell``), treating an unclustered line as its own cluster.

    Each word's lines are blocked by cluster and length, so same-cluster and length-mismatched pairs are pruned per block.
    """
    hot_keys = HotKeys.of(
        _index_by_rare_words(lines, "a"), ["word"], largest_part=_LINES_PER_TASK
    )
    num_salts = hot_keys.parts(["word"])
    size_band = floor(log2("b.size") * 2)

    def build_blocks(postings: DataFrame) -> DataFrame:
        blocks = postings.groupBy(
            "word", "b.cell", size_band, pmod("b.line", num_salts)
        ).agg(collect_list("b").alias("lot"))
        size_bounds = array_min("lot.size").alias("shortest"), array_max(
            "lot.size"
        ).alias("longest")
        return blocks.select("word", "cell", "lot", *size_bounds).hint("merge")

    # Both sides of the join reuse one shuffle, since no filter is pushed below the block aggregation.
    unskewed_blocks = build_blocks(
        _index_by_rare_words(lines, "b").filter(num_salts == 1).repartition("word")
    )
    joined = unskewed_blocks.select("word", explode_outer("lot").alias("a")).join(
        unskewed_blocks, "word"
    )
    if hot_keys.by_parts:
        hot_postings = _index_by_rare_words(lines, "b").filter(num_salts > 1)
        joined = joined.unionByName(
            hot_keys.join(
                hot_postings.toDF("word", "a"), build_blocks(hot_postings), ["word"]
            )
        )
    size = col("a.size")
    size_in_range = (col("shortest") <= size) & (
        col("longest") >= size - allowed_edits(size, min_similarity)
    )
    pairs = (
        joined.filter(size_in_range)
        .filter("cell IS NULL OR NOT cell <=> a.cell")
        .select("a", explode("lot").alias("b"))
    )
    pairs = pairs.filter(
        "b.size < a.size OR b.size = a.size AND b.line < a.line"
    ).filter(_may_be_similar(min_similarity))
    cluster_exprs = [
        f"coalesce({side}.cell, {side}.line) AS cell_{side}" for side in "ab"
    ]
    return pairs.selectExpr("a.line AS a", "b.line AS b", "a.size", *cluster_exprs)


def _split_pair_batches(pairs: DataFrame, lines: DataFrame) -> list[DataFrame]:
    """Split ``pairs`` into batches so that disk usage per batch is proportional to the size of ``lines``.

    A pair is shuffled as four values each time it is found, and once with the ``size`` words of its line ``a``.
    """

    def select_batch(index: int, num_batches: int) -> DataFrame:
        return pairs.filter(pmod(xxhash64("a"), lit(num_batches)) == index)

    sample_counts = select_batch(0, SAMPLE_STEP).groupBy("a", "b", "size").count()
    shuffle_size = SAMPLE_STEP * (
        sample_counts.agg(F.sum(4 * col("count") + col("size"))).first()[0] or 0
    )
    total_words = lines.agg(F.sum("size")).first()[0] or 0
    num_batches = shuffle_size // max(total_words // 2, _BATCH_NUMBERS) + 1
    return [
        select_batch(index, num_batches).drop("size") for index in range(num_batches)
    ]


def _links(
    pairs: DataFrame, lines: DataFrame, max_distance: int | None, min_similarity: float
) -> DataFrame:
    """Return the distinct ``pairs`` whose lines ``a`` and ``b`` are similar."""
    candidates = materialize(pairs.distinct())
    line_ids = candidates.select(explode(array("a", "b")).alias("line")).distinct()
    hashed_lines = materialize(
        _hash_line_words(_semi_join_lines(lines, line_ids), max_distance is not None)
    )
    hot_keys = {side: HotKeys.of(candidates, [side]) for side in "ab"}
    for side in "ab":
        side_lines = hashed_lines.select(
            col("line").alias(side), struct("*").alias(f"line_{side}")
        )
        candidates = hot_keys[side].join(
            candidates, side_lines.hint("merge"), [side], spread_by=["a", "b"]
        )
    if max_distance is not None:
        candidates = candidates.filter(
            expr("bit_count(line_a.fingerprint ^ line_b.fingerprint)") <= max_distance
        )
    return candidates.filter(
        _is_similar(col("line_a.words"), col("line_b.words"), min_similarity)
    ).select(*pairs.columns)


def _is_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check word-level edit similarity by encoding each word as one character for the built-in ``levenshtein``.

    Words are encoded by hash. On a collision, a slower encoding by first position in ``left`` is used instead.
    """
    max_edits = allowed_edits(greatest(F.size(left), F.size(right)), min_similarity)

    def encode_by_hash(word: Column) -> Column:
        return word.bitwiseAND(_SYMBOLS - 1)

    def encode_by_position(word: Column) -> Column:
        return array_position(left, word) % _SYMBOLS

    def within_max_edits(encode: Callable[[Column], Column]) -> Column:
        def to_utf32_hex(word: Column) -> Column:
            return lpad(F.hex(encode(word) + _FIRST_SYMBOL), 8, "0")

        encoded = [
            decode(unhex(array_join(transform(words, to_utf32_hex), "")), "UTF-32")
            for words in (left, right)
        ]
        return call_function("levenshtein", *encoded, max_edits) >= 0

    vocabulary = array_union(left, right)
    has_collision = F.size(
        array_distinct(transform(vocabulary, encode_by_hash))
    ) < F.size(vocabulary)
    is_match = when(has_collision, within_max_edits(encode_by_position)).otherwise(
        within_max_edits(encode_by_hash)
    )
    mismatches = F.size(
        array_remove(zip_with(left, right, lambda x, y: x.eqNullSafe(y)), True)
    )
    return (
        when(F.size(array_except(left, right)) > max_edits, False)
        .when(mismatches <= max_edits, True)
        .otherwise(is_match)
    )


def _rebuild_texts(texts: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its ``kept_lines`` and any lines without words."""
    with_lines = join_docs(texts, kept_lines, "left").withColumn(
        "lines", split("text", "\n")
    )
    wordless_line_nos = array_compact(
        transform(
            "lines", lambda line, line_no: when(~line.rlike(_WORD_CHARACTER), line_no)
        )
    )
    with_kept = with_lines.withColumn(
        "stay", sort_array(concat(coalesce("firsts", array()), wordless_line_nos))
    )
    return with_kept.select(
        *DOC_KEY,
        array_join(
            transform("stay", lambda line_no: get("lines", line_no)), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("stay")).cast("long").alias("n_removed"),
    )
