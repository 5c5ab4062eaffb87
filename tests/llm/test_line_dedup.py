"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations, islice, product

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    large_data_session,
    collect_by_doc_id,
    make_documents,
    edit_distance,
    random_words,
    reference_simhash,
    reference_components,
)
from visitmill.llm import line_bigrams, line_dedup
from visitmill.llm.line_dedup import dedup_lines
from visitmill.session import create_local_df


def normalize_words(line: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", re.sub("[0-9]+", "0", line.lower())))


def reference_dedup_lines(
    texts: list[str], distance: int, similarity: float
) -> list[str]:
    first_seen = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalize_words(line), (doc_id, line_no))
    fingerprints = {
        words: reference_simhash(
            [
                (xxh64_intdigest(word.encode(), 42), len(word.encode()))
                for word in set(words)
            ]
        )
        for words in first_seen
        if words
    }
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
        and 1 - edit_distance(a, b) / max(len(a), len(b)) >= similarity - 1e-9
    ]
    retained = set(reference_components(first_seen.values(), edges).values())
    return [
        "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) in retained or not normalize_words(line)
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("distance", "similarity"), [(3, 0.8), (6, 0.9)])
def test_keeps_one_line_per_connected_component(spark, distance, similarity):
    rng, lines = random.Random(7), ["Accept all cookies"] * 100 + ["", "* * *"] * 5
    for _ in range(8):
        words = random_words(rng, 40)
        for _ in range(25):
            a, b = rng.sample(range(40), 2)
            # Swapping two words preserves the fingerprint, so some lines that share one have a large edit distance.
            words[a], words[b] = (
                (words[b], words[a]) if rng.random() < 0.7 else (words[a], "new")
            )
            lines.append(" ".join(words))
        lines.append(" ".join(reversed(words)))
    lines += ["again " * repeats for repeats in [*range(1, 30), *range(45, 60, 2), 90]]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    expected = reference_dedup_lines(texts, distance, similarity)
    assert (
        collect_by_doc_id(
            dedup_lines(
                make_documents(large_data_session(spark), texts), distance, similarity
            ),
            "text",
        )
        == expected
    )
    assert (
        reference_dedup_lines(texts, distance, 1.0)
        != expected
        != reference_dedup_lines(texts, distance, 0.0)
    )


@pytest.mark.parametrize(
    "settings", [{}, {"min_similarity": 0.55}, {"min_similarity": 0.4}]
)
def test_finds_all_similar_lines_regardless_of_fingerprint(spark, settings):
    rng, lines = random.Random(10), []
    for size in [*range(1, 27), 40, 57]:
        original = random_words(rng, size)
        for num_edits in (0, 1, size // 5, size // 5 + 1, size // 4, size // 2):
            words = list(original)
            for _ in range(num_edits):
                pos, (num_deleted, num_inserted) = rng.randrange(
                    len(words)
                ), rng.choice([(1, 1), (1, 0), (0, 1)])
                words[pos : pos + num_deleted] = random_words(rng, num_inserted)
            lines.append(" ".join(words))
    lines += [" ".join(rng.choices("abc", k=rng.randint(3, 11))) for _ in range(80)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    expected = reference_dedup_lines(texts, 64, settings.get("min_similarity", 0.8))
    assert (
        collect_by_doc_id(dedup_lines(make_documents(spark, texts), **settings), "text")
        == expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    prefix = " ".join(random_words(random.Random(8), 300))
    edge_dfs = []
    texts = [
        f"{prefix} {''.join(suffix)}" for suffix in product("abcdefghijklmn", repeat=3)
    ]
    real_components = line_dedup.connected_components
    monkeypatch.setattr(
        line_dedup,
        "connected_components",
        lambda df: edge_dfs.append(df) or real_components(df),
    )
    assert (
        sum(collect_by_doc_id(dedup_lines(make_documents(spark, texts)), "n_removed"))
        == len(texts) - 1
    )
    assert edge_dfs[0].count() < 3 * len(texts)


def make_edited_copies(
    rng: random.Random, original: list[str], num_copies: int, num_edits: int
) -> list[str]:
    edit_positions = [
        rng.sample(range(len(original)), num_edits) for _ in range(num_copies)
    ]
    edits_per_copy = [
        dict(zip(positions, random_words(rng, num_edits), strict=True))
        for positions in edit_positions
    ]
    return [
        " ".join(edits.get(i, word) for i, word in enumerate(original))
        for edits in edits_per_copy
    ]


def test_dissimilar_copies_are_linked_transitively_through_original(spark, monkeypatch):
    rng = random.Random(12)
    pair_counts = []
    real_links = line_dedup._links
    original = random_words(rng, 50)
    texts = [*make_edited_copies(rng, original, 800, 6), " ".join(original)]
    monkeypatch.setattr(
        line_dedup,
        "_links",
        lambda *args: pair_counts.append(args[0].distinct().count())
        or real_links(*args),
    )
    assert (
        collect_by_doc_id(dedup_lines(make_documents(spark, texts)), "n_removed")
        == [0] + [1] * 800
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_large_candidate_set_is_fully_compared_in_batches(spark, monkeypatch):
    rng = random.Random(13)
    pair_counts = []
    real_links = line_dedup._links
    texts = make_edited_copies(rng, random_words(rng, 20), 200, 4)
    monkeypatch.setattr(line_dedup, "_BATCH_NUMBERS", 5000, raising=False)
    monkeypatch.setattr(
        line_dedup,
        "_links",
        lambda *args: pair_counts.append(args[0].distinct().count())
        or real_links(*args),
    )
    assert (
        collect_by_doc_id(dedup_lines(make_documents(spark, texts), None, 0.75), "text")
        == reference_dedup_lines(texts, 64, 0.75)
        != texts
    )
    assert max(pair_counts) < 0.7 * sum(pair_counts)


def test_indexes_rarest_bigrams_per_line_without_interpreted_lambdas(spark, capsys):
    rows = [
        (
            line_id,
            " ".join(["the"] * line_id + list("abcdefghij") + ["the"] * (10 - line_id)),
            20,
        )
        for line_id in range(11)
    ]
    lines_df = create_local_df(
        spark, [*rows, (11, "the", 1)], "line long, normal string, size int"
    ).repartition(2)
    common_words_df = spark.range(1).select(
        xxhash64(lit("the")).alias("word"), lit(1000).alias("count")
    )
    index_df = line_bigrams._build_bigram_index(
        lines_df, line_bigrams._log_frequency_array(common_words_df), None, 0.8
    )
    positions = sorted(
        (line_id, entry & line_bigrams._FIELD_MASK)
        for entry, line_id in index_df.collect()
    )
    assert positions == [
        (line_id, line_id + i) for line_id in range(11) for i in range(11)
    ] + [(11, 0), (11, 1)]
    index_df.explain()
    assert capsys.readouterr().out.count("lambdafunction") == 0


def test_distinguishes_word_hashes_that_map_to_same_symbol(spark):
    colliding_hash = 1 + line_dedup._SYMBOLS
    rows = [
        ([1, colliding_hash, 2, 3, 4], [colliding_hash, 1, 2, 3, 4]),
        ([1, colliding_hash, 2, 3, 4], [colliding_hash, 2, 3, 4]),
    ]
    pairs_df = create_local_df(
        spark,
        [*rows, ([5, -1, -2, 0, 4], [-1, -2, 0, 4])],
        "one array<long>, other array<long>",
    )
    assert pairs_df.select(
        line_dedup._is_similar(pairs_df.one, pairs_df.other, 0.8)
    ).collect() == [(False,), (True,), (True,)]


def test_long_lines_sharing_only_vocabulary_or_phrase_are_not_compared(
    spark, monkeypatch
):
    rng = random.Random(11)
    pair_counts = []
    real_links = line_dedup._links
    vocabulary = random_words(rng, 3000)
    phrase = random_words(rng, 30)
    lines = [
        phrase + rng.choices(vocabulary, k=size) for size in [600] * 150 + [4000, 5000]
    ]
    lines += [
        random_words(rng, 200) + lines[-2],
        [word if i % 5 else "new" for i, word in enumerate(lines[-1], 3)],
    ]
    monkeypatch.setattr(
        line_dedup,
        "_links",
        lambda *args: pair_counts.append(args[0].distinct().count())
        or real_links(*args),
    )
    result_df = dedup_lines(make_documents(spark, [" ".join(words) for words in lines]))
    assert collect_by_doc_id(result_df, "n_removed") == [0] * 152 + [1, 1]
    assert sum(pair_counts) < len(lines)


def test_matches_lines_across_narrow_counter_limit_with_duplicate_rows(spark):
    line = " ".join(random_words(random.Random(9), 2500))
    rows = [
        *[(1, line)] * 50,
        (2, f"{line.replace(' ', ' - ')} a"),
        (3, "Ⱥ" * 8191),
        (4, "ⱥ" * 8191),
    ]
    assert collect_by_doc_id(
        dedup_lines(create_local_df(spark, rows, "doc_id long, text string")),
        "n_removed",
    ) == [0] * 50 + [1, 0, 1]


def test_normalizes_case_punctuation_and_numbers(spark):
    texts = [
        "Page 1 of 20\n\nÉté à Paris.\r\npage 2 of 20!",
        "Own words\n\n  été, à PARIS",
        "PAGE 3 OF 7",
        None,
    ]
    assert sorted(
        dedup_lines(make_documents(spark, texts)).drop("text_hash").collect()
    ) == [
        (0, "Page 1 of 20\n\nÉté à Paris.\r", 4, 1),
        (1, "Own words\n", 3, 1),
        (2, "", 1, 1),
        (3, "", 1, 0),
    ]


def test_normalizes_whitespace_and_separators(spark):
    texts = ["a 𐐨 b7", "  A   𐐀  b123  ", "a, - 𐐨\t b0 !", "a 𐐨 b 7", "a𐐨 b7", "  ,  "]
    assert collect_by_doc_id(
        dedup_lines(make_documents(spark, texts)), "n_removed"
    ) == [0, 1, 1, 0, 0, 0]


def test_common_prefix_or_repeated_phrase_does_not_fall_back_to_word_search(
    spark, monkeypatch
):
    unique_words = map("".join, product("abcdefgh", repeat=3))
    fallback_counts = []
    real_search = line_dedup._sketched
    texts = [" ".join(["dear", *islice(unique_words, 4)]) for _ in range(40)] + [
        "row your boat " * 100
    ]
    monkeypatch.setattr(
        line_dedup,
        "_sketched",
        lambda *args: fallback_counts.append(args[0].count()) or real_search(*args),
    )
    assert collect_by_doc_id(
        dedup_lines(make_documents(spark, [*texts, f"{texts[0]} too"])), "n_removed"
    ) == [0] * 41 + [1]
    assert fallback_counts == [0]


@pytest.mark.parametrize(
    ("opening", "paired", "left"),
    [(["dear"], {(0, 30)}, 0), (["dear", "all"], set(), 31)],
)
def test_match_on_frequent_bigrams_is_paired_or_deferred_to_fallback_search(
    spark, opening, paired, left
):
    unique_words = map("".join, product("abcdefghi", repeat=3))
    tokenized_lines = [
        [*opening, *islice(unique_words, 10 - len(opening)), "of", *["the"] * 9]
        for _ in range(30)
    ]
    tokenized_lines.append(
        [
            "new" if i in (2, 4, 6, 8) else word
            for i, word in enumerate(tokenized_lines[0])
        ]
    )
    rows = [
        (i if i % 30 == 0 else -i, " ".join(words), 20)
        for i, words in enumerate(tokenized_lines)
    ]
    lines_df = create_local_df(spark, rows, "line long, normal string, size int")
    word_counts_df = create_local_df(
        spark, [("of", 2), ("the", 1000)], "word string, count long"
    )
    common_words_df = word_counts_df.withColumn("word", xxhash64("word"))
    pairs_df, unresolved_df = line_bigrams.find_bigram_candidates(
        lines_df, lines_df.limit(0), common_words_df, 0.8
    )
    assert (set(pairs_df.collect()), unresolved_df.count()) == (paired, left)
