"""Tests for source mixing against a reference that sorts by sampling hash and redistributes excess budget."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from visitmill.llm import mixing
from visitmill.session import create_local_df

SCHEMA = "doc_id long, text string, source string"
BUDGETS = [0.1, 1.0, 1.5, 5.0]
WEIGHTS = {"Z": 3, "a": 1, "hot": 2, "é": 3, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(list(WEIGHTS), [1, 10, 30, 4, 5], k=5000)
    return create_local_df(
        spark,
        [(n, "w\t" * rng.randrange(40), source) for n, source in enumerate(sources)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), BUDGETS
    ).collect()


def reference_source_targets(sizes: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {source: WEIGHTS[source] for source in sizes if source not in capped}
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_weights_cycle_in_code_point_order_with_null_last(docs):
    assert dict(mixing.assign_cyclic_weights(docs, (3, 1, 2)).collect()) == WEIGHTS


@pytest.mark.parametrize("budget", BUDGETS)
def test_threshold_selection_matches_sort_by_sampling_hash(docs, mix, budget):
    hashes = dict(docs.select("doc_id", mixing._sampling_hash(0)).collect())
    rows_by_source = defaultdict(list)
    for row in sorted(
        (row for row in mix if row.budget == budget), key=lambda row: hashes[row.doc_id]
    ):
        rows_by_source[row.source].append(row)
    targets = reference_source_targets(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        },
        budget,
    )
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(targets[source])
        epochs, remaining = divmod(targets[source], rows[0].source_size)
        for row in rows:
            assert (
                row.taken
                == (epochs + (2 * remaining >= row.size)) * row.size
                <= 2 * row.size
            )
            remaining -= row.size
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 20


def test_smaller_budget_selects_subset_of_larger_budget(mix):
    copies = defaultdict(list)
    for row in sorted(mix, key=lambda row: row.budget):
        copies[row.doc_id].append(row.copies)
    assert all(
        len(counts) == len(BUDGETS) and counts == sorted(counts)
        for counts in copies.values()
    )


def test_mixed_corpus_has_one_row_per_copy_regardless_of_partitioning(docs, mix):
    repartitioned_df = docs.repartition(7).withColumns(
        {"epoch": lit("old"), "draw": lit("mine")}
    )
    corpus_df = mixing.build_mixed_corpus(
        repartitioned_df, mixing.assign_cyclic_weights(docs, (3, 1, 2)), 1.5
    )
    assert corpus_df.columns == repartitioned_df.columns
    expected = [
        (row.doc_id, n + 1, "mine")
        for row in mix
        if row.budget == 1.5
        for n in range(row.copies)
    ]
    assert Counter(corpus_df.select("doc_id", "epoch", "draw").collect()) == Counter(
        expected
    )


def test_skips_unweighted_or_empty_sources_and_samples_duplicate_rows_together(spark):
    rows = [
        (1, "a b", "kept"),
        (1, "a b", "kept"),
        (2, "c d e f", "unweighted"),
        (3, None, "blank"),
        (4, "g", "zero"),
    ]
    weights_df = create_local_df(
        spark,
        [("kept", 1.0), ("blank", 9.0), ("zero", 0.0)],
        "source string, weight double",
    )
    mix_df = mixing.mix_sources(
        create_local_df(spark, rows, SCHEMA), weights_df, [1 / 3]
    ).select("doc_id", "target", "taken")
    assert sorted(mix_df.collect()) == [
        (1, 3, 2),
        (1, 3, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]
