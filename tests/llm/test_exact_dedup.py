"""Test tree-merge deduplication against a dictionary-based reference implementation."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpora import make_documents
from visitmill.llm import exact_dedup
from visitmill.llm.exact_dedup import ENTRY_DTYPE, find_exact_duplicates, merge_runs


@pytest.mark.parametrize(
    ("fan_in", "entries_per_node"), [(2, 200), (3, 100), (16, 10_000)]
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, fan_in, entries_per_node
):
    rng = random.Random(3)
    separators = [" ", "  ", "\t", " \n", "\r\n ", "\x0b\x0c", "\u00a0", "\x1c"]
    texts = [
        f"text{rng.choice(separators)}{rng.randrange(400)}{rng.choice(['', '', ' ', 'É'])}"
        for _ in range(2000)
    ]
    texts += ["a third of all rows"] * 1000 + [None, "", " ", "\n"]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        make_documents(spark, texts), fan_in, entries_per_node
    ).drop("text_hash")
    assert sorted(result_df.collect()) == sorted(expected)


def test_digest_collisions_are_not_merged():
    # There are no known SHA-256 collisions, so this one is synthetic.
    key_a = b"d" * 32 + b"witness one\0"
    key_b = b"d" * 32 + b"witness two\0"
    merged = merge_runs(
        [
            np.array([(key_a, 7, 2), (key_b, 1, 1)], ENTRY_DTYPE),
            np.array([(key_a, 5, 3)], ENTRY_DTYPE),
        ]
    )
    assert merged[["keep_id", "group_size"]].tolist() == [(5, 5), (1, 1)]


def test_run_is_partitioned_evenly_across_peer_nodes():
    run = merge_runs(
        [
            np.array(
                [(sha256(bytes(n)).digest(), n, 1) for n in range(4000)], ENTRY_DTYPE
            )
        ]
    )
    partitions = exact_dedup._partition_run(
        run, node=27, nodes=64, stride=16
    ).to_pydict()
    assert partitions["node"] == [11, 27, 43, 59]
    assert b"".join(partitions["run"]) == run.tobytes()
    assert max(map(len, partitions["run"])) < 0.3 * run.nbytes
