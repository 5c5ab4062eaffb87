"""Small synthetic corpora and reference implementations shared across tests."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from visitmill.session import clone_session, create_local_df

SYLLABLES = "ba be bo da de du fa fe ga gu ha ke ko la le lu ma me mu na ne pa pe ra re sa se ta te va ve wa".split()
STOP_WORDS = "the of and to in is".split()


def random_words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random pseudo-words, mixed with roughly 25% stop words."""
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def random_text(
    rng: random.Random, num_sentences: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    sentences = (
        random_words(rng, rng.randint(5, 14), syllables) for _ in range(num_sentences)
    )
    return " ".join(f"{' '.join(words).capitalize()}." for words in sentences)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return create_local_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(3, "doc_id")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def large_data_session(spark: SparkSession) -> SparkSession:
    """Clone the session with automatic broadcast joins and AQE partition coalescing disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return clone_session(spark, settings)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def edit_distance(source: Sequence, target: Sequence) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_simhash(weighted_hashes: Sequence[tuple[int, int]]) -> int:
    total_weight = sum(weight for _, weight in weighted_hashes)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(w for hash_value, w in weighted_hashes if hash_value >> bit & 1)
        > total_weight
    )
