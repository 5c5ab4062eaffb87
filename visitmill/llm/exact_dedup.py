"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its digests into runs. At each level of the tree, a node partitions its run by the next
digest digit and exchanges the slices with the nodes whose ids differ from its own in that digit. Each digest
range is therefore reduced through its own binomial tree to its own root, so no node holds more than its share.
Every merge combines duplicates into one entry, so a text with a billion copies costs one entry per run.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
)

from visitmill.llm.corpus import DOC_KEY, select_texts
from visitmill.operators.groups import join_summaries
from visitmill.sources.scratch import materialize

# A key is the text's SHA-256 followed by a collision check: an independent 64-bit hash and the byte length.
DIGEST_BYTES, KEY_BYTES = 32, 44
ENTRY_DTYPE = np.dtype(
    [("key", f"S{KEY_BYTES}"), ("keep_id", "<i8"), ("group_size", "<i8")]
)
# Represents a null id. It sorts last, so any other id takes precedence as keep_id.
NULL_ID_SENTINEL = np.iinfo(np.int64).max
RUNS_SCHEMA = "node long, run binary"
GROUPS_SCHEMA = "key binary, keep_id long, group_size long"
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, entries_per_node: int = 500_000
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns ``doc_id``, ``text_hash``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` for every row. Null and empty texts form one group. ``keep_id`` is null only if all ids in
    the group are null. Duplicate rows all count toward ``group_size`` and get the same ``kept`` value.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.

    Each node merges ``fan_in`` runs per level, and the number of nodes is chosen so that each holds about
    ``entries_per_node`` entries of 60 bytes. Neither parameter affects the result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalized = select_texts(docs).withColumn(
        "text", regexp_replace("text", _WHITESPACE_PATTERN, " ")
    )
    keyed_docs = materialize(
        normalized.select(*DOC_KEY, _dedup_key(col("text")).alias("key"))
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicate_groups = materialize(
        _tree_merge(
            keyed_docs,
            fan_in,
            max(num_partitions, keyed_docs.count() / entries_per_node),
        )
    )
    keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(
        nullif("keep_id", lit(NULL_ID_SENTINEL))
    )
    return join_summaries(
        keyed_docs, duplicate_groups, ["key"], "group_size", "left"
    ).select(
        *DOC_KEY,
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex(substring("key", 1, DIGEST_BYTES))).alias("text_sha256"),
    )


def _dedup_key(text: Column) -> Column:
    collision_check = [
        lpad(F.hex(xxhash64(text)), 16, "0"),
        lpad(F.hex(octet_length(text)), 8, "0"),
    ]
    return unhex(concat(sha2(text, 256), *collision_check))


def _tree_merge(keyed_docs: DataFrame, fan_in: int, min_nodes: float) -> DataFrame:
    """Return groups with more than one row. ``keyed_docs`` is materialized, so task retries emit the same runs."""
    strides = [1]
    while strides[0] * fan_in < min_nodes:
        strides.insert(0, strides[0] * fan_in)
    nodes = strides[0] * fan_in
    keep_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    leaves = keyed_docs.select(
        "key", keep_id.alias("keep_id"), spark_partition_id().alias("node")
    )
    runs = leaves.mapInArrow(partial(_build_leaf_runs, nodes, strides[0]), RUNS_SCHEMA)
    for stride in strides[1:]:
        runs = _merge_level(runs, nodes, stride)
    return runs.groupBy("node").applyInArrow(_find_duplicate_groups, GROUPS_SCHEMA)


def _build_leaf_runs(
    nodes: int, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(batch.num_rows, ENTRY_DTYPE)
        entries["key"], entries["keep_id"] = batch["key"].to_pylist(), batch["keep_id"]
        yield _partition_run(
            merge_runs([entries]), batch["node"][0].as_py(), nodes, stride
        )


def _merge_level(runs: DataFrame, nodes: int, stride: int) -> DataFrame:
    def merge_and_partition(received: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merge_received_runs(received),
                received["node"][0].as_py(),
                nodes,
                stride,
            )
        )

    return runs.groupBy("node").applyInArrow(merge_and_partition, RUNS_SCHEMA)


def _find_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merge_received_runs(received)
    run = run[run["group_size"] > 1]
    keys = pa.array(
        [key.ljust(KEY_BYTES, b"\0") for key in run["key"].tolist()], pa.binary()
    )
    return pa.table(
        {
            "key": keys,
            "keep_id": run["keep_id"].copy(),
            "group_size": run["group_size"].copy(),
        }
    )


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in received["run"]]
    )


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run, combining entries only if both digest and collision check match.

    NumPy's stable sort detects and merges the sorted runs in its input, which makes this a k-way merge.
    """
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["key"], kind="stable")]
    group_starts = np.flatnonzero(
        np.r_[True, entries["key"][1:] != entries["key"][:-1]]
    )
    merged = entries[group_starts]
    merged["keep_id"] = np.minimum.reduceat(entries["keep_id"], group_starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return merged


def _partition_run(
    run: np.ndarray, node: int, nodes: int, stride: int
) -> pa.RecordBatch:
    """Split a run by target node, whose id takes the digest's digits down to ``stride`` and the rest from ``node``."""
    root_nodes = run["key"].astype("S4").view(">u4").astype(np.int64) * nodes >> 32
    target_nodes, slice_starts = np.unique(
        root_nodes // stride * stride + node % stride, return_index=True
    )
    return pa.record_batch(
        {
            "node": target_nodes,
            "run": [part.tobytes() for part in np.split(run, slice_starts[1:])],
        }
    )
