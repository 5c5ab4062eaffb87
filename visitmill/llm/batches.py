"""Vectorized tokenization, hashing and sparse lookups on Arrow batches, shared by the NumPy-based operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

# Approximate amount of text that a task processes at a time. A single longer text is not split.
CHUNK_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` to compute the output columns. ``text`` must not be null.

    Invalid UTF-8 bytes are converted to the replacement character first. If the session has no Arrow batch size
    limit, it is set to the chunk size, since several copies of each batch are held outside the JVM heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
            for start, stop in pairwise([*find_run_starts(chunk_ids), batch.num_rows]):
                columns = func(batch.slice(start, stop - start))
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )
        pa.default_memory_pool().release_unused()

    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


class PortableBroadcast[T]:
    """A broadcast variable that, unlike Spark's own, serializes this package's classes by value."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        return cloudpickle.loads(self._pickled.value)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens in text order: each token's index in ``vocabulary`` and the row index of its text."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]


def tokenize(texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]) -> Tokens:
    """Split on whitespace, ``normalize`` each distinct token once, and split the result on whitespace again."""
    tokens = _split_on_whitespace(texts)
    subtokens = _split_on_whitespace(normalize(tokens.vocabulary))
    sizes = np.bincount(subtokens.rows, minlength=len(tokens.vocabulary))
    starts = (np.cumsum(sizes) - sizes)[tokens.ids]
    sizes = sizes[tokens.ids]
    return Tokens(
        subtokens.vocabulary,
        subtokens.ids[concat_ranges(starts, sizes)],
        np.repeat(tokens.rows, sizes),
    )


def _split_on_whitespace(texts: pa.Array) -> Tokens:
    lists = pc.ascii_split_whitespace(texts)
    tokens = lists.flatten()
    mask = pc.not_equal(tokens, "")
    encoded = tokens.filter(mask).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(lists).filter(mask).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(strings)).view(
        np.int64
    )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides, and return the code points and the word index of each."""
    joined = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64),
        word_indices,
    )


def hash_ngrams(
    values: np.ndarray, rows: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram, given by ascending ``offsets``, that lies within one row."""
    num_ngrams = max(len(values) - offsets[-1], 0)
    hashes = np.full(num_ngrams, len(offsets), np.int64)
    for offset in offsets:
        hashes += values[offset : offset + num_ngrams]
        hashes *= _HASH_MULTIPLIER
    positions = np.flatnonzero(rows[:num_ngrams] == rows[offsets[-1] :])
    hashes = hashes[positions]
    return positions, hashes ^ (hashes >> 32 & 0xFFFFFFFF)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``sizes``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lists_by_row(
    values: np.ndarray | pa.Array, rows: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by the row indices in ``rows``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), values
    )


class SparseTable:
    """A sparse matrix with ``width`` columns whose rows are keyed by hash."""

    def __init__(
        self, keys: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ) -> None:
        order = np.argsort(keys, kind="stable")
        self.firsts = find_run_starts(keys[order])
        self.sizes = np.diff(self.firsts, append=len(keys))
        self.keys = pd.Index(keys[order][self.firsts])
        self.columns = columns[order]
        self.values = values[order]
        self.width = width

    def sums(
        self, rows: np.ndarray, keys: np.ndarray, weights: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return, per input row, the weighted sum of the matrix rows matching its keys and the number of matches."""
        key_indices = self.keys.get_indexer(keys)
        matched = np.flatnonzero(key_indices >= 0)
        rows = rows[matched]
        key_indices = key_indices[matched]
        sizes = self.sizes[key_indices]
        entries = concat_ranges(self.firsts[key_indices], sizes)
        cells = np.repeat(rows * self.width, sizes) + self.columns[entries]
        sums = np.bincount(
            cells,
            np.repeat(weights[matched], sizes) * self.values[entries],
            num_rows * self.width,
        )
        return sums.astype(np.float32).reshape(num_rows, self.width), np.bincount(
            rows, minlength=num_rows
        )
