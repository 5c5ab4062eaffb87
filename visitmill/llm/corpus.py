"""Document keys, and helpers for filtering the corpus by operator results."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    translate,
    xxhash64,
)

from visitmill.operators.joins import broadcast_if_small
from visitmill.sources.scratch import materialize

# Composite key that identifies a document even when ids are null or duplicated.
DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id long, text_hash long"
# Matches a word delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, replacing null text with an empty string."""
    return docs.select("doc_id", text_hash(), text_or_empty().alias("text"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so the result does not depend on the Unicode version or locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def join_docs(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames on the document key, using null-safe equality for ``doc_id``."""
    renamed_right = right.withColumnsRenamed(
        {"doc_id": "other_id", "text_hash": "other_hash"}
    )
    condition = col("doc_id").eqNullSafe(col("other_id")) & (
        col("text_hash") == col("other_hash")
    )
    return left.join(renamed_right, condition, how).drop("other_id", "other_hash")


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the operator result ``rejected`` on the document key, preserving all columns."""
    return join_docs(_pack_rows(docs), _select_doc_keys(rejected), "left_anti").select(
        "row.*"
    )


def select_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document marked ``kept``, deduplicating repeated rows."""
    kept_counts = decisions.groupBy(*DOC_KEY).agg(count_if("kept").alias("kept_rows"))
    excluded_keys = materialize(kept_counts.filter(col("kept_rows") != 1))
    unique_docs = exclude_docs(docs, excluded_keys)
    duplicate_keys = excluded_keys.filter(col("kept_rows") > 1)
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = join_docs(
        _pack_rows(docs), _select_doc_keys(duplicate_keys), "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(DOC_KEY).select("row.*"))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", text_hash(), struct("*").alias("row"))


def _select_doc_keys(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df.select(*DOC_KEY)))
