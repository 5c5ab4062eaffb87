"""Predefined corpus queries. Each applies one operator, with production settings, to a full table in a data directory.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
    to_json,
)

from visitmill.llm.decontamination import find_contamination
from visitmill.llm.exact_dedup import find_exact_duplicates
from visitmill.llm.language_id import identify_languages, train_language_model
from visitmill.llm.license_templates import BASE_PHRASES
from visitmill.llm.licenses import scan_licenses
from visitmill.llm.line_dedup import dedup_lines
from visitmill.llm.mixing import mix_sources, assign_cyclic_weights
from visitmill.llm.near_dedup import find_near_duplicates
from visitmill.llm.quality import resample_by_importance
from visitmill.llm.toxicity import score_toxicity, train_toxicity_model
from visitmill.llm.url_filter import RULE_SCHEMA, filter_urls
from visitmill.operators.joins import broadcast_if_small
from visitmill.session import create_local_df
from visitmill.sources.scratch import materialize

# Production mix settings: round-robin source weights, budget as a multiple of corpus size, and maximum epochs.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# The production URL rules: host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents labelled as high quality, which form the quality filter's target corpus."""
    good_ids = materialize(
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    return read_table(spark, data_dir).join(
        broadcast_if_small(good_ids), "doc_id", "left_semi"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir)
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    ).drop("budget")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, the positions of the three most common license names, and the matched spans."""
    base_names = [phrase.name for phrase in BASE_PHRASES]
    scanned = scan_licenses(read_table(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(base_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("spans.label").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
        to_json("spans").alias("spans"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality documents, and whether it is sampled."""
    return resample_by_importance(
        read_table(spark, data_dir), read_good_documents(spark, data_dir)
    ).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the ids."""
    docs = read_table(spark, data_dir)
    held_out = _fold_index(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item, its position and its similarity."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.drop("text_hash", "matches")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir)).drop("text_hash")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return filter_urls(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the ids."""
    docs = read_table(spark, data_dir)
    held_out = _fold_index(4) == 2
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir)).drop("text_hash")
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group after whitespace normalisation, and whether the document is kept."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("text_hash")


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(array_sort(array_distinct(labels_col)), ",")
