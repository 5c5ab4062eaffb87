"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the SparkSession, the previous stage's output and the data directory, from which it reads only
reference data. All stages process texts without truncation and preserve the input columns, regardless of
column names or null values. An empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitmill.llm.corpus import select_kept_docs, exclude_docs
from visitmill.llm.decontamination import find_contamination
from visitmill.llm.exact_dedup import find_exact_duplicates
from visitmill.llm.mixing import build_mixed_corpus, assign_cyclic_weights
from visitmill.llm.near_dedup import find_near_duplicates
from visitmill.llm.quality import resample_by_importance
from visitmill.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_good_documents,
    read_table,
)
from visitmill.session import start_session
from visitmill.sources.paths import SharedPath
from visitmill.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, targeting documents labelled as good. Null and blank texts are dropped."""
    return exclude_docs(
        docs,
        resample_by_importance(docs, read_good_documents(spark, sf_dir)).filter(
            ~col("kept")
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null is treated as empty."""
    return select_kept_docs(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words form a single cluster."""
    return select_kept_docs(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row contaminated by a benchmark item. Null and empty texts are kept."""
    return exclude_docs(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, numbering each row's copies in ``epoch``. Null counts as its own source."""
    return build_mixed_corpus(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="new folder for the mix, which appears only when it is complete",
    )
    args = parser.parse_args()
    spark = start_session("corpus")
    with SharedPath(spark, args.out).publishing() as staging_path:
        run(spark, args.data).write.parquet(str(staging_path))


if __name__ == "__main__":
    main()
