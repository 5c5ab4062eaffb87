"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from visitmill.sources.paths import SharedPath

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="visitmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


def new_scratch_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a new, unique path in the shared folder."""
    return shared_folder(spark) / f"{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, folder: SharedPath | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    Downstream steps benefit from column pruning and accurate size statistics, so Spark broadcasts the
    table in a join only if it is below the session's broadcast threshold. If ``folder`` is omitted,
    the table is written to a new scratch folder that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = folder or new_scratch_folder(spark, "stored")
    df.write.parquet(str(path), compression=compression)
    if folder is None:
        path.discard_at_exit()
    return spark.read.schema(df.schema).parquet(str(path))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count(lit(1)).alias("rows")))
    return materialized_df, observation.get["rows"]


def reopen_in_session(materialized_df: DataFrame, session: SparkSession) -> DataFrame:
    """Reopen a DataFrame returned by :func:`materialize` in another session."""
    return session.read.schema(materialized_df.schema).parquet(
        unquote(materialized_df.inputFiles()[0].rpartition("/")[0])
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
