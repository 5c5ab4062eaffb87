"""Spark session setup and related utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Config key for the maximum input bytes per micro-batch, and its per-core default.
BATCH_BYTES_KEY = "spark.visitmill.batchBytes"
BATCH_BYTES_PER_CORE = 32 << 20


def start_session(name: str, ui: bool = False) -> SparkSession:
    """The session of a command. Master, resources and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    settings = {
        "spark.ui.enabled": ui,
        "spark.cleaner.referenceTracking.cleanCheckpoints": True,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    builder = SparkSession.builder.appName(f"visitmill {name}").config(map=settings)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, used to split a backlog into multiple batches."""
    return int(
        spark.conf.get(BATCH_BYTES_KEY, None)
        or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions lost to executor failure are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently, so that small final stages don't leave the cluster idle.

    All actions finish before the first exception is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Clone the session with config overrides, sharing its SparkContext and leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
