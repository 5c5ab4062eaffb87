"""The serving table of visits per minute: one row of ``begin`` (UTC wall-clock time) and ``num`` per minute."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any, Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, max_by, struct, unix_micros

from visitmill.sources.day_table import DayTable, collect_distinct_days
from visitmill.sources.paths import SharedPath
from visitmill.sources.scratch import is_single_process
from visitmill.sources.topics import ARRIVAL_ORDER

DATABASE_URL_KEY = "spark.visitmill.databaseUrl"


def latest_counts(updates: DataFrame) -> DataFrame:
    """Return the latest ``num`` for each ``begin``, by message arrival order."""
    return updates.groupBy("begin").agg(
        max_by("num", struct(*ARRIVAL_ORDER)).alias("num")
    )


class ServingTable(Protocol):
    def upsert(self, updates: DataFrame) -> None:
        """Upsert messages with ``begin`` and ``num``, keeping the latest for each minute by arrival order."""

    def correct(self, counts: DataFrame) -> None:
        """Overwrite ``num`` for the minutes in ``counts``, which must be unique on ``begin``."""

    def read(self) -> DataFrame:
        """Return the current rows."""


class ParquetServingTable:
    """A Parquet serving table. Each row stores its arrival metadata so that duplicate and stale updates are ignored."""

    def __init__(self, folder: SharedPath, initial: DataFrame | None = None) -> None:
        arrival_type = (
            "struct<arrived_at: timestamp, partition_id: bigint, msg_offset: bigint>"
        )
        self._table = DayTable(
            folder, f"day date, begin timestamp_ntz, num bigint, arrival {arrival_type}"
        )
        if initial is not None and not self._table.exists():
            self._table.append(self._as_rows(initial))

    def upsert(self, updates: DataFrame) -> None:
        source_df = self._as_rows(updates.withColumn("arrival", struct(*ARRIVAL_ORDER)))
        self._merge(source_df, struct("arrival", ~col("is_new")))

    def correct(self, counts: DataFrame) -> None:
        """Overwrite ``num`` for the given minutes. Replayed messages cannot undo the correction."""
        self._merge(self._as_rows(counts), col("is_new"))

    def read(self) -> DataFrame:
        return self._table.read().select("begin", "num")

    def _as_rows(self, counts: DataFrame) -> DataFrame:
        return counts.withColumn("day", col("begin").cast("date")).to(
            self._table.schema
        )

    def _merge(self, source_df: DataFrame, precedence: Column) -> None:
        days = collect_distinct_days(source_df)
        if not days:
            return
        combined_df = (
            self._table.read(days)
            .withColumn("is_new", lit(False))
            .union(source_df.withColumn("is_new", lit(True)))
        )
        merged_df = combined_df.groupBy("day", "begin").agg(
            max_by("num", precedence).alias("num"), F.max("arrival").alias("arrival")
        )
        self._table.replace_days(days, merged_df)


class SqlServingTable:
    """A JDBC serving table with the columns ``begin`` (primary key), ``num`` and ``arrival``.

    The executors load a batch's latest counts into a staging table, and a single statement merges it
    into the serving table, so each batch is applied atomically. ``arrival`` is a string that sorts in
    message arrival order and is used to ignore duplicate and stale updates.
    """

    # Maximum number of concurrent JDBC connections used to load a batch.
    WRITERS = 4

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._url = url
        self._name = name
        self._properties = dict(properties or {})

    def create(self, initial: DataFrame) -> None:
        """Create the table and load the ``initial`` rows."""
        with self._connected() as statement:
            statement.execute(create_statement(self._url, self._name))
        self._insert(initial.withColumn("arrival", lit("")), self._name)

    def upsert(self, updates: DataFrame) -> None:
        # Flip the sign bit so that the hex strings sort in numeric order.
        arrival_columns = [
            unix_micros("arrived_at"),
            col("partition_id"),
            col("msg_offset"),
        ]
        arrival_key = concat(
            *[
                lpad(F.hex(column.bitwiseXOR(-(2**63))), 16, "0")
                for column in arrival_columns
            ]
        )
        latest_df = updates.groupBy("begin").agg(
            F.max(struct(arrival_key.alias("arrival"), "num")).alias("latest")
        )
        self._merge(latest_df.select("begin", "latest.*"), only_later=True)

    def correct(self, counts: DataFrame) -> None:
        """Overwrite ``num`` for the given minutes. Replayed messages cannot undo the correction."""
        self._merge(counts.withColumn("arrival", lit("")), only_later=False)

    def read(self) -> DataFrame:
        reader = self._spark.read.option("preferTimestampNTZ", True)
        return reader.jdbc(self._url, self._name, properties=self._properties).select(
            "begin", "num"
        )

    def _merge(self, source_df: DataFrame, only_later: bool) -> None:
        staging_table = f"{self._name}_{uuid4().hex[:12]}"
        with self._connected() as statement:
            statement.execute(create_statement(self._url, staging_table))
            try:
                self._insert(source_df, staging_table)
                statement.execute(
                    merge_statement(self._url, self._name, staging_table, only_later)
                )
            finally:
                statement.execute(f"DROP TABLE {staging_table}")

    def _insert(self, df: DataFrame, table: str) -> None:
        writer = df.select("begin", "num", "arrival").write.option(
            "numPartitions", self.WRITERS
        )
        writer.jdbc(self._url, table, mode="append", properties=self._properties)

    @contextmanager
    def _connected(self) -> Iterator[Any]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection.createStatement()


def _is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def create_statement(url: str, table: str) -> str:
    arrival_ddl = "VARCHAR(48) DEFAULT '' NOT NULL"
    if _is_mysql(url):
        return f"CREATE TABLE {table} (`begin` DATETIME NOT NULL PRIMARY KEY, `num` BIGINT, `arrival` {arrival_ddl})"
    return f'CREATE TABLE {table} ("begin" TIMESTAMP NOT NULL PRIMARY KEY, "num" BIGINT, "arrival" {arrival_ddl})'


def merge_statement(
    url: str, table: str, staging_table: str, only_later: bool = True
) -> str:
    """Build a MySQL upsert or a standard ``MERGE``. If ``only_later``, only later arrivals update existing rows."""
    if _is_mysql(url):
        conditional_update = (
            f"`num` = IF(s.`arrival` > {table}.`arrival`, s.`num`, {table}.`num`), "
            f"`arrival` = GREATEST(s.`arrival`, {table}.`arrival`)"
        )
        return (
            f"INSERT INTO {table} (`begin`, `num`, `arrival`) SELECT s.`begin`, s.`num`, s.`arrival` FROM {staging_table} s "
            f"ON DUPLICATE KEY UPDATE {conditional_update if only_later else '`num` = s.`num`'}"
        )
    match_condition, arrival_assignment = (
        ('AND s."arrival" > t."arrival"', ', "arrival" = s."arrival"')
        if only_later
        else ("", "")
    )
    return (
        f'MERGE INTO {table} t USING {staging_table} s ON t."begin" = s."begin" '
        f'WHEN MATCHED {match_condition} THEN UPDATE SET "num" = s."num"{arrival_assignment} '
        'WHEN NOT MATCHED THEN INSERT ("begin", "num", "arrival") VALUES (s."begin", s."num", s."arrival")'
    )


def get_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL set under ``DATABASE_URL_KEY``, falling back to an embedded database in local mode only."""
    if url := spark.conf.get(DATABASE_URL_KEY, None):
        return url
    if not is_single_process(spark):
        raise ValueError(
            f"set {DATABASE_URL_KEY} to the JDBC URL of a database that all executors reach"
        )
    return new_embedded_database_url(spark)


def new_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, accessible only from this JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:visitmill_{uuid4().hex};create=true"
