"""Quarantine storage for invalid input records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from visitmill.sources.paths import SharedPath


class Quarantine:
    """The Parquet folder ``quarantine`` in a job's output, with one subfolder per run or batch."""

    def __init__(self, output_path: SharedPath) -> None:
        self._folder = output_path / "quarantine"

    def keep(
        self, parsed_df: DataFrame, raw_columns: Sequence[str], batch_name: str
    ) -> None:
        """Write the ``raw_columns`` and ``problem`` of the rows where ``valid`` is false.

        ``batch_name`` identifies the run or batch. The write is idempotent: an existing batch is skipped.
        """
        batch_path = self._folder / batch_name
        if not batch_path.exists():
            with batch_path.publishing() as staging_path:
                parsed_df.filter("not valid").select(*raw_columns, "problem").hint(
                    "rebalance"
                ).write.parquet(str(staging_path))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all quarantined records with the given schema."""
        folder = self._folder.make_folder()
        return (
            folder.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(str(folder))
        )
