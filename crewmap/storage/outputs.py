"""Output tables partitioned by run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewmap.storage.files import Folder


class OutputTables(Folder):
    """Tables laid out as ``<root>/<table>/run=<run>/``.

    Each run owns its partition, so a rerun overwrites its rows instead of duplicating them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.spark = spark

    def write(
        self, table: str, run: str, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Overwrite a run's partition of a table and return a DataFrame that reads it back."""
        path = self.path(f"{table}/run={run}")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_cols).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)

    def write_once(self, table: str, run: str, df: DataFrame) -> DataFrame:
        """Like ``write``, for an immutable partition. The write is atomic and skipped if it already exists."""
        final_name = f"{table}/run={run}"
        staging_name = self.hidden_name()
        if not self.exists(final_name):
            df.write.parquet(self.path(staging_name))
            self.reveal(staging_name, final_name)
        return self.spark.read.schema(df.schema).parquet(self.path(final_name))

    def read(
        self, table: str, schema: str, runs: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given runs (all by default) with a ``run`` column. Missing partitions are skipped."""
        schema = f"{schema}, run STRING"
        names = [table] if runs is None else (f"{table}/run={run}" for run in runs)
        paths = [self.path(name) for name in names if self.exists(name)]
        if not paths:
            return empty_table(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(*paths)
        )
        return df.select(StructType.fromDDL(schema).names)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)
