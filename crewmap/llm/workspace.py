"""Temporary tables in shared storage that survive executor loss and are deleted when their operator finishes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from crewmap.session import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    originals = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in originals.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that truncates a DataFrame's lineage by writing it to Parquet and reading it back.

    Shuffle files are cleaned up after each write. The tables live in a new scratch directory that is
    deleted on exit, so any result needed afterwards must be persisted elsewhere.
    """
    scratch_dir = scratch_folder(spark)
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        table_path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(table_path, compression="zstd")
        return spark.read.schema(df.schema).parquet(table_path)

    try:
        with session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
            yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
