"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewmap.llm.words import differs_from_previous
from crewmap.session import shared_folder
from crewmap.storage.files import Folder

BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]


def apply_batch_udf(
    spark: SparkSession,
    func: BatchFunction,
    schema: str,
    *inputs: Column,
    size: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the named inputs in batches of about ``size`` bytes and return a struct column."""
    ship_package(spark)
    output_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(pa.RecordBatch.from_struct_array(batch), size):
                yield pa.RecordBatch.from_pydict(
                    func(chunk), output_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on one of its fields.
    return process_batches.asNondeterministic()(struct(*inputs))


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Map ``func`` over batches of a few megabytes. It must return the output columns keyed by name."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, BATCH_BYTES):
                yield pa.RecordBatch.from_pydict(func(chunk), output_schema)

    return map_partitions(df, process_batches, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` without requiring this library to be installed on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batch(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about ``size`` bytes of string and list data."""
    row_bytes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.fill_null(pc.binary_length(column), 0).to_numpy()
        elif pa.types.is_list(column.type) and len(items := column.flatten()):
            row_bytes += list_lengths(column) * (items.nbytes // len(items))
    starts = np.flatnonzero(differs_from_previous(np.cumsum(row_bytes) // size))
    for start, length in zip(starts, np.diff(starts, append=len(batch))):
        yield batch.slice(start, length)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.fill_null(lists.value_lengths(), 0).to_numpy().astype(np.int64)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI. Without a scheme, each task would resolve it on its local disk."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem.makeQualified(hadoop_path).toString()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark URI. Local files are memory-mapped."""
    scheme, colon, rest = uri.partition(":")
    if scheme == "file" or not colon or "/" in scheme:
        return fs.LocalFileSystem(use_mmap=True), (
            "/" + rest.lstrip("/") if scheme == "file" else uri
        )
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per session."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit already distributes.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    shared_dir = Folder(spark, shared_folder(spark))
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    shared_dir.write_bytes(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(shared_dir.path(archive_name))
