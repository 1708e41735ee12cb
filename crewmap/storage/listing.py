"""Scalable listing of input file metadata, for use before a job reads the files.

Fetching a file status from Python takes several JVM calls, one file at a time. That is fastest for small
listings. For large ones, Spark tasks scan the statuses and only the result is collected to the driver.
"""

from __future__ import annotations

from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, replace

from crewmap.session import get_shuffle_partitions
from crewmap.storage.files import File, Folder

_FEW_FILES = 500


class FileListing:
    """A listing of the data files currently in a folder or one of its subpaths. No file is opened."""

    def __init__(self, spark: SparkSession, folder: Folder, name: str = "") -> None:
        self._spark = spark
        self._folder = folder
        self._path = folder.path(name)
        first_files = sorted(islice(folder.walk(name), _FEW_FILES + 1))
        self._few = first_files if len(first_files) <= _FEW_FILES else None

    def empty(self) -> list[File]:
        """Return the zero-byte files, sorted by path. Spark lists them but produces no rows for them."""
        if self._few is not None:
            return [file for file in self._few if not file.size]
        # Keep the URIs in the JVM, since fetching them would cost one Py4J call per file.
        uris = Column(self._spark._jvm.functions.lit(self._scan._jdf.inputFiles()))
        listed_df = self._spark.range(1, numPartitions=1).select(
            explode(uris).alias("uri")
        )
        skipped_df = listed_df.select(_normalize_uri("uri")).subtract(
            self._statuses.select(_normalize_uri("uri"))
        )
        return sorted(self._folder.empty_among(uri for (uri,) in skipped_df.collect()))

    def summary(self) -> list:
        """Return a compact fingerprint of the files' paths, sizes and modification times."""
        if self._few is not None:
            return self._few
        checksum = "sum(CAST(xxhash64(uri, length, modificationTime) AS DECIMAL(28)))"
        return [*self._statuses.selectExpr("count(*)", checksum).first(), *self.empty()]

    @cached_property
    def _scan(self) -> DataFrame:
        return self._spark.read.load(self._path, "binaryFile", recursiveFileLookup=True)

    @property
    def _statuses(self) -> DataFrame:
        statuses_df = self._scan.selectExpr(
            "_metadata.file_path AS uri", "length", "modificationTime"
        )
        return statuses_df.coalesce(get_shuffle_partitions(self._spark))


def _normalize_uri(uri_col: str) -> Column:
    """Normalize ``:///`` to ``:/``, since Spark uses both forms for URIs without a host."""
    return replace(uri_col, lit(":///"), lit(":/"))
