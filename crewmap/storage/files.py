"""Utilities for small metadata files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    """File status from a listing. ``modified`` is in epoch milliseconds."""

    path: str
    modified: int
    size: int


class Folder:
    """A directory on a Hadoop-compatible file system. Names are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._java = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path for a relative name."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths of the files and directories that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._locate(pattern)) or ()
        ]

    def empty_among(self, uris: Iterable[str]) -> Iterator[File]:
        """Yield the zero-byte files among the given URIs, which must be on this file system."""
        parse_uri = self._java.java.net.URI
        for uri in uris:
            status = self._files.getFileStatus(self._hadoop_path(parse_uri(uri)))
            if not status.getLen():
                yield File(status.getPath().toString(), status.getModificationTime(), 0)

    def walk(self, name: str = ".") -> Iterator[File]:
        """Recursively yield the data files at a path. Unlike Spark's readers, this includes empty files."""
        pending_paths = [self._locate(name)]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                path = status.getPath()
                path_str = path.toString()
                if path_str.rpartition("/")[2].startswith(
                    ("_", ".")
                ) or path_str.endswith("._COPYING_"):
                    continue
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    yield File(path_str, status.getModificationTime(), status.getLen())

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Binary equivalent of ``read_text``."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file in place. Unlike with ``create_text``, readers may see a partial write."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Binary equivalent of ``write_text``."""
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, which must not already exist."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Binary equivalent of ``create_text``."""
        staging_name = self.hidden_name()
        self.write_bytes(staging_name, content)
        self.reveal(staging_name, name)

    def hidden_name(self) -> str:
        """Return a unique staging name that readers ignore."""
        return f"_pending/{uuid.uuid4().hex}"

    def reveal(self, staging_name: str, final_name: str) -> None:
        """Rename a staged file or directory to its final name, which must not already exist."""
        target = self._locate(final_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(staging_name), target
        ):
            raise FileExistsError(self.path(final_name))

    def delete(self, name: str) -> None:
        """Delete a file or directory. Use only for paths created by the current run."""
        if not self._files.delete(self._locate(name), True) and self.exists(name):
            raise OSError(f"Could not delete {self.path(name)}.")

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
