"""Sets of Parquet tables that are published atomically as numbered versions.

Tables are written to new directories under ``tables/``. They become visible when a small manifest that
references them is created under ``versions/``. Nothing is modified in place, so readers never see a
partial update, older versions stay readable until they are removed, and a failed run leaves only
unreferenced directories.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewmap.storage.files import Folder
from crewmap.storage.outputs import empty_table

_log = logging.getLogger(__name__)

_MAX_PUBLISH_ATTEMPTS = 3
_LATEST_HINT_PATH = "versions/_latest"


class ConcurrentUpdateError(RuntimeError):
    """Another writer published a version after this writer read its base version."""


class VersionRemovedError(FileNotFoundError):
    """The version has been removed, although its files may still exist."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: its latest directory, its JSON schema, and the run that wrote it.

    For a bucketed table, ``buckets`` holds each bucket's directory, or '' if the bucket is empty.
    """

    folder: str
    schema: dict[str, Any]
    run: str
    buckets: list[str] = field(default_factory=list)

    def folders(self, buckets: Iterable[int] | None = None) -> list[str]:
        """Return the data directories of the given buckets, or of the whole table by default."""
        if not self.buckets:
            return [self.folder]
        selected = range(len(self.buckets)) if buckets is None else buckets
        return [
            f"{self.buckets[bucket]}/bucket={bucket}"
            for bucket in selected
            if self.buckets[bucket]
        ]


@dataclass(frozen=True)
class RetainedVersions:
    """The versions retained after ``removals`` cleanups: ``oldest`` onward, plus earlier ``pinned`` ones."""

    oldest: int = 1
    pinned: list[int] = field(default_factory=list)
    removals: int = 0

    def __contains__(self, number: int) -> bool:
        return number >= self.oldest or number in self.pinned

    @property
    def record(self) -> str:
        """The relative path of the file that records this retention state."""
        return f"removals/{self.removals:012d}.json"

    def numbers(self, latest: int) -> list[int]:
        """Return the retained version numbers in order."""
        return [*self.pinned, *range(self.oldest, latest + 1)]


class Version:
    """A snapshot of tables, the run that created it, and its metadata (counters, watermarks) in ``notes``."""

    def __init__(self, store: VersionStore, number: int) -> None:
        self.store = store
        self.number = number
        self.run = ""
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        if number:
            self._load(self.manifest)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    @property
    def manifest(self) -> str:
        """The relative path of this version's manifest."""
        return _manifest_name(self.number)

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read a table, or selected buckets, as this version's run sees it (see ``VersionStore.present``)."""
        return self.store.present(self, name, self.stored(name, buckets))

    def stored(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read a table, or selected buckets, exactly as stored."""
        table = self.tables[name]
        return self.read_folders(
            table.folders(buckets), StructType.fromJson(table.schema)
        )

    def read_folders(self, folders: list[str], schema: StructType | str) -> DataFrame:
        """Read directories of this version. A missing file is an error regardless of the session config."""
        self.store.require(self.number)
        if not folders:
            return empty_table(self.store.spark, schema)
        reader = self.store.spark.read.schema(schema).option(
            "ignoreMissingFiles", "false"
        )
        return reader.parquet(*map(self.store.folder.path, folders))

    def plus(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the named table, or return ``df`` if this version has no such table."""
        return self[name].unionByName(df) if name in self else df

    def position(self, writer: str) -> int | None:
        """Return a writer's last published offset as of this version, or ``None`` if it has none."""
        return self.notes.get(_writer_offset_key(writer))

    def _load(self, manifest_name: str) -> None:
        manifest = json.loads(self.store.folder.read_text(manifest_name))
        self.tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        self.run, self.notes = manifest["run"], manifest["notes"]


class DraftVersion(Version):
    """The unpublished next version that a run is building, initialized from the latest version."""

    def __init__(self, store: VersionStore, run: str) -> None:
        super().__init__(store, store.latest_number())
        self.run = run

    def new_folder(self, name: str) -> str:
        """Allocate a unique data directory for a table, relative to the store root."""
        folder = f"tables/{name}/{self.number + 1:012d}-{uuid.uuid4().hex[:12]}"
        self.store.made.add(folder)
        return folder

    def write(self, name: str, df: DataFrame) -> None:
        """Replace a table. Later steps read the written copy, which truncates their lineage."""
        folder = self.new_folder(name)
        df.write.parquet(self.store.folder.path(folder))
        self.tables[name] = StoredTable(folder, df.schema.jsonValue(), self.run)

    def raise_note(self, name: str, value: int | None) -> int | None:
        """Advance a monotonic metadata entry to ``value`` if that is greater, and return its current value."""
        candidates = [
            number for number in (self.notes.get(name), value) if number is not None
        ]
        self.notes[name] = max(candidates, default=None)
        return self.notes[name]

    def mark_done(self, step: str) -> None:
        """Checkpoint the draft after one step of a long run."""
        self._save(self._step_name(step))

    def resume_after(self, step: str) -> bool:
        """Restore the step's checkpoint from an earlier attempt of this run. Return whether one existed."""
        is_done = self.store.folder.exists(self._step_name(step))
        if is_done:
            self._load(self._step_name(step))
        return is_done

    def publish(self) -> Version:
        """Atomically publish all tables in the draft."""
        try:
            self.store.require(self.number + 1)
            self._save(_manifest_name(self.number + 1))
        except (FileExistsError, VersionRemovedError) as exc:
            raise ConcurrentUpdateError(
                f"Another run has published version {self.number + 1}."
            ) from exc
        with suppress(Py4JJavaError):
            self.store.folder.write_text(_LATEST_HINT_PATH, str(self.number + 1))
        _log.info(
            "%s published version %d of %s.",
            self.run,
            self.number + 1,
            self.store.folder.root,
        )
        return self.store.version(self.number + 1)

    def _step_name(self, step: str) -> str:
        return f"steps/{self.number + 1:012d}-{self.run}-{step}.json"

    def _save(self, manifest_name: str) -> None:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"run": self.run, "notes": self.notes, "tables": tables})
        self.store.folder.create_text(manifest_name, manifest)
        self.store.made.add(manifest_name)


class VersionStore:
    """All versions under one root directory. Version 0 is the empty initial state.

    ``made`` tracks the files and directories created through this instance.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.made: set[str] = set()

    def present(self, version: Version, name: str, stored_df: DataFrame) -> DataFrame:
        """Hook for transforming a table's stored rows on read. Returns them unchanged by default."""
        return stored_df

    def remaining(self) -> RetainedVersions:
        """Return the versions that have not been removed."""
        record = self.folder.exists("removals") and self.folder.last_match(
            "removals/*.json"
        )
        return (
            RetainedVersions(**json.loads(self.folder.read_text(f"removals/{record}")))
            if record
            else RetainedVersions()
        )

    def restrict_to(self, retained: RetainedVersions) -> None:
        """Mark all versions outside ``retained`` as removed, so that accessing them fails."""
        self.folder.create_text(retained.record, json.dumps(asdict(retained)))
        self.made.add(retained.record)

    def require(self, number: int) -> None:
        """Raise ``VersionRemovedError`` if a version has been removed."""
        if number and number not in self.remaining():
            raise VersionRemovedError(
                f"Version {number} of {self.folder.root} has been removed."
            )

    def latest_number(self) -> int:
        """Return the latest version number.

        A hint file avoids listing all manifests. It may be stale, or unreadable while it is being written.
        """
        try:
            number = (
                int(self.folder.read_text(_LATEST_HINT_PATH))
                if self.folder.exists("versions")
                else 0
            )
        except (Py4JJavaError, ValueError):
            number = int(
                (self.folder.last_match("versions/*.json") or "0").removesuffix(".json")
            )
        number = max(number, self.remaining().oldest - 1)
        while self.folder.exists(_manifest_name(number + 1)):
            number += 1
        return number

    def latest(self) -> Version:
        """Return the latest version."""
        return self.version(self.latest_number())

    def version(self, number: int) -> Version:
        """Return the version with the given number."""
        self.require(number)
        return Version(self, number)

    def update(
        self, writer: str, batch_id: int, update_fn: Callable[[DraftVersion], None]
    ) -> Version:
        """Apply a micro-batch exactly once and return the latest version.

        ``batch_id`` is published with the tables as the writer's offset, so replaying a batch
        is a no-op.
        """

        def find_applied_version(draft: DraftVersion) -> Version | None:
            last_batch_id = draft.position(writer)
            return (
                self.version(draft.number)
                if last_batch_id is not None and last_batch_id >= batch_id
                else None
            )

        def update_and_record_offset(draft: DraftVersion) -> None:
            update_fn(draft)
            draft.notes[_writer_offset_key(writer)] = batch_id

        return self.apply(writer, update_and_record_offset, find_applied_version)

    def apply_once(
        self, run: str, update_fn: Callable[[DraftVersion], None]
    ) -> Version:
        """Apply an update once per run name and return the version that the run published.

        Before publishing, a run writes a marker with the version number under its own name, so a single
        lookup finds its version however many others follow. If that version has been removed, the run
        raises ``VersionRemovedError`` instead of being applied again.
        """

        def find_applied_version(draft: DraftVersion) -> Version | None:
            marker_number = int(self.folder.last_match(f"runs/{run}/*") or 0)
            version = self.version(
                marker_number if marker_number <= draft.number else 0
            )
            return version if version.run == run else None

        def update_and_write_marker(draft: DraftVersion) -> None:
            update_fn(draft)
            self.folder.write_text(f"runs/{run}/{draft.number + 1:012d}", "")

        return self.apply(run, update_and_write_marker, find_applied_version)

    def apply(
        self,
        run: str,
        update_fn: Callable[[DraftVersion], None],
        find_applied_version: Callable[[DraftVersion], Version | None] = lambda _: None,
    ) -> Version:
        """Apply and publish an update, retrying on top of the latest version after a write conflict."""
        attempts_left = _MAX_PUBLISH_ATTEMPTS
        while True:
            draft = DraftVersion(self, run)
            if version := find_applied_version(draft):
                _log.info(
                    "%s has been applied before; the state is left as it is.", run
                )
                return version
            update_fn(draft)
            try:
                return draft.publish()
            except ConcurrentUpdateError:
                attempts_left -= 1
                if not attempts_left:
                    raise


def _writer_offset_key(writer: str) -> str:
    return f"position of {writer}"


def _manifest_name(number: int) -> str:
    return f"versions/{number:012d}.json"
