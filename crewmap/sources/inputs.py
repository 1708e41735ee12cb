"""The input location of a job, where each dataset is a Parquet table or a folder of raw files."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from crewmap import schemas
from crewmap.layer.outbox import Outbox
from crewmap.layer.results import (
    select_best_attempts,
    extract_response_results,
    resolve_updates,
)
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import ensure_parallelism
from crewmap.sources import layer, payloads, staff, telematics
from crewmap.sources.availability import parse_availability
from crewmap.sources.contractor import parse_contractor
from crewmap.sources.roster import parse_roster
from crewmap.storage.files import File, Folder
from crewmap.storage.listing import FileListing

REPORTS = "telematics_reports"
REQUESTS = "edit_requests"
ANSWERS = "edit_answers"
OUTBOX = "outbox"
REPORT_ARCHIVE = "telematics_archive"
RESPONSE_ARCHIVE = "response_archive"

# Input dataset name for each feed.
FEEDS = {
    "availability": "availability_payloads",
    "contractor": "contractor_payloads",
    "telematics": REPORTS,
    "roster": "roster_files",
}

_RAW_PAYLOAD_SCHEMAS = {
    "telematics_payloads": schemas.PAYLOADS_SCHEMA,
    REQUESTS: schemas.SEND_ATTEMPTS_SCHEMA,
    ANSWERS: schemas.SEND_ATTEMPTS_SCHEMA,
}
_SCHEMAS = schemas.TABLE_SCHEMAS | _RAW_PAYLOAD_SCHEMAS


class MissingInputError(FileNotFoundError):
    """A dataset that the job needs, or a page of it, is not in the input location."""


class Inputs:
    """Loads datasets from a ``<name>.parquet`` table, raw files in ``<name>/``, or an archive."""

    def __init__(
        self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.folder = Folder(spark, root)
        self._given: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a dataset with its declared schema. Raises ``MissingInputError`` immediately if it is missing."""
        return (
            self._given[name]
            if name in self._given
            else self._read(self.spark.read, name)
        )

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override a dataset with a DataFrame from another source, such as a database."""
        self._given[name] = df

    def __contains__(self, name: str) -> bool:
        return name in self._given or self._place_of(name) is not None

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a dataset as a file stream, oldest files first."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._read(reader, name)

    def has_table(self, name: str) -> bool:
        """Return whether the dataset is stored as a Parquet table rather than as raw files."""
        return self.folder.exists(f"{name}.parquet")

    def has_published_requests(self) -> bool:
        """Return whether edit requests come from the map jobs' publish directory rather than numbered files."""
        is_folder = REQUESTS not in self._given and not self.has_table(REQUESTS)
        return is_folder and self.folder.exists(f"{REQUESTS}/{layer.ISSUES}")

    @property
    def seq_type(self) -> str:
        """The SQL type of a report's ``seq``, which is wider when it encodes a response ID and an offset within it."""
        return (
            "BIGINT"
            if REPORTS in self._given or self.has_table(REPORTS)
            else payloads.ARRIVAL_NUMBER_TYPE
        )

    def files(self, name: str) -> list[File]:
        """Return a sorted list of the dataset's current files."""
        path = self._place_of(name)
        return sorted(self.folder.walk(path)) if path else []

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes with any file of these datasets, or any row of an overridden dataset."""
        summaries = [
            (
                tuple(
                    self._given[name]
                    .selectExpr("count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(28)))")
                    .first()
                )
                if name in self._given
                else self._summary_of_files(name)
            )
            for name in names
        ]
        return sha256(repr(summaries).encode()).hexdigest()[:16]

    def responses(self, feed: str) -> DataFrame | None:
        """Return a feed's raw responses as ``file_id, received_at, content``, or None if they are missing."""
        name = "telematics_payloads" if feed == "telematics" else FEEDS[feed]
        if name in self._given or self.has_table(name):
            df = self[name].toDF("file_id", "received_at", "content")
            return df.selectExpr(
                "file_id", "received_at", "CAST(content AS BINARY) AS content"
            )
        path = self._place_of(name)
        return self._read_responses(self.spark.read, path) if path else None

    def contractor_entries(self) -> DataFrame:
        """Read and parse the contractor feed."""
        return parse_contractor(
            ensure_parallelism(self["contractor_payloads"]), self.rules
        )

    def availability_entries(self) -> DataFrame:
        """Read and parse the availability feed."""
        return parse_availability(ensure_parallelism(self["availability_payloads"]))

    def roster_entries(self) -> DataFrame:
        """Read and parse the roster files."""
        return parse_roster(self["roster_files"])

    def _place_of(self, name: str) -> str | None:
        """Return the dataset's first existing candidate path, relative to the input root, or None."""
        response_paths = [
            "telematics_payloads.parquet",
            REPORTS,
            f"{RESPONSE_ARCHIVE}/feed=telematics",
        ]
        fallback_paths = {
            **{
                dataset: [dataset, f"{RESPONSE_ARCHIVE}/feed={feed}"]
                for feed, dataset in FEEDS.items()
            },
            REPORTS: [*response_paths, REPORT_ARCHIVE],
            "telematics_payloads": response_paths,
            "edit_answers": ["edit_answers", "edit_results"],
            "edit_results": [
                "edit_answers.parquet",
                "edit_answers",
                "edit_results",
                OUTBOX,
            ],
        }
        return next(
            filter(
                self.folder.exists,
                [f"{name}.parquet", *fallback_paths.get(name, [name])],
            ),
            None,
        )

    def _summary_of_files(self, name: str) -> list:
        path = self._place_of(name)
        return FileListing(self.spark, self.folder, path).summary() if path else []

    def _read(self, reader: payloads.Reader, name: str) -> DataFrame:
        path = self._place_of(name)
        if path == f"{name}.parquet":
            # Streaming reads need a directory or a glob; the braces allow single-file tables too.
            pattern = f"{{{path}}}" if isinstance(reader, DataStreamReader) else path
            return reader.schema(_SCHEMAS[name]).parquet(self.folder.path(pattern))
        match name if path else None:
            case "telematics_reports" if path == REPORT_ARCHIVE:
                return telematics.read_archive(reader, self.folder.path(path))
            case "telematics_reports":
                return telematics.parse_telematics(
                    self._read(reader, "telematics_payloads")
                )
            case "edit_requests" if self.folder.last_match(f"{path}/run=*"):
                bodies = layer.read_request_bodies(self.spark, self.folder.path(path))
                return bodies.where("op = 'update'").drop("op")
            case "edit_requests" | "edit_answers":
                return payloads.files_to_payloads_with_attempt(
                    self._read_files(reader, path)
                )
            case str() if _SCHEMAS[name] == schemas.PAYLOADS_SCHEMA:
                return payloads.files_to_payloads(self._read_responses(reader, path))
            case "roster_files":
                return self._read_responses(reader, path)
            case "employees":
                self._require_pages(name)
                return staff.parse_employee_files(self._read_files(reader, path))
            case "safety_cards":
                return staff.parse_card_files(self._read_files(reader, path))
            case "course_completions":
                courses = (
                    (label, f"/course_id={course_id}/")
                    for course_id, label in self.rules.courses
                )
                self._require_pages(name, *courses)
                return staff.parse_completion_files(self._read_files(reader, path))
            case "layer_features":
                self._require_pages(name)
                return layer.read_layer_pages(
                    reader, self.folder.path(path), self.rules
                )
            case "edit_results" if path == OUTBOX:
                return Outbox(
                    self.spark, self.folder.path(path), self.rules
                ).edit_results()
            case "edit_results":
                return self._settled_updates()
        raise MissingInputError(f"There is no {name} in {self.folder.root}.")

    def _read_files(self, reader: payloads.Reader, path: str) -> DataFrame:
        return payloads.read_files(reader, Folder(self.spark, self.folder.path(path)))

    def _read_responses(self, reader: payloads.Reader, path: str) -> DataFrame:
        if not path.startswith(RESPONSE_ARCHIVE):
            return payloads.parse_file_names(self._read_files(reader, path))
        return reader.schema(schemas.RESPONSES_SCHEMA).parquet(
            self.folder.path(path), recursiveFileLookup=True
        )

    def _require_pages(self, name: str, *partitions: tuple[str, str]) -> None:
        """Reject an export with missing or zero-byte pages. Even an empty result produces a non-empty page file.

        Each required partition is a (label, path fragment) pair; at least one page's path must contain the fragment.
        """
        pages = self.files(name)
        for label, path_fragment in ((name, ""), *partitions):
            if not any(path_fragment in page.path for page in pages):
                raise MissingInputError(
                    f"There are no pages of {label} in {self.folder.path(name)}."
                )
        for page in pages:
            if not page.size:
                raise MissingInputError(f"A page of {name} is empty: {page.path}.")

    def _settled_updates(self) -> DataFrame:
        responses = layer.parse_responses(self["edit_answers"])
        if "edit_requests" not in self:
            return extract_response_results(responses)
        updates = layer.parse_updates(self["edit_requests"], self.rules)
        return select_best_attempts(resolve_updates(updates, responses)).drop(
            "attempt", "outcome"
        )
