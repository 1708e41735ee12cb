"""Incrementally scan every version of every file for secrets, skipping content that was already scanned.

A *blob* is a text keyed by its SHA-256. The ledger is a Parquet table that records which rule versions
have scanned each blob, and their findings. It stores offsets, never the secrets themselves. Copies,
renames and reverts need no rescan, and editing a rule reruns only that rule.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from crewmap.llm.columns import text_or_empty, unused_column_name
from crewmap.llm.secret_rules import RULES, SecretRule, redact
from crewmap.llm.workspace import Materializer, workspace
from crewmap.operators.keyed import aggregate_by_key, deduplicate_by_key
from crewmap.session import materialize_as_table
from crewmap.storage.files import Folder

LEDGER_SCHEMA = "blob BINARY, versions ARRAY<BIGINT>, findings ARRAY<STRUCT<version: BIGINT, start: INT, end: INT>>"

# Maximum number of blob hashes (32 MB) to broadcast to the tasks that read the ledger or the texts.
_MAX_FILTER_HASHES = 1_000_000

# Caps both the list of bucket ids a scan collects to the driver and the number of partition directories.
_MAX_BUCKETS = 1 << 16


class BlobLedger:
    """A record of scanned blobs, stored at a location shared by all executors.

    Each scan only appends a folder of complete entries. If a scan is interrupted, the next one finishes the
    remaining work. Concurrent scans may duplicate work but never report duplicate findings.
    """

    def __init__(
        self, spark: SparkSession, location: str, blob_hashes: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._addresses = blob_hashes

    def for_only(self, history: DataFrame) -> BlobLedger:
        """Return a ledger scoped to ``history``. If it has few blobs, unrelated entries are never shuffled."""
        if not self.folder.exists("."):
            return self
        blob_hashes = materialize_as_table(
            history.select(_content_hash().alias("blob")).distinct()
        )
        return BlobLedger(self.spark, self.folder.root, blob_hashes)

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the rule ``versions`` that ran and their ``findings``."""
        if self._addresses is None:
            return self._all_entries()
        return _prefilter_by_blob_hash(
            self._entries_near(self._addresses), self._addresses
        )

    def compact_into(
        self,
        location: str,
        rules: Sequence[SecretRule] = RULES,
        blobs_per_bucket: int = 1_000_000,
    ) -> BlobLedger:
        """Write one compacted entry per blob for ``rules`` to ``location``, which must not contain a ledger.

        Entries are partitioned into buckets (the ``shelf`` column) by blob hash, so later scans read only their
        own buckets plus newer scan folders. Other rule versions are dropped. The copy is published atomically.
        This ledger is unchanged, and anything added to it during compaction is rescanned in the copy.
        """
        target = Folder(self.spark, location)
        entries = self._all_entries()
        if target.last_match("{scan,shelves}-*"):
            raise FileExistsError(f"There is a ledger in {target.root} already.")
        num_buckets = (
            min(math.ceil(entries.count() / blobs_per_bucket), _MAX_BUCKETS) or 1
        )
        rule_versions = lit([rule.version for rule in rules]).cast("array<long>")
        current_entries = entries.where(
            arrays_overlap("versions", rule_versions)
        ).select(
            "blob",
            array_intersect("versions", rule_versions).alias("versions"),
            F.filter(
                "findings",
                lambda finding: array_contains(rule_versions, finding["version"]),
            ).alias("findings"),
        )
        agg_exprs = (
            f"array_distinct(flatten(collect_set({name}))) {name}"
            for name in ("versions", "findings")
        )
        bucketed = aggregate_by_key(current_entries, "blob", *agg_exprs).withColumn(
            "shelf", _bucket_id(num_buckets)
        )
        staging_name = target.hidden_name()
        bucketed.hint("rebalance", "shelf").write.partitionBy("shelf").parquet(
            target.path(staging_name)
        )
        target.reveal(staging_name, f"shelves-{num_buckets}")
        return BlobLedger(self.spark, location)

    def scan(
        self, history: DataFrame, rules: Sequence[SecretRule] = RULES
    ) -> DataFrame:
        """Run each rule on the ``text`` values it has not yet scanned and return the new entries."""
        blobs = history.select(
            _content_hash().alias("blob"), text_or_empty("text").alias("text")
        )
        rules_by_version = {rule.version: rule for rule in rules}
        findings = (
            when(
                array_contains("versions", version), rule.spans(col("text"))
            ).otherwise(array())
            for version, rule in rules_by_version.items()
        )
        scan_path = self.folder.path(f"scan-{uuid.uuid4().hex}")
        with workspace(self.spark) as materialize:
            pending = self._unseen(
                blobs, lit(list(rules_by_version)).cast("array<long>"), materialize
            )
            pending.select(
                "blob", "versions", concat(*findings).alias("findings")
            ).write.parquet(scan_path)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(scan_path)

    def findings(self, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Return the ``spans`` of each ``blob`` matched by ``rules``, sorted by start and then rule order."""
        exploded = self.entries().selectExpr("blob", "inline(findings)")
        rule_structs = (
            struct(*map(lit, (rule.version, rank, rule.kind)))
            for rank, rule in enumerate(rules)
        )
        rule_lookup = array(*rule_structs).cast(
            "array<struct<rule: long, rank: int, kind: string>>"
        )
        enriched = exploded.select(
            "*", inline(F.filter(rule_lookup, lambda r: r["rule"] == col("version")))
        )
        sort_expr = "sort_array(collect_set(struct(start, rank, kind, end)))"
        return aggregate_by_key(
            enriched,
            "blob",
            f"transform({sort_expr}, s -> struct(s.kind, s.start, s.end)) AS spans",
        )

    def _all_entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(
            self.folder.root, recursiveFileLookup=True
        )

    def _entries_near(self, blob_hashes: DataFrame) -> DataFrame:
        """Read the entries in the buckets for ``blob_hashes``, plus all uncompacted entries."""
        if not (dir_name := self.folder.last_match("shelves-*")):
            return self._all_entries()
        (bucket_ids,) = blob_hashes.select(
            collect_set(_bucket_id(int(dir_name.removeprefix("shelves-"))))
        ).first()
        bucketed = self.spark.read.schema(f"{LEDGER_SCHEMA}, shelf BIGINT").parquet(
            self.folder.path(dir_name)
        )
        pruned = bucketed.where(
            f"shelf IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        ).drop("shelf")
        if not self.folder.last_match("scan-*"):
            return pruned
        return pruned.union(
            self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder.path("scan-*"))
        )

    def _unseen(
        self, blobs: DataFrame, versions: Column, materialize: Materializer
    ) -> DataFrame:
        """Return one row per blob that needs scanning, with its ``text`` and pending rule ``versions``."""
        if not self.folder.exists("."):
            return deduplicate_by_key(blobs, "blob").withColumn("versions", versions)
        scanned = aggregate_by_key(
            self.entries(), "blob", "flatten(collect_set(versions)) AS seen"
        )
        missing = array_except(versions, coalesce("seen", array())).alias("versions")
        hashes = (
            blobs.select("blob").distinct()
            if self._addresses is None
            else self._addresses
        )
        pending = materialize(
            hashes.join(scanned, "blob", "left")
            .select("blob", missing)
            .where("size(versions) > 0")
        )
        return deduplicate_by_key(_prefilter_by_blob_hash(blobs, pending), "blob").join(
            pending, "blob"
        )


def find_secrets(
    history: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger at ``ledger_path`` from the ``text`` column and join its findings back to ``history``.

    Each row is one version of one file. Other columns, such as a path, commit or id, pass through.
    Adds ``blob_id``, ``secret_spans`` (kind, start and exclusive end in code points, sorted by start
    and then rule order) and ``redacted_text``, overwriting existing columns with those names.

    Texts are deduplicated map-side before being shuffled for scanning. Spark can split skewed partitions in
    the final join, which only shuffles texts if they are selected. Requires at least one rule.

    Null text maps to the empty blob, has no spans and stays null. Long texts are scanned in full. Duplicate rows
    each get a result, and nulls or ties in other columns have no effect. Empty input produces empty output.
    """
    ledger = BlobLedger(history.sparkSession, ledger_path).for_only(history)
    ledger.scan(history, rules)
    hash_col = unused_column_name(history)
    hashed = history.select("*", _content_hash().alias(hash_col))
    findings_col = unused_column_name(hashed)
    # Findings grow with the history, so they are never broadcast. Null-safe equality forces a separate
    # shuffle for them, without which Spark would not split the skewed partition of a hot blob.
    findings = (
        ledger.findings(rules).select(struct("*").alias(findings_col)).hint("merge")
    )
    joined = hashed.join(
        findings, col(hash_col).eqNullSafe(col(findings_col)["blob"]), "left"
    )
    spans = coalesce(col(findings_col)["spans"], array())
    output_columns = {
        "blob_id": lower(F.hex(hash_col)),
        "secret_spans": spans,
        "redacted_text": redact(col("text").cast("string"), spans),
    }
    return joined.withColumns(output_columns).drop(hash_col, findings_col)


def _prefilter_by_blob_hash(df: DataFrame, blob_hashes: DataFrame) -> DataFrame:
    """Semi-join to ``blob_hashes`` if it is small enough to broadcast. Otherwise a later join drops unmatched rows."""
    if blob_hashes.count() > _MAX_FILTER_HASHES:
        return df
    return df.join(broadcast(blob_hashes.select("blob")), "blob", "semi")


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("blob"), lit(num_buckets))


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty("text"), 256))
