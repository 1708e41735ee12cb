"""Look up a micro-batch's input files in a file stream's checkpoint."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession

from crewmap.storage.files import Folder

# In an offset log file, the format version and the batch metadata precede the source offsets.
_HEADER_LINES = 2


def list_batch_files(
    spark: SparkSession, checkpoint_path: str, source_index: int, batch_id: int
) -> Iterator[str]:
    """Yield the URIs of the files that a source discovered for a batch, including empty files."""
    checkpoint = Folder(spark, checkpoint_path)
    for log_offset in range(
        _read_source_offset(checkpoint, source_index, batch_id - 1) + 1,
        _read_source_offset(checkpoint, source_index, batch_id) + 1,
    ):
        log_file = f"sources/{source_index}/{log_offset}"
        if checkpoint.exists(log_file):
            yield from (
                json.loads(line)["path"]
                for line in checkpoint.read_text(log_file).split("\n")[1:]
            )
        else:
            # Periodic compaction merges in all earlier entries, so use Spark to filter to this offset.
            entries_df = spark.read.schema("path STRING, batchId BIGINT").json(
                checkpoint.path(f"{log_file}.compact")
            )
            yield from (
                row.path
                for row in entries_df.where(f"batchId = {log_offset}").collect()
            )


def _read_source_offset(checkpoint: Folder, source_index: int, batch_id: int) -> int:
    """Return a source's end log offset for a batch, or -1 if it has no offset yet."""
    line = (
        checkpoint.read_text(f"offsets/{batch_id}").splitlines()[
            _HEADER_LINES + source_index
        ]
        if batch_id >= 0
        else "-"
    )
    return -1 if line == "-" else json.loads(line)["logOffset"]
