"""Store token ids as fixed-length sequences in Arrow stream files for zero-copy random access.

A dataset is a folder with ``shards/*.arrows`` and a Parquet table ``manifest`` that defines the shard
order. Each record batch in a shard holds sequences with these columns:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a shard;
- ``documents``: ``doc_id``, ``offset`` and ``n_tokens`` of the documents that start in the sequence.

Documents can span sequence boundaries. The stream format has no footer, so the manifest stores the
byte offset of every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, lit

from crewmap.llm.columns import select_key_and_text
from crewmap.llm.tasks import (
    arrow_schema,
    resolve_uri,
    locate,
    map_partitions,
    split_batch,
)
from crewmap.llm.tokenizer import Vocabulary, worker_encoder
from crewmap.llm.words import lengths_to_offsets
from crewmap.llm.workspace import workspace
from crewmap.session import get_shuffle_partitions
from crewmap.storage.files import Folder

SHARDS_SCHEMA = (
    "shard INT, file STRING, n_documents BIGINT, n_tokens BIGINT, n_sequences BIGINT,"
    " batch_rows INT, batch_offsets ARRAY<BIGINT>"
)
MANIFEST_SCHEMA = f"{SHARDS_SCHEMA}, first_token BIGINT, first_sequence BIGINT"
DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

_ENCODE_BYTES = 6 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    length: int = 2048,
    batch_rows: int = 256,
) -> DataFrame:
    """Tokenize documents into a new dataset in ascending ``doc_id`` order and return its manifest.

    Documents are range-partitioned by id, with one file per partition. Each task attempt writes to a
    unique file name and the manifest lists only completed files, so executor loss cannot corrupt the dataset.
    A ``folder`` without a scheme resolves against the session's default file system, like any Spark path.

    Null or empty text encodes to just the end-of-document id, and long text spans as many sequences as needed.
    Every row is written, including duplicates. Rows with the same id are ordered by a hash of their text,
    null ids sort last, and other columns are ignored. Empty input yields an empty manifest.
    """
    spark = docs.sparkSession
    folder = resolve_uri(spark, folder)
    require_no_dataset(spark, folder)
    sort_keys = [asc_nulls_last("doc_id"), "text_key"]
    sorted_docs = (
        select_key_and_text(docs)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shard,
        folder,
        vocabulary,
        length,
        batch_rows,
        arrow_schema(SHARDS_SCHEMA),
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with workspace(spark) as materializer:
        materializer(
            map_partitions(sorted_docs, write_partition, SHARDS_SCHEMA)
        ).select(
            "*",
            coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)).alias(
                "first_token"
            ),
            coalesce(F.sum("n_sequences").over(preceding_shards), lit(0)).alias(
                "first_sequence"
            ),
        ).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def require_no_dataset(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder already contains a committed dataset."""
    if Folder(spark, folder).exists("manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a dataset.")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's manifest, which has one row per shard."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's documents, with ``ids`` encoded as little-endian uint32.

    ``start`` is the document's token offset in the dataset, excluding padding.
    """
    folder = resolve_uri(spark, folder)
    shards = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "shard"
    )
    return map_partitions(
        shards,
        partial(_read_shards, folder, arrow_schema(DOCUMENTS_SCHEMA)),
        DOCUMENTS_SCHEMA,
    )


class TokenSequences:
    """Random-access dataset reader for training. ``sequences[i]`` returns a single-row record batch.

    Does not require Spark. On a local or mounted disk, the row's buffers point into the memory-mapped file.
    """

    def __init__(self, folder: str) -> None:
        self._files, self._folder = locate(folder)
        manifest = pq.read_table(f"{self._folder}/manifest", filesystem=self._files)
        self._shards = manifest.sort_by("shard").combine_chunks()
        self._firsts = lengths_to_offsets(self._shards["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> pa.RecordBatch:
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_index = np.searchsorted(self._firsts, index, "right") - 1
        batch_index, row_index = divmod(
            index - self._firsts[shard_index],
            self._shards["batch_rows"][shard_index].as_py(),
        )
        with self._files.open_input_file(
            f"{self._folder}/{self._shards['file'][shard_index]}"
        ) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(self._shards["batch_offsets"][shard_index][batch_index].as_py())
            return pa.ipc.read_record_batch(pa.ipc.read_message(source), schema).slice(
                row_index, 1
            )


class _SequencePacker:
    """Packs documents into record batches of fixed-length sequences, buffering only the incomplete batch."""

    def __init__(self, id_type: np.dtype, length: int, batch_rows: int) -> None:
        self._length = length
        self._batch_tokens = length * batch_rows
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._borders = np.zeros(1, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        self._ids = np.concatenate([self._ids, token_ids])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._borders = np.concatenate(
            [self._borders, self._borders[-1] + np.cumsum(token_counts)]
        )
        while len(self._ids) >= self._batch_tokens:
            yield self._take(self._batch_tokens)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, num_tokens: int) -> pa.RecordBatch:
        token_ids = np.pad(self._ids[:num_tokens], (0, -num_tokens % self._length))
        mask = np.arange(len(token_ids)) < num_tokens
        num_started_docs = np.searchsorted(self._borders[:-1], num_tokens)
        starts = self._borders[:num_started_docs]
        token_counts = np.diff(self._borders[: num_started_docs + 1])
        documents = pa.StructArray.from_arrays(
            [self._doc_ids[:num_started_docs], starts % self._length, token_counts],
            ["doc_id", "offset", "n_tokens"],
        )
        list_offsets = np.searchsorted(
            starts, np.arange(0, len(token_ids) + 1, self._length)
        )
        self._ids, self._doc_ids = (
            self._ids[num_tokens:],
            self._doc_ids[num_started_docs:],
        )
        self._borders = self._borders[num_started_docs:] - num_tokens
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(token_ids, self._length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(mask, self._length),
                "documents": pa.ListArray.from_arrays(list_offsets, documents),
            }
        )


def _pack_documents(
    docs: Iterator[pa.RecordBatch], vocabulary: Vocabulary, length: int, batch_rows: int
) -> Iterator:
    encoder = worker_encoder(vocabulary)
    packer = _SequencePacker(encoder.id_type, length, batch_rows)
    for batch in docs:
        for chunk in split_batch(batch, _ENCODE_BYTES):
            yield from packer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
    yield from packer.finish()


def _write_shard(
    folder: str,
    vocabulary: Vocabulary,
    length: int,
    batch_rows: int,
    schema: pa.Schema,
    docs: Iterator,
) -> Iterator[pa.RecordBatch]:
    batches = _pack_documents(docs, vocabulary, length, batch_rows)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard_path = f"shards/{partition_id:07d}-{uuid.uuid4().hex}.arrows"
    shard = dict(
        shard=partition_id,
        file=shard_path,
        n_documents=0,
        n_tokens=0,
        n_sequences=0,
        batch_rows=batch_rows,
    )
    offsets = [first_batch.schema.serialize().size]
    filesystem, root = locate(folder)
    filesystem.create_dir(f"{root}/shards")
    with filesystem.open_output_stream(
        f"{root}/{shard_path}"
    ) as sink, pa.ipc.new_stream(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            offsets.append(sink.tell())
            shard["n_documents"] += len(batch["documents"].values)
            shard["n_tokens"] += batch["attention_mask"].values.true_count
            shard["n_sequences"] += len(batch)
    yield pa.RecordBatch.from_pylist([{**shard, "batch_offsets": offsets[:-1]}], schema)


def _read_shards(
    folder: str, schema: pa.Schema, manifest: Iterator
) -> Iterator[pa.RecordBatch]:
    filesystem, root = locate(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with filesystem.open_input_file(f"{root}/{shard['file']}") as source:
            yield from _unpack_documents(
                pa.ipc.open_stream(source), shard["first_token"], schema
            )


def _unpack_documents(
    batches: Iterator[pa.RecordBatch], start: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from packed sequences, emitting each once its last token has been read."""
    token_ids, pending_docs = np.empty(0, "<u4"), None
    for batch in batches:
        unpadded = batch["input_ids"].values.filter(batch["attention_mask"].values)
        token_ids = np.concatenate([token_ids, unpadded.to_numpy()], dtype="<u4")
        started_docs = batch["documents"].values
        pending_docs = (
            started_docs
            if pending_docs is None
            else pa.concat_arrays([pending_docs, started_docs])
        )
        offsets = lengths_to_offsets(pending_docs.field("n_tokens").to_numpy())
        offsets = offsets[offsets <= len(token_ids)]
        num_complete = len(offsets) - 1
        buffers = [
            None,
            pa.py_buffer(offsets * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        token_bytes = pa.Array.from_buffers(pa.large_binary(), num_complete, buffers)
        columns = [
            pending_docs.field("doc_id")[:num_complete],
            start + offsets[:-1],
            np.diff(offsets),
            token_bytes,
        ]
        yield pa.record_batch(columns, schema=schema)
        token_ids = token_ids[offsets[-1] :]
        pending_docs = pending_docs[num_complete:]
        start = start + offsets[-1]
