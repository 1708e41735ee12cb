import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crewmap.llm.token_files import TokenSequences, read_documents, write_token_files
from crewmap.llm.tokenizer import Encoder, Vocabulary
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_words,
    join_with_random_whitespace,
)
from tests.support import collect_rows

WORD_BPE_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, by_word=True)
BYTE_BPE_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=70_000)
EDGE_CASE_TEXTS = [
    'say ""so"" it\'s',
    "ΟΔΟΣ İ e\u0301 \u0301x J\u030c",
    "a<|endoftext|>b",
    "\u00a0",
    "12 345\x1f6",
]


def reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.path)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@pytest.mark.parametrize("vocabulary", [WORD_BPE_VOCABULARY, BYTE_BPE_VOCABULARY])
def test_documents_and_sequences_round_trip(spark, tmp_path, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            join_with_random_whitespace(generate_words(seed, seed))
            for seed in range(40)
        ),
    ]
    rows = [*edge_case_documents(), *reversed(list(enumerate(texts)))]
    manifest_df = write_token_files(
        make_documents_df(spark, rows, "ids"),
        str(tmp_path),
        vocabulary,
        512,
        batch_rows=3,
    )
    # Simulate a partial shard left by a task attempt whose executor was lost.
    (tmp_path / "shards" / "0000000-unfinished.arrows").write_bytes(b"\xff\xff")

    actual = sorted(
        collect_rows(read_documents(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    token_ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in actual]
    doc_ids = [row["doc_id"] for row in actual]
    encode = reference_encoder(vocabulary)
    expected = [(doc_id, encode(text)) for doc_id, text in rows]
    assert sorted(zip(doc_ids, token_ids), key=repr) == sorted(expected, key=repr)
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row["n_tokens"] for row in actual] == [
        len(doc_tokens) for doc_tokens in token_ids
    ]
    assert [row["start"] for row in actual] == np.cumsum([0, *map(len, token_ids)])[
        :-1
    ].tolist()

    sequences = list(TokenSequences(str(tmp_path)))
    assert manifest_df.count() > 1 and {
        len(row["input_ids"].flatten()) for row in sequences
    } == {512}
    unpadded = [
        row["input_ids"].flatten().filter(row["attention_mask"].flatten())
        for row in sequences
    ]
    assert pa.concat_arrays(unpadded).to_pylist() == sum(token_ids, [])


def test_shards_are_standard_arrow_streams_with_zero_copy_reads(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "a b c"), (2, "d")])
    write_token_files(
        docs.where("doc_id = 1"), str(tmp_path), WORD_BPE_VOCABULARY, length=2
    )
    (shard_path,) = Path(tmp_path, "shards").iterdir()
    table = pa.ipc.open_stream(shard_path.read_bytes()).read_all()
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 2)
    assert table["attention_mask"].to_pylist() == [[True, True]] * 2

    sequences = TokenSequences(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    second_sequence = sequences[1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert second_sequence.to_pylist() == table[1:].to_pylist()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), WORD_BPE_VOCABULARY)


def test_tasks_write_to_spark_resolved_location_when_path_has_no_scheme(
    spark, tmp_path
):
    hadoop = spark._jvm.org.apache.hadoop.fs
    local_fs = hadoop.FileSystem.getLocal(spark._jsc.hadoopConfiguration())
    original_working_dir = local_fs.getWorkingDirectory()
    # Make Spark and the Python workers resolve this path differently, as they would on a cluster.
    relative_path = os.path.relpath(tmp_path / "tokens")
    spark_working_dir = f"{tmp_path}/elsewhere{os.getcwd()}"
    local_fs.setWorkingDirectory(hadoop.Path(f"file:{spark_working_dir}"))
    try:
        write_token_files(
            make_documents_df(spark, [(1, "a b c")]), relative_path, WORD_BPE_VOCABULARY
        )
        assert read_documents(spark, relative_path).first()["n_tokens"] == 4
    finally:
        local_fs.setWorkingDirectory(original_working_dir)
    assert not (tmp_path / "tokens").exists()
    assert (
        len(
            list(
                TokenSequences(os.path.normpath(f"{spark_working_dir}/{relative_path}"))
            )
        )
        == 1
    )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    assert (
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), WORD_BPE_VOCABULARY
        ).count()
        == 0
    )
    assert (
        read_documents(spark, str(tmp_path)).count()
        == len(TokenSequences(str(tmp_path)))
        == 0
    )


def test_word_cache_eviction_does_not_change_token_ids():
    encoder = Encoder(WORD_BPE_VOCABULARY, memo_bytes=500)
    encode = reference_encoder(WORD_BPE_VOCABULARY)
    for seed in (1, 2, 1, 3, 2):
        text = join_with_random_whitespace(generate_words(seed, 200))
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_by_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(Vocabulary(BYTE_BPE_VOCABULARY.path, end_id=1, by_word=True))
