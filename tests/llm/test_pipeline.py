from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from crewmap.llm.tasks import locate
from crewmap.llm.token_files import TokenSequences
from crewmap.llm.workspace import workspace
from tests.llm.corpus import (
    edge_case_documents,
    generate_words,
    join_with_random_whitespace,
    with_extra_columns,
)
from tests.support import make_df, values

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def write_input(spark, input_dir, rows):
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows), "kept", "size", "n_words"
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = make_df(
        spark,
        "item_id BIGINT, text STRING",
        (1, " ".join(generate_words("item", 30))),
        (None, None),
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    texts = [
        generate_words(0, 200),
        generate_words(1, 200),
        ["buy"] * 200,
        generate_words(0, 195),
        generate_words(4, 100) + generate_words("item", 30),
    ]
    rows = [
        *(
            (doc_id, join_with_random_whitespace(words), "web")
            for doc_id, words in enumerate(texts)
        ),
        *edge_case_documents(),
    ]
    docs = input_df = write_input(spark, tmp_path, rows)
    ids_by_stage = []
    with workspace(spark) as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert docs.schema == input_df.schema
            docs = materialize(stage(spark, docs, str(tmp_path)))
            ids_by_stage.append(sorted(values(docs, "doc_id"), key=str))

    valid_edge_case_ids = [-(2**62), 2**62, 9007, 9009, 9010, 9010, None]
    assert ids_by_stage[0] == sorted([0, 1, 3, 4, 9009, *valid_edge_case_ids], key=str)
    assert ids_by_stage[1] == sorted([0, 1, 4, *valid_edge_case_ids], key=str)
    assert ids_by_stage[2] == sorted([0, 1, *valid_edge_case_ids], key=str)
    assert ids_by_stage[3].count(0) == ids_by_stage[3].count(1) == 2 and set(
        ids_by_stage[3]
    ) == set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.deduplicate, [9005, 9009]),
        (corpus_pipeline.decontaminate, []),
        (corpus_pipeline.mix, [9001, 9002, 9003]),
        (corpus_pipeline.encode, []),
    ],
)
def test_downstream_stages_handle_unfiltered_input(spark, tmp_path, stage, dropped):
    docs = write_input(spark, tmp_path, edge_case_documents())
    input_counts, output_counts = (
        Counter(values(df, "doc_id"))
        for df in (docs, stage(spark, docs, str(tmp_path)))
    )
    assert (
        sorted(filter(None, (input_counts - output_counts).elements())) == dropped
        and output_counts[None]
    )


def test_empty_corpus_writes_empty_dataset_to_configured_output(spark, tmp_path):
    write_input(spark, tmp_path, [])
    spark.conf.set(corpus_pipeline.OUTPUT_SETTING, str(tmp_path / "tokens"))
    try:
        output_df = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.unset(corpus_pipeline.OUTPUT_SETTING)
    assert output_df.count() == len(TokenSequences(str(tmp_path / "tokens"))) == 0


def test_existing_output_raises_before_input_is_read(spark, tmp_path):
    spark.range(0).write.parquet(f"{tmp_path}/tokens/manifest")
    spark.conf.set(corpus_pipeline.OUTPUT_SETTING, f"{tmp_path}/tokens")
    try:
        with pytest.raises(FileExistsError):
            corpus_pipeline.run(spark, f"{tmp_path}/missing")
    finally:
        spark.conf.unset(corpus_pipeline.OUTPUT_SETTING)


def test_workspace_cleans_up_its_own_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize:
        data_file = Path(locate(materialize(spark.range(3)).inputFiles()[0])[1])
        assert data_file.exists()
        raise ZeroDivisionError
    assert not data_file.parents[1].exists() and data_file.parents[2].exists()
