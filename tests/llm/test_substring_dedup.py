import random

import pytest

from crewmap.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    remove_spans,
    make_documents_df,
    edge_case_documents,
    generate_words,
    join_with_random_whitespace,
    split_words,
)
from tests.support import collect_rows


def reference_substring_dedup(rows, width=50):
    """Return the words retained after substring deduplication, keyed by (doc_id, text)."""

    def extract_ngrams(text):
        words = split_words(text)
        return [
            " ".join(words[offset : offset + width])
            for offset in range(len(words) - width + 1)
        ]

    first_doc_by_ngram, retained_words = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        removed_offsets = set()
        for offset, ngram in enumerate(
            extract_ngrams(text) if doc_id is not None else []
        ):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed_offsets.update(range(offset, offset + width))
        retained_words[doc_id, text] = [
            word
            for offset, word in enumerate(split_words(text))
            if offset not in removed_offsets
        ]
    return retained_words


def assert_matches_reference(spark, rows, width, **options):
    docs = make_documents_df(spark, rows, "n_words", "references")
    actual = collect_rows(remove_repeated_passages(docs, width, **options))
    retained_words = reference_substring_dedup(rows, width)
    assert len(actual) == len(rows) and any(
        0 < row["n_removed"] < row["n_words"] for row in actual
    )
    for row in actual:
        expected = retained_words[row["doc_id"], row["text"]]
        assert split_words(row["clean_text"]) == expected
        assert row["clean_text"] == remove_spans(row["text"], row["removed_spans"])
        assert (
            row["n_words"]
            == len(split_words(row["text"]))
            == row["n_removed"] + len(expected)
        )


def test_removes_duplicate_passages_from_all_but_first_document(spark):
    rng = random.Random(9)
    sources = [
        generate_words(f"source {source_index}", 400) for source_index in range(12)
    ]
    rows = edge_case_documents()
    for doc_id in rng.sample(range(1000), 90):
        words = sources[0][:60] if doc_id % 3 == 0 else []
        for passage_index in range(rng.randint(1, 3)):
            start = rng.randrange(200)
            length = rng.choice([30, 49, 50, 51, 200])
            words += rng.choice(sources)[start : start + length] + generate_words(
                f"{doc_id} {passage_index}", doc_id % 2 * 9
            )
        rows.append((doc_id, join_with_random_whitespace(words, doc_id)))
    assert_matches_reference(
        spark,
        [
            *rows,
            (2000, join_with_random_whitespace(generate_words("only itself", 70) * 3)),
        ],
        50,
    )


@pytest.mark.parametrize(
    ("width", "block_words", "few_runs"), [(2, 1, 4), (9, 5, 0), (12, 16, 10**6)]
)
def test_index_parameters_do_not_affect_results_on_repetitive_text(
    spark, width, block_words, few_runs
):
    rng = random.Random(width)
    vocabulary = ["a", "A"] if width > 2 else generate_words(0, 30)
    rows = [
        (
            i // 2,
            join_with_random_whitespace(
                rng.choices(vocabulary, k=rng.randint(0, 60)), i
            ),
        )
        for i in range(50)
    ]
    rows += [(70, "a " * 300), (71, "a " * 200)]
    assert_matches_reference(
        spark, rows, width, block_words=block_words, few_runs=few_runs
    )


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_passages(make_documents_df(spark, [])).collect()
