import random

import pytest

from crewmap.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import assert_rows, make_documents_df, edge_case_documents
from tests.support import values


def reference_line_dedup(rows, width):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted(
        {row for row in rows if row[0] is not None}, key=lambda row: row[0]
    ):
        lines = (text or "").split("\n")
        stripped = (line.strip(" \t\v\f\r") for line in lines)
        non_blank_lines = [
            (line_number, content)
            for line_number, content in enumerate(stripped)
            if content
        ]
        removed_by_doc[doc_id, text] = removed = set()
        for start in range(len(non_blank_lines) - width + 1):
            line_numbers, window = zip(*non_blank_lines[start : start + width])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
    for doc_id, text in rows:
        lines, removed = text.split("\n") if text else [], removed_by_doc.get(
            (doc_id, text), ()
        )
        clean_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, len(lines), len(removed), None if text is None else clean_text


@pytest.mark.parametrize("width", [1, 3])
def test_line_dedup_matches_sequential_reference(spark, width):
    rng = random.Random(width)
    lines = ["", "  ", "menu", " menu\r", "Menu", "cookies é", "footer", "a", "b"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    rows += edge_case_documents()
    cleaned_df = remove_repeated_lines(
        make_documents_df(spark, rows, "N_LINES", "end"), width
    )
    assert_rows(
        cleaned_df,
        ["doc_id", "n_lines", "n_removed_lines", "clean_text"],
        reference_line_dedup(rows, width),
    )
    assert set(values(cleaned_df, "end")) == {"extra"}


def test_merges_overlapping_windows_and_keeps_duplicates_shorter_than_window(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "own\na\n\nb\nc\nd\nmine\nb\nc\nd"),
        (3, "a\nb\nother"),
    ]
    cleaned_df = remove_repeated_lines(make_documents_df(spark, rows)).orderBy("doc_id")
    assert values(cleaned_df, "clean_text", "removed_lines") == [
        ("a\nb\nc\nd", []),
        ("own\nmine", [{"start": 1, "end": 6}, {"start": 7, "end": 10}]),
        ("a\nb\nother", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_lines(make_documents_df(spark, [])).collect()
