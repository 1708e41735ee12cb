"""Test the array helpers and indexes against plain Python implementations on generated input."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crewmap.llm.fm_index import FMIndex
from crewmap.llm.relative_lz import ReferenceIndex
from crewmap.llm.suffixes import build_suffix_array
from crewmap.llm.tasks import locate, split_batch
from crewmap.llm.words import TokenizedTexts, lengths_to_offsets, window_hashes

hypothesis_settings = settings(
    database=None, deadline=None, derandomize=True, max_examples=200
)


def symbols(max_size, least=0):
    return st.lists(st.integers(1, 3), min_size=least, max_size=max_size)


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("aB é𝔁\n\x00", max_size=12), max_size=6), st.booleans()
)
def test_tokens_do_not_cross_text_boundaries(texts, fold_case):
    tokenized = TokenizedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], fold_case=fold_case
    )
    tokens = [
        token.decode()
        for token in tokenized.vocabulary.take(tokenized.symbols).to_pylist()
    ]
    for text, start, end in zip(texts, tokenized.bounds, tokenized.bounds[1:]):
        assert tokens[start:end] == re.findall(
            r"[^ \n]+", (text or "").replace("B", "Bb"[fold_case])
        )


@hypothesis_settings
@given(symbols(40), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(text, width):
    hashes = window_hashes(
        np.random.PCG64(1).random_raw(4)[np.array(text, int)], width
    ).tolist()
    windows = [
        tuple(text[start : start + width]) for start in range(len(text) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@hypothesis_settings
@given(symbols(12), st.integers(1, 20), st.sampled_from([1, 2**29]))
def test_suffix_array_is_sorted_for_periodic_text(period, repeats, scale):
    text = [(symbol - 1) * scale for symbol in period] * repeats
    assert build_suffix_array(np.array(text, int)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@hypothesis_settings
@given(symbols(200), symbols(5, least=1), st.integers(1, 20))
def test_fm_index_locates_every_occurrence(text, phrase, sample_rate):
    index = FMIndex(np.array(text, int), 4, sample_rate)
    (start,), (end,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, end))) == expected


@hypothesis_settings
@given(
    st.lists(symbols(30, least=4), min_size=1, max_size=4),
    symbols(60, least=10),
    st.integers(2, 6),
)
def test_duplicate_spans_cover_exactly_the_shared_windows(blocks, text, width):
    reference = ReferenceIndex(
        np.concatenate(blocks), lengths_to_offsets([len(block) for block in blocks])
    )
    actual = {
        pos
        for span in reference.duplicate_spans(np.array(text), width)
        for pos in range(*span)
    }
    reference_windows = {
        tuple(block[pos : pos + width])
        for block in blocks
        for pos in range(len(block) - width + 1)
    }
    starts = [
        pos
        for pos in range(len(text))
        if tuple(text[pos : pos + width]) in reference_windows
    ]
    assert actual == {pos + offset for pos in starts for offset in range(width)}


def test_finds_window_spanning_greedy_factor_boundary():
    reference = ReferenceIndex(np.array([9, 1, 2, 1, 2, 3, 4]), np.array([0, 3, 7]))
    text = np.array([9, 1, 2, 3, 4])
    assert list(reference.factors(text)) == [(0, 3), (3, 5)]
    assert list(reference.duplicate_spans(text, 4)) == [(1, 5)]


def test_split_batch_keeps_rows_intact():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "", "de", "fgh"]})
    parts = list(split_batch(batch, 5))
    assert len(parts) > 2 and pa.concat_batches(parts) == batch
    assert not list(split_batch(batch[:0], 5))
    nested = pa.record_batch({"blocks": [["x" * 100] * 3, ["y" * 100] * 3, None]})
    assert [len(part) for part in split_batch(nested, 200)] == [1, 2]


def test_locate_resolves_local_paths_and_file_uris():
    assert {locate(uri)[1] for uri in ("/a/b:c", "file:/a/b:c", "file:///a/b:c")} == {
        "/a/b:c"
    }
