"""Tokenize batches of text into flat arrays for vectorized NumPy processing within tasks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\v\f\r"
NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. Text ``i`` has the words at ``bounds[i]:bounds[i + 1]``.

    ``symbols`` are indices into ``vocabulary``. ``starts`` and ``ends`` are byte offsets into the
    concatenated texts.
    """

    texts: pa.LargeBinaryArray
    symbols: np.ndarray
    vocabulary: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: str = WHITE_SPACE, fold_case: bool = False
    ) -> TokenizedTexts:
        """Tokenize on the given ASCII separators, optionally lowercasing A-Z. Null texts yield no words."""
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        data = b"".join(texts.tolist())
        data = data.lower() if fold_case else data
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())

        in_word = np.frombuffer(
            data.translate(bytes(chr(n) not in separators for n in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1

        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(ends - starts),
                data.translate(None, separators.encode()),
            ),
        )
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *buffers]
        ).dictionary_encode()
        symbols = encoded.indices.to_numpy()
        bounds = np.searchsorted(starts, offsets)
        return cls(texts, symbols, encoded.dictionary, bounds, starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike symbols, hashes are stable across batches."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))[
            self.symbols
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def remove(self, mask: np.ndarray) -> RemovalResult:
        """Merge consecutive masked words into spans and remove those spans from each text."""
        counts = np.bincount(
            self.text_of(np.flatnonzero(mask)), minlength=len(self.texts)
        )
        result = RemovalResult(counts, [[] for _ in counts], [None] * len(counts))
        offsets = lengths_to_offsets(pc.binary_length(self.texts).to_numpy())
        for text_idx in np.flatnonzero(counts):
            first_word, end_word = self.bounds[text_idx : text_idx + 2]
            edges = first_word + np.flatnonzero(
                np.diff(mask[first_word:end_word], prepend=False, append=False)
            )
            byte_offsets = (
                np.stack(
                    [self.starts[edges[::2]], self.ends[edges[1::2] - 1]], 1
                ).ravel()
                - offsets[text_idx]
            )
            data = self.texts[text_idx].as_py()
            segments = [
                data[start:stop].decode()
                for start, stop in pairwise([0, *byte_offsets, len(data)])
            ]
            char_offsets = np.cumsum([len(segment) for segment in segments]).tolist()
            result.spans[text_idx] = list(zip(char_offsets[::2], char_offsets[1::2]))
            result.remainders[text_idx] = "".join(segments[::2])
        return result


@dataclass(frozen=True)
class RemovalResult:
    """Per-text removed word counts, removed spans in code points, and remaining text (None if unchanged)."""

    counts: np.ndarray
    spans: list[list[tuple[int, int]]]
    remainders: list[str | None]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit rolling hash of every window of ``width`` hashes in O(log width) passes."""
    windows, length = hashes, 1
    for bit in bin(width)[3:]:
        windows = (
            windows[:-length] * np.uint64(pow(_HASH_BASE, length, 2**64))
            + windows[length:]
        )
        length *= 2
        if bit == "1":
            windows = windows[:-1] * np.uint64(_HASH_BASE) + hashes[length:]
            length += 1
    return (windows ^ (windows >> np.uint64(32))) * np.uint64(_HASH_BASE)
