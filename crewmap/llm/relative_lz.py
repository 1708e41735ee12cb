"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of words against reference blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from crewmap.llm.suffixes import build_suffix_array

# Big-endian encoding makes bytewise comparison match numeric order.
_SYMBOL_DTYPE = np.dtype(">u4")


class ReferenceIndex:
    """A single suffix array over blocks of symbols. Matches never cross block boundaries."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Build the index, where block ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``."""
        delimited = np.insert(
            symbols[bounds[0] : bounds[-1]] + 1, bounds[1:] - bounds[0], 0
        )
        self._content = delimited.astype(_SYMBOL_DTYPE).tobytes()
        self._suffixes = (
            build_suffix_array(delimited) * _SYMBOL_DTYPE.itemsize
        ).tolist()
        self._longest_block = int(np.diff(bounds).max())

    def factors(self, symbols: np.ndarray) -> Iterator[tuple[int, int]]:
        """Greedily factorize ``symbols`` into longest reference matches, yielding ``(start, end)`` for each.

        A symbol missing from the reference yields an empty factor.
        """
        encoded, start = _encode_symbols(symbols), 0
        while start < len(symbols):
            length = self._match(encoded, start, self._longest_block)
            yield start, start + length
            start += max(length, 1)

    def duplicate_spans(
        self, symbols: np.ndarray, width: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that together cover exactly the windows of ``width`` symbols found in the reference.

        Most spans are long factors, but a greedy factor boundary can split a matching window. The next
        factor then extends at least to that window's end, so only a few windows per boundary need checking.
        """
        encoded, prev_start = _encode_symbols(symbols), 0
        for start, end in self.factors(symbols):
            if end - start >= width:
                yield start, end
            if min(start - prev_start, end - start) < width:
                for window_start in range(
                    max(prev_start, start - width) + 1, min(start, end - width + 1)
                ):
                    if self._match(encoded, window_start, width) == width:
                        yield window_start, window_start + width
            prev_start = start

    def _match(self, encoded: bytes, start: int, max_length: int) -> int:
        """Return the length of the longest reference match at ``start``, capped at ``max_length`` symbols."""
        query = encoded[
            start
            * _SYMBOL_DTYPE.itemsize : (start + max_length)
            * _SYMBOL_DTYPE.itemsize
        ]
        content, size = self._content, len(query)
        insertion_point = bisect_left(
            self._suffixes, query, key=lambda suffix: content[suffix : suffix + size]
        )
        neighbours = self._suffixes[max(insertion_point - 1, 0) : insertion_point + 1]
        matched_bytes = max(
            _common_prefix_length(query, content[suffix : suffix + size])
            for suffix in neighbours
        )
        return matched_bytes // _SYMBOL_DTYPE.itemsize


def _encode_symbols(symbols: np.ndarray) -> bytes:
    return (symbols + 1).astype(_SYMBOL_DTYPE).tobytes()


def _common_prefix_length(query: bytes, candidate: bytes) -> int:
    """Return the common prefix length in bytes. ``candidate`` must not be longer than ``query``."""
    difference = int.from_bytes(query[: len(candidate)]) ^ int.from_bytes(candidate)
    return len(candidate) - (difference.bit_length() + 7) // 8
