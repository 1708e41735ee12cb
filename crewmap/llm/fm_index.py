"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from crewmap.llm.suffixes import build_suffix_array
from crewmap.llm.words import lengths_to_offsets

_ONE = np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
            == _ONE
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position and bit value to its index after a stable partition that puts zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree stored level by level (a wavelet matrix), least significant bit first.

    This order sorts the leaves by symbol, so a traversal ends at the symbol's rank plus the number
    of smaller symbols. That is the LF mapping required by backward search.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(
                positions, bits[positions] if symbols is None else symbols >> level & 1
            )
        return positions


class FMIndex:
    """A phrase index over a sequence of positive symbols, backed by a sampled suffix array."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 16
    ) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run backward search on slices of ``symbols`` and return each one's half-open suffix array range."""
        ranges = np.tile([[0], [self._size]], len(starts))
        active, num_matched = np.flatnonzero(lengths), 0
        while len(active):
            num_matched += 1
            prev_symbols = symbols[starts[active] + lengths[active] - num_matched]
            ranges[:, active] = self._transform.sorted_rank(
                ranges[:, active], prev_symbols
            )
            active = active[
                (ranges[0, active] < ranges[1, active])
                & (lengths[active] > num_matched)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
