"""Suffix array construction for integer sequences."""

from __future__ import annotations

import numpy as np

from crewmap.llm.words import differs_from_previous


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of non-negative symbols. A suffix that is a prefix of another sorts first.

    Uses prefix doubling. The initial sort key packs as many symbols as fit into one integer, and each
    later pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.zeros(size + prefix_length, np.int64)
    padded[:size] = symbols
    padded[:size] += 1
    keys = padded[:size]
    for shift in range(1, prefix_length):
        keys = keys << bits_per_symbol | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        sort_order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[sort_order]
        is_group_start = differs_from_previous(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start) + 1
        is_tied = ~is_group_start
        is_tied[:-1] |= ~is_group_start[1:]
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array
