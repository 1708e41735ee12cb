"""Lossless dictionary encoding of integer vectors by subvector."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crewmap.llm.words import differs_from_previous

BLOCKS_TYPE = "ARRAY<STRUCT<width: INT, dictionary: BINARY, codes: BINARY>>"

# Dictionary codes are 16-bit.
MAX_ROWS = 1 << 16

_ENTRY, _CODE = np.dtype("<i4"), np.dtype("<u2")


@dataclass(frozen=True)
class Block:
    """A contiguous range of a shard's dimensions. ``dictionary[codes]`` reconstructs its subvectors."""

    dictionary: np.ndarray
    codes: np.ndarray

    @classmethod
    def encode(cls, subvectors: np.ndarray) -> Block:
        """Dictionary-encode a matrix of at most ``MAX_ROWS`` rows whose values fit in 32 bits."""
        order = np.lexsort(subvectors.T)
        is_first_occurrence = np.logical_or.reduce(
            [differs_from_previous(column) for column in subvectors[order].T]
        )
        codes = np.empty(len(order), _CODE)
        codes[order] = np.cumsum(is_first_occurrence) - 1
        return cls(subvectors[order[is_first_occurrence]], codes)

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared subvector-to-centroid distances, computed once per dictionary entry."""
        entries = self.dictionary
        distance_table = (
            (entries**2).sum(1)[:, None]
            - 2 * entries @ centroids.T
            + (centroids**2).sum(1)
        )
        return distance_table[self.codes]


@dataclass(frozen=True)
class Shard:
    """Vectors split into blocks of dimensions, each with its own dictionary."""

    blocks: list[Block]

    @classmethod
    def encode(cls, vectors: np.ndarray, block_width: int) -> Shard:
        """Encode the rows of a matrix. The last block may be narrower than ``block_width``."""
        starts = range(0, vectors.shape[1], block_width)
        return cls(
            [Block.encode(vectors[:, start : start + block_width]) for start in starts]
        )

    @classmethod
    def load(cls, serialized: pa.ListScalar) -> Shard:
        """Deserialize a shard produced by ``save``."""

        def load_block(fields: pa.StructScalar) -> Block:
            entries = np.frombuffer(fields["dictionary"].as_buffer(), _ENTRY).astype(
                np.int64
            )
            codes = np.frombuffer(fields["codes"].as_buffer(), _CODE)
            return Block(entries.reshape(-1, fields["width"].as_py()), codes)

        return cls([load_block(fields) for fields in serialized.values])

    def save(self) -> list[tuple[int, bytes, bytes]]:
        """Serialize the shard as a ``BLOCKS_TYPE`` value."""
        return [
            (
                block.dictionary.shape[1],
                block.dictionary.astype(_ENTRY).tobytes(),
                block.codes.tobytes(),
            )
            for block in self.blocks
        ]

    def decode(self) -> np.ndarray:
        """Reconstruct the original vectors exactly."""
        return np.hstack([block.dictionary[block.codes] for block in self.blocks])

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector to each centroid by summing per-block distances."""
        total = np.zeros((len(self.blocks[0].codes), len(centroids)), np.int64)
        start = 0
        for block in self.blocks:
            end = start + block.dictionary.shape[1]
            total += block.distances(centroids[:, start:end])
            start = end
        return total
