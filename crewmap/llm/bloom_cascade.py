"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter encodes the member keys, the second the first's false positives within a known universe,
the third the member keys that are false positives of the second, and so on until none remain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    split,
    xxhash64,
)

from crewmap.llm.workspace import Materializer
from crewmap.operators.keyed import anti_join

_MIN_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a bitmap of 64-bit words. Each probe halves the false positive rate."""

    words: list[int]
    probes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, num_probes: int, seed: int
    ) -> BloomFilter:
        """Build a filter from ``num_keys`` rows of ``key``. Only the final bitmap is collected to the driver."""
        bloom_filter = cls(
            [0] * math.ceil(num_keys * num_probes / math.log(2) / 64), num_probes, seed
        )
        word_index, bit_index = bloom_filter._place(col("key"), col("probe"))
        key_probes = keys.select(
            "key", explode(bloom_filter._probe_numbers()).alias("probe")
        )
        masks = call_function("shiftleft", lit(1).cast("long"), bit_index)
        for index, bits in key_probes.groupBy(word_index).agg(bit_or(masks)).collect():
            bloom_filter.words[index] = bits
        return bloom_filter

    def might_hold(self, key: Column) -> Column:
        """Test whether a key may be in the filter. False positives are possible; false negatives are not."""
        # The optimizer constant-folds this into one array; a list of literals would add one plan node per word.
        bitmap = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(probe: Column) -> Column:
            word_index, bit_index = self._place(key, probe)
            return getbit(get(bitmap, word_index), bit_index) == 1

        return forall(self._probe_numbers(), is_set)

    def _probe_numbers(self) -> Column:
        return sequence(lit(1), lit(self.probes))

    def _place(self, key: Column, probe: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(lit(self.seed), probe, key)
        word_index = pmod(key_hash, lit(len(self.words)))
        bit_index = shiftrightunsigned(key_hash, 58)
        return word_index.cast("int"), bit_index.cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in the universe it was built from."""

    levels: list[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, materialize: Materializer
    ) -> BloomCascade:
        """Build from two DataFrames of non-null ``key``. The universe may contain duplicates and member keys.

        The first level yields about as many false positives as there are members, and later levels shrink
        geometrically. The total size is therefore at most about ten bytes per member, for any universe.
        """
        num_keys = members.count()
        if not num_keys:
            return cls([])
        num_probes = max((universe.count() // num_keys).bit_length(), _MIN_PROBES)
        levels = [BloomFilter.build(members, num_keys, num_probes, seed=0)]
        candidates = universe.where(levels[0].might_hold(col("key"))).distinct()
        false_positives = materialize(anti_join(candidates, members, "key"))
        excluded = members
        while num_keys := false_positives.count():
            levels.append(
                BloomFilter.build(
                    false_positives, num_keys, _MIN_PROBES, seed=len(levels)
                )
            )
            false_positives, excluded = (
                materialize(excluded.where(levels[-1].might_hold(col("key")))),
                false_positives,
            )
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Test membership of a key from the universe. Each level encodes the previous level's false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_hold(key) & ~is_member
        return is_member
