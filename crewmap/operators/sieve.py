"""Bloom filter for pruning rows that cannot match a set of keys before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from crewmap.operators.keyed import aggregate_by_key
from crewmap.session import materialize

# Upper bound on the number of broadcast rows, regardless of the number of keys.
MOST_WORDS = 1 << 18


@dataclass(frozen=True)
class BloomFilter:
    """Splits rows into possible matches and definite non-matches. Create with ``BloomFilter.of``.

    Each key sets two bits in a table of 64-bit words. More keys only raise the false positive rate, and
    all rows with the same key get the same result. Null is treated as a regular key.
    """

    words: DataFrame
    fits: str

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter for rows whose key columns have the same names and types as in ``keys_df``."""
        key_hash = f"xxhash64({', '.join(keys_df.columns)})"
        word_index = f"pmod(shiftright({key_hash}, 12), {MOST_WORDS})"
        bitmask = " | ".join(
            f"shiftleft(1L, INT(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6)
        )
        masks_df = keys_df.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits")
        words_df = aggregate_by_key(masks_df, "_word", "bit_or(_bits) AS _bits")
        return cls(words_df, f"_word = {word_index} AND (~_bits & ({bitmask})) = 0")

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter for reuse across steps."""
        return replace(self, words=materialize(self.words))

    def caught(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return df.join(broadcast(self.words), expr(self.fits), "semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows that cannot match, the exact complement of ``caught``."""
        return df.join(broadcast(self.words), expr(self.fits), "anti")
