"""Prefilter rows against a key set of any size without a shuffle, using only DataFrame operations.

The key set is stored as a blocked Bloom filter: each key's hash selects one 64-bit word and sets
three bits in it. The filter has at most `BITMAP_WORDS` words, so it can always be broadcast. There
are no false negatives. The false positive rate is about 1 in 500 at two million keys and 1 in 17 at
ten million, so an exact check must follow.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.sqltext import exprs
from landfall.operators.snapshots import checkpoint

BITMAP_WORDS = 2**20

_BITS_PER_KEY = 3
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class Bitmap:
    """A blocked Bloom filter, stored as its non-zero words and a membership join condition."""

    words: DataFrame
    passes: Column

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_hash: str, num_words: int = BITMAP_WORDS
    ) -> "Bitmap":
        """Build a filter. `key_hash` is SQL for a 64-bit hash, valid on both build and probe sides."""
        *bit_shifts, word_shift = (
            n * _BIT_INDEX_WIDTH for n in range(_BITS_PER_KEY + 1)
        )
        word_index = f"pmod(shiftright({key_hash}, {word_shift}), {num_words})"
        bit_masks = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in bit_shifts
        )
        mask = f"({' | '.join(bit_masks)})"
        words_df = keys_df.groupBy(*exprs(f"{word_index} AS bitmap_word")).agg(
            *exprs(f"bit_or({mask}) AS bitmap_bits")
        )
        join_condition = F.expr(
            f"bitmap_word = {word_index} AND {mask} & ~bitmap_bits = 0"
        )
        return cls(F.broadcast(checkpoint(words_df)), join_condition)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, plus false positives. A null hash never matches."""
        return df.join(self.words, self.passes, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passing`: rows whose key is definitely not in the set."""
        return df.join(self.words, self.passes, "left_anti")
