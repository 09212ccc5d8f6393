"""A Bloom filter built from joins and aggregations, used to prune non-matching rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.llm.corpus import unique_column_name

# Cap the filter at this many rows of two longs, regardless of key count, to bound the broadcast size.
MAX_WORDS = 1 << 20
KEYS_PER_WORD, BITS_PER_KEY = 4, 3


class BloomFilter:
    """Blocked Bloom filter on the `key` column of a materialized table. Each key sets three bits of one 64-bit word.

    The false positive rate is about 1% and rises toward 100% beyond four million keys, so an exact join must follow.
    Null is treated as a regular key. The key column must have the same type in all tables.
    """

    def __init__(self, keys: DataFrame, key: str):
        self._key = key
        self._n_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        word_idx, mask = self._place()
        self._words = keys.groupBy(word_idx).agg(F.bit_or(mask))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the filter, plus any false positives. `df` is not shuffled."""
        return self._join(df, "left_semi")

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter: the complement of `possible`."""
        return self._join(df, "left_anti")

    def _place(self) -> tuple[Column, Column]:
        key_hash = F.xxhash64(self._key)
        bit_positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ]
        word_idx = F.pmod(
            F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(self._n_words)
        )
        return word_idx, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        (word_idx, mask), column_names = self._place(), (
            unique_column_name(df, "word"),
            unique_column_name(df, "bits"),
        )
        filter_word_idx, filter_bits = map(F.col, column_names)
        join_condition = (word_idx == filter_word_idx) & (
            filter_bits.bitwiseAND(mask) == mask
        )
        return df.join(
            F.broadcast(self._words.toDF(*column_names)), join_condition, how
        )
