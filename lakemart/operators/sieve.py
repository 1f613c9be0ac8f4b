"""Bloom filter pre-filtering for joins against a key set that is too large to broadcast.

Rows that cannot match are identified during the scan, so only the remaining candidates are shuffled
for the exact join. A :class:`Sieve` is a Bloom filter stored as a table of 64-bit words. It has no
false negatives, so it affects the cost of a join but not its result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lakemart.functions.columns import quoted
from lakemart.sources.scratch import Scratch

# These settings give a false positive rate of about 2%.
_BLOOM_KEYS_PER_WORD = 6
_BLOOM_BITS_SET_PER_KEY = 4

# Caps the broadcast size. Beyond this capacity, the false positive rate increases.
_BLOOM_MAX_WORDS = 1 << 21

_WORD_COL = "_word"
_BITS_COL = "_bits"
_PASSES_COL = "_passes"


@dataclass(frozen=True)
class Sieve:
    """A null-safe Bloom filter that matches every row whose key is in ``keys``."""

    keys: DataFrame
    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, scratch: Scratch) -> "Sieve":
        """Build a filter on all columns of ``keys_df``. Materialize it first: it is read twice."""
        num_words = min(keys_df.count() // _BLOOM_KEYS_PER_WORD + 1, _BLOOM_MAX_WORDS)
        word_index, mask = _bloom_word_and_mask(keys_df.columns, num_words)
        words_df = keys_df.groupBy(word_index.alias(_WORD_COL)).agg(
            bit_or(mask).alias(_BITS_COL)
        )
        return cls(keys_df, scratch.store(words_df), num_words)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """OR the filter result into ``flag_col``. Flag all rows if equal keys may hash differently."""
        key_dtypes = df.select(*map(quoted, self.keys.columns)).dtypes
        if key_dtypes != self.keys.dtypes or any(
            "collate" in dtype for _, dtype in key_dtypes
        ):
            return df.withColumn(flag_col, lit(True))
        word_index, mask = _bloom_word_and_mask(self.keys.columns, self.size)
        joined_df = df.join(broadcast(self.words), word_index == col(_WORD_COL), "left")
        may_match = col(_BITS_COL).bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.withColumn(flag_col, col(flag_col) | may_match).drop(
            _WORD_COL, _BITS_COL
        )


def split_by_bloom_filters(
    df: DataFrame, *bloom_filters: Sieve
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match any Bloom filter and the rest, without a shuffle."""
    flagged_df = df.withColumn(_PASSES_COL, lit(False))
    for bloom_filter in bloom_filters:
        flagged_df = bloom_filter.mark(flagged_df, _PASSES_COL)
    may_match = col(_PASSES_COL)
    return flagged_df.filter(may_match).drop(_PASSES_COL), flagged_df.filter(
        ~may_match
    ).drop(_PASSES_COL)


def _bloom_word_and_mask(
    key_cols: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Each bit position uses six bits of the key's hash."""
    key_hash = xxhash64(*map(quoted, key_cols))
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_BITS_SET_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return pmod(shiftright(key_hash, 6 * _BLOOM_BITS_SET_PER_KEY), num_words), reduce(
        Column.bitwiseOR, bits
    )
