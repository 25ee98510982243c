"""A distributed Bloom filter stored as a table, so it can be built and probed without collecting it on one node.

The filter is split into blocks of 256 bits, one per row. A key sets eight bits of a single block
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from cardloom.operators.joins import keyed_join

# A block takes 40 bytes including its index: 2.5 bytes per key, for a false positive rate of about 0.15%.
KEYS_PER_BLOCK = 16
WORDS = ("word_0", "word_1", "word_2", "word_3")

_HALF_WORD_BITS = 32


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from the non-null values of the integer column ``key``."""
    keys = df.select(key).dropna()
    block_count = keys.count() // KEYS_PER_BLOCK + 1
    return (
        keys.groupBy(_block_index(key, block_count).alias("block"))
        .agg(*(bit_or(_word_mask(key, word)).alias(word) for word in WORDS))
        .withColumn("block_count", lit(block_count).cast("bigint"))
    )


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true for keys in ``bloom_filter`` and occasional false positives, false for null keys."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return df.withColumn(flag_col, lit(False))
    joined = keyed_join(
        df.withColumn("block", _block_index(key, first_block.block_count)),
        bloom_filter,
        "block",
    )
    bits_set = [
        col(word).bitwiseAND(_word_mask(key, word)) == _word_mask(key, word)
        for word in WORDS
    ]
    return joined.select(
        *df.columns,
        reduce(lambda a, b: a & b, bits_set).eqNullSafe(True).alias(flag_col),
    )


def _block_index(key: str, block_count: int) -> Column:
    value = col(key).cast("bigint")
    return when(value.isNotNull(), pmod(xxhash64(value), lit(block_count)))


def _word_mask(key: str, word: str) -> Column:
    """Return the key's bitmask for ``word``, with one bit set in each 32-bit half."""
    key_hash = xxhash64(lit(WORDS.index(word)), col(key).cast("bigint"))
    low_bit = pmod(key_hash, lit(_HALF_WORD_BITS))
    high_bit = (
        pmod(shiftright(key_hash, _HALF_WORD_BITS), lit(_HALF_WORD_BITS))
        + _HALF_WORD_BITS
    )
    return _bit_mask(low_bit).bitwiseOR(_bit_mask(high_bit))


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
