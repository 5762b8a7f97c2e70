"""A Bloom filter stored as a table, so that both building and probing are distributed.

All bits for a value lie in one 256-bit block (Putze, Sanders and Singler, 2007). Each block is a row,
and a probe is an equi-join on the block index. The false positive rate is about 0.2 percent.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = ("word_0", "word_1", "word_2", "word_3")
BITS_SET_PER_WORD = 2
BITS_PER_VALUE = 16


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over `column`, using about two bytes per distinct value."""
    distinct_count = df.agg(F.approx_count_distinct(column)).collect()[0][0]
    num_blocks = max(1, math.ceil(distinct_count * BITS_PER_VALUE / (64 * len(WORDS))))
    by_block = df.groupBy(_block_index(column, num_blocks).alias("block"))
    return by_block.agg(
        *[F.bit_or(_bit_mask(column, word)).alias(word) for word in WORDS],
        F.lit(num_blocks).alias("blocks"),
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column`, which is false only if the value is definitely absent. Expects distinct values in `df`."""
    num_blocks = bloom_filter.agg(F.max("blocks")).collect()[0][0] or 1
    joined = df.withColumn("block", _block_index(column, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    might_contain = reduce(
        operator.and_,
        [
            _bit_mask(column, word).bitwiseAND(F.bitwise_not(word)) == 0
            for word in WORDS
        ],
    )
    return joined.select(
        *df.columns, F.coalesce(might_contain, F.lit(False)).alias(output_column)
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), num_blocks)


def _bit_mask(column: str, word: str) -> Column:
    positions = [
        F.pmod(F.xxhash64(column, F.lit(f"{word}/{bit}")), 64).cast("int")
        for bit in range(BITS_SET_PER_WORD)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
