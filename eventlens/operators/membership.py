"""A distributed Bloom filter stored as a table, so neither building nor probing it needs it on a single node.

Each value sets a few bits of a single 64-bit word (a blocked filter: Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building is a ``bit_or`` aggregation by word,
and probing is an equi-join on the word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Sixteen bits of filter and six set bits per value: about 0.4% false positives.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter of the non-null values, sized by approximate distinct count: ``(words, word, bits)``."""
    non_null = df.filter(isnotnull(value_col))
    num_distinct = non_null.agg(approx_count_distinct(value_col)).first()[0]
    num_words = num_distinct // _VALUES_PER_WORD + 1
    return (
        non_null.groupBy(_word(value_col, num_words).alias("word"))
        .agg(bit_or(_bit_mask(value_col)).alias("bits"))
        .select(lit(num_words).cast("bigint").alias("words"), "word", "bits")
    )


def might_contain(
    df: DataFrame, value_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag that is true for every value in the filter, and false for nearly all others.

    ``value_col`` must have the type that the filter was built from. Probe once per distinct value.
    """
    size_row = bloom_filter.select("words").first()
    if size_row is None:
        return df.withColumn(output_col, lit(False))
    words = bloom_filter.select(col("word").alias("_word"), col("bits").alias("_bits"))
    is_hit = isnotnull(value_col) & col("_bits").bitwiseAND(
        _bit_mask(value_col)
    ).eqNullSafe(_bit_mask(value_col))
    probed = df.withColumn("_word", _word(value_col, size_row["words"])).join(
        words, "_word", "left"
    )
    return probed.select(*df.columns, is_hit.alias(output_col))


def _word(value_col: str, num_words: int) -> Column:
    return pmod(xxhash64(value_col), num_words)


def _bit_mask(value_col: str) -> Column:
    value_hash = xxhash64(value_col, lit(1))
    one = lit(1).cast("bigint")
    positions = [
        shiftright(value_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_VALUE)
    ]
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in positions],
    )
