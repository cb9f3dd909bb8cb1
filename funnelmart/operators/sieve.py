"""A fixed-size, single-hash Bloom filter for pruning rows before an expensive step.

At most ``NUM_WORDS`` pairs of longs are broadcast, regardless of set size. There are no false
negatives. The false positive rate grows with the set and affects performance, never correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

NUM_WORDS = 1 << 18


def build_bloom_filter(
    df: DataFrame, key_hash: Column, num_words: int = NUM_WORDS
) -> DataFrame:
    """Build a Bloom filter from the hashes, with one (``word``, ``bits``) row per non-zero word."""
    word_index, bit_mask = _bit_position(key_hash, num_words)
    return df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))


def probe_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame, num_words: int = NUM_WORDS
) -> DataFrame:
    """Add ``passes``, which is false only for hashes that are definitely not in the filter."""
    word_index, bit_mask = _bit_position(key_hash, num_words)
    joined_df = df.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    might_contain = coalesce(col("bits"), lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.withColumn("passes", might_contain).drop("word", "bits")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in ``keys_df``, plus false positives, without shuffling ``df``."""
    key_hash = xxhash64(*keys)
    return (
        probe_bloom_filter(df, key_hash, build_bloom_filter(keys_df, key_hash))
        .filter("passes")
        .drop("passes")
    )


def _bit_position(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(num_words)), bit_mask
