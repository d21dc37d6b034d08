"""Pre-filter the large side of a join before the shuffle, using a split-block Bloom filter in Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.lookup import can_broadcast, salted_join
from wickline.settings import BROADCAST_BYTES
from wickline.workspace import materialize

_WORDS_PER_BLOCK = 8
# Size of one block in a broadcast hash table, including row and entry overhead.
_BLOCK_BYTES = 128
# Keys per block that give false positive rates of about 0.1% and 85%, respectively.
_USUAL_LOAD, _FULL_LOAD = 32, 256


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and rows whose key is not.

    ``keys_df`` should be materialized. Each key sets one bit in each word of its block (Putze, Sanders and
    Singler, 2007). The filter size is capped by the broadcast setting: more keys only raise the false
    positive rate, until the filter is saturated and every row is returned as a candidate.
    """
    n_keys = keys_df.count()
    n_blocks = min(
        n_keys // _USUAL_LOAD + 1, BROADCAST_BYTES.get(df.sparkSession) // _BLOCK_BYTES
    )
    if n_keys >= n_blocks * _FULL_LOAD:
        return df, df.limit(0)
    block_id = F.pmod(F.xxhash64(key), F.lit(n_blocks))
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key, F.lit(n)))
        for n in range(_WORDS_PER_BLOCK)
    ]
    filter_df = keys_df.groupBy(block_id.alias("_block")).agg(
        F.array(*map(F.bit_or, bit_masks)).alias("_words")
    )
    bit_checks = [
        mask.bitwiseAND(F.col("_words")[word_idx]) != 0
        for word_idx, mask in enumerate(bit_masks)
    ]
    probed_df = df.join(
        F.broadcast(filter_df), [block_id == F.col("_block"), *bit_checks], "left"
    ).drop("_words")
    return probed_df.filter("_block IS NOT NULL").drop("_block"), probed_df.filter(
        "_block IS NULL"
    ).drop("_block")


def bloom_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a lookup table with unique keys. If it is too large to broadcast, shuffle only rows that may match."""
    lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    return salted_join(candidates_df, lookup_df, [key], "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
