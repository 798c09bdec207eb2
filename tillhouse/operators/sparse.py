"""Joins where only a small fraction of a large table matches, but the other side is too large to broadcast.

The join keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast instead. Rows whose bit
is unset cannot match and skip the shuffle. The rest are joined exactly, so false positives cost time but never change results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.operators.joins import BROADCAST_ROWS, can_broadcast
from tillhouse.sources.scratch import materialize

BITMAP_WORDS = BROADCAST_ROWS


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` and rows that cannot. ``key`` must have the same type in both."""
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 6), {BITMAP_WORDS})")
    bit_mask_sql = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bit_mask_sql}) AS _bits")
        )
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_bit_set = expr(f"(coalesce(_bits, 0) & {bit_mask_sql}) != 0")
    return joined_df.filter(is_bit_set).select(*df.columns), joined_df.filter(
        ~is_bit_set
    ).select(*df.columns)


def sparse_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join that avoids shuffling most unmatched rows. ``df`` may be read twice."""
    if can_broadcast(lookup_df, BROADCAST_ROWS):
        return df.join(broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = split_by_keys(df, lookup_df, key)
    return candidates_df.join(lookup_df.hint("merge"), key, how).unionByName(
        unmatched_df, allowMissingColumns=True
    )
