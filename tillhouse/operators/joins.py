"""Skew-resistant joins for data where one key, such as the walk-in customer, has a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is not
the case when one side is an aggregate. These joins do not rely on it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from tillhouse.functions.labels import any_of
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

Lookup = tuple[DataFrame, Sequence[str]]
"""A lookup table and the join keys that uniquely identify its rows."""

# Fraction of rows sampled to detect hot keys. Any key outside the 1,000 most frequent has under 0.1% of the
# rows and is joined without salting.
PROFILE_FRACTION = 0.01
MAX_HOT_KEYS = 1000

# Maximum on-disk size per task for the build side of a shuffle hash join; the in-memory size is several times larger.
HASH_TABLE_BYTES = 8 * 2**20

# Target input size per task in a co-partitioned join, where the task also holds the matching lookup rows in memory.
COPARTITION_BYTES = 32 * 2**20

# Broadcast row limit. Narrow numeric tables take a few bytes per row on disk but about 100 once hashed on the driver.
BROADCAST_ROWS = 500_000

# Target number of rows per tile when splitting a hot key.
TILE_ROWS = 1000

# Maximum number of key range predicates pushed down to one scan.
KEY_RANGES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold`` and, by a count, within ``most_rows``.

    The estimate covers stored tables and what is filtered or aggregated from them. It does not see rows
    multiply in an ``explode``: materialize such a table first.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold and (
        max_rows is None or df.count() <= max_rows
    )


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    profile: DataFrame | None = None,
    broadcast_rows: int | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Left-join lookup tables that have one row per key. ``df`` must already contain all join keys.

    Small lookups are broadcast. For the rest, hot keys are detected from a sample and salted across all tasks,
    and only their lookup rows are replicated. Sampling affects partitioning, never the result.
    ``profile`` is a cheaper DataFrame to sample, with the same key distribution as ``df``.
    Lookups with more than ``broadcast_rows`` rows are never broadcast, regardless of file size.

    If ``df`` is stored and cheap to rescan, pass a high-cardinality column as ``row_id``. It is then
    shuffled only once, regardless of the number of join keys.
    """
    columns = df.columns + [
        name
        for lookup_df, keys in lookups
        for name in lookup_df.columns
        if name not in keys
    ]
    broadcast_lookups, shuffle_lookups = [], []
    for lookup_df, keys in lookups:
        (
            broadcast_lookups
            if can_broadcast(lookup_df, broadcast_rows)
            else shuffle_lookups
        ).append((lookup_df, list(keys)))
    profile = df if profile is None else profile
    if row_id and len({tuple(keys) for _, keys in shuffle_lookups}) > 1:
        df = _join_copartitioned_lookups(df, shuffle_lookups, profile, row_id)
    elif shuffle_lookups:
        df = _join_salted_lookups(df, shuffle_lookups, profile)
    for lookup_df, keys in broadcast_lookups:
        df = df.join(broadcast(lookup_df), keys, "left")
    return df.selectExpr(*columns)


def _join_salted_lookups(
    df: DataFrame, lookups: Sequence[Lookup], profile: DataFrame
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Join narrow lookups first to reduce the data in later shuffles. Lookups with the same join key share a shuffle.
    lookups_by_key = defaultdict(list)
    for lookup_df, keys in sorted(lookups, key=lambda lookup: len(lookup[0].columns)):
        lookups_by_key[tuple(keys)].append(lookup_df)
    hot_key_hashes = _find_hot_keys(profile, list(lookups_by_key), num_partitions)
    # Include the partition ID so that duplicate rows can get different salts.
    df = df.withColumn(
        "_spread",
        expr(
            f"pmod(hash(spark_partition_id(), {_row_hash_sql(df)}), {num_partitions})"
        ),
    )
    for keys, lookup_dfs in lookups_by_key.items():
        is_hot = _key_hash(keys).isin(hot_key_hashes)
        salts = when(is_hot, expr(f"sequence(0, {num_partitions - 1})")).otherwise(
            expr("array(0)")
        )
        df = df.withColumn("_salt", when(is_hot, col("_spread")).otherwise(0))
        for lookup_df in lookup_dfs:
            # A shuffle hash join avoids a sort, but each lookup partition must fit in task memory.
            join_hint = (
                "shuffle_hash"
                if estimate_size_bytes(lookup_df) <= num_partitions * HASH_TABLE_BYTES
                else "merge"
            )
            df = df.join(
                lookup_df.withColumn("_salt", explode(salts)).hint(join_hint),
                [*keys, "_salt"],
                "left",
            )
    return df.drop("_spread", "_salt")


def _join_copartitioned_lookups(
    df: DataFrame, lookups: Sequence[Lookup], profile: DataFrame, row_id: str
) -> DataFrame:
    """Partition ``df`` by the largest lookup's join key and join each partition to the lookup rows it needs.

    A lookup row is shuffled once per partition that references it, whereas chained joins would copy it into every
    matching row and shuffle it again. Join keys must have the same type in ``df`` and in the lookup.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        estimate_size_bytes(df) // COPARTITION_BYTES + 1,
    )
    _, partition_keys = max(lookups, key=lambda lookup: estimate_size_bytes(lookup[0]))
    is_hot = _key_hash(partition_keys).isin(
        _find_hot_keys(profile, [partition_keys], num_partitions)
    )
    partition_id = pmod(_key_hash(partition_keys), lit(num_partitions)).cast("int")
    df = df.withColumn(
        "_part",
        when(
            is_hot, expr(f"int(pmod(xxhash64({row_id}), {num_partitions}))")
        ).otherwise(partition_id),
    )
    joined_df = df.repartitionById(num_partitions, "_part")
    # Run the sort-merge join first, while rows are narrow. Sorting clusters rows by key, which also reduces file size.
    for lookup_df, keys in sorted(
        lookups, key=lambda lookup: lookup[1] != partition_keys
    ):
        if keys == partition_keys:
            target_partitions = when(
                is_hot, expr(f"sequence(0, {num_partitions - 1})")
            ).otherwise(array(partition_id))
            replicated_df = lookup_df.withColumn("_part", explode(target_partitions))
            join_hint = "merge"
        else:
            replicated_df = _replicate_to_partitions(lookup_df, keys, df)
            join_hint = "shuffle_hash"
        joined_df = joined_df.join(
            replicated_df.repartitionById(num_partitions, "_part").hint(join_hint),
            [*keys, "_part"],
            "left",
        )
    return joined_df.drop("_part")


def _replicate_to_partitions(
    lookup_df: DataFrame, keys: Sequence[str], df: DataFrame
) -> DataFrame:
    """Replicate each lookup row to every ``_part`` of ``df`` containing its key. Partitions are tracked in 64-bit masks."""
    partition_masks_df = df.groupBy(*keys, expr("_part - _part % 64 AS _first")).agg(
        expr("bit_or(shiftleft(1L, _part % 64)) AS _wanted")
    )
    return (
        partition_masks_df.join(lookup_df.hint("merge"), list(keys))
        .withColumn("_bit", expr("explode(sequence(0, 63))"))
        .filter("bit_get(_wanted, _bit) = 1")
        .selectExpr(*lookup_df.columns, "_first + _bit AS _part")
    )


def _row_hash_sql(df: DataFrame) -> str:
    """Return SQL for a deterministic row hash, so that task retries cannot drop or duplicate rows.

    This rules out ``rand()``, as well as floating-point and collection columns, which may depend on input order.
    """
    deterministic_cols = [
        name
        for name, dtype in df.dtypes
        if not re.search("float|double|array|map", dtype)
    ]
    return f"xxhash64({', '.join(['0', *deterministic_cols])})"


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash a single-column or composite key, including null keys."""
    return xxhash64(lit(",".join(keys)), *keys)


def _find_hot_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]], num_partitions: int
) -> list[int]:
    """Return the hashes of keys that exceed half an average partition's rows in a sample, most frequent first."""
    hashes_df = df.sample(PROFILE_FRACTION, seed=0).select(
        explode(array(*map(_key_hash, key_sets))).alias("key")
    )
    top_counts = (
        hashes_df.rollup("key")
        .agg(count("*").alias("n"))
        .orderBy(desc("n"))
        .take(MAX_HOT_KEYS * len(key_sets))
    )
    sample_size = top_counts[0].n / len(key_sets) if top_counts else 0
    return [
        key
        for key, n in top_counts
        if key is not None and 2 * n * num_partitions > sample_size
    ]


def join_preaggregated(
    df: DataFrame, lookup: Lookup, measures: Sequence[str]
) -> DataFrame:
    """Inner-join a lookup with one row per key, for callers that sum ``measures`` afterwards.

    If the lookup is too large to broadcast, ``df`` is pre-aggregated by all non-measure columns. Each key then
    has at most one row per day or month, so the shuffle is small and has no hot keys.
    """
    lookup_df, keys = lookup
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys))
    group_cols = [name for name in df.columns if name not in measures]
    return (
        df.groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(lookup_df, list(keys))
    )


def prune_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Pre-filter a large table to the keys of a much smaller batch with a broadcast semi-join.

    Pruning is skipped when it would not help: the table is broadcastable or under 10x the keys' size, or the keys are too large.
    """
    keys_df = batch_df.select(key)
    if (
        can_broadcast(existing_df)
        or not can_broadcast(keys_df)
        or estimate_size_bytes(existing_df) < 10 * estimate_size_bytes(keys_df)
    ):
        return existing_df
    return existing_df.join(broadcast(keys_df), key, "left_semi")


def prune_by_batch_ranges(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Apply :func:`prune_by_batch_keys` with range filters, for a numeric or date key that increases over time (e.g. sale IDs).

    A few ranges covering the batch's keys let Parquet statistics skip most of the history. A redelivered old sale
    gets its own range, so it does not force a scan of everything after it.
    """
    if can_broadcast(existing_df):
        return existing_df
    numeric_key_sql = (
        f"double(unix_date({key}))"
        if dict(batch_df.dtypes)[key] == "date"
        else f"double({key})"
    )
    keys_df = batch_df.selectExpr(
        f"{key} AS key", f"{numeric_key_sql} AS number"
    ).dropna()
    age_bucket = floor(log2(keys_df.agg(F.max("number")).scalar() - col("number") + 1))
    ranges = sorted(
        keys_df.withColumn("age", age_bucket)
        .groupBy("age")
        .agg(F.min("key"), F.max("key"))
        .drop("age")
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda index: ranges[index][0] - ranges[index - 1][1],
        reverse=True,
    )
    split_points = sorted({0, *indices_by_gap[: KEY_RANGES - 1], len(ranges)})
    range_filters = (
        col(key).between(ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(split_points)
    )
    return prune_by_batch_keys(
        existing_df.filter(any_of([lit(False), *range_filters])), batch_df, key
    )


def filter_new_keys(
    batch_df: DataFrame, existing_df: DataFrame, key: str, repeats: bool = False
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_df``. Set ``repeats`` if the batch may have a hot key."""
    existing_keys_df = existing_df.select(key)
    if can_broadcast(existing_keys_df):
        return batch_df.join(broadcast(existing_keys_df), key, "left_anti")
    existing_keys_df = prune_by_batch_ranges(existing_keys_df, batch_df, key).distinct()
    if repeats:
        return (
            join_lookups(
                batch_df, (existing_keys_df.withColumn("_stored", lit(True)), [key])
            )
            .filter("_stored IS NULL")
            .drop("_stored")
        )
    return batch_df.join(existing_keys_df, key, "left_anti")


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may both have many distinct rows per key.

    Each key's left rows are salted into tiles of about ``TILE_ROWS`` and its right rows are replicated to every
    tile, which distributes that key's output across many tasks.
    """
    spark, keys = left_df.sparkSession, list(keys)
    tile_counts_df = left_df.groupBy(*keys).agg(
        expr(f"int(ceil(count(*) / {TILE_ROWS})) AS _tiles")
    )
    hot_keys_df = materialize(tile_counts_df.filter("_tiles > 1"))
    if not hot_keys_df.isEmpty():
        left_df, right_df = (
            join_lookups(df, (hot_keys_df, keys)).fillna({"_tiles": 1})
            for df in (left_df, right_df)
        )
        left_df = left_df.selectExpr(
            "* EXCEPT (_tiles)", f"int(pmod({_row_hash_sql(left_df)}, _tiles)) AS _tile"
        )
        right_df = right_df.selectExpr(
            "* EXCEPT (_tiles)", "explode(sequence(0, _tiles - 1)) AS _tile"
        )
        keys.append("_tile")
    # Use a fixed partition count, because Spark would coalesce these partitions by input size, not output size.
    left_df, right_df = (
        df.repartition(get_shuffle_partitions(spark), *keys)
        for df in (left_df, right_df)
    )
    return left_df.hint("merge").join(right_df, keys).drop("_tile")
