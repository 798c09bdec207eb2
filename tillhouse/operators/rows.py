"""Helpers to deduplicate, union, limit and repartition DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "dt_carga"
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. Tied rows must be exact duplicates.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "dt_carga"
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. See :func:`get_latest_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    agg_exprs = [
        expr(f"{agg_func}({name}, {order_by}) AS {name}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def limit_by_key(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows with the lowest keys. Each task retains at most that many rows."""
    return df.orderBy(key).limit(num_rows)


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )
