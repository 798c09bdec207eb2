"""Row numbers, lag/lead and running totals that avoid moving a whole table or hot key into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lead, monotonically_increasing_id, struct

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
ROW_BITS = 33

MAX_WINDOW_ROWS = 10_000
BLOCKS_PER_TASK = 2


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> NumberedRows:
    """Add consecutive row numbers from 1 as ``output_col``, sorted by ``order_by``, which must have no ties.

    Each range partition is sorted and numbered independently, then offset by the row counts of the preceding
    partitions. The partitions are materialized to keep the numbers stable across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({output_col}, {ROW_BITS}))"
    row_index_sql = f"({output_col} & {(1 << ROW_BITS) - 1})"
    row_counts = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=1,
        )
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return NumberedRows(
        sorted_df.withColumn(output_col, expr(f"{offset_sql} + {row_index_sql}")),
        sum(row_counts.values()),
    )


def has_large_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows to sort in one task."""
    return not df.groupBy(*keys).count().filter(f"count > {MAX_WINDOW_ROWS}").isEmpty()


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    large_groups: bool,
    **offsets: int,
) -> DataFrame:
    """Add a column for each entry in ``offsets``, holding ``value_col`` at that row offset within the key.

    Values are wrapped in a struct, which is null if there is no such row. Uses a window unless ``large_groups`` is set
    (see :func:`has_large_groups`), in which case a self-join on row number lets one key span any number of tasks.
    """
    if not large_groups:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: lead(struct(value_col), offset).over(window)
                for name, offset in offsets.items()
            }
        )
    df = numbered_df = add_row_numbers(df, [*keys, *order_by], "_position").rows
    for name, offset in offsets.items():
        shifted_df = numbered_df.selectExpr(
            *keys,
            f"_position - ({offset}) AS _position",
            f"struct({value_col}) AS {name}",
        )
        df = df.join(shifted_df, [*keys, "_position"], "left")
    return df.drop("_position")


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Add the row number by ``order_by`` (``position``), the cumulative sum of ``value_col`` (``running``) and its ``total``.

    Sums are computed in blocks of consecutive rows. There are at most ``MAX_WINDOW_ROWS`` blocks, so their totals can be collected.
    """
    numbered_df, row_count = add_row_numbers(df, order_by, "position")
    block_size = (
        row_count
        // min(
            BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_WINDOW_ROWS
        )
        + 1
    )
    blocks_df = numbered_df.withColumn(
        "_block", expr(f"int((position - 1) div {block_size})")
    )
    block_totals = [
        total or 0
        for _, total in sorted(blocks_df.groupBy("_block").sum(value_col).collect())
    ]
    block_offsets = [
        f"CAST('{offset}' AS {dict(df.dtypes)[value_col]})"
        for offset in accumulate(block_totals, initial=0)
    ]
    block_sum_sql = f"sum({value_col}) OVER (PARTITION BY _block ORDER BY position)"
    running_total_sql = (
        f"get(array({', '.join(block_offsets)}), _block) + {block_sum_sql} AS running"
    )
    return blocks_df.selectExpr(
        "* EXCEPT (_block)", running_total_sql, f"{block_offsets[-1]} AS total"
    )
