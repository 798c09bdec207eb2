"""Exact quantiles that scale to any number of rows.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module instead counts
each distinct value, aggregates the counts into narrow buckets, and sorts only the buckets that contain a target
rank. The input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Log-scale buckets are about 0.1% of their value wide, so a decimal column has under 180,000 regardless of row count.
RANGES_PER_E_FOLD = 1024


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    group_cols: Sequence[str] = (),
    times: str = "1",
) -> DataFrame:
    """Return one row per group and percent, ignoring nulls. Groups with no non-null values are omitted.

    ``quantile`` is linearly interpolated at position ``percent / 100 * (n - 1)`` of the ``n`` sorted values.
    ``floor`` is the value at or just before that position, in its original type. No value lies between the two, so
    ``floor`` can be used to compare values with the quantile without rounding error. ``times`` is a SQL
    expression for each row's frequency weight.
    """
    value_counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .selectExpr(*group_cols, f"{value_col} AS _value", f"{times} AS _times")
        .groupBy(*group_cols, "_value")
        .agg(expr("sum(_times) AS _rows"))
        .selectExpr(
            "*",
            f"bigint(signum(double(_value)) * log1p(abs(double(_value))) * {RANGES_PER_E_FOLD}) AS _range",
        )
    )
    partition_sql = f"PARTITION BY {', '.join([*group_cols, 'percent'])}"
    target_buckets_df = (
        value_counts_df.groupBy(*group_cols, "_range")
        .agg(expr("sum(_rows) AS _size"), expr("min(_value) AS _least"))
        .selectExpr("*", f"explode(array({', '.join(map(str, percents))})) AS percent")
        .selectExpr(
            "*",
            f"sum(_size) OVER ({partition_sql}) AS n",
            f"sum(_size) OVER ({partition_sql} ORDER BY _range ROWS UNBOUNDED PRECEDING) - _size AS _before",
            f"lead(_least) OVER ({partition_sql} ORDER BY _range) AS _after_range",
        )
        .selectExpr("*", "percent * (n - 1) div 100 - _before AS _rank")
        .filter("_rank >= 0 AND _rank < _size")
    )
    if not group_cols:
        target_buckets_df = broadcast(target_buckets_df)
    join_condition = expr(
        " AND ".join(
            f"counts.{name} <=> wanted.{name}" for name in [*group_cols, "_range"]
        )
    )
    return (
        value_counts_df.alias("counts")
        .join(target_buckets_df.alias("wanted"), join_condition)
        .selectExpr("counts.*", "percent", "n", "_rank", "_after_range")
        .selectExpr(
            "*",
            f"sum(_rows) OVER ({partition_sql} ORDER BY _value ROWS UNBOUNDED PRECEDING) AS _through",
            f"coalesce(lead(_value) OVER ({partition_sql} ORDER BY _value), _after_range, _value) AS _next",
        )
        .filter("_rank >= _through - _rows AND _rank < _through")
        .selectExpr(
            *group_cols,
            "percent",
            "n",
            "_value AS floor",
            "double(_value) + if(_rank + 1 < _through, 0D, double(_next - _value)) * (percent * (n - 1) % 100) / 100"
            " AS quantile",
        )
    )


def compute_quantile_floors(
    df: DataFrame, value_col: str, percents: Sequence[int], times: str = "1"
) -> list:
    """Collect the ``floor`` of each quantile over all rows as a Python value, or None if there are no values."""
    floors = dict(
        compute_exact_quantiles(df, value_col, percents, times=times)
        .select("percent", "floor")
        .collect()
    )
    return [floors.get(percent) for percent in percents]
