"""Slowly changing dimensions (SCD Type 2): a change closes a key's current version and inserts a new one."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    trunc,
)

from tillhouse.functions.labels import first_match
from tillhouse.functions.text import attribute_hash, attribute_values
from tillhouse.model import Dimension
from tillhouse.operators.joins import Lookup, prune_by_batch_keys, join_lookups
from tillhouse.operators.ordering import add_row_numbers, with_lag_lead
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.sources.scratch import materialize

NEW_KEY = "NOVO"
CHANGED = "ALTERADO"
UNCHANGED = "INALTERADO"


class MergeResult(NamedTuple):
    rows: DataFrame
    new_versions: int


def get_current_versions(existing_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each key's current version. If a faulty load left several active, use the highest surrogate key."""
    return get_latest_per_key(
        existing_df.filter("ativo"), [dimension.key], dimension.sk
    )


def build_current_version_lookup(
    existing_df: DataFrame,
    dimension: Dimension,
    batch_df: DataFrame,
    columns: Collection[str],
) -> Lookup:
    """Build a lookup of ``columns`` from the current versions a batch may need. Small batches avoid a full dimension shuffle."""
    projected_df = existing_df.selectExpr(
        *dict.fromkeys([dimension.key, dimension.sk, "ativo", *columns])
    )
    current_df = get_current_versions(
        prune_by_batch_keys(projected_df, batch_df, dimension.key), dimension
    )
    return current_df.selectExpr(dimension.key, *columns), [dimension.key]


def compare_with_current(
    existing_df: DataFrame, staged_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each staged key with its current surrogate key and merge action (``acao``). Expects one row per key."""
    current_df = get_current_versions(existing_df, dimension).select(
        dimension.key,
        dimension.sk,
        attribute_values(dimension.attributes).alias("_stored"),
    )
    action = first_match(
        {
            NEW_KEY: isnull(dimension.sk),
            CHANGED: attribute_values(dimension.extract.attributes) != col("_stored"),
        },
        UNCHANGED,
    )
    return staged_df.join(current_df, dimension.key, "left").select(
        dimension.key, dimension.sk, action.alias("acao")
    )


def merge_versions(
    existing_df: DataFrame,
    staged_df: DataFrame,
    dimension: Dimension,
    large_groups: bool = False,
    whole: DataFrame | None = None,
) -> MergeResult:
    """Merge ``staged_df`` into the dimension in ``dt_carga`` order, with each row effective from its load date.

    ``staged_df`` must have one row per key and ``dt_carga``; set ``large_groups`` if any key has very many rows.
    Multiple batches are applied in one pass, with the same result as applying them sequentially. Unstaged keys
    are unchanged: a member missing from the source is not deleted. ``existing_df`` may omit closed versions if
    the full dimension is passed as ``whole``, so that new surrogate keys start after all existing ones.
    """
    changes_df = _detect_new_versions(existing_df, staged_df, dimension, large_groups)
    inserts_df, insert_count = add_row_numbers(
        changes_df, ["dt_carga", dimension.key], dimension.sk
    )
    end_dates_df = inserts_df.filter("_follows_stored").selectExpr(
        dimension.key, "dt_inicio AS _closed_on"
    )
    updated_df = join_lookups(existing_df, (end_dates_df, [dimension.key])).withColumns(
        {
            "dt_fim": expr("if(ativo, coalesce(_closed_on, dt_fim), dt_fim)"),
            "ativo": expr("ativo AND _closed_on IS NULL"),
        }
    )
    max_sk = (
        (existing_df if whole is None else whole)
        .selectExpr(f"coalesce(max({dimension.sk}), 0)")
        .scalar()
    )
    inserts_df = inserts_df.withColumns(
        {
            dimension.sk: col(dimension.sk) + max_sk,
            "ativo": isnull("dt_fim"),
            "hash_attr": attribute_hash(dimension.attributes),
        }
    )
    return MergeResult(
        updated_df.selectExpr(*dimension.columns).union(
            inserts_df.selectExpr(*dimension.columns)
        ),
        insert_count,
    )


def _detect_new_versions(
    existing_df: DataFrame,
    staged_df: DataFrame,
    dimension: Dimension,
    large_groups: bool,
) -> DataFrame:
    """Return staged rows that differ from the key's previous row. The current version has no ``dt_carga``, so it sorts first."""
    columns = [dimension.key, *dimension.attributes]
    current_df, _ = build_current_version_lookup(
        existing_df, dimension, staged_df, dimension.attributes
    )
    incoming_df = staged_df.withColumnsRenamed(dimension.renamed).selectExpr(
        *columns, "dt_carga"
    )
    history_df = incoming_df.unionByName(current_df, allowMissingColumns=True)
    history_df = history_df.withColumn("state", attribute_values(dimension.attributes))
    changes_df = (
        with_lag_lead(
            history_df,
            [dimension.key],
            ["dt_carga"],
            "state",
            large_groups,
            previous=-1,
        )
        .filter("dt_carga IS NOT NULL AND NOT (state <=> previous.state)")
        .selectExpr(*columns, "dt_carga", "date(dt_carga) AS dt_inicio")
    )
    lag_lead_df = with_lag_lead(
        changes_df,
        [dimension.key],
        ["dt_carga"],
        "dt_inicio",
        large_groups,
        previous=-1,
        successor=1,
    )
    return lag_lead_df.selectExpr(
        *changes_df.columns,
        "successor.dt_inicio AS dt_fim",
        "previous IS NULL AS _follows_stored",
    )


def join_version_as_of(
    df: DataFrame,
    date_col: str,
    date_range: Sequence[date],
    versions_df: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``version``: the surrogate key and ``columns`` of the business key's version valid on ``date_col``, or null.

    If versions overlap, the highest surrogate key is used. ``date_range`` is the first and last date to look up.
    Validity intervals are split by month and deduplicated, so an equi-join gives each row a list of at most 496
    intervals, usually one or two. A range join would pair the row with every version of its key.
    """
    start_date, end_date = (lit(bound).cast("date") for bound in date_range)
    intervals_df = (
        versions_df.withColumns(
            {
                "since": greatest("dt_inicio", start_date),
                "until": least(date_sub("dt_fim", 1), end_date),
            }
        )
        .filter("since <= until")
        .withColumn(
            "_month",
            expr("explode(sequence(trunc(since, 'month'), until, INTERVAL 1 MONTH))"),
        )
        .selectExpr(
            dimension.key,
            "_month",
            "greatest(since, _month) AS since",
            "least(until, last_day(_month)) AS until",
            dimension.sk,
            *columns,
        )
    )
    interval_struct = struct(dimension.sk, *columns, "since", "until")
    monthly_df = (
        get_latest_per_key(
            intervals_df, [dimension.key, "_month", "since", "until"], dimension.sk
        )
        .groupBy(dimension.key, "_month")
        .agg(sort_array(collect_list(interval_struct), asc=False).alias("_pieces"))
    )
    joined_df = join_lookups(
        df.withColumn("_month", trunc(date_col, "month")),
        (materialize(monthly_df), [dimension.key, "_month"]),
    )
    valid_version = expr(
        f"get(filter(_pieces, piece -> piece.since <= {date_col} AND {date_col} <= piece.until), 0)"
    )
    return joined_df.withColumn("version", valid_version).drop("_month", "_pieces")
