"""Referential integrity audits between the fact table and its dimensions, in both directions.

The fact table is always aggregated to one row per key before joining a dimension, to avoid skew from hot keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from tillhouse.functions.labels import ERROR, TABLE_MISSING, severity
from tillhouse.functions.numbers import percentage
from tillhouse.model import (
    DIM_DATE,
    FACT_SALES,
    FOREIGN_KEYS,
    SALE_DIMENSIONS,
    ForeignKey,
)
from tillhouse.operators.rows import limit_by_key, union_by_name
from tillhouse.plans.loading.calendar import calendar_of
from tillhouse.plans.quality.checks import run_checks
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.tables import MissingTableError
from tillhouse.sources.warehouse import Warehouse

# Percentage thresholds above which a finding escalates from warning to critical.
UNUSED_THRESHOLD_PCT = 5
MISSING_THRESHOLD_PCT = 1


class ForeignKeyCounts(NamedTuple):
    """Usage counts for one foreign key. If profiling fails, all counts are zero and ``failure`` is set."""

    members: int = 0
    unused: int = 0
    facts: int = 0
    unmatched: int = 0
    failure: str | None = None


def read_referenced_dimension(warehouse: Warehouse, fk: ForeignKey) -> DataFrame:
    """Read the dimension referenced by a foreign key."""
    return calendar_of(warehouse) if fk.table == DIM_DATE else warehouse.read(fk.table)


def _count_key_references(facts: DataFrame, fk: ForeignKey) -> DataFrame:
    return (
        facts.filter(f"{fk.column} IS NOT NULL")
        .groupBy(fk.column)
        .agg(expr("count(*) AS uses"))
    )


def find_orphan_keys(warehouse: Warehouse, fk: ForeignKey) -> DataFrame:
    """Return foreign key values that match no dimension row, with the fact row count for each (``uses``)."""
    return _count_key_references(warehouse.read(FACT_SALES), fk).join(
        read_referenced_dimension(warehouse, fk), fk.column, "left_anti"
    )


def _profile_foreign_key(warehouse: Warehouse, fk: ForeignKey) -> ForeignKeyCounts:
    try:
        member_counts = (
            read_referenced_dimension(warehouse, fk)
            .groupBy(fk.column)
            .agg(expr("count(*) AS members"))
        )
    except MissingTableError:
        return ForeignKeyCounts(failure=TABLE_MISSING)
    joined = member_counts.join(
        _count_key_references(warehouse.table(FACT_SALES).read_as_stored(), fk),
        fk.column,
        "full",
    )
    counts = joined.selectExpr(
        "sum(members)",
        "sum(members) FILTER (WHERE uses IS NULL)",
        "sum(uses)",
        "sum(uses) FILTER (WHERE members IS NULL)",
    )
    return ForeignKeyCounts(*(count or 0 for count in counts.first()))


def profile_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Return one row of :class:`ForeignKeyCounts` per foreign key, with its ``label``, ``table`` and ``column``."""
    results = run_checks(
        warehouse.spark, lambda fk: _profile_foreign_key(warehouse, fk), FOREIGN_KEYS
    )
    profiles = [
        ForeignKeyCounts(failure=ERROR) if isinstance(result, Exception) else result
        for result in results
    ]
    schema = {
        **dict.fromkeys(("label", "table", "column"), "string"),
        **dict.fromkeys(ForeignKeyCounts._fields, "bigint"),
    }
    rows = [
        (fk.label, fk.table, fk.column, *profile)
        for fk, profile in zip(FOREIGN_KEYS, profiles)
    ]
    return create_literal_df(warehouse.spark, {**schema, "failure": "string"}, rows)


def evaluate_foreign_keys(
    fk_profiles: DataFrame, count_col: str, total_col: str, limit: int
) -> DataFrame:
    """Add ``share`` (``count_col`` as a percentage of ``total_col``) and the resulting ``status``."""
    status = coalesce("failure", severity(count_col, total_col, limit))
    return fk_profiles.withColumns(
        {"share": percentage(count_col, total_col), "status": status}
    )


def unused_dimension_audit(
    spark: SparkSession, source: str, limit: int = UNUSED_THRESHOLD_PCT
) -> DataFrame:
    """Report each dimension's percentage of unreferenced rows, including expired versions, and its severity."""
    return evaluate_foreign_keys(
        profile_foreign_keys(Warehouse(spark, source)), "unused", "members", limit
    ).selectExpr(
        "label AS dimensao",
        "table AS tabela",
        "members AS total_registros",
        "unused AS registros_orfaos",
        "share AS percentual_orfaos",
        "status",
    )


def missing_dimension_audit(
    spark: SparkSession, source: str, limit: int = MISSING_THRESHOLD_PCT
) -> DataFrame:
    """Report, per dimension, the percentage of non-null fact keys with no matching row, and its severity."""
    fk_profiles = profile_foreign_keys(Warehouse(spark, source)).replace(
        TABLE_MISSING, ERROR, "failure"
    )
    return evaluate_foreign_keys(fk_profiles, "unmatched", "facts", limit).selectExpr(
        "label AS dimensao",
        "column AS chave_fato",
        "facts AS total_fato",
        "unmatched AS sem_dimensao",
        "share AS percentual_sem_dim",
        "status",
    )


def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the key values that violate the fact table's foreign key constraints, with the row count for each."""
    warehouse = Warehouse(spark, source)
    return union_by_name(
        find_orphan_keys(warehouse, fk).selectExpr(
            f"'{fk.name}' AS restricao",
            f"'{fk.column}' AS coluna",
            f"'{fk.table}' AS tabela_referenciada",
            f"bigint({fk.column}) AS valor",
            "uses AS violacoes",
        )
        for fk in FOREIGN_KEYS
    )


def unused_dimension_sample(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return each dimension's unreferenced rows with the lowest surrogate keys, as a sample for investigation."""
    warehouse = Warehouse(spark, source)
    facts = warehouse.read(FACT_SALES)
    detail_cols = {
        dimension.name: (dimension.key, dimension.title, "dt_inicio", "ativo")
        for dimension in SALE_DIMENSIONS
    }

    def sample_unused_rows(fk: ForeignKey) -> DataFrame:
        unused = read_referenced_dimension(warehouse, fk).join(
            _count_key_references(facts, fk), fk.column, "left_anti"
        )
        projected = unused.selectExpr(
            f"'{fk.label}'",
            f"bigint({fk.column})",
            *detail_cols.get(fk.table, ["NULL"] * 4),
        )
        return limit_by_key(
            projected.toDF("dimensao", "sk", "codigo", "nome", "dt_inicio", "ativo"),
            "sk",
            count,
        )

    return union_by_name(map(sample_unused_rows, FOREIGN_KEYS))
