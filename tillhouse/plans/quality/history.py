"""Audits of SCD Type 2 dimension history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, get, lit

from tillhouse.functions.text import attribute_values
from tillhouse.model import DIMENSIONS, Dimension
from tillhouse.operators.ordering import has_large_groups, with_lag_lead
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.warehouse import Warehouse

MEMBER_KEYS = ("dimensao", "codigo")


def _get_version_histories(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return all dimension versions with ``columns``, plus the lagged value of ``columns[0]`` in ``previous``."""

    def read_versions(dimension: Dimension) -> DataFrame:
        df = warehouse.read(dimension.name).withColumn(
            "state", attribute_values(dimension.attributes)
        )
        member_key_exprs = (
            f"'{dimension.label}' AS dimensao",
            f"{dimension.key} AS codigo",
        )
        return df.selectExpr(
            *member_key_exprs, f"{dimension.sk} AS sk", "dt_inicio", *columns
        )

    versions = union_by_name(map(read_versions, DIMENSIONS))
    is_skewed = has_large_groups(versions, MEMBER_KEYS)
    return with_lag_lead(
        versions, MEMBER_KEYS, ["dt_inicio", "sk"], columns[0], is_skewed, previous=-1
    )


def scd2_history_audit(spark: SparkSession, source: str) -> DataFrame:
    """List members with invalid history: zero or multiple active versions, gaps, overlaps, or bad flags or dates."""
    return (
        _get_version_histories(Warehouse(spark, source), "dt_fim", "ativo")
        .groupBy(*MEMBER_KEYS)
        .agg(
            expr("count(*) AS versoes"),
            expr("count_if(ativo) AS ativas"),
            expr("count_if(previous.dt_fim < dt_inicio) AS lacunas"),
            expr(
                "count_if(previous IS NOT NULL AND coalesce(previous.dt_fim > dt_inicio, true)) AS sobreposicoes"
            ),
            expr(
                "count_if(ativo != isnull(dt_fim) OR dt_fim < dt_inicio) AS incoerentes"
            ),
        )
        .filter("ativas != 1 OR lacunas + sobreposicoes + incoerentes > 0")
    )


def attribute_change_report(spark: SparkSession, source: str) -> DataFrame:
    """Count changes between versions per attribute and month, and how many are likely source data errors.

    A change is cosmetic if it only affects case or surrounding spaces, and an erasure if the new value is empty.
    Each such version splits a customer's or seller's totals for no business reason.
    """
    attribute_names = create_map(
        *(
            lit(item)
            for dimension in DIMENSIONS
            for item in (dimension.label, list(dimension.attributes))
        )
    )
    return (
        _get_version_histories(Warehouse(spark, source), "state")
        .selectExpr(
            "dimensao",
            "dt_inicio",
            "previous.state AS before",
            "posexplode(state) AS (place, new)",
        )
        .withColumns(
            {
                "campo": get(attribute_names[col("dimensao")], "place"),
                "old": get("before", "place"),
            }
        )
        .filter("new != old")
        .groupBy(
            "dimensao",
            "campo",
            expr("year(dt_inicio) * 100 + month(dt_inicio) AS ano_mes"),
        )
        .agg(
            expr("count(*) AS mudancas"),
            expr("count_if(lower(trim(new)) = lower(trim(old))) AS cosmeticas"),
            expr("count_if(new = '') AS apagamentos"),
        )
    )
