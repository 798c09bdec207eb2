"""Validate source extracts against declared constraints and reconcile them with the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnull

from tillhouse.functions.labels import first_match
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.model import DIMENSIONS, FACT_SALES, LENGTH_LIMITS, Extract
from tillhouse.operators.constraints import with_violations
from tillhouse.operators.joins import prune_by_batch_ranges
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.loading.facts import derived_fact_columns
from tillhouse.plans.loading.staging import read_latest_sales
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Warehouse


def enforce_constraints(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split each dimension extract into ``<name>_validos`` and ``<name>_quarentena``, and list the violations.

    Keys must be unique within a batch (``dt_carga``), and strings must fit their declared length. Rejected
    rows are quarantined with all their columns.
    """
    output = Warehouse.for_output(spark, target)

    def validate_and_quarantine(extract: Extract) -> DataFrame:
        checked = with_violations(
            read_extract(spark, source, extract.name),
            [extract.key, "dt_carga"],
            LENGTH_LIMITS,
        )
        valid = checked.filter("size(violacoes) = 0").drop("violacoes")
        rejected = checked.filter("size(violacoes) > 0")
        _, quarantined = run_concurrently(
            spark,
            lambda: output.table(f"{extract.name}_validos").replace(valid),
            lambda: output.table(f"{extract.name}_quarentena").replace(rejected),
        )
        return quarantined.selectExpr(
            f"'{extract.name}' AS tabela",
            f"{extract.key} AS codigo",
            "dt_carga",
            "inline(violacoes)",
        )

    violations = union_by_name(
        map_concurrently(
            spark,
            validate_and_quarantine,
            [dimension.extract for dimension in DIMENSIONS],
        )
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("linhas"))


def sales_reconciliation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile source sales with the fact table, reporting matches, mismatches, duplicates and missing rows by day."""
    join_key = "cod_venda_origem"
    compare_cols = ("data_sk", "qtde", "valor_unitario")
    source_sales = read_latest_sales(spark, source).withColumns(derived_fact_columns())
    loaded_sales = (
        prune_by_batch_ranges(
            Warehouse(spark, warehouse or source).read(FACT_SALES),
            source_sales,
            join_key,
        )
        .groupBy(join_key)
        .agg(
            expr("count(*) AS copies"),
            expr("sum(vl_total) AS loaded_total"),
            *(expr(f"max({name}) AS loaded_{name}") for name in compare_cols),
        )
    )
    values_match = expr(
        " AND ".join(f"{name} <=> loaded_{name}" for name in compare_cols)
    )
    status = first_match(
        {
            "AUSENTE": isnull("copies"),
            "DUPLICADA": expr("copies > 1"),
            "CONFERE": values_match,
        },
        "DIVERGENTE",
    )
    return (
        source_sales.join(loaded_sales, join_key, "left")
        .groupBy("dt_venda", status.alias("situacao"))
        .agg(
            count("*").alias("vendas"),
            sum_or_zero("vl_total").alias("valor_origem"),
            sum_or_zero("loaded_total").alias("valor_fato"),
        )
        .selectExpr("*", "valor_origem - valor_fato AS diferenca")
    )
