"""Upsert resent sales. The daily load ignores them; this job applies the latest source values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from tillhouse.functions.dates import in_calendar
from tillhouse.model import FACT_SALES, FACT_SALES_COLUMNS, SALE_FIELDS
from tillhouse.operators.joins import can_broadcast, join_lookups, prune_by_batch_ranges
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sparse import sparse_join, split_by_keys
from tillhouse.plans.loading.facts import (
    STAR_TABLES,
    build_fact_rows,
    validate_sales,
    derived_fact_columns,
    get_last_fact_id,
)
from tillhouse.plans.loading.staging import read_latest_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse, fact_month

CHANGE_LOG = "correcoes_vendas"
CORRECTABLE = ("data_sk", "qtde", "valor_unitario", "vl_total")
INSERTED = "INSERIDA"
UPDATED = "ATUALIZADA"
KEPT = "MANTIDA"


def get_corrected_facts(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the facts whose source sale has changed, with the new values and their existing month partition."""
    values_struct = f"struct({', '.join(CORRECTABLE)})"
    resent = sales.withColumns(derived_fact_columns()).selectExpr(
        "cod_venda_origem", f"{values_struct} AS resent"
    )
    candidates = prune_by_batch_ranges(facts, resent, "cod_venda_origem")
    if not can_broadcast(resent):
        candidates, _ = split_by_keys(candidates, resent, "cod_venda_origem")
    return (
        join_lookups(candidates, (resent, ["cod_venda_origem"]))
        .filter(f"resent IS NOT NULL AND resent != {values_struct}")
        .withColumn("mes_anterior", fact_month())
        .selectExpr(f"* EXCEPT (resent, {', '.join(CORRECTABLE)})", "resent.*")
    )


def _filter_by_action(changes: DataFrame, action: str) -> DataFrame:
    return changes.filter(col("acao") == action).select("fato_id", "acao")


def upsert_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Update existing facts and insert new ones in one write, and return the changes with their action (``acao``).

    An updated fact keeps its id and surrogate keys. Only month partitions containing such a fact are rewritten.
    """
    fact_table = warehouse.table(FACT_SALES)
    eligible = sales.filter(in_calendar("dt_venda")).filter(
        "qtde IS NOT NULL AND valor_unitario IS NOT NULL"
    )
    with scratch_scope():
        eligible = materialize(eligible.select(*SALE_FIELDS))
        numbered, last_id = run_concurrently(
            warehouse.spark,
            lambda: add_row_numbers(
                validate_sales(warehouse, eligible).filter("motivo IS NULL"),
                ["cod_venda"],
                "fato_id",
            ),
            lambda: get_last_fact_id(fact_table),
        )
        inserted = build_fact_rows(numbered.rows, last_id).withColumn(
            "acao", lit(INSERTED)
        )
        resent = materialize(
            eligible.join(
                numbered.rows.select("cod_venda").hint("merge"),
                "cod_venda",
                "left_anti",
            )
        )
        updated = get_corrected_facts(fact_table.read(), resent).withColumn(
            "acao", lit(UPDATED)
        )
        changes = warehouse.table(CHANGE_LOG).replace(
            inserted.unionByName(updated, allowMissingColumns=True)
        )

    affected_months = changes.agg(collect_set("mes_anterior")).first()[0]
    if affected_months or numbered.size:
        unchanged = sparse_join(
            fact_table.read_months(affected_months),
            _filter_by_action(changes, UPDATED),
            "fato_id",
            "left_anti",
        )
        fact_table.replace_months(
            affected_months,
            unchanged.union(changes.selectExpr(*FACT_SALES_COLUMNS)),
            last_id=last_id + numbered.size,
        )
    return changes


def sales_corrections_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest record for every source sale, and return the full fact table with each row's action."""
    warehouse = Warehouse.for_load(spark, source, target, STAR_TABLES)
    changes = upsert_sales(warehouse, read_latest_sales(spark, source))
    # Inserted facts have higher ids than all existing ones, so only the updates need a join.
    min_inserted_id = (
        _filter_by_action(changes, INSERTED).agg(F.min("fato_id")).first()[0]
    )
    default_action = when(col("fato_id") >= lit(min_inserted_id), INSERTED).otherwise(
        KEPT
    )
    facts = sparse_join(
        warehouse.read(FACT_SALES),
        _filter_by_action(changes, UPDATED),
        "fato_id",
        "left",
    )
    return facts.withColumn("acao", coalesce("acao", default_action))
