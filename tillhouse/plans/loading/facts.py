"""Append each sale to the fact table exactly once.

Sales that are already loaded are skipped. The rest are either appended, referencing the dimension versions that
are current at load time, or recorded as rejected with a reason. No sale is silently dropped.
"""

from __future__ import annotations

from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    trunc,
)

from tillhouse.clock import RUN_CLOCK, Clock
from tillhouse.functions.dates import date_key, in_calendar
from tillhouse.functions.labels import first_match
from tillhouse.functions.numbers import line_total
from tillhouse.model import (
    FACT_SALES,
    FACT_SALES_COLUMNS,
    QUARANTINE,
    REJECTS,
    SALE_DIMENSIONS,
    SALE_FIELDS,
    SALES_EXTRACT,
)
from tillhouse.operators.joins import (
    join_lookups,
    prune_by_batch_ranges,
    filter_new_keys,
)
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.operators.versions import build_current_version_lookup
from tillhouse.plans.loading.staging import read_latest_sales
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

STAR_TABLES = (FACT_SALES, *(dimension.name for dimension in SALE_DIMENSIONS))

# Rejection reasons for invalid sale data. An unknown business key, by contrast, may be a late-arriving dimension.
BAD_DATE = "DATA_FORA_DO_CALENDARIO"
NO_QUANTITY = "QTDE_NULA"
NO_PRICE = "VALOR_NULO"


class InvalidSaleError(ValueError):
    """Raised in strict mode when a sale has a null measure or a date outside the calendar."""


class LoadResult(NamedTuple):
    appended: int
    rejected: int


def filter_new_sales(
    warehouse: Warehouse, sales: DataFrame, repeats: bool = False
) -> DataFrame:
    """Return the sales not yet in the fact table, matching on key only. Set ``repeats`` if keys may repeat often."""
    return filter_new_keys(
        sales,
        warehouse.read(FACT_SALES).selectExpr("cod_venda_origem AS cod_venda"),
        "cod_venda",
        repeats,
    )


def with_current_keys(
    warehouse: Warehouse, sales: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add the current customer, product and seller surrogate keys; null for an unknown business key."""
    batch = sales if profile is None else profile
    version_lookups = map_concurrently(
        warehouse.spark,
        lambda dimension: build_current_version_lookup(
            warehouse.read(dimension.name), dimension, batch, [dimension.sk]
        ),
        SALE_DIMENSIONS,
    )
    return join_lookups(sales, *version_lookups, profile=batch)


def _sale_rejection_rules() -> dict[str, Column]:
    return {
        BAD_DATE: ~in_calendar("dt_venda") | isnull("dt_venda"),
        NO_QUANTITY: isnull("qtde"),
        NO_PRICE: isnull("valor_unitario"),
    }


def rejection_reason() -> Column:
    """Return the first rule a sale fails after surrogate key lookup, or null. Zero and negative measures are valid."""
    return first_match(
        {
            "CLIENTE_DESCONHECIDO": isnull("cliente_sk"),
            "PRODUTO_DESCONHECIDO": isnull("produto_sk"),
            "VENDEDOR_DESCONHECIDO": isnull("vendedor_sk"),
            **_sale_rejection_rules(),
        }
    )


def validate_sales(
    warehouse: Warehouse, sales: DataFrame, repeats: bool = False
) -> DataFrame:
    """Return the new sales with their current surrogate keys and a rejection reason (``motivo``), null if valid."""
    sales_with_keys = with_current_keys(
        warehouse, filter_new_sales(warehouse, sales, repeats), profile=sales
    )
    return sales_with_keys.withColumn("motivo", rejection_reason())


def derived_fact_columns() -> dict[str, Column]:
    """Return the expressions for the fact columns derived from a sale."""
    return {
        "data_sk": date_key("dt_venda"),
        "vl_total": line_total(),
        "cod_venda_origem": col("cod_venda"),
    }


def build_fact_rows(numbered: DataFrame, last_id: int) -> DataFrame:
    """Convert accepted sales to fact rows, offsetting their 1-based ``fato_id`` by ``last_id``."""
    return numbered.withColumns(
        {**derived_fact_columns(), "fato_id": col("fato_id") + last_id}
    ).selectExpr(*FACT_SALES_COLUMNS)


def get_last_fact_id(fact_table: Table) -> int:
    """Return the highest ``fato_id``. Loads store it in the table metadata, so only the first needs a scan."""
    return (
        fact_table.note("last_id")
        or fact_table.read().agg(F.max("fato_id")).first()[0]
        or 0
    )


def record_rejects(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Append rejected sales to the rejects table, skipping those already recorded for the same run date."""
    table = warehouse.table(REJECTS)
    if table.version().folders:
        existing_rejects = prune_by_batch_ranges(table.read(), rejected, "dt_execucao")
        join_condition = " AND ".join(
            f"new.{name} <=> old.{name}"
            for name in [*SALE_FIELDS, "dt_execucao", "motivo"]
        )
        rejected = rejected.alias("new").join(
            existing_rejects.alias("old"), expr(join_condition), "left_anti"
        )
    table.append(rejected)


def fail_on_invalid(validated: DataFrame) -> None:
    """Raise if any sale has a null measure or a date outside the calendar, regardless of other rejection reasons."""
    invalid_sale = (
        validated.withColumn("motivo", first_match(_sale_rejection_rules()))
        .filter("motivo IS NOT NULL")
        .first()
    )
    if invalid_sale:
        raise InvalidSaleError(f"sale {invalid_sale.cod_venda}: {invalid_sale.motivo}")


def append_sales(
    warehouse: Warehouse, validated: DataFrame, strict: bool = False, **notes: Any
) -> LoadResult:
    """Write validated sales, which include their run date (``dt_execucao``), to the rejects and fact tables.

    The fact table is written last because a rerun uses it to decide which sales to skip.
    """
    fact_table = warehouse.table(FACT_SALES)
    with scratch_scope():
        # Accepted sales sort first, so their ids have no gaps, and both writes share one computation.
        # Each batch is numbered in month order, so the same sort also sets the fact table's file layout.
        sort_keys = [
            asc_nulls_first("motivo"),
            "dt_carga",
            trunc("dt_venda", "month"),
            "cod_venda",
        ]
        numbered, total_count = add_row_numbers(validated, sort_keys, "fato_id")
        if strict:
            fail_on_invalid(numbered)
        accepted = numbered.filter("motivo IS NULL")
        appended_count, last_id, _ = run_concurrently(
            warehouse.spark,
            accepted.count,
            lambda: get_last_fact_id(fact_table),
            lambda: record_rejects(warehouse, numbered.filter("motivo IS NOT NULL")),
        )
        if appended_count:
            fact_table.append(
                build_fact_rows(accepted, last_id),
                in_ranges=True,
                last_id=last_id + appended_count,
                **notes,
            )
    return LoadResult(appended_count, total_count - appended_count)


def load_sales(
    warehouse: Warehouse,
    staged: DataFrame,
    run_date: date,
    strict: bool = False,
    **notes: Any,
) -> LoadResult:
    """Validate and load staged sales for ``run_date``. Expects one row per sale."""
    validated = validate_sales(warehouse, staged).withColumn(
        "dt_execucao", lit(run_date)
    )
    return append_sales(warehouse, validated, strict, **notes)


def load_sales_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Append the source sales using the existing dimensions, and return the new facts."""
    warehouse = Warehouse.for_load(spark, source, target, STAR_TABLES)
    fact_table = warehouse.table(FACT_SALES)
    start_version = fact_table.version()
    load_sales(warehouse, read_latest_sales(spark, source), clock().date(), strict)
    return fact_table.read_added(start_version)


def retry_rejected_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
    warehouse: str | None = None,
) -> DataFrame:
    """Load quarantined sales whose customer, product or seller has since arrived, and return each sale's status.

    The daily load only retries resent sales, so this job is needed to handle late-arriving dimensions. It reads the
    source's ``quarentena_vendas`` table, falling back to the ``vendas_rejeitadas`` written by earlier loads. The
    quarantine table is overwritten last, with the sales that are still rejected and their current reasons.
    """
    target_warehouse = Warehouse.for_load(
        spark, warehouse or source, target, STAR_TABLES
    )
    source_warehouse = Warehouse(spark, source)
    fact_table = target_warehouse.table(FACT_SALES)
    quarantine_name = (
        QUARANTINE if source_warehouse.table(QUARANTINE).exists() else REJECTS
    )
    quarantined = get_latest_per_key(
        source_warehouse.read(quarantine_name).select(*SALES_EXTRACT.columns),
        ["cod_venda"],
    )
    validated = materialize(
        validate_sales(target_warehouse, quarantined).withColumn(
            "dt_execucao", lit(clock().date())
        )
    )
    start_version = fact_table.version()
    append_sales(target_warehouse, validated.filter("motivo IS NULL"))
    rejected = target_warehouse.table(quarantine_name).replace(
        validated.filter("motivo IS NOT NULL")
    )
    loaded = (
        fact_table.read_added(start_version)
        .drop("qtde", "valor_unitario")
        .withColumnRenamed("cod_venda_origem", "cod_venda")
    )
    status = first_match(
        {"REJEITADA": isnotnull("motivo"), "CARREGADA": isnotnull("fato_id")},
        "JA_CARREGADA",
    )
    return (
        quarantined.select("cod_venda")
        .join(rejected.select("cod_venda", "motivo"), "cod_venda", "left")
        .join(loaded, "cod_venda", "left")
        .select(
            "cod_venda",
            status.alias("situacao"),
            "motivo",
            *loaded.drop("cod_venda").columns,
        )
    )


def sales_fact_rejects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Quarantine and return the source sales that currently fail validation. No facts are loaded.

    With ``strict``, a null measure or an invalid date fails the job after the quarantine table is written.
    """
    validated = validate_sales(
        Warehouse(spark, warehouse or source), read_latest_sales(spark, source)
    )
    rejected = validated.filter("motivo IS NOT NULL").selectExpr(
        *SALE_FIELDS, "source_file", "motivo"
    )
    quarantined = (
        Warehouse.for_output(spark, target)
        .table("stg_vendas_quarentena")
        .replace(rejected)
    )
    if strict:
        fail_on_invalid(quarantined)
    return quarantined


def new_sales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the source sales that are not yet in the fact table, with their line totals."""
    pending_sales = filter_new_sales(
        Warehouse(spark, warehouse or source), read_latest_sales(spark, source)
    )
    return pending_sales.withColumn("vl_total", line_total())


def lookup_surrogate_keys(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Resolve each source sale's business keys to current surrogate keys, or null where there is no match."""
    source_sales = read_latest_sales(spark, source).selectExpr(*SALE_FIELDS)
    return with_current_keys(Warehouse(spark, warehouse or source), source_sales)


def assign_surrogate_keys(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Assign each new sale the next ``fato_id`` in ``cod_venda`` order. Ids are gap-free and deterministic."""
    target_warehouse = Warehouse(spark, warehouse or source)
    new_keys = filter_new_sales(
        target_warehouse, read_latest_sales(spark, source).select("cod_venda")
    )
    numbered, last_id = run_concurrently(
        spark,
        lambda: add_row_numbers(new_keys, ["cod_venda"], "fato_id").rows,
        lambda: get_last_fact_id(target_warehouse.table(FACT_SALES)),
    )
    return numbered.withColumn("fato_id", col("fato_id") + last_id)
