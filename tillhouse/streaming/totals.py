"""Incremental aggregations over the sales stream.

A sale may be redelivered at any time, so deduplication needs the full history of counted sales. That history is
kept in an append-only ledger table rather than Spark's state store: it is as large as the fact table, and each
batch reads only the range of sale IDs it touches. Totals are then updated from the new ledger entries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.functions.labels import customer_type
from tillhouse.functions.numbers import line_total
from tillhouse.model import LINE_TOTAL, DIM_PRODUCT, SALES_EXTRACT
from tillhouse.operators.joins import (
    join_lookups,
    prune_by_batch_ranges,
    filter_new_keys,
)
from tillhouse.operators.rows import get_earliest_per_key, get_latest_per_key
from tillhouse.operators.versions import build_current_version_lookup
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, Stream

REVENUE_LEDGER = "receita_lancamentos"
REVENUE_LEDGER_COLUMNS = {
    "cod_venda": "bigint",
    "dt_carga": "timestamp_ntz",
    "dt_venda": "date",
    "categoria": "string",
    "qtde": "bigint",
    "vl_total": LINE_TOTAL,
    "sinal": "int",
}
DAILY_REVENUE = "receita_diaria"
DAILY_REVENUE_COLUMNS = {
    "dt_venda": "date",
    "categoria": "string",
    "vendas": "bigint",
    "unidades": "bigint",
    "receita": "decimal(38,2)",
}

CUSTOMER_LEDGER = "cliente_lancamentos"
CUSTOMER_LEDGER_COLUMNS = {
    "cod_venda": "bigint",
    "cod_cliente": "bigint",
    "dt_venda": "date",
    "vl_total": LINE_TOTAL,
}
CURRENT_TOTALS = "cliente_totais_atuais"
CURRENT_TOTAL_COLUMNS = {
    "cod_cliente": "bigint",
    "vendas": "bigint",
    "total_vendas": "decimal(38,2)",
    "primeira_compra": "date",
    "ultima_compra": "date",
}
CUSTOMER_CHANGES = "cliente_totais"
CUSTOMER_CHANGE_COLUMNS = {**CURRENT_TOTAL_COLUMNS, "lote": "bigint"}


def build_revenue_entries(
    warehouse: Warehouse, ledger_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Build ledger entries for new or updated sales, plus reversals (``sinal`` -1) of the entries they supersede."""
    entry_expr = f"struct({', '.join(name for name in REVENUE_LEDGER_COLUMNS if name != 'sinal')})"
    categories = build_current_version_lookup(
        warehouse.read(DIM_PRODUCT.name), DIM_PRODUCT, batch_df, ["categoria"]
    )
    sales_df = join_lookups(
        get_latest_per_key(batch_df, ["cod_venda"]), categories, profile=batch_df
    )
    new_df = sales_df.withColumns(
        {"vl_total": line_total(), "qtde": expr("bigint(qtde)")}
    )
    old_df = get_latest_per_key(
        prune_by_batch_ranges(ledger_df, batch_df, "cod_venda").filter("sinal = 1"),
        ["cod_venda"],
    )
    return (
        new_df.selectExpr("cod_venda", f"{entry_expr} AS new")
        .join(
            old_df.selectExpr("cod_venda", f"{entry_expr} AS old"), "cod_venda", "left"
        )
        .filter("old IS NULL OR new.dt_carga > old.dt_carga")
        .selectExpr("stack(2, new, 1, old, -1) AS (entry, sinal)")
        .filter("entry IS NOT NULL")
        .select("entry.*", "sinal")
    )


def _update_revenue(warehouse: Warehouse, batch: MicroBatch) -> None:
    ledger = warehouse.table(REVENUE_LEDGER, REVENUE_LEDGER_COLUMNS).create_if_missing()
    summary_table = warehouse.table(
        DAILY_REVENUE, DAILY_REVENUE_COLUMNS
    ).create_if_missing()
    entries_df = batch.append_once(
        ledger, lambda: build_revenue_entries(warehouse, ledger.read(), batch.rows)
    )
    if batch.is_missing_from(summary_table):
        deltas_df = entries_df.filter("vl_total IS NOT NULL").selectExpr(
            "dt_venda",
            "categoria",
            "sinal AS vendas",
            "sinal * qtde AS unidades",
            "sinal * vl_total AS receita",
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("vendas", "unidades", "receita")
        )
        totals_df = (
            summary_table.read()
            .unionByName(deltas_df)
            .groupBy("dt_venda", "categoria")
            .agg(*sum_exprs)
        )
        summary_table.replace(totals_df.filter("vendas > 0"), **batch.receipt)


def compute_updated_totals(current_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return updated totals for the customers with ledger entries in ``entries_df``."""
    sales_df = entries_df.selectExpr(
        "cod_cliente",
        "1 AS vendas",
        "vl_total AS total_vendas",
        "dt_venda AS primeira_compra",
        "dt_venda AS ultima_compra",
    )
    return (
        current_df.join(
            sales_df.select("cod_cliente").distinct(), "cod_cliente", "left_semi"
        )
        .unionByName(sales_df)
        .groupBy("cod_cliente")
        .agg(
            F.sum("vendas").alias("vendas"),
            F.sum("total_vendas").alias("total_vendas"),
            F.min("primeira_compra").alias("primeira_compra"),
            F.max("ultima_compra").alias("ultima_compra"),
        )
    )


def _update_customers(warehouse: Warehouse, batch: MicroBatch) -> None:
    ledger = warehouse.table(
        CUSTOMER_LEDGER, CUSTOMER_LEDGER_COLUMNS
    ).create_if_missing()
    change_feed = warehouse.table(
        CUSTOMER_CHANGES, CUSTOMER_CHANGE_COLUMNS
    ).create_if_missing()
    snapshot = warehouse.table(
        CURRENT_TOTALS, CURRENT_TOTAL_COLUMNS
    ).create_if_missing()
    valid_df = batch.rows.withColumn("vl_total", line_total()).filter(
        "vl_total IS NOT NULL"
    )
    deduplicated_df = get_earliest_per_key(valid_df, ["cod_venda"])
    entries_df = batch.append_once(
        ledger, lambda: filter_new_keys(deduplicated_df, ledger.read(), "cod_venda")
    )
    changed_df = batch.append_once(
        change_feed,
        lambda: compute_updated_totals(snapshot.read(), entries_df).withColumn(
            "lote", lit(batch.number)
        ),
    )
    if batch.is_missing_from(snapshot):
        unchanged_df = snapshot.read().join(changed_df, "cod_cliente", "left_anti")
        snapshot.replace(
            unchanged_df.unionByName(changed_df.drop("lote")), **batch.receipt
        )


DAILY_REVENUE_STREAM = Stream("daily_revenue", SALES_EXTRACT.name, _update_revenue)
CUSTOMER_TOTALS_STREAM = Stream(
    "customer_totals", SALES_EXTRACT.name, _update_customers
)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update revenue per sale date and category. A correction replaces its sale, even if it arrives out of order."""
    warehouse = Warehouse.for_load(spark, source, target, [DIM_PRODUCT.name])
    DAILY_REVENUE_STREAM.catch_up(warehouse, source, inbox)
    return (
        warehouse.table(DAILY_REVENUE, DAILY_REVENUE_COLUMNS).create_if_missing().read()
    )


def stream_customer_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each customer's first and last purchase dates and running total, using each sale's first valid version.

    Each batch appends the customers it updated to a change feed, tagged with the batch ID (``lote``). Current totals
    are stored in a separate table so that no batch has to rebuild them from the feed.
    """
    warehouse = Warehouse.for_output(spark, target)
    CUSTOMER_TOTALS_STREAM.catch_up(warehouse, source, inbox)
    current_df = (
        warehouse.table(CURRENT_TOTALS, CURRENT_TOTAL_COLUMNS)
        .create_if_missing()
        .read()
    )
    return current_df.withColumn(
        "novo_recorrente", customer_type("ultima_compra", "primeira_compra")
    )
