"""Sales summary by month and product, refreshed incrementally from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import RUN_CLOCK, Clock
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.model import FACT_SALES, MONTHLY_SUMMARY, DIM_PRODUCT
from tillhouse.operators.joins import join_preaggregated
from tillhouse.plans import star
from tillhouse.plans.loading.facts import STAR_TABLES, load_sales
from tillhouse.plans.loading.staging import read_latest_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import TableVersion
from tillhouse.sources.warehouse import Warehouse

TOTALS = ("vendas", "vendas_totais", "qtd_total")


def _aggregate_monthly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("ano_mes", DIM_PRODUCT.key).agg(
        *(sum_or_zero(name).alias(name) for name in TOTALS)
    )


def _compute_summary_deltas(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    sales = star.with_sale_dates(facts.filter("vl_total IS NOT NULL")).selectExpr(
        "ano_mes",
        DIM_PRODUCT.sk,
        "1L AS vendas",
        "vl_total AS vendas_totais",
        "qtde AS qtd_total",
    )
    return join_preaggregated(
        sales, star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key), TOTALS
    ).drop(DIM_PRODUCT.sk)


def refresh_summary(
    warehouse: Warehouse, end_version: TableVersion | None = None
) -> None:
    """Refresh the summary up to fact table version ``end_version``, which defaults to the latest.

    The summary's metadata records the last processed version. Facts appended since then are added to their monthly
    totals, months with corrected facts are recomputed, and all other months are left unchanged.
    """
    fact = warehouse.table(FACT_SALES)
    summary = warehouse.table(MONTHLY_SUMMARY)
    end_version = end_version or fact.version()
    last_processed = summary.note("fact_version")
    if last_processed == end_version.number:
        return
    start_version = None if last_processed is None else fact.version(last_processed)
    if start_version is None or None in end_version.rewritten_months(
        start_version
    ) | end_version.added_months(start_version):
        summary.replace(
            _aggregate_monthly_totals(
                _compute_summary_deltas(warehouse, fact.read(end_version))
            ),
            fact_version=end_version.number,
        )
        return
    rewritten_months = end_version.rewritten_months(start_version)
    appended_months = end_version.added_months(start_version) - rewritten_months
    appended_facts = fact.read_added(start_version, end_version).filter(
        fact.month().isin(list(appended_months))
    )
    deltas = _compute_summary_deltas(
        warehouse, appended_facts.union(fact.read_months(rewritten_months, end_version))
    )
    totals = _aggregate_monthly_totals(
        summary.read_months(appended_months).unionByName(deltas)
    )
    summary.replace_months(
        appended_months | rewritten_months, totals, fact_version=end_version.number
    )


def monthly_summary_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Summarise the existing facts, load and merge new and late-arriving sales, and return the summary."""
    warehouse = Warehouse.for_load(spark, source, target, STAR_TABLES)
    initial_version = warehouse.table(FACT_SALES).version()
    run_concurrently(
        spark,
        lambda: refresh_summary(warehouse, initial_version),
        lambda: load_sales(warehouse, read_latest_sales(spark, source), clock().date()),
    )
    refresh_summary(warehouse)
    return warehouse.read(MONTHLY_SUMMARY)
