"""Backfill missed days in a single load, with the same result as running one daily load per day.

Running the days sequentially would rewrite every dimension and scan the fact ids once per day. Instead, all days are
merged at once, and a point-in-time lookup matches each sale to the versions that were current on its run date.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.model import (
    FACT_SALES,
    SALE_DIMENSIONS,
    SALES_EXTRACT,
    Dimension,
    Extract,
)
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.operators.versions import get_current_versions
from tillhouse.plans.loading.daily import with_version_starts
from tillhouse.plans.loading.dimensions import merge_dimension
from tillhouse.plans.loading.facts import (
    STAR_TABLES,
    append_sales,
    rejection_reason,
    filter_new_sales,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Warehouse

SALES_LOAD_ATTEMPTS = "stg_vendas_por_execucao"


def get_daily_staged_rows(source_rows: DataFrame, extract: Extract) -> DataFrame:
    """Return the latest row per key and run date (``dt_execucao``), as each daily load would have staged it."""
    return get_latest_per_key(
        source_rows.selectExpr("*", "date(dt_carga) AS dt_execucao"),
        [extract.key, "dt_execucao"],
    )


def _read_after_watermark(
    spark: SparkSession, extracts: str, extract: Extract, watermark: str | None
) -> tuple[DataFrame, str | None]:
    """Return the extract rows after ``watermark``, and the new watermark to store once they are loaded."""
    source_rows = read_extract(spark, extracts, extract.name)
    if watermark:
        source_rows = source_rows.filter(f"dt_carga > TIMESTAMP_NTZ '{watermark}'")
    return (
        source_rows,
        source_rows.selectExpr("string(max(dt_carga))").first()[0] or watermark,
    )


def _catch_up_dimension(
    extracts: str, warehouse: Warehouse, run: int, dimension: Dimension
) -> Lookup:
    """Merge the changes for all new days, and return each key's sorted version history (at most one version per day).

    Reapplying a change would duplicate it, so the table metadata stores a watermark. It also stores the table
    version that ``run`` started from, which every retry reuses until the run's sales are written.
    """
    table = warehouse.table(dimension.name)
    checkpoint = table.note("catch_up", {})
    source_rows, watermark = _read_after_watermark(
        warehouse.spark, extracts, dimension.extract, checkpoint.get("through")
    )
    start_version = (
        checkpoint["from_version"]
        if checkpoint.get("run") == run
        else table.version().number
    )
    new_checkpoint = {"run": run, "from_version": start_version, "through": watermark}
    if not merge_dimension(
        warehouse,
        dimension,
        get_daily_staged_rows(source_rows, dimension.extract),
        catch_up=new_checkpoint,
    ):
        table.annotate(catch_up=new_checkpoint)

    start_snapshot = table.read(table.version(new_checkpoint["from_version"]))
    max_sk = start_snapshot.selectExpr(f"max({dimension.sk})").scalar()
    new_versions = table.read().filter(max_sk.isNull() | (col(dimension.sk) > max_sk))
    initial_versions = get_current_versions(start_snapshot, dimension).withColumn(
        "dt_inicio", lit(None).cast("date")
    )
    version_history = expr(
        f"sort_array(collect_list(struct(dt_inicio AS since, {dimension.sk} AS sk))) AS {dimension.sk}"
    )
    return initial_versions.union(new_versions).groupBy(dimension.key).agg(
        version_history
    ), [dimension.key]


def _filter_attempts_through_first_valid(attempts: DataFrame) -> DataFrame:
    """Keep each sale's first valid load attempt and the rejected ones before it. Expects at most one per day."""
    loaded_at = "min(if(motivo IS NULL, dt_carga, NULL)) OVER (PARTITION BY cod_venda) AS loaded_at"
    return (
        attempts.selectExpr("*", loaded_at)
        .filter("loaded_at IS NULL OR dt_carga <= loaded_at")
        .drop("loaded_at")
    )


def run_catch_up(extracts: str, warehouse: Warehouse) -> None:
    """Load several days of extracts, each as of its own date.

    Safe to rerun after a failure or when more days have arrived: rows up to the watermark of the previous
    catch-up are skipped. Extracts must therefore arrive in ``dt_carga`` order.
    """
    spark = warehouse.spark
    fact_table = warehouse.table(FACT_SALES)
    checkpoint = fact_table.note("catch_up", {"run": 0, "through": None})
    run = checkpoint["run"] + 1
    version_lookups = map_concurrently(
        spark, partial(_catch_up_dimension, extracts, warehouse, run), SALE_DIMENSIONS
    )
    source_sales, watermark = _read_after_watermark(
        spark, extracts, SALES_EXTRACT, checkpoint["through"]
    )
    attempts = join_lookups(
        filter_new_sales(warehouse, get_daily_staged_rows(source_sales, SALES_EXTRACT)),
        *version_lookups,
        profile=source_sales,
    )
    has_started = "version -> version.since IS NULL OR version.since <= dt_execucao"
    surrogate_keys = {
        dim.sk: expr(f"try_element_at(filter({dim.sk}, {has_started}), -1).sk")
        for dim in SALE_DIMENSIONS
    }
    validated = _filter_attempts_through_first_valid(
        attempts.withColumns(surrogate_keys).withColumn("motivo", rejection_reason())
    )
    append_sales(warehouse, warehouse.table(SALES_LOAD_ATTEMPTS).replace(validated))
    fact_table.annotate(catch_up={"run": run, "through": watermark})


def warehouse_catch_up(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill every extract date in ``source``, and return the appended sales with their run dates."""
    warehouse = Warehouse.for_load(spark, source, target, STAR_TABLES)
    fact_table = warehouse.table(FACT_SALES)
    start_version = fact_table.version()
    run_catch_up(source, warehouse)
    run_dates = (
        warehouse.read(SALES_LOAD_ATTEMPTS)
        .filter("motivo IS NULL")
        .selectExpr("cod_venda AS cod_venda_origem", "dt_execucao")
    )
    appended = with_version_starts(
        warehouse, fact_table.read_added(start_version)
    ).join(run_dates, "cod_venda_origem")
    return appended.select(
        "cod_venda_origem",
        "dt_execucao",
        "data_sk",
        "vl_total",
        "inicio_cliente",
        "inicio_produto",
        "inicio_vendedor",
    )
