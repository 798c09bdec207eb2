"""Streaming monitors for marketplace data quality and pipeline run health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, window

from tillhouse.functions.dates import in_calendar
from tillhouse.functions.numbers import line_total, sum_or_zero
from tillhouse.model import (
    LOAD_METADATA_COLUMNS,
    RUN_LOG,
    SALE_FIELDS,
    SALES_DUMP,
    SALES_DUMP_COLUMNS,
)
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.plans.loading.marketplace import with_typed_sale
from tillhouse.plans.operations.run_log import FAILED
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, Stream

ACCEPTED_LINES = "dump_vendas_aceitas"
REJECTED_LINES = "dump_vendas_rejeitadas"
FILE_QUALITY = "dump_vendas_qualidade"
FILE_QUALITY_COLUMNS = {
    "source_file": "string",
    "aceitas": "bigint",
    "rejeitadas": "bigint",
    "valor_aceito": "decimal(38,2)",
}

RUN_WINDOWS = "execucoes_por_janela"
RUN_WINDOW_COLUMNS = {
    **dict.fromkeys(("inicio", "fim"), "timestamp_ntz"),
    **dict.fromkeys(("execucoes", "falhas", "abertas", "registros"), "bigint"),
}


def _route_lines(warehouse: Warehouse, batch: MicroBatch) -> None:
    is_complete = expr(" AND ".join(f"sale.{name} IS NOT NULL" for name in SALE_FIELDS))
    lines_df = with_typed_sale(batch.rows).withColumn(
        "good", is_complete & in_calendar("sale.dt_venda")
    )
    metrics_df = (
        lines_df.withColumn("vl_total", line_total("sale.qtde", "sale.valor_unitario"))
        .groupBy("source_file")
        .agg(
            expr("count_if(good) AS aceitas"),
            expr("count_if(NOT good) AS rejeitadas"),
            sum_or_zero("if(good, vl_total, NULL)").alias("valor_aceito"),
        )
    )
    outputs = {
        ACCEPTED_LINES: lines_df.filter("good").selectExpr(
            "linha_id", "sale.*", *LOAD_METADATA_COLUMNS
        ),
        REJECTED_LINES: lines_df.filter("NOT good").selectExpr(*SALES_DUMP_COLUMNS),
        FILE_QUALITY: metrics_df,
    }
    map_concurrently(
        warehouse.spark,
        lambda name: batch.append_once(warehouse.table(name), lambda: outputs[name]),
        outputs,
    )


def run_windows(runs: DataFrame) -> DataFrame:
    """Count runs, failures, unfinished runs and processed records in one-hour windows sliding every 15 minutes."""
    return (
        runs.groupBy(window("start_time", "60 minutes", "15 minutes"))
        .agg(
            expr("count(*) AS execucoes"),
            expr(f"count_if(status = '{FAILED}') AS falhas"),
            expr("count_if(end_time IS NULL) AS abertas"),
            sum_or_zero("records_processed").alias("registros"),
        )
        .selectExpr("window.start AS inicio", "window.end AS fim", "* EXCEPT (window)")
    )


def _window_month() -> Column:
    return expr("year(inicio) * 100 + month(inicio)")


def _upsert_windows(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Upsert the batch's updated window totals. Run counts only increase, so the highest count is the latest.

    Only the affected month partitions are rewritten. The write is idempotent, and a retried batch is never
    skipped, because Spark commits its state only when the batch is consumed.
    """
    table = warehouse.table(
        RUN_WINDOWS, RUN_WINDOW_COLUMNS, _window_month
    ).create_if_missing()
    updates_df = materialize(batch.rows)
    if months := updates_df.agg(collect_set(_window_month())).first()[0]:
        table.replace_months(
            months,
            get_latest_per_key(
                table.read_months(months).union(updates_df), ["inicio"], "execucoes"
            ),
        )


DUMP_VALIDATION_STREAM = Stream("dump_validation", SALES_DUMP, _route_lines)

# State stays small: 96 windows per day, regardless of the number of runs.
RUN_HEALTH_STREAM = Stream(
    "run_health",
    RUN_LOG,
    _upsert_windows,
    run_windows,
    arrival_order="log_id",
    state_partitions=4,
)


def stream_dump_validation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Route incoming marketplace lines to a typed table or to quarantine, and return quality metrics per file.

    A line is valid if all its fields parse as their declared types and its date is in the calendar.
    """
    warehouse = Warehouse.for_output(spark, target)
    DUMP_VALIDATION_STREAM.catch_up(warehouse, source, inbox)
    metrics_df = (
        warehouse.table(FILE_QUALITY, FILE_QUALITY_COLUMNS).create_if_missing().read()
    )
    return metrics_df.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in metrics_df.columns[1:])
    )


def stream_run_health(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count incoming runs and failures in sliding one-hour windows, and return all windows."""
    warehouse = Warehouse.for_output(spark, target)
    RUN_HEALTH_STREAM.catch_up(warehouse, source, inbox)
    return (
        warehouse.table(RUN_WINDOWS, RUN_WINDOW_COLUMNS, _window_month)
        .create_if_missing()
        .read()
    )
