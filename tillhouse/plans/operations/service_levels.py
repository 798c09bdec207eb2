"""SLA reports for load reliability and sales data latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, min_by, when

from tillhouse.functions.dates import count_minute_boundaries
from tillhouse.model import RUN_LOG, SALES_EXTRACT
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.rows import get_earliest_per_key
from tillhouse.plans.loading.facts import filter_new_sales
from tillhouse.plans.operations.run_log import FAILED, SUCCESS, TIME_LIMIT_MINUTES
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def _compute_median_and_p95(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return (
        compute_exact_quantiles(df, value_col, (50, 95), group_cols)
        .groupBy(*group_cols)
        .agg(
            min_by("quantile", "percent").alias(f"mediana_{value_col}"),
            max_by("quantile", "percent").alias(f"p95_{value_col}"),
        )
    )


def load_sla_report(
    spark: SparkSession, source: str, limit_minutes: int = TIME_LIMIT_MINUTES
) -> DataFrame:
    """Report successes, failures and load durations per package and month.

    A run that is unfinished, or whose end time precedes its start time, is counted but has a null duration.
    """
    group_cols = ["package_name", "ano_mes"]
    runs = (
        Warehouse(spark, source)
        .read(RUN_LOG)
        .filter("package_name IS NOT NULL AND start_time IS NOT NULL")
        .selectExpr("*", "year(start_time) * 100 + month(start_time) AS ano_mes")
        .withColumn(
            "minutos",
            when(
                expr("end_time >= start_time"),
                count_minute_boundaries("start_time", "end_time"),
            ),
        )
    )
    counts = runs.groupBy(*group_cols).agg(
        expr("count(*) AS execucoes"),
        expr(f"count_if(status = '{SUCCESS}') AS sucessos"),
        expr(f"count_if(status = '{FAILED}') AS falhas"),
        expr(f"count_if(status = '{SUCCESS}') / count(*) AS taxa_sucesso"),
        expr(f"count_if(minutos > {limit_minutes}) AS acima_do_limite"),
    )
    return counts.join(
        _compute_median_and_p95(runs, "minutos", group_cols), group_cols, "left"
    )


def data_latency_report(
    spark: SparkSession,
    source: str,
    allowed_days: int = 1,
    warehouse: str | None = None,
) -> DataFrame:
    """Report the latency in days from sale to first delivery, per arrival date, for sales not yet loaded."""
    source_sales = read_extract(spark, source, SALES_EXTRACT.name).select(
        "cod_venda", "dt_venda", "dt_carga"
    )
    new_sales = filter_new_sales(
        Warehouse(spark, warehouse or source),
        get_earliest_per_key(source_sales, ["cod_venda"]),
    )
    latencies = materialize(
        new_sales.selectExpr(
            "date(dt_carga) AS dt_chegada", "datediff(dt_carga, dt_venda) AS dias"
        )
    )
    counts = latencies.groupBy("dt_chegada").agg(
        expr("count(*) AS vendas"),
        expr(f"count_if(dias > {allowed_days}) AS atrasadas"),
        expr("count_if(dias < 0) AS futuras"),
        expr("max(dias) AS maximo_dias"),
    )
    report = counts.join(
        _compute_median_and_p95(latencies, "dias", ["dt_chegada"]), "dt_chegada"
    )
    return report.selectExpr("* EXCEPT (maximo_dias)", "maximo_dias")
