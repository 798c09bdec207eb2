"""Customer retention and churn. Purchases are pre-aggregated by customer and month to bound window sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.dates import month_to_ordinal, ordinal_to_month
from tillhouse.functions.numbers import ratio
from tillhouse.plans import star
from tillhouse.sources.warehouse import Warehouse


def _get_active_months(warehouse: Warehouse) -> DataFrame:
    return star.aggregate_customer_spending(warehouse, "ano_mes").withColumn(
        "month", month_to_ordinal("ano_mes")
    )


def cohort_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention and lifetime value for cohorts defined by the month of first purchase."""
    cohorts = (
        _get_active_months(Warehouse(spark, source))
        .selectExpr("*", "min(month) OVER (PARTITION BY cod_cliente) AS joined")
        .groupBy(
            ordinal_to_month("joined").alias("coorte"), expr("month - joined AS meses")
        )
        .agg(count("*").alias("compradores"), F.sum("valor").alias("receita"))
    )
    window = "OVER (PARTITION BY coorte ORDER BY meses)"
    totals = cohorts.selectExpr(
        "*",
        f"first(compradores) {window} AS tamanho",
        f"sum(receita) {window} AS acumulada",
    )
    return totals.select(
        "coorte",
        "meses",
        "tamanho",
        "compradores",
        ratio("compradores", "tamanho").alias("retencao"),
        "receita",
        ratio("acumulada", "tamanho").alias("ltv"),
    )


def monthly_customer_churn(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers in every month from the first purchase to the last."""
    monthly_counts = (
        _get_active_months(Warehouse(spark, source))
        .selectExpr(
            "month",
            "month - lag(month) OVER (PARTITION BY cod_cliente ORDER BY month) AS gap",
        )
        .groupBy("month")
        .agg(
            expr(
                "struct(count(*) AS ativos, count_if(gap IS NULL) AS novos, count_if(gap = 1) AS retidos) AS counts"
            )
        )
    )
    # Collect the counts into one map to fill in months without purchases. The calendar bounds it to 612 entries.
    month_lookup = monthly_counts.selectExpr(
        "sequence(min(month), max(month)) AS span",
        "map_from_entries(collect_list(struct(*))) AS known",
    )
    filled_counts = month_lookup.selectExpr(
        "explode(span) AS month", "known"
    ).selectExpr(
        "month",
        *(
            f"coalesce(known[month].{name}, 0) AS {name}"
            for name in ("ativos", "novos", "retidos")
        ),
        "coalesce(known[month - 1].ativos, 0) AS anteriores",
    )
    return filled_counts.select(
        ordinal_to_month("month").alias("ano_mes"),
        "ativos",
        "novos",
        "retidos",
        expr("ativos - novos - retidos AS reativados"),
        expr("anteriores - retidos AS perdidos"),
        ratio("anteriores - retidos", "anteriores").alias("taxa_churn"),
    )
