"""Weekly demand forecasts per product.

Most products have too few sales for a per-product model. A single pooled regression, trained on historical
forecast origins, learns how to weight a product's recent demand against its long-term demand.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.clock import HOLDOUT_WEEKS_START
from tillhouse.model import FACT_SALES, DIM_PRODUCT
from tillhouse.operators.joins import join_preaggregated
from tillhouse.plans import star
from tillhouse.plans.models.evaluation import (
    feature_vector,
    fit_log_amount,
    compute_squared_log_errors,
    predicted_amount,
    report_model_metrics,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

FORECASTS = "previsao_demanda"
HORIZON_WEEKS = 4
LOOKBACK_WEEKS = (1, 4, 13, 52)
TRAINING_ORIGINS = (-4, -8, -12, -52)
"""Training forecast origins, as week offsets from the cutoff. The last one falls in the same season as the cutoff."""

FEATURES = tuple(f"log_units_{weeks} / least(age, {weeks})" for weeks in LOOKBACK_WEEKS)


def build_demand_histories(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Aggregate prior demand and subsequent weekly demand (``actual``) per product and forecast ``origin``.

    Origin 0 is the cutoff.
    """
    sales = star.with_sale_dates(
        warehouse.read(FACT_SALES).filter("qtde > 0")
    ).selectExpr(
        DIM_PRODUCT.sk,
        f"floor(datediff(dt_venda, DATE '{cutoff}') / 7) AS week",
        "qtde",
    )
    weekly_demand = (
        join_preaggregated(
            sales.filter(f"week < {HORIZON_WEEKS}"),
            star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key),
            ["qtde"],
        )
        .groupBy(DIM_PRODUCT.key, "week")
        .agg(F.sum("qtde").alias("units"))
    )
    actuals_sql = ", ".join(
        f"sum(if(week = {week}, units, 0))" for week in range(HORIZON_WEEKS)
    )
    return (
        weekly_demand.selectExpr(
            "*", f"explode(array{(0, *TRAINING_ORIGINS)}) AS origin"
        )
        .withColumn("week", expr("week - origin"))
        .groupBy(DIM_PRODUCT.key, "origin")
        .agg(
            expr("-min(week) AS age"),
            expr("sum(if(week = -1, units, 0)) AS last_week"),
            expr(f"array({actuals_sql}) AS actual"),
            *(
                expr(
                    f"sum(if(week < 0 AND week >= -{n}, log1p(units), 0)) AS log_units_{n}"
                )
                for n in LOOKBACK_WEEKS
            ),
        )
        .filter("age > 0")
    )


def demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_WEEKS_START,
) -> DataFrame:
    """Return forecast and actual unit sales per product for each of the four weeks from ``cutoff``.

    The model trains only on sales before the cutoff. Its error is reported against two baselines: a zero forecast
    and a naive forecast that repeats the last week.
    """
    output = Warehouse.for_output(spark, target)
    histories = materialize(build_demand_histories(Warehouse(spark, source), cutoff))
    mean_log_units = f"aggregate(actual, 0D, (total, units) -> total + log1p(units)) / {HORIZON_WEEKS}"
    model = fit_log_amount(histories.filter("origin < 0"), FEATURES, mean_log_units)
    predictions = (
        model.transform(
            histories.filter("origin = 0").withColumn(
                "features", feature_vector(FEATURES)
            )
        )
        .withColumn("unidades_previstas", predicted_amount())
        .selectExpr("*", "posexplode(actual) AS (week, unidades_reais)")
        .withColumn("semana", expr(f"date_add(DATE '{cutoff}', 7 * week)"))
    )
    forecasts = {
        "erro_modelo": "unidades_previstas",
        "erro_zero": "0",
        "erro_ultima_semana": "last_week",
    }
    report_model_metrics(
        output,
        FORECASTS,
        compute_squared_log_errors(predictions, "unidades_reais", forecasts),
    )
    return output.table(FORECASTS).replace(
        predictions.select(
            DIM_PRODUCT.key, "semana", "unidades_previstas", "unidades_reais"
        )
    )
