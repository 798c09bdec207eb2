"""Days of cover, inventory turnover and stockout risk at the current sales rate."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.clock import SCORING_DATE
from tillhouse.functions.labels import first_match
from tillhouse.model import FACT_SALES, DIM_PRODUCT, STOCK_LEVELS
from tillhouse.operators.joins import join_preaggregated
from tillhouse.plans import star
from tillhouse.sources.warehouse import Warehouse

STOCKOUT_RISK_THRESHOLD = 0.2
EXCESS_COVER_DAYS = 180

# Spark has no normal CDF; the logistic approximation 1 / (1 + exp(-1.702 z)) is accurate to within 0.01.
NORMAL_SLOPE = 1.702


def compute_daily_demand(warehouse: Warehouse) -> DataFrame:
    """Compute units sold (``unidades``) per product and day, excluding returns."""
    sales = star.with_sale_dates(warehouse.read(FACT_SALES).filter("qtde > 0")).select(
        DIM_PRODUCT.sk, "dt_venda", "qtde"
    )
    product_sales = join_preaggregated(
        sales, star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key), ["qtde"]
    )
    return product_sales.groupBy(DIM_PRODUCT.key, "dt_venda").agg(
        F.sum("qtde").alias("unidades")
    )


def assess_stock(
    stock_levels: DataFrame, demand: DataFrame, as_of: date, days: int = 84
) -> DataFrame:
    """Compute days of cover, annual turnover and lead-time stockout risk for each product with a stock snapshot.

    ``stock_levels`` has one row per ``cod_produto`` and snapshot date (``dt_posicao``), with the units in stock
    (``estoque``) and supplier lead time (``prazo_dias``). The demand rate averages :func:`compute_daily_demand` over
    the ``days`` before ``as_of``, including days without sales. Lead-time demand is assumed normally distributed.
    """
    start_date = as_of - timedelta(days=days)
    stock = (
        stock_levels.filter(f"dt_posicao <= DATE '{as_of}' AND estoque IS NOT NULL")
        .groupBy(DIM_PRODUCT.key)
        .agg(
            expr("max_by(estoque, dt_posicao) AS estoque"),
            expr("max_by(prazo_dias, dt_posicao) AS prazo_dias"),
            expr(
                f"avg(estoque) FILTER (WHERE dt_posicao >= DATE '{start_date}') AS estoque_medio"
            ),
        )
    )
    demand_stats = (
        demand.filter(f"dt_venda >= DATE '{start_date}' AND dt_venda < DATE '{as_of}'")
        .groupBy(DIM_PRODUCT.key)
        .agg(
            expr(f"sum(unidades) / {days} AS demanda_diaria"),
            expr(
                f"greatest(sum(pow(unidades, 2)) / {days} - pow(sum(unidades) / {days}, 2), 0) AS variance"
            ),
        )
    )
    shortfall = "(demanda_diaria * prazo_dias - estoque)"
    z_score = f"try_divide({shortfall}, sqrt(variance * prazo_dias))"
    status_conditions = {
        "RUPTURA": expr("estoque <= 0"),
        "PARADO": expr("demanda_diaria = 0"),
        "RISCO": expr(f"risco_ruptura > {STOCKOUT_RISK_THRESHOLD}"),
        "EXCESSO": expr(f"cobertura_dias > {EXCESS_COVER_DAYS}"),
    }
    return (
        stock.join(demand_stats, DIM_PRODUCT.key, "left")
        .fillna(0, ["demanda_diaria", "variance"])
        .selectExpr(
            DIM_PRODUCT.key,
            "estoque",
            "prazo_dias",
            "demanda_diaria",
            "try_divide(estoque, demanda_diaria) AS cobertura_dias",
            "try_divide(demanda_diaria * 365, coalesce(estoque_medio, estoque)) AS giro_anual",
            f"coalesce(1 / (1 + exp(-{NORMAL_SLOPE} * {z_score})), double({shortfall} > 0)) AS risco_ruptura",
        )
        .withColumn("situacao", first_match(status_conditions, "NORMAL"))
    )


def stock_report(
    spark: SparkSession, source: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Report days of cover, turnover and stockout risk for the products in ``posicoes_estoque``."""
    warehouse = Warehouse(spark, source)
    return assess_stock(
        warehouse.read(STOCK_LEVELS), compute_daily_demand(warehouse), as_of
    )
