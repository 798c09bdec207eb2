"""Pricing analysis: discounts from list price, price change impact and price elasticity of demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    explode,
    greatest,
    least,
    lit,
)

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.model import FACT_SALES, DIM_PRODUCT
from tillhouse.operators.joins import join_preaggregated, join_lookups
from tillhouse.operators.ordering import has_large_groups, with_lag_lead
from tillhouse.operators.versions import join_version_as_of
from tillhouse.plans import star
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

FLAT_SLOPE_TOLERANCE = 1e-6


def list_price_at_sale(spark: SparkSession, source: str) -> DataFrame:
    """Look up the list price as of each sale date and compute the discount.

    A fact row references the version that was current at load time, which can differ for a late-arriving sale.
    """
    warehouse = Warehouse(spark, source)
    facts = star.with_sale_dates(warehouse.read(FACT_SALES)).select(
        "fato_id", DIM_PRODUCT.sk, "dt_venda", "valor_unitario"
    )
    sales = join_lookups(
        facts, star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key)
    ).filter("cod_produto IS NOT NULL")
    date_range = facts.agg(F.min("dt_venda"), F.max("dt_venda")).first()
    sales_with_prices = join_version_as_of(
        sales,
        "dt_venda",
        date_range,
        warehouse.read(DIM_PRODUCT.name),
        DIM_PRODUCT,
        ["preco_atual"],
    )
    return sales_with_prices.selectExpr(
        "fato_id",
        DIM_PRODUCT.key,
        "dt_venda",
        "version.produto_sk AS produto_sk_vigente",
        "version.preco_atual AS preco_de_lista",
        "version.preco_atual - valor_unitario AS desconto",
    )


def detect_price_changes(warehouse: Warehouse) -> DataFrame:
    """Return the product versions whose list price differs from the previous version's."""
    versions = warehouse.read(DIM_PRODUCT.name).select(
        DIM_PRODUCT.sk, DIM_PRODUCT.key, "dt_inicio", "preco_atual"
    )
    is_skewed = has_large_groups(versions, [DIM_PRODUCT.key])
    return (
        with_lag_lead(
            versions,
            [DIM_PRODUCT.key],
            ["dt_inicio", DIM_PRODUCT.sk],
            "preco_atual",
            is_skewed,
            previous=-1,
        )
        .filter("preco_atual != previous.preco_atual")
        .selectExpr(
            DIM_PRODUCT.sk,
            DIM_PRODUCT.key,
            "dt_inicio AS dt_mudanca",
            "previous.preco_atual AS preco_anterior",
            "preco_atual AS preco_novo",
        )
    )


def price_change_impact(spark: SparkSession, source: str, days: int = 28) -> DataFrame:
    """Compare a product's units and revenue in the ``days`` before and after each list price change.

    The range join between change dates and sale dates uses bins of ``days`` days. Each change maps to three bins,
    so the join stays small regardless of how many sales and versions a product has.
    """
    warehouse = Warehouse(spark, source)
    changes = materialize(detect_price_changes(warehouse))
    change_keys = [DIM_PRODUCT.key, "dt_mudanca"]
    daily_sales = star.aggregate_product_sales(warehouse, "dt_venda", DIM_PRODUCT.key)
    daily_sales = daily_sales.selectExpr(
        "*", f"floor(unix_date(dt_venda) / {days}) AS block"
    )
    bin_expr = f"floor(unix_date(dt_mudanca) / {days})"
    change_bins = (
        changes.select(*change_keys)
        .distinct()
        .selectExpr("*", f"explode(sequence({bin_expr} - 1, {bin_expr} + 1)) AS block")
    )
    period_conditions = {
        "antes": f"distance BETWEEN -{days} AND -1",
        "depois": f"distance BETWEEN 0 AND {days - 1}",
    }
    agg_exprs = {
        f"{measure}_{period}": F.expr(f"sum({measure}) FILTER (WHERE {condition})")
        for measure in ("unidades", "receita")
        for period, condition in period_conditions.items()
    }
    period_totals = (
        daily_sales.join(change_bins, [DIM_PRODUCT.key, "block"])
        .withColumn("distance", datediff("dt_venda", "dt_mudanca"))
        .groupBy(*change_keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return join_lookups(changes, (period_totals, change_keys)).fillna(
        0, list(agg_exprs)
    )


def _fit_demand_curves(warehouse: Warehouse, least_prices: int) -> DataFrame:
    facts = star.with_sale_dates(
        warehouse.read(FACT_SALES).filter("qtde > 0 AND valor_unitario > 0")
    )
    sales = facts.select(DIM_PRODUCT.sk, "valor_unitario", "data_sk", "qtde")
    demand_by_price = (
        join_preaggregated(
            sales, star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key), ["qtde"]
        )
        .groupBy(DIM_PRODUCT.key, "valor_unitario")
        .agg(
            sum_or_zero("qtde").alias("unidades"),
            count_distinct("data_sk").alias("dias"),
        )
    )
    return (
        demand_by_price.groupBy(DIM_PRODUCT.key)
        .agg(
            F.expr("count(*) AS precos"),
            F.expr("sum(unidades) AS unidades"),
            F.expr("sum(unidades * valor_unitario) AS receita"),
            F.expr("regr_slope(ln(unidades / dias), ln(valor_unitario)) AS slope"),
        )
        .filter(f"precos >= {least_prices}")
        .selectExpr(
            "* EXCEPT (slope)",
            f"if(abs(slope) < {FLAT_SLOPE_TOLERANCE}, 0D, slope) AS elasticidade",
        )
    )


def price_elasticity(
    spark: SparkSession, source: str, least_prices: int = 3
) -> DataFrame:
    """Estimate each product's price elasticity as the regression slope of log daily units on log price paid."""
    return _fit_demand_curves(Warehouse(spark, source), least_prices).drop("receita")


def price_scenario(
    spark: SparkSession,
    source: str,
    percents: Sequence[int] = (-10, -5, 5, 10),
    lowest_elasticity: float = -5.0,
    highest_elasticity: float = 0.0,
    least_prices: int = 3,
) -> DataFrame:
    """Project each product's units and revenue for each percentage price change in ``percents``.

    Each product's elasticity is clamped to the given bounds: a slope fitted to few prices can be unstable,
    and a positive slope indicates that prices rose along with demand, not that higher prices increase sales.
    """
    if min(percents) <= -100:
        raise ValueError("a price cannot fall by 100% or more")
    clamped_elasticity = greatest(
        least("elasticidade", lit(highest_elasticity)), lit(lowest_elasticity)
    )
    scenarios = _fit_demand_curves(Warehouse(spark, source), least_prices).select(
        DIM_PRODUCT.key,
        explode(lit(list(percents))).alias("variacao"),
        clamped_elasticity.alias("elasticidade"),
        col("unidades").alias("unidades_base"),
        col("receita").alias("receita_base"),
    )
    return scenarios.selectExpr(
        "*",
        "unidades_base * pow(1 + variacao / 100, elasticidade) AS unidades_projetadas",
        "receita_base * pow(1 + variacao / 100, 1 + elasticidade) AS receita_projetada",
    )
