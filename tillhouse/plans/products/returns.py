"""Product returns analysis. A return is stored as a sale with a negative quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio
from tillhouse.model import DIM_PRODUCT
from tillhouse.operators.joins import join_preaggregated
from tillhouse.plans import star
from tillhouse.sources.warehouse import Warehouse

AMOUNTS = {
    "unidades_vendidas": "greatest(bigint(qtde), 0)",
    "unidades_devolvidas": "greatest(-bigint(qtde), 0)",
    "receita_bruta": "if(qtde < 0, 0, vl_total)",
    "valor_devolvido": "if(qtde < 0, -vl_total, 0)",
}


def product_returns(spark: SparkSession, source: str) -> DataFrame:
    """Split each product's monthly revenue into gross sales and returns. Other reports show net revenue."""
    warehouse = Warehouse(spark, source)
    line_items = star.with_sale_dates(star.read_sales(warehouse)).selectExpr(
        DIM_PRODUCT.sk,
        "ano_mes",
        *(f"{expr} AS {name}" for name, expr in AMOUNTS.items()),
    )
    return (
        join_preaggregated(
            line_items,
            star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key),
            list(AMOUNTS),
        )
        .groupBy(DIM_PRODUCT.key, "ano_mes")
        .agg(*(F.sum(name).alias(name) for name in AMOUNTS))
        .withColumn("taxa_devolucao", ratio("unidades_devolvidas", "unidades_vendidas"))
    )
