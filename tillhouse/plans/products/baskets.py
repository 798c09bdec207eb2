"""Market basket analysis.

Sales have no order number, so a basket is the set of products with the same customer, seller and sale date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DIM_CUSTOMER, FACT_SALES, DIM_PRODUCT, DIM_SELLER
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import join_lookups
from tillhouse.plans import star
from tillhouse.sources.warehouse import Warehouse

BASKET_KEYS = (DIM_CUSTOMER.sk, DIM_SELLER.sk, "data_sk")


def _build_baskets(warehouse: Warehouse, min_baskets: int) -> Baskets:
    sales = star.with_sale_dates(
        warehouse.read(FACT_SALES).filter("qtde > 0 AND vendedor_sk IS NOT NULL")
    )
    line_items = join_lookups(
        sales.select(*BASKET_KEYS, DIM_PRODUCT.sk),
        star.attributes(warehouse, DIM_CUSTOMER, DIM_CUSTOMER.key),
        star.attributes(warehouse, DIM_PRODUCT, "cod_produto AS item"),
    )
    return Baskets(
        line_items.filter("cod_cliente IS NOT NULL AND item IS NOT NULL"),
        BASKET_KEYS,
        min_baskets,
    )


def basket_pairs(spark: SparkSession, source: str, least_baskets: int = 3) -> DataFrame:
    """List product pairs that co-occur in at least ``least_baskets`` baskets, with confidence and lift."""
    baskets = _build_baskets(Warehouse(spark, source), least_baskets)
    return baskets.frequent_pairs().selectExpr(
        "a AS cod_produto_a",
        "b AS cod_produto_b",
        "baskets AS cestas",
        "baskets / with_a AS confianca_ab",
        "baskets / with_b AS confianca_ba",
        f"baskets / with_a * {baskets.total} / with_b AS lift",
    )


def frequent_itemsets(
    spark: SparkSession, source: str, least_baskets: int = 5
) -> DataFrame:
    """List itemsets of three or more products that occur in at least ``least_baskets`` baskets."""
    baskets = _build_baskets(Warehouse(spark, source), least_baskets)
    return baskets.frequent_sets().selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS produtos",
        "size(items) AS tamanho",
        "baskets AS cestas",
        f"baskets / {baskets.total} AS suporte",
    )
