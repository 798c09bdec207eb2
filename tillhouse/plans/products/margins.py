"""Gross margin reports by product and supplier.

Margins cover only sales with a known cost (``receita_com_custo``), so missing costs never inflate profit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import ratio, sum_or_zero
from tillhouse.model import DIM_PRODUCT, PRODUCT_COSTS, DIM_SUPPLIER
from tillhouse.operators.versions import get_current_versions
from tillhouse.plans import star
from tillhouse.sources.warehouse import Warehouse


def _aggregate_sales_with_costs(
    warehouse: Warehouse, sales: DataFrame, *period_cols: str
) -> DataFrame:
    """Aggregate sales by product version and ``period_cols`` before joining costs, since each version has one cost."""
    version_sales = sales.groupBy(DIM_PRODUCT.sk, *period_cols).agg(
        expr("count(*) AS vendas"),
        expr("sum(vl_total) AS receita"),
        expr("sum(vl_total) FILTER (WHERE qtde IS NOT NULL) AS counted"),
        expr("sum(qtde) AS units"),
    )
    return version_sales.join(warehouse.read(PRODUCT_COSTS), DIM_PRODUCT.sk, "left")


def _compute_margins(grouped_sales: GroupedData, *label_cols: Column) -> DataFrame:
    totals = grouped_sales.agg(
        *label_cols,
        F.sum("vendas").alias("vendas"),
        F.sum("receita").alias("receita"),
        sum_or_zero("if(custo_unitario IS NULL, NULL, counted)").alias(
            "receita_com_custo"
        ),
        sum_or_zero("units * custo_unitario").alias("custo"),
    )
    margins = totals.selectExpr("*", "receita_com_custo - custo AS margem")
    return margins.withColumn("taxa_margem", ratio("margem", "receita_com_custo"))


def product_margin(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, cost and gross margin per product and per category.

    The margin covers only sales with a known cost.
    """
    warehouse = Warehouse(spark, source)
    version_sales = _aggregate_sales_with_costs(
        warehouse, star.read_sales(warehouse)
    ).join(warehouse.read(DIM_PRODUCT.name), DIM_PRODUCT.sk)
    grouped_sales = version_sales.groupingSets(
        [["categoria", DIM_PRODUCT.key], ["categoria"]], "categoria", DIM_PRODUCT.key
    )
    grouping_level = expr(
        f"if(grouping({DIM_PRODUCT.key}) = 1, 'CATEGORIA', 'PRODUTO') AS nivel"
    )
    return _compute_margins(grouped_sales, grouping_level).selectExpr(
        "nivel", "* EXCEPT (nivel)"
    )


def supplier_margin(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, cost and gross margin per supplier and quarter, to identify declining margins.

    Each sale is attributed to the supplier of the product version sold, using that supplier's current name. Sales
    without a supplier are grouped under a null key, so quarterly totals reconcile with revenue.
    """
    warehouse = Warehouse(spark, source)
    sales = star.with_sale_dates(star.read_sales(warehouse)).selectExpr(
        "*", "year(dt_venda) AS ano", "quarter(dt_venda) AS trimestre"
    )
    version_sales = _aggregate_sales_with_costs(warehouse, sales, "ano", "trimestre")
    supplier_names = get_current_versions(
        warehouse.read(DIM_SUPPLIER.name), DIM_SUPPLIER
    ).select(DIM_SUPPLIER.key, "nome_fornecedor")
    return supplier_names.join(
        _compute_margins(version_sales.groupBy(DIM_SUPPLIER.key, "ano", "trimestre")),
        DIM_SUPPLIER.key,
        "right",
    )
