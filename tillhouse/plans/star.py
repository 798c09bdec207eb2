"""Business definitions and star schema helpers shared across reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.dates import is_date_key, date_from_key
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.model import DIM_CUSTOMER, FACT_SALES, DIM_PRODUCT, Dimension
from tillhouse.operators.joins import Lookup, join_preaggregated
from tillhouse.sources.warehouse import Warehouse


def read_sales(
    warehouse: Warehouse, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Read fact rows with a non-null total, optionally within a date range. Includes returns and duplicate loads."""
    return warehouse.read_facts(since, until).filter("vl_total IS NOT NULL")


def with_sale_dates(facts_df: DataFrame) -> DataFrame:
    """Filter to rows whose date key is in the calendar, and add the sale date (``dt_venda``) and month (``ano_mes``)."""
    return facts_df.filter(is_date_key("data_sk")).withColumns(
        {"dt_venda": date_from_key("data_sk"), "ano_mes": expr("int(data_sk div 100)")}
    )


def read_purchases(warehouse: Warehouse) -> DataFrame:
    """Read fact rows with a valid date and a positive total, for use in customer analysis."""
    return with_sale_dates(warehouse.read(FACT_SALES).filter("vl_total > 0"))


def attributes(warehouse: Warehouse, dimension: Dimension, *columns: str) -> Lookup:
    """Return a lookup of ``columns`` for all versions of a dimension, with the surrogate key as the join key."""
    return warehouse.read(dimension.name).selectExpr(dimension.sk, *columns), [
        dimension.sk
    ]


def aggregate_customer_spending(warehouse: Warehouse, period_column: str) -> DataFrame:
    """Sum spending (``valor``) across versions by ``cod_cliente`` and ``period_column`` (``dt_venda`` or ``ano_mes``)."""
    purchases_df = read_purchases(warehouse).select(
        DIM_CUSTOMER.sk, period_column, "vl_total"
    )
    joined_df = join_preaggregated(
        purchases_df,
        attributes(warehouse, DIM_CUSTOMER, DIM_CUSTOMER.key),
        ["vl_total"],
    )
    return joined_df.groupBy(DIM_CUSTOMER.key, period_column).agg(
        F.sum("vl_total").alias("valor")
    )


def aggregate_product_sales(
    warehouse: Warehouse, period_column: str, *product_columns: str
) -> DataFrame:
    """Sum revenue (``receita``) and units (``unidades``) by ``product_columns`` and ``period_column``."""
    sales_df = with_sale_dates(read_sales(warehouse)).select(
        DIM_PRODUCT.sk, period_column, "vl_total", "qtde"
    )
    joined_df = join_preaggregated(
        sales_df,
        attributes(warehouse, DIM_PRODUCT, *product_columns),
        ["vl_total", "qtde"],
    )
    return joined_df.groupBy(*product_columns, period_column).agg(
        F.sum("vl_total").alias("receita"), sum_or_zero("qtde").alias("unidades")
    )
