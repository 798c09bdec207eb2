"""Standard sales reports. Monetary amounts are summed as decimals, so totals are exact to the cent.

Reports cover all sales by default. If ``since`` or ``until`` (both inclusive) is given, sales are filtered to that
period, and thresholds and tiers are computed within it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.labels import season
from tillhouse.functions.numbers import ratio, rounded_quotient, sum_or_zero
from tillhouse.model import LINE_TOTAL, MEASURES, DIM_PRODUCT, DIM_SELLER
from tillhouse.operators.joins import join_preaggregated, join_lookups
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.plans import star
from tillhouse.plans.sales.segments import (
    CUSTOMER_TIERS,
    SALE_BANDS,
    SELLER_TIERS,
    Classes,
)
from tillhouse.sources.warehouse import Warehouse

QUARTILES = (25, 50, 75)


def _aggregate_revenue(
    df: DataFrame,
    group_column: str,
    *extra_aggs: Column,
    count: str = "1",
    total: str = "vl_total",
) -> DataFrame:
    """Return the sale count, revenue and mean sale value per group, followed by ``extra_aggs``.

    ``count`` and ``total`` are SQL expressions for the number of sales and the revenue each input row represents.
    """
    totals_df = df.groupBy(group_column).agg(
        expr(f"sum({count}) AS vendas"), expr(f"sum({total}) AS vl_total"), *extra_aggs
    )
    mean = rounded_quotient("vl_total", "vendas").alias("vl_medio")
    return totals_df.select(*totals_df.columns[:3], mean, *totals_df.columns[3:])


def sales_by_band(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report sale count, revenue, mean sale value and units for the low, medium and high value bands."""
    sales_df = star.read_sales(Warehouse(spark, source), since, until)
    banded_df = sales_df.withColumn(SALE_BANDS.column, SALE_BANDS.label(sales_df))
    return _aggregate_revenue(
        banded_df, SALE_BANDS.column, sum_or_zero("qtde").alias("qtde")
    )


def sales_by_season(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report sale count, revenue and mean sale value per southern-hemisphere season, across all years."""
    sales_df = star.read_sales(Warehouse(spark, source), since, until).withColumn(
        "dia", date_from_key("data_sk")
    )
    return _aggregate_revenue(
        sales_df.withColumn("sazonalidade", season("dia")), "sazonalidade"
    )


def _aggregate_by_tier(
    sales_df: DataFrame, tier_spec: Classes, member_count_column: str
) -> DataFrame:
    tiers_df = tier_spec.tiers(sales_df)
    return _aggregate_revenue(
        tiers_df,
        tier_spec.column,
        F.count("*").alias(member_count_column),
        count="vendas",
        total=tier_spec.value,
    )


def sales_by_seller_tier(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report sale count, revenue, mean sale value and seller count per performance tier."""
    return _aggregate_by_tier(
        star.read_sales(Warehouse(spark, source), since, until),
        SELLER_TIERS,
        "vendedores",
    )


def sales_by_customer_tier(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report sale count, revenue, mean sale value and customer count per customer tier."""
    return _aggregate_by_tier(
        star.read_sales(Warehouse(spark, source), since, until),
        CUSTOMER_TIERS,
        "clientes",
    )


def sales_by_month_product(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report revenue, units and mean sale value per month and product. A renamed product has one row per name."""
    warehouse = Warehouse(spark, source)
    sales_df = star.with_sale_dates(star.read_sales(warehouse, since, until))
    sales_df = sales_df.selectExpr(
        "ano_mes", DIM_PRODUCT.sk, "vl_total", "qtde", "1 AS vendas"
    )
    product_lookup = star.attributes(
        warehouse, DIM_PRODUCT, DIM_PRODUCT.key, "descricao"
    )
    return (
        join_preaggregated(sales_df, product_lookup, ["vl_total", "qtde", "vendas"])
        .filter("descricao IS NOT NULL")
        .groupBy("ano_mes", DIM_PRODUCT.key, "descricao")
        .agg(
            F.sum("vl_total").alias("vendas_totais"),
            sum_or_zero("qtde").alias("qtd_total"),
            ratio("sum(vl_total)", "sum(vendas)").alias("ticket_medio"),
        )
        .selectExpr(
            "smallint(ano_mes div 100) AS ano",
            "tinyint(ano_mes % 100) AS mes",
            "* EXCEPT (ano_mes)",
        )
    )


def sales_by_region_category(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report revenue, units, distinct products and distinct sellers with sales per seller region and product category.

    Sales are pre-aggregated by product and seller, so the joins and distinct counts never process raw fact rows.
    """
    warehouse = Warehouse(spark, source)
    facts_df = star.read_sales(warehouse, since, until)
    sales_df = join_lookups(
        facts_df.groupBy(DIM_PRODUCT.sk, DIM_SELLER.sk).agg(
            F.sum("qtde").alias("qtde"), F.sum("vl_total").alias("vl_total")
        ),
        star.attributes(warehouse, DIM_SELLER, "regiao AS regiao_vendedor"),
        star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key, "categoria"),
        profile=facts_df,
    )
    return (
        sales_df.filter("regiao_vendedor IS NOT NULL AND categoria IS NOT NULL")
        .groupBy("regiao_vendedor", "categoria")
        .agg(
            F.sum("vl_total").alias("vendas_totais"),
            sum_or_zero("qtde").alias("qtd_total"),
            count_distinct(DIM_PRODUCT.key).alias("produtos_distintos"),
            count_distinct(DIM_SELLER.sk).alias("vendedores_ativos"),
        )
        .orderBy("regiao_vendedor", "categoria")
    )


def describe_measures(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Report count, mean, standard deviation, min, max and exact quartiles for quantity, unit price and line total."""
    measures_df = star.read_sales(Warehouse(spark, source), since, until).select(
        *MEASURES
    )
    stats_exprs = [
        f"struct('{name}' AS medida, count({name}) AS contagem,"
        f" try_divide(double(sum({name})), count({name})) AS media, stddev_samp({name}) AS desvio_padrao,"
        f" double(min({name})) AS minimo, double(max({name})) AS maximo)"
        for name in MEASURES
    ]
    stats_df = measures_df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")
    values_df = measures_df.unpivot(
        [],
        [col(name).cast(LINE_TOTAL).alias(name) for name in MEASURES],
        "medida",
        "valor",
    )
    quartiles_df = (
        compute_exact_quantiles(values_df, "valor", QUARTILES, ["medida"])
        .groupBy("medida")
        .agg(
            *(
                expr(f"max(quantile) FILTER (WHERE percent = {percent}) AS p{percent}")
                for percent in QUARTILES
            )
        )
    )
    return stats_df.join(quartiles_df, "medida", "left").selectExpr(
        "* EXCEPT (maximo)", "maximo"
    )


def sales_overview(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return a one-row summary: sale count, year range, and distinct category, customer and seller counts."""
    warehouse = Warehouse(spark, source)
    sales_df = star.read_sales(warehouse, since, until)
    sold_products_df = warehouse.read(DIM_PRODUCT.name).join(
        sales_df.select(DIM_PRODUCT.sk).distinct(), DIM_PRODUCT.sk, "left_semi"
    )
    year = F.year(date_from_key("data_sk")).cast("smallint")
    totals_df = sales_df.agg(
        F.count("*").alias("registros"),
        F.min(year).alias("ano_inicial"),
        F.max(year).alias("ano_final"),
    )
    # Separate distinct counts each scan one key column; in a single aggregation, Spark would expand every row.
    return totals_df.withColumns(
        {
            "categorias": sold_products_df.selectExpr(
                "count(DISTINCT categoria)"
            ).scalar(),
            "clientes": sales_df.select("cliente_sk")
            .distinct()
            .selectExpr("count(cliente_sk)")
            .scalar(),
            "vendedores": sales_df.select("vendedor_sk")
            .distinct()
            .selectExpr("count(vendedor_sk)")
            .scalar(),
        }
    )
