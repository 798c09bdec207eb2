"""Low-cost approximate aggregations for cases where a small, known error is acceptable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tillhouse.model import DIM_CUSTOMER, LINE_TOTAL, DIM_PRODUCT
from tillhouse.operators.joins import join_preaggregated, join_lookups
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.plans import star
from tillhouse.plans.sales.reports import QUARTILES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

BUYER_SKETCHES = "esbocos_clientes"

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# A KLL sketch of this size takes about 200 KB and has a rank error below 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
SKETCHES_PER_MERGE = 1000

# Sketches store doubles, which preserve cent precision for totals below this limit.
EXACT_DOUBLE_LIMIT = 10**13


def approx_quantile_cuts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate line total quartiles per month and overall (month 0), with a rank error within 0.1%.

    Per-task sketches are merged in stages (by task group, by month, then overall), so no single task has to merge
    sketches from all the others, as it would with ``percentile_approx``. Each cut point is an actual total from its
    group. If one is too large for a sketch to represent exactly, that group falls back to exact quantiles.
    """
    sales_df = star.with_sale_dates(star.read_sales(Warehouse(spark, source)))
    estimates_df = materialize(_estimate_quartiles(sales_df))
    imprecise_months = (
        estimates_df.filter(f"abs(corte) >= {EXACT_DOUBLE_LIMIT}")
        .agg(collect_set("ano_mes"))
        .first()[0]
    )
    approx_df = estimates_df.filter(~col("ano_mes").isin(imprecise_months)).withColumn(
        "corte", col("corte").cast(LINE_TOTAL)
    )
    if not imprecise_months:
        return approx_df
    fallback_df = sales_df.withColumn(
        "ano_mes", expr("explode(array(ano_mes, 0))")
    ).filter(col("ano_mes").isin(imprecise_months))
    exact_df = compute_exact_quantiles(fallback_df, "vl_total", QUARTILES, ["ano_mes"])
    return approx_df.union(exact_df.select("ano_mes", "percent", "n", "floor"))


def _estimate_quartiles(sales_df: DataFrame) -> DataFrame:
    merge_aggs = (
        F.sum("vendas").alias("vendas"),
        expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    ranks_sql = ", ".join(f"{percent / 100}D" for percent in QUARTILES)
    quartiles_sql = f"map_from_arrays(array{QUARTILES}, kll_sketch_get_quantile_double(sketch, array({ranks_sql})))"
    return (
        sales_df.selectExpr(
            "ano_mes", "double(vl_total) AS total", "spark_partition_id() AS task"
        )
        .groupBy("ano_mes", expr(f"task div {SKETCHES_PER_MERGE}"))
        .agg(
            count("*").alias("vendas"),
            expr(f"kll_sketch_agg_double(total, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .groupBy("ano_mes")
        .agg(*merge_aggs)
        .withColumn("ano_mes", expr("explode(array(ano_mes, 0))"))
        .groupBy("ano_mes")
        .agg(*merge_aggs)
        .selectExpr(
            "ano_mes", "vendas", f"explode({quartiles_sql}) AS (percentil, corte)"
        )
        .selectExpr("ano_mes", "percentil", "vendas", "corte")
    )


def estimate_buyers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each category's distinct buyers by month (yyyyMM), year (yyyy) and overall (0)."""
    return (
        sketches_df.selectExpr(
            "*", "explode(array(ano_mes, int(ano_mes div 100), 0)) AS periodo"
        )
        .groupBy("categoria", "periodo")
        .agg(
            F.sum("vendas").alias("vendas"),
            hll_sketch_estimate(hll_union_agg("esboco")).alias("clientes"),
        )
    )


def approx_distinct_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of buyers per category and month, and return distinct buyer estimates per period."""
    warehouse = Warehouse(spark, source)
    sales_df = (
        star.with_sale_dates(star.read_sales(warehouse))
        .filter("cliente_sk IS NOT NULL")
        .select("ano_mes", DIM_CUSTOMER.sk, DIM_PRODUCT.sk)
    )
    sketches_df = (
        join_lookups(sales_df, star.attributes(warehouse, DIM_PRODUCT, "categoria"))
        .filter("categoria IS NOT NULL")
        .groupBy("categoria", "ano_mes")
        .agg(
            count("*").alias("vendas"),
            hll_sketch_agg(DIM_CUSTOMER.sk, SKETCH_BITS).alias("esboco"),
        )
    )
    return estimate_buyers_per_period(
        Warehouse.for_output(spark, target).table(BUYER_SKETCHES).replace(sketches_df)
    )


def approx_best_sellers(
    spark: SparkSession, source: str, share: float = 0.005
) -> DataFrame:
    """Return the products that account for at least ``share`` of all sale lines.

    The counts are exact even though an estimate would suffice: a product's versions must be aggregated before any
    can be pruned, and map-side counting costs no more than a sketch.
    """
    warehouse = Warehouse(spark, source)
    lines_df = star.read_sales(warehouse).selectExpr(DIM_PRODUCT.sk, "1 AS linhas")
    joined_df = join_preaggregated(
        lines_df, star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key), ["linhas"]
    )
    counts_df = joined_df.groupBy(DIM_PRODUCT.key).agg(
        F.sum("linhas").alias("vendas_estimadas")
    )
    total_count = counts_df.selectExpr("sum(vendas_estimadas)").scalar()
    return counts_df.withColumn("total_vendas", total_count).filter(
        f"vendas_estimadas >= total_vendas * {share}"
    )
