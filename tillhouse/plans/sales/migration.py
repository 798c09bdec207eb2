"""Quarter-over-quarter revenue tier migration for customers and sellers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, get, lit

from tillhouse.functions.labels import first_match
from tillhouse.model import DIM_CUSTOMER, DIM_SELLER, Dimension
from tillhouse.operators.joins import join_preaggregated
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import star
from tillhouse.plans.sales.segments import CUSTOMER_TIERS, SELLER_TIERS, Classes
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def _compute_quarterly_totals(
    warehouse: Warehouse, dimension: Dimension, by_version: bool
) -> DataFrame:
    quarter_sql = "year(dt_venda) * 4 + quarter(dt_venda) - 1 AS period"
    sales_df = star.with_sale_dates(star.read_sales(warehouse)).selectExpr(
        dimension.sk, quarter_sql, "vl_total"
    )
    member_lookup = star.attributes(
        warehouse,
        dimension,
        f"{dimension.sk if by_version else dimension.key} AS codigo",
    )
    return (
        join_preaggregated(sales_df, member_lookup, ["vl_total"])
        .groupBy("codigo", "period")
        .agg(F.sum("vl_total").alias("total"))
    )


def _compute_tier_transitions(totals_df: DataFrame, tier_spec: Classes) -> DataFrame:
    thresholds_df = compute_exact_quantiles(
        totals_df, "total", tier_spec.percents, ["period"]
    )
    # The calendar has 204 quarters, which bounds the size of both this broadcast and each member's window partition.
    thresholds_df = broadcast(
        thresholds_df.groupBy("period").agg(collect_list("floor").alias("cuts"))
    )
    tiers_df = totals_df.join(thresholds_df, "period").selectExpr(
        "*", "size(filter(cuts, cut -> cut < total)) AS tier"
    )
    last_seen = expr(
        "lag(struct(period, tier)) OVER (PARTITION BY codigo ORDER BY period)"
    )
    with_previous_df = tiers_df.withColumn("last_seen", last_seen)
    transition_rules = {
        "NOVO": "last_seen IS NULL",
        "REATIVADO": "was IS NULL",
        "SUBIU": "tier > was",
        "DESCEU": "tier < was",
    }
    labels = lit(list(tier_spec.labels))
    return with_previous_df.withColumn(
        "was", expr("if(last_seen.period = period - 1, last_seen.tier, NULL)")
    ).select(
        "codigo",
        expr("smallint(period div 4) AS ano"),
        expr("tinyint(period % 4 + 1) AS trimestre"),
        col("total").alias("total_vendas"),
        get(labels, "tier").alias("faixa"),
        get(labels, "was").alias("faixa_anterior"),
        first_match(
            {name: expr(rule) for name, rule in transition_rules.items()}, "MANTEVE"
        ).alias("movimento"),
    )


def tier_migration(
    spark: SparkSession,
    source: str,
    customer_percents: Sequence[int] = CUSTOMER_TIERS.percents,
    seller_percents: Sequence[int] = SELLER_TIERS.percents,
    by_version: bool = False,
) -> DataFrame:
    """Assign quarterly tiers and label each customer and seller as new, reactivated, upgraded, unchanged or downgraded.

    Revenue is aggregated by business key across all versions, or by surrogate key if ``by_version`` is set.
    """
    warehouse = Warehouse(spark, source)
    tier_specs = {
        DIM_CUSTOMER: CUSTOMER_TIERS.cut_at(customer_percents),
        DIM_SELLER: SELLER_TIERS.cut_at(seller_percents),
    }

    def compute_migration(dimension: Dimension) -> DataFrame:
        totals_df = materialize(
            _compute_quarterly_totals(warehouse, dimension, by_version)
        )
        return _compute_tier_transitions(totals_df, tier_specs[dimension]).selectExpr(
            f"'{dimension.label}' AS dimensao", "*"
        )

    return union_by_name(map_concurrently(spark, compute_migration, tier_specs))
