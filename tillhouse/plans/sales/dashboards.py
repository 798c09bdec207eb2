"""Dashboard metrics: subtotals, sales mix, growth, rankings and daily anomalies.

Window functions here run over monthly or daily aggregates, never over individual sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    first,
    lag,
    row_number,
    stddev_samp,
    struct,
    unix_date,
)

from tillhouse.functions.dates import month_to_ordinal
from tillhouse.functions.numbers import ratio, sum_or_zero
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER
from tillhouse.operators.joins import join_preaggregated, join_lookups
from tillhouse.plans import star
from tillhouse.sources.warehouse import Warehouse

CUBE = "painel_vendas"

# Maps each cube axis to its grouping ID bit, which is set when that axis is rolled up.
CUBE_LEVELS = {"ano_mes": 4, "regiao": 2, "categoria": 1}
CUBE_AXES = tuple(CUBE_LEVELS)


def _with_first_occurrence_flags(cells_df: DataFrame) -> DataFrame:
    """Add ``first_<level>`` flags, true for exactly one row per customer in each group at that grouping level.

    This makes the distinct customer count additive. Using ``count_distinct`` in a cube would instead shuffle
    each customer's rows eight times. Every subset of the three axes is a prefix of one of their rotations, so
    three sorts cover all levels. Each window partition holds at most one row per cube cell.
    """
    flag_columns = {}
    for rotation in range(len(CUBE_AXES)):
        sort_columns, lag_column = (
            CUBE_AXES[rotation:] + CUBE_AXES[:rotation],
            f"previous_{rotation}",
        )
        customer_window = Window.partitionBy(DIM_CUSTOMER.key).orderBy(*sort_columns)
        cells_df = cells_df.withColumn(
            lag_column, lag(struct(*sort_columns)).over(customer_window)
        )
        for prefix_len in range(len(sort_columns) + 1):
            level = sum(CUBE_LEVELS[axis] for axis in sort_columns[prefix_len:])
            new_group_conditions = [
                f"{lag_column} IS NULL",
                *(
                    f"NOT ({axis} <=> {lag_column}.{axis})"
                    for axis in sort_columns[:prefix_len]
                ),
            ]
            flag_columns[f"first_{level}"] = expr(
                f"{DIM_CUSTOMER.key} IS NOT NULL AND ({' OR '.join(new_group_conditions)})"
            )
    return cells_df.withColumns(flag_columns)


def sales_dashboard_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the measures for every combination of month, region and category, including subtotals.

    ``nivel`` is the grouping ID, which distinguishes subtotals from null groups. It adds 4, 2 and 1 when month,
    region and category, respectively, are rolled up.
    """
    warehouse = Warehouse(spark, source)
    sales_df = join_lookups(
        star.with_sale_dates(star.read_sales(warehouse)).select(
            "ano_mes",
            DIM_CUSTOMER.sk,
            DIM_PRODUCT.sk,
            DIM_SELLER.sk,
            "qtde",
            "vl_total",
        ),
        star.attributes(warehouse, DIM_SELLER, "regiao"),
        star.attributes(warehouse, DIM_PRODUCT, "categoria"),
        star.attributes(warehouse, DIM_CUSTOMER, DIM_CUSTOMER.key),
    )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("vendas", "receita", "unidades")
    ]
    lines_df = sales_df.selectExpr(
        *CUBE_AXES,
        DIM_CUSTOMER.key,
        "1 AS vendas",
        "vl_total AS receita",
        "qtde AS unidades",
    )
    by_customer_df = _with_first_occurrence_flags(
        lines_df.groupBy(*CUBE_AXES, DIM_CUSTOMER.key).agg(*sum_exprs)
    )
    levels = range(2 ** len(CUBE_AXES))
    cells_df = by_customer_df.groupBy(*CUBE_AXES).agg(
        *sum_exprs, *(expr(f"count_if(first_{n}) AS first_{n}") for n in levels)
    )
    cube_df = cells_df.cube(*CUBE_AXES).agg(
        expr("int(grouping_id()) AS nivel"),
        *sum_exprs,
        ratio("sum(receita)", "sum(vendas)").alias("ticket_medio"),
        expr(
            f"get(array({', '.join(f'sum(first_{n})' for n in levels)}), int(grouping_id())) AS clientes"
        ),
    )
    return (
        Warehouse.for_output(spark, target)
        .table(CUBE)
        .replace(cube_df.selectExpr("nivel", "* EXCEPT (nivel)"))
    )


def sales_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report each category's share of monthly revenue, both within each region and across all regions."""
    warehouse = Warehouse(spark, source)
    sales_df = star.with_sale_dates(star.read_sales(warehouse)).select(
        "ano_mes", DIM_PRODUCT.sk, DIM_SELLER.sk, "vl_total"
    )
    with_region_df = join_lookups(
        sales_df, star.attributes(warehouse, DIM_SELLER, "regiao")
    ).drop(DIM_SELLER.sk)
    with_category_df = join_preaggregated(
        with_region_df,
        star.attributes(warehouse, DIM_PRODUCT, "categoria"),
        ["vl_total"],
    )
    valid_df = with_category_df.filter("regiao IS NOT NULL AND categoria IS NOT NULL")
    revenue_df = valid_df.groupBy(*CUBE_AXES).agg(F.sum("vl_total").alias("receita"))

    def sum_revenue_over(*partition_columns: str) -> str:
        return f"sum(receita) OVER (PARTITION BY {', '.join(partition_columns)})"

    return revenue_df.withColumns(
        {
            "participacao": ratio("receita", sum_revenue_over("ano_mes", "regiao")),
            "participacao_geral": ratio(
                sum_revenue_over("ano_mes", "categoria"), sum_revenue_over("ano_mes")
            ),
        }
    )


def revenue_growth(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly revenue per product with month-over-month growth, year-over-year growth and year-to-date total."""
    monthly_df = star.aggregate_product_sales(
        Warehouse(spark, source), "ano_mes", DIM_PRODUCT.key
    ).drop("unidades")
    product_window = Window.partitionBy(DIM_PRODUCT.key).orderBy("ordinal")
    ytd_window = Window.partitionBy(DIM_PRODUCT.key, expr("ano_mes div 100")).orderBy(
        "ordinal"
    )
    comparison_df = monthly_df.withColumn(
        "ordinal", month_to_ordinal("ano_mes")
    ).withColumns(
        {
            "receita_mes_anterior": first("receita").over(
                product_window.rangeBetween(-1, -1)
            ),
            "receita_ano_anterior": first("receita").over(
                product_window.rangeBetween(-12, -12)
            ),
        }
    )
    return comparison_df.withColumns(
        {
            "variacao_mensal": ratio(
                "receita - receita_mes_anterior", "receita_mes_anterior"
            ),
            "variacao_anual": ratio(
                "receita - receita_ano_anterior", "receita_ano_anterior"
            ),
            "receita_acumulada": F.sum("receita").over(ytd_window),
        }
    ).drop("ordinal")


def top_products_by_category(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return the top products by revenue for each category and month, breaking ties by lowest product code."""
    monthly_df = star.aggregate_product_sales(
        Warehouse(spark, source), "ano_mes", "categoria", DIM_PRODUCT.key
    )
    rank_window = Window.partitionBy("ano_mes", "categoria").orderBy(
        desc("receita"), DIM_PRODUCT.key
    )
    # Spark applies the rank filter within each task before the shuffle, so large categories do not cause skew.
    ranked_df = monthly_df.filter("categoria IS NOT NULL").withColumn(
        "posicao", row_number().over(rank_window)
    )
    return ranked_df.filter(f"posicao <= {count}").select(
        "ano_mes", "categoria", "posicao", DIM_PRODUCT.key, "receita", "unidades"
    )


def daily_sales_anomalies(
    spark: SparkSession,
    source: str,
    baseline_days: int = 28,
    least_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the days when a category's revenue is more than ``threshold`` standard deviations from its rolling mean.

    Days without sales are excluded from both scoring and baselines. A day is skipped if its baseline has fewer than
    ``least_days`` observations or zero variance.
    """
    daily_df = star.aggregate_product_sales(
        Warehouse(spark, source), "dt_venda", "categoria"
    ).filter("categoria IS NOT NULL")
    baseline_window = (
        Window.partitionBy("categoria").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    has_min_days = F.count("*").over(baseline_window) >= least_days
    has_valid_baseline = has_min_days & (
        F.min("receita").over(baseline_window) < F.max("receita").over(baseline_window)
    )
    return (
        daily_df.withColumn("day", unix_date("dt_venda"))
        .withColumns(
            {
                "media": avg(col("receita").cast("double")).over(baseline_window),
                "desvio_padrao": stddev_samp("receita").over(baseline_window),
                "varied": has_valid_baseline,
            }
        )
        .withColumn("escore", ratio("receita - media", "desvio_padrao"))
        .filter(f"varied AND abs(escore) > {threshold}")
        .select("categoria", "dt_venda", "receita", "media", "desvio_padrao", "escore")
    )
