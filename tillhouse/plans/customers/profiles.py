"""Customer profiles: one row per customer, aggregated across all dimension versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.clock import SCORING_DATE
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.plans import star
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

RFM_MEASURES = ("recencia", "frequencia", "valor")
QUINTILES = (20, 40, 60, 80)


def compute_rfm_measures(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each customer's days since last purchase, purchase day count and spend, using sales before ``as_of``."""
    daily_spending = star.aggregate_customer_spending(warehouse, "dt_venda").filter(
        f"dt_venda < DATE '{as_of}'"
    )
    return daily_spending.groupBy(DIM_CUSTOMER.key).agg(
        expr(f"datediff(DATE '{as_of}', max(dt_venda)) AS recencia"),
        expr("count(*) AS frequencia"),
        expr("sum(valor) AS valor"),
    )


def rfm_scores(
    spark: SparkSession, source: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value, by exact quintiles. 5 is best."""
    customers = materialize(compute_rfm_measures(Warehouse(spark, source), as_of))
    measure_values = customers.unpivot([], list(RFM_MEASURES), "measure", "value")
    cutoffs = compute_exact_quantiles(
        measure_values, "value", QUINTILES, ["measure"]
    ).collect()

    def count_cutoffs_below_sql(measure: str) -> str:
        return " + ".join(
            [
                "0",
                *(
                    f"int({measure} > {row.floor:f})"
                    for row in cutoffs
                    if row.measure == measure
                ),
            ]
        )

    return customers.selectExpr(
        "*",
        f"5 - ({count_cutoffs_below_sql('recencia')}) AS nota_r",
        f"1 + {count_cutoffs_below_sql('frequencia')} AS nota_f",
        f"1 + {count_cutoffs_below_sql('valor')} AS nota_m",
    )


def customer_360(spark: SparkSession, source: str) -> DataFrame:
    """Return every customer's latest details, purchase history and favourite category, including non-buyers."""
    warehouse = Warehouse(spark, source)
    purchases = join_lookups(
        star.read_purchases(warehouse).select(
            DIM_CUSTOMER.sk, DIM_PRODUCT.sk, "dt_venda", "vl_total"
        ),
        star.attributes(warehouse, DIM_CUSTOMER, DIM_CUSTOMER.key),
        star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key, "categoria"),
    ).filter("cod_cliente IS NOT NULL")
    # Grouping sets total each customer by day, product and category in one pass; each row populates only one of these.
    group_cols = ("dt_venda", DIM_PRODUCT.key, "categoria")
    subtotals = purchases.groupingSets(
        [(DIM_CUSTOMER.key, col) for col in group_cols], DIM_CUSTOMER.key, *group_cols
    ).agg(F.sum("vl_total").alias("valor"))
    history = subtotals.groupBy(DIM_CUSTOMER.key).agg(
        expr("min(dt_venda) AS primeira_compra"),
        expr("max(dt_venda) AS ultima_compra"),
        expr("count(dt_venda) AS dias_de_compra"),
        expr("sum(valor) FILTER (WHERE dt_venda IS NOT NULL) AS receita"),
        expr("count(cod_produto) AS produtos"),
        expr(
            "min(if(categoria IS NULL, NULL, struct(-valor, categoria))).categoria AS categoria_favorita"
        ),
    )
    latest_details = get_latest_per_key(
        warehouse.read(DIM_CUSTOMER.name), [DIM_CUSTOMER.key], DIM_CUSTOMER.sk
    )
    customers = latest_details.select(DIM_CUSTOMER.key, "nome", "email").join(
        history, DIM_CUSTOMER.key, "left"
    )
    return customers.fillna(0, ["dias_de_compra", "receita", "produtos"])
