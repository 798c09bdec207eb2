"""ABC analysis: classify products by revenue contribution to prioritize stock availability."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tillhouse.clock import SCORING_DATE
from tillhouse.functions.labels import first_match
from tillhouse.functions.numbers import ratio
from tillhouse.model import DIM_PRODUCT
from tillhouse.operators.joins import join_preaggregated
from tillhouse.operators.ordering import with_running_total
from tillhouse.plans import star
from tillhouse.sources.warehouse import Warehouse

# Cumulative revenue percentage cutoff for each class; the remainder is class C.
CLASS_THRESHOLDS = {"A": 80, "B": 95}


def product_abc_curve(
    spark: SparkSession, source: str, as_of: date = SCORING_DATE, days: int = 365
) -> DataFrame:
    """Rank products with positive revenue in the ``days`` before ``as_of`` and classify them as A, B or C.

    Class A is the smallest set of products that covers 80% of revenue; class B extends that to 95%.
    """
    warehouse = Warehouse(spark, source)
    date_range = (as_of - timedelta(days=days), as_of - timedelta(days=1))
    sales = star.read_sales(warehouse, *date_range).select(DIM_PRODUCT.sk, "vl_total")
    revenue = (
        join_preaggregated(
            sales,
            star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key),
            ["vl_total"],
        )
        .groupBy(DIM_PRODUCT.key)
        .agg(F.sum("vl_total").alias("receita"))
        .filter("receita > 0")
    )
    class_conditions = {
        name: expr(f"(running - receita) * 100 < total * {threshold}")
        for name, threshold in CLASS_THRESHOLDS.items()
    }
    return with_running_total(
        revenue, [desc("receita"), DIM_PRODUCT.key], "receita"
    ).select(
        DIM_PRODUCT.key,
        col("position").alias("posicao"),
        "receita",
        ratio("running", "total").alias("participacao_acumulada"),
        first_match(class_conditions, "C").alias("classe"),
    )
