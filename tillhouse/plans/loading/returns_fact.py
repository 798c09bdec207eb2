"""Returns fact table, linking each return line to its original purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, isnull

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.labels import first_match
from tillhouse.model import DIM_CUSTOMER, FACT_SALES, LINE_TOTAL, DIM_PRODUCT
from tillhouse.operators.joins import join_lookups
from tillhouse.plans import star
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

FACT_RETURNS = "fato_devolucoes"
RETURN_COLUMNS = {
    "fato_id": "bigint",
    "cod_cliente": "bigint",
    "cod_produto": "bigint",
    "dt_devolucao": "date",
    "unidades": "bigint",
    "valor": LINE_TOTAL,
    "fato_id_compra": "bigint",
    "dias": "int",
    "situacao": "string",
}
CUSTOMER_PRODUCT_DAY_KEYS = [DIM_CUSTOMER.key, DIM_PRODUCT.key, "day"]


def _lines(warehouse: Warehouse) -> DataFrame:
    """Deduplicate sales, keeping the first loaded row, and add the business keys and ``day``."""
    facts = warehouse.read(FACT_SALES)
    load_counts = facts.groupBy("cod_venda_origem").agg(
        F.min("fato_id").alias("first_id"), count("*").alias("copies")
    )
    enriched = join_lookups(
        facts.drop("vendedor_sk", "valor_unitario"),
        (materialize(load_counts.filter("copies > 1")), ["cod_venda_origem"]),
        star.attributes(warehouse, DIM_CUSTOMER, DIM_CUSTOMER.key),
        star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key),
    )
    deduplicated = enriched.filter("first_id IS NULL OR fato_id = first_id").withColumn(
        "day", date_from_key("data_sk")
    )
    return deduplicated.select(
        "fato_id", *CUSTOMER_PRODUCT_DAY_KEYS, "qtde", "vl_total"
    )


def _find_latest_purchases(lines: DataFrame) -> DataFrame:
    """Find the latest ``purchase`` on or before each return date, per customer and product.

    Lines are aggregated by day first, so a window partition has at most one row per day, even for the walk-in customer.
    """
    daily_activity = (
        lines.dropna(subset=CUSTOMER_PRODUCT_DAY_KEYS)
        .groupBy(*CUSTOMER_PRODUCT_DAY_KEYS)
        .agg(
            expr("max(struct(day, fato_id, qtde)) FILTER (WHERE qtde > 0) AS purchase"),
            expr("bool_or(qtde < 0) AS returned"),
        )
    )
    latest_purchase = expr(
        "max(purchase) OVER (PARTITION BY cod_cliente, cod_produto ORDER BY day)"
    )
    return (
        daily_activity.withColumn("purchase", latest_purchase)
        .filter("returned")
        .drop("returned")
    )


def load_returns_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``fato_devolucoes``, linking each negative-quantity line to the customer's last purchase of the product.

    ``situacao`` is SEM_COMPRA if no purchase matches, EXCEDENTE if the total units returned against the purchase
    exceed the units bought, and CONFERE otherwise. Sales loaded more than once are deduplicated.
    """
    lines = materialize(_lines(Warehouse(spark, source)))
    returns = lines.filter("qtde < 0").selectExpr(
        "*", "-bigint(qtde) AS unidades", "-vl_total AS valor"
    )
    linked = join_lookups(
        returns, (materialize(_find_latest_purchases(lines)), CUSTOMER_PRODUCT_DAY_KEYS)
    )
    linked = materialize(
        linked.selectExpr(
            "*", "purchase.fato_id AS fato_id_compra", "day AS dt_devolucao"
        )
    )
    returned_units = linked.groupBy("fato_id_compra").agg(
        F.sum("unidades").alias("came_back")
    )
    status_rules = {
        "SEM_COMPRA": isnull("purchase"),
        "EXCEDENTE": expr("came_back > purchase.qtde"),
    }
    classified = join_lookups(linked, (returned_units, ["fato_id_compra"])).withColumns(
        {
            "dias": datediff("day", "purchase.day"),
            "situacao": first_match(status_rules, "CONFERE"),
        }
    )
    return (
        Warehouse.for_output(spark, target)
        .table(FACT_RETURNS, RETURN_COLUMNS)
        .replace(classified)
    )
