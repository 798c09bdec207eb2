"""Ad hoc warehouse access: full table scans, row previews and SQL queries."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DIM_DATE, FACT_SALES, WAREHOUSE_TABLES
from tillhouse.operators.joins import estimate_size_bytes
from tillhouse.operators.rows import limit_by_key
from tillhouse.plans.loading.calendar import calendar_of
from tillhouse.session import map_concurrently, build_session_for_input_size
from tillhouse.sources.tables import MissingTableError
from tillhouse.sources.warehouse import Warehouse

# Shuffle hash joins build on each dimension's flags, so no task has to sort or group all the rows of a skewed key.
# Sales are re-aggregated once only the seller key remains, which yields few groups.
SALES_ON_CLOSED_VERSIONS = """
WITH by_keys AS (
    SELECT cliente_sk, produto_sk, vendedor_sk, count(*) AS vendas, sum(vl_total) AS vl_total
    FROM fato_vendas WHERE vl_total IS NOT NULL GROUP BY ALL
), customers_flagged AS (
    SELECT /*+ SHUFFLE_HASH(dim_cliente) */ ativo AS cliente_ativo, produto_sk, vendedor_sk, vendas, vl_total
    FROM by_keys LEFT JOIN dim_cliente USING (cliente_sk)
), products_flagged AS (
    SELECT /*+ SHUFFLE_HASH(dim_produto) */
        cliente_ativo, ativo AS produto_ativo, vendedor_sk, sum(vendas) AS vendas, sum(vl_total) AS vl_total
    FROM customers_flagged LEFT JOIN dim_produto USING (produto_sk) GROUP BY ALL
)
SELECT cliente_ativo, produto_ativo, ativo AS vendedor_ativo, sum(vendas) AS vendas, sum(vl_total) AS vl_total
FROM products_flagged LEFT JOIN dim_vendedor USING (vendedor_sk) GROUP BY ALL
"""


def register_views(
    warehouse: Warehouse, since: date | None = None, until: date | None = None
) -> None:
    """Register each table's current snapshot as a temp view of the same name, optionally filtering facts by date."""
    spark = warehouse.spark
    readers = {name: partial(warehouse.read, name) for name in WAREHOUSE_TABLES}
    readers |= {
        DIM_DATE: partial(calendar_of, warehouse),
        FACT_SALES: partial(warehouse.read_facts, since, until),
    }

    def register_view(name: str) -> None:
        spark.catalog.dropTempView(name)
        with suppress(MissingTableError):
            readers[name]().createOrReplaceTempView(name)

    map_concurrently(spark, register_view, readers)


def scan_query(
    spark: SparkSession,
    source: str,
    sql: str = SALES_ON_CLOSED_VERSIONS,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Run a SQL query against the warehouse. The default totals sales by active or closed dimension version.

    On a large fact table, the default query runs in a session configured for smaller tasks. Custom queries always
    run in ``spark``, since they may depend on that session's views and functions.
    """
    register_views(Warehouse(spark, source), since, until)
    if sql != SALES_ON_CLOSED_VERSIONS:
        return spark.sql(sql)
    session = build_session_for_input_size(
        spark, estimate_size_bytes(spark.table(FACT_SALES))
    )
    if session is not spark:
        register_views(Warehouse(session, source), since, until)
    return session.sql(sql)


def scan_table(spark: SparkSession, source: str, table: str = FACT_SALES) -> DataFrame:
    """Read the current snapshot of a table in full."""
    return Warehouse(spark, source).read(table)


def preview_sales(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the fact rows with the lowest IDs, so the preview is deterministic regardless of storage layout."""
    return limit_by_key(Warehouse(spark, source).read(FACT_SALES), "fato_id", count)
