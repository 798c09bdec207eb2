"""Streaming warehouse loads. Files must arrive in ``dt_carga`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.model import FACT_SALES, DIM_PRODUCT, SALES_EXTRACT, Dimension
from tillhouse.operators.ordering import has_large_groups
from tillhouse.operators.rows import get_earliest_per_key
from tillhouse.plans.loading.dimensions import merge_dimension
from tillhouse.plans.loading.facts import (
    STAR_TABLES,
    append_sales,
    validate_sales,
    get_last_fact_id,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, Stream


def _load_sales(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Load the earliest valid record for each sale and store every rejected record.

    No commit marker is needed: the load is idempotent because it skips sales and rejects already stored.
    """
    validated_df = validate_sales(warehouse, batch.rows, repeats=True)
    sales_df = validated_df.selectExpr(
        "*", "if(motivo IS NULL, NULL, dt_carga) AS rejected_at"
    )
    deduplicated_df = get_earliest_per_key(sales_df, ["cod_venda", "rejected_at"])
    append_sales(
        warehouse,
        deduplicated_df.selectExpr(
            "* EXCEPT (rejected_at)", "date(dt_carga) AS dt_execucao"
        ),
    )


FACT_LOAD_STREAM = Stream("fact_load", SALES_EXTRACT.name, _load_sales)


def build_dimension_stream(dimension: Dimension) -> Stream:
    """Build a stream that merges every change into a dimension, regardless of micro-batch boundaries."""

    def merge_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
        if batch.is_missing_from(warehouse.table(dimension.name)):
            has_hot_keys = has_large_groups(batch.rows, [dimension.key])
            merge_dimension(
                warehouse,
                dimension,
                batch.rows.distinct(),
                has_hot_keys,
                **batch.receipt,
            )

    return Stream(dimension.name, dimension.extract.name, merge_batch)


def stream_fact_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load each incoming sale exactly once, using its earliest valid record, and return the new facts.

    After a crash, the result also includes the facts loaded by the interrupted run.
    """
    warehouse = Warehouse.for_load(spark, source, target, STAR_TABLES)
    fact_table = warehouse.table(FACT_SALES)
    last_reported_id = fact_table.note("stream_began_after")
    if last_reported_id is None:
        last_reported_id = get_last_fact_id(fact_table)
        fact_table.annotate(
            stream_began_after=last_reported_id, last_id=last_reported_id
        )
    FACT_LOAD_STREAM.catch_up(warehouse, source, inbox)
    fact_table.annotate(stream_began_after=None)
    return fact_table.read().filter(col("fato_id") > last_reported_id)


def stream_scd2_product(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply incoming product changes as SCD Type 2, keeping all intermediate versions, and return the dimension."""
    warehouse = Warehouse.for_load(spark, source, target, [DIM_PRODUCT.name])
    build_dimension_stream(DIM_PRODUCT).catch_up(warehouse, source, inbox)
    return warehouse.read(DIM_PRODUCT.name).drop("hash_attr")
