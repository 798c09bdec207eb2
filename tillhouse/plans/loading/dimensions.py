"""SCD Type 2 merges of staged customers, products, sellers and suppliers into their dimensions."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.clock import RUN_CLOCK, Clock
from tillhouse.model import (
    DIM_CUSTOMER,
    DIMENSIONS,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_SUPPLIER,
    Dimension,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.versions import (
    compare_with_current,
    get_current_versions,
    merge_versions,
)
from tillhouse.plans.loading.staging import read_latest_rows, build_staging_rows
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse

# Dimensions are partitioned by two sentinel month values, so active versions can be overwritten independently.
CLOSED, ACTIVE = 0, 999912


def _version_partition_expr() -> Column:
    return expr(f"if(ativo, {ACTIVE}, {CLOSED})")


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staged: DataFrame,
    long_groups: bool = False,
    **notes: Any,
) -> int:
    """Close changed versions and insert their replacements in one write. Return the number of new versions.

    The first merge partitions the table into closed and active versions; later merges rewrite only the active
    partition. The write is skipped if nothing changed.
    """
    table = warehouse.table(dimension.name, month=_version_partition_expr)
    existing_rows = table.read()
    is_partitioned = None not in table.version().folders.values()
    rows_to_rewrite = table.read_months([ACTIVE]) if is_partitioned else existing_rows
    with scratch_scope():
        merged = merge_versions(
            rows_to_rewrite, staged, dimension, long_groups, whole=existing_rows
        )
        if merged.new_versions and is_partitioned:
            table.replace_months([ACTIVE], merged.rows, in_ranges=True, **notes)
        elif merged.new_versions:
            table.replace(merged.rows, in_ranges=True, **notes)
    return merged.new_versions


def _merge_extract(
    spark: SparkSession,
    source: str,
    target: str | None,
    clock: Clock,
    dimension: Dimension,
) -> DataFrame:
    warehouse = Warehouse.for_load(spark, source, target, [dimension.name])
    merge_dimension(
        warehouse,
        dimension,
        build_staging_rows(spark, source, dimension.extract, clock()),
    )
    return warehouse.read(dimension.name).selectExpr(
        "* EXCEPT (hash_attr)", "lower(hex(hash_attr)) AS hash_attr"
    )


def scd2_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Merge the customer extract into its dimension, and return every version."""
    return _merge_extract(spark, source, target, clock, DIM_CUSTOMER)


def scd2_product(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Merge the product extract into its dimension, and return every version."""
    return _merge_extract(spark, source, target, clock, DIM_PRODUCT)


def scd2_seller(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Merge the seller extract into its dimension, and return every version."""
    return _merge_extract(spark, source, target, clock, DIM_SELLER)


def scd2_supplier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Merge the supplier extract into its dimension, and return every version."""
    return _merge_extract(spark, source, target, clock, DIM_SUPPLIER)


def detect_changes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Preview the four dimension merges by classifying every source key as new, changed or unchanged."""
    target_warehouse = Warehouse(spark, warehouse or source)

    def classify_changes(dimension: Dimension) -> DataFrame:
        staged = read_latest_rows(spark, source, dimension.extract)
        return compare_with_current(
            target_warehouse.read(dimension.name), staged, dimension
        ).selectExpr(
            f"'{dimension.label}' AS dimensao",
            f"{dimension.key} AS codigo",
            f"{dimension.sk} AS sk_atual",
            "acao",
        )

    return union_by_name(map_concurrently(spark, classify_changes, DIMENSIONS))


def current_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return the current version of every member of the four dimensions: the one a new fact would reference."""
    warehouse = Warehouse(spark, source)
    return union_by_name(
        get_current_versions(warehouse.read(dimension.name), dimension).selectExpr(
            f"'{dimension.label}' AS dimensao",
            f"{dimension.key} AS codigo",
            f"{dimension.sk} AS sk",
            f"{dimension.title} AS nome",
            "dt_inicio",
        )
        for dimension in DIMENSIONS
    )
