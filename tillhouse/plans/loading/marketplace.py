"""Parse and stage marketplace sales, which arrive as untyped text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, expr, lit, struct

from tillhouse.functions.labels import first_match
from tillhouse.functions.parsing import parse
from tillhouse.model import LOAD_METADATA_COLUMNS, MEASURES, SALE_FIELDS, SALES_DUMP
from tillhouse.operators.constraints import (
    DUPLICATE_KEY,
    REQUIRED_IS_NULL,
    INVALID_TYPE,
)
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Warehouse

STAGED_DUMP = "stg_vendas_marketplace"
DUMP_QUARANTINE = "dump_vendas_quarentena"


def with_typed_sale(raw_lines: DataFrame) -> DataFrame:
    """Add a ``sale`` struct with each field parsed to its staging type; empty or malformed values become null."""
    sale = struct(
        *(parse(name, data_type).alias(name) for name, data_type in SALE_FIELDS.items())
    )
    # Use explode because Spark would inline a plain projection into every filter, evaluating each regex repeatedly.
    return raw_lines.withColumn("sale", explode(array(sale)))


def line_rejection_reason() -> Column:
    """Return the rejection reason for a line with its parsed ``sale`` struct, or null if it is valid."""
    is_malformed = " OR ".join(
        f"trim({name}) != '' AND sale.{name} IS NULL" for name in SALE_FIELDS
    )
    is_missing_required = " OR ".join(
        f"sale.{name} IS NULL" for name in SALE_FIELDS if name not in MEASURES
    )
    return first_match(
        {INVALID_TYPE: expr(is_malformed), REQUIRED_IS_NULL: expr(is_missing_required)}
    )


def stage_sales_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse and stage the dump's valid lines, and quarantine the rest with their raw values.

    Valid lines are deduplicated by sale, keeping the last. Returns every line, parsed where possible, with
    the rejection reason (``motivo``) if it was quarantined.
    """
    raw_lines = read_extract(spark, source, SALES_DUMP)
    warehouse = Warehouse.for_output(spark, target)

    valid_lines = (
        with_typed_sale(raw_lines)
        .filter(line_rejection_reason().isNull())
        .selectExpr("linha_id", "sale.*", *LOAD_METADATA_COLUMNS)
    )
    staged = warehouse.table(STAGED_DUMP).replace(
        get_latest_per_key(valid_lines, ["cod_venda"], "linha_id")
    )
    unstaged = with_typed_sale(raw_lines.join(staged, "linha_id", "left_anti"))
    rejected = unstaged.withColumn(
        "motivo", coalesce(line_rejection_reason(), lit(DUPLICATE_KEY))
    ).drop("sale")
    quarantined = with_typed_sale(warehouse.table(DUMP_QUARANTINE).replace(rejected))

    accepted = staged.selectExpr("linha_id", *SALE_FIELDS, "NULL AS motivo")
    return accepted.unionByName(quarantined.selectExpr("linha_id", "sale.*", "motivo"))
