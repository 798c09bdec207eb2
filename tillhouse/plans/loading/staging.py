"""Staging tables with one typed row per business key, overwritten on every run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.clock import RUN_CLOCK, Clock
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.text import attribute_text
from tillhouse.model import EXTRACTS, SALES_EXTRACT, Extract
from tillhouse.operators.rows import get_latest_per_key, union_by_name
from tillhouse.session import map_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Warehouse


def read_latest_rows(spark: SparkSession, source: str, extract: Extract) -> DataFrame:
    """Read an extract and return the latest record for each business key."""
    return get_latest_per_key(read_extract(spark, source, extract.name), [extract.key])


def read_latest_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest record for each sale in the sales extract."""
    return read_latest_rows(spark, source, SALES_EXTRACT)


def build_staging_rows(
    spark: SparkSession, source: str, extract: Extract, load_time: datetime
) -> DataFrame:
    """Return the latest records with audit columns for the load timestamp and source system."""
    audit_columns = {
        "dt_carga": timestamp_literal(load_time),
        "source_file": lit(extract.origin),
    }
    return read_latest_rows(spark, source, extract).withColumns(audit_columns)


def stage_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Overwrite the five staging tables and return every staged row with its attributes as text."""
    warehouse = Warehouse.for_output(spark, target)
    load_time = clock()

    def refresh_table(extract: Extract) -> DataFrame:
        staged = warehouse.table(extract.name).replace(
            build_staging_rows(spark, source, extract, load_time)
        )
        return staged.withColumn(
            "atributos", attribute_text(extract.attributes)
        ).selectExpr(
            f"'{extract.name}' AS tabela",
            f"{extract.key} AS codigo",
            "atributos",
            "dt_carga",
            "source_file",
        )

    return union_by_name(map_concurrently(spark, refresh_table, EXTRACTS))
