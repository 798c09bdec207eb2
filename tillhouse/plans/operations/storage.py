"""Table maintenance. The library never deletes table files; the operator decides when they are safe to remove."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import FACT_SALES
from tillhouse.sources import files
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse


def compact_table(
    spark: SparkSession, source: str, target: str | None = None, table: str = FACT_SALES
) -> DataFrame:
    """Compact a table's small files, such as those from streaming appends, into fewer files sorted by key."""
    target_table = Warehouse.for_load(spark, source, target, [table]).table(table)
    df = target_table.read()
    if target_table.month is None:
        df = df.orderBy(df.columns[:2])
    return target_table.replace(df)


def unused_folders(spark: SparkSession, source: str) -> DataFrame:
    """List folders not referenced by any table's latest version, for cleanup by a storage retention policy.

    They are safe to delete provided no job is running or awaiting a restart, and no other warehouse was
    initialized from this one's tables.
    """
    warehouse = Warehouse(spark, source)
    table_names = files.list_folder(spark, warehouse.location)
    unused = [
        (name, folder)
        for name in table_names
        for folder in warehouse.table(name).unused_folders()
    ]
    return create_literal_df(spark, {"tabela": "string", "pasta": "string"}, unused)
