"""Access the tables in a warehouse folder by name."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse import model
from tillhouse.functions.dates import is_date_key, month_from_key
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.scratch import resolve_output_folder
from tillhouse.sources.tables import MonthPartitioner, Table

# Expected schema of each table when it is read from an external source.
DECLARED_TABLES = {
    **model.WAREHOUSE_TABLES,
    model.RUN_LOG: model.EXPORTED_RUN_LOG_COLUMNS,
    model.SALES_DUMP: model.SALES_DUMP_COLUMNS,
    model.QUARANTINE: model.QUARANTINE_COLUMNS,
    model.PRODUCT_COSTS: model.PRODUCT_COST_COLUMNS,
    model.WEB_EVENTS: model.WEB_EVENT_COLUMNS,
    model.STOCK_LEVELS: model.STOCK_LEVEL_COLUMNS,
    model.CAMPAIGN_AUDIENCE: model.CAMPAIGN_AUDIENCE_COLUMNS,
}


def fact_month() -> Column:
    """Return a fact's partition month as yyyyMM, or 0 if its date key is not in the calendar."""
    return coalesce(month_from_key("data_sk"), lit(0))


def log_month() -> Column:
    """Return a run log row's partition month, derived from its batch ID, or 0 if it has none."""
    return coalesce(month_from_key("int(batch_id div 100)"), lit(0))


MONTH_PARTITIONERS = {
    model.FACT_SALES: fact_month,
    model.RUN_LOG: log_month,
    model.MONTHLY_SUMMARY: lambda: col("ano_mes"),
}


class Warehouse:
    """A collection of versioned tables and plain ``<name>.parquet`` exports under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)

    @classmethod
    def for_output(cls, spark: SparkSession, target: str | None) -> Warehouse:
        """Return a job's output warehouse, at ``target`` if set or in a new scratch folder otherwise."""
        return cls(spark, resolve_output_folder(spark, target))

    @classmethod
    def for_load(
        cls, spark: SparkSession, source: str, target: str | None, tables: Iterable[str]
    ) -> Warehouse:
        """Return a load's target warehouse, shallow cloning any missing ``tables`` from ``source``.

        No data is copied, so a dry run against a large warehouse costs no more than the load itself.
        """
        source_warehouse = cls(spark, source)
        target_warehouse = cls.for_output(spark, target)

        def clone_if_missing(name: str) -> None:
            target_table = target_warehouse.table(name)
            source_table = source_warehouse.table(name)
            if not target_table.exists() and source_table.exists():
                target_table.adopt(source_table)

        map_concurrently(spark, clone_if_missing, tables)
        return target_warehouse

    def table(
        self,
        name: str,
        columns: model.Columns | None = None,
        month: MonthPartitioner | None = None,
    ) -> Table:
        """Return a star schema table, or a job-specific table with the given ``columns`` and ``month`` partitioner."""
        path = f"{self.location}/{name}"
        return Table(
            self.spark,
            path,
            columns or DECLARED_TABLES.get(name),
            month or MONTH_PARTITIONERS.get(name),
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_facts(
        self, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read all facts, or those dated from ``since`` to ``until`` inclusive, pruning other month partitions."""
        if since is None and until is None:
            return self.read(model.FACT_SALES)
        start = since or model.CALENDAR_START
        end = until or model.CALENDAR_END
        month_ordinals = range(
            start.year * 12 + start.month - 1, end.year * 12 + end.month
        )
        months = [ordinal // 12 * 100 + ordinal % 12 + 1 for ordinal in month_ordinals]
        return (
            self.table(model.FACT_SALES)
            .read_months(months)
            .filter(is_date_key("data_sk", start, end))
        )
