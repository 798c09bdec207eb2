"""The daily load: stage five extracts, merge four dimensions, append the sales, validate, and log the run."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse import model
from tillhouse.clock import RUN_CLOCK, Clock
from tillhouse.model import (
    DIM_CUSTOMER,
    DIMENSIONS,
    EXTRACTS,
    FACT_SALES,
    RUN_LOG,
    SALE_DIMENSIONS,
    SALES_EXTRACT,
)
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import star
from tillhouse.plans.loading.calendar import calendar_days
from tillhouse.plans.loading.dimensions import merge_dimension
from tillhouse.plans.loading.facts import load_sales
from tillhouse.plans.loading.staging import build_staging_rows
from tillhouse.plans.operations.run_log import DAILY_PACKAGE, logged_run
from tillhouse.plans.sales.reports import sales_by_region_category
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED_TABLES = (*(dimension.name for dimension in DIMENSIONS), FACT_SALES, RUN_LOG)

VALIDATION = "validation"
STEPS = (*(table.name for table in (*EXTRACTS, *DIMENSIONS)), FACT_SALES, VALIDATION)
"""Load steps in execution order. All except validation are named after the table they write."""


class LoadStoppedError(RuntimeError):
    """Raised when a load reaches its ``stop_before`` step."""


class LoadValidationError(RuntimeError):
    """Raised when the fact table's row count does not match the expected count after a load."""


def create_warehouse(warehouse: Warehouse) -> None:
    """Create or truncate every warehouse table, and populate the date dimension."""
    for name, columns in model.WAREHOUSE_TABLES.items():
        warehouse.table(name, columns).clear()
    warehouse.table(model.DIM_DATE).replace(calendar_days(warehouse.spark))


@dataclass(frozen=True)
class DailyLoad:
    """A single attempt to load a directory of extracts into a warehouse.

    Each step is idempotent and commits one table atomically, and dimensions are committed before the facts that
    reference them, so a load that fails at any point can be rerun. With ``resume``, steps already completed
    for this directory on the same day are skipped. ``stop_before`` names the entry in ``STEPS`` to abort at.
    """

    extracts: str
    warehouse: Warehouse
    clock: Clock
    resume: bool = False
    stop_before: str | None = None

    def run(self) -> None:
        """Run all steps, concurrently where they are independent. Failures are logged and re-raised."""
        spark = self.warehouse.spark
        with logged_run(self.warehouse, DAILY_PACKAGE, self.clock) as run:
            existing_facts = self.warehouse.read(FACT_SALES)
            map_concurrently(spark, partial(self._stage, run.started), EXTRACTS)
            map_concurrently(spark, self._merge, DIMENSIONS)
            appended_count = self._append(run.started)
            run.records = self._validate(existing_facts, appended_count)

    def _stage(self, run_time: datetime, extract: model.Extract) -> None:
        lineage = f"{self.extracts} on {run_time:%Y-%m-%d}"
        if self._is_due(extract.name, lineage):
            rows = build_staging_rows(
                self.warehouse.spark, self.extracts, extract, run_time
            )
            self.warehouse.table(extract.name).replace(rows, loaded_from=lineage)

    def _merge(self, dimension: model.Dimension) -> None:
        staged, lineage = self._staging(dimension.extract)
        if self._is_due(dimension.name, lineage):
            new_version_count = merge_dimension(
                self.warehouse, dimension, staged, loaded_from=lineage
            )
            log.info("%s: %d new versions", dimension.name, new_version_count)

    def _append(self, run_time: datetime) -> int:
        staged, lineage = self._staging(SALES_EXTRACT)
        if not self._is_due(FACT_SALES, lineage):
            return 0
        result = load_sales(
            self.warehouse, staged, run_time.date(), loaded_from=lineage
        )
        log.info("%s: %d sales appended, %d rejected", FACT_SALES, *result)
        return result.appended

    def _validate(self, existing_facts: DataFrame, appended_count: int) -> int:
        self._stop_if_told(VALIDATION)
        spark = self.warehouse.spark
        existing_count, counts = run_concurrently(
            spark,
            existing_facts.count,
            load_counts(spark, self.warehouse.location).first,
        )
        if counts.vendas != existing_count + appended_count:
            raise LoadValidationError(
                f"{existing_count} facts and {appended_count} new ones became {counts.vendas}"
            )
        log.info("%d active customers, %d facts", *counts)
        return counts.vendas

    def _staging(self, extract: model.Extract) -> tuple[DataFrame, str]:
        table = self.warehouse.table(extract.name)
        version = table.version()
        return table.read(version), f"{table.path} at version {version.number}"

    def _is_due(self, table_name: str, lineage: str) -> bool:
        """Return whether the step should run. On resume, the table's ``loaded_from`` metadata alone decides this."""
        self._stop_if_told(table_name)
        return (
            not self.resume
            or self.warehouse.table(table_name).note("loaded_from") != lineage
        )

    def _stop_if_told(self, step: str) -> None:
        if self.stop_before and STEPS.index(step) >= STEPS.index(self.stop_before):
            raise LoadStoppedError(f"stopped before {self.stop_before}")


def load_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the active customer versions and the fact rows, as reported at the end of every load."""
    warehouse = Warehouse(spark, source)
    active_customer_count = (
        warehouse.read(DIM_CUSTOMER.name).selectExpr("count_if(ativo)").scalar()
    )
    fact_count = warehouse.read(FACT_SALES).selectExpr("count(*) AS vendas")
    return fact_count.select(active_customer_count.alias("clientes_ativos"), "vendas")


def with_version_starts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add the business key and start date (``inicio_*``) of the three dimension versions each fact references."""
    version_lookups = [
        star.attributes(
            warehouse,
            dimension,
            dimension.key,
            f"dt_inicio AS inicio_{dimension.label.lower()}",
        )
        for dimension in SALE_DIMENSIONS
    ]
    return join_lookups(facts, *version_lookups)


def warehouse_daily_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
    resume: bool = False,
) -> DataFrame:
    """Run the daily load from the extracts in ``source``, and return the sales it appended.

    Stages the five extracts, merges the four dimensions, appends the new sales, records the rejects, validates
    the row counts and logs the run. Safe to rerun after a failure; ``resume`` skips the completed steps.
    """
    warehouse = Warehouse.for_load(spark, source, target, LOADED_TABLES)
    fact_table = warehouse.table(FACT_SALES)
    start_version = fact_table.version()
    DailyLoad(source, warehouse, clock, resume).run()
    appended = with_version_starts(warehouse, fact_table.read_added(start_version))
    return appended.selectExpr(
        "cod_venda_origem",
        "* EXCEPT (cod_venda_origem, fato_id, cliente_sk, produto_sk, vendedor_sk)",
    )


def warehouse_first_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Create an empty warehouse, load the extracts into it, and report its sales by region and category.

    Existing target tables are truncated, but only after verifying that all extracts exist.
    """
    map_concurrently(
        spark, lambda extract: read_extract(spark, source, extract.name), EXTRACTS
    )
    warehouse = Warehouse.for_output(spark, target)
    create_warehouse(warehouse)
    DailyLoad(source, warehouse, clock).run()
    return sales_by_region_category(spark, warehouse.location)


def warehouse_load_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
) -> DataFrame:
    """Simulate failures between two dimension merges and after the fact load, resume, and return control totals.

    The totals must match those of an uninterrupted load; the run log shows two failed attempts and a success.
    """
    location = Warehouse.for_load(spark, source, target, LOADED_TABLES).location
    for stop_before in (model.DIM_SELLER.name, VALIDATION, None):
        with suppress(LoadStoppedError):
            DailyLoad(
                source,
                Warehouse(spark, location),
                clock,
                resume=True,
                stop_before=stop_before,
            ).run()
    return compute_control_totals(Warehouse(spark, location))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return total and active row counts per dimension, and the row count and revenue of the fact table."""
    dimension_totals = union_by_name(
        warehouse.read(dimension.name).selectExpr(
            f"'{dimension.name}' AS tabela",
            "count(*) AS linhas",
            "count_if(ativo) AS ativos",
        )
        for dimension in DIMENSIONS
    )
    fact_totals = warehouse.read(FACT_SALES).select(
        lit(FACT_SALES).alias("tabela"),
        count("*").alias("linhas"),
        F.sum("vl_total").alias("vl_total"),
    )
    return dimension_totals.unionByName(fact_totals, allowMissingColumns=True)
