"""ETL run logging, monitoring and log retention."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from tillhouse.clock import RUN_CLOCK, RUN_TIME, Clock
from tillhouse.functions.dates import count_minute_boundaries, timestamp_literal
from tillhouse.model import FACT_SALES, RUN_LOG, RUN_LOG_COLUMNS
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY_PACKAGE = "carga_diaria"
STATUS_VIEW = "vw_etl_status"

# Run statuses and monitoring thresholds.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
LONG_RUNNING = "ALERT - Long Running"
TIME_LIMIT_MINUTES = 60
RETENTION_DAYS = 30


@dataclass
class Run:
    """An in-progress run. The job sets ``records`` before it finishes."""

    package: str
    started: datetime
    records: int | None = None

    @property
    def batch_id(self) -> int:
        """The start hour as yyyyMMddHH, which stays constant for the duration of the run."""
        return int(f"{self.started:%Y%m%d%H}")


def open_run(warehouse: Warehouse, package: str, start_time: datetime) -> Run:
    """Append a RUNNING entry to the run log."""
    table = warehouse.table(RUN_LOG).create_if_missing()
    run = Run(package, start_time)
    entry = create_literal_df(
        warehouse.spark,
        RUN_LOG_COLUMNS,
        [(0, run.batch_id, package, start_time, None, RUNNING, None, None)],
    )
    table.append(
        entry.withColumn(
            "log_id", table.read().selectExpr("coalesce(max(log_id), 0) + 1").scalar()
        )
    )
    return run


def close_run(
    warehouse: Warehouse, run: Run, end_time: datetime, error: str | None = None
) -> None:
    """Close all open entries for the run's package and batch, rewriting only that month's partition."""
    table = warehouse.table(RUN_LOG)
    # Logs migrated from other systems use a 32-bit count, which a large fact table would overflow.
    table.widen("records_processed", "bigint")
    outcome = {
        "end_time": timestamp_literal(end_time),
        "status": lit(SUCCESS),
        "records_processed": lit(run.records),
    }
    if error is not None:
        outcome |= {"status": lit(FAILED), "error_message": lit(error)}
    is_open = expr(f"batch_id = {run.batch_id} AND end_time IS NULL") & (
        col("package_name") == run.package
    )
    months = [run.batch_id // 10_000]
    updates = {
        name: when(is_open, value).otherwise(col(name))
        for name, value in outcome.items()
    }
    table.replace_months(months, table.read_months(months).withColumns(updates))


@contextmanager
def logged_run(warehouse: Warehouse, package: str, clock: Clock) -> Iterator[Run]:
    """Log the block as one run: RUNNING on entry, then SUCCESS, or FAILED with the error message if it raises."""
    run = open_run(warehouse, package, clock())
    try:
        yield run
    except BaseException as error:
        close_run(warehouse, run, clock(), f"{type(error).__name__}: {error}")
        raise
    close_run(warehouse, run, clock())


def prune_log(warehouse: Warehouse, now: datetime, days: int = RETENTION_DAYS) -> int:
    """Delete entries that started more than ``days`` days ago, regardless of status, and return the number deleted."""
    table = warehouse.table(RUN_LOG)
    entries = table.read()
    is_expired = col("start_time") < timestamp_literal(now - timedelta(days=days))
    deleted_count = entries.filter(is_expired).count()
    if deleted_count:
        table.replace(entries.filter(~is_expired | isnull("start_time")))
    log.info("%d run-log entries older than %d days deleted", deleted_count, days)
    return deleted_count


def run_log_open_close(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    package: str = DAILY_PACKAGE,
    started: datetime = RUN_TIME - timedelta(minutes=10),
    ended: datetime = RUN_TIME + timedelta(minutes=10),
) -> DataFrame:
    """Record a successful external run with the fact table's row count, and return the run log."""
    warehouse = Warehouse.for_load(spark, source, target, [RUN_LOG, FACT_SALES])
    run = open_run(warehouse, package, started)
    run.records = warehouse.read(FACT_SALES).count()
    close_run(warehouse, run, ended)
    return warehouse.read(RUN_LOG)


def run_status(
    spark: SparkSession, source: str, clock: Clock = RUN_CLOCK, view: str = STATUS_VIEW
) -> DataFrame:
    """Return each run with its duration, and an alert if it is still running after an hour.

    The result is also registered as the temporary view ``view``, for monitoring in SQL.
    """
    entries = (
        Warehouse(spark, source)
        .read(RUN_LOG)
        .withColumn("now", timestamp_literal(clock()))
    )
    is_long_running = (col("status") == RUNNING) & (
        count_minute_boundaries("start_time", "now") > TIME_LIMIT_MINUTES
    )
    status = entries.withColumns(
        {
            "duration_minutes": count_minute_boundaries(
                "start_time", "coalesce(end_time, now)"
            ),
            "status_alert": when(is_long_running, LONG_RUNNING).otherwise(
                col("status")
            ),
        }
    ).drop("error_message", "now")
    status.createOrReplaceTempView(view)
    return status


def run_log_retention(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = RUN_CLOCK,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete log entries older than the retention period and return the remaining entries."""
    warehouse = Warehouse.for_load(spark, source, target, [RUN_LOG])
    prune_log(warehouse, clock(), days)
    return warehouse.read(RUN_LOG)
