"""Watermark-based incremental extraction of the rows that arrived since the last run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.clock import EXTRACT_TIMES
from tillhouse.functions.dates import timestamp_literal
from tillhouse.model import SALES_EXTRACT
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

LANDING = "vendas_extraidas"


def land_new_rows(
    source_rows: DataFrame, landing_table: Table, run_time: datetime
) -> None:
    """Append the rows after the table's watermark and up to ``run_time``, tagged with the run number (``execucao``).

    The new watermark is committed atomically with the rows, so a failure cannot leave them out of sync.
    Repeating a completed run is a no-op.
    """
    metadata = landing_table.version().notes
    if run_time.isoformat() <= metadata.get("ran_at", ""):
        return
    run_number = metadata.get("run", 0) + 1
    watermark = metadata.get("mark")
    if watermark:
        source_rows = source_rows.filter(f"dt_carga > TIMESTAMP_NTZ '{watermark}'")
    source_rows = source_rows.filter(col("dt_carga") <= timestamp_literal(run_time))
    new_watermark = source_rows.selectExpr("string(max(dt_carga))").first()[0]
    # A live source may grow between the two reads; rows after the new watermark are left for the next run.
    batch = source_rows.filter(
        f"dt_carga <= TIMESTAMP_NTZ '{new_watermark}'" if new_watermark else "false"
    )
    deduplicated = batch.distinct().withColumn("execucao", lit(run_number))
    landing_table.append(
        deduplicated,
        run=run_number,
        ran_at=run_time.isoformat(),
        mark=new_watermark or watermark,
    )


def incremental_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_times: Sequence[datetime] = EXTRACT_TIMES,
) -> DataFrame:
    """Ingest the sales after the stored watermark, once per run time, and return the landing table."""
    source_sales = read_extract(spark, source, SALES_EXTRACT.name)
    landing_table = Warehouse.for_output(spark, target).table(LANDING)
    for run_time in run_times:
        land_new_rows(source_sales, landing_table, run_time)
    return landing_table.read()
