"""PII erasure for customers with no purchases within the data retention period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from tillhouse.clock import RUN_DATE
from tillhouse.functions.dates import in_calendar, months_before
from tillhouse.functions.labels import any_of
from tillhouse.functions.text import attribute_hash
from tillhouse.model import CALENDAR_START, DIM_CUSTOMER, SALES_EXTRACT
from tillhouse.operators.joins import join_lookups
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

ERASURE_AUDIT_LOG = "clientes_apagados"


def find_inactive_customers(
    warehouse: Warehouse, staged_sales_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the customer codes that existed before ``cutoff`` and have no loaded or staged sales on or after it."""
    versions_df = warehouse.read(DIM_CUSTOMER.name)
    buyers_df = (
        warehouse.read_facts(since=max(cutoff, CALENDAR_START))
        .select(DIM_CUSTOMER.sk)
        .distinct()
    )
    pending_sales_df = staged_sales_df.filter(
        in_calendar("dt_venda") & (col("dt_venda") >= cutoff)
    )
    return (
        versions_df.join(
            buyers_df.withColumn("buys", lit(True)), DIM_CUSTOMER.sk, "left"
        )
        .groupBy(DIM_CUSTOMER.key)
        .agg(F.min("dt_inicio").alias("known_since"), count("buys").alias("buys"))
        .filter((col("known_since") < cutoff) & (col("buys") == 0))
        .join(
            pending_sales_df.select(DIM_CUSTOMER.key).distinct(),
            DIM_CUSTOMER.key,
            "left_anti",
        )
        .select(DIM_CUSTOMER.key)
    )


def _flag_erased_customers(df: DataFrame, erased_keys_df: DataFrame) -> DataFrame:
    return join_lookups(
        df, (erased_keys_df.withColumn("apagado", lit(True)), [DIM_CUSTOMER.key])
    ).fillna({"apagado": False})


def _redact_erased_customers(df: DataFrame, erased_keys_df: DataFrame) -> DataFrame:
    redacted_cols = {
        name: expr(f"if(apagado, NULL, {name})") for name in DIM_CUSTOMER.attributes
    }
    return _flag_erased_customers(df, erased_keys_df).withColumns(redacted_cols)


def _check_no_prior_pii(table: Table, erased_keys_df: DataFrame) -> None:
    """Raise if the table has ever held the PII being erased, since superseded files remain on disk."""
    latest_version = table.version()
    folders = {
        *latest_version.folders,
        *table.version(0).folders,
        *(table.unused_folders() if latest_version.number else ()),
    }
    if folders:
        history_df = table.spark.read.parquet(*folders, recursiveFileLookup=True)
        pii_df = history_df.filter(any_of(map(isnotnull, DIM_CUSTOMER.attributes)))
        if (
            not _flag_erased_customers(pii_df, erased_keys_df)
            .filter("apagado")
            .isEmpty()
        ):
            raise ValueError(
                f"{table.path} holds data that is to be erased: write to a new target"
            )


def erase_inactive_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = RUN_DATE,
    months: int = 12,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the customer dimension and extract with PII removed for customers inactive for ``months``.

    Names, tax IDs, addresses and birth dates are nulled in every version and batch, so reloading the extract cannot
    restore them. Rows, keys and sales are preserved. Each erased code is logged once in ``clientes_apagados``. The target
    must never have held the erased values, and the caller must dispose of the source. Returns the written dimension.
    """
    input_warehouse = Warehouse(spark, warehouse or source)
    output_warehouse = Warehouse.for_output(spark, target)
    sales_df = read_extract(spark, source, SALES_EXTRACT.name)
    erased_keys_df = materialize(
        find_inactive_customers(input_warehouse, sales_df, months_before(as_of, months))
    )
    dim_table = output_warehouse.table(DIM_CUSTOMER.name)
    extract_table = output_warehouse.table(DIM_CUSTOMER.extract.name)
    for table in (dim_table, extract_table):
        _check_no_prior_pii(table, erased_keys_df)

    Warehouse.for_load(
        spark, input_warehouse.location, output_warehouse.location, [ERASURE_AUDIT_LOG]
    )
    audit_log = output_warehouse.table(
        ERASURE_AUDIT_LOG, {DIM_CUSTOMER.key: "bigint", "dt_apagamento": "date"}
    ).create_if_missing()
    audit_log.replace(
        audit_log.read().union(
            erased_keys_df.join(audit_log.read(), DIM_CUSTOMER.key, "left_anti").select(
                "*", lit(as_of)
            )
        )
    )
    # Recompute the hash, since the old one could be used to verify guesses of the erased values.
    updated_hash = when(
        col("apagado"), attribute_hash(DIM_CUSTOMER.attributes)
    ).otherwise(col("hash_attr"))
    written_df, _ = run_concurrently(
        spark,
        lambda: dim_table.replace(
            _redact_erased_customers(
                input_warehouse.read(DIM_CUSTOMER.name), erased_keys_df
            ).withColumn("hash_attr", updated_hash)
        ),
        lambda: extract_table.replace(
            _redact_erased_customers(
                read_extract(spark, source, DIM_CUSTOMER.extract.name), erased_keys_df
            )
        ),
    )
    return _flag_erased_customers(written_df, erased_keys_df).withColumn(
        "hash_attr", expr("lower(hex(hash_attr))")
    )
