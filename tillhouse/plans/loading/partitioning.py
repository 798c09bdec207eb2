"""Repartition the fact table by month, after importing it from a single export or to compact daily appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.model import FACT_SALES
from tillhouse.sources.warehouse import Warehouse, fact_month


def fact_partition_by_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite the fact table partitioned by month, and return control totals read back from each partition.

    Facts without a calendar date go to partition 0.
    """
    fact_table = Warehouse.for_load(spark, source, target, [FACT_SALES]).table(
        FACT_SALES
    )
    partitioned_facts = fact_table.replace(fact_table.read())
    return partitioned_facts.groupBy(fact_month().alias("ano_mes")).agg(
        count("*").alias("linhas"),
        sum_or_zero("vl_total").alias("vl_total"),
        F.min("fato_id").alias("menor_id"),
        F.max("fato_id").alias("maior_id"),
        count_distinct("_metadata.file_name").alias("arquivos"),
    )
