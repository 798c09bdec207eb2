"""Row-level constraint violations in the fact table, for fixing the issues that the audits count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, isnotnull, isnull

from tillhouse.functions.labels import any_of
from tillhouse.functions.numbers import line_total
from tillhouse.model import FACT_SALES, FACT_SALES_COLUMNS, FOREIGN_KEYS
from tillhouse.operators.constraints import (
    DUPLICATE_KEY,
    REQUIRED_IS_NULL,
    UNKNOWN_KEY,
    TOTAL_MISMATCH,
    build_violations_array,
)
from tillhouse.operators.joins import join_lookups
from tillhouse.plans.quality.links import find_orphan_keys
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def fact_violations(spark: SparkSession, source: str) -> DataFrame:
    """List constraint violations in the fact table, one per fact row, column and constraint.

    The constraints are NOT NULL, the four foreign keys, one row per source sale (the first is treated
    as valid) and a total equal to quantity times price. The violating keys are computed first; they are
    usually few enough to broadcast, which avoids shuffling full fact rows.
    """
    warehouse = Warehouse(spark, source)
    facts = warehouse.read(FACT_SALES)
    sale_counts = facts.groupBy("cod_venda_origem").agg(
        F.min("fato_id").alias("first_id"), count("*").alias("copies")
    )
    violating_keys = [
        sale_counts.filter("copies > 1").drop("copies"),
        *(
            find_orphan_keys(warehouse, fk).toDF(fk.column, f"unknown_{fk.column}")
            for fk in FOREIGN_KEYS
        ),
    ]
    flagged_facts = join_lookups(
        facts,
        *(
            (keys, keys.columns[:1])
            for keys in map_concurrently(spark, materialize, violating_keys)
        ),
    )
    rules = [
        *(
            (name, REQUIRED_IS_NULL, isnull(name))
            for name in FACT_SALES_COLUMNS
            if name != "vl_total"
        ),
        *(
            (fk.column, UNKNOWN_KEY, isnotnull(f"unknown_{fk.column}"))
            for fk in FOREIGN_KEYS
        ),
        ("cod_venda_origem", DUPLICATE_KEY, expr("fato_id > first_id")),
        ("vl_total", TOTAL_MISMATCH, ~col("vl_total").eqNullSafe(line_total())),
    ]
    return flagged_facts.filter(any_of(condition for *_, condition in rules)).select(
        "fato_id", inline(build_violations_array(rules))
    )
