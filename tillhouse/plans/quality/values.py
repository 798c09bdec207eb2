"""Value-level audits: nulls, negative values, date keys and data types. Each audit runs in a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
)

from tillhouse.functions.dates import is_date_key
from tillhouse.functions.labels import COLUMN_MISSING, INCONSISTENT, OK, first_match
from tillhouse.functions.parsing import is_parsable_as
from tillhouse.model import FACT_SALES, MEASURES, SALES_DUMP
from tillhouse.sources.warehouse import Warehouse

FACT_KEYS = ("fato_id", "data_sk", "cliente_sk", "produto_sk", "vendedor_sk")
CRITICAL_COLUMNS = (*FACT_KEYS, *MEASURES)

FIRST_PLAUSIBLE_DAY = date(1900, 1, 1)
LAST_PLAUSIBLE_DAY = date(2100, 12, 31)

EXPECTED_TYPES = {
    FACT_SALES: {
        **dict.fromkeys(FACT_KEYS, "int"),
        **dict.fromkeys(MEASURES, "numeric"),
    },
    SALES_DUMP: {
        **dict.fromkeys(
            ("cod_venda", "cod_cliente", "cod_produto", "cod_vendedor"), "int"
        ),
        "dt_venda": "date",
        **dict.fromkeys(MEASURES, "numeric"),
    },
}
NO_TYPE = "N/A"


def count_per_column(
    df: DataFrame, conditions: Mapping[str, Column], count_column: str
) -> DataFrame:
    """Return one row per column (``campo``) with the number of rows matching its condition."""
    counts_df = df.agg(
        *(count_if(condition).alias(column) for column, condition in conditions.items())
    )
    return counts_df.unpivot([], None, "campo", count_column)


def is_invalid_date_key(key_column: str) -> Column:
    """Return true if the key is not a valid date in 1900-2100, or null if the key is null."""
    return ~is_date_key(key_column, FIRST_PLAUSIBLE_DAY, LAST_PLAUSIBLE_DAY)


def check_types(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Report each expected column's actual type and how many non-null values fail to parse as the expected type."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatch_conditions = {
        name: (
            isnotnull(name) & ~is_parsable_as(name, dtype)
            if name in actual_types
            else lit(False)
        )
        for name, dtype in expected_types.items()
    }

    def lookup_type(types: Mapping[str, str]) -> Column:
        entries = (
            lit(text)
            for name in expected_types
            for text in (name, types.get(name, NO_TYPE))
        )
        return create_map(*entries)[col("campo")]

    status_rules = {
        COLUMN_MISSING: col("tipo_sql") == NO_TYPE,
        OK: expr("inconsistencias = 0"),
    }
    return (
        count_per_column(df, mismatch_conditions, "inconsistencias")
        .withColumns(
            {
                "tipo_esperado": lookup_type(expected_types),
                "tipo_sql": lookup_type(actual_types),
            }
        )
        .withColumn("status", first_match(status_rules, INCONSISTENT))
        .select("campo", "tipo_esperado", "tipo_sql", "status", "inconsistencias")
    )


def null_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in the fact table's key and measure columns."""
    facts_df = Warehouse(spark, source).read(FACT_SALES)
    return count_per_column(
        facts_df, {name: isnull(name) for name in CRITICAL_COLUMNS}, "nulos"
    )


def negative_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count negative quantities, prices and totals in the fact table."""
    facts_df = Warehouse(spark, source).read(FACT_SALES)
    return count_per_column(
        facts_df, {name: col(name) < 0 for name in MEASURES}, "negativos"
    )


def date_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count invalid date keys in the fact table, attributing each to the first rule it violates."""
    violation_rules = {
        "tamanho_errado": expr("length(string(data_sk)) != 8"),
        "fora_da_faixa": expr(
            f"data_sk < {FIRST_PLAUSIBLE_DAY:%Y%m%d} OR data_sk > {LAST_PLAUSIBLE_DAY:%Y%m%d}"
        ),
        "data_inexistente": is_invalid_date_key("data_sk"),
    }
    keys_df = (
        Warehouse(spark, source)
        .read(FACT_SALES)
        .select("data_sk", first_match(violation_rules).alias("fault"))
    )
    return keys_df.selectExpr(
        "count(data_sk) AS verificadas",
        *(
            f"count_if(fault = '{rule_name}') AS {rule_name}"
            for rule_name in violation_rules
        ),
        "count(fault) AS inconsistencias",
    )


def type_audit(spark: SparkSession, source: str, table: str = SALES_DUMP) -> DataFrame:
    """Check the marketplace dump or fact table for missing columns and values that do not parse as the expected type."""
    return check_types(
        Warehouse(spark, source).table(table).read_as_stored(), EXPECTED_TYPES[table]
    )
