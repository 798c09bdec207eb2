"""Table-level audits: row and column counts, and key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.model import DIMENSIONS, FACT_SALES, UNIQUE_KEYS
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.quality.checks import run_checks
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

PROFILED_TABLES = (FACT_SALES, *(dimension.name for dimension in DIMENSIONS))


def table_profile(
    spark: SparkSession, source: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return row and column counts for each table; both are null if the table cannot be read."""
    warehouse = Warehouse(spark, source)

    def get_table_shape(name: str) -> tuple[int, int]:
        df = warehouse.table(name).read_as_stored()
        return df.count(), len(df.columns)

    shapes = [
        (None, None) if isinstance(result, Exception) else result
        for result in run_checks(spark, get_table_shape, tables)
    ]
    schema = {"tabela": "string", "registros": "bigint", "colunas": "int"}
    return create_literal_df(
        spark, schema, [(name, *shape) for name, shape in zip(tables, shapes)]
    )


def check_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a single row of null and duplicate counts for a key. Nulls compare as equal when counting duplicates."""
    return (
        df.groupBy(*key_columns)
        .agg(expr("count(*) AS copies"))
        .selectExpr(
            f"'{','.join(key_columns)}' AS chave",
            "coalesce(sum(copies), 0) AS linhas",
            f"coalesce(sum(copies) FILTER (WHERE {key_columns[0]} IS NULL), 0) AS chaves_nulas",
            "count_if(copies > 1) AS chaves_repetidas",
            "coalesce(sum(copies - 1), 0) AS linhas_excedentes",
        )
    )


def primary_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check every declared primary and unique key for nulls and duplicates."""
    warehouse = Warehouse(spark, source)
    table_dfs = {name: warehouse.read(name) for name in dict(UNIQUE_KEYS)}
    return union_by_name(
        check_key(table_dfs[name], key).selectExpr(f"'{name}' AS tabela", "*")
        for name, key in UNIQUE_KEYS
    )
