"""Read source system extracts and validate them against the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import Columns
from tillhouse.sources import files
from tillhouse.sources.warehouse import DECLARED_TABLES, Warehouse


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input files or has a different type."""


def check_columns(name: str, actual: Columns, expected: Columns) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or mistyped. Extra columns are allowed."""
    mismatches = [
        f"{column} is {actual.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected.items()
        if actual.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def read_extract(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the declared columns of ``<source>/<name>.parquet``, falling back to the table ``name`` in ``source``.

    The file schema is validated first. Otherwise a missing column would be read as nulls, and a merge would
    treat every dimension member as changed.
    """
    extract_path = f"{source}/{name}.parquet"
    if (
        not files.exists(spark, extract_path)
        and (table := Warehouse(spark, source).table(name)).exists()
    ):
        return table.read()
    df = spark.read.parquet(extract_path)
    check_columns(
        name,
        {column.lower(): dtype for column, dtype in df.dtypes},
        DECLARED_TABLES[name],
    )
    return df.selectExpr(*DECLARED_TABLES[name])
