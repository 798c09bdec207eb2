"""Build small DataFrames from Python values, such as log entries or audit report rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import Columns, ddl


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Embed a few rows in the query plan as a literal, avoiding the Python workers ``createDataFrame`` would start."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    schema = f"array<struct<{ddl(columns)}>>"
    return spark.sql(
        f"SELECT inline(from_json(:text, '{schema}', map('mode', 'FAILFAST')))",
        args={"text": rows_json},
    )
