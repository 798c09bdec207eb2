"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import tillhouse
from tillhouse import model
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import DECLARED_TABLES

EXPECTED_SQL = {
    path.stem: path.read_text("utf-8")
    for subpackage in ("plans", "streaming")
    for path in sorted(Path(tillhouse.__file__).with_name(subpackage).rglob("*.sql"))
}
INPUT_TABLES = [
    name for name in DECLARED_TABLES if name not in (model.DIM_DATE, model.REJECTS)
]

# Disable automatic broadcast joins and partition coalescing to exercise the plans used for large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

DATED_FACTS = """(
    SELECT *, try_strptime(data_sk::TEXT, '%Y%m%d')::DATE AS day FROM fato_vendas
    WHERE data_sk BETWEEN 20000101 AND 20501231 AND day NOTNULL
)"""

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    model.MONEY: pa.decimal128(18, 2),
    model.LINE_TOTAL: pa.decimal128(29, 2),
}
TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    model.MONEY: Decimal,
    model.LINE_TOTAL: Decimal,
}


def write_rows(path: Path, columns: model.Columns, rows: Sequence[Mapping]) -> None:
    """Write rows to one Parquet file. Dates, timestamps and decimals may be strings; missing values become null."""

    def build_array(name: str, data_type: str) -> pa.Array:
        parse = TEXT_PARSERS.get(data_type, str)
        raw_values = (row.get(name) for row in rows)
        return pa.array(
            [parse(value) if isinstance(value, str) else value for value in raw_values],
            ARROW_TYPES[data_type],
        )

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {name: build_array(name, data_type) for name, data_type in columns.items()}
        ),
        path,
    )


def write_tables(source_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to a source directory; unspecified tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(
            source_dir / f"{name}.parquet", DECLARED_TABLES[name], tables.pop(name, [])
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(source_dir)


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(source: str, sql: str) -> list[tuple]:
    return connect(source).execute(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, optionally selecting ``columns`` first."""
    return sort_rows(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def collect_formatted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows with :func:`collect_rows`, formatting dates, timestamps and decimals as strings."""
    return [
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in collect_rows(df)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring float values so that rounding cannot change the order."""
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ],
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            matches
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that the DataFrame matches the query's columns and rows, with a rounding tolerance for floats."""
    result = connect(source).execute(sql)
    assert df.columns == [
        column[0] for column in result.description
    ], "the columns differ"
    assert_same_rows([tuple(row) for row in df.collect()], result.fetchall())


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating metadata."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def fail_once(monkeypatch, table: str, after: int = 0) -> None:
    """Let ``after`` writes to ``table`` succeed, then fail one with its files written but not yet committed."""
    original_write = Table._write
    attempts = itertools.count()

    def failing_write(self, *args):
        written_dirs = original_write(self, *args)
        if self.path.endswith(f"/{table}") and next(attempts) == after:
            raise OSError("disk full")
        return written_dirs

    monkeypatch.setattr(Table, "_write", failing_write)
