"""Compare reports with their reference SQL queries."""

from pathlib import Path

import duckdb
import pytest

from tillhouse.llm import queries


@pytest.mark.parametrize(
    "stated",
    sorted(Path(queries.__file__).with_name("sql").glob("*.sql")),
    ids=lambda p: p.stem,
)
def test_report_matches_reference_sql(spark, small, stated):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
    expected = connection.sql(stated.read_text())
    report_df = getattr(queries, stated.stem)(spark, small)
    assert report_df.columns == expected.columns
    assert sorted(map(tuple, report_df.collect())) == sorted(expected.fetchall())
