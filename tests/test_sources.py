"""Tests for tables, scratch space, extracts, CSV files and databases."""

import csv
import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tests.support import collect_rows, write_rows
from tillhouse.model import PRODUCT_EXTRACT
from tillhouse.plans.operations.storage import unused_folders
from tillhouse.sources.extracts import SchemaMismatchError, read_extract
from tillhouse.sources.scratch import materialize, scratch_scope, get_shared_folder
from tillhouse.sources.tables import MissingTableError, Table
from tillhouse.sources.warehouse import Warehouse


def ids(df):
    return [row_id for (row_id,) in collect_rows(df, "id")]


def test_overwriting_table_from_itself_preserves_earlier_snapshots(spark, target):
    table = Table(spark, target)
    with pytest.raises(MissingTableError):
        table.read()
    snapshot = table.replace(spark.range(3), mark=1)
    table.replace(snapshot.selectExpr("id + 10 AS id"))
    version_2 = table.version()
    table.append(spark.range(1), other="x")

    assert (ids(snapshot), ids(table.read()), ids(table.read_added(version_2))) == (
        [0, 1, 2],
        [0, 10, 11, 12],
        [0],
    )
    assert table.version().notes == {"mark": 1, "other": "x"}
    assert not table.version().rewritten_months(
        version_2
    ) and version_2.rewritten_months(table.version(1)) == {None}


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, target):
    table = Table(spark, target)
    table.replace(spark.range(2), mark=1)
    with pytest.raises(Exception, match="halfway"):
        table.append(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('halfway')) AS id"
            ),
            mark=2,
        )
    assert (ids(table.read()), table.note("mark")) == ([0, 1], 1)


def test_finds_latest_version_after_many_commits(spark, target):
    table = Table(spark, target, {"id": "bigint"})
    for expected_version in range(1, 19):
        table.clear()
        assert table.version().number == expected_version


def test_replaces_month_partitions_of_export_without_copying_other_months(
    spark, target
):
    spark.range(6).write.parquet(f"{target}.parquet")
    table = Table(spark, target, month=lambda: expr("int(202401 + id % 3)"))
    table.replace_months([202401], spark.range(30, 32))
    assert ids(table.read()) == [1, 2, 4, 5, 30, 31]
    table.replace_months([202401], spark.range(60, 61))
    assert (ids(table.read_months([202401])), ids(table.read_months([202402]))) == (
        [60],
        [1, 4, 31],
    )
    assert not any(
        "month=202401" in path for path in table.read_months([202402]).inputFiles()
    )


def test_only_superseded_writes_are_listed_as_unused(spark, target):
    table = Warehouse(spark, target).table(
        "numbers", month=lambda: expr("int(202401 + id)")
    )
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    table.replace_months([202401], spark.range(1))
    [superseded] = table.version(1).folders
    assert collect_rows(unused_folders(spark, target)) == [
        ("numbers", superseded.removesuffix("/month=202401"))
    ]


def test_scratch_scope_removes_only_data_materialized_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not inner_path.parent.exists() and outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_extract_with_missing_or_mistyped_column_fails_schema_validation(
    spark, tmp_path
):
    columns = {**PRODUCT_EXTRACT.columns, "preco": "string"}
    del columns["categoria"]
    write_rows(tmp_path / "stg_produto.parquet", columns, [])
    with pytest.raises(
        SchemaMismatchError, match="categoria is missing.*preco is string"
    ):
        read_extract(spark, str(tmp_path), "stg_produto")


@pytest.fixture
def embedded_database(spark):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
