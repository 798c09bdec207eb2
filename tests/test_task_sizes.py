"""Test that in-memory aggregations scale task count with fact table size without modifying the caller's session."""

import re

import pytest

from tests.awkward import EdgeCaseTables
from tests.support import (
    LARGE_TABLE_CONF,
    EXPECTED_SQL,
    assert_matches_sql,
    get_physical_plan,
    settings,
)
from tillhouse import session
from tillhouse.model import FACT_SALES
from tillhouse.plans.products.replenishment import replenishment_backtest
from tillhouse.plans.sales.ad_hoc import scan_query

TASKS = 5


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    folder = EdgeCaseTables(seed=2).write(tmp_path)
    bytes_per_task = (tmp_path / f"{FACT_SALES}.parquet").stat().st_size // TASKS + 1
    monkeypatch.setattr(session, "TASK_BYTES", bytes_per_task, raising=False)
    with settings(spark, {**LARGE_TABLE_CONF, session.SHUFFLE_PARTITIONS_KEY: "2"}):
        yield folder
        assert session.get_shuffle_partitions(spark) == 2


def shuffle_partition_counts(plan):
    return set(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)))


def test_sales_on_closed_versions_are_summed_in_tasks_of_bounded_size(spark, source):
    report = scan_query(spark, source)
    plan = get_physical_plan(report)
    assert shuffle_partition_counts(plan) == {TASKS}
    assert not re.search(
        r"SortMergeJoin \[cliente_sk|keys=\[\w*ativo#\d+, produto_sk", plan
    )
    assert_matches_sql(report, EXPECTED_SQL["scan_query"], source)
    assert spark.catalog.tableExists(FACT_SALES)


def test_demand_is_replayed_in_tasks_of_bounded_size(spark, source):
    report = replenishment_backtest(spark, source)
    plan = get_physical_plan(report)
    assert shuffle_partition_counts(plan) == {TASKS}
    assert not re.search(r"hashpartitioning\(cod_produto#\w+, day", plan)
    assert_matches_sql(report, EXPECTED_SQL["replenishment_backtest"], source)
