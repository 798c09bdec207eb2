"""Test that sparse joins return the same rows as regular joins while shuffling few unmatched rows."""

import pytest

from tests.awkward import EdgeCaseTables
from tests.support import (
    LARGE_TABLE_CONF,
    EXPECTED_SQL,
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    settings,
)
from tillhouse.operators import sparse
from tillhouse.plans.loading.corrections import sales_corrections_upsert


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_bitmap_collisions_do_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(sparse, "BITMAP_WORDS", 2)
    left = spark.range(2000).selectExpr("id", "nullif(id % 900 - 50, 7) AS k")
    right = spark.range(120).selectExpr("nullif(id % 100 * 7 - 49, 0) AS k", "id AS v")
    assert collect_rows(sparse.sparse_join(left, right, "k", how)) == collect_rows(
        left.join(right, "k", how)
    )


def test_split_by_keys_has_few_false_positives(spark):
    candidates, unmatched = sparse.split_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert 1000 <= candidates.count() == 100_000 - unmatched.count() < 1100


def test_corrections_upsert_shuffles_only_candidate_facts(spark, tmp_path):
    source = EdgeCaseTables(seed=4).write(tmp_path)
    facts = sales_corrections_upsert(spark, source)
    assert (
        "BroadcastHashJoin [_word"
        in get_physical_plan(facts)
        .split("Exchange hashpartitioning")[1]
        .split("FileScan")[0]
    )
    assert_matches_sql(facts, EXPECTED_SQL["sales_corrections_upsert"], source)
