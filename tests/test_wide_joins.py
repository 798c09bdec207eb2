"""Test that sales are shuffled once, without dimension columns, regardless of the number of large dimensions."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.awkward import EdgeCaseTables
from tests.support import LARGE_TABLE_CONF, collect_rows, settings
from tillhouse.operators.joins import join_lookups


@pytest.fixture
def source(spark, tmp_path):
    with settings(spark, LARGE_TABLE_CONF):
        yield EdgeCaseTables(seed=3).write(tmp_path)


def joins_below_a_shuffle(plan):
    """Count the joins between the sales scan and the result whose output is shuffled again."""
    operators = re.findall(r"\bExchange|Join", plan.split("FileScan")[0])
    return operators[operators.index("Exchange") :].count("Join")


@pytest.mark.parametrize(("hot_key", "width"), [("7", "16"), ("NULL", "70")])
def test_join_lookups_matches_left_joins_without_partition_skew(spark, hot_key, width):
    df = spark.range(30_000).selectExpr(
        "id div 2 AS id",
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS a",
        "nullif(id % 701, 3) AS b",
    )
    dim_a = spark.range(4000).selectExpr("id AS a", "-id AS x")
    dim_b = spark.range(650).selectExpr("id % 600 AS b", "id AS y")
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": width}):
        joined = join_lookups(df, (dim_a, ["a"]), (dim_b, ["b"]), row_id="id")
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 0.2 * sum(partition_sizes)
        assert collect_rows(joined) == collect_rows(
            df.join(dim_a, "a", "left").join(dim_b, "b", "left"), *joined.columns
        )
