"""Test the large-table code paths of the distributed operators against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.awkward import EdgeCaseTables
from tests.support import LARGE_TABLE_CONF, assert_same_rows, collect_rows, settings
from tillhouse.model import DIM_PRODUCT
from tillhouse.operators import baskets, joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.ordering import (
    has_large_groups,
    add_row_numbers,
    with_lag_lead,
    with_running_total,
)
from tillhouse.operators.quantiles import compute_exact_quantiles
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.operators.versions import merge_versions
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture
def frame(spark):
    return lambda rows, **columns: create_literal_df(spark, columns, rows).repartition(
        3
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_and_preserves_rows(spark, hot_key):
    df = spark.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS k"
    )
    lookup_df = (
        spark.range(8000).groupBy(expr("id % 4000 AS k")).agg(F.sum("id").alias("v"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = joins.join_lookups(df, (lookup_df, ["k"]))
        assert largest_partition_share(joined_df.filter("v IS NULL OR v >= 0")) < 0.2
        assert collect_rows(joined_df) == collect_rows(
            df.join(lookup_df, "k", "left"), "id", "k", "v"
        )


def test_tiled_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    left_df, right_df = (
        spark.range(300).selectExpr("if(id < 200, 0, id) AS k", f"id AS {side}")
        for side in "ab"
    )
    joined_df = joins.tiled_join(left_df, right_df, ["k"])
    assert largest_partition_share(joined_df) < 0.5
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "k"))


@pytest.mark.parametrize("size", [0, 1, 2000])
def test_rows_are_numbered_consecutively_in_order(frame, size):
    keys = random.Random(size).sample(range(-(2**60), 2**60), size)
    numbered = add_row_numbers(frame([(key,) for key in keys], k="bigint"), ["k"], "n")
    assert numbered.size == size
    assert collect_rows(numbered.rows) == [
        (key, index + 1) for index, key in enumerate(sorted(keys))
    ]


@pytest.mark.parametrize("size", [900, 24_000])
def test_lag_lead_matches_window_functions(spark, size):
    df = spark.range(size).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS k", "id", "nullif(id % 3, 0) AS v"
    )
    large_groups = has_large_groups(df, ["k"])
    assert large_groups == (size > 900)
    actual_df = with_lag_lead(df, ["k"], ["id"], "v", large_groups, a=-1, b=1)
    window = "OVER (PARTITION BY k ORDER BY id)"
    expected_df = df.selectExpr(
        "id", f"lag(struct(v)) {window} AS a", f"lead(struct(v)) {window} AS b"
    )
    select_exprs = ("id", "a IS NULL", "a.v", "b IS NULL", "b.v")
    assert collect_rows(actual_df, *select_exprs) == collect_rows(
        expected_df, *select_exprs
    )


def test_running_totals_accumulate_across_blocks(spark):
    totals_df = with_running_total(spark.range(1, 25_001), ["id"], "id")
    assert collect_rows(totals_df) == [
        (n, n, n * (n + 1) // 2, 25_000 * 25_001 // 2) for n in range(1, 25_001)
    ]


def test_large_group_scd2_merge_matches_window_merge(spark, tmp_path):
    warehouse = Warehouse(spark, EdgeCaseTables(seed=5).write(tmp_path))
    existing_df = warehouse.read(DIM_PRODUCT.name)
    staged_df = warehouse.read(DIM_PRODUCT.extract.name).distinct()
    by_position, by_window = (
        merge_versions(existing_df, staged_df, DIM_PRODUCT, large_groups)
        for large_groups in (True, False)
    )
    assert by_window.new_versions > 0 and collect_rows(
        by_position.rows
    ) == collect_rows(by_window.rows)


def test_small_batch_prunes_large_table_before_shuffle(spark):
    existing_df = spark.range(1_000_000)
    batch_df = spark.range(5, 1_200_000, 300_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert joins.prune_by_batch_ranges(existing_df, batch_df, "id").count() == 4
        assert collect_rows(
            joins.filter_new_keys(batch_df.union(spark.range(-1, 0)), existing_df, "id")
        ) == [(-1,)]


def test_small_batch_merges_into_large_dimension(spark):
    product_exprs = ("id AS cod_produto", "'x' AS descricao", "'c' AS categoria")
    existing_df = spark.range(50_000).selectExpr(
        "id AS produto_sk",
        *product_exprs,
        "1.00 AS preco_atual",
        "DATE '2024-01-01' AS dt_inicio",
        "date(NULL) AS dt_fim",
    )
    existing_df = existing_df.withColumns({"ativo": lit(True), "hash_attr": lit(b"")})
    load_time_expr = "TIMESTAMP_NTZ '2024-02-01 02:00' AS dt_carga"
    staged_df = spark.range(49_998, 50_001).selectExpr(
        *product_exprs, "1.00 + id % 2 AS preco", load_time_expr
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        merged_df = merge_versions(existing_df, staged_df, DIM_PRODUCT).rows.filter(
            "produto_sk >= 49998"
        )
        assert collect_rows(merged_df, "produto_sk", "cod_produto", "ativo") == [
            (49_998, 49_998, True),
            (49_999, 49_999, False),
            (50_000, 49_999, True),
            (50_001, 50_000, True),
        ]


def test_quantiles_match_numpy(frame):
    rng = random.Random(0)
    groups = {
        "one": [5.0],
        "equal": [2.5] * 40,
        "hot": [0.0] * 100 + [rng.gauss(0, 1) for _ in range(200)],
        "narrow": [1e6 + rng.random() for _ in range(101)],
        None: [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 15) for _ in range(250)],
    }
    percentiles = (0, 20, 33, 50, 66, 95, 100)
    df = frame(
        [(name, value) for name, values in groups.items() for value in [*values, None]],
        g="string",
        v="double",
    )
    expected = [
        (
            name,
            p,
            len(values),
            sorted(values)[p * (len(values) - 1) // 100],
            float(np.percentile(values, p)),
        )
        for name, values in groups.items()
        for p in percentiles
    ]
    assert_same_rows(
        collect_rows(compute_exact_quantiles(df, "v", percentiles, ["g"])), expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(frame):
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_rows(
            connected_components(frame(edges + edges[:9], a="bigint", b="bigint"))
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)], ids=str)
def test_similar_pairs_match_brute_force(frame, monkeypatch, threshold):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    rng = random.Random(0)
    vocabulary = [f"w{index}" for index in range(60)]
    token_sets = [set(), *[{"w0", "w1"}] * 12]
    for size in [*range(1, 14), 20, 40] * 2:
        base_tokens = set(rng.sample(vocabulary, size))
        for _ in range(6):
            sampled_tokens = rng.sample(
                sorted(base_tokens), size - rng.randint(0, size // 5)
            )
            token_sets.append(
                {*sampled_tokens, *rng.sample(vocabulary, rng.randint(0, 2))}
            )
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    df = frame(
        [(index, sorted(tokens)) for index, tokens in enumerate(token_sets)],
        id="bigint",
        words="array<string>",
    )
    assert_same_rows(collect_rows(find_similar_pairs(df, threshold)), expected)


def test_long_texts_are_compared_without_truncation(spark):
    words_expr = "sort_array(transform(sequence(id * 2000, id * 2000 + 17999), n -> string(n))) AS words"
    pairs_df = find_similar_pairs(
        spark.range(3).selectExpr("id", words_expr), Fraction(4, 5)
    )
    assert collect_rows(pairs_df) == [(0, 1, 0.8), (1, 2, 0.8)]


@pytest.mark.parametrize("small_basket, probe_cost", [(3, 0), (3, 0.2), (100, 8)])
def test_frequent_itemsets_match_brute_force(
    frame, monkeypatch, small_basket, probe_cost
):
    monkeypatch.setattr(baskets, "PROBE_COST", probe_cost)
    monkeypatch.setattr(baskets, "SMALL_BASKET", small_basket)
    monkeypatch.setattr(baskets, "TILE_ITEMS", 2)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    rng = random.Random(0)
    transactions = [
        sorted(rng.sample(range(14), rng.choice([1, 2, 3, 3, 5, 8, 12])))
        for _ in range(30)
    ]
    support = Counter(
        items
        for basket in transactions
        for n in range(1, 13)
        for items in combinations(basket, n)
    )
    frequent_itemsets = {items: count for items, count in support.items() if count >= 4}
    line_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(transactions)
        for item in basket + basket[:1]
    ]
    miner = baskets.Baskets(
        frame(line_items, basket="int", item="bigint"), ["basket"], least=4
    )

    assert miner.total == len(transactions)
    expected_pairs = [
        (*items, count, support[items[:1]], support[items[1:]])
        for items, count in frequent_itemsets.items()
        if len(items) == 2
    ]
    assert collect_rows(miner.frequent_pairs()) == sorted(expected_pairs)
    assert collect_rows(miner.frequent_sets()) == sorted(
        (list(items), n) for items, n in frequent_itemsets.items() if len(items) > 2
    )


def test_very_large_basket_is_counted_without_generating_all_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(200_000).selectExpr(
        "id div 2 AS basket", "id % 100000 AS item"
    )
    pairs_df = baskets.Baskets(
        large_basket_df.union(two_item_baskets_df), ["basket"], least=3
    ).frequent_pairs()
    assert collect_rows(pairs_df, "count(*)", "min(baskets)", "max(b - a)") == [
        (50_000, 3, 1)
    ]


def test_generates_pairs_for_only_one_third_of_equally_large_baskets(
    spark, monkeypatch
):
    original_pairs_by_tile = baskets._pairs_by_tile
    pair_dfs = []
    monkeypatch.setattr(
        baskets,
        "_pairs_by_tile",
        lambda *args: pair_dfs.append(original_pairs_by_tile(*args)) or pair_dfs[-1],
    )
    # Each item is a cell in a 12x12x12 grid, and each basket is one of its 36 planes of 144 cells. No two cells share three planes.
    planes_expr = (
        "explode(array(id % 12, 12 + id div 12 % 12, 24 + id div 144)) AS basket"
    )
    miner = baskets.Baskets(
        spark.range(12**3).selectExpr(planes_expr, "id AS item"), ["basket"], least=3
    )
    assert miner.frequent_sets().isEmpty()
    assert pair_dfs[0].count() == 12 * 144 * 143 // 2


def test_outlier_key_does_not_widen_pruning_range(spark, frame):
    batch_df = frame([(key,) for key in (None, 5, *range(9000, 9100))], id="bigint")
    assert collect_rows(
        joins.prune_by_batch_ranges(spark.range(10_000), batch_df, "id")
    ) == [(5,), *zip(range(9000, 9100))]
