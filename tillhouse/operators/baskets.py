"""Exact frequent itemset mining for baskets of any size.

MLlib's FP-growth collects the frequent items on the driver and stores each basket in one row. Neither is bounded
here: a basket for the walk-in customer can contain most of the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from tillhouse.operators.joins import join_lookups, tiled_join
from tillhouse.operators.rows import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Baskets with at most this many items are collected into a single row.
SMALL_BASKET = 32

# Larger baskets are split into tiles of about this many items for pair generation.
TILE_ITEMS = 64

# Cost of probing a basket for an item, relative to generating one pair. About equal once most probes are pruned.
PROBE_COST = 1


class Baskets:
    """Frequent itemset miner over rows of basket ``keys`` and an ``item``.

    ``least`` is the minimum support count: an itemset is frequent if at least that many baskets contain it.
    """

    def __init__(self, lines: DataFrame, keys: Sequence[str], least: int):
        self._keys, self._least = list(keys), least
        self._lines = materialize(lines.select(*keys, "item").distinct())
        sizes_df = self._lines.groupBy(*keys).agg(count("*").alias("size"))
        self.total, large_sizes_df, self._support = run_concurrently(
            lines.sparkSession,
            sizes_df.count,
            lambda: materialize(sizes_df.filter(f"size > {SMALL_BASKET}")),
            lambda: materialize(
                self._lines.groupBy("item").count().filter(f"count >= {least}")
            ),
        )
        frequent_lines_df = join_lookups(
            self._lines, (large_sizes_df, keys), (self._support, ["item"])
        ).filter("count IS NOT NULL")
        self._large = None
        if not large_sizes_df.isEmpty():
            frequent_lines_df = materialize(frequent_lines_df)
            self._large = frequent_lines_df.filter("size IS NOT NULL")
        items_by_support = expr(
            "sort_array(collect_list(struct(count, item))).item AS items"
        )
        self._small = materialize(
            frequent_lines_df.filter("size IS NULL")
            .groupBy(*keys)
            .agg(items_by_support)
            .filter("size(items) > 1")
        )

    def frequent_pairs(self) -> DataFrame:
        """Return frequent pairs ``a < b`` with pair support (``baskets``) and item support (``with_a``, ``with_b``)."""
        small_pairs_df = _generate_item_pairs(self._small)
        counts_df = (
            small_pairs_df.withColumn("baskets", lit(1))
            if self._large is None
            else self._with_large(small_pairs_df)
        )
        pairs_df = (
            counts_df.groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(f"baskets >= {self._least}")
        )
        return self._with_both(pairs_df, self._support.toDF("item", "with"))

    def frequent_sets(self) -> DataFrame:
        """Return all frequent itemsets of size three or more, as sorted ``items`` with their support (``baskets``).

        Each iteration extends only the frequent itemsets, adding one item in ascending order of support. For small
        baskets, a row holds an itemset and its candidate extensions (``rest``), so identical baskets are aggregated.
        A large basket has one row per itemset, and is probed for items that form a frequent pair with its last item.
        """
        items_by_support = "if(with_a <= with_b, array(a, b), array(b, a)) AS items"
        frequent_df = materialize(
            self.frequent_pairs().selectExpr(items_by_support, "baskets")
        )
        extensions_df = frequent_df.selectExpr("items[0] AS last", "items[1] AS item")
        seed_df = self._small.selectExpr(
            "array() AS items", "items AS rest", "1L AS baskets"
        )
        levels = [
            _merge_duplicate_itemsets(
                _extend_small_itemsets(_extend_small_itemsets(seed_df))
            )
        ]
        if self._large is not None:
            levels.append(
                self._extend_large(
                    self._large.selectExpr(*self._keys, "array(item) AS items"),
                    extensions_df,
                )
            )
        result_dfs = [frequent_df.limit(0)]
        while not frequent_df.isEmpty():
            frequent_lookup = frequent_df.selectExpr("items", "true AS frequent"), [
                "items"
            ]
            small_df, *large_dfs = (
                join_lookups(level, frequent_lookup).filter("frequent").drop("frequent")
                for level in levels
            )
            levels = [
                _merge_duplicate_itemsets(_extend_small_itemsets(small_df)),
                *(self._extend_large(level, extensions_df) for level in large_dfs),
            ]
            counts_df = (
                union_by_name(level.select("items", "baskets") for level in levels)
                .groupBy("items")
                .sum("baskets")
            )
            frequent_df = materialize(
                counts_df.toDF("items", "baskets").filter(f"baskets >= {self._least}")
            )
            result_dfs.append(frequent_df)
        return union_by_name(result_dfs).withColumn("items", sort_array("items"))

    def _with_both(self, pairs_df: DataFrame, item_df: DataFrame) -> DataFrame:
        """Join ``item_df`` to both items of each pair, suffixing its columns with ``_a`` and ``_b``."""
        lookups = [
            (
                item_df.toDF(side, *(f"{name}_{side}" for name in item_df.columns[1:])),
                [side],
            )
            for side in "ab"
        ]
        return join_lookups(
            pairs_df, *lookups, profile=self._lines.selectExpr("item AS a", "item AS b")
        )

    def _with_large(self, small_pairs_df: DataFrame) -> DataFrame:
        """Return partial counts over all baskets that sum to the exact support of every frequent pair.

        Pair generation may skip up to ``least - 1`` of each item's largest baskets. Every frequent pair is still
        generated, because neither item can have skipped the smallest basket they share. Skipped baskets are then
        probed only for generated pairs that could still reach the minimum support.
        """
        keys = self._keys
        skips_df = materialize(self._baskets_to_skip())
        unskipped_df = join_lookups(self._large, (skips_df, ["item"])).filter(
            f"NOT array_contains(skipped, struct({', '.join(keys)}))"
        )
        pair_counts_df = (
            _pairs_by_tile(unskipped_df, keys)
            .union(small_pairs_df)
            .groupBy("a", "b")
            .agg(count("*").alias("met"))
        )
        # A basket skipped by just one item adds support only if it is among the other item's unskipped baskets,
        # excluding those already counted for the pair.
        support_upper_bound = "baskets + least(size(only_a), read_b - met) + least(size(only_b), read_a - met)"
        candidates_df = materialize(
            self._with_both(pair_counts_df, skips_df)
            .selectExpr(
                "*",
                "met + size(array_intersect(skipped_a, skipped_b)) AS baskets",
                "array_except(skipped_a, skipped_b) AS only_a",
                "array_except(skipped_b, skipped_a) AS only_b",
            )
            .filter(f"{support_upper_bound} >= {self._least}")
            .select("a", "b", "baskets", "only_a", "only_b")
        )
        probes_df = union_by_name(
            candidates_df.selectExpr(
                "a", "b", f"{side} AS item", f"inline(only_{other_side})"
            )
            for side, other_side in ("ab", "ba")
        )
        return candidates_df.select("a", "b", "baskets").union(
            self._held(probes_df).select("a", "b", "baskets")
        )

    def _baskets_to_skip(self) -> DataFrame:
        """Return each item's baskets that are cheaper to probe than to expand into pairs (``skipped``).

        ``read`` is the number of other baskets that contain the item.
        """
        size_window = Window.partitionBy("item").orderBy(desc("size"), *self._keys)
        largest_df = self._large.withColumn(
            "place", row_number().over(size_window)
        ).filter(f"place < {self._least}")
        scan_cost_df = self._large.groupBy("item").agg(
            expr("sum(size) + max(count) - count(*) AS lines")
        )
        skipped_df = (
            largest_df.join(scan_cost_df, "item")
            .selectExpr(
                "*", "lines - sum(size) OVER (PARTITION BY item) AS other_lines"
            )
            .filter(f"size >= {PROBE_COST} * other_lines")
            .groupBy("item")
            .agg(collect_list(struct(*self._keys)).alias("largest"))
        )
        all_items_df = self._support.join(skipped_df, "item", "left")
        return all_items_df.selectExpr(
            "item",
            "coalesce(largest, array()) AS skipped",
            "count - size(skipped) AS read",
        )

    def _held(self, probes_df: DataFrame) -> DataFrame:
        """Return the rows whose large basket contains their ``item``, with ``baskets`` set to 1."""
        lines = self._large.selectExpr(*self._keys, "item", "1L AS baskets")
        return join_lookups(probes_df, (lines, [*self._keys, "item"])).filter(
            "baskets IS NOT NULL"
        )

    def _extend_large(self, level: DataFrame, extensions_df: DataFrame) -> DataFrame:
        itemsets_df = level.selectExpr(
            *self._keys, "items", "element_at(items, -1) AS last"
        )
        matched_df = self._held(tiled_join(itemsets_df, extensions_df, ["last"]))
        return materialize(
            matched_df.selectExpr(
                *self._keys, "array_append(items, item) AS items", "baskets"
            )
        )


def _generate_item_pairs(df: DataFrame) -> DataFrame:
    """Generate every unordered pair from each row's ``items`` exactly once."""
    exploded_df = df.selectExpr("items", "posexplode(items) AS (place, one)")
    return _normalize_pair_order(
        exploded_df.selectExpr(
            "one", "explode(slice(items, place + 2, size(items))) AS other"
        )
    )


def _pairs_by_tile(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate each basket's item pairs exactly once: within each tile, and between each tile and later tiles."""
    tile = expr(f"pmod(xxhash64(item), ceil(size / {TILE_ITEMS})) AS tile")
    tiles_df = materialize(
        lines.groupBy(*keys, tile).agg(collect_list("item").alias("items"))
    )
    tile_pairs_df = tiled_join(
        tiles_df, tiles_df.toDF(*keys, "later", "others"), keys
    ).filter("tile < later")
    cross_tile_df = tile_pairs_df.selectExpr(
        "explode(items) AS one", "others"
    ).selectExpr("one", "explode(others) AS other")
    return _generate_item_pairs(tiles_df).union(_normalize_pair_order(cross_tile_df))


def _normalize_pair_order(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr("least(one, other) AS a", "greatest(one, other) AS b")


def _extend_small_itemsets(level: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping the later items as ``rest``."""
    return level.selectExpr("*", "posexplode(rest) AS (place, item)").selectExpr(
        "concat(items, array(item)) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "baskets",
    )


def _merge_duplicate_itemsets(level: DataFrame) -> DataFrame:
    return materialize(
        level.groupBy("items", "rest").agg(F.sum("baskets").alias("baskets"))
    )
