"""Exact similarity self-join: finds all pairs of word sets that meet a Jaccard threshold, without a cross join.

Identical sets are deduplicated before matching. A short set can only be similar to a superset, so those matches
are found by deleting words and looking up the remaining subset, which gives no false positives even for common
words. Longer sets use prefix filtering on their rarest words, as in Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.operators.joins import join_lookups, tiled_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize


def find_similar_pairs(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` with their ``similarity``. Requires a unique ``id`` and sorted, distinct ``words``."""
    if not Fraction(1, 2) <= threshold < 1:
        raise ValueError("the threshold must be at least 1/2 and below 1")
    df = materialize(df).filter("size(words) > 0")
    sets_df = materialize(
        df.groupBy("words").agg(F.min("id").alias("set_id"), count("*").alias("copies"))
    )
    # Minimum size at which two sets can meet the threshold without one being a subset of the other.
    min_long_size = math.ceil((1 + threshold) / (1 - threshold))
    matches_df = union_by_name(
        [
            sets_df.filter("copies > 1").selectExpr(
                "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
            ),
            _find_subset_pairs(sets_df, threshold, min_long_size),
            _find_overlapping_pairs(
                sets_df.filter(f"size(words) >= {min_long_size}"), threshold
            ),
        ]
    )
    members_df = join_lookups(df, (sets_df.drop("copies"), ["words"]))
    for side in "ab":
        matches_df = tiled_join(
            members_df.selectExpr(f"set_id AS set_{side}", f"id AS {side}"),
            matches_df,
            [f"set_{side}"],
        )
    pairs_df = matches_df.filter("set_a != set_b OR a < b")
    return pairs_df.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
    )


def _ceil_fraction_sql(fraction: Fraction, size_sql: str) -> str:
    """Return SQL for ``ceil(fraction * size_sql)`` using integer arithmetic."""
    return f"int(({size_sql} * {fraction.numerator}L + {fraction.denominator - 1}) div {fraction.denominator})"


def _find_subset_pairs(
    sets_df: DataFrame, threshold: Fraction, min_long_size: int
) -> DataFrame:
    """Pair short sets with their similar supersets, which have at most two extra words."""

    def drop_one_word(df: DataFrame) -> DataFrame:
        # Delete words from left to right to avoid generating duplicate subsets.
        return (
            df.filter(
                f"gap < size(words) AND size(words) > {_ceil_fraction_sql(threshold, 'whole')}"
            )
            .selectExpr(
                "set_b",
                "whole",
                "words",
                "explode(sequence(gap, size(words) - 1)) AS gap",
            )
            .withColumn("words", expr("array_remove(words, words[gap])"))
        )

    supersets_df = sets_df.selectExpr(
        "set_id AS set_b", "size(words) AS whole", "words", "0 AS gap"
    )
    single_deletions_df = drop_one_word(
        supersets_df.filter(f"whole <= {min_long_size + 1}")
    )
    subsets_df = single_deletions_df.union(drop_one_word(single_deletions_df)).filter(
        f"size(words) < {min_long_size}"
    )
    matches_df = join_lookups(
        subsets_df, (sets_df.selectExpr("words", "set_id AS set_a"), ["words"])
    ).filter("set_a IS NOT NULL")
    return matches_df.selectExpr("set_a", "set_b", "size(words) / whole AS similarity")


def _find_overlapping_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs of long sets by prefix filtering, with the smaller set as ``set_a``."""
    words_df = sets_df.selectExpr("set_id", "explode(words) AS word")
    word_counts_df = materialize(words_df.groupBy("word").agg(count("*").alias("uses")))
    prefixes_df = materialize(
        join_lookups(words_df, (word_counts_df, ["word"]))
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(struct(uses, word))).word AS words"))
        .selectExpr("set_id", "size(words) AS n", "posexplode(words) AS (place, word)")
        .filter(f"place <= n - {_ceil_fraction_sql(threshold, 'n')}")
    )
    # A set needs more overlap with a larger set than with a smaller one, so the smaller side can use a shorter prefix.
    short_prefixes_df = prefixes_df.filter(
        f"place <= n - {_ceil_fraction_sql(2 * threshold / (1 + threshold), 'n')}"
    )
    join_inputs = [
        df.selectExpr(
            "word",
            f"set_id AS set_{side}",
            f"n AS n_{side}",
            f"n - place AS rest_{side}",
        )
        for side, df in (("a", short_prefixes_df), ("b", prefixes_df))
    ]
    min_overlap_sql = _ceil_fraction_sql(threshold / (1 + threshold), "(n_a + n_b)")
    candidates_df = (
        tiled_join(*join_inputs, ["word"])
        .filter(
            f"(n_a < n_b OR n_a = n_b AND set_a < set_b) AND least(rest_a, rest_b) >= {min_overlap_sql}"
        )
        .select("set_a", "set_b", "n_a", "n_b")
        .distinct()
    )
    word_lookups = [
        (
            sets_df.selectExpr(f"set_id AS set_{side}", f"words AS words_{side}"),
            [f"set_{side}"],
        )
        for side in "ab"
    ]
    return (
        join_lookups(candidates_df, *word_lookups)
        .withColumn("shared", expr("size(array_intersect(words_a, words_b))"))
        .filter(f"shared >= {min_overlap_sql}")
        .selectExpr("set_a", "set_b", "shared / (n_a + n_b - shared) AS similarity")
    )
