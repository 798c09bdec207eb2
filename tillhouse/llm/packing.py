"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its squared piece lengths).
Pieces are placed longest first. Each is assigned to the sequence that satisfies all three limits and has the least
capacity left afterwards, scored by either the weighted norm of the residual capacities or their weighted dot product
with the piece's resource demand.

Pieces of equal length are interchangeable, as are sequences with equal residuals. Placements are therefore planned
for whole runs at a time from the length histogram, which has at most one row per token of capacity. The result is
equivalent to a single best-fit pass over the whole corpus, avoiding the waste of packing each partition separately.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillhouse.llm.tokenizing import ID_BYTES, token_bytes
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

# Weights for residual (tokens, documents, attention), ranging from equal to using the last two only as tie-breakers.
WEIGHTINGS = ((1.0, 1.0, 1.0), (1.0, 1e-3, 1e-3), (1.0, 1e-7, 1e-7))

ScoreFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps the residuals after placing a piece and its demand, both as fractions of capacity, to per-resource scores."""


class Capacity(NamedTuple):
    """Per-sequence limits. A limit of ``None`` defaults to the maximum implied by ``tokens``."""

    tokens: int
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        defaults = (self.tokens, self.tokens, self.tokens**2)
        return np.array(
            [
                default if limit is None else limit
                for limit, default in zip(self, defaults, strict=True)
            ]
        )


class Placement(NamedTuple):
    """An assignment of a run of equal-length pieces to a run of equally full sequences, ``each`` per sequence."""

    length: int
    first_piece: int
    pieces: int
    each: int
    first_sequence: int
    filled: int


class PackingPlan(NamedTuple):
    sequences: int
    placements: list[Placement]


def residual_norm(residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Square the residuals, favouring the sequence with the least remaining capacity across all resources."""
    return residuals**2


def dot_product(residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Weight the residuals by demand, favouring the tightest fit in the resources the piece needs most."""
    return residuals * demand


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``tokens`` (see ``tokenizing.token_bytes``).
    Only a document's first piece can be shorter than ``max_length``. A null or empty text produces a single piece
    containing only ``end_id``.
    """
    tokens = token_bytes(docs.sparkSession, text_column, tokenizer_path, end_id)
    encoded = docs.select(col(id_column).alias("doc_id"), tokens.alias("tokens"))
    sized = encoded.selectExpr(
        "*",
        f"length(tokens) div {ID_BYTES} AS size",
        f"int((size - 1) div {max_length}) AS last",
    )
    pieces = sized.selectExpr("*", "explode(sequence(0, last)) AS piece")
    bounds = pieces.selectExpr(
        "*",
        f"size - (last - piece) * {max_length} AS stop",
        f"greatest(stop - {max_length}, 0) AS start",
    )
    slice_expr = f"substring(tokens, int(start * {ID_BYTES} + 1), int((stop - start) * {ID_BYTES})) AS tokens"
    return bounds.selectExpr(
        "doc_id", "piece", "start", "stop - start AS length", slice_expr
    )


def pack(
    pieces: DataFrame,
    capacity: Capacity,
    weightings: Sequence[Sequence[float]] = WEIGHTINGS,
    score_fn: ScoreFunction = residual_norm,
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` (0-based) and ``offset``. Other columns are preserved.

    Uses the first of ``weightings`` that yields the fewest sequences. Every row is placed, including duplicates.
    Equal-length pieces are ordered by row hash, so the result does not depend on partitioning. Raises ``ValueError``
    if a length is null, less than 1 or too large for an empty sequence.
    """
    keyed = pieces.select(
        col("length").cast("bigint"),
        xxhash64(*_hashable_columns(pieces)).alias("tie"),
        struct("*").alias("row"),
    )
    materialized = materialize(keyed.withColumn("key", monotonically_increasing_id()))
    histogram = dict(materialized.groupBy("length").count().take(capacity.tokens + 1))
    plans = (best_fit(histogram, capacity, weights, score_fn) for weights in weightings)
    plan = min(plans, key=lambda candidate: candidate.sequences)
    placements = create_literal_df(
        pieces.sparkSession, dict.fromkeys(Placement._fields, "bigint"), plan.placements
    )
    numbered = add_row_numbers(
        materialized.drop("row"), [desc("length"), "tie", "key"], "number"
    ).rows
    assignments = (
        numbered.join(broadcast(placements), "length")
        .withColumn("turn", expr("number - first_piece"))
        .filter("turn >= 0 AND turn < pieces")
        .selectExpr(
            "key",
            "first_sequence + turn div each AS sequence_id",
            "filled + turn % each * length AS offset",
        )
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized.select("key", "row")
        .join(assignments, "key")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces from :func:`tokenize_and_split` into one row per sequence.

    Returns ``sequence_id``, ``doc_ids``, the piece ``lengths`` and the concatenated ``tokens``.
    """
    parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, tokens))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.tokens, X'', (joined, part) -> concat(joined, part)) AS tokens",
        )
    )


def best_fit(
    histogram: Mapping[int, int],
    capacity: Capacity,
    weights: Sequence[float],
    score_fn: ScoreFunction = residual_norm,
) -> PackingPlan:
    """Build a packing plan for ``histogram[length]`` pieces of each length. Pieces are numbered from 1, longest first.

    Adding a piece can only lower a sequence's score, so the best sequence remains the best until no more pieces fit.
    Each length adds at most three runs of sequences, so the plan size is bounded by the number of distinct lengths.
    """
    limits = capacity.vector()
    # One row per run of equivalent sequences with spare capacity: three residuals, first sequence id, sequence count.
    open_runs = np.empty((0, 5), np.int64)
    placements, next_piece, n_sequences = [], 1, 0
    for length in histogram:
        if length is None or length < 1 or (_resource_demand(length) > limits).any():
            raise ValueError(
                f"a piece of length {length} cannot be packed within {capacity}"
            )
    for length, remaining in sorted(histogram.items(), reverse=True):
        demand = _resource_demand(length)
        while remaining:
            feasible = np.flatnonzero((open_runs[:, :3] >= demand).all(axis=1))
            if len(feasible):
                scores = (
                    score_fn(
                        (open_runs[feasible, :3] - demand) / limits, demand / limits
                    )
                    @ weights
                )
                best = feasible[np.argmin(scores)]
                residual, (first_id, count) = (
                    open_runs[best, :3],
                    open_runs[best, 3:].tolist(),
                )
                open_runs = np.delete(open_runs, best, axis=0)
            else:
                residual = limits
                first_id = n_sequences
                count = -(-remaining // int((limits // demand).min()))
                n_sequences += count
            per_sequence = min(int((residual // demand).min()), remaining)
            n_used = min(count, remaining // per_sequence)
            placements.append(
                Placement(
                    length,
                    next_piece,
                    n_used * per_sequence,
                    per_sequence,
                    first_id,
                    int(limits[0] - residual[0]),
                )
            )
            next_piece = next_piece + n_used * per_sequence
            remaining = remaining - n_used * per_sequence
            split_runs = np.array(
                [
                    [*(residual - per_sequence * demand), first_id, n_used],
                    [*residual, first_id + n_used, count - n_used],
                ]
            )
            open_runs = np.vstack(
                [open_runs, split_runs[(split_runs[:, [0, 1, 2, 4]] > 0).all(axis=1)]]
            )
    return PackingPlan(n_sequences, placements)


def _resource_demand(length: int) -> np.ndarray:
    return np.array([length, 1, length**2])


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns that Spark can hash."""
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [f"`{name.replace('`', '``')}`" for name in names]
