"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Distinct vectors are ordered along several Hilbert curves (see ``hilbert``) by a range-partitioned sort, and each
ordering is split into fixed-size blocks. A query is compared with its own and the neighbouring blocks on each curve.
The top candidates from these windows are merged and ranked by exact cosine similarity on the original vectors.

The search radius depends on the data, so it is calibrated: brute force finds the exact neighbours of a bounded sample
of queries, and the smallest radius that achieves the target recall on that sample is used.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    columns_to_numpy,
    concat_ranges,
    run_offsets,
    split_batches_by_key,
)
from tillhouse.llm.hilbert import HilbertCurves
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.literals import create_empty_df
from tillhouse.sources.scratch import materialize

RESULT_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}
MATCH_SCHEMA = "query bigint, id bigint, score double"

# Number of queries per matrix multiplication, and number of matches a task buffers before merging them.
QUERY_BATCH_SIZE = 128
MATCH_BATCH_SIZE = 2**19

# Upper bound on the rounding error of a cosine similarity computed by matrix multiplication.
SCORE_TOLERANCE = 1e-12


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    *,
    recall: float = 0.96,
    curves: int = 16,
    block_rows: int = 256,
    calibration_queries: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each row matching ``is_query``, excluding the row itself.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision cosine similarity. Ids
    must be integers, and ties are broken by ascending id. ``recall`` is the target fraction of true neighbours to
    find, measured on at most ``calibration_queries`` queries; all rows are indexed.

    Rows are dropped if the id is null, or if the vector is null, zero, has a null or non-finite component, or does not
    have the most common dimension. Rows with the same id are treated as one item and take their highest score.
    """
    valid_df = vectors.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).alias("vector"),
        coalesce(is_query, lit(False)).alias("asked"),
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )
    most_common = (
        valid_df.groupBy(size("vector").alias("dimension"))
        .count()
        .orderBy(desc("count"), "dimension")
        .first()
    )
    if most_common is None:
        return create_empty_df(vectors.sparkSession, RESULT_COLUMNS)
    valid_df = valid_df.filter(size("vector") == most_common.dimension)
    points = materialize(_distinct_points(valid_df, k + 1))
    blocks, blocks_per_curve = _assign_blocks(
        points,
        HilbertCurves(most_common.dimension, curves, seed),
        max(block_rows, k + 1),
    )
    radius = (
        1
        if blocks_per_curve <= 2
        else _calibrate_search_radius(points, blocks, k, recall, calibration_queries)
    )
    candidates = _search(points, blocks, blocks_per_curve, radius, k + 1)
    neighbours = candidates.groupBy(col("query").alias("point")).agg(
        collect_list(struct("id", "score")).alias("nearest")
    )
    neighbours = materialize(
        neighbours.join(points.filter("asked"), "point").select("vector", "nearest")
    )
    matches = join_lookups(
        valid_df.filter("asked"), (neighbours, ["vector"])
    ).selectExpr("id AS query", "inline(nearest)")
    return (
        _top_k_matches(matches.filter("id != query"), k)
        .select("query", "rank", "id", "score")
        .toDF(*RESULT_COLUMNS)
    )


def _distinct_points(df: DataFrame, wanted: int) -> DataFrame:
    """Deduplicate to one ``point`` per vector, keeping its ``wanted`` lowest ``ids``.

    Ties are broken by id, so the remaining duplicates can never be returned as neighbours.
    """
    ranked = df.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY vector, asked ORDER BY id) AS copy"
    )
    ids = expr(f"slice(sort_array(collect_set(id)), 1, {wanted}) AS ids")
    points = (
        ranked.filter(f"copy <= {wanted}")
        .groupBy("vector")
        .agg(ids, F.max("asked").alias("asked"))
    )
    return points.withColumn("point", monotonically_increasing_id())


def _assign_blocks(
    points: DataFrame, curves: HilbertCurves, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the ``block`` of each ``point`` on each ``curve``, and the number of blocks per curve."""

    def compute_hilbert_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(_unit_vectors(vectors))
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
        )

    keys = posexplode(arrow_udf(compute_hilbert_keys, "array<bigint>")("vector")).alias(
        "curve", "key"
    )
    keyed = points.select("point", expr("ids[0] AS id"), keys)
    n_points = points.count()
    ordered = add_row_numbers(keyed, ["curve", "key", "id", "point"], "place").rows
    blocks = ordered.selectExpr(
        "point", "curve", f"(place - 1) % {n_points} div {block_rows} AS block"
    )
    return blocks, -(-n_points // block_rows)


def _calibrate_search_radius(
    points: DataFrame, blocks: DataFrame, k: int, recall: float, sample_size: int
) -> int:
    """Return the search radius, in blocks to either side, that achieves ``recall`` on a sample of queries.

    A true neighbour counts as found if it is within the radius on any curve.
    """
    sample = (
        points.filter("asked")
        .orderBy(xxhash64("ids"))
        .selectExpr("point AS id", "vector")
        .take(sample_size)
    )
    if not sample:
        return 1
    queries = pa.RecordBatch.from_pylist([row.asDict() for row in sample])

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_matches(
            (
                nearest
                for batch in batches
                for nearest in _find_nearest_candidates(queries, batch, k + 1)
            ),
            k + 1,
        )

    matches = points.selectExpr("point AS id", "vector").mapInArrow(
        search_brute_force, MATCH_SCHEMA
    )
    ground_truth = _top_k_matches(matches.filter("id != query"), k)
    # Both broadcasts have at most sample_size * k rows per curve.
    query_blocks = blocks.toDF("query", "curve", "own").join(
        broadcast(ground_truth), "query"
    )
    block_pairs = blocks.toDF("id", "curve", "block").join(
        broadcast(query_blocks), ["id", "curve"]
    )
    distances = [
        row.gap
        for row in block_pairs.groupBy("query", "id")
        .agg(expr("min(abs(block - own)) AS gap"))
        .collect()
    ]
    return max(1, int(np.quantile(distances, recall, method="higher")))


def _search(
    points: DataFrame,
    blocks: DataFrame,
    blocks_per_curve: int,
    radius: int,
    wanted: int,
) -> DataFrame:
    """Find the ``wanted`` nearest ids in each query point's windows. Only queries are replicated across blocks."""
    window = f"sequence(greatest(block - {radius}, 0), least(block + {radius}, {blocks_per_curve - 1}))"
    candidates_expr = "transform(ids, id -> struct(block, false AS visiting, id))"
    queries_expr = f"transform(if(asked, {window}, array()), near -> struct(near AS block, true AS visiting, point AS id))"
    entries = blocks.join(points, "point").selectExpr(
        "curve", f"inline(concat({candidates_expr}, {queries_expr}))", "vector"
    )
    partitioned = entries.repartition(
        get_shuffle_partitions(points.sparkSession), "curve", "block"
    )
    ordered = partitioned.sortWithinPartitions("curve", "block", "visiting")
    return _top_k_matches(
        ordered.mapInArrow(partial(_search_blocks, wanted), MATCH_SCHEMA), wanted
    )


def _search_blocks(
    wanted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each block's queries against its candidates.

    Candidates must be sorted first and are buffered. Queries are streamed because their number is unbounded.
    """

    def iter_matches() -> Iterator[pa.RecordBatch]:
        current_block, candidates = None, []
        for batch in split_batches_by_key(batches, "curve", "block", "visiting"):
            block = (batch["curve"][0], batch["block"][0])
            if block != current_block:
                current_block, candidates = block, []
            if batch["visiting"][0].as_py():
                yield from _find_nearest_candidates(
                    batch, pa.concat_batches(candidates), wanted
                )
            else:
                candidates.append(batch)

    return _merge_matches(iter_matches(), wanted)


def _top_k_matches(matches: DataFrame, wanted: int) -> DataFrame:
    distinct = matches.groupBy("query", "id").agg(F.max("score").alias("score"))
    ranked = distinct.selectExpr(
        "*", "row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS rank"
    )
    return ranked.filter(f"rank <= {wanted}")


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a scaled float64 matrix, along with its row norms.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(vectors)
    return matrix / norms[:, None]


def _find_nearest_candidates(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, wanted: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``wanted`` nearest candidates for each query, including ties.

    The matrix product is only used to select candidates. Scores are recomputed pairwise, so a pair gets the same
    score in every block.
    """
    candidate_matrix, candidate_norms = _to_scaled_matrix(candidates["vector"])
    top_k = min(wanted, len(candidate_matrix))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_batch = queries[start : start + QUERY_BATCH_SIZE]
        query_matrix, query_norms = _to_scaled_matrix(query_batch["vector"])
        approx_scores = (
            query_matrix @ candidate_matrix.T / np.outer(query_norms, candidate_norms)
        )
        rows, cols = np.nonzero(
            approx_scores
            >= np.partition(approx_scores, -top_k, axis=1)[:, [-top_k]]
            - SCORE_TOLERANCE
        )
        scores = (query_matrix[rows] * candidate_matrix[cols]).sum(axis=1) / (
            query_norms[rows] * candidate_norms[cols]
        )
        yield pa.record_batch(
            {
                "query": query_batch["id"].take(rows),
                "id": candidates["id"].take(cols),
                "score": scores,
            }
        )


def _merge_matches(
    matches: Iterable[pa.RecordBatch], wanted: int
) -> Iterator[pa.RecordBatch]:
    """Buffer matches and prune each buffer to the top ``wanted`` per query before the shuffle."""
    buffer, buffered_rows = [], 0
    for batch in matches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= MATCH_BATCH_SIZE:
            yield _top_k_in_batch(pa.concat_batches(buffer), wanted)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _top_k_in_batch(pa.concat_batches(buffer), wanted)


def _top_k_in_batch(matches: pa.RecordBatch, wanted: int) -> pa.RecordBatch:
    ordered = matches.sort_by(
        [("query", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    distinct = ordered.take(run_offsets(*columns_to_numpy(ordered, "query", "id"))[:-1])
    offsets = run_offsets(*columns_to_numpy(distinct, "query"))
    return distinct.take(
        concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), wanted))
    )
