"""Tests for nearest-neighbour search, checked against brute-force cosine similarity."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tillhouse.llm import queries
from tillhouse.llm.hilbert import hilbert_index
from tillhouse.llm.neighbours import RESULT_COLUMNS, nearest_neighbours


def table(spark, rows):
    ids = pa.array([n for n, _ in rows], pa.int64())
    vectors = pa.array([v for _, v in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, "id": ids, "score": ids})
    )


def brute_force_neighbours(vectors, query_stride, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = {}
    for query_id in range(0, len(unit_vectors), query_stride):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        scores.update(
            {
                (query_id, vec_id): similarities[vec_id]
                for vec_id in np.argsort(-similarities, kind="stable")[:k].tolist()
            }
        )
    return scores


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", [0.2, 50], ids=["clustered", "shapeless"])
def test_recall_with_one_third_duplicate_vectors(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(80, 24))[rng.integers(80, size=6000)] + rng.normal(
        0, spread, (6000, 24)
    )
    vectors[::3] = vectors[0]
    result_df = nearest_neighbours(
        table(spark, list(enumerate(vectors))),
        col("vec_id") % 20 == 0,
        5,
        block_rows=16,
    )
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    expected = brute_force_neighbours(vectors, 20, 5)
    assert len(scores) == len(expected)
    assert all(pair in scores for pair in expected if pair[0] % 3 == 0)
    assert np.mean([pair in scores for pair in expected if pair[0] % 3]) >= 0.9
    assert all(
        scores[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in scores.keys() & expected.keys()
    )


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 0, 0],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [4, 0]),
        (2, [1e200, 0]),
        (1, [0, 1e-200]),
        (4, [-1, 0]),
        (None, [1, 0]),
    ]
    result_df = nearest_neighbours(
        table(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        ~col("vec_id").between(1, 9),
        5,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 1),
        (0, 2, 3, 1),
        (0, 3, 1, 0),
        (0, 4, 4, -1),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1, 2])], [(n, [1, n]) for n in range(1, 30)]], ids=len
)
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    result_df = nearest_neighbours(
        table(spark, rows), col("vec_id") == 0, 2, block_rows=4
    )
    assert result_df.dtypes == list(RESULT_COLUMNS.items()) and result_df.isEmpty()


def test_report_recall(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.1"
    vectors = np.array(
        [
            row.embedding
            for row in sorted(queries.read_table(spark, sf_dir, "embeddings").collect())
        ]
    )
    actual_pairs = {
        (row.query_id, row.vec_id)
        for row in queries.similar_vectors(spark, sf_dir).collect()
    }
    assert (
        np.mean(
            [pair in actual_pairs for pair in brute_force_neighbours(vectors, 50, 5)]
        )
        >= 0.9
    )
