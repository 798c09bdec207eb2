"""Tests for best-fit vector bin packing, checked against a naive implementation that places one piece at a time."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import count_rows, make_documents, edge_case_rows, random_text
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    dot_product,
    pack,
    residual_norm,
)


def naive_best_fit(lengths, capacity, weights, measure):
    limits = capacity.vector()
    bins = []
    residuals = []
    for length in sorted(lengths, reverse=True):
        demand = np.array([length, 1, length**2])
        candidates = [
            index
            for index, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        if not candidates:
            candidates = [len(bins)]
            bins.append(())
            residuals.append(limits)
        slack = (np.array(residuals)[candidates] - demand) / limits
        best = candidates[
            np.argmin(
                slack
                * (slack if measure is residual_norm else demand / limits)
                @ weights
            )
        ]
        bins[best], residuals[best] = (*bins[best], length), residuals[best] - demand
    return Counter(bins)


@pytest.mark.parametrize(
    "capacity",
    [Capacity(64), Capacity(64, documents=3), Capacity(64, 5, attention=1700)],
)
@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("measure", [residual_norm, dot_product])
def test_batched_plan_matches_naive_best_fit(capacity, seed, measure):
    lengths = random.Random(seed).choices(range(1, 41, seed + 1), k=250)
    weights = (1, 0.3141, 0.2718)
    plan = best_fit(Counter(lengths), capacity, weights, measure)
    bins = defaultdict(tuple)
    for placement in plan.placements:
        for piece_index in range(placement.pieces):
            sequence_id = placement.first_sequence + piece_index // placement.each
            assert (
                sum(bins[sequence_id])
                == placement.filled + piece_index % placement.each * placement.length
            )
            bins[sequence_id] += (placement.length,)
    assert sorted(bins) == list(range(plan.sequences))
    assert Counter(bins.values()) == naive_best_fit(lengths, capacity, weights, measure)


def test_plan_size_is_bounded_for_large_corpus():
    plan = best_fit(
        {length: 10**9 + length**3 for length in range(1, 1025)},
        Capacity(1024),
        (1, 0, 0),
    )
    assert len(plan.placements) < 10_000


@pytest.mark.parametrize("length", [None, 0, 9, 6])
def test_rejects_invalid_or_oversized_piece(length):
    with pytest.raises(ValueError, match="cannot be packed"):
        best_fit({3: 1, length: 1}, Capacity(8, attention=30), (1, 1, 1))


@pytest.mark.parametrize(
    "rows",
    [[*edge_case_rows(), *((n, random_text(n, n % 40)) for n in range(150))], []],
    ids=len,
)
def test_packs_every_token_exactly_once_within_capacity(spark, byte_bpe, encode, rows):
    pieces_df = tokenize_and_split(
        make_documents(spark, rows), byte_bpe, queries.END_ID, 128
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack(pieces_df, Capacity(160, documents=4, attention=17_000))
    ).collect():
        token_ids = np.frombuffer(sequence.tokens, "<u4")
        assert (
            len(token_ids) <= 160
            and len(sequence.lengths) <= 4
            and np.square(sequence.lengths).sum() <= 17_000
        )
        pieces = np.split(token_ids, np.cumsum(sequence.lengths)[:-1])
        actual.update(
            (doc_id, *piece.tolist())
            for doc_id, piece in zip(sequence.doc_ids, pieces, strict=True)
        )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = encode(text)
        expected.update(
            (doc_id, *token_ids[max(stop - 128, 0) : stop])
            for stop in range(len(token_ids), 0, -128)
        )
    assert actual == expected


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = make_documents(
        spark,
        [(n, "x", n % 7 + 1, "old") for n in range(100)],
        length="int",
        offset="string",
    )
    packed_df = pack(pieces_df, Capacity(10))
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert count_rows(packed_df) == count_rows(
        pack(pieces_df.repartition(7), Capacity(10))
    )


def test_packing_report_has_contiguous_offsets_and_high_utilization(spark, small):
    sequences = defaultdict(list)
    for piece in queries.packed_pieces(spark, small).collect():
        assert piece.length == 1024 or (piece.piece, piece.start) == (0, 0)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 1024
        )
    assert sum(
        length for pieces in sequences.values() for _, length in pieces
    ) > 0.99 * 1024 * len(sequences)
