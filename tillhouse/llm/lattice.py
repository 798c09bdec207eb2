"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import code_points, run_offsets

# The SentencePiece start-of-word marker.
WORD_START = "▁"

CODE_POINT_BITS = 21

# An out-of-vocabulary character falls back to a piece for its block of 128 code points, which indicates the script.
BLOCK_BITS = 7
BLOCKS = 0x110000 >> BLOCK_BITS


class Vocabulary:
    """A trie of the pieces that can occur in a word of lowercase letters. ``size`` includes the fallback pieces."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted(
            piece
            for piece in set(pieces)
            if piece == WORD_START
            or (piece.removeprefix(WORD_START).isalpha() and piece == piece.lower())
        )
        self.size = len(self.pieces) + BLOCKS
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [
                node_ids[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def occurrences(
        self, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in ``WORD_START``-prefixed words. Pieces never span words."""
        padded = np.append(characters, ord(WORD_START))
        starts = np.arange(len(characters))
        nodes = np.zeros(len(characters), np.int64)
        matches = []
        while len(starts):
            nodes = (
                self._branches.get_indexer(
                    nodes << CODE_POINT_BITS | padded[starts + len(matches)]
                )
                + 1
            )
            piece_ids = self._piece_at[nodes]
            if not matches:
                piece_ids = np.where(
                    piece_ids < 0,
                    len(self.pieces) + (characters >> BLOCK_BITS),
                    piece_ids,
                )
            match_idx = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[match_idx],
                    np.full(len(match_idx), len(matches) + 1),
                    piece_ids[match_idx],
                )
            )
            active_idx = np.flatnonzero(nodes)
            starts = starts[active_idx]
            nodes = nodes[active_idx]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """A segmentation lattice for a batch of words, with a node per character boundary and an edge per matching piece.

    Edges are grouped into steps by their end position within the word and their length. No two edges in a step share
    a node, so each step is vectorized across all words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        characters, offsets = code_points(
            pc.binary_join_element_wise(WORD_START, words.cast(pa.string()), "")
        )
        starts, lengths, piece_ids = vocabulary.occurrences(characters)
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))[starts]
        step_keys = (starts + lengths - offsets[word_ids]) * (
            lengths.max() + 1
        ) + lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max())), kind="stable"
        )
        self._word = word_ids[order]
        self._piece = piece_ids[order]
        self._source = starts[order] + self._word
        self._target = self._source + lengths[order]
        self._steps = [
            slice(*bounds) for bounds in pairwise(run_offsets(step_keys[order]))
        ]
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model over all segmentations, given a piece-by-model matrix."""
        return self._sweep(
            log_probabilities, self._first, self._source, self._target, self._steps
        )[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighted by word frequency."""
        log_prob_matrix = log_probabilities[:, None]
        forward = self._sweep(
            log_prob_matrix, self._first, self._source, self._target, self._steps
        )[:, 0]
        backward = self._sweep(
            log_prob_matrix, self._last, self._target, self._source, self._steps[::-1]
        )[:, 0]
        edge_scores = (
            forward[self._source]
            + log_probabilities[self._piece]
            + backward[self._target]
        )
        posteriors = np.exp(edge_scores - forward[self._last][self._word])
        return np.bincount(
            self._piece, posteriors * frequencies[self._word], len(log_probabilities)
        )

    def _sweep(
        self,
        log_prob_matrix: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ):
        """Return, for each node, the log of the total probability of all paths to it from its word's start node."""
        log_sums = np.full((self._last[-1] + 1, log_prob_matrix.shape[1]), -np.inf)
        log_sums[start_nodes] = 0
        for step in steps:
            incoming = log_sums.take(sources[step], axis=0) + log_prob_matrix.take(
                self._piece[step], axis=0
            )
            log_sums[targets[step]] = np.logaddexp(
                log_sums.take(targets[step], axis=0), incoming
            )
        return log_sums
