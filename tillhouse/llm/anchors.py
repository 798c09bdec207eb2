"""Content-based sharding of sliding text windows, so that identical windows always land in the same shard.

A window's anchor is its minimizer: the smallest hash among its short substrings (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share an anchor, so they are shuffled together as one span of text.
Hashes only select the shard; they are never used to test windows for equality.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import run_offsets

# Hash in blocks that fit in the CPU cache. The low bits of a key hold the position within the block.
BLOCK_BYTES = 2**16
POSITION_MASK = np.uint64(2**24 - 1)

# The odd multipliers of the SplitMix64 generator.
MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

MIN_WINDOW_BYTES = 8


class AnchorRuns(NamedTuple):
    """Maximal runs of consecutive windows that share an anchor, in text order."""

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    """Byte offset of the run's first window in the concatenated texts."""
    windows: np.ndarray
    weight: np.ndarray
    """Number of minimizer occurrences that anchor the run. If it is 1, all windows in the run are distinct."""


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group all ``window_size``-byte windows into anchor runs, independently for each text delimited by ``offsets``."""
    if len(data) < window_size:
        return AnchorRuns(*np.zeros((5, 0), np.int64))
    num_windows = len(data) - window_size + 1
    blocks = (
        _minimizers(data, block_start, window_size)
        for block_start in range(0, num_windows, BLOCK_BYTES)
    )
    start, position, anchor = map(np.concatenate, zip(*blocks, strict=True))
    change_idx = run_offsets(position)[:-1]
    start, position, anchor = (
        start[change_idx],
        position[change_idx],
        anchor[change_idx],
    )
    text_idx = np.searchsorted(offsets, position, "right") - 1
    stop = np.minimum(
        np.append(start[1:], num_windows), offsets[text_idx + 1] - window_size + 1
    )
    start = np.maximum(start, offsets[text_idx])
    anchor, text_idx, start, stop = (
        column[start < stop] for column in (anchor, text_idx, start, stop)
    )
    bounds = run_offsets(text_idx, anchor)
    first, last = bounds[:-1], bounds[1:] - 1
    return AnchorRuns(
        anchor[first],
        text_idx[first],
        start[first],
        stop[last] - start[first],
        np.diff(bounds),
    )


def _minimizers(
    data: np.ndarray, block_start: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets in a block where the leftmost minimizer changes, with its position and hash."""
    block = data[block_start : block_start + BLOCK_BYTES + window_size - 1]
    hashes = (
        np.ndarray(len(block) - MIN_WINDOW_BYTES + 1, "<u8", block, strides=(1,))
        * MULTIPLIERS[0]
    )
    width = MIN_WINDOW_BYTES
    # Grow substrings up to a third of the window: longer ones change more often, shorter ones repeat by chance.
    while 2 * width <= window_size // 3:
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-width] * MULTIPLIERS[1] + hashes[width:]) * MULTIPLIERS[2]
        width *= 2
    min_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span, target_span = 1, window_size - width + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    change_idx = run_offsets(min_keys)[:-1]
    positions = (min_keys[change_idx] & POSITION_MASK).astype(np.int64)
    return (
        block_start + change_idx,
        block_start + positions,
        hashes[positions].view(np.int64),
    )
