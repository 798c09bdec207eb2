"""Suffix array construction for a single shard, using the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006). Every step is a
vectorized sort, binary search or gather.
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``symbols`` must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    base = max(int(text.max()), size) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    sampled = _sort_sampled(text, pairs, base, size)
    return _merge_remaining(text, pairs, base, size, sampled)


def _sort_sampled(
    text: np.ndarray, pairs: np.ndarray, base: int, size: int
) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on triple ranks to break ties."""
    # The mod-1 class may include the empty suffix, so that it always ends with a unique rank.
    positions = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[positions] * base + text[positions + 2]
    order = np.argsort(triples)
    triple_ranks = np.empty(len(order), np.int32)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(triple_ranks):
        del triples, order
        order = suffix_array(triple_ranks)
    positions = positions[order]
    return positions[positions < size]


def _merge_remaining(
    text: np.ndarray, pairs: np.ndarray, base: int, size: int, sampled: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at positions 0 modulo 3 and merge them with the sampled suffixes.

    After one symbol (against a mod-1 suffix) or two (against a mod-2 suffix), both sides of a comparison continue
    with sampled suffixes, whose ranks are known.
    """
    rank = np.zeros(size + 3, np.int32)
    rank[sampled] = np.arange(1, len(sampled) + 1)

    def mod1_sort_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * base + rank[starts + 1]

    def mod2_sort_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + rank[starts + 2]

    remaining = 3 * np.argsort(mod1_sort_key(np.arange(0, size, 3)))
    is_mod1 = sampled % 3 == 1
    merged_indices = np.arange(len(remaining))
    merged_indices += np.searchsorted(
        mod1_sort_key(sampled[is_mod1]), mod1_sort_key(remaining)
    )
    merged_indices += np.searchsorted(
        mod2_sort_key(sampled[~is_mod1]), mod2_sort_key(remaining)
    )
    merged = np.full(size, -1)
    merged[merged_indices] = remaining
    merged[merged < 0] = sampled
    return merged
