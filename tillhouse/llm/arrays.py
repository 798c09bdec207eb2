"""NumPy and Arrow helpers for the work that tasks do on a batch of rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run, 0 for an empty one. The runs must cover ``values``."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges that weigh at most ``limit``. A heavier item gets a range of its own."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield start, end
        start = end


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, end to end and uncopied, and the values' offsets."""
    large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if large else np.int32, values.offset + len(values) + 1
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The string or binary array whose values lie between ``offsets`` in ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, end to end, and the texts' offsets."""
    data, offsets = byte_view(texts)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return characters, offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), offsets
    )


def dictionary_encode_parts(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before every byte marked in ``cuts``, so that equal parts can be worked on once.

    Returns the distinct parts, the index among them of every part, and each text's offset in those indexes.
    """
    cuts = np.append(cuts, True)
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts)
    parts = array_from_bytes(data, bounds, pa.string()).dictionary_encode()
    return parts.dictionary, parts.indices.to_numpy(), np.searchsorted(bounds, offsets)


def slice_by_bytes(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Consecutive parts of a string or binary array with at most ``limit`` bytes, or a single longer value."""
    for start, end in chunk_by_weight(np.diff(byte_view(values)[1]), limit):
        yield values[start:end]


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches wherever ``keys`` change. A key's rows may come in several parts."""
    for batch in batches:
        for start, end in pairwise(run_offsets(*columns_to_numpy(batch, *keys))):
            yield batch[start:end]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that none ends within a key's rows. The caller must bound a key's rows."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        last = run_offsets(*columns_to_numpy(rows, *keys))[-2]
        if last:
            yield rows[:last]
        held = [rows[last:]]
    yield from held
