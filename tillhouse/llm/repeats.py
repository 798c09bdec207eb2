"""Exact substring deduplication using a sharded suffix array.

A window is ``length`` consecutive bytes of one text. It is a repeat if the same bytes also start earlier, either in a
document with a lower id or earlier in the same document. Every byte covered by a repeat is removed.

Only suffixes that begin with the same window need to be in the same suffix array, so suffixes are partitioned into
shards by the anchor of their first window (see ``anchors``):

1. Number the distinct texts in order. A later exact duplicate of a text consists entirely of repeats.
2. Count the anchors. Windows whose anchor occurs only once cannot repeat, so their suffixes are not shuffled.
3. Deduplicate the remaining anchor runs and shuffle them to their anchor's shard. Runs with a skewed anchor are split
   into windows, each partitioned by its own hash, so shard size does not grow with the frequency of a passage.
4. In each shard, sort the suffixes with the difference-cover algorithm (see ``suffix_array``) and compare the prefixes
   of adjacent suffixes. In each group of equal prefixes, the earliest is a first occurrence.
5. Mark every window that was sent to a shard but is not a first occurrence as a repeat.

Texts are shuffled once; steps 2, 3 and 5 reuse that shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.anchors import MIN_WINDOW_BYTES, AnchorRuns, find_anchor_runs
from tillhouse.llm.arrays import (
    byte_view,
    chunk_by_weight,
    array_from_bytes,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    align_batches_to_groups,
)
from tillhouse.llm.documents import SLICE_BYTES, utf8_bytes
from tillhouse.llm.suffix_array import suffix_array
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.session import get_shuffle_partitions

MIN_REPEAT_BYTES = 100

# An anchor is treated as skewed if its runs could hold more bytes than this.
SHARD_BYTES = 2**20

# Small shards are sorted together, up to a size at which the suffix array still fits in the CPU cache.
SORT_BYTES = 2**17

# The most frequent anchors are detected from a 1-in-N sample of texts and treated as skewed without a full count.
# This avoids overloading a single counting task. It affects how windows are partitioned, but never the result.
PROFILE_ONE_IN = 100
MAX_FREQUENT_ANCHORS = 10_000

# Maximum number of windows from skewed runs that a task materializes at once.
WINDOW_BATCH_SIZE = 2**17

Batches = Iterable[pa.RecordBatch]


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    *,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``row`` (the non-text columns), ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Spans are maximal half-open byte ranges ``[start, stop)``. With ``whole_characters`` they are expanded to
    character boundaries. Matches may overlap, never cross documents, and are evaluated against the original input.
    A null text has no spans, and its ``n_bytes`` and ``kept`` are null. Null ids sort last, and texts that share an
    id are ordered by SHA-256. Rows with the same id and text count as one document, not as repeats of each other.
    """
    if length < MIN_WINDOW_BYTES:
        raise ValueError(f"windows must have at least {MIN_WINDOW_BYTES} bytes")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    doc_key = struct(
        col(id_column).alias("id"),
        unhex(sha2(utf8_bytes(text_column), 256)).alias("digest"),
    )
    texts = docs.select(
        doc_key.alias("document"),
        struct("*").dropFields(text_column).alias("row"),
        col(text_column).cast("binary").alias("text"),
    )
    text_index = _index_distinct_texts(texts.select("document"))
    # Spark reuses this shuffle only for consumers that read the same columns, so every step receives all of them.
    texts = texts.repartition(num_partitions, "document")

    def join_to_texts(per_text_df: DataFrame) -> DataFrame:
        return texts.join(
            text_index.join(per_text_df, "number", "left"), "document", "left"
        )

    steps = _Steps(length, whole_characters, frequent=np.zeros(0, np.int64))
    skew_threshold = max(shard_bytes // (2 * length), 2)
    steps = replace(
        steps,
        frequent=_frequent_anchors(
            docs.select(utf8_bytes(text_column).alias("text")), steps, skew_threshold
        ),
    )
    anchors = texts.join(text_index, "document", "left").mapInArrow(
        steps.list_anchors, _Steps.ANCHORS
    )
    candidates = join_to_texts(_find_shared_runs(anchors, skew_threshold)).mapInArrow(
        steps.send_stretches, _Steps.SENT
    )
    shards = (
        candidates.withColumn(
            "shard",
            expr(
                "coalesce(anchor, nvl2(bytes, xxhash64(bytes), xxhash64(number, start)))"
            ),
        )
        .drop("anchor")
        .repartition(num_partitions, "shard")
        .groupBy(
            "shard",
            "bytes",
            expr("if(bytes IS NULL, struct(number, start), NULL) AS receipt"),
        )
        .agg(expr("min(struct(number, start, windows)) AS earliest"))
        .select("shard", "bytes", "earliest.*")
        .sortWithinPartitions("shard")
    )
    markers = shards.mapInArrow(steps.find_first_occurrences, _Steps.MARKS)
    spans = (
        markers.repartition("number")
        .sortWithinPartitions("number")
        .mapInArrow(steps.join_spans, _Steps.SPANS)
    )
    return join_to_texts(spans).mapInArrow(
        steps.cut, StructType([texts.schema["row"], *StructType.fromDDL(_Steps.CUT)])
    )


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``docs``, respecting character boundaries.

    Documents whose entire text is removed are dropped. Documents without repeats are unchanged, even if null or empty.
    """
    repeats = find_repeats(
        docs,
        length,
        whole_characters=True,
        id_column=id_column,
        text_column=text_column,
    )
    columns = (
        col("kept").cast("string") if name == text_column else col("row")[name]
        for name in docs.columns
    )
    return (
        repeats.filter("size(spans) = 0 OR length(kept) > 0")
        .select(*columns)
        .toDF(*docs.columns)
    )


def _index_distinct_texts(documents: DataFrame) -> DataFrame:
    """Return the first ``document`` for each distinct text, with its row ``number`` in document order."""
    first_docs = documents.groupBy("document.digest").agg(
        F.min("document.id").alias("id")
    )
    numbered = add_row_numbers(
        first_docs, [asc_nulls_last("id"), "digest"], "number"
    ).rows
    return numbered.selectExpr("struct(id, digest) AS document", "number")


def _frequent_anchors(
    texts: DataFrame, steps: "_Steps", skew_threshold: int
) -> np.ndarray:
    sample = (
        texts.withColumn("number", xxhash64("text"))
        .filter(f"pmod(number, {PROFILE_ONE_IN}) = 0")
        .distinct()
    )
    weights = (
        sample.mapInArrow(steps.list_anchors, _Steps.ANCHORS)
        .groupBy("anchor")
        .agg(F.sum("weight").alias("n"))
    )
    top = (
        weights.filter(f"n > 1 AND n * {PROFILE_ONE_IN} > {skew_threshold}")
        .orderBy(desc("n"))
        .take(MAX_FREQUENT_ANCHORS)
    )
    return np.array([row.anchor for row in top], np.int64)


def _find_shared_runs(anchors: DataFrame, skew_threshold: int) -> DataFrame:
    """List each text's runs with a non-unique anchor: ``shared`` up to ``skew_threshold``, ``crowded`` above it."""
    counted = anchors.selectExpr(
        "number", "stretch", "sum(weight) OVER (PARTITION BY anchor) AS n"
    ).filter("n > 1")
    return counted.groupBy("number").agg(
        expr(f"collect_list(if(n <= {skew_threshold}, stretch, NULL)) AS shared"),
        expr(f"collect_list(if(n > {skew_threshold}, stretch, NULL)) AS crowded"),
    )


@dataclass(frozen=True)
class _Steps:
    """The job's ``mapInArrow`` functions, in execution order, and their output schemas."""

    length: int
    whole_characters: bool
    frequent: np.ndarray

    ANCHORS = "anchor bigint, number bigint, stretch int, weight int"
    SENT = "anchor bigint, bytes binary, number bigint, start bigint, windows bigint"
    MARKS = "number bigint, start bigint, windows bigint, sign bigint"
    SPANS = "number bigint, spans array<struct<start: bigint, stop: bigint>>"
    CUT = (
        "n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    )

    def list_anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, _, _, runs in self._read(batches):
            run_index = (
                np.arange(len(runs.text))
                - np.searchsorted(runs.text, np.arange(len(batch)))[runs.text]
            )
            columns = {
                "anchor": runs.anchor,
                "number": batch["number"].take(runs.text),
                "stretch": run_index.astype(np.int32),
                "weight": runs.weight.astype(np.int32),
            }
            yield pa.record_batch(columns).filter(~self._is_frequent(runs))

    def send_stretches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit shared runs, the windows of skewed runs (null anchor), and range markers for both (null bytes)."""
        for batch, data, offsets, runs in self._read(batches):
            skewed = _selected_run_mask(batch["crowded"], runs) | self._is_frequent(
                runs
            )
            shared = _selected_run_mask(batch["shared"], runs)
            text_id = batch["number"].to_numpy()[runs.text]
            start = runs.start - offsets[runs.text]
            selected = shared | skewed
            yield _make_run_batch(
                None,
                None,
                *_merge_ranges(
                    text_id[selected], start[selected], runs.windows[selected]
                ),
            )
            substrings = _substrings(
                data, runs.start[selected], runs.windows[selected] + self.length - 1
            )
            anchors = pa.array(runs.anchor[selected], mask=skewed[selected])
            distinct = _keep_first_occurrences(
                _make_run_batch(
                    anchors,
                    substrings,
                    text_id[selected],
                    start[selected],
                    runs.windows[selected],
                )
            )
            yield distinct.filter(distinct["anchor"].is_valid())
            yield from self._single_windows(
                distinct.filter(distinct["anchor"].is_null())
            )

    def find_first_occurrences(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit signed window ranges: +1 for candidate range markers, -1 for the first occurrences that cancel them."""
        for batch in align_batches_to_groups(batches, "shard"):
            yield _make_marker_batch(
                *columns_to_numpy(
                    batch.filter(batch["bytes"].is_null()), "number", "start", "windows"
                ),
                sign=1,
            )
            batch = batch.filter(batch["bytes"].is_valid())
            shard_offsets = run_offsets(*columns_to_numpy(batch, "shard"))
            for first, last in chunk_by_weight(
                np.diff(byte_view(batch["bytes"])[1][shard_offsets]), SORT_BYTES
            ):
                yield _make_marker_batch(
                    *self._first_windows(
                        batch[shard_offsets[first] : shard_offsets[last]]
                    ),
                    sign=-1,
                )

    def join_spans(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "number"):
            text_id, start, windows, sign = columns_to_numpy(
                batch, "number", "start", "windows", "sign"
            )
            text_id = np.tile(text_id, 2)
            position = np.concatenate([start, start + windows])
            order = np.lexsort((position, text_id))
            text_id = text_id[order]
            position = position[order]
            depth = np.cumsum(np.concatenate([sign, -sign])[order])
            repeats = np.flatnonzero((depth[:-1] > 0) & (position[1:] > position[:-1]))
            covered_bytes = position[repeats + 1] - position[repeats] + self.length - 1
            text_id, start, size = _merge_ranges(
                text_id[repeats], position[repeats], covered_bytes
            )
            bounds = run_offsets(text_id)
            spans = pa.StructArray.from_arrays([start, start + size], ["start", "stop"])
            yield pa.record_batch(
                {
                    "number": text_id[bounds[:-1]],
                    "spans": pa.ListArray.from_arrays(bounds, spans),
                }
            )

    def cut(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            all_spans, deduplicated_texts = [], []
            values = batch.select(["text", "number", "spans"]).to_pydict().values()
            for text, text_id, spans in zip(*values, strict=True):
                is_duplicate = text_id is None and len(text or b"") >= self.length
                spans = (
                    [(0, len(text))]
                    if is_duplicate
                    else [(span["start"], span["stop"]) for span in spans or ()]
                )
                spans = (
                    _align_to_char_boundaries(text, spans)
                    if self.whole_characters
                    else spans
                )
                bounds = [0, *(bound for span in spans for bound in span), None]
                all_spans.append(spans)
                deduplicated_texts.append(
                    text
                    and b"".join(text[start:stop] for start, stop in batched(bounds, 2))
                )
            columns = {
                "row": batch["row"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": pa.array(all_spans, batch["spans"].type),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
            yield pa.record_batch(columns)

    def _read(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, AnchorRuns]]:
        """Yield slices of the numbered, non-null texts with their bytes, offsets and anchor runs."""
        for batch in _slice_batches(batches):
            batch = batch.filter(
                pc.and_(batch["number"].is_valid(), batch["text"].is_valid())
            )
            data, offsets = byte_view(batch["text"])
            yield batch, data, offsets, find_anchor_runs(data, offsets, self.length)

    def _is_frequent(self, runs: AnchorRuns) -> np.ndarray:
        return pc.is_in(runs.anchor, pa.array(self.frequent)).to_numpy(
            zero_copy_only=False
        )

    def _single_windows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = byte_view(batch["bytes"])
        text_id, start, windows = columns_to_numpy(batch, "number", "start", "windows")
        window_offsets = lengths_to_offsets(windows)
        for first in range(0, window_offsets[-1], WINDOW_BATCH_SIZE):
            index = np.arange(first, min(first + WINDOW_BATCH_SIZE, window_offsets[-1]))
            row = np.searchsorted(window_offsets, index, "right") - 1
            offset_in_run = index - window_offsets[row]
            ones = np.ones_like(index)
            substrings = _substrings(
                data, offsets[row] + offset_in_run, ones * self.length
            )
            yield _keep_first_occurrences(
                _make_run_batch(
                    None, substrings, text_id[row], start[row] + offset_in_run, ones
                )
            )

    def _first_windows(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranges of windows that are first occurrences within these shards."""
        # Sort in corpus order so that, among identical windows, the earliest has the lowest offset.
        batch = batch.sort_by([("number", "ascending"), ("start", "ascending")])
        data, offsets = byte_view(batch["bytes"])
        text_id, start, windows = columns_to_numpy(batch, "number", "start", "windows")
        is_window = np.zeros(len(data), bool)
        is_window[concat_ranges(offsets[:-1], windows)] = True
        suffixes = suffix_array(data.astype(np.int16) + 1)
        suffixes = suffixes[is_window[suffixes]]
        prefixes = np.ndarray(
            len(data) - self.length + 1, f"S{self.length}", data, strides=(1,)
        )
        first_offsets = np.sort(
            np.minimum.reduceat(suffixes, run_offsets(prefixes[suffixes])[:-1])
        )
        row = np.searchsorted(offsets, first_offsets, "right") - 1
        return _merge_ranges(
            text_id[row],
            start[row] + first_offsets - offsets[row],
            np.ones_like(first_offsets),
        )


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in chunk_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch[first:last]


def _selected_run_mask(run_indices: pa.ListArray, runs: AnchorRuns) -> np.ndarray:
    """Return a boolean mask of the runs listed in their text's entry of ``run_indices``."""
    mask = np.zeros(len(runs.text), bool)
    text_indices = np.repeat(
        np.arange(len(run_indices)), run_indices.value_lengths().fill_null(0)
    )
    mask[
        np.searchsorted(runs.text, text_indices) + run_indices.flatten().to_numpy()
    ] = True
    return mask


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    parts = [
        data[concat_ranges(starts[first:last], lengths[first:last])]
        for first, last in chunk_by_weight(lengths, 2**16)
    ]
    return array_from_bytes(
        np.concatenate([data[:0], *parts]), lengths_to_offsets(lengths), pa.binary()
    )


def _make_run_batch(
    anchors, substrings, text_id: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    anchors = pa.nulls(len(text_id), pa.int64()) if anchors is None else anchors
    substrings = (
        pa.nulls(len(text_id), pa.binary()) if substrings is None else substrings
    )
    return pa.record_batch(
        {
            "anchor": anchors,
            "bytes": substrings,
            "number": text_id,
            "start": start,
            "windows": windows,
        }
    )


def _make_marker_batch(
    text_id: np.ndarray, start: np.ndarray, windows: np.ndarray, sign: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "number": text_id,
            "start": start,
            "windows": windows,
            "sign": np.full(len(text_id), sign),
        }
    )


def _keep_first_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows by ``bytes``, keeping the earliest. Later duplicates cannot contain a first occurrence."""
    codes = batch["bytes"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((*columns_to_numpy(batch, "start", "number"), codes))
    return batch.take(order[run_offsets(codes[order])[:-1]])


def _merge_ranges(
    text_id: np.ndarray, start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each range into the previous one if it is in the same text and starts within or directly after it."""
    stop = start + size
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (
        (text_id[1:] != text_id[:-1])
        | (start[1:] > stop[:-1])
        | (start[1:] <= start[:-1])
    )
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    return text_id[first], start[first], stop[last] - start[first]


def _align_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Expand spans to the nearest UTF-8 character boundaries, merging any that then touch or overlap."""
    aligned = []
    for start, stop in spans:
        while start and text[start] & 0xC0 == 0x80:
            start -= 1
        while stop < len(text) and text[stop] & 0xC0 == 0x80:
            stop += 1
        if aligned and aligned[-1][1] >= start:
            start = aligned.pop()[0]
        aligned.append((start, stop))
    return aligned
