"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes and count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index
holds a posting list of fingerprints for each (position, byte), and a pair's match count is the number of posting
lists it shares. Pairs that reach the guaranteed minimum are verified by computing their exact Hamming distance.

A single byte's posting list would hold 1/256 of the corpus, so the index is sharded by the first few bytes that a
pair can share, and each shard counts matches at the later positions. There are no false negatives. Identical
fingerprints are indexed once, skewed shards are split into tiles that are compared pairwise, and each task emits only
a spanning forest of its edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit, struct

from tillhouse.llm.arrays import (
    chunk_by_weight,
    columns_to_numpy,
    concat_ranges,
    run_offsets,
    align_batches_to_groups,
)
from tillhouse.llm.documents import document_key, map_text_batches, utf8_bytes
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookups
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

POSITIONS = 8

# Target rows per shard, assuming uniformly distributed fingerprints. Determines the number of bytes in the shard key.
SHARD_ROWS = 64

# A shard larger than two tiles of this size is treated as skewed.
TILE_ROWS = 512

# Maximum number of pairs for which a task may have to count matches at once.
PAIR_BATCH_SIZE = 2**19


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed ``bigint``: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. A null text or one with no words has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return map_text_batches(hash_batch, utf8_bytes(text_column), "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint``, and ``first``, the smallest key in its group.

    Ids are in ``document.id`` and ``first.id``. A group is a connected component of documents whose fingerprints are
    linked by a Hamming distance of at most ``max_distance``, so all texts without words are in the same group. A null
    id is chosen as ``first`` only if the group has no non-null id.
    """
    fingerprints = materialize(
        docs.select(
            document_key(id_column, text_column).alias("document"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    min_document = expr(
        "min(struct(document.id IS NULL AS nameless, document)) AS least"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_document), like=fingerprints
    )
    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance),
        like=fingerprints,
    )
    labeled = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    labeled = materialize(
        labeled.withColumn("root", coalesce("root", "fingerprint")), like=fingerprints
    )
    representatives = labeled.groupBy("root").agg(expr("min(least).document AS first"))
    group_lookup = join_lookups(
        labeled.drop("least"), (representatives, ["root"])
    ).select("fingerprint", "first")
    return join_lookups(fingerprints, (group_lookup, ["fingerprint"]))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, from each of the :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("document"), struct("*").alias("row")
    )
    # This join order keeps the rows partitioned by document, so dropDuplicates needs no second shuffle.
    representatives = (
        groups.filter("document = first")
        .select("document")
        .distinct()
        .join(keyed_docs, "document")
    )
    return representatives.dropDuplicates(["document"]).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link distinct fingerprints, giving the same connected components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"a shared byte is guaranteed only for distances from 0 to {POSITIONS - 1}"
        )
    entries = fingerprints.withColumn(
        "mask", explode(lit(_shard_masks(fingerprints.count(), max_distance)))
    )
    entries = entries.selectExpr(
        "fingerprint", "bigint(mask) AS mask", "fingerprint & mask AS shard"
    )
    tile_counts = entries.groupBy("mask", "shard").agg(
        expr(f"ceil(count(*) / {tile_rows}) AS tiles")
    )
    tiled = join_lookups(
        entries, (materialize(tile_counts.filter("tiles > 2")), ["mask", "shard"])
    )
    tiled = tiled.withColumn("tile", expr("pmod(xxhash64(fingerprint), tiles)"))
    tiled = tiled.withColumn(
        "other", expr("explode_outer(array_remove(sequence(0, tiles - 1), tile))")
    )
    tile_pair_expr = (
        "coalesce(least(tile, other) * tiles + greatest(tile, other), 0) AS meeting"
    )
    partition_keys = ("mask", "shard", "meeting")
    return (
        tiled.selectExpr("mask", "shard", tile_pair_expr, "fingerprint")
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .mapInArrow(partial(_link_shards, max_distance), "one bigint, other bigint")
    )


def _shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return a bit mask for each set of byte positions that could be a near-duplicate pair's first few matches."""
    key_bytes = 2
    while num_fingerprints > SHARD_ROWS * 256**key_bytes:
        key_bytes += 1
    key_bytes = min(key_bytes, POSITIONS - max_distance - 1)
    position_sets = combinations(range(max_distance + key_bytes), key_bytes)
    return [
        sum(0xFF << 8 * position for position in positions)
        for positions in position_sets
    ]


def _link_shards(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "mask", "shard", "meeting"):
        masks, shards, tile_pairs, fingerprints = columns_to_numpy(
            batch, "mask", "shard", "meeting", "fingerprint"
        )
        offsets = run_offsets(masks, shards, tile_pairs)
        sizes = np.diff(offsets)
        groups = np.repeat(np.arange(len(sizes)), sizes)
        for first, last in chunk_by_weight(sizes**2 // 2, PAIR_BATCH_SIZE):
            rows = slice(offsets[first], offsets[last])
            src, dst = _count_filter(
                fingerprints[rows], masks[rows], groups[rows], POSITIONS - max_distance
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[rows][src] ^ fingerprints[rows][dst]).view(np.uint64)
                )
                <= max_distance
            )
            src, dst = _spanning_forest(
                src[is_match], dst[is_match], len(fingerprints[rows])
            )
            yield pa.record_batch(
                {"one": fingerprints[rows][src], "other": fingerprints[rows][dst]}
            )


def _count_filter(
    fingerprints: np.ndarray, masks: np.ndarray, groups: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs in the same group that match in ``least`` or more bytes, counting masked and later positions."""
    candidate_pairs = []
    for position in range(POSITIONS):
        rows = np.flatnonzero(masks >> 8 * position == 0)
        postings = groups[rows] << 8 | fingerprints[rows] >> 8 * position & 0xFF
        order = np.argsort(postings, kind="stable")
        rows = rows[order]
        offsets = run_offsets(postings[order])
        next_indices = np.arange(1, len(rows) + 1)
        pairs_per_row = np.repeat(offsets[1:], np.diff(offsets)) - next_indices
        candidate_pairs.append(
            np.repeat(rows, pairs_per_row) << 32
            | rows[concat_ranges(next_indices, pairs_per_row)]
        )
    pairs, match_counts = np.unique(np.concatenate(candidate_pairs), return_counts=True)
    pairs = pairs[match_counts + np.bitwise_count(masks[pairs >> 32]) // 8 >= least]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _spanning_forest(
    one: np.ndarray, other: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root row, pointing to the lowest row index in its connected component."""
    root = np.arange(size)
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[one] != root[other]
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
    non_roots = np.flatnonzero(root != np.arange(size))
    return non_roots, root[non_roots]
