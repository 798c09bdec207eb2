"""Exact token counts for SentencePiece and byte-level BPE tokenizers, by rank-synchronous merging.

A task holds the distinct pre-tokens (words with their leading blanks) of a batch as one ragged array of symbols.
In each step every pre-token merges its lowest-ranked pair, all at once, and those with nothing left to merge drop
out. What survives is counted; token strings and id lists are never built, and nothing is shuffled.
"""

import heapq
import json
import re
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    byte_view,
    code_points,
    dictionary_encode_parts,
    lengths_to_offsets,
    run_sums,
    slice_by_bytes,
)
from tillhouse.llm.documents import map_text_batches, sanitize_text
from tillhouse.llm.tokenizing import supports_wordwise_encoding, word_starts

# The character that SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Each vectorized iteration scans the whole pre-token, so those with more symbols than this are merged with a heap.
LONG_PRE_TOKEN = 512

# Pre-tokens are merged in batches small enough to fit in the CPU cache.
MERGE_BYTES = 2**18

NO_PAIR = -1

# The first code points that take two, three and four bytes in UTF-8.
UTF8_WIDTH_BOUNDARIES = (0x80, 0x800, 0x10000)

TokenCounter = Callable[[pa.Array], np.ndarray]


def with_token_count(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    output_column: str = "n_tokens",
) -> DataFrame:
    """Add each text's token count, matching the tokenizer's own library and excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. A ``.json`` file must be a byte-level BPE from the ``tokenizers`` library;
    each occurrence of an added token counts as one token. Any other file must be a SentencePiece BPE model with byte
    fallback; strings such as ``<s>`` are ordinary text, and an out-of-vocabulary character counts once per byte.
    Other tokenizer types raise ``ValueError``.
    """
    if tokenizer_path.endswith(".json"):
        count = _byte_level_counter(tokenizer_path)
    else:
        count = _sentencepiece_counter(docs.sparkSession, tokenizer_path)
    return docs.withColumn(
        output_column,
        map_text_batches(
            lambda texts: pa.array(count(texts)), sanitize_text(text_column), "bigint"
        ),
    )


class MergeTable:
    """Lookup table of a model's BPE merges, with each merge's ``rank`` and ``result`` indexed by pair id."""

    def __init__(
        self, vocab: Mapping[str, int], costs: Mapping[tuple[str, str], float]
    ):
        self.unknown = max(vocab.values()) + 1
        char_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._characters = pd.Index(list(char_to_id), dtype=np.int32)
        self._symbols = np.array([*char_to_id.values(), self.unknown])
        merge_rules = [
            (vocab[head], vocab[tail], vocab[head + tail]) for head, tail in costs
        ]
        left, right, self.result = np.array(merge_rules).T
        self._pairs = pd.Index(left << 32 | right)
        # Pairs with equal costs share a rank. NO_PAIR indexes the sentinel rank appended at the end.
        self.rank = np.unique([*costs.values(), np.inf], return_inverse=True)[1]

    def symbols(self, characters: np.ndarray) -> np.ndarray:
        """Return each character's symbol id, or ``unknown`` if it is out of vocabulary."""
        return self._symbols[self._characters.get_indexer(characters)]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's id, or ``NO_PAIR`` if it has no merge rule."""
        return self._pairs.get_indexer(left << 32 | right)

    def find_one(self, left: int, right: int) -> int:
        key = left << 32 | right
        return self._pairs.get_loc(key) if key in self._pairs else NO_PAIR


def _sentencepiece_counter(spark: SparkSession, path: str) -> TokenCounter:
    model = SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    )
    vocab = {model.id_to_piece(piece_id): piece_id for piece_id in regular_ids}
    costs = {
        (piece[:split_pos], piece[split_pos:]): -model.get_score(piece_id)
        for piece, piece_id in vocab.items()
        for split_pos in range(1, len(piece))
        if piece[:split_pos] in vocab and piece[split_pos:] in vocab
    }
    count_pre_tokens = partial(_count_pre_tokens, MergeTable(vocab, costs))
    broadcast_model = spark.sparkContext.broadcast(model)

    def count_tokens(texts: pa.Array) -> np.ndarray:
        normalized = pa.array(
            (broadcast_model.value.normalize(text.as_py()) for text in texts),
            pa.string(),
        )
        return _sum_over_parts(_pre_token_starts, count_pre_tokens, normalized)

    _check_supported(model, count_tokens)
    return count_tokens


def _byte_level_counter(path: str) -> TokenCounter:
    tokenizer = Tokenizer.from_file(path)
    model = json.loads(tokenizer.to_str())["model"]
    if not supports_wordwise_encoding(tokenizer) or model["ignore_merges"]:
        raise ValueError(
            "token counts need a plain byte-level BPE, without a normalizer or a prefix space"
        )
    merges = MergeTable(
        model["vocab"], {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    )
    added_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    added_token_pattern = re.compile("|".join(map(re.escape, added_tokens)))

    def count_word_tokens(words: pa.Array) -> np.ndarray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        word_parts = [
            added_token_pattern.split(word) if added_tokens else [word]
            for word in words.to_pylist()
        ]
        pre_tokenized = (
            [pre_token for part in parts for pre_token, _ in pre_tokenize(part)]
            for parts in word_parts
        )
        pre_tokens = pa.array(pre_tokenized, pa.list_(pa.string()))
        counts = run_sums(
            _count_pre_tokens(merges, pre_tokens.values), pre_tokens.offsets.to_numpy()
        )
        return counts + [len(parts) - 1 for parts in word_parts]

    return partial(_sum_over_parts, word_starts, count_word_tokens)


def _sum_over_parts(
    starts: Callable[[np.ndarray], np.ndarray], count: TokenCounter, texts: pa.Array
) -> np.ndarray:
    """Split texts before the bytes marked by ``starts``, ``count`` each distinct part once, and sum per text."""
    data, offsets = byte_view(texts)
    parts, part_indices, text_offsets = dictionary_encode_parts(
        data, offsets, starts(data)
    )
    counts = [count(chunk) for chunk in slice_by_bytes(parts, MERGE_BYTES)]
    return run_sums(
        np.concatenate([np.zeros(0, np.int64), *counts])[part_indices], text_offsets
    )


def _pre_token_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first byte of each run of space markers."""
    first, second, third = SPACE_MARKER.encode()
    is_start = np.zeros(len(data), bool)
    is_start[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start[3:] &= ~is_start[:-3]
    return is_start


def _count_pre_tokens(merges: MergeTable, pre_tokens: pa.Array) -> np.ndarray:
    characters, offsets = code_points(pre_tokens)
    symbols = merges.symbols(characters)
    lengths = np.diff(offsets)
    extra_bytes = np.where(
        symbols == merges.unknown,
        np.searchsorted(UTF8_WIDTH_BOUNDARIES, characters, "right"),
        0,
    )
    counts = run_sums(extra_bytes, offsets)
    is_short = lengths <= LONG_PRE_TOKEN
    counts[is_short] += _merge_vectorized(
        merges, symbols[np.repeat(is_short, lengths)], lengths[is_short]
    )
    for index in np.flatnonzero(~is_short):
        counts[index] += _merge_from_heap(
            merges, symbols[offsets[index] : offsets[index + 1]]
        )
    return counts


def _merge_vectorized(
    merges: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the number of symbols in each sequence after BPE merging. On rank ties, the leftmost pair merges first."""
    token_counts = lengths.copy()
    active = np.arange(len(lengths))
    pairs = merges.find(symbols, np.roll(symbols, -1))
    pairs[np.cumsum(lengths) - 1] = NO_PAIR
    while len(active):
        offsets = lengths_to_offsets(lengths)
        best_pos = (
            np.minimum.reduceat(
                merges.rank[pairs] << 32 | np.arange(len(pairs)), offsets[:-1]
            )
            & 0xFFFFFFFF
        )
        can_merge = pairs[best_pos] != NO_PAIR
        pos = best_pos[can_merge]
        symbols[pos] = merges.result[pairs[pos]]
        pairs[pos] = NO_PAIR
        has_left = pos[pos > offsets[:-1][can_merge]]
        has_right = pos[pos + 2 < offsets[1:][can_merge]]
        pairs[has_left - 1] = merges.find(symbols[has_left - 1], symbols[has_left])
        pairs[has_right] = merges.find(symbols[has_right], symbols[has_right + 2])
        keep = np.repeat(can_merge, lengths)
        keep[pos + 1] = False
        symbols = symbols[keep]
        pairs = pairs[keep]
        active = active[can_merge]
        lengths = lengths[can_merge] - 1
        token_counts[active] = lengths
    return token_counts


def _merge_from_heap(merges: MergeTable, sequence: np.ndarray) -> int:
    """Apply the merges of :func:`_merge_vectorized`, in the same order, to one long sequence in O(n log n) time."""
    size = token_count = len(sequence)
    symbols = sequence.tolist()
    pairs = [*merges.find(sequence[:-1], sequence[1:]).tolist(), NO_PAIR]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = [
        (int(merges.rank[pair]), pos, pair)
        for pos, pair in enumerate(pairs)
        if pair != NO_PAIR
    ]
    heapq.heapify(heap)
    while heap:
        _, pos, pair = heapq.heappop(heap)
        if pairs[pos] != pair:
            continue
        symbols[pos], pairs[next_pos[pos]] = int(merges.result[pair]), NO_PAIR
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        token_count -= 1
        for left in (prev_pos[pos], pos) if pos else (pos,):
            pairs[left] = (
                merges.find_one(symbols[left], symbols[next_pos[left]])
                if next_pos[left] < size
                else NO_PAIR
            )
            if pairs[left] != NO_PAIR:
                heapq.heappush(heap, (int(merges.rank[pairs[left]]), left, pairs[left]))
    return token_count


def _check_supported(model: SentencePieceProcessor, count: TokenCounter) -> None:
    """Validate counts against SentencePiece on texts built from its pieces, since it does not expose the model type."""
    pieces = [
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        for piece_id in range(model.vocab_size())
    ]
    probes = [
        "".join(pieces[start : start + 8]) + "\U0010fffd"
        for start in range(0, len(pieces), 8)
    ]
    if count(pa.array(probes)).tolist() != [
        len(model.encode(probe)) for probe in probes
    ]:
        raise ValueError(
            "token counts need a SentencePiece BPE model with byte fallback and no pieces across words"
        )
