"""Locate public tokenizer files and encode text with the ``tokenizers`` library.

Each tokenizer is loaded once on the driver and broadcast, so executors do not need a copy of the file.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    byte_view,
    chunk_by_weight,
    array_from_bytes,
    dictionary_encode_parts,
    lengths_to_offsets,
    slice_by_bytes,
)
from tillhouse.llm.documents import map_text_batches, sanitize_text

# Bytes of text per batch. Larger batches contain more repeated words, so they gain more from deduplication.
ENCODING_BYTES = 8 * 2**20

# Bytes of text per tokenizer call. Small calls keep the library's overhead (~100 bytes per token) in the CPU cache.
CALL_BYTES = 1024

# An optional space followed by Latin or Cyrillic characters that every Unicode version classifies as letters.
UNSPLIT_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]+$"

# This character is not part of any multi-character token, so BPE merges never cross it.
SEPARATOR = "\x01"

# Bytes per token ID in the binary format (little-endian uint32).
ID_BYTES = 4


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def token_ids(
    spark: SparkSession, text_column: str, tokenizer_path: str, eos_id: int
) -> Column:
    """Encode each text as an ``array<int>`` of token IDs, appending ``eos_id`` but no other special tokens.

    Null or empty text produces only ``eos_id``. Special-token strings in the text are encoded as those tokens, which
    is the library's default. No truncation or padding is applied.
    """
    encode = _build_encoder(spark, tokenizer_path, eos_id)

    def encode_to_lists(texts: pa.Array) -> pa.Array:
        ids, offsets = encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    return map_text_batches(
        encode_to_lists, sanitize_text(text_column), "array<int>", ENCODING_BYTES
    )


def token_bytes(
    spark: SparkSession, text_column: str, tokenizer_path: str, eos_id: int
) -> Column:
    """Return :func:`token_ids` as ``binary`` (``ID_BYTES`` per ID) that a training loader can view as an array."""
    encode = _build_encoder(spark, tokenizer_path, eos_id)

    def encode_to_bytes(texts: pa.Array) -> pa.Array:
        ids, offsets = encode(texts)
        return array_from_bytes(
            ids.astype("<u4").view(np.uint8), offsets * ID_BYTES, pa.binary()
        )

    return map_text_batches(
        encode_to_bytes, sanitize_text(text_column), "binary", ENCODING_BYTES
    )


def _build_encoder(
    spark: SparkSession, path: str, eos_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into a flat array of token IDs and per-text offsets."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    token_lengths = (
        _token_byte_lengths(tokenizer)
        if supports_wordwise_encoding(tokenizer)
        else None
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = (
            _encode_by_text(tokenizer_bc.value, texts)
            if token_lengths is None
            else _encode_by_word(tokenizer_bc.value, token_lengths, texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    return encode


def _encode_by_text(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])


def _encode_by_word(
    tokenizer: Tokenizer, token_lengths: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word once, producing the same IDs as :func:`_encode_by_text` several times faster."""
    data, offsets = byte_view(texts)
    words, word_indices, text_offsets = dictionary_encode_parts(
        data, offsets, word_starts(data)
    )
    is_unsplit = pc.match_substring_regex(words, UNSPLIT_WORD).to_numpy(
        zero_copy_only=False
    )
    ids = np.append(
        _encode_unsplit(tokenizer, words.filter(is_unsplit)),
        _encode_words(tokenizer, words.filter(~is_unsplit)),
    )
    order = np.argsort(~is_unsplit, kind="stable")
    word_offsets = np.searchsorted(
        lengths_to_offsets(token_lengths[ids]),
        lengths_to_offsets(np.diff(byte_view(words)[1])[order]),
    )
    ids_by_word = pa.ListArray.from_arrays(
        pa.array(word_offsets, pa.int32()), ids
    ).take(np.argsort(order, kind="stable"))
    ids_by_occurrence = ids_by_word.take(word_indices)
    return (
        ids_by_occurrence.values.to_numpy(),
        ids_by_occurrence.offsets.to_numpy()[text_offsets],
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    """Encode each word independently and return the concatenated token IDs."""
    batches = ([chunk.to_pylist()] for chunk in slice_by_bytes(words, CALL_BYTES))
    encoded = (
        tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        for batch in batches
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encoded), np.int32
    )


def _encode_unsplit(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    """Encode words that the pre-tokenizer regex would not split.

    Equivalent to :func:`_encode_words`, but skips the regex, which is the most expensive step.
    """
    bpe_tokenizer = Tokenizer(tokenizer.model)
    bpe_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    data, offsets = byte_view(pc.binary_join_element_wise(words, "", SEPARATOR))
    chunks = (
        data[offsets[start] : offsets[end]]
        for start, end in chunk_by_weight(np.diff(offsets), CALL_BYTES)
    )
    encoded = (
        bpe_tokenizer.encode_batch_fast([str(chunk, "utf-8")]) for chunk in chunks
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in encoded), np.int32
    )
    return ids[ids != bpe_tokenizer.encode(SEPARATOR).ids[0]]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits, regardless of context.

    These are a space or line feed after a non-whitespace character, an ASCII letter after such a line feed, and a
    comma or period after an ASCII letter. UTF-8 lead bytes C3 to DF cover U+00C0 to U+07FF, a range that contains
    no whitespace.
    """
    previous, current = data[:-1], data[1:]
    after_non_space = (previous > ord(" ")) & (previous <= ord("~"))
    after_non_space[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_start = np.zeros(len(data), bool)
    is_start[1:] = after_non_space & ((current == ord(" ")) | (current == ord("\n")))
    is_start[1:] |= is_start[:-1] & (previous == ord("\n")) & is_letter[1:]
    is_start[1:] |= is_letter[:-1] & ((current == ord(",")) | (current == ord(".")))
    return is_start


def supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Whether this is a plain byte-level BPE, in which nothing reaches across :func:`word_starts`."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    separator = "".join(tokenizer.encode(SEPARATOR, add_special_tokens=False).tokens)
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            symbol in model["vocab"] for symbol in tokenizer.pre_tokenizer.alphabet()
        )
        and sum(separator in token for token in model["vocab"]) == 1
        and not any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["single_word"]
            or re.match(UNSPLIT_WORD, added_token["content"] + "a")
            or word_starts(
                np.frombuffer(added_token["content"].encode(), np.uint8)
            ).any()
            for added_token in config["added_tokens"]
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by ID. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_lengths[token_id] = len(added_token.content.encode())
    return token_lengths
