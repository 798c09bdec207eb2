"""Queries that run each operator with production settings on a full table in the ``source`` folder.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``. Results contain digests instead of full texts
and token ids, so two runs can be compared cheaply. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, expr, length

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.decontamination import find_overlaps
from tillhouse.llm.documents import utf8_bytes
from tillhouse.llm.language import train_language_model, with_language
from tillhouse.llm.licences import with_licences
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.packing import Capacity, tokenize_and_split, pack
from tillhouse.llm.repeats import find_repeats
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_counts import with_token_count
from tillhouse.llm.token_files import (
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from tillhouse.llm.tokenizing import tokenizer_file
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.sources.scratch import resolve_output_folder

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_CAPACITY = Capacity(tokens=1024)
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    return nearest_neighbours(
        read_table(spark, source, "embeddings"), col("vec_id") % 50 == 0, k=5
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training so that accuracy can be evaluated."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", expr("crc32(binary(string(doc_id))) % 3 <=> 1"))
    model = train_language_model(docs.filter("NOT held_out"), tokenizer_file(PIECE_BPE))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "familiar"
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and a contamination flag."""
    overlaps = find_overlaps(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return overlaps.selectExpr(
        "document.id AS doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def stored_tokens(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all token ids to ``target`` as ORC, then read them back to report each document's offset and checksum."""
    folder = resolve_output_folder(spark, target)
    write_token_files(
        read_table(spark, source, "documents"), folder, tokenizer_file(BYTE_BPE), END_ID
    )
    checksummed = read_token_files(spark, folder).withColumn(
        "ids_crc32", arrow_udf(_checksums, "bigint")("token_ids")
    )
    return with_token_offsets(checksummed.drop("token_ids")).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds the model's context window."""
    token_counts = with_token_count(
        read_table(spark, source, "documents"), tokenizer_file(PIECE_BPE)
    )
    n_bytes = length(utf8_bytes("text")).cast("bigint").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licences, their most restrictive category and the supporting sentence identifiers."""
    scanned = with_licences(read_table(spark, source, "documents"))
    return scanned.selectExpr(
        "doc_id",
        "array_join(licences, ',') AS licences",
        "category",
        "array_join(evidence, ',') AS evidence",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the deduplicated text."""
    return find_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).selectExpr(
        "row.doc_id",
        "coalesce(n_bytes, 0) AS n_bytes",
        "coalesce(n_bytes - length(kept), 0) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(coalesce(kept, X''), 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Report the training sequence, offset and token id checksum of each document piece."""
    pieces = tokenize_and_split(
        read_table(spark, source, "documents"),
        tokenizer_file(BYTE_BPE),
        END_ID,
        SEQUENCE_CAPACITY.tokens,
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"),
        SEQUENCE_CAPACITY,
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to ``target`` as WARC files, then read them back and list their records."""
    folder = resolve_output_folder(spark, target)
    write_archives(
        read_table(spark, source, "pages"), folder, captured=datetime.now(UTC)
    )
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, source, "documents")).selectExpr(
        "document.id AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.id AS component_id",
    )


def _checksums(id_lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )
