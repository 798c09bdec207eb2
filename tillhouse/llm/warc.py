"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

An archive starts with a skippable frame containing a dictionary trained on the archived records. Each record is
compressed as a separate frame, which allows random access by offset, while the dictionary keeps shared markup almost
free to store. This follows the IIPC's "Zstandard Compression for WARC Files" layout.

Archives are saved with Spark's built-in writer, so any Hadoop file system works and task retries leave no duplicates.
That writer appends a line separator to each file, so the separator is set to an empty skippable frame.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.documents import SLICE_BYTES, utf8_bytes
from tillhouse.operators.joins import join_lookups
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

# Zstandard reserves 16 magic numbers for skippable frames, starting at SKIPPABLE_MAGIC. One marks the dictionary.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

# Dictionary training limits: the maximum number of sampled records, and the maximum payload bytes per record.
TRAINING_RECORDS = 1000
TRAINING_PAYLOAD_BYTES = 16 * 1024

# Dictionary training fails with fewer than roughly this many samples, so smaller sample sets are repeated.
MIN_TRAINING_SAMPLES = 16

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured: datetime,
    *,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row, dated ``captured``, to ``*.warc.zst`` files of about ``archive_bytes`` each.

    ``path`` must not already exist.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the highest integer ID is written as a
    ``response``, and its duplicates as ``revisit`` records that refer to it and contain only HTTP headers. Null IDs
    sort lowest and ties are broken by URL; rows with the same ID, URL and payload produce identical records.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and characters that are not
    allowed in a header are percent-encoded.
    """
    date = captured.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = F.struct(
        col(id_column).cast("bigint").alias("id"),
        col(url_column).cast("string").alias("url"),
    )
    payloads_df = pages_df.select(
        page.alias("page"), utf8_bytes(html_column).alias("payload")
    )
    dictionary = _train_dictionary(payloads_df, date, dictionary_bytes, level)
    # Deduplicate on SHA-256, because the SHA-1 digest in the headers is vulnerable to collision attacks.
    hashed_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    eligible_df = hashed_df.where(length("payload") >= revisit_from_bytes)
    hash_counts_df = eligible_df.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    joined_df = join_lookups(
        hashed_df,
        (materialize(hash_counts_df.where("copies > 1").drop("copies")), ["content"]),
    )
    records_df = joined_df.selectExpr(
        "page", "payload", "if(original = page, NULL, original) AS original"
    )
    archives_df = records_df.mapInArrow(
        partial(_build_archives, date, dictionary, level, archive_bytes),
        "archive binary",
    )
    line_separator = _skippable_frame(SKIPPABLE_MAGIC, b"").decode("ascii")
    archives_df.selectExpr("string(archive)").write.option("maxRecordsPerFile", 1).text(
        path, "none", line_separator
    )
    for name in files.list_folder(pages_df.sparkSession, path):
        if name.endswith(".txt"):
            files.move(
                pages_df.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}.warc.zst",
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_archives` into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` is the original response's page ID. ``archive``, ``offset`` and
    ``stored_bytes`` locate the record's frame. A corrupt archive fails the job.
    """
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives_df.mapInArrow(_read_records, from_arrow_schema(RECORD_SCHEMA))


def _train_dictionary(df: DataFrame, date: str, size: int, level: int) -> bytes:
    sample = df.where(
        pmod(xxhash64("page"), lit(df.count() // TRAINING_RECORDS + 1)) == 0
    )
    sample = sample.select(
        "page", substring("payload", 1, TRAINING_PAYLOAD_BYTES)
    ).take(TRAINING_RECORDS)
    dummy_page = {"id": 0, "url": None}
    records = [
        _serialize_record(date, dummy_page, b"", dummy_page),
        *(_serialize_record(date, page, bytes(payload)) for page, payload in sample),
    ]
    records *= -(-MIN_TRAINING_SAMPLES // len(records))
    return zstandard.train_dictionary(
        size, records, k=1024, d=8, level=level
    ).as_bytes()


def _build_archives(
    date: str,
    dictionary: bytes,
    level: int,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    dictionary_frame = _skippable_frame(
        DICTIONARY_MAGIC,
        zstandard.ZstdCompressor(write_checksum=True).compress(dictionary),
    )
    archive = bytearray(dictionary_frame)
    for batch in batches:
        columns = (
            batch["page"].to_pylist(),
            batch["payload"],
            batch["original"].to_pylist(),
        )
        for page, payload, original in zip(*columns, strict=True):
            archive += compressor.compress(
                _serialize_record(date, page, payload.as_py(), original)
            )
            if len(archive) >= limit:
                yield pa.record_batch({"archive": pa.array([archive], pa.binary())})
                archive = bytearray(dictionary_frame)
    if len(archive) > len(dictionary_frame):
        yield pa.record_batch({"archive": pa.array([archive], pa.binary())})


def _serialize_record(
    date: str, page: dict, payload: bytes, original: dict | None = None
) -> bytes:
    """Serialize a response record, or a revisit if ``original`` is given. Page IDs are stored in extension fields."""
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, digest),
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _target(page: dict) -> str:
    return quote(page["url"] or NO_URL, safe=punctuation)


def _record_id(date: str, page: dict, digest: str) -> str:
    """Return a deterministic record ID, so that a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page['id'], page['url'], digest))).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, stored_bytes, record in _decompress(
                memoryview(content.as_buffer())
            ):
                rows.append(
                    _parse_record(record)
                    | {"archive": path, "offset": offset, "stored_bytes": stored_bytes}
                )
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _decompress(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each record's frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        if magic == DICTIONARY_MAGIC:
            dictionary = zstandard.decompress(archive[offset + 8 : offset + 8 + size])
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        if magic & ~0xF == SKIPPABLE_MAGIC:
            offset += 8 + size
        else:
            size = _frame_size(archive[offset:])
            yield offset, size, decompressor.decompress(archive[offset : offset + size])
            offset += size


def _frame_size(data: memoryview) -> int:
    """Compute the compressed size of the first frame in ``data`` from its block headers (RFC 8878, 3.1.1.2)."""
    size = zstandard.frame_header_size(data)
    is_last_block = False
    while not is_last_block:
        if size + 3 > len(data):
            raise ValueError("the archive ends within a record")
        header = int.from_bytes(data[size : size + 3], "little")
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        size += 3 + (1 if is_rle_block else header >> 3)
    return size + 4 * zstandard.get_frame_parameters(data).has_checksum


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
