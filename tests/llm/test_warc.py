"""Test WARC round trips and verify the file layout with an independent reader. All pages are synthetic."""

import io
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_TEXTS, count_rows, make_documents, random_text
from tillhouse.llm.warc import read_archives, write_archives

CAPTURE_TIME = datetime(2024, 7, 1, tzinfo=UTC)


def write(spark, rows, output_dir, **options):
    pages_df = make_documents(spark, rows, url="string")
    write_archives(
        pages_df,
        output_dir,
        CAPTURE_TIME,
        id_column="doc_id",
        html_column="text",
        **options,
    )
    return read_archives(spark, output_dir)


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS[1:],
            "\r\n\r\nWARC/1.1\r\n\r\n",
            random_text(0, 60_000),
            "z" * 400_000,
        ],
        [],
    ],
    ids=len,
)
def test_payloads_round_trip(spark, target, texts):
    records_df = write(
        spark,
        [(n, text, f"https://example.com/{n}") for n, text in enumerate(texts)],
        target,
    )
    expected = Counter(
        (n, f"https://example.com/{n}", text.encode()) for n, text in enumerate(texts)
    )
    assert count_rows(records_df.select("page_id", "url", "payload")) == expected


@pytest.mark.parametrize(
    ("least", "null_html"), [(0, ("revisit", 5)), (1, ("response", None))]
)
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, target, least, null_html
):
    rows = [
        (1, "same", "a b\r\n"),
        *[(3, "same", "é")] * 2,
        (None, "same", "c"),
        (4, None, None),
        (5, "", ""),
    ]
    records_df = write(spark, rows, target, revisit_from_bytes=least)
    assert count_rows(
        records_df.select("page_id", "url", "payload_bytes", "record_type", "refers_to")
    ) == {
        (1, "a%20b%0D%0A", 4, "revisit", 3): 1,
        (3, "%C3%A9", 4, "response", None): 2,
        (None, "c", 4, "revisit", 3): 1,
        (4, "about:blank", 0, *null_html): 1,
        (5, "about:blank", 0, "response", None): 1,
    }


def test_archives_start_with_dictionary_and_records_decompress_independently(
    spark, target, tmp_path
):
    template = random_text("template", 300)
    rows = [
        (
            n,
            f"<html>{template}<p>{random_text(n, 10)}</p></html>",
            f"https://example.com/{n}",
        )
        for n in range(900)
    ]
    records = write(
        spark, rows, target, archive_bytes=30_000, dictionary_bytes=8192
    ).collect()
    assert len(records) == 900 and len({record.archive for record in records}) > 3
    for record in records[::50]:
        data = Path(record.archive.removeprefix("file:")).read_bytes()
        assert record.archive.endswith(".warc.zst") and data[:4] == b"\x5d\x2a\x4d\x18"
        dictionary = zstandard.decompress(
            data[8 : 8 + int.from_bytes(data[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        record_bytes = decompressor.decompress(
            data[record.offset : record.offset + record.stored_bytes]
        )
        assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert b"WARC-Date: 2024-07-01T00:00:00Z\r\n" in record_bytes
        assert record.stored_bytes < len(zstandard.compress(record_bytes)) / 3
        assert (
            record_bytes
            in decompressor.stream_reader(
                io.BytesIO(data), read_across_frames=True
            ).read()
        )
    # Reading a deliberately truncated archive must fail.
    (tmp_path / "short").write_bytes(data[:-40])
    with pytest.raises(PythonException):
        read_archives(spark, str(tmp_path / "short")).collect()
