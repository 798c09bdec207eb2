"""Test token encoding, counting and storage against the reference tokenizer libraries."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyarrow import orc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import count_rows, make_documents, edge_case_rows, random_text
from tillhouse.llm import queries
from tillhouse.llm.token_counts import with_token_count
from tillhouse.llm.token_files import (
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from tillhouse.llm.tokenizing import token_ids, tokenizer_file

FRAGMENTS = [
    *"  \n\r\t,.'sdé×1▁  \x85日🙂",
    "the",
    "ing",
    "\x01",
    "Жы",
    "'ll",
    "<|endoftext|>",
    "    ",
]


def tokenizer_edge_case_rows():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(900)
    ]
    return [
        *enumerate([*random_texts, random_text(2, 3000).replace(" ", "")]),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("name", [queries.BYTE_BPE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded_df = make_documents(spark, tokenizer_edge_case_rows()).select(
        "text", token_ids(spark, "text", tokenizer_file(name), 7)
    )
    for text, ids in encoded_df.collect():
        assert ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ], repr(text)


def test_token_counts_match_sentencepiece(spark, piece_bpe):
    model = SentencePieceProcessor(model_file=piece_bpe)
    docs_df = make_documents(spark, tokenizer_edge_case_rows())
    counts_df = with_token_count(
        docs_df.withColumnRenamed("total", "n_tokens"), piece_bpe
    )
    assert len(counts_df.columns) == len(docs_df.columns)
    expected = Counter(
        (doc_id, len(model.encode(text or "")))
        for doc_id, text in tokenizer_edge_case_rows()
    )
    assert count_rows(counts_df.select("doc_id", "n_tokens")) == expected


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a" * 2000)]])
def test_token_counts_handle_empty_input_nulls_and_long_words(spark, piece_bpe, rows):
    model = SentencePieceProcessor(model_file=piece_bpe)
    actual = with_token_count(make_documents(spark, rows), piece_bpe).collect()
    assert [row.n_tokens for row in actual] == [
        len(model.encode(text or "")) for _, text in rows
    ]


@pytest.mark.parametrize(
    "rows",
    [tokenizer_edge_case_rows(), [], [(1, None)], [(1, "<|endoftext|>")]],
    ids=["hard", "empty", "null", "special"],
)
def test_byte_level_counts_match_reference_tokenizer(spark, byte_bpe, encode, rows):
    counts_df = with_token_count(make_documents(spark, rows), byte_bpe).select(
        "doc_id", "n_tokens"
    )
    assert count_rows(counts_df) == Counter(
        (doc_id, len(encode(text)) - 1) for doc_id, text in rows
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        with_token_count(make_documents(spark, []), tokenizer_file("word_bpe_49k.json"))


def test_token_count_report(spark, tiny, piece_bpe):
    model = SentencePieceProcessor(model_file=piece_bpe)
    docs = queries.read_table(spark, tiny, "documents").collect()
    sizes = [
        (doc.doc_id, len(doc.text.encode()), len(model.encode(doc.text)))
        for doc in docs
    ]
    assert count_rows(queries.document_token_counts(spark, tiny)) == Counter(
        (*size, size[2] > 4096) for size in sizes
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_token_files_form_contiguous_stream_ordered_by_doc_id(
    spark, target, byte_bpe, encode, rows
):
    write_token_files(make_documents(spark, rows), target, byte_bpe, queries.END_ID)
    orc_rows = [
        row
        for file in sorted(Path(target).glob("*.orc"))
        for row in orc.read_table(file).to_pylist()
    ]
    assert [row["doc_id"] or 0 for row in orc_rows] == sorted(
        doc_id or 0 for doc_id, _ in rows
    )
    stream = [token for row in orc_rows for token in row["token_ids"]]
    offset_rows = with_token_offsets(read_token_files(spark, target)).collect()
    actual = Counter(
        (row.doc_id, *stream[row.start : row.start + row.n_tokens])
        for row in offset_rows
    )
    assert actual == Counter((doc_id, *encode(text)) for doc_id, text in rows)


def test_stripes_and_bloom_filters_skip_rows_on_point_lookup(spark, target, byte_bpe):
    docs_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_files(docs_df, target, byte_bpe, queries.END_ID, stripe_bytes=2**16)
    files = [orc.ORCFile(file) for file in Path(target).glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = read_token_files(spark, target).filter(f"doc_id = {doc_id}")
        match_count = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return match_count, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(5000) == (1, 1000)
    # This odd id is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5001) == (0, 0)


def test_stored_tokens_report(spark, tiny, encode):
    expected, offset = Counter(), 0
    for doc in sorted(queries.read_table(spark, tiny, "documents").collect()):
        ids = np.array(encode(doc.text), "<u4")
        expected[doc.doc_id, offset, len(ids), zlib.crc32(ids)] += 1
        offset += len(ids)
    assert count_rows(queries.stored_tokens(spark, tiny)) == expected
