"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tillhouse.llm.decontamination import (
    remove_overlaps,
    drop_contaminated,
    find_overlaps,
)
from tillhouse.sources.literals import create_literal_df

QUESTION = random_text("question", 30)
QUESTION_13_GRAM = " ".join(QUESTION.split()[:13])


def make_benchmark(spark, items):
    return create_literal_df(spark, {"item_id": "bigint", "text": "string"}, items)


def split_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_overlaps(rows, items):
    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - 12, 1))
    ]
    for doc_id, text in rows:
        words = split_words(text)
        hits = [
            (item_id, pos, len(ngram))
            for item_id, ngram in ngrams
            for pos in range(len(words))
            if words[pos : pos + len(ngram)] == ngram
        ]
        hit_positions = sorted(
            {pos + offset for _, pos, length in hits for offset in range(length)}
        )
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in hits if item_id is not None}
        )
        yield doc_id, len(words), tuple(hit_positions), tuple(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(
    "broadcast_hashes", [1000, 15], ids=["one pass", "several passes"]
)
def test_overlaps_match_brute_force(spark, broadcast_hashes):
    items = [
        (9, QUESTION),
        (10, QUESTION_13_GRAM),
        (10, "Short, ÉCOLE"),
        (None, "two blanks"),
        (2, None),
        (3, "?!"),
        (4, "a"),
    ]
    rows = [
        (1, QUESTION.upper().replace(" ", "_\0")),
        (2, " ".join(QUESTION.split()[:12])),
        (3, f"{QUESTION_13_GRAM} {random_text(3, 247)}"),
        (4, f"{QUESTION_13_GRAM} {random_text(4, 248)}"),
        (5, "short école; SHORT (ÉCOLE) short"),
        *[(6, f"{QUESTION} x {QUESTION}")] * 2,
        *edge_case_rows(),
    ]
    overlaps = find_overlaps(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        broadcast_hashes=broadcast_hashes,
    ).collect()
    assert Counter(
        (
            row.document.id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row["items"]),
            row.contaminated,
        )
        for row in overlaps
    ) == Counter(brute_force_overlaps(rows, items))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_input_has_no_overlaps(spark, rows, items):
    overlaps = find_overlaps(
        make_documents(spark, rows), make_benchmark(spark, items)
    ).collect()
    assert [(row.n_words, row.hit_words, row.contaminated) for row in overlaps] == [
        (30, [], False)
    ] * len(rows)


def test_removes_contaminated_documents_or_overlapping_spans(spark):
    clean_text = random_text(1, 400)
    docs = make_documents(
        spark,
        [
            (1, f"» Before: {QUESTION.title()}! After."),
            (2, f"({clean_text}) {QUESTION_13_GRAM}"),
            (3, None),
        ],
    )
    overlaps = find_overlaps(docs, make_benchmark(spark, [(1, QUESTION)]))
    filtered_df = drop_contaminated(docs, overlaps)
    trimmed_df = remove_overlaps(docs, overlaps)
    assert filtered_df.dtypes == trimmed_df.dtypes == docs.dtypes
    assert {row.doc_id: row.text for row in filtered_df.collect()} == {
        2: f"({clean_text}) {QUESTION_13_GRAM}",
        3: None,
    }
    assert {row.doc_id: row.text for row in trimmed_df.collect()} == {
        1: "» Before: After.",
        2: f"({clean_text}) ",
        3: None,
    }
