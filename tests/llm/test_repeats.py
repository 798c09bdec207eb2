"""Tests for repeated-passage removal, checked against a brute-force sliding-window lookup."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import count_rows, make_documents, edge_case_rows, random_text
from tillhouse.llm import queries
from tillhouse.llm.repeats import find_repeats, remove_repeats
from tillhouse.llm.suffix_array import suffix_array


def brute_force_repeats(rows, length):
    """Return a Counter of each row's (id, removed spans, remaining bytes)."""
    seen, results = set(), {}
    for row in sorted(
        set(rows),
        key=lambda r: (
            r[0] is None,
            r[0],
            hashlib.sha256((r[1] or "").encode()).digest(),
        ),
    ):
        data = (row[1] or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        remaining_bytes = (
            None
            if row[1] is None
            else np.frombuffer(data, np.uint8)[~removed].tobytes()
        )
        results[row] = (row[0], tuple(map(tuple, spans)), remaining_bytes)
    return Counter(results[row] for row in rows)


def collect_repeats(spark, rows, length, **options):
    results = find_repeats(make_documents(spark, rows), length, **options).collect()
    return Counter(
        (result.row.doc_id, tuple(map(tuple, result.spans)), result.kept)
        for result in results
    )


@pytest.mark.parametrize(
    "alphabet", [[1], [1, 2], [1, 2, 3, 200], [5, 2**30, 2**30 + 1]]
)
def test_suffix_array_sorts_all_suffixes(alphabet):
    rng = random.Random(0)
    for size in [*range(40), 200, 201, 202] * 3:
        symbols = rng.choices(alphabet, k=size)
        expected = [
            size - len(suffix)
            for suffix in sorted(symbols[start:] for start in range(size))
        ]
        assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("shard_bytes", [2**20, 2000], ids=["roomy", "crowded"])
def test_injected_and_edge_case_repeats_match_brute_force(spark, shard_bytes):
    passage = random_text("passage", 60)
    page = random_text("page", 400)
    rows = [
        (n, f"{random_text(n, n % 30)} {passage[n % 50 :]} {random_text(-n, n % 7)}")
        for n in range(1, 400)
    ]
    rows += [
        (500 + n, page[: 40 * n] + "é" * (n % 3) + page[40 * n :]) for n in range(40)
    ]
    rows += [
        (600, "x" + "0123456789" * 10),
        (601, "y" + ("0123456789" * 10)[:99]),
        (602, "0123456789" * 10 + "z"),
    ]
    rows += [
        (700, page[:60]),
        (701, page[60:120]),
        (702, page[:60]),
        (-5, passage[100:250]),
        (None, page),
        *edge_case_rows(),
    ]
    assert collect_repeats(
        spark, rows, 100, shard_bytes=shard_bytes
    ) == brute_force_repeats(rows, 100)


@pytest.mark.parametrize("length", [8, 13, 50])
def test_binary_alphabet_repeats_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("\0b", [length, 4], k=rng.randint(0, 300))))
        for n in range(120)
    ]
    assert collect_repeats(
        spark, rows, length, shard_bytes=200 * length
    ) == brute_force_repeats(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_has_no_repeats(spark, rows):
    assert collect_repeats(spark, rows, 100) == brute_force_repeats(rows, 100)


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = random_text(0, 40)
    docs = make_documents(
        spark,
        [
            (1, f"é{passage}é"),
            (2, f"1 ĩ{passage}è 2"),
            (3, passage),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = remove_repeats(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: f"é{passage}é",
        2: "1  2",
        4: None,
        5: "",
    }


def test_report_matches_brute_force_and_shuffles_texts_once(spark, tiny):
    texts = dict(
        queries.read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in brute_force_repeats(
            list(texts.items()), 100
        )
    )
    report_df = queries.repeated_passages(spark, tiny)
    assert count_rows(report_df) == expected
    plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (
        sum("ReusedExchange" in line and "text#" in line for line in plan.splitlines())
        == 2
    )
