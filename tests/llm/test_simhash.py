"""Tests for SimHash near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import count_rows, make_documents, edge_case_rows, random_text
from tests.support import LARGE_TABLE_CONF, get_physical_plan, settings
from tillhouse.llm import queries, simhash
from tillhouse.sources.literals import create_literal_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_components(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def brute_force_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components({fp for _, fp in fingerprints}, 4)
    return Counter(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows", "shard_rows"),
    [(4, 512, 64), (4, 8, 64), (4, 512, 0.001), (0, 512, 64), (7, 100, 64)],
)
def test_linked_components_match_brute_force(
    spark, monkeypatch, distance, tile_rows, shard_rows
):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    rng, fingerprints = random.Random(distance), set()
    for cluster_id in range(200):
        # Half of the clusters share their low bytes, which skews some shards.
        fp = rng.getrandbits(64) | 0xFFFFFF * (cluster_id % 2)
        for _ in range(4):
            fingerprints.add(fp - 2**63)
            changed_bytes = rng.sample(range(8), distance + (cluster_id % 3 == 2))
            fp ^= sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
    fingerprints_df = create_literal_df(
        spark, {"fingerprint": "bigint"}, ([fp] for fp in fingerprints)
    )
    edges = simhash.link_fingerprints(fingerprints_df, distance, tile_rows).collect()
    assert connected_components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def near_duplicate_rows():
    words = random_text("page", 500).split()
    edited_rows = [
        (n, " ".join([*words[: 5 * n], "EDIT", *words[5 * n + n % 9 :]]))
        for n in range(60)
    ]
    return [
        *edited_rows,
        (70, " ".join(words).upper()),
        (71, "\n".join(words)),
        (72, "two words"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("rows", [near_duplicate_rows(), []], ids=["odd", "empty"])
def test_groups_match_brute_force(spark, rows):
    groups = simhash.near_duplicate_groups(make_documents(spark, rows)).collect()
    assert Counter(
        (row.document.id, row.fingerprint % 2**64, row.first.id) for row in groups
    ) == brute_force_groups(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    page = random_text(1, 900)
    other_page = random_text(2, 50)
    rows = [
        (3, page),
        (2, page + " more"),
        (None, page),
        (4, other_page),
        (4, other_page),
        (6, None),
        (7, " "),
        (None, "alone"),
    ]
    docs = make_documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    with settings(spark, LARGE_TABLE_CONF):
        assert "Exchange" not in get_physical_plan(deduped_df).split("Join")[0]
    assert count_rows(deduped_df.select("doc_id", "text")) == Counter(
        [(2, page + " more"), (4, other_page), (6, None), (None, "alone")]
    )


def test_report_matches_brute_force(spark, tiny):
    rows = (
        queries.read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (doc_id, f"{fp:016x}", min_doc_id)
        for doc_id, fp, min_doc_id in brute_force_groups(rows)
    )
    assert count_rows(queries.near_duplicates(spark, tiny)) == expected
