"""Tests for language identification, including brute-force checks of the lattice and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tillhouse.llm import queries
from tillhouse.llm.language import (
    MIN_FAMILIAR_RATIO,
    filter_languages,
    train_language_model,
    with_language,
)
from tillhouse.llm.lattice import BLOCK_BITS, Lattice, Vocabulary

# Synthetic languages. The last two scripts are almost entirely out of vocabulary.
ALPHABETS = {"soft": "aeilmnou", "hard": "aekprstu", "ogham": "ᚁᚂᚃᚄᚅ", "vai": "ꔀꔁꔂꔃꔄ"}


def enumerate_segmentations(pieces, text):
    if not text:
        yield []
    elif text[0] not in pieces:
        yield from (
            [len(pieces) + (ord(text[0]) >> BLOCK_BITS), *rest]
            for rest in enumerate_segmentations(pieces, text[1:])
        )
    for piece_id, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(pieces, text[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary(
        ["▁", "a", "b", "▁a", "ab", "ba", "aba", "▁abab", "bbb", "az", "Ab", "a."]
    )
    words = ["a", "ababab", "bbbbb", "baz", "zж", "abba"]
    frequencies = np.arange(1, 7)
    log_probs = np.log(
        np.random.default_rng(0).uniform(0.01, 0.3, (vocabulary.size, 2))
    )
    likelihoods = []
    counts = np.zeros(vocabulary.size)
    for word, frequency in zip(words, frequencies, strict=True):
        segmentations = list(enumerate_segmentations(vocabulary.pieces, "▁" + word))
        probs = np.array(
            [
                np.exp(log_probs[segmentation].sum(axis=0))
                for segmentation in segmentations
            ]
        )
        likelihoods.append(probs.sum(axis=0))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum(), strict=True
        ):
            np.add.at(counts, segmentation, posterior * frequency)
    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs[:, 0], frequencies) == pytest.approx(
        counts
    )


@pytest.fixture(scope="module")
def model(spark, piece_bpe):
    rows = [
        (n, random_text(n, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    rows += [(1, None, "soft"), (2, "123", "digits"), (3, random_text(0, 9), None)]
    return train_language_model(
        make_documents(spark, rows, lang="string"), piece_bpe, texts_per_language=30
    )


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    assert model.languages == sorted(ALPHABETS)
    rows = [
        (0, random_text("new", 12, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows.append(
        (
            0,
            random_text(1, 3000, ALPHABETS["soft"])
            + " "
            + random_text(2, 9000, ALPHABETS["hard"]),
            "hard",
        )
    )
    rows += [
        (doc_id, text, None if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in edge_case_rows()
    ]
    predictions = with_language(
        make_documents(spark, rows, lang="string").withColumnRenamed("total", "score"),
        model,
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred in ([row.lang] if row.lang else ALPHABETS)
        assert row.score == 0 if row.lang_pred == "und" else 0.25 <= row.score <= 1


def test_filtering_leaves_rows_unchanged(spark, model):
    texts = [
        random_text(5, 20, ALPHABETS["soft"]),
        random_text(5, 20, ALPHABETS["vai"]),
        "1",
        None,
    ]
    docs = make_documents(spark, enumerate(texts, 1))
    assert sorted(filter_languages(docs, model).collect()) == sorted(
        docs.filter("doc_id <= 2").collect()
    )
    assert [row.doc_id for row in filter_languages(docs, model, ["vai"]).collect()] == [
        2
    ]


def test_drops_unknown_language_despite_high_confidence(spark, model):
    known_text = random_text(5, 30, ALPHABETS["soft"])
    other_script_text = random_text(7, 60, "джз")
    one_shared_letter_text = random_text(6, 60, "bcdfghjlvwxyz")
    docs = make_documents(
        spark,
        enumerate(
            [
                known_text,
                f"{known_text} {other_script_text}",
                other_script_text,
                one_shared_letter_text,
            ]
        ),
    )
    *predictions, overconfident_row = sorted(with_language(docs, model).collect())
    assert [row.familiar for row in predictions] == pytest.approx(
        [1, 1 / 3, 0], abs=0.05
    )
    assert (
        overconfident_row.score > 0.99
        and overconfident_row.familiar < MIN_FAMILIAR_RATIO
    )
    assert sorted(row.doc_id for row in filter_languages(docs, model).collect()) == [
        0,
        1,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "no label", None)]])
def test_untrained_model_predicts_undetermined_and_keeps_all_rows(
    spark, piece_bpe, rows
):
    docs = make_documents(spark, rows, lang="string")
    untrained_model = train_language_model(docs, piece_bpe)
    assert [
        (row.lang_pred, row.score)
        for row in with_language(docs, untrained_model).collect()
    ] == [("und", 0)] * len(rows)
    assert filter_languages(docs, untrained_model).count() == len(rows)


def test_held_out_accuracy(spark, small):
    predictions_df = queries.document_languages(spark, small).join(
        queries.read_table(spark, small, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    is_correct = [row.lang == row.lang_pred for row in held_out]
    assert 280 < len(is_correct) < 390 and np.mean(is_correct) > 0.95
    assert min(row.familiar for row in held_out) >= MIN_FAMILIAR_RATIO
