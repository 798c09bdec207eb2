"""Language identification with unigram models, marginalized over segmentations.

Each language is a probability distribution over the pieces of one fixed, public vocabulary. A text's likelihood in a
language is summed over all its segmentations with the forward algorithm; no single tokenization is ever chosen. The
probabilities are learned by expectation-maximization (EM). The vocabulary itself is never trained.

Only letters are used as features: text is lowercased and split into runs of letters. Pieces do not span words, so the
likelihood is a product over words, and a task scores each distinct word in a batch once.

Some trained language always scores highest, even for text in an unknown language. Words are therefore also compared
with a uniform baseline over all pieces: a word is "familiar" to a language that gives it a higher likelihood.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, struct
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    byte_view,
    dictionary_encode_parts,
    columns_to_numpy,
    run_sums,
    split_batches_by_key,
    slice_by_bytes,
)
from tillhouse.llm.documents import SLICE_BYTES, map_text_batches, sanitize_text
from tillhouse.llm.lattice import Lattice, Vocabulary
from tillhouse.model import ddl
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

# Bounds the model size. More labels than this are treated as a mistake, such as passing an id column.
MAX_LANGUAGES = 1000

# Fraction of each language's probability mass spread uniformly over all pieces, including unseen ones.
SMOOTHING = 0.01

# Text with a lower ratio of familiar words is treated as an unknown language. Text in a trained language usually
# exceeds 0.9, but names, code and quotations can lower the ratio considerably.
MIN_FAMILIAR_RATIO = 0.1

# Longer runs of letters are split into several words, to bound the number of steps in the forward algorithm.
MAX_WORD_LENGTH = 200

# Size limit for one lattice, measured as word bytes times languages.
LATTICE_CELLS = 2**19

HASH_RANGE = 2**40

PREDICTION_COLUMNS = {"lang_pred": "string", "score": "double", "familiar": "double"}


class LanguageModel(NamedTuple):
    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    """One row per piece and one column per language."""


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    *,
    texts_per_language: int = 2000,
    iterations: int = 3,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit piece probabilities over the SentencePiece vocabulary at ``vocabulary_path``.

    Each language is fitted on a sample of about ``texts_per_language`` distinct, untruncated texts, or on all of them
    if it has fewer. Sampling is by text hash. Rows with a null label or no letters are ignored; if no rows remain,
    the model has no languages.
    """
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path)
    vocabulary = Vocabulary(
        tokenizer.id_to_piece(piece_id) for piece_id in range(tokenizer.vocab_size())
    )
    examples = labelled_docs.select(
        col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = dict(
        sorted(
            examples.groupBy("label")
            .agg(approx_count_distinct("text"))
            .take(MAX_LANGUAGES + 1)
        )
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    log_probabilities = np.full(
        (vocabulary.size, len(label_counts)), -np.log(vocabulary.size)
    )
    if label_counts:
        word_counts = materialize(
            _sample_word_frequencies(examples, label_counts, texts_per_language)
        )
        for _ in range(iterations):
            log_probabilities = _run_em_step(word_counts, vocabulary, log_probabilities)
    prior_counts = np.array(list(label_counts.values()), float)
    return LanguageModel(
        vocabulary,
        list(label_counts),
        np.log(prior_counts / prior_counts.sum()),
        log_probabilities,
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most probable language based only on the full text, and ``score``, its probability.

    A third column, ``familiar``, is the fraction of the text's words that are familiar to that language. Ties go to
    the label that sorts first. Text that is null or has no letters gets ``und`` with 0 for both metrics, as does
    every text if the model has no languages.
    """
    prediction = map_text_batches(
        partial(_predict, model), sanitize_text(text_column), ddl(PREDICTION_COLUMNS)
    )
    return docs.withColumns({name: prediction[name] for name in PREDICTION_COLUMNS})


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
    min_familiar: float = MIN_FAMILIAR_RATIO,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any trained language) with at least ``min_score``.

    Rows are returned unchanged. Text with a familiar-word ratio below ``min_familiar`` is dropped regardless of its
    score. If the model has no languages, only text without letters is dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_column).rlike(r"\p{L}"))
    predictions = with_language(
        docs.select(struct("*").alias("row"), col(text_column).alias("text")), model
    )
    is_allowed = col("lang_pred").isin(
        model.languages if languages is None else list(languages)
    )
    return predictions.filter(
        is_allowed & (col("score") >= min_score) & (col("familiar") >= min_familiar)
    ).select("row.*")


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of every word, and each text's offset into those indices."""
    data, offsets = byte_view(texts)
    # Split on whitespace first, so the more expensive Unicode operations only run on distinct parts.
    parts, part_indices, text_offsets = dictionary_encode_parts(
        data, offsets, data <= ord(" ")
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(parts), r"[^\pL\pM]+", " ")
    tokens = pc.split_pattern(
        pc.replace_substring_regex(normalized, f"[^ ]{{{MAX_WORD_LENGTH}}}", r"\0 "),
        " ",
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    part_offsets = np.searchsorted(np.flatnonzero(is_word), tokens.offsets.to_numpy())
    word_indices = pa.ListArray.from_arrays(part_offsets, words.indices).take(
        part_indices
    )
    return (
        words.dictionary,
        word_indices.values.to_numpy(),
        word_indices.offsets.to_numpy()[text_offsets],
    )


def _log_odds(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return the log-likelihood ratio against the uniform baseline for each word and language."""
    baseline = np.full(model.vocabulary.size, -np.log(model.vocabulary.size))
    log_prob_matrix = np.column_stack([model.log_probabilities, baseline])
    lattices = (
        Lattice(model.vocabulary, chunk)
        for chunk in slice_by_bytes(words, LATTICE_CELLS // log_prob_matrix.shape[1])
    )
    log_likelihoods = np.concatenate(
        [lattice.log_likelihoods(log_prob_matrix) for lattice in lattices]
    )
    return log_likelihoods[:, :-1] - log_likelihoods[:, -1:]


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    label_indices, (scores, familiar_ratios) = np.full(
        len(texts), len(model.languages)
    ), np.zeros((2, len(texts)))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model.languages and has_letters.any():
        words, word_indices, offsets = _dictionary_encode_words(
            texts.filter(has_letters)
        )
        log_odds = _log_odds(model, words)
        words_per_text = np.diff(offsets)
        logits = (
            np.column_stack(
                [run_sums(column[word_indices], offsets) for column in log_odds.T]
            )
            + model.log_priors
        )
        label_indices[has_letters] = logits.argmax(axis=1)
        scores[has_letters] = 1 / np.exp(
            logits - logits.max(axis=1, keepdims=True)
        ).sum(axis=1)
        is_familiar = (log_odds > 0)[
            word_indices, np.repeat(label_indices[has_letters], words_per_text)
        ]
        familiar_ratios[has_letters] = run_sums(
            is_familiar.astype(np.int32), offsets
        ) / np.maximum(words_per_text, 1)
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    return pa.StructArray.from_arrays(
        [labels, scores, familiar_ratios], list(PREDICTION_COLUMNS)
    )


def _sample_word_frequencies(
    examples: DataFrame, label_counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Sample texts and return the ``frequency`` of each ``word`` per ``language``, indexed in ``label_counts`` order."""
    thresholds = [
        (label, language, HASH_RANGE * min(texts_per_language, count) // count)
        for language, (label, count) in enumerate(label_counts.items())
    ]
    thresholds = create_literal_df(
        examples.sparkSession,
        {"label": "string", "language": "int", "bound": "bigint"},
        thresholds,
    )
    sample = examples.join(broadcast(thresholds), "label").filter(
        f"pmod(xxhash64(text), {HASH_RANGE}) < bound"
    )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_key(batches, "language"):
            for texts in slice_by_bytes(batch["text"], SLICE_BYTES):
                words, word_indices, _ = _dictionary_encode_words(texts)
                language = pa.repeat(batch["language"][0], len(words))
                yield pa.record_batch(
                    {
                        "language": language,
                        "word": words,
                        "frequency": np.bincount(word_indices),
                    }
                )

    texts = (
        sample.select("language", "text").distinct().sortWithinPartitions("language")
    )
    partial_counts = texts.mapInArrow(
        count_words, "language int, word string, frequency bigint"
    )
    return partial_counts.groupBy("language", "word").agg(
        F.sum("frequency").alias("frequency")
    )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. At most one count per piece and language is collected to the driver."""

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probabilities)
        for batch in split_batches_by_key(batches, "language"):
            (language, *_), frequencies = columns_to_numpy(
                batch, "language", "frequency"
            )
            lattice = Lattice(vocabulary, batch["word"])
            counts[:, language] += lattice.expected_counts(
                log_probabilities[:, language], frequencies
            )
        piece, language = np.nonzero(counts)
        yield pa.record_batch(
            {"piece": piece, "language": language, "uses": counts[piece, language]}
        )

    partial_counts = word_counts.sortWithinPartitions("language").mapInArrow(
        count_pieces, "piece long, language long, uses double"
    )
    counts = np.zeros_like(log_probabilities)
    for piece, language, expected_count in (
        partial_counts.groupBy("piece", "language").sum("uses").collect()
    ):
        counts[piece, language] = expected_count
    return np.log(
        (1 - SMOOTHING) * counts / np.maximum(counts.sum(axis=0), 1)
        + SMOOTHING / vocabulary.size
    )
