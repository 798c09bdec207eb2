"""Pipeline that turns raw documents into packed training sequences.

``run(spark, sf_dir)`` reads ``documents.parquet`` and ``benchmark.parquet`` from the ``sf_dir`` directory. Each stage
consumes the full output of the previous one, and all but the last preserve the ``documents`` schema. Extra columns
pass through unchanged, regardless of their names. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillhouse import cli
from tillhouse.llm import decontamination, language, packing, repeats, simhash
from tillhouse.llm.queries import (
    BYTE_BPE,
    END_ID,
    PIECE_BPE,
    SEQUENCE_CAPACITY,
    read_table,
)
from tillhouse.llm.tokenizing import tokenizer_file
from tillhouse.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and keep documents whose predicted language has probability above 0.5.

    Texts that are null, have no letters or have too few familiar words are dropped. Unlabelled documents are
    classified like any other.
    """
    return language.filter_languages(
        docs, language.train_language_model(docs, tokenizer_file(PIECE_BPE))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the lowest-id row of each group.

    Exact duplicate rows fall into the same group, as do all texts without words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 100 bytes or more, and update ``n_chars``.

    Documents that become empty are dropped. Null and short texts are left unchanged.
    """
    deduped_df = repeats.remove_repeats(docs, length=100)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents without words are kept."""
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ``tokens`` and its ``offset`` in a sequence of up to 1024 tokens.

    Every row is packed; a null text yields only the EOS token. ``packing.assemble_sequences`` concatenates the pieces
    of each sequence.
    """
    return packing.pack(
        packing.tokenize_and_split(
            docs, tokenizer_file(BYTE_BPE), END_ID, SEQUENCE_CAPACITY.tokens
        ),
        SEQUENCE_CAPACITY,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser(
            [run],
            "corpus_pipeline.py",
            "From raw documents to packed training sequences.",
        )
    )
