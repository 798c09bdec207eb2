"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

QUESTION = random_text("question", 40)
PASSAGE = random_text("passage", 60)


def write_documents(spark, output_dir, rows):
    labelled_rows = [
        (*row, "xx" if index % 5 else None, len(row[1]) if row[1] else None)
        for index, row in enumerate(rows)
    ]
    make_documents(spark, labelled_rows, lang="string", n_chars="bigint").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df = create_literal_df(
        spark, {"item_id": "bigint", "text": "string"}, [(1, QUESTION)]
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, target, encode
):
    clean_texts = {doc_id: random_text(doc_id, 900) for doc_id in range(10)} | {
        10: f"{PASSAGE}."
    }
    injected_texts = {
        20: "12 + 34",
        21: clean_texts[0],
        22: clean_texts[1] + " more",
        23: f"Head [{PASSAGE}] tail",
        24: f"Q: {QUESTION}",
    }
    docs = write_documents(
        spark,
        target,
        [*clean_texts.items(), *injected_texts.items(), *edge_case_rows()],
    )
    expected_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, target))
        rows = docs.filter("doc_id < 1000").collect()
        texts = {row.doc_id: row.text for row in rows}
        assert docs.dtypes == expected_dtypes and clean_texts.items() <= texts.items()
        assert all(row.n_chars == len(row.text) and row.row == "row" for row in rows)
        remaining_ids.append(sorted(texts.keys() - clean_texts.keys()))
    assert (
        remaining_ids == [[21, 22, 23, 24], [23, 24], [23, 24], [23]]
        and texts[23] == "Head [] tail"
    )
    token_ids = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs, target)
        .filter("doc_id < 1000")
        .collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.tokens, "<u4").tolist()
    assert token_ids == {doc_id: encode(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize(
    ("rows", "packed"), [([], []), ([(1, None), (2, "word"), (3, "word")], [2])]
)
def test_run_end_to_end(spark, target, rows, packed):
    write_documents(spark, target, rows)
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, target).collect()
    ] == packed


def test_extra_columns_of_any_type_pass_through_cleaning_stages(spark, target):
    extra_columns = {
        "headers": "map('server', array(doc_id, NULL))",
        "fetched": "timestamp_seconds(doc_id)",
        "published": "TIMESTAMP_NTZ '2024-03-10 02:30:00'",
        "price": "CAST(doc_id AS decimal(30, 2))",
        "score": "if(doc_id = 1, NULL, named_struct('text', 'inner', 'raw', X'FF00'))",
        "familiar": "CAST(NULL AS string)",
        "metadata": "parse_json('[1, true]')",
    }
    docs = write_documents(
        spark, target, [(doc_id, random_text(doc_id, 50)) for doc_id in range(4)]
    )
    result_df = docs = materialize(
        docs.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in extra_columns.items())
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, result_df, target))
    assert result_df.dtypes == docs.dtypes and sorted(
        result_df.toJSON().collect()
    ) == sorted(docs.toJSON().collect())
