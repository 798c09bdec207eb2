"""CLI for the corpus reports. Run ``python -m tillhouse.llm``, or pass this file to ``spark-submit``."""

from collections.abc import Sequence

from tillhouse import cli
from tillhouse.llm import queries

REPORTS = (
    queries.document_languages,
    queries.document_licences,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.document_token_counts,
    queries.stored_tokens,
    queries.packed_pieces,
    queries.archived_pages,
    queries.similar_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and print or write its result."""
    cli.main(
        argv,
        cli.build_parser(
            REPORTS, "tillhouse.llm", "Prepare a text corpus for training."
        ),
    )


if __name__ == "__main__":
    main()
