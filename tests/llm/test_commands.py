"""Tests for the report CLI."""

from pathlib import Path

import pytest

from tillhouse.llm.__main__ import REPORTS, main
from tillhouse.llm.queries import read_table


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_has_help(report, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([report.__name__, "--help"])
    assert "--to-parquet" in capsys.readouterr().out


def test_archived_pages_persists_archives_and_listing(spark, tiny, target):
    main(
        [
            "archived_pages",
            tiny,
            "--target",
            f"{target}/archives",
            "--to-parquet",
            f"{target}/listing",
        ]
    )
    assert list(Path(target, "archives").glob("*.warc.zst"))
    assert (
        spark.read.parquet(f"{target}/listing").count()
        == read_table(spark, tiny, "pages").count()
    )
