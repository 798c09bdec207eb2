"""Test the command-line interface."""

from datetime import timedelta

import pytest

from tests.support import collect_rows
from tillhouse.cli import build_parser, main
from tillhouse.clock import system_clock
from tillhouse.jobs import JOBS
from tillhouse.plans.customers.identity import mask_customer_data
from tillhouse.sources.warehouse import Warehouse


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [[], *([job.__name__] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--least-baskets" in capsys.readouterr().out


def test_job_uses_system_clock_unless_overridden(spark, tiny, target):
    staging_table = Warehouse(spark, target).table("stg_vendas")
    main(["stage_refresh", tiny, "--target", target, "--clock", "2030-01-02T03:04"])
    assert str(staging_table.read().first().dt_carga) == "2030-01-02 03:04:00"
    main(["stage_refresh", tiny, "--target", target])
    assert abs(system_clock() - staging_table.read().first().dt_carga) < timedelta(
        minutes=10
    )


def test_reads_secret_from_environment(spark, tiny, target, monkeypatch):
    monkeypatch.delenv("TILLHOUSE_SECRET", raising=False)
    with pytest.raises(ValueError, match="secret"):
        main(["mask_customer_data", tiny])
    # Dummy secret for testing.
    monkeypatch.setenv("TILLHOUSE_SECRET", "made-up")
    main(["mask_customer_data", tiny, "--to-parquet", target])
    assert collect_rows(spark.read.parquet(target)) == collect_rows(
        mask_customer_data(spark, tiny, secret="made-up")
    )
