"""Test audits on a corrupted warehouse, and the output of the quarantine and masking jobs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows
from tillhouse.model import DIMENSIONS, FACT_SALES
from tillhouse.plans.customers.identity import TRIAL_SECRET, mask_customer_data
from tillhouse.plans.quality.extracts import enforce_constraints
from tillhouse.plans.quality.full_audit import REPORT, warehouse_quality_audit
from tillhouse.plans.quality.links import (
    missing_dimension_audit,
    unused_dimension_audit,
)
from tillhouse.plans.quality.tables import table_profile
from tillhouse.plans.quality.values import type_audit
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def damaged(tiny, tmp_path_factory):
    """Build a warehouse with no seller or supplier tables, no quantity column and a deliberately corrupt product file."""
    warehouse_dir = tmp_path_factory.mktemp("damaged")
    shutil.copy(f"{tiny}/dim_cliente.parquet", warehouse_dir)
    (warehouse_dir / "dim_produto.parquet").write_text("not a Parquet file")
    pq.write_table(
        pq.read_table(f"{tiny}/{FACT_SALES}.parquet").drop_columns("qtde"),
        warehouse_dir / f"{FACT_SALES}.parquet",
    )
    return str(warehouse_dir)


def test_unreadable_tables_are_profiled_as_null(spark, damaged):
    column_counts = dict(
        collect_rows(table_profile(spark, damaged), "tabela", "colunas")
    )
    assert column_counts == {
        FACT_SALES: 8,
        "dim_cliente": 10,
        "dim_produto": None,
        "dim_vendedor": None,
        "dim_fornecedor": None,
    }


def test_referential_integrity_audits_report_missing_and_corrupt_tables(
    spark, damaged, tiny
):
    missing_status_by_audit = {
        unused_dimension_audit: "TABELA_NAO_ENCONTRADA",
        missing_dimension_audit: "ERRO",
    }
    for audit, missing_status in missing_status_by_audit.items():
        customers, dates, products, sellers = collect_rows(audit(spark, damaged))
        assert [customers, dates] == collect_rows(audit(spark, tiny))[:2]
        assert (products[2:], sellers[2:]) == (
            (0, 0, 0, "ERRO"),
            (0, 0, 0, missing_status),
        )


def test_full_audit_does_not_report_errors_as_ok(spark, damaged, target):
    statuses = {
        (check, column): status
        for check, column, *_, status in warehouse_quality_audit(
            spark, damaged, target
        ).collect()
    }
    foreign_key_checks = {
        (check, key)
        for check in ("SEM_VENDA", "SEM_DIMENSAO")
        for key in ("produto_sk", "vendedor_sk")
    }
    assert {check for check in statuses if statuses[check] == "ERRO"} == {
        ("NULOS", "qtde"),
        ("NEGATIVOS", "qtde"),
        *foreign_key_checks,
    }
    assert (
        statuses["ESQUEMA", "qtde"]
        == statuses["NEGATIVOS", "vl_total"]
        == "INCONSISTENTE"
    )
    report_df = Warehouse(spark, target).read(REPORT)
    assert collect_rows(
        report_df.filter("campo = 'fato_id'"), "verificacao", "status"
    ) == [("ESQUEMA", "OK"), ("NULOS", "OK")]


def test_full_audit_reports_only_errors_when_no_tables_exist(spark, tmp_path):
    assert collect_rows(
        warehouse_quality_audit(spark, str(tmp_path)).groupBy("status").count()
    ) == [("ERRO", 30)]


def test_type_audit_supports_fact_table(spark, damaged):
    results = {
        name: rest
        for name, *rest in collect_rows(
            type_audit(spark, damaged, FACT_SALES), "campo", "tipo_sql", "status"
        )
    }
    assert results["qtde"] == ["N/A", "COLUNA_NAO_ENCONTRADA"] and results[
        "vl_total"
    ] == ["decimal(29,2)", "OK"]


def test_union_of_valid_and_quarantined_rows_equals_extract(spark, tiny, target):
    enforce_constraints(spark, tiny, target)
    output = Warehouse(spark, target)
    for name in (dimension.extract.name for dimension in DIMENSIONS):
        combined_df = output.read(f"{name}_validos").union(
            output.read(f"{name}_quarentena").drop("violacoes")
        )
        assert collect_rows(combined_df) == collect_rows(
            Warehouse(spark, tiny).read(name)
        )


def test_tokens_depend_on_secret_that_is_not_persisted(spark, tiny, target):
    # Dummy secret for testing.
    secret = "it's-made-up"
    masked_df = mask_customer_data(spark, tiny, target, secret)
    assert masked_df.join(mask_customer_data(spark, tiny), "cpf_token").isEmpty()
    assert not any(
        secret.encode() in path.read_bytes()
        for path in Path(target).rglob("*")
        if path.is_file()
    )
    for weak_secret in ("", TRIAL_SECRET):
        with pytest.raises(ValueError, match="secret"):
            mask_customer_data(spark, tiny, target, weak_secret)
