"""Tests for jobs that modify stored data, covering their side outputs and idempotency.

All names and addresses are fictional.
"""

from datetime import date

import pytest

from tests.shop import customer, fact, assign_fact_ids, sale, version
from tests.support import fail_once, collect_formatted_rows, collect_rows, write_tables
from tillhouse.model import (
    DIM_CUSTOMER,
    FACT_SALES,
    DIM_PRODUCT,
    QUARANTINE,
    SALE_DIMENSIONS,
    DIM_SUPPLIER,
)
from tillhouse.plans.customers.erasure import (
    ERASURE_AUDIT_LOG,
    erase_inactive_customers,
)
from tillhouse.plans.loading.dimensions import scd2_customer
from tillhouse.plans.loading.facts import get_last_fact_id, retry_rejected_sales
from tillhouse.plans.quality import repairs
from tillhouse.plans.quality.history import scd2_history_audit
from tillhouse.sources.warehouse import Warehouse

MEMBERS = {dimension.name: [version(dimension, 1, 1)] for dimension in SALE_DIMENSIONS}


def test_retry_failing_between_writes_neither_loses_nor_duplicates_rows(
    spark, tmp_path, target, monkeypatch
):
    rejects = [
        sale(1),
        sale(2, quantity=None),
        sale(2, at="2024-06-02"),
        sale(3, (1, 9, 1)) | {"motivo": "QTDE_NULA"},
    ]
    quarantine = write_tables(tmp_path / "quarantine", quarentena_vendas=rejects)
    warehouse_path = write_tables(
        tmp_path / "stored", fato_vendas=assign_fact_ids([fact(20240101, 5)]), **MEMBERS
    )
    fail_once(monkeypatch, QUARANTINE)
    with pytest.raises(OSError):
        retry_rejected_sales(spark, quarantine, target, warehouse=warehouse_path)
    result = retry_rejected_sales(spark, quarantine, target, warehouse=warehouse_path)

    assert collect_rows(result, "cod_venda", "situacao") == [
        (1, "JA_CARREGADA"),
        (2, "JA_CARREGADA"),
        (3, "REJEITADA"),
    ]
    assert collect_rows(
        Warehouse(spark, target).read(FACT_SALES), "fato_id", "vl_total"
    ) == [(1, 5), (2, 10)]
    assert collect_rows(
        Warehouse(spark, target).read(QUARANTINE), "cod_venda", "motivo"
    ) == [(3, "PRODUTO_DESCONHECIDO")]


def test_every_fact_is_retained_or_quarantined_exactly_once(
    spark, tmp_path, target, monkeypatch
):
    facts = [
        fact(20240101, 5, quantity=None),
        fact(20240101, 5, (None, 7, 1), 2, cod_venda_origem=1),
        fact(20240101, 5),
        fact(20240102, 6, cod_venda_origem=3),
        fact(20240230, 5),
    ]
    source = write_tables(
        tmp_path / "source", fato_vendas=assign_fact_ids(facts), **MEMBERS
    )
    warehouse = Warehouse(spark, target)
    fail_once(monkeypatch, FACT_SALES)
    with pytest.raises(OSError):
        repairs.repair_sales_fact(spark, source, target)
    for changed in (True, False):
        assert collect_formatted_rows(
            repairs.repair_sales_fact(spark, source, target)
        ) == [
            (2, 20240101, -1, -1, 1, 2, "5.00", "10.00", 1, changed),
            (3, 20240101, 1, 1, 1, 1, "5.00", "5.00", 3, False),
        ]
    quarantined = collect_rows(
        warehouse.read(repairs.FACT_QUARANTINE), "fato_id", "motivo"
    )
    assert quarantined == [
        (1, "QTDE_NULA"),
        (4, "CHAVE_REPETIDA"),
        (5, "DATA_FORA_DO_CALENDARIO"),
    ]
    assert collect_rows(warehouse.read(DIM_PRODUCT.name), "produto_sk") == [(-1,), (1,)]
    assert get_last_fact_id(warehouse.table(FACT_SALES)) == 5


def test_history_repair_passes_audit_and_logs_changes(spark, tmp_path, target):
    versions = [
        version(DIM_PRODUCT, 2, 1, "2024-01-01"),
        version(DIM_PRODUCT, 1, 1, "2024-02-01", "2024-03-01"),
    ]
    source = write_tables(tmp_path / "source", dim_produto=versions)
    for changed in (True, False):
        assert collect_formatted_rows(
            repairs.repair_dimension_history(spark, source, target)
        ) == [
            ("Produto", 1, 1, "2024-02-01", None, True, changed),
            ("Produto", 2, 1, "2024-01-01", "2024-02-01", False, changed),
        ]
    assert scd2_history_audit(spark, target).isEmpty()
    repair_log = (
        Warehouse(spark, target)
        .read(repairs.HISTORY_REPAIR_LOG)
        .select("sk", "dt_fim_anterior", "dt_fim")
    )
    assert collect_formatted_rows(repair_log) == [
        (1, "2024-03-01", None),
        (2, None, "2024-02-01"),
    ]


def test_harmonization_uses_most_frequent_spelling_and_is_accent_sensitive(
    spark, tmp_path, target
):
    cities = [
        "SÃO JOSÉ",
        " São  José",
        "Sa\N{COMBINING TILDE}o José",
        "Sao Jose",
        "sao jose",
        "  ",
        None,
    ]
    versions = [
        version(DIM_SUPPLIER, sk, sk, cidade=city) for sk, city in enumerate(cities)
    ]
    result = repairs.harmonize_domains(
        spark, write_tables(tmp_path / "source", dim_fornecedor=versions), target
    )
    expected = list(enumerate(["São José"] * 3 + ["Sao Jose"] * 2 + [None] * 2))
    assert collect_rows(result.filter("campo = 'cidade'"), "sk", "valor") == expected
    assert (
        collect_rows(
            Warehouse(spark, target).read("dim_fornecedor_harmonizada"),
            "fornecedor_sk",
            "cidade",
        )
        == expected
    )


def test_erased_data_is_absent_from_target_and_not_restored_by_reload(
    spark, tmp_path, target
):
    names = {1: "Gone", 2: "Bought", 3: "Pending", 4: "Recent"}
    start_dates = dict.fromkeys(names, "2023-06-30") | {4: "2023-07-01"}
    versions = [
        version(DIM_CUSTOMER, code, code, start_dates[code], nome=name)
        for code, name in names.items()
    ]
    facts = [fact(20230630, 5), fact(20240230, 5), fact(20230701, None, (2, 1, 1))]
    warehouse_path = write_tables(
        tmp_path / "stored", dim_cliente=versions, fato_vendas=facts
    )
    staged_sales = [sale(1, (3, 1, 1)), sale(2, day="2099-01-01")]
    landing = write_tables(
        tmp_path / "landing", stg_cliente=[customer(1, "Gone")], stg_vendas=staged_sales
    )
    for _ in range(2):
        erased = erase_inactive_customers(
            spark, landing, target, warehouse=warehouse_path
        )
        assert collect_rows(
            erased.filter("apagado"), "cod_cliente", "nome", "hash_attr = md5('|||')"
        ) == [(1, None, True)]
    assert collect_formatted_rows(Warehouse(spark, target).read(ERASURE_AUDIT_LOG)) == [
        (1, "2024-07-01")
    ]
    assert collect_rows(scd2_customer(spark, target, target), "nome") == [
        (None,),
        ("Bought",),
        ("Pending",),
        ("Recent",),
    ]
    with pytest.raises(ValueError, match="new target"):
        erase_inactive_customers(
            spark, landing, target, date(2024, 7, 2), warehouse=warehouse_path
        )
