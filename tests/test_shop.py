"""End-to-end tests of an initial and an incremental load for a tiny shop, checked against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shop import customer, write_initial_extracts, sale
from tests.support import collect_rows, write_tables
from tillhouse import model
from tillhouse.clock import fixed_clock
from tillhouse.plans.loading.daily import (
    load_counts,
    warehouse_daily_load,
    warehouse_first_load,
)
from tillhouse.plans.quality.full_audit import warehouse_quality_audit
from tillhouse.plans.sales.reports import (
    describe_measures,
    sales_by_month_product,
    sales_by_region_category,
)
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    location = str(folder / "warehouse")
    warehouse_first_load(
        spark,
        write_initial_extracts(folder / "extracts"),
        location,
        fixed_clock(datetime(2024, 6, 1, 2)),
    )
    return location


def test_stored_schemas_match_declared_schemas(spark, shop):
    for name, columns in model.WAREHOUSE_TABLES.items():
        assert Warehouse(spark, shop).table(name).read_as_stored().dtypes == list(
            columns.items()
        )


def test_initial_load_row_counts_and_run_log(spark, shop):
    assert collect_rows(load_counts(spark, shop)) == [(3, 4)]
    log = Warehouse(spark, shop).read(model.RUN_LOG)
    assert collect_rows(log, "log_id", "batch_id", "status", "records_processed") == [
        (1, 2024060102, "SUCCESS", 4)
    ]


def test_reports(spark, shop):
    assert collect_rows(sales_by_region_category(spark, shop).drop("categoria")) == [
        ("NORDESTE", 150, 1, 1, 1),
        ("SUDESTE", 100, 2, 1, 1),
        ("SUL", 2550, 2, 2, 1),
    ]
    assert collect_rows(
        sales_by_month_product(spark, shop).drop("ano", "descricao")
    ) == [
        (5, 1, 2500, 1, 2500),
        (5, 2, 100, 2, 100),
        (6, 2, 50, 1, 50),
        (6, 3, 150, 1, 150),
    ]


def test_audit_reports_only_dates_without_sales(spark, shop):
    assert collect_rows(warehouse_quality_audit(spark, shop)) == [
        ("SEM_VENDA", "data_sk", 18626, Decimal("99.99"), "CRÍTICO"),
    ]


def test_incremental_load_versions_changes_skips_loaded_sales_and_rejects_invalid_sales(
    spark, shop, tmp_path, target
):
    Warehouse.for_load(spark, shop, target, model.WAREHOUSE_TABLES)
    extracts = write_tables(
        tmp_path / "day2",
        stg_cliente=[customer(1, "Iara Lima"), customer(2, "Téo"), customer(4, "Caio")],
        stg_vendas=[
            sale(1, quantity=9),
            sale(5),
            sale(6, (4, 2, 2)),
            sale(7, (9, 1, 1)),
            sale(8, price=None),
        ],
    )
    appended = warehouse_daily_load(
        spark, extracts, target, fixed_clock(datetime(2024, 6, 2, 2))
    )

    first_day = date(2024, 6, 1)
    second_day = date(2024, 6, 2)
    warehouse = Warehouse(spark, target)
    assert collect_rows(
        appended, "cod_venda_origem", "inicio_cliente", "inicio_produto"
    ) == [
        (5, second_day, first_day),
        (6, second_day, first_day),
    ]
    assert collect_rows(
        warehouse.read("dim_cliente"),
        "cliente_sk",
        "nome",
        "dt_inicio",
        "dt_fim",
        "ativo",
    ) == [
        (1, "Iara", first_day, second_day, False),
        (2, "Téo", first_day, None, True),
        (3, "Nina", first_day, None, True),
        (4, "Iara Lima", second_day, None, True),
        (5, "Caio", second_day, None, True),
    ]
    facts = collect_rows(
        warehouse.read(model.FACT_SALES), "fato_id", "cliente_sk", "qtde"
    )
    assert facts == [(1, 1, 1), (2, 2, 2), (3, 3, 1), (4, 1, 1), (5, 4, 1), (6, 5, 1)]
    assert collect_rows(warehouse.read(model.REJECTS), "cod_venda", "motivo") == [
        (7, "CLIENTE_DESCONHECIDO"),
        (8, "VALOR_NULO"),
    ]
    assert Warehouse(spark, shop).read(model.FACT_SALES).count() == 4
