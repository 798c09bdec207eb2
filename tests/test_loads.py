"""What loads promise beyond their results: safe reruns, recovery, full accounting and cheap writes."""

import shutil
from contextlib import nullcontext
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.awkward import EdgeCaseTables
from tests.shop import customer, write_initial_extracts, product, sale, seller
from tests.support import (
    DATED_FACTS,
    EXPECTED_SQL,
    assert_matches_sql,
    fail_once,
    collect_rows,
    run_sql,
    write_rows,
    write_tables,
)
from tillhouse import model
from tillhouse.clock import EXTRACT_TIMES, RUN_TIME, fixed_clock
from tillhouse.model import FACT_SALES, REJECTS, RUN_LOG
from tillhouse.plans.customers.identity import customer_identity_resolution
from tillhouse.plans.loading import daily, facts, summary
from tillhouse.plans.loading.catch_up import warehouse_catch_up
from tillhouse.plans.loading.corrections import sales_corrections_upsert
from tillhouse.plans.loading.dimensions import (
    detect_changes,
    scd2_customer,
    scd2_product,
    scd2_seller,
)
from tillhouse.plans.loading.incremental import LANDING, incremental_extract
from tillhouse.plans.loading.marketplace import DUMP_QUARANTINE, stage_sales_dump
from tillhouse.plans.loading.partitioning import fact_partition_by_month
from tillhouse.plans.loading.staging import read_latest_sales, stage_refresh
from tillhouse.plans.operations.run_log import (
    close_run,
    open_run,
    prune_log,
    run_status,
)
from tillhouse.plans.operations.service_levels import data_latency_report
from tillhouse.plans.quality.extracts import sales_reconciliation
from tillhouse.plans.quality.history import scd2_history_audit
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Warehouse

STAR_TABLES = (*(dimension.name for dimension in model.DIMENSIONS), FACT_SALES)


def snapshot_tables(spark, location, tables):
    return {
        name: collect_rows(Warehouse(spark, location).read(name)) for name in tables
    }


def get_run_statuses(spark, location):
    entries = Warehouse(spark, location).read(RUN_LOG).filter("batch_id = 2024070102")
    return [
        entry[1:]
        for entry in collect_rows(entries, "log_id", "status", "error_message")
    ]


@pytest.fixture(scope="module")
def loaded(spark, tiny, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("loaded"))
    daily.warehouse_daily_load(spark, tiny, location)
    return location


def test_a_rerun_adds_only_a_log_entry(spark, tiny, loaded):
    before = snapshot_tables(spark, loaded, [*STAR_TABLES, REJECTS])
    assert daily.warehouse_daily_load(spark, tiny, loaded).isEmpty()
    assert snapshot_tables(spark, loaded, before) == before
    assert get_run_statuses(spark, loaded) == [("SUCCESS", None)] * 2


def test_a_restarted_load_ends_like_an_undisturbed_one(spark, tiny, loaded, target):
    daily.warehouse_load_restart(spark, tiny, target)
    assert snapshot_tables(spark, target, [*STAR_TABLES, REJECTS]) == snapshot_tables(
        spark, loaded, [*STAR_TABLES, REJECTS]
    )
    assert [status for status, _ in get_run_statuses(spark, target)] == [
        "FAILED",
        "FAILED",
        "SUCCESS",
    ]


@pytest.mark.parametrize("table", ["dim_produto", FACT_SALES])
def test_a_failed_step_is_logged_and_a_plain_rerun_recovers(
    spark, tiny, loaded, target, monkeypatch, table
):
    fail_once(monkeypatch, table)
    with pytest.raises(OSError):
        daily.warehouse_daily_load(spark, tiny, target)
    assert get_run_statuses(spark, target) == [("FAILED", "OSError: disk full")]
    assert snapshot_tables(spark, target, [table, FACT_SALES]) == snapshot_tables(
        spark, tiny, [table, FACT_SALES]
    )

    daily.warehouse_daily_load(spark, tiny, target)
    assert snapshot_tables(spark, target, [*STAR_TABLES, REJECTS]) == snapshot_tables(
        spark, loaded, [*STAR_TABLES, REJECTS]
    )


def test_resuming_does_not_take_an_earlier_load_of_the_day_for_this_one(
    spark, tmp_path, target
):
    extracts = write_initial_extracts(tmp_path / "extracts")
    daily.warehouse_daily_load(spark, extracts, target)
    write_rows(
        tmp_path / "extracts/stg_vendas.parquet", model.SALES_EXTRACT.columns, [sale(5)]
    )
    with pytest.raises(daily.LoadStoppedError):
        daily.DailyLoad(
            extracts,
            Warehouse(spark, target),
            fixed_clock(RUN_TIME),
            stop_before=FACT_SALES,
        ).run()
    assert collect_rows(
        daily.warehouse_daily_load(spark, extracts, target, resume=True),
        "cod_venda_origem",
    ) == [(5,)]


def test_a_first_load_without_extracts_empties_nothing(spark, loaded, tmp_path):
    with pytest.raises(AnalysisException):
        daily.warehouse_first_load(spark, str(tmp_path), loaded)
    assert not Warehouse(spark, loaded).read(FACT_SALES).isEmpty()


def test_setting_up_again_gives_the_same_warehouse(spark, tmp_path, target):
    extracts = write_initial_extracts(tmp_path / "extracts")
    daily.warehouse_first_load(spark, extracts, target)
    first = snapshot_tables(spark, target, model.WAREHOUSE_TABLES)
    daily.warehouse_first_load(spark, extracts, target)
    assert snapshot_tables(spark, target, first) == first


def test_extracts_and_warehouse_may_lie_apart(spark, tiny, tmp_path, target):
    daily.warehouse_first_load(
        spark, EdgeCaseTables(seed=5).write(tmp_path / "first"), target
    )
    landing = tmp_path / "landing"
    together = tmp_path / "together"
    landing.mkdir()
    for extract in model.EXTRACTS:
        shutil.copy(f"{tiny}/{extract.name}.parquet", landing)
    shutil.copytree(landing, together)
    for name in STAR_TABLES:
        Warehouse(spark, target).read(name).write.parquet(f"{together}/{name}.parquet")

    def check(job):
        assert_matches_sql(
            job(spark, str(landing), warehouse=target),
            EXPECTED_SQL[job.__name__],
            str(together),
        )

    sales_jobs = [
        facts.new_sales,
        facts.lookup_surrogate_keys,
        facts.assign_surrogate_keys,
        facts.sales_fact_rejects,
    ]
    others = [
        detect_changes,
        sales_reconciliation,
        data_latency_report,
        customer_identity_resolution,
    ]
    map_concurrently(spark, check, [*sales_jobs, *others])
    assert collect_rows(detect_changes(spark, target).select("acao").distinct()) == [
        ("INALTERADO",)
    ]


def test_nothing_of_an_earlier_staging_survives(spark, tiny, tmp_path, target):
    stage_refresh(spark, tiny, target)
    staged = stage_refresh(
        spark, write_tables(tmp_path / "next", stg_vendas=[sale(1)]), target
    )
    assert collect_rows(staged, "tabela", "atributos") == [
        ("stg_vendas", "1|1|1|2024-06-01|1|10.00")
    ]


def test_staged_sales_are_appended_skipped_or_rejected(spark, tiny, target):
    warehouse = Warehouse.for_load(spark, tiny, target, facts.STAR_TABLES)
    outcome = facts.load_sales(
        warehouse, read_latest_sales(spark, tiny), RUN_TIME.date()
    )
    [(unloaded,)] = run_sql(
        tiny,
        "SELECT count(DISTINCT cod_venda) FROM stg_vendas ANTI JOIN fato_vendas ON cod_venda = cod_venda_origem",
    )
    assert outcome.appended + outcome.rejected == unloaded
    assert warehouse.read(REJECTS).count() == outcome.rejected > 0
    assert any(
        path.endswith("fato_vendas.parquet")
        for path in warehouse.read(FACT_SALES).inputFiles()
    )


def test_rejected_sales_load_once_their_members_have_arrived(
    spark, tiny, loaded, target
):
    facts.load_sales_fact(spark, tiny, target)
    map_concurrently(
        spark,
        lambda merge: merge(spark, tiny, target),
        [scd2_customer, scd2_product, scd2_seller],
    )
    assert (
        not facts.retry_rejected_sales(spark, target, target)
        .filter("situacao = 'CARREGADA'")
        .isEmpty()
    )
    late, in_time = (
        Warehouse(spark, location).read(FACT_SALES) for location in (target, loaded)
    )
    assert collect_rows(late, "cod_venda_origem", "vl_total") == collect_rows(
        in_time, "cod_venda_origem", "vl_total"
    )


def test_a_strict_load_writes_nothing(spark, tiny, target):
    for job in (facts.load_sales_fact, facts.sales_fact_rejects):
        with pytest.raises(facts.InvalidSaleError):
            job(spark, tiny, target, strict=True)
    assert snapshot_tables(spark, target, [FACT_SALES]) == snapshot_tables(
        spark, tiny, [FACT_SALES]
    )


@pytest.mark.parametrize(
    "fault", [{"quantity": None}, {"price": None}, {"day": "2099-01-01"}], ids=str
)
def test_an_unknown_customer_hides_no_fault_from_a_strict_load(spark, tmp_path, fault):
    source = write_tables(tmp_path, stg_vendas=[sale(1, **fault)])
    for job in (facts.load_sales_fact, facts.sales_fact_rejects):
        with pytest.raises(facts.InvalidSaleError):
            job(spark, source, strict=True)


def test_versions_follow_values_and_not_hashes(spark, tmp_path, target):
    states = [
        ("a|", "b", 1),
        ("a", "|b", 2),
        ("a", "|b", 3),
        ("a", None, 4),
        ("a", "", 5),
        ("A", "", 6),
        ("a", "", 6),
    ]
    for step, (name, tax_id, day) in enumerate(states):
        extracts = write_tables(
            tmp_path / str(step), stg_cliente=[customer(1, name, cpf=tax_id)]
        )
        versions = scd2_customer(
            spark, extracts, target, fixed_clock(datetime(2024, 6, day))
        )
    assert collect_rows(
        versions, "cliente_sk", "nome", "day(dt_inicio)", "day(dt_fim)", "ativo"
    ) == [
        (1, "a|", 1, 2, False),
        (2, "a", 2, 4, False),
        (3, "a", 4, 6, False),
        (4, "A", 6, 6, False),
        (5, "a", 6, None, True),
    ]


@pytest.mark.parametrize("first_days, fails", [(3, True), (2, True), (2, False)])
def test_catching_up_twice_equals_loading_day_by_day(
    spark, tmp_path, target, monkeypatch, first_days, fails
):
    first = write_initial_extracts(tmp_path / "first")
    second = "2024-06-02 01:00"
    later = "2024-06-02 13:00"
    third = "2024-06-03 01:00"
    days = [
        {
            extract.name: pq.read_table(f"{first}/{extract.name}.parquet").to_pylist()
            for extract in model.EXTRACTS
        },
        {
            "stg_produto": [
                product(1, "Sofá", "1.00", second),
                product(1, "Sofá", "2000.00", later),
            ],
            "stg_vendas": [
                sale(5, at=second),
                sale(6, (1, 1, 4), at=second),
                sale(7, (1, 1, 4), at=second),
            ],
        },
        {
            "stg_produto": [product(1, "Sofá", "2500.00", third)],
            "stg_vendedor": [seller(4, "NORTE", third)],
            "stg_vendas": [sale(5, quantity=2, at=third), sale(6, (1, 1, 4), at=third)],
        },
    ]
    in_turn = str(tmp_path / "in_turn")
    for day, tables in enumerate(days, 1):
        daily.warehouse_daily_load(
            spark,
            write_tables(tmp_path / str(day), **tables),
            in_turn,
            fixed_clock(datetime(2024, 6, day)),
        )

    def missed(count):
        tables = {
            name: [row for day in days[:count] for row in day.get(name, [])]
            for name in days[0]
        }
        return write_tables(tmp_path / f"missed-{count}", **tables)

    at_first = missed(first_days)
    if fails:
        fail_once(monkeypatch, FACT_SALES)
    with pytest.raises(OSError) if fails else nullcontext():
        warehouse_catch_up(spark, at_first, target)
    warehouse_catch_up(spark, missed(3), target)

    assert scd2_history_audit(
        spark, Warehouse.for_load(spark, first, target, STAR_TABLES).location
    ).isEmpty()
    assert snapshot_tables(spark, target, facts.STAR_TABLES) == snapshot_tables(
        spark, in_turn, facts.STAR_TABLES
    )
    rejects = collect_rows(
        Warehouse(spark, target).read(REJECTS), "cod_venda", "dt_execucao", "motivo"
    )
    assert rejects == [
        (code, date(2024, 6, 2), "VENDEDOR_DESCONHECIDO") for code in (6, 7)
    ]


def test_an_upsert_rewrites_only_corrected_months_and_only_once(spark, tiny, target):
    fact_partition_by_month(spark, tiny, target)
    fact = Warehouse(spark, target).table(FACT_SALES)
    before = fact.version()
    assert (
        sales_corrections_upsert(spark, tiny, target)
        .filter("acao = 'ATUALIZADA'")
        .count()
        > 0
    )
    after = fact.version()
    assert (
        0 < len(before.folders.keys() - after.folders.keys()) < len(before.folders) / 2
    )

    assert collect_rows(
        sales_corrections_upsert(spark, tiny, target).select("acao").distinct()
    ) == [("MANTIDA",)]
    assert fact.version() == after


def test_the_summary_follows_appends_and_corrections(spark, tiny, target):
    first = collect_rows(summary.monthly_summary_refresh(spark, tiny, target))
    warehouse = Warehouse(spark, target)
    table = warehouse.table(model.MONTHLY_SUMMARY)
    refreshed = table.version()
    assert refreshed.folders.keys() & table.version(1).folders.keys()
    assert (
        collect_rows(summary.monthly_summary_refresh(spark, tiny, target)) == first
        and table.version() == refreshed
    )

    sales_corrections_upsert(spark, tiny, target)
    summary.refresh_summary(warehouse)
    afresh = Warehouse.for_load(spark, target, None, facts.STAR_TABLES)
    summary.refresh_summary(afresh)
    assert (
        collect_rows(table.read())
        == collect_rows(afresh.read(model.MONTHLY_SUMMARY))
        != first
    )


def test_a_correction_rebuilds_only_its_months_of_the_summary(spark, tmp_path, target):
    daily.warehouse_first_load(
        spark, write_initial_extracts(tmp_path / "first"), target
    )
    warehouse = Warehouse(spark, target)
    summary.refresh_summary(warehouse)
    table = warehouse.table(model.MONTHLY_SUMMARY)
    before = table.version()

    moved_out_of_may = sale(1, (1, 1, 1), "2024-04-30", 2, "2500.00")
    sales_corrections_upsert(
        spark, write_tables(tmp_path / "resent", stg_vendas=[moved_out_of_may]), target
    )
    summary.refresh_summary(warehouse)
    assert table.version().rewritten_months(before) == {202405}
    totals = collect_rows(table.read(), "ano_mes", "cod_produto", "vendas_totais")
    assert totals == [
        (202404, 1, 5000),
        (202405, 2, 100),
        (202406, 2, 50),
        (202406, 3, 150),
    ]


def test_a_daily_merge_leaves_closed_versions_where_they_are(spark, tmp_path, target):
    for day in (1, 2, 3):
        source = write_tables(
            tmp_path / str(day), stg_produto=[product(1, "Vaso", f"{day}.00")]
        )
        versions = scd2_product(
            spark, source, target, fixed_clock(datetime(2024, 6, day))
        )
    assert collect_rows(versions, "produto_sk", "ativo") == [
        (1, False),
        (2, False),
        (3, True),
    ]
    table = Warehouse(spark, target).table(model.DIM_PRODUCT.name)
    assert collect_rows(
        table.read_added(table.version(table.version().number - 1)), "produto_sk"
    ) == [(2,), (3,)]


def test_partitioning_keeps_every_fact_and_reports_each_month(spark, tmp_path, target):
    source = EdgeCaseTables(seed=7).write(tmp_path / "source")
    totals = fact_partition_by_month(spark, source, target)
    assert snapshot_tables(spark, target, [FACT_SALES]) == snapshot_tables(
        spark, source, [FACT_SALES]
    )
    sql = f"""
        SELECT coalesce(dated.data_sk // 100, 0), count(*), sum(f.vl_total), min(fato_id), max(fato_id), 1
        FROM fato_vendas f LEFT JOIN {DATED_FACTS} dated USING (fato_id) GROUP BY 1 ORDER BY 1
    """
    assert collect_rows(totals) == run_sql(source, sql)


def test_an_extract_stopped_before_its_mark_loses_and_doubles_nothing(
    spark, tiny, target, monkeypatch
):
    incremental_extract(spark, tiny, target, EXTRACT_TIMES[:1])
    fail_once(monkeypatch, LANDING)
    with pytest.raises(OSError):
        incremental_extract(spark, tiny, target, EXTRACT_TIMES[1:])
    landed = incremental_extract(
        spark, tiny, target, [*EXTRACT_TIMES[1:], EXTRACT_TIMES[-1]]
    )
    assert collect_rows(landed) == collect_rows(incremental_extract(spark, tiny))


def test_quarantined_dump_lines_keep_their_text(spark, tiny, target):
    refused = stage_sales_dump(spark, tiny, target).filter("motivo IS NOT NULL")
    original = (
        Warehouse(spark, tiny)
        .read(model.SALES_DUMP)
        .join(refused, "linha_id", "left_semi")
    )
    assert (
        collect_rows(Warehouse(spark, target).read(DUMP_QUARANTINE).drop("motivo"))
        == collect_rows(original)
        != []
    )


def test_retention_accounts_for_every_entry(spark, tiny, target):
    warehouse = Warehouse.for_load(spark, tiny, target, [RUN_LOG])
    entries = warehouse.read(RUN_LOG).count()
    deleted = prune_log(warehouse, RUN_TIME, days=10)
    assert deleted > 0 and warehouse.read(RUN_LOG).count() == entries - deleted
    assert prune_log(warehouse, RUN_TIME, days=10) == 0


def test_the_log_counts_past_32_bits_and_shows_it_in_the_view(spark, tiny, target):
    warehouse = Warehouse.for_load(spark, tiny, target, [RUN_LOG])
    run = open_run(warehouse, "d'outro", RUN_TIME)
    run.records = 10**12
    close_run(warehouse, run, RUN_TIME)
    run_status(spark, target, view="runs")
    assert collect_rows(spark.sql("SELECT max(records_processed) FROM runs")) == [
        (10**12,)
    ]
