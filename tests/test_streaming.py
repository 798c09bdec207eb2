"""Test that streaming output is independent of micro-batch boundaries, arrival order and failure timing."""

import os
import random
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import EdgeCaseTables
from tests.shop import product, sale
from tests.support import (
    EXPECTED_SQL,
    assert_matches_sql,
    fail_once,
    collect_rows,
    write_rows,
    write_tables,
)
from tillhouse import model
from tillhouse.plans.operations.storage import compact_table
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import DECLARED_TABLES, Warehouse
from tillhouse.streaming import loads, monitoring, sessions, totals

STREAMS = {
    loads.stream_fact_load: loads.FACT_LOAD_STREAM,
    loads.stream_scd2_product: loads.build_dimension_stream(model.DIM_PRODUCT),
    totals.stream_daily_revenue: totals.DAILY_REVENUE_STREAM,
    totals.stream_customer_totals: totals.CUSTOMER_TOTALS_STREAM,
    monitoring.stream_dump_validation: monitoring.DUMP_VALIDATION_STREAM,
    monitoring.stream_run_health: monitoring.RUN_HEALTH_STREAM,
    sessions.stream_customer_sessions: sessions.CUSTOMER_SESSIONS_STREAM,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return EdgeCaseTables(seed=2).write(tmp_path_factory.mktemp("streams"))


def write_stream_input(inbox, table_name, rows, files):
    for index, batch in enumerate(batched(rows, len(rows) // files + 1)):
        path = inbox / f"{index}.parquet"
        write_rows(path, DECLARED_TABLES[table_name], batch)
        os.utime(path, (1_700_000_000 + index,) * 2)
    return str(inbox)


@pytest.mark.parametrize(
    "job, stream",
    [
        (totals.stream_daily_revenue, totals.DAILY_REVENUE_STREAM),
        (monitoring.stream_run_health, monitoring.RUN_HEALTH_STREAM),
        (sessions.stream_customer_sessions, sessions.CUSTOMER_SESSIONS_STREAM),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, source, tmp_path, target, job, stream
):
    rows = pq.read_table(f"{source}/{stream.reads}.parquet").to_pylist()
    inbox = write_stream_input(
        tmp_path / "inbox",
        stream.reads,
        random.Random(0).sample(rows, len(rows)),
        files=4,
    )
    stream.drain(
        Warehouse.for_load(spark, source, target, [model.DIM_PRODUCT.name]),
        inbox,
        files_per_batch=1,
    )
    assert_matches_sql(
        job(spark, source, target, inbox), EXPECTED_SQL[job.__name__], source
    )


def test_replayed_batch_adds_no_scd2_versions(spark, source, tmp_path, target):
    rows = pq.read_table(f"{source}/stg_produto.parquet").to_pylist()
    inbox = write_stream_input(tmp_path / "inbox", "stg_produto", rows, files=1)
    loads.stream_scd2_product(spark, source, target, inbox)
    # Delete the checkpoint's commit files so Spark treats the batch as uncommitted and replays it.
    for commit_file in (
        tmp_path / "warehouse/_streams/dim_produto/checkpoint/commits"
    ).iterdir():
        commit_file.unlink()
    assert_matches_sql(
        loads.stream_scd2_product(spark, source, target, inbox),
        EXPECTED_SQL["stream_scd2_product"],
        source,
    )


def test_ledger_can_be_compacted_while_batch_is_uncommitted(
    spark, source, target, monkeypatch
):
    fail_once(monkeypatch, totals.CUSTOMER_CHANGES, after=1)
    with pytest.raises(StreamingQueryException):
        totals.stream_customer_totals(spark, source, target)
    assert (
        len(compact_table(spark, target, target, totals.CUSTOMER_LEDGER).inputFiles())
        == 1
    )
    result = totals.stream_customer_totals(spark, source, target)
    assert_matches_sql(result, EXPECTED_SQL["stream_customer_totals"], source)


def test_running_stream_ingests_new_files_and_dry_run_continues_from_its_output(
    spark, tmp_path, target
):
    source = write_tables(tmp_path / "source")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    warehouse = Warehouse.for_load(spark, source, target, [model.DIM_PRODUCT.name])
    query = loads.build_dimension_stream(model.DIM_PRODUCT).start(
        warehouse, str(inbox), processingTime="200 milliseconds"
    )
    try:
        for day in (1, 2):
            # Write to a temporary path and rename atomically, so the stream never reads a partial file.
            write_rows(
                tmp_path / "draft",
                model.DIM_PRODUCT.extract.columns,
                [product(1, "Vaso", f"{day}.00", f"2024-06-0{day}")],
            )
            (tmp_path / "draft").rename(inbox / f"{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()

    next_inbox = write_stream_input(
        tmp_path / "later",
        "stg_produto",
        [product(1, "Vaso", "3.00", "2024-06-03")],
        files=1,
    )
    dry_run_result = loads.stream_scd2_product(spark, target, inbox=next_inbox)
    assert collect_rows(dry_run_result, "preco_atual", "ativo") == [
        (1, False),
        (2, False),
        (3, True),
    ]
    assert warehouse.read(model.DIM_PRODUCT.name).count() == 2


def split_stream_rows(source, stream):
    """Split a stream's input into earlier and later rows at the median of its arrival-order column."""
    rows = (
        pq.read_table(f"{source}/{stream.reads}.parquet")
        .sort_by(stream.arrival_order)
        .to_pylist()
    )
    early_rows = [
        row
        for row in rows
        if row[stream.arrival_order] < rows[len(rows) // 2][stream.arrival_order]
    ]
    return early_rows, rows[len(early_rows) :]


def test_replaying_source_after_append_adds_only_new_rows(
    spark, source, tmp_path, target
):
    early_rows, _ = split_stream_rows(source, monitoring.DUMP_VALIDATION_STREAM)
    monitoring.stream_dump_validation(
        spark, write_tables(tmp_path / "early", dump_vendas=early_rows), target
    )
    result = monitoring.stream_dump_validation(spark, source, target)
    assert_matches_sql(result, EXPECTED_SQL["stream_dump_validation"], source)


def test_replays_second_source_without_reading_change_feed(
    spark, tmp_path, target, monkeypatch
):
    read, tables_read = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *version: tables_read.append(table.path) or read(table, *version),
    )
    for day in (1, 2):
        extracts = write_tables(
            tmp_path / str(day), stg_vendas=[sale(day, at=f"2024-06-0{day}")]
        )
        result = totals.stream_customer_totals(spark, extracts, target)
    assert collect_rows(result, "cod_cliente", "vendas", "total_vendas") == [(1, 2, 20)]
    assert not any(path.endswith(totals.CUSTOMER_CHANGES) for path in tables_read)


def test_closed_versions_are_not_rewritten(spark, tmp_path, target):
    changes = [product(1, "Vaso", f"{day}.00", f"2024-06-0{day}") for day in (1, 2, 3)]
    versions = loads.stream_scd2_product(
        spark, write_tables(tmp_path / "source", stg_produto=changes), target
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


def test_late_arriving_run_rewrites_only_its_month_partition(spark, tmp_path, target):
    start_times = ("2024-05-10 02:00", "2024-06-10 02:00", "2024-05-10 02:05")
    runs = [
        {"log_id": log_id, "start_time": start_time}
        for log_id, start_time in enumerate(start_times)
    ]
    windows = monitoring.stream_run_health(
        spark, write_tables(tmp_path / "source", etl_log=runs), target
    )
    assert (
        collect_rows(windows, "month(inicio)", "execucoes")
        == [(5, 2)] * 4 + [(6, 1)] * 4
    )
    table = Warehouse(spark, target).table(monitoring.RUN_WINDOWS)
    assert table.version().rewritten_months(
        table.version(table.version().number - 1)
    ) == {202405}
