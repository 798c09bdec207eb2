"""The plans of the jobs have the shape that large tables need."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_TABLE_CONF,
    DATED_FACTS,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
)
from tillhouse.jobs import JOBS
from tillhouse.operators.constraints import with_violations
from tillhouse.plans.customers.identity import mask_customer_data
from tillhouse.plans.loading.facts import STAR_TABLES, new_sales
from tillhouse.plans.loading.partitioning import fact_partition_by_month
from tillhouse.plans.sales.ad_hoc import scan_query
from tillhouse.plans.sales.dashboards import revenue_growth, top_products_by_category
from tillhouse.plans.sales.reports import sales_by_region_category, sales_by_season
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Warehouse

JOBS_WITH_OTHER_INPUTS = {
    "stock_report",
    "campaign_report",
    "query_database",
    "copy_database_table",
}


@pytest.fixture
def plan(spark, tiny):
    with settings(spark, LARGE_TABLE_CONF):
        yield lambda job: get_physical_plan(job(spark, tiny))


@pytest.fixture
def written_plans(monkeypatch):
    """The plans of all that is written as Parquet, to tables or to scratch space."""
    write, plans = DataFrameWriter.parquet, []

    def noting_write(writer, *arguments, **options):
        plans.append(writer._df._jdf.queryExecution().toString())
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting_write)
    return plans


def find_fact_scan(plan):
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fato_vendas" in line
    )


def test_no_job_pairs_all_rows_or_sorts_in_one_task(spark, tiny, written_plans):
    def returned_plan(job):
        return job(spark, tiny)._jdf.queryExecution().toString()

    with settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "2"}
    ), ThreadPoolExecutor(6) as pool:
        returned = list(
            pool.map(
                returned_plan,
                (job for job in JOBS if job.__name__ not in JOBS_WITH_OTHER_INPUTS),
            )
        )
    for text in [*returned, *written_plans]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", text
        ), text
        assert not re.search(
            r"(Sort|Window) .*\n.*Exchange SinglePartition", text
        ), text


@pytest.mark.parametrize("job", [sales_by_region_category, scan_query])
def test_facts_are_summed_before_they_are_joined(plan, job):
    above_the_scan = plan(job).split("fato_vendas")[0]
    assert re.findall("Join|partial_sum", above_the_scan)[-1] == "partial_sum"


def test_a_few_repeated_keys_are_broadcast(spark, small):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        checked = with_violations(
            read_extract(spark, small, "stg_cliente"), ["cod_cliente", "dt_carga"], {}
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            checked
        ) and "hashpartitioning" not in get_physical_plan(checked)


def test_a_report_on_one_month_opens_only_its_folder(spark, tiny, target):
    fact_partition_by_month(
        spark, tiny, Warehouse.for_load(spark, tiny, target, STAR_TABLES).location
    )
    in_period = f"SELECT count(vl_total) FROM {DATED_FACTS} WHERE day BETWEEN '2024-02-03' AND '2024-02-29'"
    for job in (sales_by_season, scan_query):
        report = job(spark, target, since=date(2024, 2, 3), until=date(2024, 2, 29))
        assert {
            path.split("/")[-2] for path in report.inputFiles() if "fato_vendas" in path
        } == {"month=202402"}
        assert collect_rows(report, "sum(vendas)") == run_sql(tiny, in_period)


def test_the_masking_secret_is_in_no_plan(spark, tiny, written_plans):
    # The secret is made up for the test.
    mask_customer_data(spark, tiny, secret="made-up-secret")
    assert written_plans and not any("made-up-secret" in text for text in written_plans)


def test_the_fact_scan_is_pruned_and_filtered(plan):
    scan = find_fact_scan(plan(revenue_growth))
    assert (
        "IsNotNull(vl_total)" in scan and "GreaterThanOrEqual(data_sk,20000101)" in scan
    )
    assert scan.endswith("struct<data_sk:int,produto_sk:bigint,vl_total:decimal(29,2)>")


def test_looking_for_loaded_sales_reads_one_column_in_one_range(plan):
    scan = find_fact_scan(plan(new_sales))
    assert "GreaterThanOrEqual(cod_venda_origem," in scan and scan.endswith(
        "struct<cod_venda_origem:bigint>"
    )


def test_rankings_are_cut_before_the_shuffle(plan):
    assert re.search("WindowGroupLimit .*Partial", plan(top_products_by_category))
