"""Test that sketch-based estimates stay within their documented error bounds."""

from collections import defaultdict

import pytest

from tests.awkward import EdgeCaseTables
from tests.support import DATED_FACTS, collect_rows, run_sql, write_tables
from tillhouse.plans.sales.estimates import (
    approx_distinct_customers,
    approx_quantile_cuts,
)


@pytest.fixture(params=["ordinary", "awkward"])
def source(request, small, tmp_path):
    return (
        small if request.param == "ordinary" else EdgeCaseTables(seed=3).write(tmp_path)
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, source):
    totals = defaultdict(list)
    sql = f"SELECT unnest([0, data_sk // 100]), vl_total FROM {DATED_FACTS} WHERE vl_total NOTNULL"
    for month, total in run_sql(source, sql):
        totals[month].append(total)
    quantile_rows = collect_rows(approx_quantile_cuts(spark, source))
    assert [quantile[:3] for quantile in quantile_rows] == [
        (month, p, len(totals[month])) for month in sorted(totals) for p in (25, 50, 75)
    ]
    for month, percentile, count, quantile in quantile_rows:
        assert quantile in totals[month]
        assert (
            sum(total < quantile for total in totals[month])
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(total <= quantile for total in totals[month])
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_approx_quantiles_preserve_decimal_precision(spark, tmp_path):
    large_totals = {
        20240101: ["214748362552516.37"],
        20240201: [f"{10**26}.0{cents}" for cents in range(5)],
    }
    facts = [
        {"data_sk": day, "vl_total": total}
        for day, totals in large_totals.items()
        for total in totals
    ]
    source = write_tables(
        tmp_path,
        fato_vendas=[*facts, *[{"data_sk": 20240301, "vl_total": "0.10"}] * 50],
    )
    assert [
        str(quantile)
        for *_, quantile in collect_rows(approx_quantile_cuts(spark, source))
    ] == [
        *["0.10"] * 3,
        *large_totals[20240101] * 3,
        *large_totals[20240201][1:4],
        *["0.10"] * 3,
    ]


def test_approx_distinct_customers_are_within_five_percent(spark, source):
    exact_counts = run_sql(
        source,
        f"""
        SELECT categoria, period, count(*), count(DISTINCT cliente_sk)
        FROM (SELECT *, unnest([0, year(day), data_sk // 100]) AS period FROM {DATED_FACTS})
        JOIN dim_produto USING (produto_sk)
        WHERE vl_total NOTNULL AND categoria NOTNULL AND cliente_sk NOTNULL
        GROUP BY ALL ORDER BY ALL
        """,
    )
    for actual, expected in zip(
        collect_rows(approx_distinct_customers(spark, source)),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=1
        )
