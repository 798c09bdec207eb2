"""Test that recommendations never collect high-row-count tables on the driver, regardless of file size."""

import re

from tests.support import get_physical_plan, collect_rows, settings, write_tables
from tillhouse.operators.joins import join_lookups
from tillhouse.plans.models import recommendations

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def test_lookup_over_row_limit_is_not_broadcast(spark):
    df = spark.range(200)
    lookup_df = spark.range(100).selectExpr("id", "id % 2 AS v")
    within_limit_df, over_limit_df = (
        join_lookups(df, (lookup_df, ["id"]), broadcast_rows=max_rows)
        for max_rows in (100, 99)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        within_limit_df
    ) and "BroadcastHashJoin" not in get_physical_plan(over_limit_df)
    assert collect_rows(within_limit_df) == collect_rows(over_limit_df)


def test_customer_level_tables_over_row_limit_are_not_broadcast(
    spark, tmp_path, monkeypatch
):
    purchases = [
        (customer, (customer + offset) % 5, offset)
        for customer in range(30)
        for offset in range(3)
    ]
    facts = [
        {
            "cliente_sk": customer,
            "produto_sk": product,
            "data_sk": 20240110 + 100 * offset,
            "vl_total": "1.00",
        }
        for customer, product, offset in purchases
    ]
    source = write_tables(
        tmp_path,
        fato_vendas=facts,
        dim_cliente=[{"cliente_sk": key, "cod_cliente": key} for key in range(30)],
        dim_produto=[{"produto_sk": key, "cod_produto": key} for key in range(5)],
    )
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(dataframe_cls, "count", with_plan_capture(dataframe_cls.count))
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(recommendations, "BROADCAST_ROWS", 10, raising=False)
    monkeypatch.setattr(recommendations, "TILE_ROWS", 2)
    with settings(spark, AQE_DISABLED_CONF):
        recommended = collect_rows(
            recommendations.product_recommendations(spark, source),
            "cod_cliente",
            "cod_produto",
        )
    assert recommended == sorted(
        (customer, (customer + offset) % 5)
        for customer in range(30)
        for offset in (2, 3, 4)
    )
    assert plans and not re.findall(
        r"BroadcastHashJoin \[(?:cod_cliente|cliente_sk).*", "\n".join(plans)
    )
