"""Backtest a weekly replenishment policy against historical demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillhouse.model import FACT_SALES, DIM_PRODUCT
from tillhouse.operators.joins import estimate_size_bytes, join_preaggregated
from tillhouse.plans import star
from tillhouse.session import get_shuffle_partitions, build_session_for_input_size
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

STATE_FIELDS = ("stock", "on_order", "served", "short_days", "orders", "stock_days")


def _build_inventory_events(demand: DataFrame, cover_days: int) -> DataFrame:
    """Build daily demand events, plus review events for the Mondays when an order can be placed or received.

    A review's ``units`` is the demand over the preceding ``cover_days``. Stock is unchanged on days without events.
    """
    review_dates_expr = f"sequence(next_day(dt_venda, 'Monday'), date_add(dt_venda, {cover_days + 7}), INTERVAL 7 DAYS)"
    review_events = (
        demand.withColumn("day", explode(expr(review_dates_expr)))
        .groupBy(DIM_PRODUCT.key, "day")
        .agg(
            expr("false AS selling"),
            expr(
                f"sum(if(datediff(day, dt_venda) <= {cover_days}, units, 0)) AS units"
            ),
        )
    )
    return review_events.union(
        demand.selectExpr(DIM_PRODUCT.key, "dt_venda", "true", "units")
    )


def _apply_event(state: Column, event: Column) -> Column:
    """Return the inventory state after an event. ``stock_days`` sums stock changes weighted by ``days_left``."""
    fulfilled_units = when(event.selling, least(state.stock, event.units)).otherwise(0)
    stock_delta = when(event.selling, -fulfilled_units).otherwise(state.on_order)
    ordered_units = when(event.selling, 0).otherwise(
        greatest(event.units - state.stock - stock_delta, lit(0))
    )
    values = (
        state.stock + stock_delta,
        when(event.selling, state.on_order).otherwise(ordered_units),
        state.served + fulfilled_units,
        state.short_days + (event.selling & (event.units > state.stock)).cast("bigint"),
        state.orders + (ordered_units > 0).cast("bigint"),
        state.stock_days + stock_delta * event.days_left,
    )
    return struct(
        *(value.alias(name) for name, value in zip(STATE_FIELDS, values, strict=True))
    )


def replenishment_backtest(
    spark: SparkSession, source: str, cover_days: int = 28
) -> DataFrame:
    """Replay each product's demand under a weekly order-up-to policy and report service and stock levels.

    A product starts with zero stock on its first day of demand. Every Monday the previous order arrives and a new
    one is placed to bring stock up to the demand of the past ``cover_days``. Unmet demand is lost. A product has at
    most two events per calendar day, so its history is collected into one row and reduced there.
    """
    session = build_session_for_input_size(
        spark, estimate_size_bytes(Warehouse(spark, source).read(FACT_SALES))
    )
    warehouse = Warehouse(session, source)
    sales = star.with_sale_dates(warehouse.read(FACT_SALES).filter("qtde > 0")).select(
        DIM_PRODUCT.sk, "dt_venda", "qtde"
    )
    product_sales = join_preaggregated(
        sales, star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key), ["qtde"]
    )
    demand = materialize(
        product_sales.groupBy(DIM_PRODUCT.key, "dt_venda").agg(
            F.sum("qtde").alias("units")
        )
    )
    end_date = lit(demand.agg(F.max("dt_venda")).first()[0])
    sorted_events = expr(
        "sort_array(collect_list(struct(day, selling, units, days_left)))"
    )
    initial_state = struct(
        *(lit(0).cast("bigint").alias(name) for name in STATE_FIELDS)
    )
    # Partition by product so review events aggregate without another shuffle. The date range bounds rows per product.
    partitioned_demand = demand.repartition(
        get_shuffle_partitions(session), DIM_PRODUCT.key
    )
    return (
        _build_inventory_events(partitioned_demand, cover_days)
        .withColumn("days_left", datediff(end_date, "day") + 1)
        .filter("days_left > 0")
        .groupBy(DIM_PRODUCT.key)
        .agg(
            expr("max(days_left) AS dias"),
            expr("sum(units) FILTER (WHERE selling) AS demanda"),
            aggregate(sorted_events, initial_state, _apply_event).alias("end"),
        )
        .selectExpr(
            "* EXCEPT (end)",
            "end.served AS atendida",
            "int(end.short_days) AS dias_de_ruptura",
            "int(end.orders) AS pedidos",
            "end.stock_days / dias AS estoque_medio",
            "end.served / demanda AS disponibilidade",
        )
    )
