"""Conversion funnel for the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.model import WEB_EVENTS
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.warehouse import Warehouse


def conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the users per day who viewed, then clicked, then purchased, each step strictly after the previous one.

    A user converts if a click falls between their first view and last purchase of the day. Comparing clicks with
    those two timestamps avoids sorting each user's events, where a single crawler would cause severe task skew.
    """
    visit_keys = ["user_id", "dia"]
    events_df = (
        Warehouse(spark, source)
        .read(WEB_EVENTS)
        .filter(
            "user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('view', 'click', 'purchase')"
        )
        .selectExpr("user_id", "date(ts) AS dia", "event_type", "ts")
    )
    visit_bounds_df = (
        events_df.filter("event_type != 'click'")
        .groupBy(*visit_keys)
        .agg(
            expr("min(ts) FILTER (WHERE event_type = 'view') AS first_view"),
            expr("max(ts) FILTER (WHERE event_type = 'purchase') AS last_purchase"),
        )
    )
    funnel_step_sql = "CASE WHEN event_type = 'view' THEN 1 WHEN ts > first_view THEN if(ts < last_purchase, 3, 2) END"
    return (
        join_lookups(
            events_df.filter("event_type != 'purchase'"), (visit_bounds_df, visit_keys)
        )
        .groupBy(*visit_keys)
        .agg(expr(f"max({funnel_step_sql}) AS reached"))
        .filter("reached IS NOT NULL")
        .groupBy("dia")
        .agg(
            expr("count(*) AS visitantes"),
            expr("count_if(reached >= 2) AS interessados"),
            expr("count_if(reached = 3) AS compradores"),
            expr("count_if(reached = 3) / count(*) AS conversao"),
        )
    )
