"""Sessionize web shop events.

Spark's session windows require a watermark and therefore drop late events. Instead, sessions are stored in a table
partitioned by end month, and each batch merges its events with adjacent sessions, however late they arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import timestamp_literal
from tillhouse.model import WEB_EVENT_COLUMNS, WEB_EVENTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, Stream

GAP_MINUTES = 30

EVENT_LEDGER = "eventos_contados"
SESSIONS = "sessoes"
COUNTS = ("eventos", "visualizacoes", "compras")
SESSION_COLUMNS = {
    "user_id": "bigint",
    **dict.fromkeys(("inicio", "fim"), "timestamp_ntz"),
    **dict.fromkeys(COUNTS, "bigint"),
}


def merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each user's intervals that are at most ``GAP_MINUTES`` apart. The input uses the session schema.

    Intervals starting in the same ``GAP_MINUTES`` time bucket always belong to one session. Pre-aggregating them
    leaves only a few dozen rows per user per day to sort, even for hot keys such as crawlers.
    """

    def aggregate_intervals(df: DataFrame, *group_exprs: str) -> DataFrame:
        agg_exprs = (
            "min(inicio) AS inicio",
            "max(fim) AS fim",
            *(f"sum({name}) AS {name}" for name in COUNTS),
        )
        return (
            df.groupBy("user_id", *map(expr, group_exprs))
            .agg(*map(expr, agg_exprs))
            .select(*SESSION_COLUMNS)
        )

    buckets_df = aggregate_intervals(
        intervals_df,
        "date(inicio) AS day",
        f"(hour(inicio) * 60 + minute(inicio)) div {GAP_MINUTES} AS slot",
    )
    window_spec = "PARTITION BY user_id ORDER BY inicio"
    max_previous_end = f"max(fim) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = buckets_df.selectExpr(
        "*",
        f"inicio > {max_previous_end} + INTERVAL {GAP_MINUTES} MINUTES AS after_gap",
    )
    return aggregate_intervals(
        flagged_df.selectExpr(
            "*", f"count_if(after_gap) OVER ({window_spec}) AS session"
        ),
        "session",
    )


def _session_end_month() -> Column:
    return expr("year(fim) * 100 + month(fim)")


def _get_sessions_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        SESSIONS, SESSION_COLUMNS, _session_end_month
    ).create_if_missing()


def _update_sessions(warehouse: Warehouse, batch: MicroBatch) -> None:
    ledger_table = warehouse.table(EVENT_LEDGER, WEB_EVENT_COLUMNS).create_if_missing()
    sessions_table = _get_sessions_table(warehouse)
    events_df = batch.rows.dropna(subset=["user_id", "ts"])
    min_ts, max_ts = events_df.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is None or not batch.is_missing_from(sessions_table):
        return
    min_ts, max_ts = min_ts - timedelta(minutes=GAP_MINUTES), max_ts + timedelta(
        minutes=GAP_MINUTES
    )
    since = timestamp_literal(min_ts)
    until = timestamp_literal(max_ts)
    new_events_df = batch.append_once(
        ledger_table,
        lambda: events_df.subtract(
            ledger_table.read().filter(col("ts").between(since, until))
        ),
    )
    count_exprs = ("1", "int(event_type <=> 'view')", "int(event_type <=> 'purchase')")
    intervals_df = new_events_df.selectExpr(
        "user_id", "ts AS inicio", "ts AS fim", *count_exprs
    )
    months = {
        month
        for month in sessions_table.version().folders.values()
        if month >= min_ts.year * 100 + min_ts.month
    }
    existing_df = sessions_table.read_months(months)
    overlaps_batch = (col("fim") >= since) & (col("inicio") <= until)
    merged_df = materialize(
        merge_sessions(existing_df.filter(overlaps_batch).union(intervals_df))
    )
    sessions_table.replace_months(
        months, existing_df.filter(~overlaps_batch).union(merged_df), **batch.receipt
    )


CUSTOMER_SESSIONS_STREAM = Stream(
    "customer_sessions", WEB_EVENTS, _update_sessions, arrival_order="event_id"
)


def stream_customer_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update and return the sessions table, with event, view and purchase counts per session.

    A session ends after more than 30 minutes of inactivity. Events may be duplicated or arrive out of order, and a
    late event can merge two sessions.
    """
    warehouse = Warehouse.for_output(spark, target)
    CUSTOMER_SESSIONS_STREAM.catch_up(warehouse, source, inbox)
    return _get_sessions_table(warehouse).read()
