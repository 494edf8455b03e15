"""Queries that run a streaming job over a stored table and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.functions.times import minutes_interval
from scripflow.jobs import live
from scripflow.operators.alerts import EXCHANGE
from scripflow.operators.bars import BAR_MINUTES
from scripflow.plans.orders import DEMO_PASSPHRASE, DEMO_SETTINGS, ORDER_COLUMNS
from scripflow.session import new_scratch_path
from scripflow.sources.inputs import Inputs
from scripflow.streaming.runner import StreamRun

BAR_EVENT_COLUMNS = ("symbol", "bar_start AS ts", "action", "reason", "price")


def stream_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the tick stream into 15-minute bars, handling duplicate and late ticks."""
    return live.stream_bars(*_create_stream_run(spark, folder))


def stream_closed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15-minute bars finalised by the tick stream's watermark."""
    return live.stream_closed_bars(*_create_stream_run(spark, folder))


def stream_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each symbol's last traded price from the tick stream."""
    return live.stream_latest_price(*_create_stream_run(spark, folder))


def stream_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each company's latest facts from the stream of snapshot files."""
    return live.stream_snapshot_upsert(*_create_stream_run(spark, folder))


def stream_trend_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Generate trend entries from indicators updated incrementally as daily bars arrive."""
    return live.backfill_trend_signals(*_create_stream_run(spark, folder)).drop("atr")


def stream_trend_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each streamed bar's trend filters from stored history and subsequent days and weeks."""
    return live.backfill_trend_filters(*_create_stream_run(spark, folder))


def stream_stop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate entry, stop, channel exit and end-of-day close alerts from streaming intraday bars."""
    alerts_df = live.backfill_stop_alerts(
        *_create_stream_run(spark, folder), DEMO_PASSPHRASE
    )
    return alerts_df.selectExpr(*BAR_EVENT_COLUMNS, "quantity")


def stream_alert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bracket order or rejection reason for each streamed alert."""
    outcomes_df = live.stream_alert_orders(
        *_create_stream_run(spark, folder), DEMO_SETTINGS
    )
    return outcomes_df.select(
        "alert_id", "outcome", "trading_symbol", "side", *ORDER_COLUMNS
    )


def stream_ticks_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full live pipeline (ticks, closed bars, pivot-breakout alerts) and return its orders."""
    settings = live.TickPipelineSettings(orders=DEMO_SETTINGS)
    orders_df = live.stream_ticks_to_orders(
        *_create_stream_run(spark, folder), settings, end_of_input=True
    )
    return orders_df.select(
        F.substr("ticker", F.lit(len(EXCHANGE) + 1)).alias("symbol"),
        (F.col("ts") - minutes_interval(BAR_MINUTES)).alias("bar_start"),
        "trading_symbol",
        "side",
        F.col("price").alias("signal_price"),
        *ORDER_COLUMNS,
    )


def stream_trend_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order or rejection for each entry, stop and exit of the live trend pipeline."""
    outcomes_df = live.backfill_trend_orders(
        *_create_stream_run(spark, folder), DEMO_PASSPHRASE
    )
    outcome_columns = ("alert_quantity", "outcome", "trading_symbol", "side")
    return outcomes_df.selectExpr(*BAR_EVENT_COLUMNS, *outcome_columns, *ORDER_COLUMNS)


def live_trading_session(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the tick feed through both strategies and return each alert's order or rejection."""
    return live.replay_trading_session(
        *_create_stream_run(spark, folder), DEMO_PASSPHRASE
    ).selectExpr(
        *(
            "strategy",
            *BAR_EVENT_COLUMNS,
            "daily_ema AS daily_ema_50",
            "weekly_ema AS weekly_ema_200",
        ),
        *("outcome", "trading_symbol", "side", *ORDER_COLUMNS),
    )


def _create_stream_run(
    spark: SparkSession, folder: str
) -> tuple[Inputs, str, StreamRun]:
    output_path = new_scratch_path(spark, "stream")
    return Inputs(spark, folder), output_path, StreamRun(f"{output_path}/checkpoint")
