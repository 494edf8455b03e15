"""Restartable streaming jobs. Each returns its output table once the query terminates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame

from scripflow.jobs.alerts import ALERT_FOLDER
from scripflow.operators.bars import (
    MAX_TICK_DELAY_MINUTES,
    get_latest_prices,
    stream_with_higher_timeframes,
)
from scripflow.operators.orders import OrderSettings
from scripflow.operators.signals import (
    EITHER_TRIGGER_SETTINGS,
    PivotSettings,
    TrendSettings,
)
from scripflow.sources.inputs import Inputs
from scripflow.streaming import signals
from scripflow.streaming.chain import TickPipeline
from scripflow.streaming.follower import StrategyRunner
from scripflow.streaming.orders import OrderProcessor
from scripflow.streaming.runner import StreamRun, replay_history
from scripflow.streaming.snapshots import FactUpserter
from scripflow.streaming.ticks import BarBuilder, open_price_table

INTRADAY_TREND_SETTINGS = TrendSettings(
    use_weekly_trend=False, use_daily_trend=False, end_of_day=time(15, 15)
)
# The watermark lags the latest trade time by slightly more than the maximum allowed tick delay.
WATERMARK_DELAY = timedelta(minutes=MAX_TICK_DELAY_MINUTES, seconds=1)
LANDING_FOLDER = "landing"

StreamJob = Callable[[Inputs, str, StreamRun], DataFrame]


@dataclass(frozen=True)
class TickPipelineSettings:
    """Strategy and order settings for the ticks-to-orders pipeline."""

    pivot: PivotSettings = PivotSettings()
    orders: OrderSettings = OrderSettings()


@dataclass(frozen=True)
class TrendPipelineSettings:
    """Strategy and order settings for the pipeline from intraday bars to orders."""

    trend: TrendSettings = TrendSettings()
    orders: OrderSettings = OrderSettings()


@dataclass(frozen=True)
class SessionSettings:
    """Pivot strategy, trend strategy and order settings for a trading session."""

    pivot: PivotSettings = PivotSettings()
    trend: TrendSettings = TrendSettings()
    orders: OrderSettings = OrderSettings()


def stream_bars(inputs: Inputs, output: str, run: StreamRun) -> DataFrame:
    """Aggregate the tick stream into 15-minute bars, allowing out-of-order ticks.

    Maintains `bars`, `ticks` (accepted ticks) and `rejected_ticks` (with rejection reasons).
    """
    builder = BarBuilder(inputs.spark, output)
    run.for_each_batch(
        inputs.stream("ticks", run.files_per_batch), builder.add
    ).awaitTermination()
    return builder.bars.read()


def stream_closed_bars(inputs: Inputs, output: str, run: StreamRun) -> DataFrame:
    """Append each 15-minute bar to `closed_bars` once the watermark passes it.

    Intended for feeds that land in arrival order. Late ticks for a closed bar are written to
    `rejected_ticks` along with invalid ticks. Open bars are stored in `bars`.
    """
    builder = BarBuilder(inputs.spark, output)

    def process_batch(batch: DataFrame) -> None:
        max_event_time = builder.add(batch).traded
        builder.close_bars(max_event_time and max_event_time - WATERMARK_DELAY)

    ticks = inputs.stream("ticks", run.files_per_batch)
    run.for_each_batch(ticks, process_batch).awaitTermination()
    return builder.closed.read().withColumnRenamed("ts", "bar_start")


def stream_latest_price(inputs: Inputs, output: str, run: StreamRun) -> DataFrame:
    """Upsert each symbol's last traded price into the `prices` table."""
    table = open_price_table(inputs.spark, output)
    ticks = inputs.stream("ticks", run.files_per_batch)
    run.for_each_batch(
        ticks, lambda batch: table.upsert(get_latest_prices(batch))
    ).awaitTermination()
    return table.read()


def stream_snapshot_upsert(inputs: Inputs, output: str, run: StreamRun) -> DataFrame:
    """Upsert each company's latest facts into `facts` and write malformed input to `quarantine`."""
    upserter = FactUpserter(inputs.spark, output)
    documents = inputs.stream("snapshot_docs", run.files_per_batch)
    run.for_each_batch(documents, upserter.add).awaitTermination()
    return upserter.facts.read()


def stream_trend_signals(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    settings: TrendSettings = EITHER_TRIGGER_SETTINGS,
) -> DataFrame:
    """Update the trend indicators as daily bars arrive and append entry signals to `signals`."""
    bars = inputs.stream("daily_bars", run.files_per_batch)
    return StrategyRunner(
        inputs,
        output,
        run,
        signals.build_trend_entry_strategy(settings),
        bars,
        "signals",
    ).follow()


def stream_trend_filters(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    settings: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Update the daily and weekly trend filters and append per-bar values to `trend_filters`.

    Each symbol's moving averages are seeded from the `daily_bars` before the date of its first
    intraday bar. The stream then handles day and week rollovers, so the job never needs a restart.
    """
    bars = inputs.stream("intraday_bars", run.files_per_batch)
    strategy = signals.trend_filters(settings)
    return StrategyRunner(inputs, output, run, strategy, bars, "trend_filters").follow()


def stream_stop_alerts(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    passphrase: str,
    settings: TrendSettings = INTRADAY_TREND_SETTINGS,
) -> DataFrame:
    """Track each symbol's position on intraday bars and append entries and exits to `alerts.json`.

    The order job can consume that directory. If enabled, the daily and weekly trend filters use
    `daily_bars` as of job startup, unless `advance_trends` is set.
    """
    return _stream_trend_alerts(inputs, output, run, passphrase, settings)


def backfill_trend_signals(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    settings: TrendSettings = EITHER_TRIGGER_SETTINGS,
) -> DataFrame:
    """Replay historical daily bars into the trend-signal stream via the `landing` directory.

    Live bars written to that directory afterwards continue from the warmed-up indicator state.
    """
    job = partial(stream_trend_signals, settings=settings)
    return _backfill(job, inputs, output, run, "daily_bars", "trade_date")


def backfill_trend_filters(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    settings: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Replay historical intraday bars into the trend-filter stream via the `landing` directory."""
    job = partial(stream_trend_filters, settings=settings)
    return _backfill(job, inputs, output, run, "intraday_bars", "ts")


def backfill_stop_alerts(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    passphrase: str,
    settings: TrendSettings = INTRADAY_TREND_SETTINGS,
) -> DataFrame:
    """Replay historical intraday bars into the stop-alert stream via the `landing` directory."""
    job = partial(stream_stop_alerts, passphrase=passphrase, settings=settings)
    return _backfill(job, inputs, output, run, "intraday_bars", "ts")


def stream_alert_orders(
    inputs: Inputs, output: str, run: StreamRun, settings: OrderSettings
) -> DataFrame:
    """Process the alert stream into bracket `orders` and `rejected_alerts`, each written once."""
    processor = OrderProcessor(inputs, output, settings)
    run.for_each_batch(
        inputs.stream("alerts", run.files_per_batch), processor.handle
    ).awaitTermination()
    return processor.outcomes()


def stream_ticks_to_orders(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    settings: TickPipelineSettings,
    end_of_input: bool = False,
    complete_until: datetime | None = None,
) -> DataFrame:
    """Run the live pipeline from ticks to `closed_bars`, pivot `alerts.json` and `orders`.

    Scheduled runs accept out-of-order ticks, so the caller must say when bars are complete:
    `complete_until` declares that all ticks traded before that time have landed, and `end_of_input`
    that all ticks have. If neither is set, no further bars are closed. With a trigger interval, the
    job runs continuously and closes bars by tick arrival time, so ticks must land in arrival order.
    """
    strategy = signals.build_pivot_alert_strategy(
        settings.pivot, settings.orders.passphrase
    )
    pipeline = TickPipeline(
        inputs, output, run, strategy, ALERT_FOLDER, settings.orders
    )
    process_batch = pipeline.add_in_order if run.every else pipeline.builder.add
    run.for_each_batch(
        inputs.stream("ticks", run.files_per_batch), process_batch
    ).awaitTermination()
    if end_of_input:
        pipeline.finish_all_bars()
    else:
        pipeline.finish_bars(complete_until)
    return pipeline.desk.orders.read()


def stream_trend_orders(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    passphrase: str,
    settings: TrendPipelineSettings = TrendPipelineSettings(),
) -> DataFrame:
    """Run the live trend pipeline from intraday bars to signed `alerts.json` and `orders`.

    Entries are filtered by the daily and weekly trends. Exits are written to `rejected_alerts` as
    'ignored', because bracket orders include their own exits. Returns every alert with its order
    outcome. Set `trend.advance_trends` if the job runs for more than a day.
    """
    processor = OrderProcessor(
        inputs, output, replace(settings.orders, passphrase=passphrase)
    )
    alerts = _stream_trend_alerts(
        inputs, output, run, passphrase, settings.trend, processor.handle
    )
    return _join_order_outcomes(alerts, processor)


def backfill_trend_orders(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    passphrase: str,
    settings: TrendPipelineSettings = TrendPipelineSettings(),
) -> DataFrame:
    """Replay historical intraday bars into the live trend pipeline via the `landing` directory."""
    job = partial(stream_trend_orders, passphrase=passphrase, settings=settings)
    return _backfill(job, inputs, output, run, "intraday_bars", "ts")


def live_trading_session(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    passphrase: str,
    settings: SessionSettings = SessionSettings(),
    end_of_input: bool = False,
) -> DataFrame:
    """Run both strategies on live ticks, writing `closed_bars`, signed `alerts.json` and `orders`.

    With a trigger interval, the job polls for new ticks until stopped. Ticks must land in arrival
    order: a bar is closed by the first tick received ten minutes after it ends, and its orders are
    written in the same micro-batch using the broker quotes available at that point. The trend
    filters are seeded from `daily_bars` and updated as the session's days and weeks complete.

    On shutdown, incomplete bars stay open for the next run unless `end_of_input` is set. Returns
    every alert with its order outcome.
    """
    strategy = signals.build_session_alert_strategy(
        settings.pivot, settings.trend, passphrase
    )
    order_settings = replace(settings.orders, passphrase=passphrase)
    pipeline = TickPipeline(inputs, output, run, strategy, ALERT_FOLDER, order_settings)
    ticks = inputs.stream("ticks", run.files_per_batch)
    run.for_each_batch(ticks, pipeline.add_in_order).awaitTermination()
    if end_of_input:
        pipeline.finish_all_bars()
    return _join_order_outcomes(pipeline.alerts.results.read(), pipeline.desk)


def replay_trading_session(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    passphrase: str,
    settings: SessionSettings = SessionSettings(),
) -> DataFrame:
    """Replay historical ticks into a trading session in arrival order, then close all open bars."""
    job = partial(live_trading_session, passphrase=passphrase, settings=settings)
    _backfill(job, inputs, output, run, "ticks", "received_at")
    landing_inputs = inputs.using(ticks=f"{output}/{LANDING_FOLDER}")
    return job(landing_inputs, output, StreamRun(run.checkpoint), end_of_input=True)


def _stream_trend_alerts(
    inputs: Inputs,
    output: str,
    run: StreamRun,
    passphrase: str,
    settings: TrendSettings,
    on_alerts: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    bars = inputs.stream("intraday_bars", run.files_per_batch)
    if (
        settings.use_weekly_trend or settings.use_daily_trend
    ) and not settings.advance_trends:
        bars = stream_with_higher_timeframes(
            bars, inputs.table("daily_bars"), settings.start
        )
    strategy = signals.build_trend_alert_strategy(settings, passphrase)
    return StrategyRunner(
        inputs, output, run, strategy, bars, ALERT_FOLDER, on_alerts
    ).follow()


def _join_order_outcomes(alerts: DataFrame, processor: OrderProcessor) -> DataFrame:
    outcomes = processor.outcomes().drop("ticker", "price", "body")
    return alerts.withColumnRenamed("quantity", "alert_quantity").join(
        outcomes, ["alert_id", "ts"]
    )


def _backfill(
    job: StreamJob,
    inputs: Inputs,
    output: str,
    run: StreamRun,
    table: str,
    order_col: str,
) -> DataFrame:
    landing_dir = f"{output}/{LANDING_FOLDER}"
    run_once = partial(
        job, inputs.using(**{table: landing_dir}), output, StreamRun(run.checkpoint)
    )
    results = [
        run_once() for _ in replay_history(inputs.table(table), order_col, landing_dir)
    ]
    return results[-1] if results else run_once()
