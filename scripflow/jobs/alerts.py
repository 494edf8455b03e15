"""Batch jobs that generate strategy alerts and run backtests on historical bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.functions.symbols import from_ticker
from scripflow.functions.times import minutes_interval, minutes_since_midnight
from scripflow.operators import alerts, bracket_trades
from scripflow.operators.bars import BAR_MINUTES, MARKET_CLOSE, clean_bars
from scripflow.operators.positions import (
    account_summary,
    backtest,
    trend_following_events,
)
from scripflow.operators.series import DAILY_AXIS, INTRADAY_AXIS
from scripflow.operators.signals import (
    EITHER_TRIGGER_SETTINGS,
    PivotSettings,
    TrendSettings,
    with_pivot_signals,
)
from scripflow.session import materialize
from scripflow.sources.inputs import Inputs
from scripflow.sources.tables import Table, publish

ALERT_FOLDER = "alerts.json"


def pivot_breakout_alerts(
    inputs: Inputs,
    output: str,
    passphrase: str,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Find intraday breakouts through the previous day's pivot levels.

    Writes `alerts.json`, with each alert timestamped at bar close, and returns the signals.
    """
    bars = clean_bars(inputs.table("intraday_bars"), INTRADAY_AXIS)
    signals = materialize(
        with_pivot_signals(bars, settings)
        .filter("action IS NOT NULL")
        .selectExpr("symbol", "ts", "action", "close_price AS price")
        .withColumn("body", alerts.pivot_alert_body(passphrase, settings.quantity))
    )
    messages = alerts.add_alert_envelope(
        signals, F.col("ts") + minutes_interval(BAR_MINUTES)
    )
    Table(inputs.spark, f"{output}/{ALERT_FOLDER}", file_format="json").replace(
        messages
    )
    return signals


def trend_following_alerts(
    inputs: Inputs,
    output: str,
    passphrase: str,
    settings: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Run the trend strategy on daily bars in the configured mode.

    Writes `alerts.json`, with each alert timestamped at market close, and returns the entries and
    exits.
    """
    events = trend_following_events(
        clean_bars(inputs.table("daily_bars"), DAILY_AXIS), settings
    )
    body = alerts.trend_alert_body(passphrase, from_ticker("ticker"))
    signals = materialize(events.withColumn("body", body))
    midnight = F.col("trade_date").cast("timestamp_ntz")
    messages = alerts.add_alert_envelope(
        signals, midnight + minutes_interval(minutes_since_midnight(MARKET_CLOSE))
    )
    Table(inputs.spark, f"{output}/{ALERT_FOLDER}", file_format="json").replace(
        messages
    )
    return signals


def trend_strategy_backtest(
    inputs: Inputs, output: str, settings: TrendSettings = EITHER_TRIGGER_SETTINGS
) -> DataFrame:
    """Backtest the trend strategy with one account per ticker and entry type.

    Writes `trades` and `accounts` (totals per account). Returns `trades`.
    """
    trades = backtest(clean_bars(inputs.table("daily_bars"), DAILY_AXIS), settings)
    trades = publish(output, {"trades": trades})["trades"]
    publish(
        output,
        {"accounts": account_summary(trades, inputs.table("daily_bars"), settings)},
    )
    return trades


def pivot_strategy_backtest(
    inputs: Inputs, output: str, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Backtest the pivot-breakout strategy, exiting each trade on a target, stop or reversal.

    Writes `trades` and `accounts` (totals per symbol). Returns `trades`.
    """
    bars = inputs.table("intraday_bars")
    trades = bracket_trades.backtest(clean_bars(bars, INTRADAY_AXIS), settings)
    trades = publish(output, {"trades": trades})["trades"]
    publish(
        output, {"accounts": bracket_trades.summarize_accounts(trades, bars, settings)}
    )
    return trades
