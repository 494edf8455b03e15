"""Trading strategies for streams of bars.

Batches must arrive in event-time order, but rows within a batch may be unordered or duplicated.
Unusable bars are written to `skipped_bars` as 'invalid_price', or as 'not_newer' if they are late
or redelivered and their series has already advanced past them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.times import minutes_interval
from scripflow.operators import alerts, indicators, positions, signals
from scripflow.operators.bars import BAR_MINUTES
from scripflow.operators.series import (
    DAILY_AXIS,
    INTRADAY_AXIS,
    Arrays,
    ScanState,
    ScanStep,
    run_steps,
)
from scripflow.operators.signals import PivotSettings, TrendSettings
from scripflow.operators.trading_days import advancing_trends, previous_day_levels_step
from scripflow.streaming.state import StatefulScan

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Strategy:
    """A pipeline that applies `gates`, `scan` and `finish` to bars. Output is unique by `key`.

    If `advancing_trends` is set, the trends are initialized from the stored daily bars.
    """

    gates: Transform
    scan: StatefulScan
    finish: Transform
    key: tuple[str, ...] = ("alert_id",)
    advancing_trends: bool = False


def build_trend_entry_strategy(settings: TrendSettings) -> Strategy:
    """Build a strategy that emits entry signals from daily bars."""
    return Strategy(
        partial(signals.with_time_gates, axis=DAILY_AXIS, settings=settings),
        StatefulScan(
            DAILY_AXIS, signals.trend_entry_steps(settings, daily=True), "signals"
        ),
        partial(signals.sized_entries, axis=DAILY_AXIS, settings=settings),
        key=("ticker", "trade_date", "mode"),
    )


def trend_filters(settings: TrendSettings) -> Strategy:
    """Build a strategy that emits daily and weekly EMAs and long/short flags per intraday bar."""

    def add_filter_flags(bars: DataFrame) -> DataFrame:
        flags = signals.trend_filter_rule(bars, settings)
        return (
            bars.withColumns(flags)
            .fillna(False, list(flags))
            .selectExpr(
                *("symbol", "ts", "day_used", "daily_ema AS daily_ema_50"),
                *("week_used", "weekly_ema AS weekly_ema_200", *flags),
            )
        )

    scan = StatefulScan(
        INTRADAY_AXIS, [advancing_trends(), indicators.dmi_adx(), indicators.rsi()]
    )
    return Strategy(
        lambda bars: bars,
        scan,
        add_filter_flags,
        ("symbol", "ts"),
        advancing_trends=True,
    )


def build_trend_alert_strategy(settings: TrendSettings, passphrase: str) -> Strategy:
    """Build a strategy that emits intraday trend entries and exits as alerts for the order job.

    Each alert is timestamped at its bar's end and includes `symbol`, `bar_start` and trade columns.
    """
    trend_steps = [advancing_trends()] if settings.advance_trends else []
    return Strategy(
        partial(signals.with_time_gates, axis=INTRADAY_AXIS, settings=settings),
        StatefulScan(
            INTRADAY_AXIS,
            [*trend_steps, *positions.position_steps(settings, daily=False)],
            "acts",
        ),
        lambda signal_bars: _build_trend_alerts(signal_bars, settings, passphrase),
        advancing_trends=settings.advance_trends,
    )


def build_pivot_alert_strategy(settings: PivotSettings, passphrase: str) -> Strategy:
    """Build a strategy that emits intraday pivot breakouts in the same format as trend alerts."""
    steps = [previous_day_levels_step(), *signals.pivot_entry_steps(settings)]
    return Strategy(
        partial(signals.with_session, settings=settings),
        StatefulScan(INTRADAY_AXIS, steps, "signals"),
        lambda signal_bars: _build_pivot_alerts(signal_bars, settings, passphrase),
    )


def build_session_alert_strategy(
    pivot: PivotSettings, trend: TrendSettings, passphrase: str
) -> Strategy:
    """Build a strategy that emits both pivot and trend alerts from a single scan.

    Each alert includes its `strategy` name and the daily and weekly EMAs.
    """
    pivot_steps = signals.pivot_entry_steps(pivot)

    def detect_breakouts(bars: Arrays, state: ScanState) -> Arrays:
        pivot_outputs = run_steps(pivot_steps, bars, state)
        has_signal = pivot_outputs["signals"] | bars["acts"]
        return {
            "pivot_buy": pivot_outputs["buy"],
            "pivot_sell": pivot_outputs["sell"],
            "either": has_signal,
        }

    def add_time_filters(bars: DataFrame) -> DataFrame:
        return signals.with_session(
            signals.with_time_gates(bars, INTRADAY_AXIS, trend), pivot
        )

    def build_alerts(signal_bars: DataFrame) -> DataFrame:
        def extra_cols(strategy: str) -> list[Column | str]:
            return [F.lit(strategy).alias("strategy"), "daily_ema", "weekly_ema"]

        pivot_bars = signal_bars.withColumns(
            {"buy": F.col("pivot_buy"), "sell": F.col("pivot_sell")}
        )
        pivot_alerts = _build_pivot_alerts(
            pivot_bars.filter("buy OR sell"), pivot, passphrase, *extra_cols("pivot")
        )
        trend_alerts = _build_trend_alerts(
            signal_bars.filter("acts"), trend, passphrase, *extra_cols("trend")
        )
        return pivot_alerts.unionByName(trend_alerts)

    input_cols = tuple(name for step in pivot_steps for name in step.inputs)
    steps = [
        *(advancing_trends(), previous_day_levels_step()),
        *positions.position_steps(trend, daily=False),
        ScanStep(
            input_cols,
            indicators.boolean_schema("pivot_buy", "pivot_sell", "either"),
            detect_breakouts,
        ),
    ]
    return Strategy(
        add_time_filters,
        StatefulScan(INTRADAY_AXIS, steps, "either"),
        build_alerts,
        advancing_trends=True,
    )


def _build_trend_alerts(
    signal_bars: DataFrame,
    settings: TrendSettings,
    passphrase: str,
    *extra_cols: Column | str,
) -> DataFrame:
    sized = signal_bars.withColumn("quantity", positions.event_quantity(settings))
    return _wrap_in_envelope(
        sized, alerts.trend_alert_body(passphrase, F.col("symbol")), *extra_cols
    )


def _build_pivot_alerts(
    signal_bars: DataFrame,
    settings: PivotSettings,
    passphrase: str,
    *extra_cols: Column | str,
) -> DataFrame:
    trade_cols = {
        "action": signals.entry_action(signal_bars),
        "reason": F.lit("entry"),
        "price": F.col("close_price"),
        "quantity": F.lit(settings.quantity).cast("bigint"),
    }
    body = alerts.pivot_alert_body(passphrase, settings.quantity)
    return _wrap_in_envelope(signal_bars.withColumns(trade_cols), body, *extra_cols)


def _wrap_in_envelope(
    events: DataFrame, body: Column, *extra_cols: Column | str
) -> DataFrame:
    with_body = events.withColumnRenamed("ts", "bar_start").withColumn("body", body)
    trade_cols = ("symbol", "bar_start", "action", "reason", "price", "quantity")
    return alerts.add_alert_envelope(
        with_body,
        F.col("bar_start") + minutes_interval(BAR_MINUTES),
        *trade_cols,
        *extra_cols,
    )
