"""Derive positions, exits, trades and account summaries from the trend strategy's signals."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.operators.bars import filter_valid_bars
from scripflow.operators.series import (
    DAILY_AXIS,
    Arrays,
    SeriesAxis,
    ScanState,
    ScanStep,
    scan,
)
from scripflow.operators.signals import (
    MODES,
    TrendSettings,
    trend_entry_steps,
    position_size,
    with_time_gates,
)

ACCOUNT_AXIS = SeriesAxis(("ticker", "mode"), "entry_date")
INITIAL_SEARCH_BARS = 64
MAX_QUANTITY = np.iinfo(np.int64).max


def position_tracking_step(settings: TrendSettings) -> ScanStep:
    """Build a scan step that tracks the position side and labels each entry and exit.

    The stop price is fixed on the bar after the entry. Cash and fills are not modelled. The loop
    runs once per event and uses vectorized searches over the bars in between.
    """

    def iter_events(
        bars: Arrays, state: ScanState
    ) -> Iterator[tuple[int, str, str, float]]:
        side, stop_price = state.get("position", (0.0, math.nan))
        close = bars["close_price"]
        num_bars = len(bars["close_price"])
        idx = 0
        flag_cols = ("signals", "buy", "sell", "exit_up", "exit_down", "day_is_over")
        next_flag_idx = {name: _next_true_index(bars[name]) for name in flag_cols}
        next_atr_idx = _next_true_index(~np.isnan(bars["atr"]))
        while idx < num_bars:
            entry_idx = next_flag_idx[
                "signals" if not side else "sell" if side > 0 else "buy"
            ][idx]
            if side:
                channel_exit_idx = next_flag_idx[
                    "exit_down" if side > 0 else "exit_up"
                ][idx]
                exit_idx = min(channel_exit_idx, next_flag_idx["day_is_over"][idx])
                search_end = min(entry_idx, exit_idx + 1)
                if math.isnan(stop_price) and (idx := next_atr_idx[idx]) < search_end:
                    stop_price = float(
                        close[idx] - side * settings.stop_atrs * bars["atr"][idx]
                    )
                adverse_prices = bars["low_price" if side > 0 else "high_price"]
                stop_idx = idx + _find_first_stop_hit(
                    adverse_prices[idx:search_end], side, stop_price
                )
                exit_action = "close_long" if side > 0 else "close_short"
                if stop_idx < search_end or exit_idx < entry_idx:
                    if stop_idx < search_end:
                        yield (exit_idx := stop_idx), exit_action, "stop", stop_price
                    elif exit_idx == channel_exit_idx:
                        yield exit_idx, exit_action, "channel", close[exit_idx]
                    else:
                        yield exit_idx, "close_all", "end_of_day", close[exit_idx]
                    side, idx = 0.0, exit_idx + 1
                    continue
            if entry_idx < num_bars:
                side = 1.0 if bars["buy"][entry_idx] else -1.0
                stop_price = math.nan
                yield entry_idx, "buy" if side > 0 else "sell", "entry", close[
                    entry_idx
                ]
            idx = entry_idx + 1
        state["position"] = [side, stop_price if side else math.nan]

    def process_batch(bars: Arrays, state: ScanState) -> Arrays:
        num_bars = len(bars["close_price"])
        action = np.full(num_bars, None)
        reason = np.full(num_bars, None)
        price = np.full(num_bars, np.nan)
        for idx, *event in iter_events(bars, state):
            action[idx], reason[idx], price[idx] = event
        return {
            "action": action,
            "reason": reason,
            "price": price,
            "acts": ~np.isnan(price),
        }

    input_cols = ("day_is_over", "high_price", "low_price", "close_price")
    return ScanStep(
        input_cols,
        "action string, reason string, price double, acts boolean",
        process_batch,
    )


def position_steps(settings: TrendSettings, daily: bool) -> list[ScanStep]:
    """Return the scan steps that find entries and exits in time-gated bars, flagged by `acts`."""
    return [*trend_entry_steps(settings, daily), position_tracking_step(settings)]


def event_quantity(settings: TrendSettings) -> Column:
    """Return the quantity of an entry or exit. Exits are sized from the exit bar."""
    return F.when(F.col("action") == "close_all", 0).otherwise(position_size(settings))


def trend_following_events(bars: DataFrame, settings: TrendSettings) -> DataFrame:
    """Return the strategy's entries and exits, with quantities, for cleaned daily bars."""
    event_cols = (
        "action",
        "reason",
        "price",
        event_quantity(settings).alias("quantity"),
    )
    return _scan_daily_events(bars, settings).select(
        "ticker", "trade_date", *event_cols
    )


def backtest(bars: DataFrame, settings: TrendSettings) -> DataFrame:
    """Simulate trades on cleaned daily bars, with one account per ticker and entry `mode`.

    Entries and exits fill at the bar's close, with no transaction costs. Each trade risks a fraction
    of the account's equity after all prior trades. Open trades are marked to the last close.
    """
    events = reduce(
        DataFrame.union,
        (
            _scan_daily_events(bars, replace(settings, mode=mode)).select(
                "ticker",
                F.lit(mode).alias("mode"),
                F.col("trade_date").alias("entry_date"),
                *("action", "reason", "close_price", "atr"),
            )
            for mode in MODES[settings.mode]
        ),
    )
    last_closes = bars.groupBy("ticker").agg(
        F.max_by("close_price", "trade_date").alias("last_close")
    )
    next_event = F.lead(F.struct("entry_date", "close_price", "reason")).over(
        ACCOUNT_AXIS.window
    )
    trades = (
        ACCOUNT_AXIS.gather(events.join(last_closes, "ticker"))
        .withColumn("next", next_event)
        .filter("reason = 'entry'")
        .selectExpr(
            *("ticker", "mode", "entry_date", "atr"),
            "IF(action = 'buy', 'long', 'short') AS side",
            "close_price AS entry_price",
            "next.entry_date AS exit_date",
            "nvl(next.close_price, last_close) AS exit_price",
            "nvl(replace(next.reason, 'entry', 'reversal'), 'open') AS exit_reason",
        )
    )
    return scan(trades, ACCOUNT_AXIS, [_account_equity_step(settings)]).select(
        *("ticker", "mode", "entry_date", "side", "entry_price", "quantity"),
        *("exit_date", "exit_price", "exit_reason", "profit", "equity"),
    )


def account_summary(
    trades: DataFrame, bars: DataFrame, settings: TrendSettings
) -> DataFrame:
    """Aggregate `trades`, `net_profit` and `final_equity` per account, even if it never traded."""
    tickers = filter_valid_bars(bars).select("ticker").distinct()
    accounts = tickers.withColumn("mode", F.explode(F.lit(list(MODES[settings.mode]))))
    totals = trades.groupBy(*ACCOUNT_AXIS.keys).agg(
        F.count("*").alias("trades"),
        F.sum("profit").alias("net_profit"),
        F.max_by("equity", "entry_date").alias("final_equity"),
    )
    defaults = {"trades": 0, "net_profit": 0.0, "final_equity": settings.equity}
    return accounts.join(totals, list(ACCOUNT_AXIS.keys), "left").fillna(defaults)


def _scan_daily_events(bars: DataFrame, settings: TrendSettings) -> DataFrame:
    gated_bars = with_time_gates(bars, DAILY_AXIS, settings)
    return scan(gated_bars, DAILY_AXIS, position_steps(settings, daily=True), "acts")


def _account_equity_step(settings: TrendSettings) -> ScanStep:
    """Build a scan step that computes each trade's quantity, profit and running equity.

    This is sequential: rounding to whole shares makes each quantity depend on all prior profits.
    """

    def process_batch(trades: Arrays, state: ScanState) -> Arrays:
        (equity,) = state.get("account", [settings.equity])
        price_changes = trades["exit_price"] - trades["entry_price"]
        unit_pnls = np.where(trades["side"] == "long", price_changes, -price_changes)
        results = []
        for unit_pnl, stop_distance in zip(
            unit_pnls.tolist(), (settings.stop_atrs * trades["atr"]).tolist()
        ):
            shares = equity * settings.risk / stop_distance if stop_distance > 0 else 1
            quantity = math.floor(min(max(0, shares), MAX_QUANTITY))
            profit = quantity * unit_pnl + 0.0
            equity += profit
            results.append((quantity, profit, equity))
        state["account"] = [equity]
        return dict(zip(("quantity", "profit", "equity"), map(np.array, zip(*results))))

    input_cols = ("side", "entry_price", "exit_price", "atr")
    return ScanStep(
        input_cols, "quantity bigint, profit double, equity double", process_batch
    )


def _next_true_index(flags: np.ndarray) -> np.ndarray:
    """Return the index of the first true flag at or after each position, or `len(flags)` if none."""
    indices = np.where(flags, np.arange(len(flags)), len(flags))
    return np.minimum.accumulate(indices[::-1])[::-1]


def _find_first_stop_hit(prices: np.ndarray, side: float, stop_price: float) -> int:
    """Return the index of the first price at or beyond the stop, or `len(prices)` if none.

    The search proceeds in chunks that double in size.
    """
    start, chunk_size = 0, INITIAL_SEARCH_BARS
    while start < len(prices):
        is_hit = side * prices[start : start + chunk_size] <= side * stop_price
        if is_hit.any():
            return start + int(is_hit.argmax())
        start = start + chunk_size
        chunk_size = 2 * chunk_size
    return len(prices)
