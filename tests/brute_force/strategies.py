"""Bar-by-bar reference implementations of the pivot and trend strategies."""

from __future__ import annotations

import math
from datetime import time
from itertools import pairwise
from statistics import fmean

from tests.brute_force.orders import is_valid_price
from tests.support import group_rows

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
EPSILON = 1e-9


def group_bar_series(
    rows: list[dict], key_col: str = "symbol", order_col: str = "ts"
) -> list[list[dict]]:
    """Return one time-ordered series per key, dropping duplicates and bars with invalid prices."""
    valid_bars = {
        (r[key_col], r[order_col]): r
        for r in rows
        if all(is_valid_price(r[name]) for name in PRICE_COLUMNS)
    }
    return list(
        group_rows(
            (valid_bars[bar_key] for bar_key in sorted(valid_bars)), key_col
        ).values()
    )


def exponential_smoothing(
    values: list[float], period: int, alpha: float
) -> list[float]:
    observed, ema, smoothed = [], math.nan, []
    for value in values:
        if not math.isnan(value):
            observed.append(value)
            ema = (
                fmean(observed)
                if len(observed) == period
                else ema + alpha * (value - ema)
            )
        smoothed.append(ema)
    return smoothed


def pivot_signals(bars: list[dict]) -> list[tuple[int, str]]:
    """Return the bar index and action of each pivot breakout."""
    bars_by_day = group_rows((bar | {"day": bar["ts"].date()} for bar in bars), "day")
    levels = {}
    for prev_day, day in pairwise(bars_by_day):
        high = max(bar["high_price"] for bar in bars_by_day[prev_day])
        low = min(bar["low_price"] for bar in bars_by_day[prev_day])
        pivot = (high + low + bars_by_day[prev_day][-1]["close_price"]) / 3
        levels[day] = {"buy": 2 * pivot - low, "sell": 2 * pivot - high}
    closes = [bar["close_price"] for bar in bars]
    ema = exponential_smoothing(closes, 50, 2 / 51)
    signals = []
    for action, sign in (("buy", 1), ("sell", -1)):
        thresholds = [
            levels.get(bar["ts"].date(), {}).get(action, math.nan) for bar in bars
        ]
        distances = [
            sign * (close - threshold) for close, threshold in zip(closes, thresholds)
        ]
        for i in range(1, len(bars)):
            crossed = (
                distances[i] > EPSILON >= distances[i - 1]
                and sign * (closes[i] - ema[i]) > EPSILON
            )
            if crossed and time(9, 15) <= bars[i]["ts"].time() < time(15):
                signals.append((i, action))
    return signals


def bracket_exit(bars: list[dict], signal_index: int, action: str) -> dict:
    row = {
        "symbol": bars[signal_index]["symbol"],
        "ts": bars[signal_index]["ts"],
        "action": action,
    }
    row |= dict.fromkeys(("entry_price", "exit_ts", "exit_level", "bars_held"))
    if signal_index + 1 == len(bars):
        return row | {"outcome": "unfilled"}
    entry_price = bars[signal_index + 1]["open_price"]
    sign = 1 if action == "buy" else -1
    row["entry_price"] = entry_price
    for bars_held, (prev_bar, bar) in enumerate(pairwise(bars[signal_index:]), start=1):
        for outcome, offset_ratio in (
            ("stop", -0.0075 * sign),
            ("target", 0.015 * sign),
        ):
            level = entry_price + offset_ratio * prev_bar["close_price"]
            if (
                bar["high_price"] >= level - EPSILON
                if offset_ratio > 0
                else bar["low_price"] <= level + EPSILON
            ):
                exit_fields = {
                    "exit_ts": bar["ts"],
                    "exit_level": level,
                    "bars_held": bars_held,
                }
                return row | exit_fields | {"outcome": outcome}
    return row | {"outcome": "open"}


def bracket_trades(bars: list[dict]) -> list[dict]:
    """Build the pivot strategy's trades from each signal's independently computed exit."""
    trades = []
    prev_bar_and_open = {
        bar["ts"]: (prev_bar, bar["open_price"]) for prev_bar, bar in pairwise(bars)
    }
    for i, action in sorted(pivot_signals(bars[:-1])):
        side, sign = ("long", 1) if action == "buy" else ("short", -1)
        bracket = bracket_exit(bars, i, action)
        entry_ts = bars[i + 1]["ts"]
        entry_price = bracket["entry_price"]
        reason = bracket["outcome"]
        exit_price = bracket["exit_level"]
        if trades and (trades[-1]["exit_ts"] or entry_ts) >= entry_ts:
            if trades[-1]["side"] == side:
                continue
            trades[-1] |= {
                "exit_ts": entry_ts,
                "exit_price": entry_price,
                "exit_reason": "reversal",
            }
        if reason == "open":
            exit_price = bars[-1]["close_price"]
        else:
            prev_bar, open_price = prev_bar_and_open[bracket["exit_ts"]]
            gain = sign * (open_price - entry_price)
            prev_close = prev_bar["close_price"]
            if not -0.0075 * prev_close + EPSILON < gain < 0.015 * prev_close - EPSILON:
                reason = "target" if gain > 0 else "stop"
                exit_price = open_price
        trades.append(
            {
                "symbol": bracket["symbol"],
                "entry_ts": entry_ts,
                "side": side,
                "entry_price": entry_price,
            }
            | {
                "exit_ts": bracket["exit_ts"],
                "exit_price": exit_price,
                "exit_reason": reason,
            }
        )
    equity = 100_000
    for trade in trades:
        shares = 50 if trade["side"] == "long" else -50
        trade["profit"] = shares * (trade["exit_price"] - trade["entry_price"])
        trade["equity"] = equity = equity + trade["profit"]
    return trades


def with_trend_readings(bars: list[dict]) -> list[dict]:
    """Add `atr`, the ADX and RSI filters, channel breakouts and vortex crossovers to each bar."""
    high, low, close = ([bar[name] for bar in bars] for name in PRICE_COLUMNS[1:])
    indices = range(1, len(bars))

    def wilder_smooth(values) -> list[float]:
        return exponential_smoothing([math.nan, *values], 14, 1 / 14)

    def to_percentages(
        numerators: list[float], denominators: list[float]
    ) -> list[float]:
        return [
            100 * num / denom if denom else math.nan
            for num, denom in zip(numerators, denominators)
        ]

    def detect_crossovers(diffs: list[float], threshold: float = 0.0) -> list[bool]:
        return [False, *(curr > threshold >= prev for prev, curr in pairwise(diffs))]

    def detect_breakouts(prices: list[float], period: int, sign: int) -> list[bool]:
        diffs = [
            min(sign * (close[i] - p) for p in prices[i - period : i])
            for i in indices[period - 1 :]
        ]
        return detect_crossovers([math.nan] * period + diffs)

    true_ranges = [
        max(high[i] - low[i], *(abs(p[i] - close[i - 1]) for p in (high, low)))
        for i in indices
    ]
    moves = [(high[i] - high[i - 1], low[i - 1] - low[i]) for i in indices]
    plus_di = to_percentages(
        wilder_smooth(up if up > max(down, 0) else 0 for up, down in moves),
        wilder_smooth(true_ranges),
    )
    minus_di = to_percentages(
        wilder_smooth(down if down > max(up, 0) else 0 for up, down in moves),
        wilder_smooth(true_ranges),
    )
    adx = exponential_smoothing(
        [100 * abs(p - m) / (p + m or 1) for p, m in zip(plus_di, minus_di)], 14, 1 / 14
    )
    changes = [curr - prev for prev, curr in pairwise(close)]
    rsi = to_percentages(
        wilder_smooth(max(change, 0) for change in changes),
        wilder_smooth(map(abs, changes)),
    )
    vortex_moves = [
        abs(high[i] - low[i - 1]) - abs(low[i] - high[i - 1]) for i in indices
    ]
    vortex = [math.nan] * 14
    vortex += [
        sum(vortex_moves[i - 14 : i]) / (sum(true_ranges[i - 14 : i]) or math.nan)
        for i in indices[13:]
    ]
    columns = {
        "atr": exponential_smoothing([high[0] - low[0], *true_ranges], 14, 1 / 14),
        "long_ok": [a > 20 + EPSILON and r > 50 + EPSILON for a, r in zip(adx, rsi)],
        "short_ok": [a > 20 + EPSILON and r < 50 - EPSILON for a, r in zip(adx, rsi)],
        "breakout_up": detect_breakouts(high, 55, 1),
        "breakout_down": detect_breakouts(low, 20, -1),
        "exit_up": detect_breakouts(high, 20, 1),
        "cross_up": detect_crossovers(vortex, EPSILON),
        "cross_down": detect_crossovers([-diff for diff in vortex], EPSILON),
    }
    return [
        bar | {name: values[i] for name, values in columns.items()}
        for i, bar in enumerate(bars)
    ]


def quantity(bar: dict) -> int:
    return math.floor(1000 / (2 * bar["atr"])) if bar["atr"] > 0 else 1


def position_alerts(
    bars: list[dict],
    key_cols: tuple[str, str],
    intraday: bool,
    trigger: str = "breakout",
) -> list[dict]:
    """Return entry and exit alerts for bars that already have trend indicators."""
    alerts, position, stop_price = [], None, None
    for bar in bars:
        bar_time = bar["ts"].time() if intraday else time.min
        close = bar["close_price"]
        if position and stop_price is None:
            stop_price = (
                close - 2 * bar["atr"] if position == "long" else close + 2 * bar["atr"]
            )
        before_cutoff = bar_time < time(15, 15)
        if (
            before_cutoff
            and bar["long_ok"]
            and bar[f"{trigger}_up"]
            and position != "long"
        ):
            event = ("buy", "entry", close)
            position = "long"
            stop_price = None
        elif (
            before_cutoff
            and bar["short_ok"]
            and bar[f"{trigger}_down"]
            and position != "short"
        ):
            event = ("sell", "entry", close)
            position = "short"
            stop_price = None
        elif not position:
            continue
        elif (
            bar["low_price"] <= stop_price
            if position == "long"
            else bar["high_price"] >= stop_price
        ):
            event = (f"close_{position}", "stop", stop_price)
            position = None
        elif bar["breakout_down" if position == "long" else "exit_up"]:
            event = (f"close_{position}", "channel", close)
            position = None
        elif time(15, 15) <= bar_time < time(16):
            event = ("close_all", "end_of_day", close)
            position = None
        else:
            continue
        order_size = 0 if event[0] == "close_all" else quantity(bar)
        values = (*(bar[name] for name in key_cols), *event, order_size)
        alerts.append(
            dict(zip((*key_cols, "action", "reason", "price", "quantity"), values))
        )
    return alerts


def apply_trend_filters(bar: dict, trend_emas: dict) -> dict:
    """Apply the weekly and daily EMA filters to an intraday bar's entry flags."""
    close = bar["close_price"]
    return bar | {
        "long_ok": bar["long_ok"]
        and close - (trend_emas["weekly_ema_200"] or math.nan) > EPSILON,
        "short_ok": bar["short_ok"]
        and (trend_emas["daily_ema_50"] or math.nan) - close > EPSILON,
    }


def simulate_trend_trades(bars: list[dict], mode: str) -> list[dict]:
    """Simulate one account's trades over daily bars that already have trend indicators."""
    bars_by_date = {bar["trade_date"]: bar for bar in bars}
    equity = 100_000
    trades = []
    trigger = {"breakout": "breakout", "vortex": "cross"}[mode]
    alerts = position_alerts(bars, ("ticker", "trade_date"), False, trigger)
    for alert, next_alert in pairwise(
        [*alerts, {"trade_date": None, "reason": "open"}]
    ):
        if alert["reason"] == "entry":
            shares = max(
                math.floor(
                    equity * 0.01 / (2 * bars_by_date[alert["trade_date"]]["atr"])
                ),
                0,
            )
            exit_price = bars_by_date.get(next_alert["trade_date"], bars[-1])[
                "close_price"
            ]
            profit = (
                shares
                * (exit_price - alert["price"])
                * (1 if alert["action"] == "buy" else -1)
            )
            equity += profit
            trades.append(
                {
                    "ticker": alert["ticker"],
                    "mode": mode,
                    "entry_date": alert["trade_date"],
                }
                | {
                    "side": "long" if alert["action"] == "buy" else "short",
                    "quantity": shares,
                }
                | {
                    "entry_price": alert["price"],
                    "exit_price": exit_price,
                    "profit": profit,
                }
                | {"exit_date": next_alert["trade_date"], "equity": equity}
                | {"exit_reason": next_alert["reason"].replace("entry", "reversal")}
            )
    return trades
