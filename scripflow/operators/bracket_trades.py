"""Backtest the pivot-breakout strategy, which holds one bracketed position per symbol at a time.

Whether a signal is taken depends on how the previous trade ended, so a stateful scan tracks the
position and tags each bar with its open trade. The tagged bars are then aggregated into trades.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.functions.numbers import TOLERANCE
from scripflow.operators.bars import PRICE_COLUMNS, filter_valid_bars
from scripflow.operators.ranking import with_running_total
from scripflow.operators.series import (
    INTRADAY_AXIS,
    Arrays,
    ScanState,
    ScanStep,
    scan_in_chunks,
)
from scripflow.operators.signals import (
    PivotSettings,
    daily_pivot_levels,
    pivot_entry_steps,
    with_pivot_levels,
)
from scripflow.session import materialize

FLAT = (0.0, math.nan, math.nan)


def bracket_position_step(settings: PivotSettings) -> ScanStep:
    """Build a scan step that flags bars where a position is `held`, with its `side` and any exit.

    The `trade` id is the index of the entry bar. On a reversal, `reversed` holds the id of the
    trade that was closed.
    """

    def advance(bars: Arrays, state: ScanState) -> Arrays:
        side, entry_price, trade_id = state.get("bracket", FLAT)
        orders = np.nan_to_num(
            state.previous("bracket.order", 1.0 * bars["buy"] - bars["sell"])
        )
        trades, sides, reversals, exit_prices = np.full((4, len(orders)), math.nan)
        exit_reasons = np.full(len(orders), None)
        for start, end in pairwise(sorted({0, *np.flatnonzero(orders), len(orders)})):
            if orders[start] not in (0, side):
                reversals[start] = trade_id
                side = orders[start]
                trade_id = bars["position"][start]
                entry_price = bars["open_price"][start]
            if side:
                first_exit = _find_first_exit(
                    bars, slice(start, end), side, entry_price, settings
                )
                last_idx = start + first_exit[0] if first_exit else end - 1
                trades[start : last_idx + 1], sides[start : last_idx + 1] = (
                    trade_id,
                    side,
                )
                if first_exit:
                    _, exit_reasons[last_idx], exit_prices[last_idx] = first_exit
                    side, entry_price, trade_id = FLAT
        state["bracket"] = [side, entry_price, float(trade_id)]
        columns = {
            "trade": trades,
            "side": sides,
            "reversed": reversals,
            "held": ~np.isnan(trades),
        }
        return columns | {"exit_reason": exit_reasons, "exit_price": exit_prices}

    output_schema = "trade double, side double, reversed double, held boolean"
    output_schema += ", exit_reason string, exit_price double"
    return ScanStep((*PRICE_COLUMNS, "position"), output_schema, advance)


def backtest(bars: DataFrame, settings: PivotSettings = PivotSettings()) -> DataFrame:
    """Simulate trades on cleaned intraday bars, with `profit` and running `equity` per symbol.

    A signal for a side that is not already held enters at the next bar's open, first closing any
    opposite position at that price. Open trades are marked to market at the last close. Transaction
    costs are not modelled.
    """
    bars = materialize(bars)
    bars_with_levels = with_pivot_levels(bars, daily_pivot_levels(bars), settings)
    steps = [*pivot_entry_steps(settings), bracket_position_step(settings)]
    # A reversal bar belongs to two trades: the one it opens and the one it closes.
    unpivot = """stack(2, trade, side, nvl(exit_reason, 'open'), nvl(exit_price, close_price),
                        reversed, -side, 'reversal', open_price) AS (trade, sign, reason, price)"""
    trades = (
        scan_in_chunks(bars_with_levels, INTRADAY_AXIS, steps, "held")
        .selectExpr("symbol", "ts", "open_price", unpivot)
        .filter("trade IS NOT NULL")
        .groupBy("symbol", "trade", "sign")
        .agg(
            F.min("ts").alias("entry_ts"),
            F.min_by("open_price", "ts").alias("entry_price"),
            F.max(F.struct("ts", "reason", "price")).alias("last"),
        )
        .selectExpr(
            *("symbol", "trade", "entry_ts"),
            "IF(sign > 0, 'long', 'short') AS side",
            "entry_price",
            "IF(last.reason = 'open', NULL, last.ts) AS exit_ts",
            "last.price AS exit_price",
            "last.reason AS exit_reason",
            f"{settings.quantity:d} * sign * (last.price - entry_price) + 0 AS profit",
        )
    )
    cumulative = with_running_total(trades, ["symbol"], "trade", "profit")
    return cumulative.withColumn("equity", settings.equity + F.col("total")).drop(
        "trade", "total"
    )


def summarize_accounts(
    trades: DataFrame, bars: DataFrame, settings: PivotSettings
) -> DataFrame:
    """Return `trades`, `net_profit` and `final_equity` per symbol, including untraded symbols."""
    totals = trades.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        F.sum("profit").alias("net_profit"),
        F.max_by("equity", "entry_ts").alias("final_equity"),
    )
    defaults = {"trades": 0, "net_profit": 0.0, "final_equity": settings.equity}
    symbols = filter_valid_bars(bars).select("symbol").distinct()
    return symbols.join(totals, "symbol", "left").fillna(defaults)


def _find_first_exit(
    bars: Arrays, window: slice, side: float, entry: float, settings: PivotSettings
) -> tuple[int, str, float] | None:
    """Return the offset, reason and price of the first exit in `window`, or None if there is none.

    If the bar opens at or beyond the stop or target, the trade exits at the open. Otherwise the
    stop takes precedence when the bar hits both.
    """
    prev_close = bars["close_before"][window]
    stop = entry - side * settings.stop * prev_close
    target = entry + side * settings.target * prev_close
    adverse, favourable = (
        bars[name][window] for name in ("low_price", "high_price")[:: int(side)]
    )
    stop_hit = side * (adverse - stop) <= TOLERANCE
    exit_hit = stop_hit | (side * (target - favourable) <= TOLERANCE)
    if not exit_hit[idx := exit_hit.argmax()]:
        return None
    open_price = bars["open_price"][window][idx]
    if side * (open_price - stop[idx]) <= TOLERANCE:
        return idx, "stop", open_price
    if side * (target[idx] - open_price) <= TOLERANCE:
        return idx, "target", open_price
    return (idx, "stop", stop[idx]) if stop_hit[idx] else (idx, "target", target[idx])
