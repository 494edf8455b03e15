"""Scan steps that incrementally aggregate intraday bars into days and weeks.

The steps read only each day's highs, lows and closes, so they give the same results on the output
of `aggregate_day_segments` (at most three bars a day) as on the full series.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.symbols import to_ticker
from scripflow.functions.times import minutes_interval, minutes_since_midnight
from scripflow.operators.bars import (
    BAR_MINUTES,
    DAILY_TREND_LENGTH,
    MARKET_CLOSE,
    WEEKLY_TREND_LENGTH,
    clean_bars,
)
from scripflow.operators.indicators import FIRST_SATURDAY, RANGE_INPUTS
from scripflow.operators.series import DAILY_AXIS, Arrays, ScanState, ScanStep
from scripflow.operators.signals import pivot_levels

# Start time, in minutes since midnight, of the bar that ends at market close.
CLOSING_BAR_MINUTE = minutes_since_midnight(MARKET_CLOSE) - BAR_MINUTES


def day_segment() -> Column:
    """Return a struct of a bar's date and whether it is before, at or after the closing bar."""
    day, ts = F.col("ts").cast("date"), F.col("ts")
    return F.struct(
        day, ts >= _closing_bar_timestamp(day), ts > _closing_bar_timestamp(day)
    ).alias("day_part")


def aggregate_day_segments(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and `day_segment`, using the last bar's timestamp."""
    return bars.groupBy("symbol", day_segment()).agg(
        F.max("ts").alias("ts"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "ts").alias("close_price"),
    )


def stored_closes(daily_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each symbol's stored daily closes before its `first_day`, as intraday closing bars."""
    symbol_bars = daily_bars.join(
        symbols.withColumn("ticker", to_ticker("symbol")), "ticker"
    )
    history = clean_bars(symbol_bars.filter("trade_date < first_day"), DAILY_AXIS)
    return history.select(
        "symbol", _closing_bar_timestamp(F.col("trade_date")).alias("ts"), "close_price"
    )


def advancing_trends() -> ScanStep:
    """Build a step that adds the EMAs of the last completed day and week as of each bar's close.

    A day's close is that of its last bar ending at or before market close. A day completes at
    market close and a week at Friday's market close, whether or not a bar ends at that time.
    """

    def compute_trends(bars: Arrays, state: ScanState) -> Arrays:
        closing_offset = np.timedelta64(CLOSING_BAR_MINUTE, "m")
        dates = bars["ts"].astype("datetime64[D]")
        as_of_days = (
            (bars["ts"] - closing_offset).astype("datetime64[D]").astype(np.int64)
        )
        ends_by_close = bars["ts"] <= dates + closing_offset
        days = dates[ends_by_close].astype(np.int64)
        closes = bars["close_price"][ends_by_close]
        fridays = days + (FIRST_SATURDAY - 1 - days) % 7
        daily = _last_closed_period_ema(
            state, "daily_ema", DAILY_TREND_LENGTH, days, closes, as_of_days
        )
        weekly = _last_closed_period_ema(
            state, "weekly_ema", WEEKLY_TREND_LENGTH, fridays, closes, as_of_days
        )
        return dict(
            zip(("day_used", "daily_ema", "week_used", "weekly_ema"), (*daily, *weekly))
        )

    output_schema = "day_used date, daily_ema double, week_used date, weekly_ema double"
    return ScanStep(("ts", "close_price"), output_schema, compute_trends, by_day=True)


def previous_day_levels_step() -> ScanStep:
    """Build a step that adds the previous day's pivot levels.

    The state holds the last two days, each aggregated to one bar.
    """

    def compute_levels(bars: Arrays, state: ScanState) -> Arrays:
        dates = bars["ts"].astype("datetime64[D]").astype(float)
        new_bars = np.column_stack([dates, *(bars[name] for name in RANGE_INPUTS)])
        saved_days = np.reshape(state.get("pivot.days", [math.nan] * 8), (2, 4))
        day, high, low, close = np.vstack([saved_days, new_bars]).T
        is_day_start = np.concatenate([[True], day[1:] != day[:-1]])
        first_idx = np.flatnonzero(is_day_start)
        last_idx = np.append(first_idx[1:], len(day)) - 1
        highs = np.maximum.reduceat(high, first_idx)
        lows = np.minimum.reduceat(low, first_idx)
        daily_bars = np.column_stack([day[first_idx], highs, lows, close[last_idx]])
        state["pivot.days"] = daily_bars[-2:].ravel().tolist()
        return pivot_levels(*daily_bars[np.cumsum(is_day_start)[2:] - 2].T[1:])

    return ScanStep(
        ("ts", *RANGE_INPUTS),
        "resistance double, support double",
        compute_levels,
        by_day=True,
    )


def _closing_bar_timestamp(day: Column) -> Column:
    return day.cast("timestamp_ntz") + minutes_interval(CLOSING_BAR_MINUTE)


def _last_closed_period_ema(
    state: ScanState,
    name: str,
    length: int,
    period_ends: np.ndarray,
    closes: np.ndarray,
    as_of_days: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end date and EMA of the last period completed by each of `as_of_days`.

    `period_ends` holds the last day of the period that each of the `closes` belongs to.
    """
    last_end, last_ema, *open_period = state.get(
        f"{name}.periods", (math.nan, math.nan)
    )
    period_ends = np.append(open_period[:1], period_ends)
    closes = np.append(open_period[1:], closes)
    is_last_in_period = np.diff(period_ends, append=math.inf) > 0
    period_ends = period_ends[is_last_in_period]
    closes = closes[is_last_in_period]
    closed_counts = np.searchsorted(period_ends, as_of_days, "right")
    num_closed = closed_counts[-1]
    last_end = np.append(last_end, period_ends[:num_closed])
    emas = np.append(
        last_ema, state.smooth(name, closes[:num_closed], length, 2 / (length + 1))
    )
    state[f"{name}.periods"] = [
        last_end[-1],
        emas[-1],
        *period_ends[num_closed:],
        *closes[num_closed:],
    ]
    return last_end[closed_counts].astype("datetime64[D]"), emas[closed_counts]
