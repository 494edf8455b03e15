"""Technical indicators.

Fixed-lookback indicators use Spark window functions. Recursive ones are `ScanStep`s, shared by
batch scans and streaming. RSI, ATR and ADX follow J. W. Wilder, New Concepts in Technical Trading
Systems (1978); the vortex indicator follows Botes and Siepman, The Vortex Indicator (2010).
"""

from __future__ import annotations

from typing import TypeVar

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.numbers import TOLERANCE
from scripflow.operators.series import Arrays, SeriesAxis, ScanState, ScanStep

WILDER_LENGTH = 14
RANGE_INPUTS = ("high_price", "low_price", "close_price")
# Unix epoch day 2 is a Saturday, the first day of a trading week.
FIRST_SATURDAY = 2

Values = TypeVar("Values", Column, np.ndarray)


def crosses_over(diff: Values, prev_diff: Values, tolerance: float = 0.0) -> Values:
    """Return whether the difference between two lines moved above `tolerance` on this bar."""
    return (diff > tolerance) & (prev_diff <= tolerance)


def crossing(diff: Column, axis: SeriesAxis, tolerance: float = 0.0) -> Column:
    """Apply `crosses_over` along a series, returning false where either line is NULL."""
    return F.coalesce(crosses_over(diff, axis.previous(diff), tolerance), F.lit(False))


def with_channels(
    bars: DataFrame,
    axis: SeriesAxis,
    breakout_length: int = 55,
    breakdown_length: int = 20,
    exit_length: int = 20,
) -> DataFrame:
    """Add Donchian channels over the preceding bars, and flags for the close crossing each band."""
    channels_df = bars.withColumns(
        {
            "entry_high": axis.rolling(F.max, "high_price", breakout_length, lag=1),
            "entry_low": axis.rolling(F.min, "low_price", breakdown_length, lag=1),
            "exit_high": axis.rolling(F.max, "high_price", exit_length, lag=1),
            "exit_low": axis.rolling(F.min, "low_price", exit_length, lag=1),
        }
    )
    return channels_df.withColumns(
        {
            "breakout_up": crossing(F.expr("close_price - entry_high"), axis),
            "breakout_down": crossing(F.expr("entry_low - close_price"), axis),
            "exit_up": crossing(F.expr("close_price - exit_high"), axis),
            "exit_down": crossing(F.expr("exit_low - close_price"), axis),
        }
    )


def with_vortex(
    bars: DataFrame, axis: SeriesAxis, length: int = WILDER_LENGTH
) -> DataFrame:
    """Add the `vi_plus` and `vi_minus` lines and the crossover flags `cross_up` and `cross_down`."""
    high = F.col("high_price")
    low = F.col("low_price")
    prev_close = axis.previous("close_price")
    temp_cols = {
        "_rise": F.abs(high - axis.previous(low)),
        "_fall": F.abs(low - axis.previous(high)),
        "_range": F.greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        ),
    }
    plus_vm_sum, minus_vm_sum, tr_sum = (
        axis.rolling(F.sum, name, length) for name in temp_cols
    )
    vortex_df = bars.withColumns(temp_cols).withColumns(
        {
            "vi_plus": F.try_divide(plus_vm_sum, tr_sum),
            "vi_minus": F.try_divide(minus_vm_sum, tr_sum),
        }
    )
    return vortex_df.drop(*temp_cols).withColumns(
        {
            "cross_up": crossing(F.expr("vi_plus - vi_minus"), axis, TOLERANCE),
            "cross_down": crossing(F.expr("vi_minus - vi_plus"), axis, TOLERANCE),
        }
    )


def ema(length: int, output_col: str) -> ScanStep:
    """Build a step that computes the exponential moving average (EMA) of the close."""
    alpha = 2 / (length + 1)

    def compute(bars: Arrays, state: ScanState) -> Arrays:
        return {
            output_col: state.smooth(output_col, bars["close_price"], length, alpha)
        }

    return ScanStep(("close_price",), f"{output_col} double", compute)


def weekly_ema(length: int, output_col: str) -> ScanStep:
    """Build a step over daily bars that computes the EMA of weekly closes as of each `trade_date`.

    A weekly close becomes available on Friday or, if the week ends early, on the next bar.
    """

    def compute(bars: Arrays, state: ScanState) -> Arrays:
        epoch_days = bars["trade_date"].astype("datetime64[D]").astype(np.int64)
        week, weekday = np.divmod(epoch_days - FIRST_SATURDAY, 7)
        friday_close = np.where(weekday == 6, bars["close_price"], np.nan)
        midweek_close = np.where(weekday < 6, bars["close_price"], np.nan)
        pending_close = state.previous(f"{output_col}.close", midweek_close)
        short_week_close = np.where(
            state.previous(f"{output_col}.week", week) < week, pending_close, np.nan
        )
        weekly_closes = np.column_stack([short_week_close, friday_close]).ravel()
        return {
            output_col: state.smooth(
                output_col, weekly_closes, length, 2 / (length + 1)
            )[1::2]
        }

    return ScanStep(("trade_date", "close_price"), f"{output_col} double", compute)


def rsi(length: int = WILDER_LENGTH, source: str = "close_price") -> ScanStep:
    """Build a step that computes the relative strength index, skipping missing `source` values."""

    def compute(bars: Arrays, state: ScanState) -> Arrays:
        is_valid = ~np.isnan(bars[source])
        change = bars[source][is_valid] - state.previous(
            "rsi.close", bars[source][is_valid]
        )
        avg_gain = state.smooth("rsi.gain", np.maximum(change, 0), length, 1 / length)
        avg_loss = state.smooth("rsi.loss", np.maximum(-change, 0), length, 1 / length)
        rsi_values = np.full(len(is_valid), np.nan)
        rsi_values[is_valid] = 100 * (avg_gain / (avg_gain + avg_loss))
        return {"rsi": rsi_values}

    return ScanStep((source,), "rsi double", compute)


def true_range_atr(length: int = WILDER_LENGTH) -> ScanStep:
    """Build a step that computes the true range (high minus low on the first bar) and the ATR."""

    def compute(bars: Arrays, state: ScanState) -> Arrays:
        tr = true_range(bars, state.previous("atr.close", bars["close_price"]))
        tr = np.where(np.isnan(tr), bars["high_price"] - bars["low_price"], tr)
        return {"true_range": tr, "atr": state.smooth("atr", tr, length, 1 / length)}

    return ScanStep(RANGE_INPUTS, "true_range double, atr double", compute)


def dmi_adx(length: int = WILDER_LENGTH, adx_length: int = WILDER_LENGTH) -> ScanStep:
    """Build a step that computes +DI, -DI and the average directional index (ADX)."""

    def compute(bars: Arrays, state: ScanState) -> Arrays:
        up_move = bars["high_price"] - state.previous("dmi.high", bars["high_price"])
        down_move = state.previous("dmi.low", bars["low_price"]) - bars["low_price"]
        tr = true_range(bars, state.previous("dmi.close", bars["close_price"]))
        atr = state.smooth("dmi.range", tr, length, 1 / length)

        def compute_di(
            state_key: str, move: np.ndarray, opposite_move: np.ndarray
        ) -> np.ndarray:
            dm = move * ((move > opposite_move) & (move > 0))
            smoothed_dm = state.smooth(state_key, dm, length, 1 / length)
            return np.where(atr > 0, 100 * smoothed_dm / atr, np.nan)

        plus_di = compute_di("dmi.up", up_move, down_move)
        minus_di = compute_di("dmi.down", down_move, up_move)
        dx = np.where(
            plus_di + minus_di == 0,
            0,
            100 * np.abs(plus_di - minus_di) / (plus_di + minus_di),
        )
        adx = state.smooth("adx", dx, adx_length, 1 / adx_length)
        return {"plus_di": plus_di, "minus_di": minus_di, "adx": adx}

    return ScanStep(
        RANGE_INPUTS, "plus_di double, minus_di double, adx double", compute
    )


def channel_crossings_step(
    breakout_length: int, breakdown_length: int, exit_length: int
) -> ScanStep:
    """Build a step that computes the `with_channels` flags, for strategies that also stream."""
    band_specs = {
        "breakout_up": ("high_price", 1, breakout_length),
        "breakout_down": ("low_price", -1, breakdown_length),
        "exit_up": ("high_price", 1, exit_length),
        "exit_down": ("low_price", -1, exit_length),
    }

    def compute(bars: Arrays, state: ScanState) -> Arrays:
        flags = {}
        for name, (price_col, sign, length) in band_specs.items():
            prev_prices = state.extend(name, sign * bars[price_col], length)[:-1]
            diff = sign * bars["close_price"] - sliding_window_view(
                prev_prices, length
            ).max(axis=1)
            flags[name] = crosses_over(diff, state.previous(f"{name}.gap", diff))
        return flags

    return ScanStep(RANGE_INPUTS, boolean_schema(*band_specs), compute)


def vortex_crossings_step(length: int = WILDER_LENGTH) -> ScanStep:
    """Build a step that computes the `with_vortex` flags, for strategies that also stream."""

    def compute(bars: Arrays, state: ScanState) -> Arrays:
        def rolling_sum(state_key: str, values: np.ndarray) -> np.ndarray:
            return sliding_window_view(
                state.extend(state_key, values, length - 1), length
            ).sum(axis=1)

        prev_high, prev_low, prev_close = (
            state.previous(f"vortex.{name}", bars[name]) for name in RANGE_INPUTS
        )
        tr_sum = rolling_sum("vortex.range", true_range(bars, prev_close))
        plus_vm_sum = rolling_sum("vortex.rise", np.abs(bars["high_price"] - prev_low))
        minus_vm_sum = rolling_sum("vortex.fall", np.abs(bars["low_price"] - prev_high))
        diff = np.where(
            tr_sum > 0, plus_vm_sum / tr_sum - minus_vm_sum / tr_sum, np.nan
        )
        prev_diff = state.previous("vortex.gap", diff)
        return {
            "cross_up": crosses_over(diff, prev_diff, TOLERANCE),
            "cross_down": crosses_over(-diff, -prev_diff, TOLERANCE),
        }

    return ScanStep(RANGE_INPUTS, boolean_schema("cross_up", "cross_down"), compute)


def boolean_schema(*names: str) -> str:
    """Return the DDL schema string for a step that outputs the given Boolean columns."""
    return ", ".join(f"{name} boolean" for name in names)


def true_range(bars: Arrays, prev_close: np.ndarray) -> np.ndarray:
    """Return the high-low range extended to include the previous close, or NaN if it is missing."""
    high, low = bars["high_price"], bars["low_price"]
    return np.maximum.reduce(
        [high - low, np.abs(high - prev_close), np.abs(low - prev_close)]
    )
