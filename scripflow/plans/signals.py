"""Queries for technical indicators and the trend and pivot strategy signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripflow.functions.numbers import is_price
from scripflow.jobs import alerts
from scripflow.operators import bars, exits, indicators, signals
from scripflow.operators.series import DAILY_AXIS, INTRADAY_AXIS, scan
from scripflow.operators.signals import EITHER_TRIGGER_SETTINGS
from scripflow.plans.orders import DEMO_PASSPHRASE
from scripflow.session import new_scratch_path
from scripflow.sources.inputs import Inputs

DAILY_KEY = ("ticker", "trade_date")


def ema_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's 50-day and 200-week exponential moving averages."""
    ema_steps = [
        indicators.ema(50, "ema_50"),
        indicators.weekly_ema(200, "weekly_ema_200"),
    ]
    return scan(
        _load_daily_bars(spark, folder).select(*DAILY_KEY, "close_price"),
        DAILY_AXIS,
        ema_steps,
    )


def wilder_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-day relative strength index over all bars with a valid close."""
    daily_df = (
        Inputs(spark, folder).table("daily_bars").select(*DAILY_KEY, "close_price")
    )
    closes_df = daily_df.filter(is_price("close_price")).dropDuplicates(list(DAILY_KEY))
    return scan(closes_df, DAILY_AXIS, [indicators.rsi()]).drop("close_price")


def true_range_atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's true range and 14-day average true range (ATR)."""
    atr_df = scan(
        _load_daily_bars(spark, folder), DAILY_AXIS, [indicators.true_range_atr()]
    )
    return atr_df.drop(*bars.PRICE_COLUMNS)


def dmi_adx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the directional indicators and ADX, which measure trend strength."""
    return scan(
        _load_daily_bars(spark, folder), DAILY_AXIS, [indicators.dmi_adx()]
    ).drop(*bars.PRICE_COLUMNS)


def vortex_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two 14-day vortex indicator lines and their crossovers."""
    vortex_df = indicators.with_vortex(
        DAILY_AXIS.gather(_load_daily_bars(spark, folder)), DAILY_AXIS
    )
    return vortex_df.drop(*bars.PRICE_COLUMNS)


def donchian_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute breakout and exit channels from prior highs and lows; flag closes that cross them."""
    return indicators.with_channels(
        DAILY_AXIS.gather(_load_daily_bars(spark, folder)), DAILY_AXIS
    ).selectExpr(
        *DAILY_KEY,
        *("entry_high AS high_55", "exit_high AS high_20", "entry_low AS low_20"),
        *("breakout_up", "breakout_down", "exit_up"),
    )


def trend_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days when trend strength, momentum and the long-term trend allow a long or short entry."""
    filters_df = signals.with_trend_filters(_load_daily_bars(spark, folder))
    return filters_df.select(*DAILY_KEY, "adx", "rsi", "long_ok", "short_ok")


def trend_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Generate filtered channel-breakout and vortex entries on daily bars, with risk-based sizing."""
    return signals.trend_entries(
        _load_daily_bars(spark, folder), EITHER_TRIGGER_SETTINGS
    ).drop("adx", "rsi")


def intraday_trend_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Generate trend entries on intraday bars, filtered by point-in-time daily and weekly trends."""
    daily_df = Inputs(spark, folder).table("daily_bars")
    entries_df = signals.intraday_trend_entries(
        _load_intraday_bars(spark, folder), daily_df, EITHER_TRIGGER_SETTINGS
    )
    return entries_df.drop("adx", "rsi")


def trend_following_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate JSON alerts for sized channel-breakout entries, stops and trailing exits."""
    output_path = new_scratch_path(spark, "trend-alerts")
    return alerts.trend_following_alerts(
        Inputs(spark, folder), output_path, DEMO_PASSPHRASE
    )


def trend_strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the trend strategy per ticker, sizing each trade from the running account balance."""
    return alerts.trend_strategy_backtest(
        Inputs(spark, folder), new_scratch_path(spark, "backtest")
    )


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample intraday bars to daily and weekly bars."""
    return bars.resample_bars(_load_intraday_bars(spark, folder))


def asof_higher_timeframe(spark: SparkSession, folder: str) -> DataFrame:
    """Join each intraday bar to the latest completed daily and weekly EMAs as of its close."""
    daily_df = Inputs(spark, folder).table("daily_bars")
    return bars.with_higher_timeframes(
        _load_intraday_bars(spark, folder), daily_df
    ).selectExpr(
        *("symbol", "ts", "close_price"),
        *(
            "day_used",
            "daily_ema AS daily_ema_50",
            "week_used",
            "weekly_ema AS weekly_ema_200",
        ),
    )


def pivot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Add the previous day's pivot, resistance and support levels to each intraday bar."""
    valid_bars_df = bars.filter_valid_bars(Inputs(spark, folder).table("intraday_bars"))
    levels_df = signals.daily_pivot_levels(valid_bars_df)
    return signals.with_pivot_levels(
        _load_intraday_bars(spark, folder), levels_df
    ).drop(*bars.PRICE_COLUMNS)


def pivot_breakout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate JSON alerts for intraday breakouts through the previous day's pivot levels."""
    output_path = new_scratch_path(spark, "pivot-alerts")
    return alerts.pivot_breakout_alerts(
        Inputs(spark, folder), output_path, DEMO_PASSPHRASE
    )


def label_bracket_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Label each pivot breakout by whether its profit target or stop is hit first."""
    return exits.label_bracket_exits(
        signals.with_pivot_signals(_load_intraday_bars(spark, folder))
    )


def pivot_strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the pivot strategy per symbol, one position at a time, returning trades and P&L."""
    return alerts.pivot_strategy_backtest(
        Inputs(spark, folder), new_scratch_path(spark, "backtest")
    )


def _load_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.clean_bars(Inputs(spark, folder).table("daily_bars"), DAILY_AXIS)


def _load_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.clean_bars(Inputs(spark, folder).table("intraday_bars"), INTRADAY_AXIS)
