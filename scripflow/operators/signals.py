"""Entry and exit signals of the pivot-breakout and trend-following strategies.

The rules take a mapping from column name to values and use only comparisons and `&`, so the same
code works on a DataFrame and on the arrays of a scan, in both batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.functions.numbers import TOLERANCE
from scripflow.functions.times import is_time_between
from scripflow.operators import indicators
from scripflow.operators.bars import (
    DAILY_TREND_LENGTH,
    WEEKLY_TREND_LENGTH,
    to_daily_bars,
    with_higher_timeframes,
)
from scripflow.operators.indicators import Values, crosses_over
from scripflow.operators.series import (
    DAILY_AXIS,
    INTRADAY_AXIS,
    Arrays,
    SeriesAxis,
    ScanState,
    ScanStep,
    scan,
    scan_in_chunks,
)
from scripflow.session import broadcast_if_small, materialize, materialize_as_parquet

NEUTRAL_RSI = 50
# The (buy, sell) trigger columns for each entry type.
TRIGGERS = {
    "breakout": ("breakout_up", "breakout_down"),
    "vortex": ("cross_up", "cross_down"),
}
MODES = {
    "breakout": ("breakout",),
    "composite": ("breakout",),
    "vortex": ("vortex",),
    "either": ("breakout", "vortex"),
}
ENTRY_FLAGS = ("buy", "sell", "signals")


@dataclass(frozen=True)
class PivotSettings:
    """Settings for the pivot-breakout strategy. `target` and `stop` are fractions of the price."""

    ema_length: int = 50
    session_start: time = time(9, 15)
    session_end: time = time(15, 0)
    quantity: int = 50
    target: float = 0.015
    stop: float = 0.0075
    equity: float = 100_000.0


@dataclass(frozen=True)
class TrendSettings:
    """Settings for the trend-following strategy.

    Bars before `start` only warm up the indicators. If `end_of_day` is set, entries stop at that
    time, and any open position is closed during the rest of that hour. Each trade risks the
    fraction `risk` of a fixed `equity`, with a stop `stop_atrs` average true ranges away.

    When streaming intraday bars, the daily and weekly trends come from the stored daily bars. With
    `advance_trends`, the stored bars only seed the trends, which are then updated from the stream.
    """

    mode: str = "breakout"
    breakout_length: int = 55
    breakdown_length: int = 20
    trailing_length: int = 20
    atr_length: int = 14
    min_adx: float = 20.0
    use_weekly_trend: bool = True
    use_daily_trend: bool = True
    advance_trends: bool = False
    start: date | None = date(2023, 1, 1)
    end_of_day: time | None = None
    equity: float = 100_000.0
    risk: float = 0.01
    stop_atrs: float = 2.0

    def __post_init__(self):
        if self.mode not in MODES:
            raise InputError(
                f"Unknown mode {self.mode!r}; choose one of {', '.join(MODES)}."
            )

    @property
    def channel_lengths(self) -> tuple[int, int, int]:
        """The lengths, in bars, of the long-entry, short-entry and trailing-exit channels."""
        return self.breakout_length, self.breakdown_length, self.trailing_length


EITHER_TRIGGER_SETTINGS = TrendSettings(mode="either")


def pivot_levels(high: Values, low: Values, close: Values) -> dict[str, Values]:
    """Compute a day's pivot point and its first resistance and support levels."""
    pivot = (high + low + close) / 3
    return {
        "pivot_price": pivot,
        "resistance": 2 * pivot - low,
        "support": 2 * pivot - high,
    }


def pivot_entry_rule(bars: Mapping[str, Values]) -> dict[str, Values]:
    """In session, buy a break of resistance above the EMA and sell a break of support below it."""
    trend = bars["close_price"] - bars["ema"]
    buy = bars["in_session"] & bars["breaks_resistance"] & (trend > TOLERANCE)
    sell = bars["in_session"] & bars["breaks_support"] & (trend < -TOLERANCE)
    return {"buy": buy, "sell": sell, "signals": buy | sell}


def with_session(bars: DataFrame, settings: PivotSettings) -> DataFrame:
    """Add `in_session`: whether the bar opens at a time when entries are allowed."""
    in_session = is_time_between("ts", settings.session_start, settings.session_end)
    return bars.withColumn("in_session", in_session)


def daily_pivot_levels(bars: DataFrame) -> DataFrame:
    """Compute the previous day's pivot levels per symbol and `trade_date` from intraday bars."""
    levels = pivot_levels(*map(F.col, indicators.RANGE_INPUTS))
    day_axis = SeriesAxis(("symbol",), "trade_date")
    previous_levels = (
        day_axis.previous(level).alias(name) for name, level in levels.items()
    )
    return broadcast_if_small(
        to_daily_bars(bars).select("symbol", "trade_date", *previous_levels)
    )


def with_pivot_levels(
    bars: DataFrame, levels: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Join intraday bars to their `daily_pivot_levels` and add `in_session`."""
    dated_bars = bars.withColumn("trade_date", F.col("ts").cast("date"))
    return with_session(
        dated_bars.join(levels, ["symbol", "trade_date"]).drop("trade_date"), settings
    )


def pivot_entry_steps(settings: PivotSettings) -> list[ScanStep]:
    """Build the scan steps that derive entry flags from `resistance`, `support` and `in_session`."""

    def compute_entry_flags(bars: Arrays, state: ScanState) -> Arrays:
        distances = {
            "breaks_resistance": bars["close_price"] - bars["resistance"],
            "breaks_support": bars["support"] - bars["close_price"],
        }
        breakouts = {
            name: crosses_over(distance, state.previous(name, distance), TOLERANCE)
            for name, distance in distances.items()
        }
        previous_close = state.previous("pivot.close", bars["close_price"])
        return pivot_entry_rule({**bars, **breakouts}) | {
            "close_before": previous_close
        }

    output_schema = f"{indicators.boolean_schema(*ENTRY_FLAGS)}, close_before double"
    entry_step = ScanStep(
        ("close_price", "resistance", "support", "in_session"),
        output_schema,
        compute_entry_flags,
    )
    return [indicators.ema(settings.ema_length, "ema"), entry_step]


def with_pivot_signals(
    bars: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Add `position`, `close_before` and the signalled `action` to cleaned intraday bars."""
    bars = materialize(bars)
    with_levels = with_pivot_levels(bars, daily_pivot_levels(bars), settings)
    flagged = scan_in_chunks(with_levels, INTRADAY_AXIS, pivot_entry_steps(settings))
    action = entry_action(flagged).alias("action")
    return flagged.select(*bars.columns, "position", "close_before", action)


def entry_action(flags: Mapping[str, Column]) -> Column:
    """Return 'buy' or 'sell' according to which flag is set, or NULL if neither is."""
    return F.when(flags["buy"], "buy").when(flags["sell"], "sell")


def trend_indicator_steps(settings: TrendSettings, daily: bool) -> list[ScanStep]:
    """Build the trend strategy's recursive indicator steps, with trend EMAs only if `daily`."""
    steps = [
        indicators.dmi_adx(),
        indicators.rsi(),
        indicators.true_range_atr(settings.atr_length),
    ]
    if daily:
        steps.append(indicators.ema(DAILY_TREND_LENGTH, "daily_ema"))
        steps.append(indicators.weekly_ema(WEEKLY_TREND_LENGTH, "weekly_ema"))
    return steps


def trend_filter_rule(
    bars: Mapping[str, Values], settings: TrendSettings
) -> dict[str, Values]:
    """Check whether ADX, RSI and the higher-timeframe trend allow a long or a short entry."""
    is_trending = bars["adx"] - settings.min_adx > TOLERANCE
    long_ok = is_trending & (bars["rsi"] - NEUTRAL_RSI > TOLERANCE)
    short_ok = is_trending & (NEUTRAL_RSI - bars["rsi"] > TOLERANCE)
    if settings.use_weekly_trend:
        long_ok &= bars["close_price"] - bars["weekly_ema"] > TOLERANCE
    if settings.use_daily_trend:
        short_ok &= bars["daily_ema"] - bars["close_price"] > TOLERANCE
    return {"long_ok": long_ok, "short_ok": short_ok}


def trend_entry_rule(bars: Mapping[str, Values], mode: str) -> dict[str, Values]:
    """Flag bars that pass the trend and time filters and fire one of the mode's triggers."""
    buy_triggers, sell_triggers = zip(
        *(TRIGGERS[entry_type] for entry_type in MODES[mode])
    )
    buy = (
        bars["may_enter"]
        & bars["long_ok"]
        & reduce(or_, (bars[name] for name in buy_triggers))
    )
    sell = (
        bars["may_enter"]
        & bars["short_ok"]
        & reduce(or_, (bars[name] for name in sell_triggers))
    )
    return {"buy": buy, "sell": sell, "signals": buy | sell}


def trend_entry_steps(settings: TrendSettings, daily: bool) -> list[ScanStep]:
    """Build all scan steps needed to compute the entry flags in a single pass over a series."""

    def compute_entry_flags(bars: Arrays, _: ScanState) -> Arrays:
        filters = trend_filter_rule(bars, settings)
        return filters | trend_entry_rule({**bars, **filters}, settings.mode)

    steps = [
        *trend_indicator_steps(settings, daily),
        indicators.channel_crossings_step(*settings.channel_lengths),
    ]
    if "vortex" in MODES[settings.mode]:
        steps.append(indicators.vortex_crossings_step())
    output_schema = indicators.boolean_schema("long_ok", "short_ok", *ENTRY_FLAGS)
    return [
        *steps,
        ScanStep(
            ("may_enter", "daily_ema", "weekly_ema"), output_schema, compute_entry_flags
        ),
    ]


def with_time_gates(
    bars: DataFrame, axis: SeriesAxis, settings: TrendSettings
) -> DataFrame:
    """Add `may_enter` and `day_is_over`, based on the start date and the end-of-day cutoff."""
    may_enter = (
        F.col(axis.time).cast("date") >= settings.start
        if settings.start
        else F.lit(True)
    )
    day_is_over = F.lit(False)
    if settings.end_of_day:
        before_cutoff = is_time_between(axis.time, time.min, settings.end_of_day)
        may_enter &= before_cutoff
        day_is_over = ~before_cutoff & (F.hour(axis.time) == settings.end_of_day.hour)
    return bars.withColumns({"may_enter": may_enter, "day_is_over": day_is_over})


def with_trend_filters(
    bars: DataFrame, settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Add the recursive indicators and the `long_ok` and `short_ok` flags to cleaned daily bars."""
    with_indicators = scan(
        bars, DAILY_AXIS, trend_indicator_steps(settings, daily=True)
    )
    flags = trend_filter_rule(with_indicators, settings)
    return with_indicators.withColumns(flags).fillna(False, list(flags))


def position_size(settings: TrendSettings) -> Column:
    """Return the quantity that loses the risked equity at the stop, or 1 if `atr` is NULL or 0."""
    stop_distance = F.col("atr") * settings.stop_atrs
    risk_amount = settings.equity * settings.risk
    return F.when(stop_distance > 0, F.floor(risk_amount / stop_distance)).otherwise(1)


def sized_entries(
    signals: DataFrame, axis: SeriesAxis, settings: TrendSettings
) -> DataFrame:
    """Return one sized entry per bar and triggered entry type, regardless of any open position."""
    actions = (
        F.struct(
            F.lit(entry_type).alias("mode"),
            entry_action(trend_entry_rule(signals, entry_type)).alias("action"),
        )
        for entry_type in MODES[settings.mode]
    )
    return signals.select(
        *axis.keys,
        axis.time,
        F.inline(F.array(*actions)),
        F.col("close_price").alias("price"),
        "atr",
        position_size(settings).alias("quantity"),
        "adx",
        "rsi",
    ).filter("action IS NOT NULL")


def trend_entries(
    bars: DataFrame, settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Compute sized entries from cleaned daily bars."""
    gated = with_time_gates(bars, DAILY_AXIS, settings)
    steps = trend_entry_steps(settings, daily=True)
    return sized_entries(
        scan(gated, DAILY_AXIS, steps, "signals"), DAILY_AXIS, settings
    )


def intraday_trend_entries(
    bars: DataFrame, daily_bars: DataFrame, settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Compute sized entries from cleaned intraday bars, using `daily_bars` for longer trends."""
    bars = materialize_as_parquet(bars)
    axis = INTRADAY_AXIS.sized_for(bars)
    with_trends = with_higher_timeframes(bars, daily_bars, tasks=axis.tasks)
    gated = with_time_gates(with_trends, axis, settings)
    flagged = scan_in_chunks(
        gated, axis, trend_entry_steps(settings, daily=False), "signals"
    )
    return sized_entries(flagged, axis, settings)
