"""Clean and resample price bars, and align them across timeframes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, time

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.numbers import is_price
from scripflow.functions.symbols import to_ticker
from scripflow.functions.times import (
    minutes_interval,
    minutes_since_midnight,
    time_slot,
    week_end,
)
from scripflow.operators.indicators import FIRST_SATURDAY, ema, weekly_ema
from scripflow.operators.series import (
    DAILY_AXIS,
    Arrays,
    SeriesAxis,
    ScanState,
    ScanStep,
    scan,
)
from scripflow.session import (
    broadcast_if_small,
    get_cpu_partition_count,
    estimate_partition_count,
)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
DAY_KEY = ["ticker", "trade_date"]
BAR_MINUTES = 15
MAX_TICK_DELAY_MINUTES = 10
MARKET_CLOSE = time(15, 30)
DAILY_TREND_LENGTH = 50
WEEKLY_TREND_LENGTH = 200
HIGHER_TIMEFRAME_SCHEMA = (
    "day_used date, daily_ema double, week_used date, weekly_ema double"
)
FIRST_FRIDAY = FIRST_SATURDAY - 1


def has_valid_prices() -> Column:
    """Check that all four OHLC prices are finite and positive."""
    valid_open, valid_high, valid_low, valid_close = map(is_price, PRICE_COLUMNS)
    return valid_open & valid_high & valid_low & valid_close


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars whose OHLC prices are all finite and positive."""
    return bars.filter(has_valid_prices())


def clean_bars(bars: DataFrame, axis: SeriesAxis) -> DataFrame:
    """Drop invalid bars and deduplicate. Duplicates are combined map-side, before the shuffle."""
    return filter_valid_bars(bars).dropDuplicates([*axis.keys, axis.time])


def aggregate_ohlc(
    bars: DataFrame, by: Sequence[Column | str], order: str, count: Column
) -> DataFrame:
    """Aggregate each group into one OHLC bar, with `count` as the `bars` column."""
    return bars.groupBy(*by).agg(
        F.min_by("open_price", order).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order).alias("close_price"),
        count.alias("bars"),
    )


def to_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate intraday bars into one bar per symbol and `trade_date`."""
    trade_date = F.col("ts").cast("date").alias("trade_date")
    return aggregate_ohlc(bars, ["symbol", trade_date], "ts", F.count("*"))


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample cleaned intraday bars to 'day' and 'week' bars, labelled by `period_end`."""
    periods = F.create_map(
        F.lit("day"), "trade_date", F.lit("week"), week_end("trade_date")
    )
    days = to_daily_bars(bars).select(
        "*", F.explode(periods).alias("timeframe", "period_end")
    )
    return aggregate_ohlc(
        days, ["symbol", "timeframe", "period_end"], "trade_date", F.sum("bars")
    )


def with_higher_timeframes(
    bars: DataFrame,
    daily_bars: DataFrame,
    bar_minutes: int = BAR_MINUTES,
    tasks: int = 1,
) -> DataFrame:
    """Add the latest completed daily and weekly EMAs as of each intraday bar's close.

    All bars between two market closes share the same EMAs, so they are looked up once per symbol
    and day. The join uses `tasks` partitions if that exceeds the session's partition count.
    """
    keyed_bars = _with_last_close_date(bars, bar_minutes)
    lookup_keys = keyed_bars.select(DAY_KEY).distinct()
    emas = _with_higher_timeframe_emas(
        lookup_keys, daily_bars, estimate_partition_count(daily_bars)
    )
    return _join_daily_trends(keyed_bars, emas, tasks, "inner")


def stream_with_higher_timeframes(
    bars: DataFrame,
    daily_bars: DataFrame,
    since: date | None,
    bar_minutes: int = BAR_MINUTES,
) -> DataFrame:
    """Streaming version of `with_higher_timeframes`. Bars before `since` get NULL EMAs.

    The stream's dates are not known in advance, so the EMAs are precomputed for every date. Dates
    after the last week in `daily_bars` reuse that week's values.
    """
    (end,) = daily_bars.agg(week_end(F.max("trade_date"))).first()
    end = F.lit(end).cast("date")
    start = F.greatest(F.min("trade_date"), F.date_sub(F.lit(since).cast("date"), 1))
    ranges = daily_bars.groupBy("ticker").agg(
        F.sequence(F.least(start, end), end).alias("days")
    )
    days = ranges.select("ticker", F.explode("days").alias("trade_date"))
    tasks = estimate_partition_count(daily_bars)
    emas = _with_higher_timeframe_emas(days, daily_bars, tasks).drop(
        "day_used", "week_used"
    )
    keyed_bars = _with_last_close_date(bars, bar_minutes)
    keyed_bars = keyed_bars.withColumn("trade_date", F.least("trade_date", end))
    return _join_daily_trends(keyed_bars, emas, tasks, "left")


def _with_last_close_date(bars: DataFrame, bar_minutes: int) -> DataFrame:
    """Add the join keys: `ticker` and the `trade_date` of the last market close as of bar close."""
    close_offset = minutes_interval(minutes_since_midnight(MARKET_CLOSE) - bar_minutes)
    return bars.withColumns(
        {
            "ticker": to_ticker("symbol"),
            "trade_date": (F.col("ts") - close_offset).cast("date"),
        }
    )


def _with_higher_timeframe_emas(
    days: DataFrame, daily_bars: DataFrame, tasks: int
) -> DataFrame:
    """Add EMAs to `days` with one scan over its union with daily closes, in `tasks` partitions."""
    closes = filter_valid_bars(daily_bars).select(*DAY_KEY, "close_price")
    timeline = (
        days.dropna()
        .unionByName(closes, allowMissingColumns=True)
        .withColumn("asks", F.col("close_price").isNull())
        .withColumn("turn", F.expr("2L * unix_date(trade_date) + int(asks)"))
    )
    step = ScanStep(
        ("trade_date", "close_price"),
        HIGHER_TIMEFRAME_SCHEMA,
        _advance_higher_timeframe_emas,
    )
    emas = scan(
        timeline, SeriesAxis(DAILY_AXIS.keys, "turn", tasks), [step], only="asks"
    )
    return emas.drop("close_price", "asks", "turn")


def _advance_higher_timeframe_emas(rows: Arrays, memory: ScanState) -> Arrays:
    """Compute the completed EMAs as of each row's date, using only each date's first close."""

    def ceil_to_friday(days: np.ndarray) -> np.ndarray:
        return FIRST_FRIDAY + 7 * np.ceil((days - FIRST_FRIDAY) / 7)

    day = rows["trade_date"].astype("datetime64[D]").astype(float)
    is_first = day != memory.previous("day", day)
    friday = ceil_to_friday(day)
    close = np.where(is_first, rows["close_price"], np.nan)
    day_used = memory.latest("day_used", np.where(np.isnan(close), np.nan, day))
    week = ceil_to_friday(day_used)
    lagged_week = memory.previous("week", week)
    prior_week = memory.latest(
        "week_before", np.where(lagged_week < week, lagged_week, np.nan)
    )
    # Forward-fill a week's latest close up to the first row of its Friday, where it takes effect.
    fill_mask = (week == friday) & (is_first | (day < friday))
    filled_close = np.where(fill_mask, memory.latest("close", close), np.nan)
    return {
        "day_used": day_used.astype("datetime64[D]"),
        **ema(DAILY_TREND_LENGTH, "daily_ema").advance({"close_price": close}, memory),
        "week_used": np.where(week <= day, week, prior_week).astype("datetime64[D]"),
        **weekly_ema(WEEKLY_TREND_LENGTH, "weekly_ema").advance(
            {**rows, "close_price": filled_close}, memory
        ),
    }


def _join_daily_trends(
    keyed_bars: DataFrame, emas: DataFrame, tasks: int, how: str
) -> DataFrame:
    """Join the EMAs to the bars, in `tasks` partitions if that exceeds the session's count."""
    if tasks > get_cpu_partition_count(keyed_bars.sparkSession):
        keyed_bars = keyed_bars.repartition(tasks, *DAY_KEY)
    return keyed_bars.join(broadcast_if_small(emas), DAY_KEY, how).drop(*DAY_KEY)


def validate_ticks(
    ticks: DataFrame, max_delay_minutes: int = MAX_TICK_DELAY_MINUTES
) -> DataFrame:
    """Add a rejection `reason` to each tick, or NULL if the tick is valid."""
    is_late = F.col("received_at") > F.col("ts") + minutes_interval(max_delay_minutes)
    reason = F.when(is_price("price"), F.when(is_late, "too_late")).otherwise(
        "invalid_price"
    )
    return ticks.withColumn("reason", reason)


def ticks_to_bars(ticks: DataFrame, bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """Aggregate valid, deduplicated ticks into one bar per symbol and `bar_start`.

    Timestamp ties are broken by `tick_id`.
    """
    bar_start = time_slot("ts", bar_minutes)["start"].alias("bar_start")
    sort_key = F.struct("ts", "tick_id")
    return ticks.groupBy("symbol", bar_start).agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.count("*").alias("tick_count"),
    )


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest valid trade, or price 0 and a NULL timestamp if it has none."""
    valid_trade = F.when(is_price("price"), F.struct("ts", "tick_id", "price"))
    return (
        ticks.groupBy("symbol")
        .agg(F.max(valid_trade).alias("trade"))
        .selectExpr(
            "symbol", "nvl(trade.price, 0) AS price", "trade.ts", "trade.tick_id"
        )
    )
