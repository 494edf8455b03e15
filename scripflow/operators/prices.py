"""Build the trading calendar, daily price panel and technical features for the return model."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scripflow.functions.numbers import clip, is_price, price_or_null
from scripflow.operators.indicators import rsi
from scripflow.operators.series import (
    DAILY_AXIS,
    Arrays,
    SeriesAxis,
    ScanState,
    ScanStep,
    scan,
)
from scripflow.session import materialize

HISTORY_START = date(2015, 1, 1)
MAX_DAILY_MOVE = 0.10
MAX_VOLATILITY = 0.5
TECHNICAL_FEATURES = ("return_1d", "rsi", "ma_5_rel", "ma_20_rel", "volatility")


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each distinct `trade_date` with its zero-based `day`, `last_day` and `next_date`.

    The result has one row per date regardless of the input size, so it carries a broadcast hint.
    """
    dates = (
        bars.select("trade_date")
        .distinct()
        .agg(F.expr("sort_array(collect_list(trade_date))"))
    )
    calendar = (
        dates.toDF("dates")
        .select("dates", F.posexplode("dates").alias("day", "trade_date"))
        .selectExpr(
            "trade_date",
            "day",
            "size(dates) - 1 AS last_day",
            "get(dates, day + 1) AS next_date",
        )
    )
    return F.broadcast(materialize(calendar))


def unpivot_price_matrices(opens: DataFrame, closes: DataFrame) -> DataFrame:
    """Unpivot a vendor's wide price tables (`trade_date` plus one column per ticker) into bars."""

    def unpivot_prices(wide_df: DataFrame, price_col: str) -> DataFrame:
        return wide_df.unpivot("trade_date", None, "ticker", price_col)

    join_keys = ["ticker", "trade_date"]
    return unpivot_prices(opens, "open_price").join(
        unpivot_prices(closes, "close_price"), join_keys, "full"
    )


def clean_open_close_prices(bars: DataFrame) -> DataFrame:
    """Deduplicate bars with a valid open or close by ticker and date. Invalid prices become NULL."""
    return (
        bars.filter(is_price("open_price") | is_price("close_price"))
        .groupBy("ticker", "trade_date")
        .agg(
            *(
                F.max(price_or_null(name)).alias(name)
                for name in ("open_price", "close_price")
            )
        )
    )


def scan_prices(
    bars: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return opens and closes in [`start`, `end`) for tickers with at least one of each."""
    if start:
        bars = bars.filter(F.col("trade_date") >= start)
    if end:
        bars = bars.filter(F.col("trade_date") < end)
    prices = DAILY_AXIS.gather(clean_open_close_prices(bars))
    return (
        prices.withColumn("usable", _has_open_and_close())
        .filter("usable")
        .drop("usable")
    )


def build_price_panel(
    bars: DataFrame, calendar: DataFrame | None = None, axis: SeriesAxis = DAILY_AXIS
) -> DataFrame:
    """Build a dense panel of priced tickers by calendar date, with NULL for missing prices.

    `calendar` defaults to the trading calendar of `bars`. Each bar is exploded to fill the missing
    dates that follow it, so the generated rows are never shuffled.
    """
    calendar = build_trading_calendar(bars) if calendar is None else calendar
    start_day = F.when(DAILY_AXIS.previous("day").isNull(), 0).otherwise(F.col("day"))
    end_day = F.coalesce(F.lead("day").over(DAILY_AXIS.window) - 1, "last_day")
    return (
        axis.gather(clean_open_close_prices(bars))
        .join(calendar, "trade_date")
        .withColumns(
            {"covered": F.sequence(start_day, end_day), "usable": _has_open_and_close()}
        )
        .filter("usable")
        .selectExpr(
            "ticker",
            "open_price",
            "close_price",
            "day AS own",
            "explode(covered) AS day",
        )
        .join(calendar, "day")
        .selectExpr(
            "ticker",
            "trade_date",
            "IF(day = own, open_price, NULL) AS open_price",
            "IF(day = own, close_price, NULL) AS close_price",
        )
    )


def forward_fill(price_col: str, lag: int = 0) -> Column:
    """Return the ticker's latest non-null price as of `lag` trading days earlier."""
    expanding_window = DAILY_AXIS.window.rowsBetween(Window.unboundedPreceding, -lag)
    return F.last(price_col, ignorenulls=True).over(expanding_window)


def period_return(price_col: str, fill_gaps: bool = True) -> Column:
    """Compute the one-day return of `price_col`, forward-filling prices if `fill_gaps` is set."""
    if fill_gaps:
        return forward_fill(price_col) / forward_fill(price_col, lag=1) - 1
    return F.col(price_col) / DAILY_AXIS.previous(price_col) - 1


def forward_target() -> Column:
    """Return the model's training target: the next trading day's `open_return`, clipped."""
    return clip(
        F.lead("open_return").over(DAILY_AXIS.window), -MAX_DAILY_MOVE, MAX_DAILY_MOVE
    )


def rolling_stats_step(lag: int = 0) -> ScanStep:
    """Build a scan step for moving averages and volatility.

    It outputs the 5- and 20-day moving averages of the close, the open's relative difference from
    each, and the 20-day standard deviation of `close_return`.

    A sliding SQL window re-aggregates its whole frame for every row. This step instead vectorizes
    across all frames of a series, accumulating oldest value first. A frame with a missing value
    yields NULL.
    """

    def process_batch(bars: Arrays, state: ScanState) -> Arrays:
        def get_lagged_arrays(name: str, window_size: int) -> list[np.ndarray]:
            values = state.extend(f"rolling.{name}", bars[name], window_size - 1 + lag)
            return [
                values[start : start + len(bars[name])] for start in range(window_size)
            ]

        (opens,), closes = get_lagged_arrays("open_price", 1), get_lagged_arrays(
            "close_price", 20
        )
        averages = {f"ma_{n}": sum(closes[-n:]) / n for n in (5, 20)}
        relative_diffs = {
            f"{name}_rel": opens / average - 1 for name, average in averages.items()
        }
        mean, sum_sq_dev = np.zeros((2, len(opens)))
        for count, returns in enumerate(get_lagged_arrays("close_return", 20), start=1):
            mean_update = (delta := returns - mean) / count
            mean += mean_update
            sum_sq_dev += delta * (delta - mean_update)
        return (
            averages
            | relative_diffs
            | {"volatility": np.sqrt(sum_sq_dev / (count - 1))}
        )

    output_schema = "ma_5 double, ma_20 double, ma_5_rel double, ma_20_rel double, volatility double"
    return ScanStep(
        ("open_price", "close_price", "close_return"), output_schema, process_batch
    )


def with_forward_returns(panel: DataFrame, fill_gaps: bool = True) -> DataFrame:
    """Add `open_return` and the model's `target`."""
    returns = panel.withColumn("open_return", period_return("open_price", fill_gaps))
    return returns.withColumn("target", forward_target())


def with_rolling_stats(panel: DataFrame, fill_gaps: bool = True) -> DataFrame:
    """Add `close_return` and the output columns of `rolling_stats_step`."""
    returns = panel.withColumn("close_return", period_return("close_price", fill_gaps))
    return scan(returns, DAILY_AXIS, [rolling_stats_step()])


def technical_features(
    bars: DataFrame,
    calendar: DataFrame | None = None,
    fill_gaps: bool = True,
    ticker_features: DataFrame | None = None,
) -> DataFrame:
    """Build the price panel with its target and features, lagged a day to avoid look-ahead bias.

    A row is `scorable` if all `TECHNICAL_FEATURES` are non-null, and `trainable` if it also has a
    target. The bars are counted up front to bound the size of the sorted partitions.

    `ticker_features` must have at most one row per ticker. It is joined before the scan, because
    the scan loses the ticker partitioning metadata and a later join would reshuffle the whole panel.
    """
    return_cols = {
        f"{prefix}_return": period_return(f"{prefix}_price", fill_gaps)
        for prefix in ("open", "close")
    }
    shifted_cols = {
        "target": forward_target(),
        "return_1d": DAILY_AXIS.previous("open_return"),
        "close_before": DAILY_AXIS.previous("close_price"),
    }
    axis = DAILY_AXIS.sized_for(bars)
    steps = [rolling_stats_step(lag=1), rsi(source="close_before")]
    if ticker_features is not None:
        # Each task also holds its partition of the join in memory, so halve the bars it sorts.
        axis = replace(axis, tasks=2 * axis.tasks)
    panel = (
        build_price_panel(bars, calendar, axis)
        .withColumns(return_cols)
        .withColumns(shifted_cols)
    )
    if ticker_features is not None:
        # Unlike a sort-merge join, a shuffle hash join preserves the panel's date order.
        panel = panel.join(axis.gather(ticker_features).hint("shuffle_hash"), "ticker")
    change_cols = ("return_1d", "ma_5_rel", "ma_20_rel")
    clipped_cols = {
        name: clip(name, -MAX_DAILY_MOVE, MAX_DAILY_MOVE) for name in change_cols
    }
    scorable_sql = " AND ".join(f"{name} IS NOT NULL" for name in TECHNICAL_FEATURES)
    return (
        scan(panel.drop("open_return"), axis, steps)
        .withColumns(
            clipped_cols | {"volatility": clip("volatility", 0.0, MAX_VOLATILITY)}
        )
        .selectExpr(
            *("ticker", "trade_date", "open_price", "close_price", "target"),
            *(*TECHNICAL_FEATURES, "ma_5", "ma_20"),
            f"{scorable_sql} AS scorable",
            f"{scorable_sql} AND target IS NOT NULL AS trainable",
            *(
                ()
                if ticker_features is None
                else ticker_features.drop("ticker").columns
            ),
        )
    )


def max_trade_date(df: DataFrame) -> Column:
    """Return the latest `trade_date` as a scalar subquery."""
    return df.agg(F.max("trade_date")).scalar()


def price_momentum(
    bars: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Compute each ticker's close return over the `months` up to `as_of` (default: latest date)."""
    end_date = F.lit(as_of) if as_of else max_trade_date(bars)
    in_period = F.col("trade_date").between(
        F.date_add(F.add_months(end_date, -months), 1), end_date
    )
    # Group invalid and out-of-period rows under a NULL day so every ticker stays in the result.
    closes = (
        bars.withColumn(
            "day", F.when(in_period & is_price("close_price"), F.col("trade_date"))
        )
        .groupBy("ticker", "day")
        .agg(F.max("close_price").alias("close_price"))
    )
    return closes.groupBy("ticker").agg(
        F.count("day").alias("closes"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.expr(
            "nvl(max_by(close_price, day) / min_by(close_price, day) - 1, 0) AS momentum"
        ),
    )


def _has_open_and_close() -> Column:
    full_window = DAILY_AXIS.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        F.least(
            F.count("open_price").over(full_window),
            F.count("close_price").over(full_window),
        )
        > 0
    )
