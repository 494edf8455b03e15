"""Queries that build the return model's inputs from daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.jobs import prices as jobs
from scripflow.operators import panels, prices, watchlist
from scripflow.session import new_scratch_path
from scripflow.sources.inputs import Inputs


def symbol_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map each watchlist symbol to its vendor and broker symbols and flag which sources have it."""
    table_names = ("watchlist", "daily_bars", "market_quotes", "broker_quotes")
    return watchlist.symbol_crosswalk(*map(Inputs(spark, folder).table, table_names))


def load_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load cleaned daily open and close prices for the watchlist companies."""
    return jobs.load_price_history(
        Inputs(spark, folder), new_scratch_path(spark, "prices")
    )


def price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Align all tickers to one trading calendar and forward-fill missing open prices."""
    filled_open = F.coalesce(prices.forward_fill("open_price"), F.lit(0.0))
    return prices.build_price_panel(_load_daily_bars(spark, folder)).withColumn(
        "filled_open", filled_open
    )


def forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily open-to-open returns and the model target, the clipped next-day return."""
    returns_df = prices.with_forward_returns(
        prices.build_price_panel(_load_daily_bars(spark, folder))
    )
    return returns_df.select("ticker", "trade_date", "open_return", "target")


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 5- and 20-day moving averages, the open relative to each, and 20-day volatility."""
    return prices.with_rolling_stats(
        prices.build_price_panel(_load_daily_bars(spark, folder))
    ).select(
        "ticker", "trade_date", "ma_5", "ma_20", "ma_5_rel", "ma_20_rel", "volatility"
    )


def technical_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model's technical features, lagged by one day to avoid look-ahead bias."""
    return prices.technical_features(_load_daily_bars(spark, folder))


def price_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's price change over the trailing twelve months."""
    return prices.price_momentum(_load_daily_bars(spark, folder))


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test period's walk-forward folds, with their training windows and sizes."""
    bars_df = _load_daily_bars(spark, folder)
    return panels.fold_sizes(
        panels.walk_forward_folds(bars_df), prices.technical_features(bars_df)
    )


def _load_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).table("daily_bars")
