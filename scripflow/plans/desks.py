"""Queries that backtest the return forecasts of analyst desks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripflow.jobs import prices as jobs
from scripflow.operators import portfolio
from scripflow.session import new_scratch_path
from scripflow.sources.inputs import Inputs

PICK_KEY = ("desk_id", "trade_date", "side", "ticker")


def long_short_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten long and top ten short picks per desk and day."""
    return _create_backtest(spark, folder).picks.select(*PICK_KEY, "position", "score")


def net_pick_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pick's one-day return, gross and net of slippage and commission."""
    return _create_backtest(spark, folder).returns.select(
        *PICK_KEY, "gross_return", "net_return"
    )


def equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each desk's long and short equity curves and drawdowns."""
    return _create_backtest(spark, folder).curve


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise pre- and post-tax returns, volatility, Sharpe ratio and max drawdown per desk."""
    return portfolio.performance_summary(_create_backtest(spark, folder).curve)


def daily_pnl_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily profit and loss per desk and side, with the positions opened that day."""
    return jobs.daily_pnl_report(
        Inputs(spark, folder), new_scratch_path(spark, "daily-pnl")
    )


def desk_trade_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each desk's latest picks into next-day trades with a 2:1 reward-to-risk ratio."""
    return _create_backtest(spark, folder).plan.select(
        *("desk_id", "side", "ticker", "position", "score"),
        *("entry_date", "reference_price", "target_price", "stop_price"),
    )


def _create_backtest(spark: SparkSession, folder: str) -> jobs.DeskBacktest:
    return jobs.DeskBacktest(Inputs(spark, folder))
