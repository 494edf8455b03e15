"""Jobs that build a portfolio from rank-based stock screens."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scripflow.jobs.snapshots import build_fact_snapshot
from scripflow.operators import screens
from scripflow.operators.prices import price_momentum
from scripflow.session import materialize
from scripflow.sources.inputs import Inputs
from scripflow.sources.tables import publish


@dataclass(frozen=True)
class ScreenSettings:
    """Minimum price, selection sizes, and whether loss-making stocks can rank as undervalued."""

    min_price: float = screens.MIN_PRICE
    per_strategy: int = 5
    portfolio_size: int = 10
    positive_only: bool = False


def load_stocks_with_quotes(inputs: Inputs) -> DataFrame:
    """Load each company's screening fields with its latest quote and price momentum."""
    fields = screens.resolve_screen_fields(inputs.facts, inputs.rule_book)
    momentum = price_momentum(inputs.table("daily_bars"))
    return screens.overlay_quotes(fields, inputs.table("market_quotes"), momentum)


def candidates(
    stocks: DataFrame, settings: ScreenSettings = ScreenSettings()
) -> DataFrame:
    """Drop penny stocks and add the growth and PEG columns used for ranking."""
    eligible_stocks = screens.drop_penny_stocks(stocks, settings.min_price)
    return screens.with_growth_and_peg(
        eligible_stocks, positive_only=settings.positive_only
    )


def screen_portfolio(
    inputs: Inputs, output: str, settings: ScreenSettings = ScreenSettings()
) -> DataFrame:
    """Select stocks by combining the momentum, quality and value screens.

    Writes `portfolio`, `top_per_strategy` and the `price_filter` counts. Returns `portfolio`.
    """
    stocks = materialize(load_stocks_with_quotes(inputs))
    candidate_stocks = candidates(stocks, settings)
    scores = screens.screen_scores(candidate_stocks)
    picks = materialize(
        screens.top_per_strategy(scores, candidate_stocks, settings.per_strategy)
    )
    tables = {
        "portfolio": screens.build_combined_portfolio(
            picks, count=settings.portfolio_size
        ),
        "top_per_strategy": picks,
        "price_filter": screens.penny_stock_report(stocks, settings.min_price),
    }
    return publish(output, tables)["portfolio"]


def crawl_to_screen_portfolio(
    inputs: Inputs, output: str, settings: ScreenSettings = ScreenSettings()
) -> DataFrame:
    """Build the snapshot from a crawl, then run the screens on the written snapshot."""
    build_fact_snapshot(inputs, output)
    return screen_portfolio(
        inputs.using(company_facts=f"{output}/snapshot"), output, settings
    )
