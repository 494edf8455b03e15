"""Queries for each stage of the rank-based stock screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripflow.jobs import screening
from scripflow.operators import screens
from scripflow.session import materialize, new_scratch_path
from scripflow.sources.inputs import Inputs


def screen_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each company's twelve screen fields, scaling crore, lakh and thousand suffixes."""
    inputs = Inputs(spark, folder)
    return screens.resolve_screen_fields(inputs.facts, inputs.rule_book)


def screen_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return stocks above the minimum price, with their quotes, growth rates and PEG ratio."""
    quote_columns = ("symbol", "price", "mcap", "beta", "momentum", "div_yield")
    return _load_candidates(spark, folder).select(
        *quote_columns, "profit_cagr", "sales_cagr", "peg"
    )


def screen_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute momentum, quality and value scores for each candidate."""
    return screens.screen_scores(materialize(_load_candidates(spark, folder)))


def approx_screen_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three screen scores from approximate ranks, within 0.01 of the exact scores."""
    return screens.approximate_screen_scores(
        materialize(_load_candidates(spark, folder))
    )


def top_per_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five stocks for each screen."""
    candidates_df = materialize(_load_candidates(spark, folder))
    return screens.top_per_strategy(screens.screen_scores(candidates_df), candidates_df)


def screen_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Select a ten-stock portfolio from the stored snapshot by combining the three screens."""
    return screening.screen_portfolio(
        Inputs(spark, folder), new_scratch_path(spark, "portfolio")
    )


def crawl_to_screen_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new snapshot from the crawl and screen it to select a ten-stock portfolio."""
    output_path = new_scratch_path(spark, "crawl-portfolio")
    return screening.crawl_to_screen_portfolio(Inputs(spark, folder), output_path)


def _load_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return screening.candidates(
        screening.load_stocks_with_quotes(Inputs(spark, folder))
    )
