"""Queries for each stage of the fundamental analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.jobs import fundamentals as jobs
from scripflow.operators import fundamental_reports as reports
from scripflow.operators import history
from scripflow.operators.features import to_long_format, winsorize
from scripflow.operators.fundamentals import (
    DERIVED_RATIOS,
    SCORES,
    FundamentalAnalysis,
    health_score,
    format_warnings,
    with_derived_ratios,
)
from scripflow.operators.panels import walk_forward_folds
from scripflow.session import new_scratch_path
from scripflow.sources.inputs import Inputs
from scripflow.sources.snapshots import parse_snapshots, select_valid_facts


def company_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's metrics and time series features, excluding mostly missing ones."""
    fundamentals_df = jobs.company_fundamentals(
        Inputs(spark, folder), new_scratch_path(spark, "fundamentals")
    )
    return to_long_format(fundamentals_df).drop("cohort")


def derived_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute DuPont, solvency and growth ratios for each company."""
    ratios_df = with_derived_ratios(_build_analysis(spark, folder).fundamentals)
    return ratios_df.select("symbol", *DERIVED_RATIOS)


def financial_health(spark: SparkSession, folder: str) -> DataFrame:
    """Score each company's financial health from its interest coverage and debt."""
    return with_derived_ratios(_build_analysis(spark, folder).fundamentals).select(
        *("symbol", "interest_coverage", "debt_to_equity", "debt_to_assets"),
        health_score().alias("health_score"),
    )


def investable_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return companies that have core data and pass the blocklist, size and solvency filters."""
    return jobs.investable_universe(
        Inputs(spark, folder), new_scratch_path(spark, "universe")
    )


def missingness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the investable universe size and the five features with the most missing values."""
    return reports.missingness_report(_build_analysis(spark, folder).universe)


def winsorized_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the universe's features, both raw and winsorized at the 1st and 99th percentiles."""
    analysis = _build_analysis(spark, folder)
    winsorized_df = winsorize(
        analysis.universe.withColumn("raw", F.col("features")), analysis.quantiles
    )
    return to_long_format(winsorized_df, "raw").selectExpr(
        "symbol", "feature", "raw[feature] AS raw_value", "value"
    )


def warning_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag companies whose metrics are still implausible outliers after winsorization."""
    return _build_scoring_analysis(spark, folder).winsorized.select(
        "symbol", format_warnings().alias("warnings")
    )


def quality_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Score each stock's profitability, safety, growth and earnings quality against the universe."""
    analysis = _build_scoring_analysis(spark, folder)
    return analysis.factors.select("symbol", *analysis.factor_names)


def top_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 stocks by alpha, with component scores, quality breakdown and warnings."""
    return reports.top_alpha(_build_scoring_analysis(spark, folder))


def factor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each quality factor's mean, dispersion and share of stocks above its median."""
    return reports.factor_report(_build_scoring_analysis(spark, folder))


def risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the investable stocks with high leverage or low interest coverage."""
    return reports.risk_counts(_build_scoring_analysis(spark, folder).winsorized)


def quality_at_fair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return stocks in the top alpha quintile that trade at or below the median P/E."""
    return reports.quality_at_fair_price(_build_scoring_analysis(spark, folder))


def fundamental_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the investable universe and rank it by alpha."""
    ranking_df = jobs.fundamental_ranking(
        Inputs(spark, folder), new_scratch_path(spark, "ranking")
    )
    return ranking_df.select("symbol", "position", *SCORES, "warnings", "cluster")


def point_in_time_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each daily close to the fundamentals available as of that date."""
    inputs = Inputs(spark, folder)
    valid_facts_df = select_valid_facts(parse_snapshots(inputs.table("snapshot_docs")))
    return history.point_in_time_facts(inputs.table("daily_bars"), valid_facts_df)


def point_in_time_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stocks by alpha at each retraining date, using only the snapshots available by then."""
    inputs = Inputs(spark, folder)
    valid_facts_df = select_valid_facts(parse_snapshots(inputs.table("snapshot_docs")))
    as_of_dates_df = walk_forward_folds(inputs.table("daily_bars")).selectExpr(
        "test_start AS as_of"
    )
    return history.point_in_time_ranking(
        valid_facts_df, as_of_dates_df, inputs.rule_book, inputs.table("watchlist")
    )


def _build_analysis(spark: SparkSession, folder: str) -> FundamentalAnalysis:
    return jobs.create_analysis(Inputs(spark, folder))


def _build_scoring_analysis(spark: SparkSession, folder: str) -> FundamentalAnalysis:
    return _build_analysis(spark, folder).for_scoring()
