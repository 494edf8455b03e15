"""Queries over the stored fact snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.functions.expressions import nested_literal
from scripflow.operators import fact_ratios, fact_reports, facts, statements
from scripflow.operators.ranking import with_percentile_rank
from scripflow.session import materialize
from scripflow.sources.inputs import Inputs


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse facts as numbers, handling crore, lakh, fractions and parenthesised negatives."""
    return facts.normalize_amounts(Inputs(spark, folder).facts)


def map_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts, adding a copy under the canonical name when a key contains an alias."""
    inputs = Inputs(spark, folder)
    return facts.map_aliases(inputs.facts, inputs.rule_book).drop("ord")


def balance_sheet_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute debt-to-equity and current ratios from each company's latest annual figures."""
    ratio_inputs_df = fact_ratios.extract_ratio_inputs(Inputs(spark, folder).facts)
    return fact_ratios.with_balance_sheet_ratios(ratio_inputs_df).select(
        "symbol", "latest_year", "debt_to_equity", "current_ratio"
    )


def valuation_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute P/E, price-to-sales, price-to-book and earnings yield from the facts."""
    ratio_inputs_df = fact_ratios.extract_ratio_inputs(Inputs(spark, folder).facts)
    return fact_ratios.with_valuation_ratios(ratio_inputs_df).select(
        "symbol", "calculated_pe", "price_to_sales", "calculated_pb", "earnings_yield"
    )


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the expected metrics present in the snapshot per company and category."""
    inputs = Inputs(spark, folder)
    return fact_reports.coverage_report(inputs.facts, inputs.rule_book)


def snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the snapshot size alongside the catalog of ratio names."""
    inputs = Inputs(spark, folder)
    return fact_reports.snapshot_summary(inputs.facts, inputs.table("key_rules"))


def key_ratio_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each company's key ratios were found and which fact key matched."""
    inputs = Inputs(spark, folder)
    return fact_reports.key_ratio_audit(inputs.facts, inputs.rule_book)


def resolve_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every canonical metric per company; NULL if no candidate key has a numeric value."""
    inputs = Inputs(spark, folder)
    metric_names = nested_literal(
        list(inputs.rule_book.keys_by_name("metric")), "array<string>"
    )
    expected_df = (
        inputs.facts.select("symbol")
        .distinct()
        .withColumn("metric", F.explode(metric_names))
    )
    resolved_df = statements.resolve_metrics(inputs.facts, inputs.rule_book)
    return expected_df.join(resolved_df, ["symbol", "metric"], "left")


def statement_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract annual and quarterly time series from facts labelled with a reporting period."""
    return statements.extract_statement_series(Inputs(spark, folder).facts)


def annual_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1-, 3- and 5-period compound growth and the linear trend of each annual series."""
    measures_df = statements.compute_series_measures(
        statement_series(spark, folder).filter("freq = 'annual'")
    )
    return measures_df.select("symbol", "metric", "points", *statements.ANNUAL_MEASURES)


def quarterly_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the variability and year-over-year growth of each quarterly series."""
    series_df = statement_series(spark, folder).filter("freq = 'quarterly'")
    measures_df = statements.compute_series_measures(series_df)
    return measures_df.select(
        "symbol", "metric", "points", *statements.QUARTERLY_MEASURES
    )


def percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric fact's exact percentile rank across companies, per fact key."""
    numeric_df = materialize(facts.numeric_facts(Inputs(spark, folder).facts))
    return with_percentile_rank(numeric_df, ["fact_key"], "symbol")


def approx_winsor_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the winsorization bounds, size threshold and median of each numeric fact."""
    return fact_reports.approximate_quantiles(Inputs(spark, folder).facts)
