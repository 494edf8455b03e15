"""Reports on the fundamental analysis of one snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.functions.expressions import nested_literal
from scripflow.functions.numbers import TOLERANCE
from scripflow.operators import features as ft
from scripflow.operators.fundamentals import (
    FILTERS,
    SCORES,
    FundamentalAnalysis,
    alpha_sort_order,
)
from scripflow.operators.ranking import exact_quantiles, top_n_per_group
from scripflow.operators.statements import list_company_feature_names
from scripflow.sources.rules import RuleBook

PROFILE_FEATURES = ("market_cap", "pe", "roce", "growth_cagr", "op_margin")
MIN_PROFILE_CLUSTER_SIZE = 5
# A score must exceed the median by more than this to count as above it.
MEDIAN_TOLERANCE = 1e-12


def dropped_features(fundamentals: DataFrame, rule_book: RuleBook) -> DataFrame:
    """List the features that were dropped because they are missing for most companies."""
    all_features = nested_literal(
        list_company_feature_names(rule_book), "array<string>"
    )
    dropped = F.explode(F.array_except(all_features, F.map_keys("features")))
    return fundamentals.limit(1).select(dropped.alias("feature"))


def filter_report(analysis: FundamentalAnalysis) -> DataFrame:
    """Count the companies excluded by each filter."""
    counts = (F.count_if(F.col("excluded_by") == name).alias(name) for name in FILTERS)
    return analysis.screened.agg(*counts).unpivot(
        [], list(FILTERS), "filter", "removed"
    )


def missingness_report(universe: DataFrame, limit: int = 5) -> DataFrame:
    """Return the features with the most missing values, among those at most 50% missing."""
    missing_counts_df = (
        ft.to_long_format(universe.withColumn("width", F.size("features")), "width")
        .groupBy("cohort", "feature", F.col("width").alias("features"))
        .agg(F.expr("count_if(value IS NULL) AS missing"), F.count("*").alias("stocks"))
        .filter("missing > 0 AND 2 * missing <= stocks")
    )
    return top_n_per_group(
        missing_counts_df, ["cohort"], [F.desc("missing"), "feature"], limit
    ).selectExpr(
        "feature",
        "position",
        "missing",
        "100 * missing / stocks AS missing_percent",
        "stocks",
        "features",
    )


def top_alpha(
    analysis: FundamentalAnalysis, limit: int = 15, detail_limit: int = 5
) -> DataFrame:
    """Return the top stocks by alpha, with quality factor scores for the first `detail_limit`."""
    include_factors = F.col("position") <= detail_limit
    return top_n_per_group(
        analysis.scored, ["cohort"], alpha_sort_order(), limit
    ).select(
        "symbol",
        "position",
        *(F.bround(name, 3).alias(name) for name in SCORES),
        "warnings",
        *(
            F.when(include_factors, F.bround(name, 3)).alias(name)
            for name in analysis.settings.factors
        ),
    )


def factor_report(analysis: FundamentalAnalysis) -> DataFrame:
    """Report each factor's mean, standard deviation, median and percent of stocks above median."""
    scores_df = analysis.factors.unpivot([], analysis.factor_names, "factor", "value")
    # Safe to broadcast: one row per factor.
    medians_df = F.broadcast(exact_quantiles(scores_df, ["factor"], {"median": 0.5}))
    above_median_count = F.count_if(F.col("value") - F.col("median") > MEDIAN_TOLERANCE)
    return (
        scores_df.join(medians_df, "factor")
        .groupBy("factor")
        .agg(
            F.count("*").alias("stocks"),
            F.avg("value").alias("mean_score"),
            F.stddev_samp("value").alias("std_score"),
            F.max("median").alias("median_score"),
            (100 * above_median_count / F.count("*")).alias("percent_above_median"),
        )
    )


def risk_counts(winsorized_df: DataFrame) -> DataFrame:
    """Count the stocks with debt-to-equity above 2 and those with interest coverage below 2."""
    return winsorized_df.selectExpr(
        "count(*) AS stocks",
        "count_if(try_divide(features.borrowings, features.equity) > 2) AS high_leverage",
        "count_if(features.interest_coverage < 2) AS low_coverage",
    )


def quality_at_fair_price(
    analysis: FundamentalAnalysis, quantile: float = 0.8
) -> DataFrame:
    """Select stocks at or above the alpha quantile with a positive P/E at or below the median."""
    thresholds = {
        "alpha_threshold": ft.cohort_quantile(
            analysis.scored, F.col("alpha"), quantile
        ),
        "pe_threshold": analysis.quantiles["pe"]["median"],
    }
    return (
        analysis.scored.withColumns(thresholds)
        .selectExpr(
            "symbol", "alpha", "features.pe AS pe", "alpha_threshold", "pe_threshold"
        )
        .filter(f"alpha >= alpha_threshold - {TOLERANCE}")
        .filter(f"pe > 0 AND pe <= pe_threshold + {TOLERANCE}")
    )


def cluster_profiles(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each cluster's size and the median of each profile feature across its members."""
    members_df = labels_df.select("symbol", "cluster")
    values_df = ft.to_long_format(
        ft.select_features(features_df, PROFILE_FEATURES)
    ).join(members_df, "symbol")
    medians_df = (
        exact_quantiles(values_df, ["cluster", "feature"], {"median": 0.5})
        .groupBy("cluster")
        .pivot("feature", list(PROFILE_FEATURES))
        .agg(F.max(F.bround("median", 2)))
    )
    sizes_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("stocks"),
        F.min("symbol").alias("first_symbol"),
        (F.count("*") < MIN_PROFILE_CLUSTER_SIZE).alias("too_small"),
    )
    return sizes_df.join(medians_df, "cluster", "left")
