"""Fundamental analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scripflow.ml.clustering import cluster_stocks
from scripflow.operators import features as ft
from scripflow.operators import fundamental_reports as reports
from scripflow.operators.fundamentals import (
    AnalysisSettings,
    FundamentalAnalysis,
    build_snapshot_fundamentals,
)
from scripflow.session import materialize
from scripflow.sources.inputs import Inputs
from scripflow.sources.tables import publish

DEFAULT_SETTINGS = AnalysisSettings()


def create_analysis(
    inputs: Inputs, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> FundamentalAnalysis:
    """Create a fundamental analysis from the input snapshot."""
    fundamentals = build_snapshot_fundamentals(inputs.facts, inputs.rule_book, settings)
    return FundamentalAnalysis(fundamentals, inputs.table("watchlist"), settings)


def rank_with_clusters(analysis: FundamentalAnalysis) -> DataFrame:
    """Return the alpha ranking joined with each stock's `cluster` label."""
    labels = cluster_stocks(analysis).select("symbol", "cluster")
    return materialize(analysis.ranking.drop("cohort").join(labels, "symbol"))


def company_fundamentals(
    inputs: Inputs, output: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build company metrics and time-series features, dropping those that are mostly missing.

    Writes `fundamentals` (one column per feature) and `dropped_features`. Returns the fundamentals
    as a feature table.
    """
    fundamentals = build_snapshot_fundamentals(inputs.facts, inputs.rule_book, settings)
    tables = {
        "fundamentals": ft.to_wide_format(
            fundamentals, ft.get_feature_names(fundamentals)
        ),
        "dropped_features": reports.dropped_features(fundamentals, inputs.rule_book),
    }
    publish(output, tables)
    return fundamentals


def investable_universe(
    inputs: Inputs, output: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter companies by core data availability, blocklist, size and solvency.

    Writes `universe` and `filters` (companies removed per filter). Returns `universe`.
    """
    analysis = create_analysis(inputs, settings)
    filter_features = ("market_cap", "sales", "interest_coverage", "roce")
    tables = {
        "universe": ft.to_wide_format(analysis.universe, filter_features),
        "filters": reports.filter_report(analysis),
    }
    return publish(output, tables)["universe"]


def cluster_profiles(
    inputs: Inputs, output: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster the investable stocks and summarize each cluster.

    Writes `cluster_profiles` and `clusters` (one label per symbol). Returns `cluster_profiles`.
    """
    analysis = create_analysis(inputs, settings)
    labels = materialize(cluster_stocks(analysis))
    profiles = reports.cluster_profiles(analysis.winsorized, labels)
    return publish(output, {"cluster_profiles": profiles, "clusters": labels})[
        "cluster_profiles"
    ]


def fundamental_ranking(
    inputs: Inputs, output: str, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full fundamental analysis, from the snapshot to a clustered alpha ranking.

    Writes `ranking` and a report for each stage. Returns `ranking`.
    """
    analysis = create_analysis(inputs, settings)
    ranking = rank_with_clusters(analysis)
    tables = {
        "ranking": ranking,
        "dropped_features": reports.dropped_features(
            analysis.fundamentals, inputs.rule_book
        ),
        "filters": reports.filter_report(analysis),
        "missing_values": reports.missingness_report(analysis.universe),
        "cluster_profiles": reports.cluster_profiles(analysis.winsorized, ranking),
        "factors": reports.factor_report(analysis),
        "top_alpha": reports.top_alpha(analysis),
        "quality_at_fair_price": reports.quality_at_fair_price(analysis),
        "risks": reports.risk_counts(analysis.winsorized),
    }
    return publish(output, tables)["ranking"]
