"""Derived ratios, the investable universe, quality factors and the alpha ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.numbers import clip, finite, round_for_ranking, safe_divide
from scripflow.operators import features as ft
from scripflow.operators.features import feature_value, has_feature
from scripflow.operators.ranking import with_position
from scripflow.operators.statements import build_company_features
from scripflow.session import materialize
from scripflow.sources.rules import RuleBook

DERIVED_RATIOS = (
    "net_margin",
    "asset_turnover",
    "equity",
    "leverage",
    "roe_dupont",
    "interest_coverage",
    "debt_to_assets",
    "growth_cagr",
    "gross_profitability",
    "asset_growth",
)

# The weight of each feature's z-score in a quality factor; negative where lower is better.
QUALITY_FACTORS = {
    "profitability": {"roce": 0.4, "roe": 0.3, "op_margin": 0.2, "net_margin": 0.1},
    "safety": {
        "debt_to_equity": -0.5,
        "interest_coverage": 0.3,
        "debt_to_assets": -0.2,
    },
    "growth": {"growth_cagr": 0.6, "sales_yoy": 0.4},
    "earnings": {"op_margin_variation": -0.7, "asset_turnover": 0.3},
}
ALPHA_WEIGHTS = {"quality_score": 0.60, "value_score": 0.25, "momentum_score": 0.15}
# Factors that cancel out leave floating-point noise, which standardization would amplify.
COMPOSITE_DECIMALS = 13
SCORES = ("alpha", *ALPHA_WEIGHTS)

# SQL predicates that flag values too extreme to be reliable.
WARNING_RULES = {
    "ExtremeGrowth": "features.growth_cagr > 500",
    "ExtremeROE": "features.roe > 100",
    "LowSales": "features.sales <= 1e7",
    "NegativePE": "features.pe < 0",
}

FILTERS = ("core_data", "blocked", "size", "solvency")
# Features required by the filters, warnings, risk counts and alpha, besides the factor inputs.
SCREENING_FEATURES = (
    *("market_cap", "price", "pe", "roce", "roe", "sales", "growth_cagr"),
    *("interest_coverage", "debt_to_equity", "borrowings", "equity"),
)

Factors = Mapping[str, Mapping[str, float]]


@dataclass(frozen=True)
class AnalysisSettings:
    """Thresholds and weights for the fundamental analysis.

    `derive_debt_to_equity` adds borrowings / equity as a feature, which includes it in the
    solvency filter and the safety factor. `positive_pe_only` treats a loss-making company's P/E as
    missing instead of ranking it cheapest. For `march_in_both`, see `extract_statement_series`. If
    `clusters` is None, the best cluster count is selected automatically. A `neighbour_reach` below
    1 makes the imputation before clustering approximate and much cheaper; see `knn_impute`. Cluster
    counts are compared by silhouette scores accurate to `silhouette_tolerance`, or exact if it is 0.
    """

    max_missing_share: float = ft.MAX_MISSING_SHARE
    size_quantile: float = 0.10
    min_interest_coverage: float = 0.5
    max_debt_to_equity: float = 5.0
    min_roce: float = -10.0
    factors: Factors = field(default_factory=QUALITY_FACTORS.copy)
    alpha_weights: Mapping[str, float] = field(default_factory=ALPHA_WEIGHTS.copy)
    derive_debt_to_equity: bool = False
    positive_pe_only: bool = False
    march_in_both: bool = False
    clusters: int | None = None
    neighbour_reach: float = 1.0
    silhouette_tolerance: float = 0.01


def with_derived_ratios(df: DataFrame) -> DataFrame:
    """Add the DuPont, solvency and growth ratios, and `debt_to_equity`, as columns."""
    profit_cagrs = (
        feature_value(f"net_profit_cagr_{periods}") for periods in (5, 3, 1)
    )
    base_ratios_df = df.withColumns(
        {
            "net_margin": safe_divide("features.net_profit", "features.sales"),
            "asset_turnover": safe_divide("features.sales", "features.total_assets"),
            "equity": finite(
                F.expr("nvl(features.equity_capital, 0) + nvl(features.reserves, 0)")
            ),
            "interest_coverage": safe_divide("features.op_profit", "features.interest"),
            "debt_to_assets": safe_divide(
                "features.borrowings", "features.total_assets"
            ),
            "growth_cagr": F.coalesce(*profit_cagrs),
            "asset_growth": F.when(
                has_feature("sales_cagr_5"), feature_value("sales_cagr_5")
            ).otherwise(feature_value("sales_cagr_3")),
        }
    )
    return base_ratios_df.withColumns(
        {
            "leverage": safe_divide("features.total_assets", "equity"),
            "debt_to_equity": safe_divide("features.borrowings", "equity"),
            "gross_profitability": F.col("asset_turnover"),
        }
    ).withColumn("roe_dupont", finite(F.expr("net_margin * asset_turnover * leverage")))


def health_score() -> Column:
    """Return a score that rewards interest coverage and penalizes debt, clipped and log-scaled."""

    def clipped_log1p(name: str, low: float, high: float, default: float) -> Column:
        return F.log1p(F.coalesce(clip(name, low, high), F.lit(default)))

    return (
        clipped_log1p("interest_coverage", 0.1, 1000.0, 1.0)
        - clipped_log1p("debt_to_equity", 0.0, 10.0, 0.0)
        - clipped_log1p("debt_to_assets", 0.0, 2.0, 0.0)
    )


def with_exclusions(
    df: DataFrame, watchlist: DataFrame, settings: AnalysisSettings
) -> DataFrame:
    """Add `excluded_by`: the first of `FILTERS` that a company fails, or NULL if it is investable.

    Checks on features absent from the cohort are skipped. The size cutoff is computed over the
    companies that pass the two preceding filters.
    """
    key_metrics = "array('market_cap', 'price', 'pe', 'roce')"
    lacks_core_data = F.expr(
        f"""map_contains_key(features, 'market_cap') AND features.market_cap IS NULL
            OR map_contains_key(features, 'sales') AND nvl(features.sales, 0) <= 0
            OR arrays_overlap(map_keys(features), {key_metrics})
               AND forall({key_metrics}, name -> features[name] IS NULL)"""
    )
    blocklist_df = watchlist.filter("blocked").select("symbol", "blocked").distinct()
    first_pass_reason = F.when(lacks_core_data, "core_data").when(
        F.col("blocked"), "blocked"
    )
    prescreened_df = materialize(
        df.join(blocklist_df, "symbol", "left")
        .withColumn("excluded_by", first_pass_reason)
        .drop("blocked")
    )
    market_cap = feature_value("market_cap")
    cutoff = ft.cohort_quantile(
        prescreened_df.filter("excluded_by IS NULL"), market_cap, settings.size_quantile
    )
    is_insolvent = (
        (feature_value("interest_coverage") <= settings.min_interest_coverage)
        | (feature_value("debt_to_equity") > settings.max_debt_to_equity)
        | (feature_value("roce") <= settings.min_roce)
    )
    second_pass_reason = F.when(market_cap < cutoff, "size").when(
        is_insolvent, "solvency"
    )
    return prescreened_df.withColumn(
        "excluded_by", F.coalesce("excluded_by", second_pass_reason)
    )


def format_warnings() -> Column:
    """Return the names of the matching `WARNING_RULES` joined by '; ', or 'OK' if none match."""
    flags = F.concat_ws(
        "; ",
        *(F.when(F.expr(predicate), flag) for flag, predicate in WARNING_RULES.items()),
    )
    return F.when(flags == "", "OK").otherwise(flags)


def with_quality_factors(
    df: DataFrame, factors: Factors = QUALITY_FACTORS
) -> DataFrame:
    """Add one weighted sum of z-scores per factor, and their mean as `composite`.

    The weights are renormalized over the features present in the cohort.
    """
    factor_features = [name for weights in factors.values() for name in weights]
    z_scores_df = ft.standardize(
        ft.select_features(
            df.withColumn("unscaled", F.col("features")), factor_features
        ),
        sample=True,
    )

    def factor_score(weights: Mapping[str, float]) -> Column:
        weighted_sum = " + ".join(
            f"{w}D * nvl(features.{name}, 0)" for name, w in weights.items()
        )
        total_weight = " + ".join(
            f"nvl2(features.{name}, {abs(w)}D, 0)" for name, w in weights.items()
        )
        return F.expr(f"nvl(try_divide({weighted_sum}, {total_weight}), 0)")

    return (
        z_scores_df.withColumns(
            {name: factor_score(weights) for name, weights in factors.items()}
        )
        .withColumn("composite", F.expr(f"({' + '.join(factors)}) / {len(factors)}"))
        .withColumn("features", F.col("unscaled"))
        .drop("unscaled")
    )


def with_alpha(
    df: DataFrame, quantiles: Column, settings: AnalysisSettings
) -> DataFrame:
    """Add the quality, value and momentum z-scores and their weighted sum, `alpha`."""
    pe_sql = (
        "IF(features.pe > 0, features.pe, NULL)"
        if settings.positive_pe_only
        else "features.pe"
    )
    raw_scores_sql = f"""map('quality_score', round(composite, {COMPOSITE_DECIMALS}),
                     'value_score', -nvl({pe_sql}, statistics.pe.median),
                     'momentum_score', nvl(features.growth_cagr, statistics.growth_cagr.median))"""
    imputed_df = (
        df.withColumn("statistics", quantiles)
        .withColumns(
            {"unscaled": F.col("features"), "features": F.expr(raw_scores_sql)}
        )
        .drop("statistics")
    )
    alpha_sql = " + ".join(
        f"{w}D * features.{name}" for name, w in settings.alpha_weights.items()
    )
    return (
        ft.standardize(imputed_df, sample=True)
        .withColumns(
            {"alpha": F.expr(alpha_sql)}
            | {name: feature_value(name) for name in ALPHA_WEIGHTS}
        )
        .withColumn("features", F.col("unscaled"))
        .drop("unscaled")
    )


class FundamentalAnalysis:
    """Pipeline from a feature table to a ranking, with each stage built lazily and cached.

    Stage order affects the result: each statistic covers only the companies remaining at its stage.
    """

    def __init__(
        self,
        fundamentals: DataFrame,
        watchlist: DataFrame,
        settings: AnalysisSettings = AnalysisSettings(),
        selected_features: Sequence[str] | None = None,
    ):
        self.fundamentals = fundamentals
        self.watchlist = watchlist
        self.settings = settings
        self.carried = selected_features

    def for_scoring(self) -> FundamentalAnalysis:
        """Return a copy pruned to the features required by the filters, scores and warnings."""
        factor_features = (
            name for weights in self.settings.factors.values() for name in weights
        )
        selected_features = (*SCREENING_FEATURES, *factor_features)
        return FundamentalAnalysis(
            self.fundamentals, self.watchlist, self.settings, selected_features
        )

    @cached_property
    def screened(self) -> DataFrame:
        """All companies, with the derived ratios added as features and an `excluded_by` column."""
        optional_ratios = (
            ["debt_to_equity"] if self.settings.derive_debt_to_equity else []
        )
        df = ft.add_features(
            with_derived_ratios(self.fundamentals), [*DERIVED_RATIOS, *optional_ratios]
        )
        df = df.select(*self.fundamentals.columns)
        if self.carried:
            df = ft.select_features(df, self.carried)
        return with_exclusions(df, self.watchlist, self.settings)

    @cached_property
    def universe(self) -> DataFrame:
        """The investable companies."""
        return self.screened.filter("excluded_by IS NULL").drop("excluded_by")

    @cached_property
    def quantiles(self) -> Column:
        """Winsorization bounds and medians of the universe's features."""
        return ft.feature_quantiles(self.universe)

    @cached_property
    def winsorized(self) -> DataFrame:
        """The universe with its outliers clipped."""
        return ft.winsorize(self.universe, self.quantiles)

    @cached_property
    def factors(self) -> DataFrame:
        """The winsorized universe with its quality factors."""
        return materialize(with_quality_factors(self.winsorized, self.settings.factors))

    @cached_property
    def scored(self) -> DataFrame:
        """The winsorized universe with factors, scores and `warnings`."""
        scored_df = with_alpha(self.factors, self.quantiles, self.settings)
        return scored_df.withColumn("warnings", format_warnings())

    @cached_property
    def ranking(self) -> DataFrame:
        """The scores and factors without the `features` map, with the alpha rank in `position`."""
        return with_position(
            self.scored.drop("features"), ["cohort"], alpha_sort_order()
        )

    @property
    def factor_names(self) -> list[str]:
        """The factor column names, with `composite` last."""
        return [*self.settings.factors, "composite"]


def alpha_sort_order() -> list[Column | str]:
    """Return the ranking sort keys: alpha descending, with ties broken by symbol ascending."""
    return [round_for_ranking("alpha").desc(), "symbol"]


def build_snapshot_fundamentals(
    facts: DataFrame,
    rule_book: RuleBook,
    settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Build the feature table for one fact snapshot."""
    values_df = build_company_features(
        facts, rule_book, march_in_both=settings.march_in_both
    )
    companies_df = facts.select("symbol").distinct()
    return ft.build_feature_table(
        ft.with_single_cohort(companies_df),
        ft.with_single_cohort(values_df),
        settings.max_missing_share,
    )
