"""Tests with hand-calculated expected values, covering defaults and the options that override them."""

from __future__ import annotations

import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scripflow.functions.amounts import (
    parse_amount,
    parse_scraped_number,
    parse_suffixed_amount,
)
from scripflow.operators import (
    fact_ratios,
    facts,
    features,
    prices,
    screens,
    signals,
    statements,
)
from scripflow.operators.fundamentals import (
    FundamentalAnalysis,
    health_score,
    with_quality_factors,
)
from scripflow.operators.page_pairs import Page
from scripflow.sources.rules import Rule, RuleBook
from tests.brute_force.documents import to_fact_rows
from tests.support import column, make_df, to_records

# Input text, then the expected value from the crawl, fundamental analysis and screen parsers.
AMOUNT_PARSING_CASES = [
    ("₹ 1,200 Cr.", 1200, 1.2e10, None),
    ("1200Cr.", None, 1.2e10, 1.2e10),
    ("5 Cr", 5, None, 5e7),
    ("5 Lac", 5, 5e5, None),
    ("5 Lakh", None, 5e5, None),
    ("5L", None, None, 5e5),
    ("2K", None, None, 2000),
    ("12.5%", 12.5, 12.5, 12.5),
    ("(12)", None, -12, None),
    ("300 / 200", None, 1.5, None),
    ("1d", None, None, None),
    ("--", None, None, None),
]


def make_company_facts(spark, values: dict):
    return make_df(spark, to_fact_rows("A", values), "company_facts")


def make_open_prices(spark, values: list):
    rows = [
        ("A", date(2024, 1, day), value) for day, value in enumerate(values, start=1)
    ]
    return make_df(spark, rows, "ticker string, trade_date date, open_price double")


def test_amount_parsers(spark):
    text = F.col("text")
    null_number = F.lit(None).cast("double")
    parsed_df = make_df(
        spark, [row[:1] for row in AMOUNT_PARSING_CASES], "text string"
    ).select(
        text,
        parse_scraped_number(text),
        parse_amount(null_number, text),
        parse_suffixed_amount(null_number, text),
    )
    assert parsed_df.collect() == AMOUNT_PARSING_CASES


@pytest.mark.parametrize(
    ("exact", "source"), [(False, "OPM %"), (True, "Operating Profit")]
)
def test_short_alias_matches_substrings_unless_exact_match_is_required(
    spark, exact, source
):
    rules = RuleBook(
        [Rule(1, "alias", "EBIT", "operating profit"), Rule(2, "alias", "EBIT", "op")]
    )
    mapped = facts.map_aliases(
        make_company_facts(spark, {"Operating Profit": 50, "OPM %": 12}), rules, exact
    )
    assert mapped.filter("fact_key = 'EBIT'").first().source_key == source


@pytest.mark.parametrize(("zero_debt", "expected"), [(False, None), (True, 0.0)])
def test_zero_debt_is_treated_as_null_unless_allowed(spark, zero_debt, expected):
    inputs = fact_ratios.extract_ratio_inputs(
        make_company_facts(spark, {"Debt": 0, "Equity Capital": 1, "Reserves": 9})
    )
    ratios = fact_ratios.with_balance_sheet_ratios(inputs, zero_debt)
    assert ratios.first().debt_to_equity == expected


def test_growth_lookback_counts_observations(spark):
    series = statements.extract_statement_series(
        make_company_facts(spark, {"ROE % (Mar 2021)": 100, "ROE % (Mar 2024)": 200})
    )
    measures = statements.compute_series_measures(series).first()
    assert measures.cagr_1 == pytest.approx(25.992105)
    assert (measures.cagr_3, measures.slope) == (None, None)


def test_symmetric_series_has_exactly_zero_slope(spark):
    values = enumerate([11.37, 93.11, 57.03, 93.11, 11.37], start=2020)
    sales = make_company_facts(
        spark, {f"Sales+ (Mar {year})": value for year, value in values}
    )
    assert (
        statements.compute_series_measures(statements.extract_statement_series(sales))
        .first()
        .slope
        == 0
    )


@pytest.mark.parametrize(("march_in_both", "yoy"), [(False, None), (True, 400.0)])
def test_quarterly_sales_growth_requires_march_quarter(spark, march_in_both, yoy):
    periods = ["Jun 2023", "Sep 2023", "Dec 2023", "Mar 2024", "Jun 2024"]
    sales = make_company_facts(
        spark, {f"Sales+ ({period})": n for n, period in enumerate(periods, start=1)}
    )
    series = statements.extract_statement_series(sales, march_in_both=march_in_both)
    assert (
        statements.compute_series_measures(series)
        .filter("freq = 'quarterly'")
        .first()
        .yoy
        == yoy
    )


def test_health_score(spark):
    ratios = spark.sql(
        "SELECT 4D interest_coverage, 0.5D debt_to_equity, 0.25D debt_to_assets"
    )
    assert ratios.select(health_score()).first()[0] == pytest.approx(0.980829)


@pytest.mark.parametrize(("positive_only", "peg"), [(False, -0.1), (True, None)])
def test_widening_loss_counts_as_growth(spark, positive_only, peg):
    stock = spark.sql(
        "SELECT -1D profit_2021, -8D profit_2024, -1D sales_2021, 2D sales_2024, -10D pe"
    )
    row = screens.with_growth_and_peg(stock, positive_only=positive_only).first()
    assert (row.profit_cagr, row.sales_cagr, row.peg) == (100, None, peg)


def test_custom_screen_is_scored_from_its_terms(spark):
    stocks = make_df(
        spark, zip("ABCDE", [1, 2, 2, 5, None]), "symbol string, beta double"
    )
    low_beta_screen = {
        "calm": [screens.ScreenTerm("beta", 1.0, 0.5, lower_is_better=True)]
    }
    scores = screens.screen_scores(stocks, low_beta_screen)
    assert column(scores, "calm_score", "symbol") == [0.75, 0.375, 0.375, 0, 0.5]


def test_wide_price_matrices_are_unpivoted_to_panel(spark):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    schema = "trade_date date, `A.NS` double, `B.NS` double"
    wide_opens = make_df(spark, [(day1, 1, None), (day2, 2, None)], schema)
    wide_closes = make_df(spark, [(day2, 3, 9)], schema)
    panel = prices.build_price_panel(
        prices.unpivot_price_matrices(wide_opens, wide_closes)
    )
    assert sorted(panel.collect()) == [("A.NS", day1, 1, None), ("A.NS", day2, 2, 3)]


def test_target_is_clipped_forward_return(spark):
    returns = prices.with_forward_returns(make_open_prices(spark, [100, 120, 114]))
    assert column(returns, "target", "trade_date") == [0.1, pytest.approx(-0.05), None]


@pytest.mark.parametrize(
    ("pad", "expected"), [(True, [None, 0, 0.25]), (False, [None] * 3)]
)
def test_missing_price_is_forward_filled_only_with_padding(spark, pad, expected):
    returns = prices.with_forward_returns(
        make_open_prices(spark, [100, None, 125]), pad
    )
    assert column(returns, "open_return", "trade_date") == expected


def make_feature_table(spark, **values: list[float | None]):
    """Build a feature table from one list per feature, with one value per company."""
    rows = [
        (0, f"S{i:04d}", dict(zip(values, row)))
        for i, row in enumerate(zip(*values.values()))
    ]
    return make_df(
        spark, rows, "cohort int, symbol string, features map<string, double>"
    )


def test_outliers_are_capped_at_interpolated_percentiles(spark):
    table = make_feature_table(spark, x=[1, 2, 4, 100, None])
    clipped = features.to_long_format(
        features.winsorize(table, features.feature_quantiles(table))
    )
    assert column(clipped, "value", "symbol") == pytest.approx(
        [1.03, 2, 4, 97.12, None]
    )


def test_factor_weights_are_renormalized_over_available_features(spark):
    # The z-scores are -1, 0, 1 for an increasing feature, and 0 for a constant or a single non-null value.
    table = make_feature_table(
        spark,
        roce=[10, 20, 30],
        roe=[5, 5, 5],
        debt_to_assets=[1, 2, 3],
        sales_yoy=[None, 8, None],
    )
    actual = to_records(with_quality_factors(table).filter("symbol = 'S0002'"))[0]
    expected = {"profitability": 4 / 7, "safety": -1, "growth": 0, "composite": -3 / 28}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("partitions", [3, 4, 7])
def test_constant_feature_has_exactly_zero_z_score(spark, partitions):
    constants = {
        "roce": 3.3,
        "pe": 14.9,
        "roe": 25.17,
        "op_margin": 0.1,
        "sales_yoy": 1e9 / 7,
    }
    table = make_feature_table(
        spark, **{name: [value] * 1_193 for name, value in constants.items()}
    )
    table = table.repartition(partitions, "symbol").checkpoint()
    assert set(
        column(features.to_long_format(features.standardize(table)), "value", "symbol")
    ) == {0}
    analysis = FundamentalAnalysis(table, make_df(spark, [], "watchlist"))
    scores = analysis.ranking.select("alpha", "value_score", *analysis.factor_names)
    assert set(scores.collect()) == {(0,) * 7}


def test_pivot_levels_use_previous_day_with_bars(spark):
    rows = [
        ("A", datetime(2024, 1, 2, 9), 100, 110, 95, 101),
        ("A", datetime(2024, 1, 2, 14, 45), 101, 108, 90, 106),
        ("A", datetime(2024, 3, 9, 15), 100, 100, 100, 100),
    ]
    bars = make_df(spark, rows, "intraday_bars")
    levels_df = signals.with_pivot_levels(
        bars, signals.daily_pivot_levels(bars)
    ).orderBy("ts")
    actual = levels_df.select(
        "pivot_price", "resistance", "support", "in_session"
    ).collect()
    assert actual == [
        (None, None, None, False),
        (None, None, None, True),
        (102, 114, 94, False),
    ]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, (13.33, 2.4, 3.75, 7.5)),
        ({"Stock P/E": 13.33, "Book Value": -1}, (None, 2.4, None, 7.5)),
        ({"Net Profit+ (Mar 2024)": -90}, (None, 2.4, 3.75, -7.5)),
        ({"Book Value": "n.a."}, (None,) * 4),
    ],
)
def test_valuation_ratios(spark, changes, expected):
    base_facts = {"Market Cap": "1,200 Cr.", "Current Price": 150, "Book Value": 40}
    base_facts |= {
        "Sales+ (Mar 2023)": 1,
        "Sales+ (Mar 2024)": 500,
        "Net Profit+ (Mar 2024)": 90,
    }
    inputs = fact_ratios.extract_ratio_inputs(
        make_company_facts(spark, base_facts | changes)
    )
    ratio_columns = (
        "calculated_pe",
        "price_to_sales",
        "calculated_pb",
        "earnings_yield",
    )
    assert (
        fact_ratios.with_valuation_ratios(inputs).select(*ratio_columns).first()
        == expected
    )


@pytest.mark.parametrize(
    ("stated", "expected"),
    [
        ({"Revenue": 3, "Sales": 2}, [(2e7, "Sales")]),
        ({"Sales": "n.a.", "SALES": 4, "Revenue": "5 Lakh"}, [(5e5, "Revenue")]),
        ({"sales": 1, "SALES": 4}, [(4e7, "SALES")]),
        ({"sales": 1, "SALES": "n.a.", " Revenue": 3}, []),
    ],
)
def test_metric_resolves_to_first_exact_key_with_parseable_value(
    spark, stated, expected
):
    keys = enumerate(["Sales", "Revenue"])
    rules = RuleBook(
        [Rule(number, "metric", "sales", key, 1e7) for number, key in keys]
    )
    resolved = statements.resolve_metrics(make_company_facts(spark, stated), rules)
    assert resolved.select("value", "source_key").collect() == expected


def test_unmatched_end_tags_are_parsed_in_linear_time():
    start_time = time.process_time()
    page = Page("<div>" * 50_000 + "</b>" * 50_000 + "x")
    assert page.text(page.find("div")[-1]) == "x"
    assert time.process_time() - start_time < 5
