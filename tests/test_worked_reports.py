"""Report tests on small tables with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scripflow.operators import (
    bars,
    fact_reports,
    fundamental_reports,
    prices,
)
from scripflow.operators.features import with_single_cohort
from scripflow.sources.rules import Rule, RuleBook
from tests.brute_force.documents import to_fact_rows
from tests.support import make_df


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = to_fact_rows(
        "A", {"Adjusted ROE": 9, "roe": 12, "Stock P/E": 20}
    ) + to_fact_rows("B", {"X": 1})
    return make_df(spark, rows + rows[:1], "company_facts")


def make_stock_features(spark, **features: list):
    rows = [
        (f"S{i}", dict(zip(features, values)))
        for i, values in enumerate(zip(*features.values()))
    ]
    return with_single_cohort(
        make_df(spark, rows, "symbol string, features map<string, double>")
    )


def test_coverage_counts_name_once_when_multiple_keys_match(snapshot):
    rules = RuleBook([Rule(1, "coverage", "Returns", name) for name in ("ROE", "ROCE")])
    report = fact_reports.coverage_report(snapshot, rules)
    assert sorted(report.collect()) == [
        ("A", "Returns", 3, 1, 2, "1/2"),
        ("B", "Returns", 1, 0, 2, "0/2"),
    ]


def test_summary_counts_distinct_facts_and_catalog_names(spark, snapshot):
    rule_specs = [
        ("catalog", "a", "PE"),
        ("catalog", "b", "PE"),
        ("catalog", "b", "pe"),
    ]
    rule_specs.append(("audit", "key", "ROE"))
    rules = make_df(
        spark, [(i, *spec, 1.0) for i, spec in enumerate(rule_specs)], "key_rules"
    )
    assert fact_reports.snapshot_summary(snapshot, rules).collect() == [(2, 4, 2.0, 2)]


def test_audit_prefers_exact_match_over_earlier_partial_match(snapshot):
    rules = RuleBook([Rule(1, "audit", "key", "ROE"), Rule(2, "audit", "key", "P/E")])
    assert sorted(fact_reports.key_ratio_audit(snapshot, rules).collect()) == [
        ("A", "P/E", "partial", "Stock P/E", 20, None),
        ("A", "ROE", "exact", "roe", 12, None),
        ("B", "P/E", "not_found", None, None, None),
        ("B", "ROE", "not_found", None, None, None),
    ]


def test_missingness_lists_features_with_nulls_in_up_to_half_of_stocks(spark):
    feature_values = {
        "a": [1, 1, 1, None],
        "b": [1, 1, None, None],
        "c": [1, None, None, None],
        "d": [1] * 4,
    }
    report = fundamental_reports.missingness_report(
        make_stock_features(spark, **feature_values)
    )
    assert sorted(report.collect()) == [("a", 2, 1, 25, 4, 4), ("b", 1, 2, 50, 4, 4)]


def test_risk_counts_use_strict_thresholds_and_ignore_nulls(spark):
    feature_values = {"borrowings": [5, 4, 9, None], "equity": [2, 2, 0, 1]}
    table = make_stock_features(
        spark, **feature_values, interest_coverage=[1.9, 2, -3, None]
    )
    assert fundamental_reports.risk_counts(table).collect() == [(4, 1, 2)]


def test_factor_report_excludes_ties_from_above_median_count(spark):
    scores = make_df(spark, [(-3.0,), (0.0,), (0.0,), (3.0,)], "growth double")
    analysis = SimpleNamespace(factors=scores, factor_names=["growth"])
    (row,) = fundamental_reports.factor_report(analysis).collect()
    assert row == ("growth", 4, 0, pytest.approx(6**0.5), 0, 25)


def test_fair_price_requires_positive_pe_at_or_below_median(spark):
    table = make_stock_features(spark, pe=[5, 8, 10, 11, -2, None])
    scored = table.withColumn("alpha", F.expr("IF(symbol < 'S2', 0D, 1D)"))
    analysis = SimpleNamespace(scored=scored, quantiles={"pe": {"median": F.lit(10.0)}})
    assert fundamental_reports.quality_at_fair_price(analysis).collect() == [
        ("S2", 1, 10, 1, 10)
    ]


def test_momentum_one_year_lookback_excludes_start_boundary(spark):
    boundary_date = date(2023, 2, 28)
    first_date = date(2023, 3, 1)
    last_date = date(2024, 2, 29)
    closes = [
        ("A", boundary_date, 1.0),
        ("A", first_date, 80.0),
        ("A", last_date, 100.0),
        ("B", last_date, 0.0),
    ]
    table = make_df(
        spark, closes * 2, "ticker string, trade_date date, close_price double"
    )
    momentum = sorted(prices.price_momentum(table).collect())
    assert momentum == [("A", 2, first_date, last_date, 0.25), ("B", 0, None, None, 0)]


def test_resampling_assigns_saturday_to_next_week(spark):
    quotes = {(4, 10): (5, 9, 4, 6), (4, 11): (6, 7, 2, 3), (5, 10): (3, 8, 3, 7)}
    quotes[6, 10] = (1, 1, 1, 1)
    rows = [
        ("A", datetime(2024, 1, *day_hour), *ohlc) for day_hour, ohlc in quotes.items()
    ]
    resampled = bars.resample_bars(make_df(spark, rows, "intraday_bars")).collect()
    assert sorted(
        (row.timeframe, row.period_end.day, *row[3:]) for row in resampled
    ) == [
        *(
            ("day", 4, 5, 9, 2, 3, 2),
            ("day", 5, 3, 8, 3, 7, 1),
            ("day", 6, 1, 1, 1, 1, 1),
        ),
        *(("week", 5, 5, 9, 2, 7, 3), ("week", 12, 1, 1, 1, 1, 1)),
    ]
