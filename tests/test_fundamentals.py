"""End-to-end tests for fundamental analysis on a single snapshot and on snapshot history."""

from __future__ import annotations

from datetime import datetime, time

import numpy as np
import pandas as pd
import pytest

from scripflow.jobs import fundamentals as jobs
from scripflow.operators.fundamentals import AnalysisSettings
from scripflow.operators.statements import list_company_feature_names
from scripflow.plans import fundamentals, learning
from scripflow.sources.inputs import Inputs
from tests.brute_force import documents
from tests.brute_force import learning as brute
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    column,
    group_rows,
    read_output_rows,
    to_records,
    read_input_rows,
    drop_columns,
    write_tables,
)


@pytest.fixture(scope="module")
def output(spark, market, tmp_path_factory) -> str:
    """Run the ranking job once and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("ranking"))
    jobs.fundamental_ranking(Inputs(spark, market), output_dir)
    return output_dir


@pytest.fixture(scope="module")
def clipped(market) -> pd.DataFrame:
    return brute.pivot_by_symbol(
        run_sql_definition("winsorized_fundamentals", market), "feature", "value"
    )


@pytest.fixture(scope="module")
def dated_rankings(market) -> list[dict]:
    rows = []
    for as_of in run_sql_definition("walk_forward_folds", market)[
        "test_start"
    ].to_pylist():
        cutoff = datetime.combine(as_of, time.min)
        prior_docs = [
            d
            for d in read_input_rows(market, "snapshot_docs")
            if d["written_at"] < cutoff
        ]
        facts = documents.get_latest_facts(prior_docs)
        snapshot_id_by_symbol = {fact["symbol"]: fact["snapshot_id"] for fact in facts}
        ranking = run_sql_definition(
            "alpha_ranking",
            market,
            company_facts=make_arrow_table(facts, "company_facts"),
        )
        for row in drop_columns(ranking, "warnings"):
            rows.append(
                row
                | {"as_of": as_of, "snapshot_id": snapshot_id_by_symbol[row["symbol"]]}
            )
    return rows


def make_small_market(spark, market, data_dir, companies: dict[str, dict]) -> Inputs:
    facts = [
        fact
        for symbol, values in companies.items()
        for fact in documents.to_fact_rows(symbol, values)
    ]
    return Inputs(
        spark,
        write_tables(
            data_dir,
            company_facts=facts,
            key_rules=read_input_rows(market, "key_rules"),
        ),
    )


def test_job_writes_ranking_and_reports(spark, market, output):
    expected = run_sql_definition("alpha_ranking", market)
    ranking = read_output_rows(spark, output, "ranking")
    assert_same_rows(
        [{name: row[name] for name in expected.column_names} for row in ranking],
        expected,
    )
    reports = {
        "missing_values": "missingness_report",
        "factors": "factor_report",
        "risks": "risk_counts",
    }
    for table, definition in reports.items():
        assert_same_rows(
            read_output_rows(spark, output, table),
            run_sql_definition(definition, market),
        )


def test_every_company_and_feature_is_accounted_for(spark, market, output):
    feature_rows = to_records(run_sql_definition("company_fundamentals", market))
    removed_by_filter = {
        row["filter"]: row["removed"]
        for row in read_output_rows(spark, output, "filters")
    }
    assert all(
        removed_by_filter[name] > 0
        for name in ("core_data", "blocked", "size", "solvency")
    )
    ranked_count = len(read_output_rows(spark, output, "ranking"))
    assert sum(removed_by_filter.values()) + ranked_count == len(
        group_rows(feature_rows, "symbol")
    )
    dropped_features = [
        row["feature"] for row in read_output_rows(spark, output, "dropped_features")
    ]
    all_features = list_company_feature_names(Inputs(spark, market).rule_book)
    assert sorted([*dropped_features, *group_rows(feature_rows, "feature")]) == sorted(
        all_features
    )


def test_stocks_are_clustered_on_imputed_standardized_pca_features(
    spark, market, output, clipped
):
    factors = (
        run_sql_definition("quality_factors", market).to_pandas().set_index("symbol")
    )
    imputed = brute.knn_impute(clipped.drop(columns="equity").join(factors))
    standardized = ((imputed - imputed.mean()) / imputed.std(ddof=0)).fillna(0)
    points, _ = brute.principal_components(standardized.to_numpy())
    labels = np.array(
        column(read_output_rows(spark, output, "ranking"), "cluster", "symbol")
    )
    brute.assert_good_clusters(points, labels, slack=0.2)


def test_cluster_profiles_report_medians_of_winsorized_values(spark, output, clipped):
    rows_by_cluster = group_rows(read_output_rows(spark, output, "ranking"), "cluster")
    profiles = read_output_rows(spark, output, "cluster_profiles")
    assert len(profiles) == len(rows_by_cluster)
    for profile in profiles:
        symbols = [row["symbol"] for row in rows_by_cluster[profile["cluster"]]]
        assert (profile["stocks"], profile["first_symbol"]) == (
            len(symbols),
            min(symbols),
        )
        assert profile["too_small"] == (len(symbols) < 5)
        for feature in ("market_cap", "pe", "roce", "growth_cagr", "op_margin"):
            assert profile[feature] == pytest.approx(
                clipped.loc[symbols, feature].median(), abs=0.00501
            )


def test_settings_filter_on_leverage_and_do_not_rank_negative_pe_as_cheap(
    spark, market, tmp_path
):
    pe_and_debt = {
        "A": (-50, 1),
        "B": (10, 2),
        "C": (20, 3),
        "D": (30, 4),
        "DEBTOR": (1, 6),
    }
    companies = {
        symbol: {"Stock P/E": pe, "Debt": debt, "Equity Capital": 1}
        for symbol, (pe, debt) in pe_and_debt.items()
    }
    settings = AnalysisSettings(derive_debt_to_equity=True, positive_pe_only=True)
    ranking = to_records(
        jobs.create_analysis(
            make_small_market(spark, market, tmp_path, companies), settings
        ).ranking
    )
    assert column(ranking, "symbol", "value_score") == ["D", "C", "A", "B"]
    assert column(ranking, "symbol", "safety") == ["D", "C", "B", "A"]


def test_empty_snapshot_produces_empty_ranking(spark, empty_market, tmp_path):
    assert jobs.fundamental_ranking(
        Inputs(spark, empty_market), str(tmp_path)
    ).isEmpty()
    assert set(read_output_rows(spark, tmp_path, "risks")[0].values()) == {0}


def test_close_prices_join_latest_snapshot_before_trade_date(spark, market):
    fact_keys = {
        "market_cap": "Market Cap",
        "pe": "Stock P/E",
        "roce": "ROCE",
        "roe": "ROE",
    }
    entries = (
        entry[0] | {"figures": {fact["fact_key"]: fact["num_value"] for fact in entry}}
        for entry in documents.parse_snapshot_entries(
            read_input_rows(market, "snapshot_docs")
        )
    )
    entries_by_symbol = group_rows(entries, "symbol")
    expected = []
    for bar in drop_columns(run_sql_definition("usable_prices", market), "open_price"):
        latest_facts = dict.fromkeys(["snapshot_id", "age_days", *fact_keys])
        for entry in entries_by_symbol[bar["ticker"].removesuffix(".NS")]:
            if (age_days := (bar["trade_date"] - entry["written_at"].date()).days) > 0:
                latest_facts = {
                    name: entry["figures"].get(key) for name, key in fact_keys.items()
                }
                latest_facts |= {
                    "snapshot_id": entry["snapshot_id"],
                    "age_days": age_days,
                }
        if bar["close_price"]:
            expected.append(bar | latest_facts)
    assert_same_rows(fundamentals.point_in_time_facts(spark, market), expected)


def test_point_in_time_ranking_matches_snapshot_ranking_for_each_date(
    spark, market, dated_rankings
):
    assert_same_rows(fundamentals.point_in_time_ranking(spark, market), dated_rankings)


def test_point_in_time_scores_apply_only_to_their_own_fold(
    spark, market, dated_rankings
):
    panel_df = learning.point_in_time_feature_panel(spark, market)
    test_end_by_start = {
        f["test_start"]: f["test_end"]
        for f in to_records(run_sql_definition("walk_forward_folds", market))
    }
    symbol_renames = {
        row["symbol"]: row["renamed_to"] for row in read_input_rows(market, "watchlist")
    }
    features_by_ticker = group_rows(
        to_records(run_sql_definition("technical_features", market)), "ticker"
    )
    expected = [
        {name: (bar | scores)[name] for name in panel_df.columns}
        for scores in dated_rankings
        for bar in features_by_ticker[
            f"{symbol_renames.get(scores['symbol']) or scores['symbol']}.NS"
        ]
        if scores["as_of"] <= bar["trade_date"] <= test_end_by_start[scores["as_of"]]
    ]
    assert_same_rows(panel_df, expected)
