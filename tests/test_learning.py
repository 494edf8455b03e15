"""Test imputation, PCA and k-means against in-memory reference implementations."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from scripflow.operators.features import (
    to_long_format,
    build_feature_table,
    with_single_cohort,
)
from scripflow.plans import learning
from tests.brute_force import learning as brute
from tests.support import run_sql_definition, column, make_df, group_rows, to_records


@pytest.fixture(scope="module")
def standardized(market) -> list[dict]:
    return to_records(run_sql_definition("standardize_features", market))


@pytest.fixture(scope="module")
def headline(market, standardized) -> pd.DataFrame:
    values = brute.pivot_by_symbol(
        run_sql_definition("distinct_facts", market), "fact_key", "num_value"
    )
    return values[sorted(group_rows(standardized, "feature"))]


@pytest.fixture(scope="module")
def components(standardized) -> tuple[np.ndarray, np.ndarray]:
    return brute.principal_components(
        brute.pivot_by_symbol(standardized, "feature", "z").to_numpy()
    )


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    """Return features with heavy tails, ties, one-third identical rows, and rows with 0-1 values."""
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal([6, 4, 2, 1, 0], [2, 1, 1, 1, 0.5], (900, 5)))
    values[rng.random(values.shape) < 0.15] = np.nan
    values[::3] = [400, np.nan, 7, 3, 1]
    values[1], values[2, :4] = np.nan, np.nan
    return pd.DataFrame(values, [f"S{n:03d}" for n in range(900)], list("abcde"))


def to_feature_table(spark, features_pdf: pd.DataFrame):
    rows = [
        (symbol, feature, value)
        for (symbol, feature), value in features_pdf.stack().items()
    ]
    values_df = make_df(spark, rows, "symbol string, feature string, value double")
    companies_df = make_df(
        spark, [(symbol,) for symbol in features_pdf.index], "symbol string"
    )
    return build_feature_table(
        with_single_cohort(companies_df), with_single_cohort(values_df)
    )


def to_points_df(spark, values):
    rows = [(f"S{i:05d}", list(point)) for i, point in enumerate(values)]
    return make_df(spark, rows, "symbol string, point array<double>")


def union_cohorts(dfs_by_cohort: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.withColumn("cohort", F.lit(name)) for name, df in dfs_by_cohort.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs).repartition(3)


def assert_near_donors(imputed_rows: list[dict], features_pdf: pd.DataFrame) -> None:
    candidates = brute.donors_by_distance(features_pdf)
    is_nearest = []
    assert sorted((row["symbol"], row["feature"]) for row in imputed_rows) == sorted(
        candidates
    )
    for row in imputed_rows:
        distances = {name: d for d, name in candidates[row["symbol"], row["feature"]]}
        nearest_distances = sorted(distances.values())[:5]
        assert len(set(row["donors"])) == len(nearest_distances)
        donor_values = features_pdf.loc[
            row["donors"] or features_pdf.index, row["feature"]
        ]
        assert row["value"] == pytest.approx(donor_values.mean())
        is_nearest += [
            distances[name] <= nearest_distances[-1] for name in row["donors"]
        ]
    assert np.mean(is_nearest) >= 0.8


def test_knn_impute_fills_missing_values_with_neighbor_mean(spark, market, headline):
    rows = to_records(learning.knn_impute(spark, market))
    np.testing.assert_allclose(
        brute.pivot_by_symbol(rows, "feature", "value"), brute.knn_impute(headline)
    )
    np.testing.assert_array_equal(
        brute.pivot_by_symbol(rows, "feature", "imputed"), headline.isna()
    )


def test_pca_matches_svd(spark, market, components):
    expected, explained_ratios = components
    rows = to_records(learning.pca_project(spark, market))
    actual = brute.pivot_by_symbol(rows, "component", "coordinate").to_numpy()
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        brute.pivot_by_symbol(rows, "component", "explained_ratio").iloc[0],
        explained_ratios,
    )


def test_kmeans_finds_five_near_optimal_clusters(spark, market, components):
    points = components[0]
    clusters_df = learning.kmeans_clusters(spark, market)
    labels = np.array(column(clusters_df, "cluster", "symbol"))
    assert labels.max() == 4
    brute.assert_good_clusters(points, labels, slack=0.15)
    offsets = points - brute.cluster_means(points, labels)[labels]
    np.testing.assert_allclose(
        column(clusters_df, "distance", "symbol"),
        np.linalg.norm(offsets, axis=1),
        atol=1e-8,
    )


def test_chosen_cluster_count_has_best_eligible_silhouette(spark, market, components):
    trials = (
        learning.choose_cluster_count(spark, market).toPandas().sort_values("symbol")
    )
    assert sorted(set(trials.k)) == list(range(2, 11))
    for _, trial in trials.groupby("k"):
        labels = trial.cluster.to_numpy()
        brute.assert_good_clusters(components[0], labels, slack=0.2)
        np.testing.assert_allclose(
            trial.silhouette, brute.silhouette(components[0], labels), atol=1e-6
        )
        assert set(trial.eligible) == {np.bincount(labels).min() >= 3}
    best_k = trials[trials.eligible].sort_values("silhouette").k.iloc[-1]
    assert set(trials[trials.chosen].k) == {best_k}
