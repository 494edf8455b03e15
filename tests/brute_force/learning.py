"""Reference KNN imputation, PCA, clustering and regression on in-memory matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import Rows, to_records


def pivot_by_symbol(rows: Rows, pivot_col: str, value_col: str) -> pd.DataFrame:
    """Pivot long-format rows to one row per symbol, sorted by symbol."""
    wide = pd.DataFrame(to_records(rows)).pivot(
        index="symbol", columns=pivot_col, values=value_col
    )
    return wide.astype(float)


def donors_by_distance(
    table: pd.DataFrame,
) -> dict[tuple[str, str], list[tuple[float, str]]]:
    """Map each missing (symbol, feature) to its candidate donors and distances, nearest first."""
    values, donors = table.to_numpy(), {}
    for row, col in zip(*np.nonzero(np.isnan(values))):
        squared_diffs = (values - values[row]) ** 2
        shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
        candidates = np.flatnonzero((shared_counts > 0) & ~np.isnan(values[:, col]))
        distances = np.sqrt(
            np.nansum(squared_diffs[candidates], axis=1)
            * values.shape[1]
            / shared_counts[candidates]
        )
        rounded = (float(f"{distance:.11e}") for distance in distances)
        donors[table.index[row], table.columns[col]] = sorted(
            zip(rounded, table.index[candidates])
        )
    return donors


def knn_impute(table: pd.DataFrame) -> pd.DataFrame:
    imputed = table.copy()
    for (symbol, feature), donors in donors_by_distance(table).items():
        neighbors = [name for _, name in donors[:5]] or table.index
        imputed.loc[symbol, feature] = table.loc[neighbors, feature].mean()
    return imputed


def principal_components(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the projections onto the retained components and their explained variance ratios."""
    u, singular_values, _ = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    n_components = max(min(8, values.shape[1], len(values) - 1), 1)
    return (u * singular_values)[:, :n_components], (
        singular_values**2 / (singular_values**2).sum()
    )[:n_components]


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(others - point, axis=1) for point in points])


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_kmeans_cost(points: np.ndarray, n_clusters: int, restarts: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centers = points[rng.integers(len(points), size=1)]
        while len(centers) < n_clusters:
            weights = pairwise_distances(centers, points).min(axis=0) ** 2
            centers = np.vstack(
                [centers, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(60):
            centers = cluster_means(
                points, pairwise_distances(centers, points).argmin(axis=0)
            )
        costs.append((pairwise_distances(centers, points).min(axis=0) ** 2).sum())
    return min(costs)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for point_label, distances in zip(labels, pairwise_distances(points, points)):
        n_peers = (labels == point_label).sum() - 1
        inter_dists = [
            distances[labels == label].mean() for label in set(labels) - {point_label}
        ]
        intra_dist = distances[labels == point_label].sum() / max(n_peers, 1)
        scores.append(
            (min(inter_dists) - intra_dist) / max(min(inter_dists), intra_dist)
            if n_peers and inter_dists
            else 0
        )
    return float(np.mean(scores))


def assert_good_clusters(points: np.ndarray, labels: np.ndarray, slack: float) -> None:
    """Assert that the clustering has converged and its cost is within `slack` of the best found.

    `labels` must be in symbol order, with clusters numbered by first appearance.
    """
    n_clusters = len(set(labels))
    assert list(dict.fromkeys(labels)) == list(range(n_clusters))
    centroid_dists = pairwise_distances(points, cluster_means(points, labels))
    assigned_dists = centroid_dists[np.arange(len(points)), labels]
    assert (assigned_dists <= centroid_dists.min(axis=1) + 1e-9).mean() >= 0.98
    assert (assigned_dists**2).sum() <= (1 + slack) * best_kmeans_cost(
        points, n_clusters, 15
    ) + 1e-9


def linear_squared_errors(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: list[str]
) -> np.ndarray:
    """Return the squared test errors of a least-squares fit with an intercept."""
    x_train, x_test = (
        df[features].assign(one=1.0).to_numpy(float) for df in (train_df, test_df)
    )
    weights = np.linalg.lstsq(x_train, train_df["target"].to_numpy(), rcond=None)[0]
    return (x_test @ weights - test_df["target"].to_numpy()) ** 2
