"""Queries for imputation, clustering and the return model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.functions.expressions import nested_literal
from scripflow.jobs import fundamentals, hybrid
from scripflow.ml import clustering, imputation, kmeans, projection, returns
from scripflow.ml.points import to_points
from scripflow.operators import features as ft
from scripflow.operators import panels
from scripflow.operators.fundamentals import SCORES
from scripflow.operators.prices import TECHNICAL_FEATURES, technical_features
from scripflow.plans.fundamentals import point_in_time_ranking
from scripflow.session import materialize_as_parquet, new_scratch_path
from scripflow.sources.inputs import Inputs

NUM_PEER_CLUSTERS = 5
APPROX_KNN_SEARCH_FRACTION = 0.25
PANEL_BASE_COLUMNS = ("symbol", "trade_date", "ticker", "close_price", "target")


def knn_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing headline features with the mean of each company's five nearest neighbours."""
    imputed_df = imputation.knn_impute(_load_headline_features(spark, folder))
    flagged_df = imputed_df.withColumn("gaps", F.map_keys("donors"))
    return ft.to_long_format(flagged_df, "gaps").selectExpr(
        "symbol", "feature", "value", "array_contains(gaps, feature) AS imputed"
    )


def approx_knn_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Return imputed values for missing headline features, using approximate nearest neighbours."""
    imputed_df = imputation.knn_impute(
        _load_headline_features(spark, folder), reach=APPROX_KNN_SEARCH_FRACTION
    )
    return imputation.filled_gaps(imputed_df)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clip the headline features, impute missing values with medians and scale to unit variance."""
    features_df = _load_headline_features(spark, folder).withColumn(
        "raw", F.col("features")
    )
    imputed_df = clustering.clip_and_fill(features_df).withColumn(
        "filled", F.col("features")
    )
    return ft.to_long_format(ft.standardize(imputed_df), "raw", "filled").selectExpr(
        "symbol",
        "feature",
        "filled[feature] AS filled_value",
        "raw[feature] IS NULL AS imputed",
        "value AS z",
    )


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project the standardised headline features onto at most eight principal components."""
    pca_result = _compute_pca_projection(spark, folder)
    explained_ratios = nested_literal(pca_result.explained, "array<double>")
    coordinates = F.posexplode("point").alias("axis", "coordinate")
    return pca_result.points.select("symbol", coordinates).select(
        "symbol",
        (F.col("axis") + 1).alias("component"),
        "coordinate",
        explained_ratios[F.col("axis")].alias("explained_ratio"),
    )


def choose_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster assignments and silhouette scores for k = 2 to 10, flagging the chosen k."""
    pca_result = _compute_pca_projection(spark, folder)
    trials = clustering.try_cluster_counts(pca_result)
    trial_metrics = nested_literal(
        [
            {"silhouette": trial.silhouette, "eligible": trial.eligible}
            for trial in trials
        ],
        "array<struct<silhouette double, eligible boolean>>",
    )
    return (
        kmeans.assign_clusters(
            pca_result.points, {trial.k: trial.model for trial in trials}
        )
        .withColumn("verdict", trial_metrics[F.col("k") - clustering.MIN_CLUSTERS])
        .withColumn("chosen", F.col("k") == clustering.choose_cluster_count(trials))
        .select("k", "symbol", "cluster", "verdict.*", "chosen")
    )


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each company to one of five peer clusters using k-means."""
    points_df = _compute_pca_projection(spark, folder).points
    return kmeans.assign_clusters(
        points_df, kmeans.fit_kmeans(points_df, [NUM_PEER_CLUSTERS])
    ).drop("k")


def cluster_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the investable stocks on all fundamental features."""
    return clustering.cluster_stocks(
        fundamentals.create_analysis(Inputs(spark, folder))
    )


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each stock cluster by its size and median feature values."""
    return fundamentals.cluster_profiles(
        Inputs(spark, folder), new_scratch_path(spark, "clusters")
    )


def train_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on the latest five years, then score the training rows and the last date."""
    panel_df = _build_model_panel(Inputs(spark, folder).table("daily_bars"))
    predictions_df = returns.predict_latest(panel_df, TECHNICAL_FEATURES)
    return predictions_df.select("ticker", "trade_date", "role", "target", "prediction")


def walk_forward_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-sample predictions for every test date, retraining the model for each fold."""
    bars_df = Inputs(spark, folder).table("daily_bars")
    folds_df = panels.walk_forward_folds(bars_df)
    predictions_df = returns.walk_forward_predict(
        _build_model_panel(bars_df), folds_df, TECHNICAL_FEATURES
    )
    return predictions_df.select("ticker", "trade_date", "fold", "target", "prediction")


def hybrid_feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Join the investable stocks' technical features to their current scores and clusters."""
    inputs = Inputs(spark, folder)
    ranking_df = fundamentals.rank_with_clusters(fundamentals.create_analysis(inputs))
    return hybrid.feature_panel(inputs, ranking_df).select(
        *PANEL_BASE_COLUMNS, *panels.HYBRID_FEATURES
    )


def point_in_time_feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Join the test period's technical features to the point-in-time universe and scores."""
    inputs = Inputs(spark, folder)
    bars_df = inputs.table("daily_bars")
    rankings_df = point_in_time_ranking(spark, folder)
    folds_df = panels.walk_forward_folds(bars_df)
    panel_df = panels.point_in_time_panel(
        bars_df, rankings_df, inputs.table("watchlist"), folds_df
    )
    return panel_df.select(*PANEL_BASE_COLUMNS, *TECHNICAL_FEATURES, "as_of", *SCORES)


def hybrid_walk_forward_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hybrid model's daily out-of-sample long and short holdings and equity."""
    output_path = new_scratch_path(spark, "evaluation")
    equity_df = hybrid.walk_forward_evaluation(Inputs(spark, folder), output_path)
    return equity_df.select("side", "trade_date", "holdings", "equity")


def point_in_time_walk_forward_evaluation(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Compare the model's holdings and equity using point-in-time versus look-ahead scores."""
    output_path = new_scratch_path(spark, "look-ahead")
    equity_df = hybrid.point_in_time_evaluation(Inputs(spark, folder), output_path)
    return equity_df.select(
        "basis", "side", "trade_date", "as_of", "candidates", "holdings", "equity"
    )


def hybrid_trade_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hybrid model's next-day long and short trades, with targets and stops."""
    return hybrid.trade_plan(
        Inputs(spark, folder), new_scratch_path(spark, "trade-plan")
    )


def _build_model_panel(bars_df: DataFrame) -> DataFrame:
    columns = (*returns.ROW_KEY, *TECHNICAL_FEATURES, "target", "scorable", "trainable")
    return materialize_as_parquet(technical_features(bars_df).select(*columns))


def _load_headline_features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.build_headline_features(Inputs(spark, folder).facts)


def _compute_pca_projection(spark: SparkSession, folder: str) -> projection.Projection:
    scaled_df = ft.standardize(
        clustering.clip_and_fill(_load_headline_features(spark, folder))
    )
    return projection.pca_project(to_points(scaled_df))
