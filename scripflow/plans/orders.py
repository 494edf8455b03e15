"""Queries that convert stored alerts into priced orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripflow.operators import alerts, orders
from scripflow.operators.orders import OrderSettings
from scripflow.session import materialize
from scripflow.sources.inputs import Inputs

# Placeholder that the named queries use to sign and authenticate alerts. Jobs take a real passphrase.
DEMO_PASSPHRASE = "demo-phrase"
DEMO_SETTINGS = OrderSettings(passphrase=DEMO_PASSPHRASE)
ORDER_COLUMNS = ("quantity", "limit_price", "stop_distance", "target_distance")


def validate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, authenticate and normalise raw JSON alerts, recording a reason for each rejection."""
    return _load_validated_alerts(Inputs(spark, folder)).select(
        "alert_id", "ts", "outcome", "symbol", "trading_symbol", "side", "alert_price"
    )


def size_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Add a price and order quantity to each accepted alert, falling back to the last trade price."""
    return _load_sized_alerts(Inputs(spark, folder)).select(
        "alert_id", "symbol", "side", "outcome", "price", "price_source", "quantity"
    )


def bracket_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build a bracket order (limit price, stop distance, target distance) for each valid alert."""
    inputs = Inputs(spark, folder)
    sized_df = materialize(_load_sized_alerts(inputs).drop("body"))
    orders_df = orders.build_bracket_orders(
        sized_df, inputs.table("broker_quotes"), DEMO_SETTINGS
    )
    return orders_df.select("alert_id", "trading_symbol", "side", *ORDER_COLUMNS)


def _load_validated_alerts(inputs: Inputs) -> DataFrame:
    return alerts.validate_alerts(inputs.table("alerts").distinct(), DEMO_PASSPHRASE)


def _load_sized_alerts(inputs: Inputs) -> DataFrame:
    validated_df = materialize(_load_validated_alerts(inputs).drop("body"))
    ticks_df = inputs.table("ticks")
    watchlist_df = inputs.table("watchlist")
    return orders.size_alerts(validated_df, ticks_df, watchlist_df, DEMO_SETTINGS)
