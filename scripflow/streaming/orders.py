"""Convert the alert stream into orders and rejections, processing each alert exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.functions.numbers import is_price
from scripflow.operators.alerts import validate_alerts
from scripflow.operators.orders import (
    ORDER_SCHEMA,
    OrderSettings,
    build_bracket_orders,
    size_alerts,
)
from scripflow.session import materialize
from scripflow.sources.inputs import Inputs
from scripflow.sources.schemas import SCHEMAS
from scripflow.sources.tables import AppendOnlyTable
from scripflow.streaming.history import EventHistory

REDACTION_MASK = "***"


class OrderProcessor:
    """Write orders to the order table and rejected alerts to a quarantine table.

    Prices and quotes are looked up as of each alert's event time, so a late or replayed batch
    produces the same result as one processed on time.
    """

    def __init__(self, inputs: Inputs, output: str, settings: OrderSettings):
        rejection_schema = f"{SCHEMAS['alerts']}, outcome string"
        self.inputs = inputs
        self.settings = settings
        self.orders = AppendOnlyTable(
            inputs.spark, f"{output}/orders", ORDER_SCHEMA, ["alert_id"], "ts"
        )
        self.rejections = AppendOnlyTable(
            inputs.spark,
            f"{output}/rejected_alerts",
            rejection_schema,
            ["alert_id"],
            "ts",
        )
        self.ticks = EventHistory(
            inputs, output, "ticks", "symbol", ("ts", "tick_id"), is_price("price")
        )
        self.quotes = EventHistory(
            inputs, output, "broker_quotes", "trading_symbol", ("quoted_at", "quote_id")
        )

    def handle(self, alerts: DataFrame) -> None:
        """Process a batch of alerts, skipping those already recorded as orders or rejections."""
        settings = self.settings
        watchlist = self.inputs.table("watchlist")
        unprocessed = self._undecided(alerts.select("alert_id", "ts", "body"))
        validated = materialize(validate_alerts(unprocessed, settings.passphrase))
        accepted = validated.filter("outcome = 'accepted'")
        ticks = self.ticks.answering(accepted.filter("alert_price <= 0"))
        sized = materialize(size_alerts(validated, ticks, watchlist, settings))
        rejected = validated.filter("outcome != 'accepted'").unionByName(
            sized.filter("outcome != 'sized'"), allowMissingColumns=True
        )
        if settings.passphrase:
            redacted_body = F.replace(
                "body", F.lit(settings.passphrase), F.lit(REDACTION_MASK)
            )
            rejected = rejected.withColumn("body", redacted_body)
        orders = build_bracket_orders(sized, self.quotes.answering(accepted), settings)
        self.orders.add(materialize(orders))
        self.rejections.add(rejected)

    def outcomes(self) -> DataFrame:
        """Return all processed alerts: the orders, with outcome 'ordered', and the rejections."""
        orders = self.orders.read().withColumn("outcome", F.lit("ordered"))
        return orders.unionByName(self.rejections.read(), allowMissingColumns=True)

    def _undecided(self, alerts: DataFrame) -> DataFrame:
        (dates,) = alerts.agg(F.collect_set(F.col("ts").cast("date"))).first()
        orders, rejections = (
            table.on(dates) for table in (self.orders, self.rejections)
        )
        processed_keys = orders.select("alert_id", "ts").union(
            rejections.select("alert_id", "ts")
        )
        return alerts.distinct().join(processed_keys, ["alert_id", "ts"], "left_anti")
