"""End-to-end pipeline in a single stream: ticks to closed bars, strategy alerts and orders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from scripflow.operators.orders import OrderSettings
from scripflow.sources.inputs import Inputs
from scripflow.streaming.follower import StrategyRunner
from scripflow.streaming.orders import OrderProcessor
from scripflow.streaming.runner import StreamRun
from scripflow.streaming.signals import Strategy
from scripflow.streaming.ticks import BarBuilder

MINUTE = timedelta(minutes=1)


class TickPipeline:
    """Turn ticks into orders. Every stage is idempotent, so restarts never lose or duplicate rows.

    Each strategy batch ID is the minute up to which bars were closed, which also tells the next
    batch where to resume.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: str,
        run: StreamRun,
        strategy: Strategy,
        alert_table: str,
        orders: OrderSettings,
    ):
        self.builder = BarBuilder(inputs.spark, output)
        self.desk = OrderProcessor(
            inputs.using(ticks=self.builder.accepted.path), output, orders
        )
        bars = self.builder.closed.on([])
        self.alerts = StrategyRunner(
            inputs, output, run, strategy, bars, alert_table, self.desk.handle
        )
        self.alerts.publish()

    def add_in_order(self, ticks_df: DataFrame) -> None:
        """Ingest a micro-batch from a feed ordered by `received_at` and process the bars it closes.

        A bar closes once the feed passes its end by the maximum allowed delay, because any further
        tick for that bar would be rejected as late.
        """
        received_at = self.builder.add(ticks_df).received
        self.finish_bars(
            received_at and received_at - self.builder.max_delay_minutes * MINUTE
        )

    def finish_all_bars(self) -> None:
        """Close and process all remaining open bars at the end of the input."""
        latest_tick_ts = self.builder.newest_tick()
        self.finish_bars(
            latest_tick_ts and latest_tick_ts + self.builder.bar_minutes * MINUTE
        )

    def finish_bars(self, complete_until: datetime | None) -> None:
        """Close the bars that end at or before `complete_until` and write their alerts and orders."""
        processed_until = (
            self.alerts.number and datetime.min + self.alerts.number * MINUTE
        )
        self.builder.close_bars(complete_until, copied_until=processed_until)
        if (
            closed_until := self.builder.closed_until
        ) and processed_until != closed_until:
            bars = self.builder.finished(self.builder.closed, processed_until)
            self.alerts.advance(bars, (closed_until - datetime.min) // MINUTE)
