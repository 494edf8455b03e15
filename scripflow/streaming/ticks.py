"""Build bars and last prices from the tick stream.

Spark's watermark drops ticks that are read late without reporting which ones. Here lateness is a
property of the tick itself, tables replace streaming state, and every rejected tick is quarantined
with its reason. The tables are partitioned by date, and each batch lists only the partitions for
its own dates.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.functions.times import EPOCH, time_slot, timestamp_ntz_literal
from scripflow.operators.bars import (
    BAR_MINUTES,
    MAX_TICK_DELAY_MINUTES,
    ticks_to_bars,
    validate_ticks,
)
from scripflow.session import run_concurrently, materialize
from scripflow.sources.schemas import PRICE_COLUMNS_DDL, SCHEMAS
from scripflow.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    AppendOnlyTable,
    TimeSpan,
)

BAR_SCHEMA = (
    f"symbol string, bar_start timestamp_ntz, {PRICE_COLUMNS_DDL}, tick_count bigint"
)
PRICE_SCHEMA = "symbol string, price double, ts timestamp_ntz, tick_id bigint"


class BatchProgress(NamedTuple):
    """The latest arrival time and the latest valid trade time in a batch."""

    received: datetime | None
    traded: datetime | None


class BarBuilder:
    """Maintain the tables that aggregate ticks into bars, regardless of the order ticks are read."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        bar_minutes: int = BAR_MINUTES,
        max_delay_minutes: int = MAX_TICK_DELAY_MINUTES,
    ):
        tick_schema = SCHEMAS["ticks"]
        self.bar_minutes = bar_minutes
        self.max_delay_minutes = max_delay_minutes
        self.accepted = AppendOnlyTable(
            spark, f"{output}/ticks", tick_schema, ["tick_id"], "ts"
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{output}/rejected_ticks",
            f"{tick_schema}, reason string",
            ["tick_id"],
            "ts",
        )
        self.bars = DatePartitionedTable(
            spark, f"{output}/bars", BAR_SCHEMA, ["symbol", "bar_start"], "bar_start"
        )
        self.closed = AppendOnlyTable(
            spark,
            f"{output}/closed_bars",
            f"{SCHEMAS['intraday_bars']}, tick_count bigint",
            ["symbol", "ts"],
            "ts",
            feeds_stream=True,
        )
        self._horizons = DatePartitionedTable(
            spark, f"{output}/closed_until", "ts timestamp_ntz", ["ts"], "ts"
        )

    @cached_property
    def closed_until(self) -> datetime | None:
        """The closing watermark: bars that start before this timestamp are final."""
        return _get_latest_timestamp(self._horizons)

    @cached_property
    def _copied_until(self) -> date | None:
        return self.closed.last_day()

    def add(self, ticks: DataFrame) -> BatchProgress:
        """Store a batch of ticks and rebuild the bars for the affected time slots.

        The batch is not materialized. It is read once for the summary and once for usable ticks.
        """
        validated, is_usable = (
            validate_ticks(ticks, self.max_delay_minutes),
            F.col("reason").isNull(),
        )
        if self.closed_until:
            is_usable &= F.col("ts") >= timestamp_ntz_literal(self.closed_until)
        summary = materialize(self._outline(validated, is_usable))
        (stats,) = summary.selectExpr(
            "max(last_received) AS received",
            "max(last_ts) FILTER (WHERE reason IS NULL) AS traded",
            "min(first_ts) FILTER (WHERE usable) AS first",
            "max(last_ts) FILTER (WHERE usable) AS last",
            "collect_set(day) FILTER (WHERE usable) AS days",
            "count_if(reason IS NULL AND NOT usable) AS stragglers",
        ).collect()
        unusable_ticks = summary.filter("NOT usable").select(validated.columns)
        slots = summary.filter("usable AND day IS NOT NULL").select("slot")
        time_span = stats.first, stats.last, stats.days
        writes = [
            lambda: self._reject(unusable_ticks, stats.stragglers > 0),
            lambda: self._accept(validated.filter(is_usable), time_span, slots),
        ]
        run_concurrently(self.bars.spark, lambda write: write(), writes)
        return BatchProgress(stats.received, stats.traded)

    def newest_tick(self) -> datetime | None:
        """Return the timestamp of the latest accepted trade."""
        return _get_latest_timestamp(self.accepted)

    def close_bars(
        self, complete_until: datetime | None, copied_until: datetime | None = None
    ) -> None:
        """Copy bars that end by `complete_until`, or by a previous call's watermark, to `closed`.

        Closed bars are immutable: a new tick for one of them is quarantined as 'bar_closed'.
        After a restart, pass `copied_until` if known to avoid copying that day's bars again.
        """
        if copied_until and copied_until == self.closed_until:
            self._copied_until = copied_until
        if complete_until:
            bar_duration = timedelta(minutes=self.bar_minutes)
            watermark = (
                complete_until - (complete_until - datetime(1970, 1, 1)) % bar_duration
            )
            if watermark > (self.closed_until or datetime.min):
                one_row = self._horizons.spark.range(1, numPartitions=1)
                self._horizons.upsert(
                    one_row.select(timestamp_ntz_literal(watermark).alias("ts")),
                    [watermark.date()],
                )
                self.closed_until = watermark
        if self.closed_until and self.closed_until != self._copied_until:
            final_bars = self.finished(self.bars, self._copied_until)
            self.closed.add(
                materialize(final_bars.withColumnRenamed("bar_start", "ts"))
            )
            self._copied_until = self.closed_until

    def finished(self, bars: DatePartitionedTable, since: date | None) -> DataFrame:
        """Return the finalized rows of a bar table, optionally from a timestamp or date onward."""
        is_final = F.col(bars.time) < timestamp_ntz_literal(self.closed_until)
        if since is None:
            return bars.read().filter(is_final)
        dates = map(
            date.fromordinal,
            range(since.toordinal(), self.closed_until.toordinal() + 1),
        )
        return bars.on(dates).filter(
            is_final & (F.col(bars.time) >= timestamp_ntz_literal(since))
        )

    def _outline(self, validated: DataFrame, is_usable: Column) -> DataFrame:
        """Summarize a batch: one row per distinct unusable tick and per slot of usable ticks."""
        # Default null timestamps to the epoch, since time slotting would drop those ticks.
        slot = time_slot(F.coalesce("ts", F.expr(EPOCH)), self.bar_minutes)[
            "start"
        ].alias("slot")
        with_slots = validated.select("*", slot, F.col("ts").cast("date").alias("day"))
        unusable_cols = (
            F.when(~is_usable, F.col(name)).alias(name) for name in validated.columns
        )
        return with_slots.groupBy(
            "day", "slot", is_usable.alias("usable"), *unusable_cols
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("received_at").alias("last_received"),
        )

    def _reject(self, unusable_ticks: DataFrame, has_late_ticks: bool) -> None:
        rejected = unusable_ticks.filter("reason IS NOT NULL")
        if has_late_ticks:
            late_ticks = unusable_ticks.filter("reason IS NULL")
            new_late_ticks = late_ticks.join(
                self.accepted.around(late_ticks)[0], "tick_id", "left_anti"
            )
            closed_bar_ticks = materialize(
                new_late_ticks.withColumn("reason", F.lit("bar_closed"))
            )
            rejected = rejected.unionByName(closed_bar_ticks)
        self.quarantine.add(rejected)

    def _accept(self, ticks: DataFrame, time_span: TimeSpan, slots: DataFrame) -> None:
        if dates := self.accepted.add(ticks.distinct(), time_span):
            slot = time_slot("ts", self.bar_minutes)["start"].alias("slot")
            # Safe to broadcast: at most one row per bar interval in the batch's time span.
            affected_slots = F.broadcast(slots)
            affected_ticks = (
                self.accepted.on(dates)
                .select("*", slot)
                .join(affected_slots, "slot", "left_semi")
            )
            self.bars.upsert(ticks_to_bars(affected_ticks, self.bar_minutes), dates)


def open_price_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of last prices per symbol. An older trade never overwrites a newer one."""
    return KeyedTable(
        spark, f"{output}/prices", PRICE_SCHEMA, ["symbol"], ["ts", "tick_id"]
    )


def _get_latest_timestamp(table: DatePartitionedTable) -> datetime | None:
    latest_date = table.last_day()
    return latest_date and table.on([latest_date]).agg(F.max(table.time)).first()[0]
