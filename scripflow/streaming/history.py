"""Serve a batch's as-of lookups without rescanning the full event history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.times import timestamp_ntz_literal
from scripflow.session import broadcast_if_small
from scripflow.sources import files
from scripflow.sources.inputs import Inputs
from scripflow.sources.schemas import SCHEMAS
from scripflow.sources.tables import Table

# Allowed lateness for events, measured from the end of their day.
GRACE_PERIOD = timedelta(days=1)


@dataclass(frozen=True)
class EventHistory:
    """As-of lookups over an input `table` of events, ordered per `key` by timestamp and ID.

    For each cutoff date, a snapshot stores the latest earlier event per key that passes the
    `usable` filter. Snapshots are written once and built incrementally from the previous one, so a
    batch reads only one snapshot and the events since its cutoff.
    """

    inputs: Inputs
    output: str
    table: str
    key: str
    order: tuple[str, str]
    usable: Column | str = "true"

    def answering(self, lookups_df: DataFrame) -> DataFrame:
        """Return candidate events that include the as-of match, however old, per `key` and `ts`."""
        min_ts, max_ts = lookups_df.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return self.inputs.spark.createDataFrame([], SCHEMAS[self.table]).limit(0)
        cutoff = min_ts.date() - GRACE_PERIOD
        event_time = F.col(self.order[0])
        recent_df = self._events().filter(
            event_time.between(
                timestamp_ntz_literal(cutoff), timestamp_ntz_literal(max_ts)
            )
        )
        keys_df = broadcast_if_small(lookups_df.select(self.key).distinct())
        return recent_df.unionByName(self._last_before(cutoff)).join(
            keys_df, self.key, "left_semi"
        )

    def _events(self) -> DataFrame:
        return self.inputs.table(self.table).filter(self.usable)

    def _last_before(self, cutoff: date) -> DataFrame:
        spark = self.inputs.spark
        snapshot_dir = f"{self.output}/last_{self.table}"

        def get_snapshot(snapshot_date: date) -> Table:
            return Table(spark, f"{snapshot_dir}/{snapshot_date}", SCHEMAS[self.table])

        if get_snapshot(cutoff).current():
            return get_snapshot(cutoff).read()
        snapshot_dates = map(
            date.fromisoformat,
            reversed(files.child_names(spark, snapshot_dir, "????-??-??")),
        )
        base_date = next(
            (
                day
                for day in snapshot_dates
                if day < cutoff and get_snapshot(day).current()
            ),
            date.min,
        )
        event_time = F.col(self.order[0])
        return get_snapshot(cutoff).replace(
            self._events()
            .filter(
                (event_time >= timestamp_ntz_literal(base_date))
                & (event_time < timestamp_ntz_literal(cutoff))
            )
            .unionByName(get_snapshot(base_date).read())
            .groupBy(self.key)
            .agg(F.max_by(F.struct("*"), F.struct(*self.order)).alias("last"))
            .select("last.*")
        )
