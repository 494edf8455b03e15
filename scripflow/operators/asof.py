"""As-of joins: match each row to the latest event with the same key at or before its timestamp.

An event table has the join key columns, the time column and an `event` struct. The struct's leading
fields must define the event order, so that the maximum struct is the latest event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scripflow.functions.times import time_slot
from scripflow.session import broadcast_if_small, find_large_groups, materialize

SLOT_MINUTES = 1


def asof_join_by_sort(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add `event` using a window over the union of `df` and `events`, partitioned by `keys`.

    Each key is sorted in a single task, so use this only when the rows per key are bounded, such
    as one row per date. Otherwise use `asof_join`. `partitions` overrides the partition count.
    """
    timeline = df.withColumn("_asks", F.lit(True)).unionByName(
        events.select(*keys, time, "event"), allowMissingColumns=True
    )
    if partitions:
        timeline = timeline.repartition(partitions, *keys)
    latest_event = F.max("event").over(Window.partitionBy(*keys).orderBy(time))
    return timeline.withColumn("event", latest_event).filter("_asks").drop("_asks")


def asof_join(df: DataFrame, events: DataFrame, key: str, time: str) -> DataFrame:
    """Add the latest `event` to each timestamped row, handling skewed keys on either side.

    If any key is skewed, time is bucketed into one-minute slots that are sorted independently, each
    seeded with the last event from earlier slots. In slots with no rows in `df`, events are reduced
    to the latest one before the shuffle. Lookups and events are deduplicated by key and timestamp.
    """
    if find_large_groups(df.select(key).union(events.select(key)), [key]).isEmpty():
        return asof_join_by_sort(df, events, [key], time)

    slot = time_slot(time, SLOT_MINUTES)
    lookup_times = materialize(
        df.select(key, time, slot["start"].alias("slot")).distinct()
    )
    lookup_slots = lookup_times.select(key, "slot").distinct()

    last_events = events.groupBy(key, slot["end"].alias("slot")).agg(
        F.max("event").alias("event")
    )
    seed_events = asof_join_by_sort(lookup_slots, last_events, [key], "slot")
    in_slot_events = (
        events.select(key, time, slot["start"].alias("slot"), "event")
        .join(broadcast_if_small(lookup_slots), [key, "slot"], "left_semi")
        .groupBy(key, "slot", time)
        .agg(F.max("event").alias("event"))
    )
    # A seed event has a NULL timestamp, so it sorts first in its slot.
    slot_events = in_slot_events.unionByName(seed_events, allowMissingColumns=True)
    matches = asof_join_by_sort(lookup_times, slot_events, [key, "slot"], time).drop(
        "slot"
    )
    return df.join(matches, [key, time], "left").select(*df.columns, "event")
