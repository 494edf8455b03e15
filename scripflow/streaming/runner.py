"""Start streaming queries and replay historical data to them in event-time order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scripflow.functions.times import EPOCH, to_epoch_micros
from scripflow.sources import files


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without a trigger interval such as `every="30 seconds"`, the query processes the available
    files and stops; the next run resumes from `checkpoint`.
    """

    checkpoint: str
    every: str | None = None
    files_per_batch: int | None = None

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch. It must be idempotent: restarts can replay a batch."""
        return self.for_each_numbered_batch(
            stream_df, lambda batch_df, _: handler(batch_df)
        )

    def for_each_numbered_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its batch ID, which is stable across replays."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handler)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def replay_history(
    history: DataFrame, time_col: str, landing_path: str, slices: int = 2
) -> Iterator[str]:
    """Write history in equal ranges of `time_col`, oldest first, yielding each new slice's path.

    Stateful stages need batches in event-time order, which a stored table's files do not provide.
    Run the stage once per slice to warm up its indicators before switching to live data.
    """
    epoch_micros = to_epoch_micros(time_col)
    min_micros, max_micros = (
        bound or 0
        for bound in history.agg(F.min(epoch_micros), F.max(epoch_micros)).first()
    )
    boundaries = {
        min_micros + (max_micros + 1 - min_micros) * i // slices
        for i in range(slices + 1)
    }
    for start, end in pairwise(sorted(boundaries)):
        slice_path = f"{landing_path}/from-{start}-to-{end}"
        if not files.exists(history.sparkSession, f"{slice_path}/_SUCCESS"):
            start_expr, end_expr = (
                f"timestampadd(MICROSECOND, {bound}L, {EPOCH})"
                for bound in (start, end)
            )
            slice_df = history.filter(
                f"{time_col} >= {start_expr} AND {time_col} < {end_expr}"
            )
            slice_df.write.parquet(slice_path, mode="append")
            yield slice_path
