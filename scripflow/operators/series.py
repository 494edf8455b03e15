"""Price series operators: windows, stateful scans, and chunking of long series."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scripflow.functions.averages import exponential_moving_average
from scripflow.operators.ranking import with_position_range_partitioned
from scripflow.session import (
    broadcast_if_small,
    find_large_groups,
    get_rows_per_task,
    get_cpu_partition_count,
    estimate_partition_count,
)

STATE_COLUMN = "_memory"
# Shorter chunks would end before the indicators become independent of their initial state.
MIN_CHUNK_BARS = 5_000

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class SeriesAxis:
    """The key columns that identify a series, and the time column that orders its bars.

    Series are distributed over `tasks` partitions, which defaults to `get_cpu_partition_count`.
    """

    keys: tuple[str, ...]
    time: str
    tasks: int | None = None

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by series and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def gather(self, bars: DataFrame) -> DataFrame:
        """Repartition by series key so that downstream windows and scans share one shuffle."""
        return bars.repartition(
            self.tasks or get_cpu_partition_count(bars.sparkSession), *self.keys
        )

    def sized_for(self, bars: DataFrame) -> SeriesAxis:
        """Return a copy whose partition count scales with `bars`, to bound the rows per task."""
        return replace(self, tasks=estimate_partition_count(bars))

    def previous(self, value: Column | str) -> Column:
        """Return `value` lagged by one bar."""
        return F.lag(value).over(self.window)

    def rolling(
        self, aggregate: Callable[[str], Column], name: str, length: int, lag: int = 0
    ) -> Column:
        """Aggregate the `length` bars ending `lag` bars ago; NULL unless all have a value."""
        frame = self.window.rowsBetween(1 - length - lag, -lag)
        return F.when(F.count(name).over(frame) == length, aggregate(name).over(frame))


# A daily series has one bar per date, so its length is bounded however large the table grows.
DAILY_AXIS = SeriesAxis(("ticker",), "trade_date")
# An intraday series has no such bound, so process it with `scan_in_chunks`.
INTRADAY_AXIS = SeriesAxis(("symbol",), "ts")


class ScanState(dict):
    """Per-series scan state carried between batches: short lists of numbers, keyed by name."""

    @classmethod
    def from_json(cls, state_json: str | None) -> ScanState:
        """Deserialize a saved state, or return an empty state for a new series."""
        return cls(json.loads(state_json or "{}"))

    def extend(self, name: str, values: np.ndarray, count: int) -> np.ndarray:
        """Prepend the previous `count` values to `values`, padding missing history with NaN."""
        extended = np.concatenate([self.get(name, [math.nan] * count), values])
        self[name] = extended[len(extended) - count :].tolist()
        return extended

    def previous(self, name: str, values: np.ndarray) -> np.ndarray:
        """Return `values` lagged by one."""
        return self.extend(name, values, 1)[:-1]

    def latest(self, name: str, values: np.ndarray) -> np.ndarray:
        """Forward-fill NaNs in `values` with the last valid value."""
        is_valid = ~np.isnan(values)
        return self.extend(name, values[is_valid], 1)[is_valid.cumsum()]

    def smooth(
        self, name: str, values: np.ndarray, length: int, alpha: float
    ) -> np.ndarray:
        """Compute an exponential moving average that skips NaN.

        The average is seeded with the mean of the first `length` values and then updated with
        smoothing factor `alpha`.
        """
        is_valid = ~np.isnan(values)
        valid_values = values[is_valid]
        seen_count, level = self.get(name, (0.0, 0.0))
        seed_count = min(max(length - int(seen_count), 0), len(valid_values))
        if seed_count:
            total = np.cumsum(np.concatenate([[level], valid_values[:seed_count]]))[-1]
            level = total / length if seen_count + seed_count == length else total
        levels = np.full(len(valid_values) + 1, math.nan)
        if seen_count + len(valid_values) >= length:
            levels[seed_count:] = exponential_moving_average(
                np.concatenate([[level], valid_values[seed_count:]]), alpha
            )
            level = levels[-1]
        self[name] = [float(min(seen_count + len(valid_values), length)), float(level)]
        return levels[is_valid.cumsum()]


@dataclass(frozen=True)
class ScanStep:
    """A recursive computation, which a window function cannot express.

    `advance` maps consecutive bars of one series to new columns, and may read the outputs of
    earlier steps. A `by_day` step needs only each day's highs, lows and closes, and does not
    depend on other steps.
    """

    inputs: tuple[str, ...]
    outputs: str
    advance: Callable[[Arrays, ScanState], Arrays]
    by_day: bool = False


def step_input_columns(
    steps: Sequence[ScanStep], available_columns: Sequence[str]
) -> list[str]:
    """Return the available columns that the steps read."""
    return [
        name for name in available_columns if any(name in step.inputs for step in steps)
    ]


def step_output_schema(steps: Sequence[ScanStep]) -> StructType:
    """Return the schema of the columns that the steps add."""
    return StructType.fromDDL(", ".join(step.outputs for step in steps))


def run_steps(steps: Sequence[ScanStep], bars: Arrays, state: ScanState) -> Arrays:
    """Run all steps on the next bars of one series, updating `state` in place."""
    columns = dict(bars)
    with np.errstate(all="ignore"):
        for step in steps:
            columns.update(step.advance(columns, state))
    return columns


def scan(
    bars: DataFrame,
    axis: SeriesAxis,
    steps: Sequence[ScanStep],
    only: str | None = None,
) -> DataFrame:
    """Add the output columns of `steps` in a single pass over bars sorted by series and time.

    Bars are processed in Arrow batches, so memory use does not depend on the length of a series.
    `only` names a Boolean column to filter the output on. A series resumes from the state in its
    first bar's `STATE_COLUMN`, if there is one.
    """
    inputs = step_input_columns(steps, bars.columns)
    outputs = step_output_schema(steps)
    output_fields = to_arrow_schema(outputs)
    keys = axis.keys
    has_state = STATE_COLUMN in bars.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, ScanState()
        for batch in filter(len, batches):
            arrays = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in inputs
            }
            results = []
            for start, end in iter_group_bounds(batch, keys):
                key = [batch[name][start].as_py() for name in keys]
                if key != current_key:
                    state_json = (
                        batch[STATE_COLUMN][start].as_py() if has_state else None
                    )
                    current_key = key
                    state = ScanState.from_json(state_json)
                results.append(
                    run_steps(
                        steps, {n: a[start:end] for n, a in arrays.items()}, state
                    )
                )
            for field in output_fields:
                values = np.concatenate([result[field.name] for result in results])
                batch = batch.append_column(
                    field, pa.array(values, field.type, from_pandas=True)
                )
            yield batch.filter(batch[only]) if only else batch

    sorted_bars = axis.gather(bars).sortWithinPartitions(*keys, axis.time)
    return sorted_bars.mapInArrow(
        process_batches, StructType(bars.schema.fields + outputs.fields)
    )


def scan_in_chunks(
    bars: DataFrame,
    axis: SeriesAxis,
    steps: Sequence[ScanStep],
    only: str | None = None,
) -> DataFrame:
    """Run `scan` on series of any length, and add each bar's 1-based `position`.

    A series too long for one task is split into chunks. Each chunk starts from the exact final
    state of the previous one, so the result is bit-identical to an unchunked scan.
    """
    if find_large_groups(bars, axis.keys).isEmpty():
        position = F.row_number().over(axis.window).cast("bigint")
        return scan(
            axis.gather(bars).withColumn("position", position), axis, steps, only
        )
    chunks, chunk_axis = split_into_chunks(bars, axis)
    long_series = broadcast_if_small(
        chunks.where("piece = 1").select(*axis.keys).distinct()
    )
    empty_states = chunks.select(
        *axis.keys, "position", "piece", F.lit("").alias(STATE_COLUMN)
    ).limit(0)
    initial_states = _compute_chunk_initial_states(
        chunks.join(long_series, list(axis.keys)), empty_states, axis, steps
    )
    chunks_with_state = chunks.join(initial_states, [*axis.keys, "position"], "left")
    return scan(chunks_with_state, chunk_axis, steps, only).drop("piece", STATE_COLUMN)


def resume_scan_in_chunks(
    bars: DataFrame,
    saved_states: DataFrame,
    axis: SeriesAxis,
    steps: Sequence[ScanStep],
    only: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Scan long series in chunks, resuming those that have a `STATE_COLUMN` in `saved_states`.

    Returns the scanned bars and the final state of each series.
    """
    keys = list(axis.keys)
    chunks, chunk_axis = split_into_chunks(bars, axis)
    chunk_starts = chunks.groupBy(*keys, "piece").agg(
        F.min("position").alias("position")
    )
    seed_states = chunk_starts.join(saved_states, keys).select(
        *keys, "position", "piece", STATE_COLUMN
    )
    initial_states = _compute_chunk_initial_states(
        chunks, broadcast_if_small(seed_states), axis, steps
    )
    scanned = scan(
        chunks.join(initial_states, [*keys, "position"], "left"),
        chunk_axis,
        steps,
        only,
    )
    final_states = initial_states.groupBy(keys).agg(
        F.max_by(STATE_COLUMN, "position").alias(STATE_COLUMN)
    )
    return scanned.drop("position", "piece", STATE_COLUMN), final_states


def split_into_chunks(
    bars: DataFrame, axis: SeriesAxis
) -> tuple[DataFrame, SeriesAxis]:
    """Split each series into chunks of bounded size.

    Returns the bars with their `position` and chunk index (`piece`), and an axis keyed by chunk.
    """
    chunk_size = max(get_rows_per_task(bars.sparkSession), MIN_CHUNK_BARS)
    numbered = with_position_range_partitioned(bars, axis.keys, [axis.time])
    chunks = numbered.withColumn("piece", F.expr(f"(position - 1) div {chunk_size}"))
    return chunks, replace(axis, keys=(*axis.keys, "piece"))


def _compute_chunk_initial_states(
    chunks: DataFrame,
    seed_states: DataFrame,
    axis: SeriesAxis,
    steps: Sequence[ScanStep],
) -> DataFrame:
    """Compute each chunk's final state, keyed by the `position` of the next chunk's first bar.

    This is a fixed-point iteration. All chunks run in parallel from `seed_states`, and a chunk is
    recomputed whenever the previous chunk's final state changes. Indicators converge well within
    one chunk, so this takes two passes, plus one for each chunk in a run of constant prices.
    """
    keys = list(axis.keys)
    inputs = step_input_columns(steps, chunks.columns)
    bar_keys = [*keys, "position"]
    chunk_keys = [*keys, "piece"]

    def compute_final_state(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("position")
        state = ScanState.from_json(chunk[STATE_COLUMN][0].as_py())
        run_steps(steps, {name: chunk[name].to_numpy() for name in inputs}, state)
        next_chunk_start = {
            name: pc.add(chunk[name][-1:], 1) for name in ("position", "piece")
        }
        series_key = {name: chunk[name][:1] for name in keys}
        return pa.table(
            series_key | next_chunk_start | {STATE_COLUMN: [json.dumps(state)]}
        )

    pending = chunks = chunks.select(
        *bar_keys, "piece", *(n for n in inputs if n != "position")
    )
    initial_states = seed_states
    while True:
        final_states = (
            pending.join(initial_states.drop("piece"), bar_keys, "left")
            .repartition(get_cpu_partition_count(chunks.sparkSession), *chunk_keys)
            .groupBy(chunk_keys)
            .applyInArrow(compute_final_state, initial_states.schema.toNullable())
        )
        changed = broadcast_if_small(final_states.subtract(initial_states))
        if changed.isEmpty():
            return initial_states.drop("piece")
        initial_states = broadcast_if_small(
            initial_states.join(changed, bar_keys, "left_anti").unionByName(changed)
        )
        pending = chunks.join(changed, chunk_keys, "left_semi")


def iter_group_bounds(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[int, int]]:
    """Return the (start, end) row offsets of each series in a sorted batch."""
    key_changed = np.zeros(len(batch) - 1, dtype=bool)
    for name in keys:
        key_changed |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return pairwise([0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)])
