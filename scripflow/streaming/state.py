"""Stateful scans that resume across micro-batches.

Each series has one fixed-size state row holding its last bar's timestamp and the steps' state. It
is stored in a table because Spark's state store sends all rows for a key to one task, and a single
symbol can account for most of a batch. Such skewed symbols are instead split into time slices,
which run in parallel and pass their state forward.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scripflow.functions.times import to_epoch_micros
from scripflow.operators.series import (
    STATE_COLUMN,
    SeriesAxis,
    ScanState,
    ScanStep,
    resume_scan_in_chunks,
    run_steps,
    iter_group_bounds,
    step_input_columns,
    step_output_schema,
)
from scripflow.operators.trading_days import aggregate_day_segments, day_segment
from scripflow.session import broadcast_if_small, find_large_groups, materialize

INSTANT_COLUMN = "_instant"
MIN_INSTANT = np.iinfo(np.int64).min
# Values of the `kind` column.
SCANNED = "scanned"
NOT_NEWER = "not_newer"
STATE = "state"


@dataclass(frozen=True)
class StatefulScan:
    """Run `steps` along `axis`. `only` names an optional flag column that filters scanned bars."""

    axis: SeriesAxis
    steps: Sequence[ScanStep]
    only: str | None = None

    def advance(self, bars: DataFrame, states: DataFrame) -> DataFrame:
        """Scan a batch of complete bars, which may be unordered or duplicated.

        The `kind` column marks each output row as 'scanned' (a bar with the steps' output columns),
        'not_newer' (a bar at or before its series' last one) or 'state' (each series' next state).
        """
        keys = list(self.axis.keys)
        skewed_keys = find_large_groups(bars, keys).select(keys)
        if skewed_keys.isEmpty():
            return self.advance_whole(bars, states)
        skewed_keys = broadcast_if_small(skewed_keys)
        regular_df = self.advance_whole(
            *(df.join(skewed_keys, keys, "left_anti") for df in (bars, states))
        )
        skewed_df = self._advance_sliced(
            *(df.join(skewed_keys, keys) for df in (bars, states))
        )
        return regular_df.unionByName(skewed_df, allowMissingColumns=True).select(
            regular_df.columns
        )

    def states(self, scan_output: DataFrame) -> DataFrame:
        """Select the state rows from the output of `advance`."""
        return scan_output.where(F.col("kind") == STATE).select(
            *self.axis.keys, INSTANT_COLUMN, STATE_COLUMN
        )

    def schema(self, bars: DataFrame) -> StructType:
        """Return the output schema of `advance`."""
        metadata_schema = StructType.fromDDL(
            f"{INSTANT_COLUMN} bigint, {STATE_COLUMN} string, kind string"
        )
        return StructType(
            [*bars.schema, *step_output_schema(self.steps), *metadata_schema]
        ).toNullable()

    def advance_whole(self, bars: DataFrame, states: DataFrame) -> DataFrame:
        """Scan series that fit in one task. A single shuffle puts each state before its bars."""
        keys = self.axis.keys
        steps = self.steps
        filter_col = self.only
        input_cols = step_input_columns(steps, bars.columns)
        output_cols = step_output_schema(steps).names
        schema = self.schema(bars)
        arrow_schema = to_arrow_schema(schema)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            open_series: list[_SeriesState] = []
            for batch in filter(len, batches):
                is_bar = batch[STATE_COLUMN].is_null()
                bar_batch, bar_offsets = batch.filter(is_bar), np.append(
                    0, np.cumsum(is_bar)
                )
                arrays = {
                    n: bar_batch[n].to_numpy(zero_copy_only=False)
                    for n in (*input_cols, INSTANT_COLUMN)
                }
                (is_late, is_new), results = np.zeros((2, len(bar_batch)), bool), []
                for start, end in iter_group_bounds(batch, keys):
                    key = {name: batch[name][start].as_py() for name in keys}
                    if not open_series or key != open_series[-1].key:
                        open_series.append(_SeriesState(key, batch, start))
                    span = slice(bar_offsets[start], bar_offsets[end])
                    is_late[span], is_new[span] = open_series[-1].admit(
                        arrays[INSTANT_COLUMN][span]
                    )
                    if is_new[span].any():
                        new_bars = {
                            name: values[span][is_new[span]]
                            for name, values in arrays.items()
                        }
                        results.append(
                            run_steps(steps, new_bars, open_series[-1].memory)
                        )
                if results:
                    step_outputs = {
                        name: np.concatenate([result[name] for result in results])
                        for name in output_cols
                    }
                    scanned = _build_record_batch(
                        arrow_schema, SCANNED, bar_batch.filter(is_new), step_outputs
                    )
                    yield scanned.filter(scanned[filter_col]) if filter_col else scanned
                yield _build_record_batch(
                    arrow_schema, NOT_NEWER, bar_batch.filter(is_late), {}
                )
                yield pa.RecordBatch.from_pylist(
                    [series.state() for series in open_series[:-1]], arrow_schema
                )
                del open_series[:-1]
            yield pa.RecordBatch.from_pylist(
                [series.state() for series in open_series], arrow_schema
            )

        combined_df = self._timed(bars).unionByName(states, allowMissingColumns=True)
        sorted_df = self.axis.gather(combined_df).sortWithinPartitions(
            *keys, self.axis.time
        )
        return sorted_df.mapInArrow(scan_partition, schema)

    def _advance_sliced(self, bars: DataFrame, states: DataFrame) -> DataFrame:
        keys = list(self.axis.keys)
        states = materialize(states)
        last_timestamps = broadcast_if_small(
            states.select(*keys, F.col(INSTANT_COLUMN).alias("_last"))
        )
        is_late = (F.col(INSTANT_COLUMN) <= F.col("_last")).eqNullSafe(True)
        deduped = bars.dropDuplicates([*keys, self.axis.time])
        deduped = materialize(self._timed(deduped).join(last_timestamps, keys, "left"))
        new_bars = deduped.where(~is_late).select(bars.columns)
        max_timestamps = (
            deduped.where(~is_late)
            .groupBy(keys)
            .agg(F.max(INSTANT_COLUMN).alias(INSTANT_COLUMN))
        )
        if any(step.by_day for step in self.steps):
            new_bars, states = self._with_day_columns(new_bars, states)
        per_bar_steps = [step for step in self.steps if not step.by_day]
        scanned, step_states = resume_scan_in_chunks(
            new_bars, states, self.axis, per_bar_steps, self.only
        )
        states = max_timestamps.join(step_states, keys).unionByName(
            states.join(max_timestamps, keys, "left_anti")
        )
        return (
            scanned.withColumn("kind", F.lit(SCANNED))
            .unionByName(
                deduped.where(is_late).withColumn("kind", F.lit(NOT_NEWER)), True
            )
            .unionByName(states.withColumn("kind", F.lit(STATE)), True)
        )

    def _with_day_columns(
        self, bars: DataFrame, states: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run the daily steps on aggregated day segments and join their output back to the bars.

        These steps are not sliced because their state can span any number of time slices.
        """
        daily_scan = replace(
            self, steps=[step for step in self.steps if step.by_day], only=None
        )
        scan_output = materialize(
            daily_scan.advance_whole(
                aggregate_day_segments(bars).drop("day_part"), states
            )
        )
        daily_values = scan_output.where(F.col("kind") == SCANNED)
        daily_values = daily_values.select(
            *self.axis.keys, day_segment(), *step_output_schema(daily_scan.steps).names
        )
        segmented_bars = bars.select("*", day_segment())
        joined = segmented_bars.join(
            broadcast_if_small(daily_values), [*self.axis.keys, "day_part"]
        )
        return joined.drop("day_part"), self.states(scan_output)

    def _timed(self, bars: DataFrame) -> DataFrame:
        return bars.withColumn(INSTANT_COLUMN, to_epoch_micros(self.axis.time))


class _SeriesState:
    """Scan state for one series. Its first row in `batch` holds the saved state, if any."""

    def __init__(self, key: dict, batch: pa.RecordBatch, first_row: int):
        self.key = key
        self.saved = batch[STATE_COLUMN][first_row].as_py()
        self.resumed_at = (
            batch[INSTANT_COLUMN][first_row].as_py() if self.saved else MIN_INSTANT
        )
        self.last = self.resumed_at

    @cached_property
    def memory(self) -> ScanState:
        """The steps' state, deserialized lazily so that idle series are never parsed."""
        return ScanState.from_json(self.saved)

    def admit(self, timestamps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance over sorted timestamps and return masks of late and of new, non-duplicate bars."""
        running_max = np.maximum(np.append(self.last, timestamps), self.last)
        self.last = int(running_max[-1])
        return timestamps <= self.resumed_at, timestamps > running_max[:-1]

    def state(self) -> dict:
        """Return the state row from which the series can resume."""
        state_json = (
            self.saved if self.last == self.resumed_at else json.dumps(self.memory)
        )
        return self.key | {
            INSTANT_COLUMN: self.last,
            STATE_COLUMN: state_json,
            "kind": STATE,
        }


def _build_record_batch(
    schema: pa.Schema,
    kind: str,
    bars: pa.RecordBatch,
    step_outputs: Mapping[str, np.ndarray],
) -> pa.RecordBatch:
    arrays_by_name = dict(zip(bars.schema.names, bars.columns)) | {
        "kind": pa.repeat(kind, len(bars))
    }
    for name, values in step_outputs.items():
        arrays_by_name[name] = pa.array(
            values, schema.field(name).type, from_pandas=True
        )
    columns = [
        arrays_by_name.get(field.name, pa.nulls(len(bars), field.type))
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)
