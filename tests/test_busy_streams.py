"""Tests that micro-batches stay distributed under symbol skew and cheap as table history grows."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext

from scripflow.jobs import live
from scripflow.operators.series import INTRADAY_AXIS, ScanStep, scan
from scripflow.operators.signals import PivotSettings, TrendSettings
from scripflow.plans.streams import BAR_EVENT_COLUMNS
from scripflow.session import materialize
from scripflow.sources import files
from scripflow.sources.tables import empty_dataframe
from scripflow.streaming.signals import build_session_alert_strategy
from scripflow.streaming.state import StatefulScan
from scripflow.streaming.ticks import BarBuilder
from tests.brute_force import strategies
from tests.odd_rows import PASSPHRASE
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    read_output_rows,
    to_records,
)


@pytest.fixture(scope="module")
def busy_bars() -> list[dict]:
    """Eleven days of 30-second bars for one symbol, so that slice boundaries fall mid-day."""
    closes = 100 * np.exp(np.random.default_rng(4).normal(0, 0.001, 32_000).cumsum())
    start = datetime(2024, 9, 4)
    rows = [
        (
            "BUSY",
            start + timedelta(seconds=30 * n),
            close,
            close + 0.05,
            close - 0.05,
            close,
        )
        for n, close in enumerate(closes.tolist())
    ]
    return to_records(make_arrow_table(rows, "intraday_bars"))


def test_hot_symbol_is_split_across_tasks_and_matches_batch_scan(
    spark, small_tasks, busy_bars
):
    def record_partition_id(bars, _) -> dict:
        return {
            "task": np.full(len(bars["close_price"]), TaskContext.get().partitionId())
        }

    strategy = build_session_alert_strategy(
        PivotSettings(), TrendSettings(mode="either"), PASSPHRASE
    )
    instrumented_steps = [
        *strategy.scan.steps,
        ScanStep(("close_price",), "task bigint", record_partition_id),
    ]
    stateful_scan = StatefulScan(INTRADAY_AXIS, instrumented_steps)
    quiet_bars = [b | {"symbol": "QUIET"} for b in busy_bars[:9]]
    all_bars_df = strategy.gates(
        make_df(spark, busy_bars + quiet_bars, "intraday_bars")
    )
    expected = scan(all_bars_df, INTRADAY_AXIS, strategy.scan.steps)

    output_df = empty_dataframe(spark, stateful_scan.schema(all_bars_df).toDDL())
    actual = []
    for batch in (
        busy_bars[:15] + quiet_bars[:5],
        busy_bars[:-10] + quiet_bars[5:],
        busy_bars[-10:],
    ):
        batch_df = strategy.gates(make_df(spark, batch, "intraday_bars"))
        output_df = materialize(
            stateful_scan.advance(batch_df, stateful_scan.states(output_df))
        )
        scanned_df = output_df.filter("kind = 'scanned'")
        assert all(
            row["count"] <= 15_000
            for row in scanned_df.groupBy("task").count().collect()
        )
        actual += to_records(scanned_df.select(expected.columns))
    assert_same_rows(actual, expected, tolerance=0)


def test_hot_symbol_positions_and_stops_persist_across_slices_and_restarts(
    spark, small_tasks, feed, busy_bars, tmp_path
):
    bars_with_indicators = strategies.with_trend_readings(busy_bars)
    expected = strategies.position_alerts(bars_with_indicators, ("symbol", "ts"), True)
    assert {row["reason"] for row in expected} == {
        "entry",
        "stop",
        "channel",
        "end_of_day",
    }
    job = partial(live.stream_stop_alerts, passphrase=PASSPHRASE)
    batches = [busy_bars[:16_000] * 2, busy_bars[15_960:16_000], busy_bars[15_970:]]
    alerts_df = feed("intraday_bars").run(job, batches)
    assert_same_rows(alerts_df.selectExpr(*BAR_EVENT_COLUMNS, "quantity"), expected)
    expected_skipped = [bar | {"reason": "not_newer"} for bar in batches[1]]
    assert_same_rows(
        read_output_rows(spark, tmp_path, "skipped_bars"), expected_skipped
    )


def test_tick_batch_listing_cost_does_not_grow_with_table_history(spark, tmp_path):
    def make_tick_batch(day_offsets, minute: int = 0):
        timestamps = [
            datetime(2024, 3, 1, 10, minute) + timedelta(days=day)
            for day in day_offsets
        ]
        rows = [(60 * ts.toordinal() + minute, "A", ts, ts, 1.0) for ts in timestamps]
        return make_df(spark, rows, "ticks"), max(timestamps)

    def measure_listing_cost(age: int) -> int:
        builder = BarBuilder(spark, f"{tmp_path}/{age}")
        listing_log = []

        def process_batch(ticks_df, latest_ts: datetime) -> None:
            builder.add(ticks_df)
            builder.close_bars(latest_ts)

        def spy_child_names(*args, original_child_names=files.child_names) -> list[str]:
            listing_log.extend(["the request", *(names := original_child_names(*args))])
            return names

        process_batch(*make_tick_batch(range(-age, 1)))
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(files, "child_names", spy_child_names)
            process_batch(*make_tick_batch([0], minute=30))
            process_batch(*make_tick_batch([1]))
        assert builder.closed.read().count() == age + 2
        return len(listing_log)

    assert measure_listing_cost(age=8) == measure_listing_cost(age=30)
