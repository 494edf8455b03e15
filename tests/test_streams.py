"""Test that streaming output is independent of batch boundaries, restarts and crashes."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import pytest

from scripflow.jobs import live
from scripflow.operators.orders import OrderSettings
from scripflow.plans.streams import BAR_EVENT_COLUMNS
from scripflow.sources.inputs import Inputs
from scripflow.streaming.runner import StreamRun, replay_history
from tests.brute_force import documents, strategies
from tests.brute_force.orders import (
    ORDER_COLUMNS,
    ReferenceOrderProcessor,
    is_valid_price,
)
from tests.feeds import FileFeed, crash_before_writing
from tests.odd_rows import PASSPHRASE, make_alert_body
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    read_output_rows,
    to_records,
    write_tables,
)

ORDER_SETTINGS = OrderSettings(PASSPHRASE)
TICKS_TO_ORDERS_JOB = partial(
    live.stream_ticks_to_orders,
    settings=live.TickPipelineSettings(orders=ORDER_SETTINGS),
)


def test_bars_are_correct_after_out_of_order_ticks_and_crash(
    spark, market, feed, tmp_path
):
    tick_feed = feed("ticks")
    first_batch, second_batch = tick_feed.parts(order=None)
    crash_before_writing("bars", tick_feed, live.stream_bars, first_batch)
    assert_same_rows(
        tick_feed.run(live.stream_bars, [second_batch]),
        run_sql_definition("stream_bars", market),
    )

    expected_reasons = {
        tick["tick_id"]: (
            "too_late" if is_valid_price(tick["price"]) else "invalid_price"
        )
        for tick in tick_feed.rows
        if not is_valid_price(tick["price"])
        or tick["received_at"] - tick["ts"] > timedelta(minutes=10)
    }
    rejected = [
        (r["tick_id"], r["reason"])
        for r in read_output_rows(spark, tmp_path, "rejected_ticks")
    ]
    assert sorted(rejected) == sorted(expected_reasons.items())


def test_watermarked_bars_include_all_on_time_ticks(market, feed):
    tick_feed = feed("ticks")
    closed_bars_df = tick_feed.run(
        live.stream_closed_bars, tick_feed.parts("received_at")
    )
    assert_same_rows(closed_bars_df, run_sql_definition("stream_closed_bars", market))


def test_late_tick_for_closed_bar_is_quarantined(spark, feed, tmp_path):
    tick_feed = feed("ticks")
    tick_feed.run(live.stream_closed_bars, tick_feed.parts("received_at")[::-1])
    rejected = read_output_rows(spark, tmp_path, "rejected_ticks")
    accepted_count = sum(
        bar["tick_count"] for bar in read_output_rows(spark, tmp_path, "bars")
    )
    assert {tick["reason"] for tick in rejected} == {
        "bar_closed",
        "too_late",
        "invalid_price",
    }
    assert accepted_count + len(rejected) == len(
        {tick["tick_id"] for tick in tick_feed.rows}
    )


def test_older_tick_does_not_overwrite_latest_price(market, feed):
    tick_feed = feed("ticks")
    prices_df = tick_feed.run(
        live.stream_latest_price, tick_feed.parts(None, (0.3, 0.9))
    )
    assert_same_rows(prices_df, run_sql_definition("stream_latest_price", market))


def test_snapshot_upsert_replaces_all_company_facts_with_latest_entry(
    spark, feed, tmp_path
):
    snapshot_feed = feed("snapshot_docs")
    facts_df = snapshot_feed.run(
        live.stream_snapshot_upsert, snapshot_feed.parts(None, (0.6, 0.9))
    )
    assert_same_rows(facts_df, documents.get_latest_facts(snapshot_feed.rows))
    malformed_ids = [
        d["snapshot_id"]
        for d in snapshot_feed.rows
        if documents.parse_json_object(d["body"]) is None
    ]
    quarantined_ids = [
        r["snapshot_id"]
        for r in read_output_rows(spark, tmp_path, "quarantine")
        if not r["symbol"]
    ]
    assert sorted(quarantined_ids) == sorted(malformed_ids)


def test_trend_indicator_state_persists_across_restarts(market, feed):
    bar_feed = feed("daily_bars")
    entries_df = bar_feed.run(
        live.stream_trend_signals, bar_feed.parts("trade_date", (0.005, 0.8, 0.801))
    )
    assert_same_rows(
        entries_df.drop("atr"), run_sql_definition("stream_trend_signals", market)
    )


def test_backfill_is_idempotent(spark, market, tmp_path):
    args = Inputs(spark, market), str(tmp_path), StreamRun(f"{tmp_path}/checkpoint")
    live.backfill_trend_signals(*args)
    entries_df = live.backfill_trend_signals(*args)
    assert_same_rows(
        entries_df.drop("atr"), run_sql_definition("stream_trend_signals", market)
    )


def test_position_sides_and_locked_stops_persist_across_restarts(feed):
    bar_feed = feed("intraday_bars")
    all_series = map(
        strategies.with_trend_readings, strategies.group_bar_series(bar_feed.rows)
    )
    expected = [
        a
        for bars in all_series
        for a in strategies.position_alerts(bars, ("symbol", "ts"), True)
    ]
    assert {row["reason"] for row in expected} == {
        "entry",
        "stop",
        "channel",
        "end_of_day",
    }
    job = partial(live.stream_stop_alerts, passphrase=PASSPHRASE)
    alerts_df = bar_feed.run(job, bar_feed.parts("ts", (0.42, 0.73)))
    assert_same_rows(alerts_df.selectExpr(*BAR_EVENT_COLUMNS, "quantity"), expected)


def test_skipped_bars_are_recorded_with_reasons(spark, feed, tmp_path):
    def make_bar(minute: int, close: float | None = 1.0) -> tuple:
        return "A", datetime(2024, 1, 2, 10, minute), 1.0, 1.0, 1.0, close

    job = partial(live.stream_stop_alerts, passphrase=PASSPHRASE)
    feed("intraday_bars").run(
        job,
        [[make_bar(0), make_bar(30)] * 15_000, [make_bar(15), make_bar(45, None)] * 2],
    )
    skipped = [
        (r["ts"].minute, r["reason"])
        for r in read_output_rows(spark, tmp_path, "skipped_bars")
    ]
    assert sorted(skipped) == [(15, "not_newer"), (45, "invalid_price")]


def test_replay_history_writes_all_rows_in_time_order(spark, tmp_path):
    start = datetime(2024, 1, 2, 10)
    rows = [
        (symbol, start + timedelta(seconds=n)) for n in range(100) for symbol in "AB"
    ]
    slice_dirs = replay_history(
        make_df(spark, rows, "intraday_bars"), "ts", str(tmp_path), slices=5
    )
    slices = [
        spark.read.parquet(path).select("symbol", "ts").collect() for path in slice_dirs
    ]
    assert list(map(sorted, slices)) == [
        sorted(rows[n : n + 40]) for n in range(0, 200, 40)
    ]


def test_trend_pipeline_matches_reference_across_crash_and_restarts(market, feed):
    bar_feed = feed("intraday_bars")
    reference = ReferenceOrderProcessor(market)
    emas_by_bar = {
        (r["symbol"], r["ts"]): r
        for r in to_records(run_sql_definition("asof_higher_timeframe", market))
    }
    expected = []
    for bars in map(
        strategies.with_trend_readings, strategies.group_bar_series(bar_feed.rows)
    ):
        filtered_bars = [
            strategies.apply_trend_filters(bar, emas_by_bar[bar["symbol"], bar["ts"]])
            for bar in bars
        ]
        for alert in strategies.position_alerts(filtered_bars, ("symbol", "ts"), False):
            order_fields = {
                name: alert[name] for name in ("action", "price", "quantity")
            }
            metadata = {"alert_id": 0, "ts": alert["ts"] + timedelta(minutes=15)}
            decision = reference.decide(
                metadata
                | {"body": make_alert_body(ticker=alert["symbol"], **order_fields)}
            )
            outcome = {name: decision[name] for name in ("outcome", *ORDER_COLUMNS)}
            expected.append(alert | {"alert_quantity": alert["quantity"]} | outcome)
    assert {row["outcome"] for row in expected} == {"ordered", "ignored"}

    job = partial(live.stream_trend_orders, passphrase=PASSPHRASE)
    first_batch, *remaining_batches = bar_feed.parts("ts", (0.5, 0.8))
    crash_before_writing("rejected_alerts", bar_feed, job, first_batch)
    actual_df = bar_feed.run(job, remaining_batches).selectExpr(
        *BAR_EVENT_COLUMNS, "alert_quantity", "outcome", *ORDER_COLUMNS
    )
    assert_same_rows(actual_df, expected)


def test_asof_lookup_uses_very_old_quote_and_tick(spark, tmp_path):
    old_ts = datetime(2019, 5, 6, 11)
    data_dir = write_tables(
        tmp_path / "data",
        ticks=[(1, "A", old_ts, old_ts, 200.0), (2, "A", old_ts, old_ts, 0.0)],
        broker_quotes=[(1, "A-EQ", old_ts, 150.0, 150.0, 100.0, 0.05)],
    )
    body = make_alert_body(action="buy", ticker="A")
    alert_batches = [[(day, datetime(2024, 3, day), body)] for day in (10, 20, 5)]
    job = partial(live.stream_alert_orders, settings=ORDER_SETTINGS)
    orders_df = FileFeed(spark, data_dir, tmp_path, "alerts").run(job, alert_batches)
    assert orders_df.select("price", "limit_price").collect() == [(200, 150)] * 3


def test_alerts_are_processed_exactly_once_despite_redelivery_and_crash(
    spark, market, feed, tmp_path
):
    alert_feed = feed("alerts")
    reference = ReferenceOrderProcessor(market)
    job = partial(live.stream_alert_orders, settings=ORDER_SETTINGS)
    first_batch, second_batch = alert_feed.parts(order=None)
    crash_before_writing("rejected_alerts", alert_feed, job, first_batch)
    outcomes_df = alert_feed.run(job, [second_batch]).select(
        "alert_id", "outcome", *ORDER_COLUMNS
    )
    assert_same_rows(outcomes_df, map(reference.decide, reference.alerts))
    quarantined = read_output_rows(spark, tmp_path, "rejected_alerts")
    assert not any(PASSPHRASE in (row["body"] or "") for row in quarantined)


@pytest.fixture(scope="module")
def breakout_orders(market) -> list[dict]:
    reference = ReferenceOrderProcessor(market)
    expected = []
    closed_bars = [
        bar | {"ts": bar["bar_start"]}
        for bar in to_records(run_sql_definition("stream_bars", market))
    ]
    for bars in strategies.group_bar_series(closed_bars):
        for n, action in strategies.pivot_signals(bars):
            signal = {
                "ts": bars[n]["ts"] + timedelta(minutes=15),
                "price": bars[n]["close_price"],
            }
            body = make_alert_body(
                action=action,
                ticker=bars[n]["symbol"],
                price=signal["price"],
                quantity=50,
            )
            decision = reference.decide(
                {"alert_id": 0, "ts": signal["ts"], "body": body}
            )
            expected.append(signal | {name: decision[name] for name in ORDER_COLUMNS})
    return expected


def test_tick_pipeline_emits_orders_up_to_complete_until(feed, breakout_orders):
    tick_feed = feed("ticks")
    first_batch, second_batch = tick_feed.parts("received_at", (0.87,))
    cutoff = max(tick["received_at"] for tick in first_batch) - timedelta(minutes=11)
    early_orders_df = tick_feed.run(
        partial(TICKS_TO_ORDERS_JOB, complete_until=cutoff), [first_batch]
    )
    assert (
        0
        < early_orders_df.count()
        == sum(order["ts"] <= cutoff for order in breakout_orders)
    )
    orders_df = tick_feed.run(
        partial(TICKS_TO_ORDERS_JOB, end_of_input=True), [second_batch]
    )
    assert_same_rows(orders_df.select("ts", "price", *ORDER_COLUMNS), breakout_orders)


@pytest.mark.parametrize("split_by", ["symbol", None, "ts"])
def test_tick_pipeline_output_is_independent_of_arrival_order(
    feed, breakout_orders, split_by
):
    tick_feed = feed("ticks")
    first_batch, second_batch = tick_feed.parts(split_by)
    tick_feed.run(TICKS_TO_ORDERS_JOB, [second_batch])
    orders_df = tick_feed.run(
        partial(TICKS_TO_ORDERS_JOB, end_of_input=True), [first_batch]
    )
    assert_same_rows(orders_df.select("ts", "price", *ORDER_COLUMNS), breakout_orders)
