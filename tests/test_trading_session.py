"""Tests for streaming trend filters and the live trading session that uses them."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from scripflow.jobs import live
from scripflow.operators.signals import TrendSettings
from scripflow.plans import streams
from scripflow.sources.inputs import Inputs
from scripflow.streaming.runner import StreamRun
from tests.brute_force import strategies
from tests.brute_force.orders import ORDER_COLUMNS, ReferenceOrderProcessor
from tests.feeds import FileFeed, crash_before_writing
from tests.odd_rows import PASSPHRASE, make_alert_body
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    read_output_rows,
    to_records,
    write_tables,
)

TRADING_SESSION_JOB = partial(live.live_trading_session, passphrase=PASSPHRASE)
EMA_COLUMNS = ("daily_ema_50", "weekly_ema_200")


def streamed_filters(market: str, bars: list[dict]) -> dict[tuple, dict]:
    table = make_arrow_table(bars, "intraday_bars")
    rows = to_records(
        run_sql_definition("stream_trend_filters", market, intraday_bars=table)
    )
    return {(row["symbol"], row["ts"]): row for row in rows}


def expected_trend_alerts(bars: list[dict], filters: dict[tuple, dict]) -> list[dict]:
    indicator_bars = strategies.with_trend_readings(bars)
    filtered = [
        strategies.apply_trend_filters(bar, filters[bar["symbol"], bar["ts"]])
        for bar in indicator_bars
    ]
    return strategies.position_alerts(filtered, ("symbol", "ts"), False)


@pytest.fixture(scope="module")
def session_outcomes(market) -> list[dict]:
    bars = [
        bar | {"ts": bar["bar_start"]}
        for bar in to_records(run_sql_definition("stream_bars", market))
    ]
    processor, filters, alerts = (
        ReferenceOrderProcessor(market),
        streamed_filters(market, bars),
        [],
    )
    for series in strategies.group_bar_series(bars):
        alerts += [
            alert | {"strategy": "trend"}
            for alert in expected_trend_alerts(series, filters)
        ]
        for i, action in strategies.pivot_signals(series):
            signal = dict(
                symbol=series[i]["symbol"],
                ts=series[i]["ts"],
                action=action,
                reason="entry",
            )
            alerts.append(
                signal
                | dict(strategy="pivot", price=series[i]["close_price"], quantity=50)
            )
    for alert in alerts:
        order_fields = {name: alert[name] for name in ("action", "price", "quantity")}
        metadata = {"alert_id": 0, "ts": alert["ts"] + timedelta(minutes=15)}
        decision = processor.decide(
            metadata | {"body": make_alert_body(ticker=alert["symbol"], **order_fields)}
        )
        alert |= {name: decision[name] for name in ("outcome", *ORDER_COLUMNS)}
        alert |= {
            name: filters[alert["symbol"], alert["ts"]][name] for name in EMA_COLUMNS
        }
    strategy_outcomes = {(alert["strategy"], alert["outcome"]) for alert in alerts}
    assert strategy_outcomes == {
        ("pivot", "ordered"),
        ("trend", "ordered"),
        ("trend", "ignored"),
    }
    return alerts


def test_daily_and_weekly_periods_close_on_time_without_closing_bar(spark, tmp_path):
    wednesday = date(2024, 1, 3)
    daily_bars = [
        ("A.NS", wednesday - timedelta(days=n), 1.0, 1.0, 1.0, 100.0) for n in range(50)
    ]
    daily_bars.append(("A.NS", date(2024, 1, 4), 1.0, 1.0, 1.0, 999.0))
    closes = {
        (4, 10): 7.0,
        (4, 15): 151.0,
        (4, 15, 30): 9.0,
        (5, 15, 15): 153.0,
        (8, 16): 1.0,
    }
    bars = [
        ("A", datetime(2024, 1, *ts_parts), 1.0, 1.0, 1.0, close)
        for ts_parts, close in closes.items()
    ]
    data_dir = write_tables(tmp_path / "data", daily_bars=daily_bars)
    source = FileFeed(spark, data_dir, tmp_path, "intraday_bars")
    filters_df = source.run(live.stream_trend_filters, [bars[:2], bars[2:]]).orderBy(
        "ts"
    )
    actual_df = filters_df.selectExpr(
        "day(day_used)", "round(daily_ema_50, 9)", "day(week_used)"
    )
    assert actual_df.collect() == [
        *((3, 100, 29), (3, 100, 29), (4, 102, 29)),
        *((5, 104, 5), (5, 104, 5)),
    ]


def test_trend_filters_recover_open_daily_and_weekly_state_after_crash(market, feed):
    bars = feed("intraday_bars")
    first_batch, *remaining_batches = bars.parts("ts", (0.31, 0.64))
    crash_before_writing("trend_filters", bars, live.stream_trend_filters, first_batch)
    actual_df = bars.run(live.stream_trend_filters, remaining_batches)
    assert_same_rows(actual_df, run_sql_definition("stream_trend_filters", market))


def test_stop_alerts_advance_trends_and_are_readable_as_stream(
    spark, market, feed, tmp_path
):
    bars = feed("intraday_bars")
    filters = streamed_filters(market, bars.rows)
    expected = [
        a
        for series in strategies.group_bar_series(bars.rows)
        for a in expected_trend_alerts(series, filters)
    ]
    settings = TrendSettings(advance_trends=True)
    job = partial(live.stream_stop_alerts, passphrase=PASSPHRASE, settings=settings)
    alerts = bars.run(job, bars.parts("ts"))
    assert_same_rows(
        alerts.selectExpr(*streams.BAR_EVENT_COLUMNS, "quantity"), expected
    )

    alert_stream = Inputs(spark, alerts=f"{tmp_path}/alerts.json").stream("alerts")
    consumed_rows = []
    reader = StreamRun(f"{tmp_path}/reader")
    reader.for_each_batch(
        alert_stream, lambda batch: consumed_rows.extend(to_records(batch))
    ).awaitTermination()
    assert_same_rows(consumed_rows, alerts.select(alert_stream.columns))


def test_replayed_session_matches_bar_by_bar_reference(spark, market, session_outcomes):
    assert_same_rows(streams.live_trading_session(spark, market), session_outcomes)


def test_session_output_is_exactly_once_across_crashes(feed, session_outcomes):
    ticks = feed("ticks")
    first_batch, second_batch, last_batch = ticks.parts("received_at", (0.7, 0.9))
    crash_before_writing("rejected_alerts", ticks, TRADING_SESSION_JOB, first_batch)
    crash_before_writing("closed_until", ticks, TRADING_SESSION_JOB, second_batch)
    actual_df = ticks.run(partial(TRADING_SESSION_JOB, end_of_input=True), [last_batch])
    ema_exprs = ("daily_ema AS daily_ema_50", "weekly_ema AS weekly_ema_200")
    actual_df = actual_df.selectExpr(
        "strategy", *streams.BAR_EVENT_COLUMNS, *ema_exprs, "outcome", *ORDER_COLUMNS
    )
    assert_same_rows(actual_df, session_outcomes)


def test_running_session_places_orders_on_bar_close_using_newly_arrived_quotes(
    spark, tmp_path
):
    def make_tick(day: int, minute: int, price: float | None) -> tuple:
        ts = datetime(2024, 1, day, 9, 15) + timedelta(minutes=minute)
        return 1_000 * day + minute, "A", ts, ts, price

    def process_ticks(rows: list[tuple]) -> None:
        ticks.land(rows)
        while not spark.streams.active and not session_future.done():
            time.sleep(0.1)
        spark.streams.active[0].processAllAvailable()

    ticks = FileFeed(spark, write_tables(tmp_path / "data"), tmp_path, "ticks")
    quotes_dir = tmp_path / "q"
    quotes_dir.mkdir()
    inputs, output, run = ticks.arguments
    job_args = (
        inputs.using(broker_quotes=str(quotes_dir)),
        output,
        replace(run, every="1 second"),
    )
    with ThreadPoolExecutor(1) as pool:
        session_future = pool.submit(TRADING_SESSION_JOB, *job_args)
        try:
            flat_ticks = [
                make_tick(day, 15 * bar, 100.0) for day in (1, 2) for bar in range(25)
            ]
            process_ticks([*flat_ticks, make_tick(3, 0, 110.0), make_tick(3, 24, 90.0)])
            assert not (tmp_path / "orders").exists()
            quote = (1, "A-EQ", datetime(2024, 1, 3, 9, 20), 100.0, 105.0, 95.0, 0.05)
            pq.write_table(
                make_arrow_table([quote], "broker_quotes"), quotes_dir / "new.parquet"
            )
            process_ticks([make_tick(3, 25, None)])
            orders = read_output_rows(spark, tmp_path, "orders")
            assert [(order["side"], order["limit_price"]) for order in orders] == [
                ("B", 105)
            ]
            assert not session_future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert session_future.result().count() == 1
    final_df = TRADING_SESSION_JOB(*job_args[:2], run, end_of_input=True)
    assert sorted(final_df.select("side", "limit_price").collect()) == [
        ("B", 105),
        ("S", 95),
    ]


@pytest.mark.parametrize(
    "query", [streams.stream_trend_filters, streams.live_trading_session]
)
def test_empty_feed_returns_empty_table(spark, empty_market, query):
    assert not query(spark, empty_market).count()
