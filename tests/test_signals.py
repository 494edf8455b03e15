"""Test the pivot breakout and trend-following strategies on historical bars."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np
import pytest

from scripflow.errors import InputError
from scripflow.jobs import alerts, live
from scripflow.operators import bracket_trades, indicators
from scripflow.operators.exits import label_bracket_exits
from scripflow.operators.orders import OrderSettings
from scripflow.operators.series import INTRADAY_AXIS, scan, scan_in_chunks
from scripflow.operators.signals import TRIGGERS, TrendSettings, with_pivot_signals
from scripflow.plans import signals
from scripflow.sources.inputs import Inputs
from scripflow.streaming.runner import StreamRun
from tests.brute_force import strategies
from tests.odd_rows import PASSPHRASE
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    make_df,
    read_output_rows,
    to_records,
    read_input_rows,
    drop_columns,
)


@pytest.fixture(scope="module")
def intraday(market) -> list[list[dict]]:
    return strategies.group_bar_series(read_input_rows(market, "intraday_bars"))


def expected_bracket_exits(all_series: list[list[dict]]) -> list[dict]:
    return [
        strategies.bracket_exit(bars, *signal)
        for bars in all_series
        for signal in strategies.pivot_signals(bars)
    ]


def test_pivot_alerts_match_reference_and_produce_orders(
    spark, market, intraday, tmp_path
):
    inputs = Inputs(spark, market)
    actual = to_records(alerts.pivot_breakout_alerts(inputs, str(tmp_path), PASSPHRASE))
    expected = [
        {
            "symbol": bars[n]["symbol"],
            "ts": bars[n]["ts"],
            "price": bars[n]["close_price"],
        }
        | {"action": action}
        for bars in intraday
        for n, action in strategies.pivot_signals(bars)
    ]
    assert_same_rows(drop_columns(actual, "body"), expected)
    for row in actual:
        payload = {
            "action": row["action"],
            "ticker": f"NSE:{row['symbol']}",
            "price": row["price"],
        }
        assert json.loads(row["body"]) == payload | {
            "quantity": "50",
            "passphrase": PASSPHRASE,
        }

    outcomes_df = live.stream_alert_orders(
        inputs.using(alerts=f"{tmp_path}/{alerts.ALERT_FOLDER}"),
        str(tmp_path),
        StreamRun(f"{tmp_path}/checkpoint"),
        OrderSettings(PASSPHRASE),
    )
    assert [row["outcome"] for row in to_records(outcomes_df)] == ["ordered"] * len(
        actual
    )


def test_bracket_exits_at_first_stop_or_target_hit(spark, market, intraday):
    assert_same_rows(
        signals.label_bracket_exits(spark, market), expected_bracket_exits(intraday)
    )


def test_chunking_long_low_volatility_series_preserves_signals_and_exits(
    spark, small_tasks
):
    closes = 100 * np.exp(np.random.default_rng(1).normal(0, 0.0003, 45_000).cumsum())
    start = datetime(2020, 1, 1)
    rows = [
        (
            "LONG",
            start + timedelta(minutes=15 * n),
            close,
            close + 0.01,
            close - 0.01,
            close,
        )
        for n, close in enumerate(closes.tolist())
    ]
    expected = expected_bracket_exits(
        [to_records(make_arrow_table(rows, "intraday_bars"))]
    )
    assert max(row["bars_held"] or 0 for row in expected) > 32**2
    signals_df = with_pivot_signals(make_df(spark, rows, "intraday_bars"))
    assert_same_rows(label_bracket_exits(signals_df, fan_out=32), expected)


def test_chunked_scan_matches_full_scan_across_long_flat_period(spark, small_tasks):
    random_walks = 100 + np.random.default_rng(2).normal(0, 0.1, (2, 3_000)).cumsum(
        axis=1
    )
    closes = np.concatenate([random_walks[0], np.full(25_000, 100.0), random_walks[1]])
    rows = [("FLAT", n, close, close, close) for n, close in enumerate(closes.tolist())]
    schema = "symbol string, ts bigint, high_price double, low_price double, close_price double"
    bars_df = make_df(spark, [*rows, ("SHORT", 0, 1.0, 1.0, 1.0)], schema)
    steps = [indicators.dmi_adx(), indicators.rsi(), indicators.ema(50, "ema")]
    chunked_df = scan_in_chunks(bars_df, INTRADAY_AXIS, steps).drop("position")
    assert_same_rows(chunked_df, scan(bars_df, INTRADAY_AXIS, steps), tolerance=0)


def test_trend_backtest_sizes_trades_from_running_equity(spark, market, tmp_path):
    key_cols = ("ticker", "trade_date")
    expected = []
    for bars in strategies.group_bar_series(
        to_records(run_sql_definition("sized_trend_bars", market)), *key_cols
    ):
        expected += [
            trade
            for mode in TRIGGERS
            for trade in strategies.simulate_trend_trades(bars, mode)
        ]
    assert {row["exit_reason"] for row in expected} == {
        "stop",
        "channel",
        "reversal",
        "open",
    }
    assert_same_rows(
        alerts.trend_strategy_backtest(Inputs(spark, market), str(tmp_path)), expected
    )
    accounts = read_output_rows(spark, tmp_path, "accounts")
    assert sum(row["trades"] for row in accounts) == len(expected)
    assert all(
        r["final_equity"] == pytest.approx(100_000 + r["net_profit"]) for r in accounts
    )


def test_pivot_backtest_matches_reference_bracket_trades(
    spark, market, intraday, tmp_path
):
    expected = [trade for bars in intraday for trade in strategies.bracket_trades(bars)]
    assert_same_rows(
        alerts.pivot_strategy_backtest(Inputs(spark, market), str(tmp_path)), expected
    )
    accounts = read_output_rows(spark, tmp_path, "accounts")
    assert len(accounts) == len(intraday)
    assert sum(row["trades"] for row in accounts) == len(expected)
    assert all(
        r["final_equity"] == pytest.approx(100_000 + r["net_profit"]) for r in accounts
    )


def test_position_and_equity_carry_across_chunks(spark, small_tasks):
    rng = np.random.default_rng(5)
    price_gaps = rng.normal(0, 0.012, 30_000) * (rng.random(30_000) < 0.004)
    closes = 100 * np.exp((rng.normal(0, 0.0008, 30_000) + price_gaps).cumsum())
    start = datetime(2020, 1, 1)
    rows = [
        (
            "LONG",
            start + timedelta(minutes=15 * n),
            close - 0.02,
            close + 0.1,
            close - 0.1,
            close,
        )
        for n, close in enumerate(closes.tolist())
    ]
    expected = strategies.bracket_trades(
        to_records(make_arrow_table(rows, "intraday_bars"))
    )
    assert {row["exit_reason"] for row in expected} >= {"stop", "target", "reversal"}
    assert_same_rows(
        bracket_trades.backtest(make_df(spark, rows, "intraday_bars")), expected
    )


def test_trend_alerts_match_reference(spark, market):
    key_cols = ("ticker", "trade_date")
    all_series = strategies.group_bar_series(
        to_records(run_sql_definition("sized_trend_bars", market)), *key_cols
    )
    expected = [
        a
        for bars in all_series
        for a in strategies.position_alerts(bars, key_cols, False)
    ]
    actual = to_records(signals.trend_following_alerts(spark, market))
    assert {row["reason"] for row in expected} == {"entry", "stop", "channel"}
    assert_same_rows(drop_columns(actual, "body"), expected)
    for row in actual:
        order_fields = {name: row[name] for name in ("action", "quantity", "price")}
        metadata = {
            "passphrase": PASSPHRASE,
            "ticker": row["ticker"].removesuffix(".NS"),
        }
        assert json.loads(row["body"]) == order_fields | metadata


def test_intraday_entries_apply_higher_timeframe_filters(
    spark, market, intraday, either_plan
):
    emas_by_bar = {
        (r["symbol"], r["ts"]): r
        for r in to_records(run_sql_definition("asof_higher_timeframe", market))
    }
    expected = []
    for bar in (
        bar for bars in intraday for bar in strategies.with_trend_readings(bars)
    ):
        emas = emas_by_bar[bar["symbol"], bar["ts"]]
        close = bar["close_price"]
        is_uptrend = (
            bar["long_ok"] and close - (emas["weekly_ema_200"] or np.nan) > 1e-9
        )
        is_downtrend = (
            bar["short_ok"] and (emas["daily_ema_50"] or np.nan) - close > 1e-9
        )
        for mode, trigger in (("breakout", "breakout"), ("vortex", "cross")):
            if (
                is_uptrend
                and bar[f"{trigger}_up"]
                or is_downtrend
                and bar[f"{trigger}_down"]
            ):
                entry = {
                    "mode": mode,
                    "action": "buy" if is_uptrend else "sell",
                    "price": close,
                }
                sizing = {"atr": bar["atr"], "quantity": strategies.quantity(bar)}
                expected.append(
                    {"symbol": bar["symbol"], "ts": bar["ts"]} | entry | sizing
                )
    assert_same_rows(signals.intraday_trend_entries(spark, market), expected)


def test_rejects_unknown_mode():
    with pytest.raises(InputError, match="Unknown mode"):
        TrendSettings(mode="sideways")
