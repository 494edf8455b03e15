"""Test that streaming jobs avoid redundant reads of micro-batches, outputs and daily history."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from scripflow.jobs import live
from scripflow.operators.trading_days import stored_closes
from scripflow.sources.tables import AppendOnlyTable
from scripflow.streaming import follower
from scripflow.streaming.ticks import BarBuilder
from tests.feeds import FileFeed
from tests.support import make_df, write_tables

DAY = date(2024, 1, 2)


def at(minute: int) -> datetime:
    return datetime(2024, 1, 2, 10) + timedelta(minutes=minute)


def test_batch_is_read_twice_and_rejected_ticks_are_quarantined_with_reasons(
    spark, tmp_path
):
    builder = BarBuilder(spark, str(tmp_path))
    read_count = spark.sparkContext.accumulator(0)

    def count_read(_):
        read_count.add(1)
        return True

    first_tick = (1, "A", at(1), at(1), 5.0)
    builder.add(make_df(spark, [first_tick], "ticks"))
    builder.close_bars(at(15))
    rows = 2 * [
        *(first_tick, (2, "A", at(2), at(3), 6.0), (3, "A", at(16), at(40), 7.0)),
        *((4, "A", at(17), at(17), None), (5, "A", None, at(50), 1.0)),
        *((6, "A", at(18), at(18), 8.0), (6, "A", at(19), None, 9.0)),
        (None, None, at(20), at(20), 2.0),
    ]
    ticks_df = make_df(spark, rows, "ticks").coalesce(1)
    progress = builder.add(
        ticks_df.filter(F.udf(count_read, "boolean").asNondeterministic()("tick_id"))
    )

    rejected = sorted(
        builder.quarantine.on([DAY]).select("tick_id", "reason").collect()
    )
    assert rejected == [(2, "bar_closed"), (3, "too_late"), (4, "invalid_price")]
    assert sorted(tick.price for tick in builder.accepted.on([DAY]).collect()) == [
        2,
        5,
        8,
        9,
    ]
    bars = sorted(builder.bars.read().collect())
    assert bars == [("A", at(0), 5, 5, 5, 5, 1), ("A", at(15), 8, 9, 8, 9, 2)]
    assert read_count.value == 2 * len(rows)
    assert progress == (at(50), at(20))
    assert builder.add(make_df(spark, [], "ticks")) == (None, None)


def test_restart_recopies_closed_bars_only_if_some_may_be_missing(
    spark, tmp_path, monkeypatch
):
    builder = BarBuilder(spark, str(tmp_path))
    appended_dfs = []
    builder.close_bars(at(30))
    monkeypatch.setattr(AppendOnlyTable, "add", lambda _, df: appended_dfs.append(df))
    BarBuilder(spark, str(tmp_path)).close_bars(at(30), copied_until=at(30))
    assert not appended_dfs
    BarBuilder(spark, str(tmp_path)).close_bars(at(30), copied_until=at(15))
    assert len(appended_dfs) == 1


def test_small_set_of_new_symbols_is_pushed_down_to_daily_scan(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_stored_closes(*args):
        history_df = stored_closes(*args)
        history_df.explain(mode="formatted")
        return history_df

    monkeypatch.setattr(follower, "stored_closes", explain_stored_closes)
    days = [DAY - timedelta(days=offset) for offset in range(1, 51)]
    daily_rows = [
        (ticker, day, 1.0, 1.0, 1.0, 64.0)
        for ticker in ("A.NS", "B.NS")
        for day in days
    ]
    data_dir = write_tables(tmp_path / "data", daily_bars=daily_rows)
    bars = [(symbol, at(0), 1.0, 1.0, 1.0, 1.0) for symbol in ("A", "A", "C")]
    actual_df = FileFeed(spark, data_dir, tmp_path, "intraday_bars").run(
        live.stream_trend_filters, [bars]
    )
    assert dict(actual_df.select("symbol", "daily_ema_50").collect()) == {
        "A": 64,
        "C": None,
    }
    assert "In(ticker, [" in capsys.readouterr().out
