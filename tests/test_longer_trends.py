"""Test the as-of join of daily and weekly EMAs to intraday bars on an irregular calendar."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np

from scripflow.plans import signals
from tests.support import assert_same_rows, run_sql_definition, write_tables

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def flat_bar(price: float) -> dict[str, float]:
    return dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), price
    )


def test_emas_handle_duplicates_weekends_gaps_and_arrow_batch_boundaries(
    spark, tmp_path
):
    rng = np.random.default_rng(7)
    daily_rows = []
    intraday_rows = []
    for symbol, trade_probability in (
        ("DENSE", 0.8),
        ("SPARSE", 0.25),
        ("UNLISTED", 0.0),
    ):
        for offset in map(timedelta, range(2_000)):
            if rng.random() < trade_probability:
                key = {
                    "ticker": f"{symbol}.NS",
                    "trade_date": date(2018, 1, 5) + offset,
                }
                daily_rows += [key | flat_bar(rng.uniform(50, 150))] * rng.integers(
                    1, 4
                )
            if rng.random() < 0.5:
                ts = datetime(2018, 1, 1, 15, 15) + offset
                intraday_rows.append({"symbol": symbol, "ts": ts} | flat_bar(100.0))
    data_dir = write_tables(
        tmp_path, daily_bars=daily_rows, intraday_bars=intraday_rows
    )
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "37")
    try:
        actual = signals.asof_higher_timeframe(spark, data_dir).toArrow()
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    assert actual["weekly_ema_200"].null_count < len(actual)
    assert_same_rows(actual, run_sql_definition("asof_higher_timeframe", data_dir))
