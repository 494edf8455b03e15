"""Test that rolling statistics match sliding windows without re-aggregating for each row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scripflow.operators.prices import (
    build_price_panel,
    rolling_stats_step,
    with_rolling_stats,
)
from scripflow.operators.series import DAILY_AXIS, scan
from scripflow.sources.inputs import Inputs


@pytest.mark.parametrize("lag", [0, 1])
def test_scan_matches_sliding_windows_exactly(spark, market, capsys, lag):
    stats_df = with_rolling_stats(
        build_price_panel(Inputs(spark, market).table("daily_bars"))
    )
    stats_df.explain()
    assert "stddev" not in capsys.readouterr().out
    window_exprs = {
        "ma_5": DAILY_AXIS.rolling(F.sum, "close_price", 5, lag) / 5,
        "ma_20": DAILY_AXIS.rolling(F.sum, "close_price", 20, lag) / 20,
        "volatility": DAILY_AXIS.rolling(F.stddev_samp, "close_return", 20, lag),
    }
    expected_df = stats_df.select(
        *("ticker", "trade_date", "open_price", "close_price", "close_return"),
        *(expr.alias(f"sliding_{name}") for name, expr in window_exprs.items()),
    )
    all_equal = " AND ".join(f"{name} <=> sliding_{name}" for name in window_exprs)
    assert (
        not scan(expected_df, DAILY_AXIS, [rolling_stats_step(lag)])
        .filter(f"NOT ({all_equal})")
        .count()
    )
