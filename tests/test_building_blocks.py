"""Tests for ranks, quantiles, as-of joins and scans on skewed data."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scripflow.operators import indicators
from scripflow.operators.asof import asof_join
from scripflow.operators.ranking import (
    exact_quantiles,
    with_percentile_rank,
    with_position,
)
from scripflow.operators.series import DAILY_AXIS, ScanState, run_steps, scan
from scripflow.operators.signals import TrendSettings, trend_indicator_steps
from tests.brute_force.strategies import exponential_smoothing
from tests.support import column, make_df, to_records

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def lopsided() -> pd.DataFrame:
    """Skewed data: a hot key with a third of its values tied, plus small and all-NaN groups."""
    rng = np.random.default_rng(2)
    hot_key_values = np.concatenate(
        [rng.standard_cauchy(4000), np.zeros(2000), np.full(50, np.nan)]
    )
    groups = {
        "hot": hot_key_values,
        "mid": rng.integers(0, 90, 300),
        "two": [1, 5],
        "one": [3],
        "none": [np.nan],
    }
    pdf = pd.DataFrame(
        [(k, float(v)) for k in groups for v in groups[k]], columns=["key", "value"]
    )
    return (
        pdf.sample(frac=1, random_state=1)
        .reset_index(drop=True)
        .reset_index(names="id")
    )


@pytest.fixture
def values(spark, lopsided):
    return spark.createDataFrame(lopsided).replace(float("nan"), None)


def test_percentile_rank_averages_ties(values, lopsided, either_plan):
    ranks = np.array(
        column(with_percentile_rank(values, ["key"], "id"), "pct_rank", "id"), float
    )
    np.testing.assert_allclose(ranks, lopsided.groupby("key").value.rank(pct=True))


def test_position_is_row_number_within_each_group(values, lopsided, either_plan):
    sorted_pdf = lopsided.sort_values(["value", "id"], ascending=[False, True])
    numbered_df = with_position(values, ["key"], [F.desc("value"), "id"])
    assert column(numbered_df, "position", "id") == list(
        sorted_pdf.groupby("key").cumcount().sort_index() + 1
    )


def test_quantiles_are_exact(values, lopsided, either_plan):
    quantiles = {
        "least": 0.0,
        "low": 0.01,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    actual = (
        exact_quantiles(values, ["key"], quantiles)
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    expected = (
        lopsided.dropna()
        .groupby("key")
        .value.quantile(list(quantiles.values()))
        .unstack()
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_asof_join_matches_latest_event_at_or_before_each_row(spark, either_plan):
    rng = np.random.default_rng(4)
    start = datetime(2024, 1, 1)

    def generate_rows(count: int, keys: list[str]) -> list[tuple]:
        seconds = rng.choice(
            [0, 59, 60, 61, 120, *range(300, 90_000, 1777)], count
        ).tolist()
        return [
            (n, str(rng.choice(keys)), start + timedelta(seconds=s))
            for n, s in enumerate(seconds)
        ]

    left_rows = generate_rows(400, ["hot", "hot", "rare", "unknown"])
    event_rows = generate_rows(90, ["hot"] * 20 + ["rare"])
    left_df, events_df = (
        make_df(spark, rows, "id int, key string, ts timestamp_ntz")
        for rows in (left_rows, event_rows * 2)
    )
    joined_df = asof_join(
        left_df, events_df.withColumn("event", F.struct("ts", "id")), "key", "ts"
    )
    expected = [
        max(
            ((t, n) for n, k, t in event_rows if k == key and t <= ts),
            default=(None, None),
        )[1]
        for _, key, ts in left_rows
    ]
    assert (
        column(joined_df.selectExpr("id", "event.id AS found"), "found", "id")
        == expected
    )


def test_scan_carries_state_across_arrow_batches_but_not_across_series(spark):
    closes = {
        ticker: np.random.default_rng(ord(ticker)).uniform(1, 9, 40).tolist()
        for ticker in "ABCDEFGHIJ"
    }
    rows = [
        (t, date(2024, 1, 1) + timedelta(n), c)
        for t in closes
        for n, c in enumerate(closes[t])
    ]
    bars_df = make_df(
        spark, rows[::-1], "ticker string, trade_date date, close_price double"
    )
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "7")
    try:
        actual = to_records(
            scan(bars_df, DAILY_AXIS, [indicators.ema(10, "ema")]).sort(
                "ticker", "trade_date"
            )
        )
    finally:
        spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    expected = [
        ema
        for series in closes.values()
        for ema in exponential_smoothing(series, 10, 2 / 11)
    ]
    np.testing.assert_allclose(
        np.array([row["ema"] for row in actual], float), expected
    )


@settings(deadline=None)
@given(
    bars=st.lists(
        st.tuples(*[st.floats(0.05, 1e5)] * 3, st.integers(1, 9)),
        min_size=30,
        max_size=70,
    ),
    cut=st.integers(1, 29),
)
def test_indicators_have_no_lookahead_and_ignore_batch_boundaries(bars, cut):
    *prices, day_gaps = np.array(bars).T
    columns = dict(zip(indicators.RANGE_INPUTS, prices))
    columns["trade_date"] = day_gaps.cumsum().astype("datetime64[D]")
    steps = [
        *trend_indicator_steps(TrendSettings(), daily=False),
        indicators.weekly_ema(3, "weekly"),
    ]
    expected = run_steps(steps, columns, ScanState())
    state = ScanState()
    head = run_steps(
        steps, {name: values[:cut] for name, values in columns.items()}, state
    )
    restored_state = ScanState(json.loads(json.dumps(state)))
    tail = run_steps(
        steps, {name: values[cut:] for name, values in columns.items()}, restored_state
    )
    for name, values in expected.items():
        np.testing.assert_array_equal(np.concatenate([head[name], tail[name]]), values)
