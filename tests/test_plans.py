"""Test the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from scripflow.operators.orders import OrderSettings
from scripflow.operators.series import INTRADAY_AXIS, split_into_chunks
from scripflow.plans import crawl, facts, orders, prices, signals
from scripflow.session import broadcast_if_small
from scripflow.sources.inputs import Inputs
from scripflow.streaming.orders import OrderProcessor
from tests.support import column, make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (facts.normalize_amounts, 1),
        (facts.annual_growth, 2),
        (crawl.extract_table_cells, 1),
        (crawl.refresh_fact_snapshot, 0),
        (prices.technical_features, 2),
        (signals.trend_entries, 2),
        (signals.donchian_channels, 2),
        (orders.validate_alerts, 1),
    ],
)
def test_queries_stay_within_shuffle_limit(spark, market, plan_of, query, shuffles):
    plan = plan_of(query(spark, market))
    assert len(re.findall(r"\bExchange ", plan)) <= shuffles
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, market, plan_of):
    plan = plan_of(signals.wilder_rsi(spark, market), "formatted")
    assert "GreaterThan(close_price,0.0)" in plan
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close_price:double>" in plan
    )


def test_broadcasts_only_tables_with_small_row_counts(spark, small_tasks, plan_of):
    assert "broadcast" in plan_of(broadcast_if_small(spark.range(50)), "extended")
    assert "broadcast" not in plan_of(broadcast_if_small(spark.range(5000)), "extended")


def test_long_series_chunks_stay_within_task_row_limit(spark, small_tasks):
    bars_df = spark.range(12_000).selectExpr("'HOT' AS symbol", "id AS ts")
    chunks_df, axis = split_into_chunks(bars_df, INTRADAY_AXIS)
    assert column(chunks_df.groupBy(*axis.keys).count(), "count", "piece") == [
        5_000,
        5_000,
        2_000,
    ]


@pytest.mark.parametrize(("events", "time"), [("ticks", "ts"), ("quotes", "quoted_at")])
def test_alert_batch_pushes_down_its_time_range(
    spark, market, tmp_path, plan_of, events, time
):
    processor = OrderProcessor(Inputs(spark, market), str(tmp_path), OrderSettings())
    schema = "symbol string, trading_symbol string, ts timestamp_ntz"
    alerts_df = make_df(spark, [("A", "A-EQ", datetime(2024, 10, 4, 12))], schema)
    plan = plan_of(getattr(processor, events).answering(alerts_df), "formatted")
    assert f"GreaterThanOrEqual({time},2024-10-03T00:00)" in plan
    assert f"LessThanOrEqual({time},2024-10-04T12:00)" in plan
