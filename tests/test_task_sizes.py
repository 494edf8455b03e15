"""Test that partition counts scale with table size so that rows per task stay bounded."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.operators import bars, prices, signals
from scripflow.operators.series import INTRADAY_AXIS
from scripflow.session import (
    ROWS_PER_TASK_KEY,
    broadcast_if_small,
    get_cpu_partition_count,
    estimate_partition_count,
)
from scripflow.sources.inputs import Inputs


@pytest.fixture
def inputs(spark, market, small_tasks) -> Inputs:
    return Inputs(spark, market)


@pytest.fixture
def lookups(monkeypatch) -> list[DataFrame]:
    """Capture the daily and weekly EMA lookup tables before they are materialized."""
    captured_dfs = []

    def capture_lookup(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return broadcast_if_small(df.limit(0))

    monkeypatch.setattr(bars, "broadcast_if_small", capture_lookup)
    return captured_dfs


def replicate_ten_times(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "explode(sequence(1, 10)) AS copy").drop("copy")


def shuffle_partition_counts(df: DataFrame, capsys) -> list[int]:
    """Return the sorted partition counts of shuffles whose key includes the ticker."""
    df.explain()
    matches = re.findall(
        r"hashpartitioning\([^)]*ticker[^)]*, (\d+)\)", capsys.readouterr().out
    )
    return sorted(map(int, matches))


def assert_history_is_bounded(
    lookup_df: DataFrame, daily_df: DataFrame, capsys
) -> None:
    """Assert that only the shuffle of requested dates uses the session's partition count."""
    requested_dates_partitions, *history_partitions = shuffle_partition_counts(
        lookup_df, capsys
    )
    assert (
        set(history_partitions)
        == {estimate_partition_count(daily_df)}
        != {requested_dates_partitions}
    )


def test_partition_count_scales_with_row_count(spark):
    min_partitions = get_cpu_partition_count(spark)
    row_counts = (0, min_partitions * 10**6, 6 * min_partitions * 10**6)
    assert [estimate_partition_count(spark.range(n)) for n in row_counts] == [
        min_partitions,
        min_partitions,
        6 * min_partitions,
    ]


def test_daily_history_is_only_shuffled_into_bounded_partitions(
    inputs, lookups, capsys
):
    daily_df = replicate_ten_times(inputs.table("daily_bars"))
    bars.with_higher_timeframes(inputs.table("intraday_bars"), daily_df)
    assert_history_is_bounded(lookups[0], daily_df, capsys)


def test_streaming_ema_lookup_uses_bounded_partitions(inputs, lookups, capsys):
    daily_df = replicate_ten_times(inputs.table("daily_bars"))
    bars.stream_with_higher_timeframes(inputs.stream("intraday_bars"), daily_df, None)
    assert_history_is_bounded(lookups[0], daily_df, capsys)


def test_intraday_entries_ema_lookup_uses_bounded_partitions(inputs, lookups, capsys):
    daily_df = replicate_ten_times(inputs.table("daily_bars"))
    signals.intraday_trend_entries(
        bars.clean_bars(inputs.table("intraday_bars"), INTRADAY_AXIS), daily_df
    )
    assert_history_is_bounded(lookups[0], daily_df, capsys)


def test_technical_features_are_sorted_in_bounded_partitions(inputs, capsys):
    daily_df = replicate_ten_times(inputs.table("daily_bars"))
    _, *sort_partitions = shuffle_partition_counts(
        prices.technical_features(daily_df), capsys
    )
    assert sort_partitions == [estimate_partition_count(daily_df)]


def test_stream_sorts_daily_history_only_once(inputs, lookups, capsys):
    daily_df = replicate_ten_times(inputs.table("daily_bars"))
    stream_df = bars.stream_with_higher_timeframes(
        inputs.stream("intraday_bars"), daily_df, None
    )
    assert shuffle_partition_counts(stream_df, capsys) == [
        estimate_partition_count(daily_df)
    ]
    lookups[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*trade_date", plan)


def test_intraday_bars_are_joined_and_scanned_in_bounded_partitions(
    spark, inputs, capsys
):
    spark.conf.set(ROWS_PER_TASK_KEY, "1000")
    replicated_df = inputs.table("intraday_bars").selectExpr(
        "*", "explode(sequence(1, 10)) AS copy"
    )
    intraday_df = replicated_df.withColumn(
        "symbol", F.concat("symbol", F.col("copy").cast("string"))
    )
    intraday_df = bars.clean_bars(intraday_df.drop("copy"), INTRADAY_AXIS)
    signals.intraday_trend_entries(intraday_df, inputs.table("daily_bars")).explain()
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*, (\d+)\), REPARTITION", capsys.readouterr().out
    )
    assert (
        set(map(int, partition_counts))
        == {estimate_partition_count(intraday_df)}
        != {get_cpu_partition_count(spark)}
    )
