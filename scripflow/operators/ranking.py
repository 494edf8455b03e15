"""Exact row numbers, ranks and quantiles for groups of any size.

A window function sorts each group in a single task. These operators use one only after checking
that every group is small, and otherwise distribute the sort across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scripflow.functions.numbers import clip
from scripflow.session import (
    broadcast_if_small,
    find_large_groups,
    materialize,
    get_rows_per_task,
    get_cpu_partition_count,
)

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark applies the limit in each map task before the shuffle, so large groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_position(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add `position`, the 1-based row number within each group. `order_by` must have no ties."""
    if not find_large_groups(df, keys).isEmpty():
        return with_position_range_partitioned(df, keys, order_by)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position.cast("bigint"))


def with_position_range_partitioned(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `position` for large groups: sort within range partitions, then add partition offsets.

    Range boundaries are sampled, so the partitions are checkpointed before they are counted.
    """
    partitioned = materialize(
        df.repartitionByRange(
            get_cpu_partition_count(df.sparkSession), *keys, *order_by
        )
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            *keys,
            "_slice",
            (F.sum("size").over(running_window) - F.col("last_row")).alias("_offset"),
        )
    )
    position = (F.col("_row") + F.col("_offset")).alias("position")
    return partitioned.join(broadcast_if_small(offsets), [*keys, "_slice"]).select(
        *df.columns, position
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Add `total`, the cumulative sum of `value_col` within each group.

    `position_col` must hold integers that are unique per group. Sums are computed within task-sized
    buckets of positions, then offset by the total of the preceding buckets.
    """
    bucket = F.floor(F.col(position_col) / get_rows_per_task(df.sparkSession))
    bucketed = materialize(df.withColumn("_span", bucket))
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucketed.groupBy(*keys, "_span").agg(
        F.sum(F.sum(value_col)).over(prior_window).alias("_offset")
    )
    bucket_cumsum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_span").orderBy(position_col)
    )
    total = (bucket_cumsum + F.coalesce("_offset", F.lit(0))).alias("total")
    return bucketed.join(offsets, [*keys, "_span"]).select(*df.columns, total)


def with_percentile_rank(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add `pct_rank`: the rank of `value` in its group divided by the group's non-null count.

    Ties get their average rank and NULLs are unranked, so 1, 2, 2, 5 give 0.25, 0.625, 0.625 and 1.
    `id_col` uniquely identifies rows within a group, so long runs of ties can span partitions.
    """
    if find_large_groups(df, keys).isEmpty():
        rank_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("value"))
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        avg_rank = (F.rank().over(rank_window) + F.count("value").over(rank_window)) / 2
        pct_rank = F.when(
            F.col("value").isNotNull(), avg_rank / F.count("value").over(full_window)
        )
        return df.withColumn("pct_rank", pct_rank)

    numbered = with_position_range_partitioned(
        df.filter("value IS NOT NULL"), keys, ["value", id_col]
    )
    group_sizes = numbered.groupBy(*keys).agg(F.max("position").alias("size"))
    value_ranks = (
        numbered.groupBy(*keys, "value")
        .agg(((F.min("position") + F.max("position")) / 2).alias("middle"))
        .join(broadcast_if_small(group_sizes), list(keys))
        .selectExpr(*keys, "value", "middle / size AS pct_rank")
    )
    ranked = numbered.join(value_ranks, [*keys, "value"]).select(
        *df.columns, "pct_rank"
    )
    return ranked.unionByName(df.filter("value IS NULL"), allowMissingColumns=True)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value`: one row per group, one column per name.

    Spark's exact `percentile` holds every distinct value of a group in memory. For large inputs,
    `percentile_approx` first finds bounds around each quantile, and values are clipped to them.
    This preserves ranks, so the result stays exact, but leaves only O(sqrt(n)) distinct values.
    """
    values = df.filter("value IS NOT NULL").select(*keys, "value")
    row_count = values.count()
    if row_count <= get_rows_per_task(df.sparkSession):
        result = values.groupBy(*keys).agg(
            F.percentile("value", [*quantiles.values()]).alias("found")
        )
        return result.selectExpr(
            *keys, *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles))
        )

    accuracy = math.isqrt(8 * row_count)
    margin = 4 / accuracy
    bound_probs = [
        min(max(q + offset, 0.0), 1.0)
        for q in quantiles.values()
        for offset in (-margin, margin)
    ]
    # Skip clipping for groups with fewer than `accuracy` values: the margin spans too few ranks.
    group_bounds = (
        values.groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("value", bound_probs, accuracy).alias("ends"),
        )
        .filter(F.col("size") >= accuracy)
    )
    bounds = F.col("ends")
    return (
        values.join(broadcast_if_small(group_bounds), list(keys), "left")
        .groupBy(*keys)
        .agg(
            *(
                F.percentile(clip("value", bounds[2 * i], bounds[2 * i + 1]), q).alias(
                    name
                )
                for i, (name, q) in enumerate(quantiles.items())
            )
        )
    )
