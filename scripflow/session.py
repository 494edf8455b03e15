"""Spark session setup, shared storage and the size checks used to choose execution plans."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ROWS_PER_TASK_KEY = "spark.scripflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
MIN_ROWS_PER_TASK = 500
# Lower Spark's 64 MB default, since each Arrow batch sent to Python has several off-heap copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Broadcast limits for a narrow table: the row count as a multiple of rows per task, and the total
# size of its variable-length values in bytes.
MAX_BROADCAST_TASKS = 5
MAX_BROADCAST_BYTES = 32 << 20
VARIABLE_LENGTH_TYPES = "string|binary|array|map"
MAX_CONCURRENT_JOBS = 8
# Target size of a partition of narrow rows from many groups, as a multiple of rows per task.
TASKS_PER_PARTITION = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "4000",
        BATCH_SETTING: str(BATCH_BYTES),
    }
    builder = SparkSession.builder.appName("scripflow").config(
        map=defaults | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise InputError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="scripflow-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, for large tables whose later scans benefit from column pruning.

    A checkpoint is cheaper to create, but every scan of it deserializes all rows in full.
    """
    spark = df.sparkSession
    path = f"{files.create_temp_dir(spark, get_shared_dir(spark))}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should sort or hold."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def find_large_groups(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the groups that exceed the per-task row limit, with their `count`."""
    return (
        df.groupBy(*group_columns)
        .count()
        .filter(F.col("count") > get_rows_per_task(df.sparkSession))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it fits; larger ones use a shuffle join."""
    df = materialize(df)
    (can_broadcast,) = coalesce_to_cores(df).agg(fits_broadcast(df)).first()
    return F.broadcast(coalesce_to_cores(df)) if can_broadcast else df


def coalesce_to_cores(materialized_df: DataFrame) -> DataFrame:
    """Coalesce a materialized table to one partition per core, for cheap work such as counting."""
    return materialized_df.coalesce(
        materialized_df.sparkSession.sparkContext.defaultParallelism
    )


def fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate expression that checks `df` against the broadcast row and byte limits."""
    variable_lengths = (
        F.coalesce(F.octet_length(df[index].cast("string")), F.lit(0))
        for index, (_, dtype) in enumerate(df.dtypes)
        if re.search(VARIABLE_LENGTH_TYPES, dtype)
    )
    total_bytes = F.coalesce(
        F.sum(sum(variable_lengths, F.lit(0).cast("long"))), F.lit(0)
    )
    within_row_limit = F.count("*") <= MAX_BROADCAST_TASKS * get_rows_per_task(
        df.sparkSession
    )
    return within_row_limit & (total_bytes <= MAX_BROADCAST_BYTES)


def get_cpu_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, whose cost shuffle size does not reflect."""
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), num_cores)
    return min(num_partitions, 2 * num_cores) if _is_local(spark) else num_partitions


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate partitions for sorting or deduplicating a narrow `df`, which must be cheap to count.

    Narrow rows compress so well that a partition sized by shuffle bytes can use gigabytes of
    memory. The estimate scales with the row count instead, rounded up to full waves of tasks.
    """
    tasks_per_wave = get_cpu_partition_count(df.sparkSession)
    rows_per_wave = (
        tasks_per_wave
        * TASKS_PER_PARTITION
        * max(get_rows_per_task(df.sparkSession), MIN_ROWS_PER_TASK)
    )
    return tasks_per_wave * max(math.ceil(df.count() / rows_per_wave), 1)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to one partition per core if it has fewer; otherwise skip the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
