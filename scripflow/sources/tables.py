"""Versioned output tables with atomic commits.

Each write goes to a new versioned subdirectory and is committed only once it has a success marker.
Readers therefore never see a partial write, and retrying a write never duplicates rows.
Date-partitioned tables keep separate commits for each partition, so these guarantees apply per
partition. Nothing is deleted: `Table.superseded` lists the subdirectories that a retention policy
may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scripflow.errors import InputError
from scripflow.session import broadcast_if_small, run_concurrently
from scripflow.sources import files

# Text formats would otherwise truncate timestamps to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
VERSION_WIDTH = 8
COMMIT_GLOB = "[0-9]" * VERSION_WIDTH + ".{full,key,added}*"
MIN_COMMITS_TO_COMPACT = 4
# Lookback window for compacting earlier partitions when a new partition is first written.
COMPACTION_DAYS = 7

DateRange = tuple[date, date]
ALL_DATES = (date.min, date.max)
# The min timestamp, max timestamp and distinct dates of a set of rows.
TimeSpan = tuple[datetime | None, datetime | None, list[date]]


class Commit(NamedTuple):
    """Commit metadata, encoded in a subdirectory name such as `00000007.key-symbol.parquet`.

    The 'full' tag supersedes all earlier commits. 'key' and 'newest' list an upsert's key and
    ordering columns. In a partitioned table, the name is prefixed with `from=2024-10-01/write=`.
    """

    folder: str
    day: date
    number: int
    tags: dict[str, list[str]]
    file_format: str

    @classmethod
    def at(cls, table_path: str, relative_path: str) -> Commit:
        """Parse a commit from its path relative to the table root."""
        day, _, commit_name = relative_path.removeprefix("from=").rpartition("/write=")
        version, *tag_parts, file_format = commit_name.split(".")
        tags = {tag: values for tag, *values in (part.split("-") for part in tag_parts)}
        day = date.fromisoformat(day) if day else date.min
        return cls(
            f"{table_path}/{relative_path}", day, int(version), tags, file_format
        )


class Table:
    """A table that each run fully overwrites. It can also read tables written by its subclasses."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the data read back from storage."""
        return self.spark.read.load(
            self._write(df, full=[]), self.file_format, df.schema
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._load(self.current())

    def current(self) -> list[Commit]:
        """Return the active commits: each partition's last overwrite and all later commits."""
        return self._live(self._all_writes())

    def superseded(self) -> list[str]:
        """Return the directories of superseded or aborted writes, which no new reader will open."""
        commits = self._all_writes()
        active_commits = {commit.folder: commit for commit in self._live(commits)}
        latest_versions = {
            commit.day: commit.number for commit in active_commits.values()
        }
        older_commits = (
            commit
            for commit in commits
            if commit.number < latest_versions.get(commit.day, 0)
        )
        return [
            commit.folder
            for commit in older_commits
            if commit.folder not in active_commits
        ]

    def _all_writes(self) -> list[Commit]:
        return self._writes() or self._writes(["*"])

    def _writes(self, days: Iterable[date | str] | None = None) -> list[Commit]:
        prefixes = (
            [""] if days is None else [f"from={day}/write=" for day in sorted(days)]
        )
        listings = (
            files.child_names(self.spark, self.path, prefix + COMMIT_GLOB)
            for prefix in prefixes
        )
        return [Commit.at(self.path, name) for names in listings for name in names]

    def _live(self, commits: Sequence[Commit]) -> list[Commit]:
        active_commits, overwritten_days = [], set()
        for commit in reversed(commits):
            if commit.day not in overwritten_days and files.exists(
                self.spark, f"{commit.folder}/_SUCCESS"
            ):
                active_commits.append(commit)
                if "full" in commit.tags:
                    overwritten_days.add(commit.day)
        return active_commits[::-1]

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            if self.schema is None:
                raise InputError(f"No complete table was found at {self.path}.")
            return empty_dataframe(self.spark, self.schema)
        commit_dirs = [commit.folder for commit in commits]
        upsert_tags = next(
            (commit.tags for commit in commits if "key" in commit.tags), None
        )
        if not upsert_tags or len({commit.day for commit in commits}) == len(commits):
            return self.spark.read.load(
                commit_dirs, commits[-1].file_format, self.schema
            )
        merged_df = _merge_commits_by_key(
            self.spark, commits, upsert_tags["key"], upsert_tags["newest"]
        )
        return (
            merged_df.to(StructType.fromDDL(self.schema)) if self.schema else merged_df
        )

    def _write(
        self, df: DataFrame, days: Collection[date] | None = None, **tags: Sequence[str]
    ) -> list[str]:
        """Write a new commit, or, in a single job, one commit per `from` partition in `days`."""
        version = max((commit.number for commit in self._writes(days)), default=0) + 1
        tag_suffix = ".".join("-".join([tag, *values]) for tag, values in tags.items())
        commit_name = f"{version:0{VERSION_WIDTH}d}.{tag_suffix}"
        if days is None:
            commit_dir = f"{self.path}/{commit_name}.{self.file_format}"
            df.write.option(SUCCESS_MARKER_KEY, True).save(
                commit_dir, self.file_format, **TIMESTAMP_FORMAT_OPTIONS
            )
            return [commit_dir]
        # A unique suffix isolates a killed job's leftover files in case Spark commits them too.
        commit_name = f"{commit_name}.{uuid.uuid4().hex[:8]}.{self.file_format}"
        writer = df.withColumn("write", F.lit(commit_name)).write.option(
            SUCCESS_MARKER_KEY, False
        )
        writer.save(
            self.path,
            self.file_format,
            "append",
            ["from", "write"],
            **TIMESTAMP_FORMAT_OPTIONS,
        )
        commit_dirs = [
            f"{self.path}/from={day}/write={commit_name}" for day in sorted(days)
        ]
        for commit_dir in commit_dirs:
            files.put_marker(self.spark, f"{commit_dir}/_SUCCESS")
        return commit_dirs


class KeyedTable(Table):
    """A merge-on-read table in which an upsert replaces all rows with the same key.

    An upsert writes only the incoming rows. For each key, reads return the rows with the greatest
    `newest_by` values, breaking ties by the latest commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        max_writes: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.newest_by = newest_by
        self.max_writes = max_writes

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` by key, and compact the table if it exceeds `max_writes` active commits."""
        self._write(df, key=self.key, newest=self.newest_by)
        if len(self.current()) > self.max_writes:
            self.replace(self.read())


class DatePartitionedTable(Table):
    """A table partitioned by the date of `time_col`. Each `key` must belong to a single date.

    A batch lists and reads only the partitions it touches, regardless of table history. Set
    `yearly` to partition low-volume tables by year instead. Past partitions are compacted unless
    `feeds_stream` is set, because a downstream stream would treat compacted files as new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_col: str,
        file_format: str = "parquet",
        feeds_stream: bool = False,
        yearly: bool = False,
    ):
        super().__init__(spark, path, schema, file_format)
        self.key = list(key)
        self.time = time_col
        self.feeds_stream = feeds_stream
        self.yearly = yearly

    def read(self, days: DateRange = ALL_DATES) -> DataFrame:
        """Read the partitions that cover an inclusive date range."""
        start, end = map(self._folder_of, days)
        return self._load(
            self._live([c for c in self._all_writes() if start <= c.day <= end])
        )

    def on(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions that contain `days` without listing any other partition."""
        return self._load(self._live(self._writes(set(map(self._folder_of, days)))))

    def last_day(self) -> date | None:
        """Return the start date of the latest partition with a successful commit."""
        partition_dirs = reversed(files.child_names(self.spark, self.path, "from=*"))
        days = (
            date.fromisoformat(name.removeprefix("from=")) for name in partition_dirs
        )
        return next((day for day in days if self._live(self._writes([day]))), None)

    def upsert(self, df: DataFrame, days: Collection[date]) -> None:
        """Upsert `df` by key. All rows must fall within `days`."""
        self._append(df, days, key=self.key, newest=[])

    def _folder_of(self, day: date) -> date:
        return day.replace(month=1, day=1) if self.yearly else day

    def _append(
        self, df: DataFrame, days: Collection[date], **tags: Sequence[str]
    ) -> None:
        partitions = set(map(self._folder_of, days))
        date_col = F.col(self.time).cast("date")
        is_new_partition = not self._live(self._writes([max(partitions)]))
        df = df.withColumn(
            "from", F.trunc(date_col, "year") if self.yearly else date_col
        )
        self._write(
            df.hint("rebalance", "`from`") if len(partitions) > 1 else df,
            partitions,
            **tags,
        )
        if is_new_partition and not self.feeds_stream:
            lookback_days = (
                max(partitions) - timedelta(days=1 + offset)
                for offset in range(COMPACTION_DAYS)
            )
            for partition in set(map(self._folder_of, lookback_days)):
                self._merge(partition)

    def _merge(self, day: date) -> None:
        if len(commits := self._live(self._writes([day]))) >= MIN_COMMITS_TO_COMPACT:
            self._write(
                self._load(commits).withColumn("from", F.lit(day)), [day], full=[]
            )


class AppendOnlyTable(DatePartitionedTable):
    """An append-only table that deduplicates redelivered rows by key.

    Duplicates share the same `time` value, so deduplication reads only the matching partitions.
    Unlike streaming deduplication, this needs neither a watermark, which drops late rows, nor
    unbounded state.
    """

    def add(self, df: DataFrame, time_span: TimeSpan | None = None) -> list[date]:
        """Append the rows of `df` whose keys are new, and return all dates present in `df`.

        `df` must already be deduplicated. Passing `time_span` avoids an extra scan of it.
        """
        existing_df, days = self.around(df, time_span)
        if days:
            new_df = df.join(existing_df, self.key, "left_anti")
            self._append(new_df.select(existing_df.columns), days, added=[])
        return days

    def around(
        self, df: DataFrame, time_span: TimeSpan | None = None
    ) -> tuple[DataFrame, list[date]]:
        """Return the stored rows within the partitions and time range of `df`, and its dates."""
        ts_expr = f"CAST({self.time} AS timestamp_ntz)"
        agg_exprs = (
            f"min({ts_expr})",
            f"max({ts_expr})",
            f"collect_set(date({ts_expr}))",
        )
        min_ts, max_ts, days = time_span or df.selectExpr(*agg_exprs).collect()[0]
        time_filter = (
            f"{self.time} BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
        )
        return self.on(days).filter(time_filter if days else "false"), days


def publish(output_dir: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite the named tables under `output_dir` and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession

    def overwrite_table(name: str) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").replace(tables[name])

    return dict(zip(tables, run_concurrently(spark, overwrite_table, tables)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def _merge_commits_by_key(
    spark: SparkSession,
    commits: Sequence[Commit],
    key: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    df = spark.read.parquet(*(commit.folder for commit in commits))
    if newest_by or commits[0].day != date.min:
        commit_col = F.element_at(F.split("_metadata.file_path", "/"), -2).alias(
            "write"
        )
        versioned_df = df.withColumn("_version", F.struct(*newest_by, commit_col))
        latest_df = versioned_df.groupBy(*key).agg(F.max("_version").alias("_version"))
        return versioned_df.join(latest_df, [*key, "_version"], "left_semi").select(
            df.columns
        )
    # Unpartitioned tables have few commits. When only commit order matters, the first supersedes
    # nothing and the last is never superseded, so just join the upserted keys to the earlier rows.
    read_parquet = spark.read.schema(df.schema).parquet
    commit_dfs = [
        read_parquet(commit.folder).withColumn("_write", F.lit(commit.number))
        for commit in commits
    ]
    earlier_df, upserts_df = (
        reduce(DataFrame.union, dfs) for dfs in (commit_dfs[:-1], commit_dfs[1:])
    )
    latest_df = broadcast_if_small(
        upserts_df.groupBy(*key).agg(F.max("_write").alias("_newest"))
    )
    retained_df = earlier_df.join(latest_df, list(key), "left").filter(
        "nvl(_newest, _write) = _write"
    )
    merged_df = retained_df.select(df.columns).union(commit_dfs[-1].select(df.columns))
    return merged_df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
