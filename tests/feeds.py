"""Helpers for feeding a streaming job one file at a time and injecting mid-batch failures."""

from __future__ import annotations

import random
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scripflow.sources.inputs import Inputs
from scripflow.sources.tables import Table
from scripflow.streaming.runner import StreamRun
from tests.support import make_arrow_table, read_input_rows


class FileFeed:
    """Writes a table's rows to a landing directory, restarting a job after each file."""

    def __init__(self, spark, market_dir: str, work_dir: Path, table: str):
        self.rows = read_input_rows(market_dir, table)
        self.table = table
        self.landing = work_dir / "landing"
        self.landing.mkdir()
        self.arguments = (
            Inputs(spark, market_dir, **{table: str(self.landing)}),
            str(work_dir),
            StreamRun(f"{work_dir}/checkpoint"),
        )

    def parts(
        self, order: str | None, split_points: tuple[float, ...] = (0.5,)
    ) -> list[list[dict]]:
        """Split the rows into overlapping, shuffled batches, ranged by `order` if given."""
        sample = random.Random(1).sample
        rows = sample(self.rows, len(self.rows))
        rows = sorted(rows, key=lambda row: row[order]) if order else rows
        bounds = [int(fraction * len(rows)) for fraction in (0, *split_points, 1)]
        batches = [rows[max(start - 50, 0) : end] for start, end in pairwise(bounds)]
        return [sample(batch, len(batch)) for batch in batches]

    def land(self, rows: list[dict]) -> None:
        """Write a Parquet file atomically so a running stream never reads a partial file."""
        filename = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, self.table), self.landing / f"_{filename}"
        )
        (self.landing / f"_{filename}").rename(self.landing / filename)

    def run(self, job: Callable, batches: list[list[dict]]):
        for batch in batches:
            self.land(batch)
            result = job(*self.arguments)
        return result


def crash_before_writing(
    table: str, feed: FileFeed, job: Callable, batch: list[dict]
) -> None:
    """Run a job on one batch and fail its write to `table`, leaving earlier tables written."""
    original_write = Table._write

    def failing_write(self, *args, **kwargs):
        if self.path.endswith(f"/{table}"):
            raise OSError("made-up loss of storage")
        return original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_write", failing_write)
        feed.run(job, [batch])
