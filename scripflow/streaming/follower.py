"""Run a strategy over micro-batches with exactly-once output.

Each batch commits its results, skipped bars and updated per-series state in one atomic write, and
the output tables are then populated from that commit. After a restart, the batch is either
reprocessed from the same state or, if already committed, only needs to finish publishing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.functions.symbols import to_ticker
from scripflow.operators.bars import PRICE_COLUMNS, filter_valid_bars, has_valid_prices
from scripflow.operators.series import DAILY_AXIS, INTRADAY_AXIS
from scripflow.operators.trading_days import advancing_trends, stored_closes
from scripflow.session import broadcast_if_small, run_concurrently
from scripflow.sources import files
from scripflow.sources.inputs import Inputs
from scripflow.sources.tables import AppendOnlyTable, Table, empty_dataframe
from scripflow.streaming.runner import StreamRun
from scripflow.streaming.signals import Strategy
from scripflow.streaming.state import NOT_NEWER, SCANNED, StatefulScan

INVALID_PRICE_REASON = "invalid_price"
PUBLISHED_MARKER = "_PUBLISHED"
# Push a ticker filter down to the daily bars scan when there are at most this many new symbols.
MAX_FILTER_TICKERS = 500


class StrategyRunner:
    """Apply a strategy to batches with the schema of `bars` and append its results to `table`.

    The table is written as JSON Lines if its name ends in .json. `on_publish` receives all stored
    results for each batch's dates, so it must ignore rows it has already processed. Batches are
    stored by ID under `batches` in the checkpoint; only the latest committed one is read again.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: str,
        run: StreamRun,
        strategy: Strategy,
        bars: DataFrame,
        table: str,
        on_publish: Callable[[DataFrame], None] | None = None,
    ):
        self.inputs = inputs
        self.run = run
        self.strategy = strategy
        self.bars, self.then = bars, on_publish
        spark, axis = inputs.spark, strategy.scan.axis
        self._folder = f"{run.checkpoint}/batches"
        self._schema = strategy.scan.schema(strategy.gates(bars)).toDDL()
        batch_ids = sorted(
            map(int, files.child_names(spark, self._folder, "[0-9]*")), reverse=True
        )
        self.number = next(
            (batch_id for batch_id in batch_ids if self._batch(batch_id).current()),
            None,
        )
        self._decided = empty_dataframe(spark, self._schema)
        if self.number is not None:
            self._decided = self._batch(self.number).read()

        def create_sink(
            name: str, df: DataFrame, key: Sequence[str]
        ) -> AppendOnlyTable:
            is_json = name.endswith(".json")
            schema = df.schema.toNullable().toDDL()
            storage_args = "json" if is_json else "parquet", is_json, axis is DAILY_AXIS
            return AppendOnlyTable(
                spark, f"{output}/{name}", schema, key, axis.time, *storage_args
            )

        self.results = create_sink(table, self._results(), strategy.key)
        self.skipped = create_sink(
            "skipped_bars", self._skipped(), [*axis.keys, axis.time]
        )

    def follow(self) -> DataFrame:
        """Process the `bars` stream until it terminates and return all results so far."""
        self.run.for_each_numbered_batch(self.bars, self.advance).awaitTermination()
        return self.results.read()

    def advance(self, bars: DataFrame, batch_id: int) -> None:
        """Process and publish a batch. IDs must increase; replaying the last one is idempotent."""
        if self.number is not None and batch_id < self.number:
            raise InputError(
                f"The state in {self._folder} is ahead of the stream that it serves."
            )
        self.publish()
        if batch_id != self.number:
            valid_df = self.strategy.gates(filter_valid_bars(bars))
            invalid_df = bars.filter(~has_valid_prices().eqNullSafe(True)).withColumn(
                "kind", F.lit(INVALID_PRICE_REASON)
            )
            output_df = self.strategy.scan.advance(valid_df, self._states(valid_df))
            output_df = output_df.unionByName(
                invalid_df, allowMissingColumns=True
            ).hint("rebalance")
            self._decided, self.number = (
                self._batch(batch_id).replace(output_df),
                batch_id,
            )
            self.publish()

    def publish(self) -> None:
        """Append the latest batch to the output tables unless it is already published."""
        spark = self.inputs.spark
        marker_path = f"{self._folder}/{self.number}/{PUBLISHED_MARKER}"
        if self.number is None or files.exists(spark, marker_path):
            return
        pending_appends = [
            (self.results, self._results()),
            (self.skipped, self._skipped()),
        ]
        days, _ = run_concurrently(
            spark, lambda args: AppendOnlyTable.add(*args), pending_appends
        )
        if days and self.then:
            self.then(self.results.on(days))
        files.put_marker(spark, marker_path)

    def _batch(self, batch_id: int) -> Table:
        return Table(self.inputs.spark, f"{self._folder}/{batch_id}", self._schema)

    def _results(self) -> DataFrame:
        return self.strategy.finish(self._decided.filter(F.col("kind") == SCANNED))

    def _skipped(self) -> DataFrame:
        key_cols = [*self.strategy.scan.axis.keys, self.strategy.scan.axis.time]
        skipped_df = self._decided.filter(
            F.col("kind").isin(INVALID_PRICE_REASON, NOT_NEWER)
        )
        with_reason_df = skipped_df.selectExpr(
            *key_cols, *PRICE_COLUMNS, "kind AS reason"
        )
        return with_reason_df.dropDuplicates(key_cols)

    def _states(self, bars: DataFrame) -> DataFrame:
        """Return the stored states, bootstrapping new symbols from daily history if needed."""
        states_df = self.strategy.scan.states(self._decided)
        if not self.strategy.advancing_trends:
            return states_df
        first_days_df = bars.groupBy("symbol").agg(
            F.min("ts").cast("date").alias("first_day")
        )
        new_symbols_df = broadcast_if_small(
            first_days_df.join(states_df, "symbol", "left_anti")
        )
        tickers = new_symbols_df.select(to_ticker("symbol")).head(
            MAX_FILTER_TICKERS + 1
        )
        if not tickers:
            return states_df
        daily_bars = self.inputs.table("daily_bars")
        if len(tickers) <= MAX_FILTER_TICKERS:
            daily_bars = daily_bars.filter(
                F.col("ticker").isin([ticker for (ticker,) in tickers])
            )
        history_df = stored_closes(daily_bars, new_symbols_df)
        warmup_scan = StatefulScan(INTRADAY_AXIS, [advancing_trends()], only="never")
        warmup_df = warmup_scan.advance_whole(
            history_df.withColumn("never", F.lit(False)), states_df
        )
        return warmup_scan.states(warmup_df)
