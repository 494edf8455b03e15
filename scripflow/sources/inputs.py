"""Locate and read a job's input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scripflow.errors import InputError
from scripflow.sources.readers import read_stream, read_table
from scripflow.sources.rules import RuleBook
from scripflow.sources.schemas import SCHEMAS
from scripflow.sources.snapshots import load_facts


class Inputs:
    """Input tables stored as `<folder>/<table>.parquet`, with optional per-table path overrides.

    >>> Inputs(spark, "s3a://research/tables", company_facts="s3a://research/snapshot.json")
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str
    ):
        if unknown := sorted(set(locations) - set(SCHEMAS)):
            raise InputError(f"Unknown input tables: {', '.join(unknown)}.")
        self.spark = spark
        self.folder = folder
        self.locations = locations

    def using(self, **locations: str) -> Inputs:
        """Return a copy with the given table locations overridden."""
        return Inputs(self.spark, self.folder, **(self.locations | locations))

    def location(self, table_name: str) -> str:
        """Return the path of a table."""
        if table_name in self.locations:
            return self.locations[table_name]
        if self.folder is None:
            raise InputError(
                f"No location was given for {table_name}, and no data folder."
            )
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.location(table_name), table_name)

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        return read_stream(
            self.spark, self.location(table_name), table_name, files_per_batch
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The validated fact snapshot, loaded from either a table or JSON."""
        return load_facts(self.spark, self.location("company_facts"))

    @cached_property
    def rule_book(self) -> RuleBook:
        """The mapping rules loaded from the key_rules table."""
        return RuleBook.from_table(self.table("key_rules"))
