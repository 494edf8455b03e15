"""Maintain the latest facts for each company from snapshot files that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripflow.operators.history import newest_entries
from scripflow.session import materialize
from scripflow.sources.schemas import FACT_COLUMNS_DDL, SCHEMAS
from scripflow.sources.snapshots import (
    parse_snapshots,
    build_quarantine_rows,
    select_valid_facts,
)
from scripflow.sources.tables import KeyedTable, AppendOnlyTable

FACT_SCHEMA = f"{FACT_COLUMNS_DDL}, snapshot_id bigint, written_at timestamp_ntz"
QUARANTINE_SCHEMA = f"{SCHEMAS['snapshot_docs']}, symbol string, reason string"


class FactUpserter:
    """Maintain the fact and quarantine tables. A newer entry replaces all of a company's facts."""

    def __init__(self, spark: SparkSession, output: str):
        self.facts = KeyedTable(
            spark,
            f"{output}/facts",
            FACT_SCHEMA,
            ["symbol"],
            ["written_at", "snapshot_id"],
        )
        quarantine_path = f"{output}/quarantine"
        self.quarantine = AppendOnlyTable(
            spark,
            quarantine_path,
            QUARANTINE_SCHEMA,
            ["snapshot_id"],
            "written_at",
            yearly=True,
        )

    def add(self, documents: DataFrame) -> None:
        """Upsert the valid facts from a batch of snapshots and quarantine invalid records."""
        parsed = materialize(parse_snapshots(documents))
        self.quarantine.add(build_quarantine_rows(parsed, documents))
        self.facts.upsert(newest_entries(select_valid_facts(parsed)))
