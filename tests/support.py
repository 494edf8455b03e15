"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scripflow.plans import definitions
from scripflow.sources.schemas import SCHEMAS
from scripflow.sources.tables import Table

Rows = DataFrame | pa.Table | Iterable[Mapping]


def make_arrow_table(rows: Iterable[tuple | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. `schema` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_definition(
    name: str, data_dir: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run a SQL definition in DuckDB against `data_dir`, optionally overriding input tables."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            if table_name in table_overrides:
                conn.register(table_name, table_overrides[table_name])
            else:
                conn.sql(
                    f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
                )
        return pa.table(conn.sql(definitions.sql(name)))


def to_records(rows: Rows) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of dicts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def group_rows(rows: Iterable[Mapping], key: str) -> dict[object, list]:
    """Group rows by the `key` column. Looking up a missing value returns an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def drop_columns(rows: Rows, *columns: str) -> list[dict]:
    """Return the rows as dicts without the given columns."""
    return [
        {k: v for k, v in row.items() if k not in columns} for row in to_records(rows)
    ]


def read_output_rows(
    spark: SparkSession, output_dir: Path | str, table_name: str
) -> list[dict]:
    """Read a job's output table as a list of dicts."""
    return to_records(Table(spark, f"{output_dir}/{table_name}").read())


def column(rows: DataFrame, name: str, order_by: str) -> list:
    """Return the values of column `name`, sorted by the `order_by` column."""
    return [
        row[name] for row in sorted(to_records(rows), key=lambda row: row[order_by])
    ]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert equal rows, ignoring order. Doubles may differ by a relative or absolute tolerance."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [
        str(value)
        for value in values
        if value is not None and not isinstance(value, float)
    ]
    return non_float_values, [value for value in values if isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
