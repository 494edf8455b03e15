"""Convert between JSON snapshots, `{symbol: {fact key: number or text}}`, and the fact table."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.functions.numbers import finite
from scripflow.operators.documents import explode_documents
from scripflow.operators.facts import filter_non_empty_facts
from scripflow.session import materialize, ensure_min_partitions
from scripflow.sources import files
from scripflow.sources.readers import read_table
from scripflow.sources.schemas import FACT_COLUMNS_DDL
from scripflow.sources.tables import Table

FACT_COLUMNS = ["symbol", "fact_key", "ord", "num_value", "text_value"]
# Spark rows are limited to 2 GB, and building a line needs more space than the line itself.
MAX_LINE_BYTES = 1 << 29


def parse_snapshots(documents_df: DataFrame) -> DataFrame:
    """Explode each JSON `body` into fact rows, plus error rows with a `reason` for invalid input.

    Other document columns are copied to each output row. Parsing runs in Python because Spark's
    JSON functions lose either the key order or the distinction between 12 and "12".
    """
    return explode_documents(
        ensure_min_partitions(documents_df),
        "body",
        _parse_snapshot_body,
        f"{FACT_COLUMNS_DDL}, reason string",
    )


def select_valid_facts(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed fact rows from the output of `parse_snapshots`."""
    return parsed_df.filter("reason IS NULL").drop("reason")


def select_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the error rows from `parse_snapshots`. Document-level errors have a null symbol."""
    return parsed_df.filter("reason IS NOT NULL").drop(*FACT_COLUMNS[1:])


def build_quarantine_rows(parsed_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Return the parse errors for snapshot_docs, adding the raw `body` to document-level errors."""
    errors_df = select_parse_errors(parsed_df)
    doc_errors_df = errors_df.filter("symbol IS NULL").join(
        documents_df.drop("written_at"), "snapshot_id"
    )
    return doc_errors_df.unionByName(
        errors_df.filter("symbol IS NOT NULL"), allowMissingColumns=True
    )


def to_snapshot_lines(
    facts_df: DataFrame, max_line_bytes: int = MAX_LINE_BYTES
) -> DataFrame:
    """Serialize facts to one JSON line per company, preserving key order and omitting empty facts.

    Raises `InputError` before anything is written if a company's facts exceed `max_line_bytes`.
    """
    fact_json = F.when(
        finite("num_value").isNotNull(),
        F.to_json(F.create_map("fact_key", "num_value")),
    ).otherwise(F.to_json(F.create_map("fact_key", "text_value")))
    json_df = filter_non_empty_facts(facts_df).select(
        "symbol", "ord", "fact_key", fact_json.alias("json")
    )

    def find_oversized(df: DataFrame) -> Row | None:
        sizes_df = df.groupBy("symbol").agg(F.sum(F.octet_length("json")).alias("size"))
        return sizes_df.filter(F.col("size") > max_line_bytes).first()

    if find_oversized(json_df) and (oversized := find_oversized(json_df.distinct())):
        raise InputError(
            f"The facts of {oversized.symbol} take {oversized.size:,} bytes, and a snapshot line holds at "
            f"most {max_line_bytes:,}. Keep them in a Parquet fact table instead."
        )
    sorted_facts = F.sort_array(F.collect_set(F.struct("ord", "fact_key", "json")))
    grouped_df = json_df.groupBy("symbol").agg(sorted_facts.alias("facts"))
    return grouped_df.selectExpr("""concat(
               regexp_replace(to_json(map(symbol, 0)), '0}$', '{'),
               array_join(transform(facts.json, json -> substr(json, 2, length(json) - 2)), ','),
               '}}'
           ) AS value""")


def write_snapshot(facts_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the snapshot at `location` as UTF-8 JSON Lines and return the facts read back."""
    lines_df = Table(facts_df.sparkSession, location, file_format="text").replace(
        to_snapshot_lines(facts_df)
    )
    return select_valid_facts(parse_snapshots(lines_df.toDF("body")))


def load_facts(spark: SparkSession, location: str) -> DataFrame:
    """Load a fact snapshot, raising `InputError` if it is missing or unreadable.

    Supports `write_snapshot` exports, JSON Lines (.jsonl), whole-file JSON documents (.json) and
    Parquet fact tables.
    """
    if not files.exists(spark, location):
        raise InputError(f"The fact snapshot {location} does not exist.")
    commits = Table(spark, location).current()
    path = commits[0].folder if commits else location.rstrip("/")
    if path.endswith((".text", ".jsonl", ".json")):
        documents_df = spark.read.text(path, wholetext=path.endswith(".json")).toDF(
            "body"
        )
        parsed_df = materialize(parse_snapshots(documents_df))
        parse_error = select_parse_errors(parsed_df).filter("symbol IS NULL").first()
        if parse_error:
            raise InputError(
                f"The fact snapshot {location} is unreadable: {parse_error.reason}."
            )
        return select_valid_facts(parsed_df)
    try:
        missing_cols = set(FACT_COLUMNS) - set(spark.read.parquet(path).columns)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"The fact snapshot {location} is not readable as Parquet."
        ) from error
    if missing_cols:
        raise InputError(
            f"The fact snapshot {location} lacks the columns {sorted(missing_cols)}."
        )
    return read_table(spark, location, "company_facts")


def _parse_snapshot_body(body: str | None) -> Iterator[tuple]:
    if body is None:
        yield _skipped(None, "null_body")
        return
    try:
        companies = json.loads(
            body, parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        yield _skipped(None, "malformed_json")
        return
    if not isinstance(companies, dict):
        yield _skipped(None, "body_not_object")
        return
    for symbol, entry in companies.items():
        if not isinstance(entry, dict):
            yield _skipped(symbol, "entry_not_object")
            continue
        for position, (key, value) in enumerate(entry.items(), start=1):
            num_value = (
                value if isinstance(value, float) and math.isfinite(value) else None
            )
            yield symbol, key, position, num_value, (
                value if isinstance(value, str) else None
            ), None


def _skipped(symbol: str | None, reason: str) -> tuple:
    return symbol, None, None, None, None, reason


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
