"""Small corpora and helpers for the corpus operator tests. All text is synthetic."""

from __future__ import annotations

import contextlib
import io
import random
import re
import string
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df, to_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LABEL_SCHEMA = "doc_id long, label int"
BENCHMARK_SCHEMA = "item_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label key row row_key size weight draw kept identity keep_id group_size spans overlaps "
    "node root count passes threshold documents fingerprint component_id words with.dot"
).split()
DIGITS_AS_LETTERS = str.maketrans(string.digits, "abcdefghij")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=length)
    return [f"w{word_id}".translate(DIGITS_AS_LETTERS) for word_id in word_ids]


def replace_words(words: list[str], positions: Iterable[int], tag: object) -> str:
    """Join the words into a text, replacing those at `positions` with tokens unique to `tag`."""
    replacements = {position: f"new{tag}x{position}" for position in positions}
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(words)
    )


LONG_TEXT = " ".join(random_words(0, 250_000)) + " " + "x" * 30_000
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n", "en", None),
    (4, "One two three four five six", "en", "web"),
    (4, "One two three four five six", "en", "web"),
    (5, "One  two\nthree four five six", None, "news"),
    (None, "Zwölf 🙂 Boxkämpfer jagen İhn", "de", "news"),
    (-6, LONG_TEXT, "en", "books"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and long texts, a duplicate row and conflicting columns."""
    extra_cols = (F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    return make_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).select("*", *extra_cols)


def empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty documents DataFrame."""
    return make_df(spark, [], DOCUMENT_SCHEMA)


def column_by_id(rows: DataFrame, column: str) -> dict:
    """Map each `doc_id` to its value in `column`."""
    return {row["doc_id"]: row[column] for row in to_records(rows)}


def check_edge_case_report(rows: DataFrame, column: str) -> dict:
    """Assert all edge-case rows are present and duplicates agree; return `column` by `doc_id`."""
    records = to_records(rows)
    assert sorted_ids(records) == sorted_ids(
        {"doc_id": row[0]} for row in EDGE_CASE_DOCUMENTS
    )
    first, second = (row[column] for row in records if row["doc_id"] == 4)
    assert first == second
    return {row["doc_id"]: row[column] for row in records}


def odd_survivors(rows: DataFrame) -> list:
    """Assert that a filter left the input columns unchanged and return the retained IDs."""
    records = to_records(rows)
    assert all(row[name] == "mine" for row in records for name in CONFLICTING_COLUMNS)
    assert all(tuple(row.values())[:4] in EDGE_CASE_DOCUMENTS for row in records)
    return sorted_ids(records)


def sorted_ids(rows) -> list:
    """Return the document IDs in ascending order, nulls last."""
    return sorted(
        (row["doc_id"] for row in to_records(rows)),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )


def whitespace_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    """Return whether the CRC32 of `doc_id` assigns it to the given fold."""
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def f1_score(pairs: list[tuple[int, int]]) -> float:
    """Compute the F1 score of (label, prediction) pairs, with 1 as the positive class."""
    return (
        2
        * sum(label * prediction for label, prediction in pairs)
        / sum(map(sum, pairs))
    )


def run_reference_sql(query: str, rows: Iterable) -> pa.Table:
    """Run a reference query in DuckDB with `rows` registered as the `documents` table."""
    with duckdb.connect() as conn:
        conn.register("documents", make_arrow_table(rows, DOCUMENT_SCHEMA))
        return pa.table(conn.sql(query))


def shuffle_row_counts(collected_df: DataFrame, by: str = "") -> list[int]:
    """Return the row count of each shuffle in a collected query, optionally only those keyed on `by`."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        collected_df.explain("formatted")
    plan = stdout.getvalue()
    exchange_ids = re.findall(rf"\((\d+)\) Exchange\n.*\nArguments: \w+\({by}", plan)
    stages = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)\)\n.*Exchange \((\d+)\)", plan
    )
    return [
        int(float(count))
        for count, exchange_id in stages
        if exchange_id in exchange_ids
    ]
