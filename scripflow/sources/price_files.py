"""Read and unpivot the price vendor's wide-format CSV files, which have one row per date.

Two header rows give each column's price field and ticker, and both vary between files:

    Price,Open,Close,Open,Close
    Ticker,A.NS,A.NS,M&M.NS,M&M.NS
    2024-01-02,101.5,102,,

Tickers are read as values rather than Spark column names, so the query plan does not grow with the
number of tickers and their exact spelling is preserved.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from datetime import date
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.sources import files

COLUMN_BY_FIELD = {"Open": "open_price", "Close": "close_price"}
CELL_SCHEMA = "ticker string, field string, trade_date date, cell string"
CELLS_PER_BATCH = 500_000


def read_price_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a (`ticker`, `trade_date`, `open_price`, `close_price`) row per non-empty cell.

    Other fields and rows that do not start with a date are ignored. Each date also emits a row with
    a null ticker, so dates without prices are retained. Files are not split across tasks.
    """
    if not files.exists(spark, input_dir):
        raise InputError(f"The folder of price downloads {input_dir} does not exist.")
    raw_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    price_cols = (
        F.when(F.col("field") == field, F.col("cell").try_cast("double")).alias(name)
        for field, name in COLUMN_BY_FIELD.items()
    )
    cells_df = raw_df.select("content").mapInArrow(_parse_file_batches, CELL_SCHEMA)
    return cells_df.select("ticker", "trade_date", *price_cols)


def _parse_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from _parse_csv_cells(content.as_py())


def _parse_csv_cells(content: bytes) -> Iterator[pa.RecordBatch]:
    rows = csv.reader(
        io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", "replace", newline="")
    )
    headers = [(None, None), *list(zip(next(rows, []), next(rows, [])))[1:]]
    usecols = [
        0,
        *(
            index
            for index, (field, _) in enumerate(headers)
            if field in COLUMN_BY_FIELD
        ),
    ]
    fields, tickers = (
        pa.array(names, pa.string()).take(usecols) for names in zip(*headers)
    )
    dated_rows = ((day, row) for row in rows if row and (day := _parse_date(row[0])))
    for chunk in batched(dated_rows, max(CELLS_PER_BATCH // len(headers), 1)):
        trade_dates, chunk_rows = zip(*chunk)
        padded_rows = [
            (row + [""] * len(headers))[: len(headers)] for row in chunk_rows
        ]
        matrix = np.array(padded_rows, object)[:, usecols]
        row_indices, col_indices = np.nonzero(matrix != "")
        yield pa.record_batch(
            {
                "ticker": tickers.take(col_indices),
                "field": fields.take(col_indices),
                "trade_date": pa.array(trade_dates).take(row_indices),
                "cell": matrix[row_indices, col_indices],
            }
        )


def _parse_date(cell: str) -> date | None:
    try:
        return date.fromisoformat(cell[:10])
    except ValueError:
        return None
