"""Parse stored documents into rows within the scan task, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 20_000


def explode_documents(
    documents: DataFrame,
    text_column: str,
    parse: Callable[[str | None], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Emit one row per tuple that `parse` extracts from `text_column`, keeping the other columns.

    Documents are decoded one at a time, and output batches hold at most `ROWS_PER_BATCH` rows.
    """
    parsed_schema = StructType.fromDDL(schema_ddl)
    passthrough_schema = documents.drop(text_column).schema
    passthrough_cols = passthrough_schema.names
    names = passthrough_schema.names + parsed_schema.names
    types = to_arrow_schema(parsed_schema).types

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (index, *row)
                for index, text in enumerate(batch[text_column])
                for row in parse(text.as_py())
            )
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                doc_indices, *columns = zip(*chunk)
                repeated = (
                    batch.select(passthrough_cols).take(pa.array(doc_indices)).columns
                )
                yield pa.record_batch(
                    [*repeated, *map(_to_arrow_array, columns, types)], names=names
                )

    return documents.mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + parsed_schema.fields)
    )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, data_type)
    except UnicodeEncodeError:
        # An escape sequence can produce a lone surrogate, which cannot be encoded as UTF-8.
        return pa.array([v and v.encode(errors="replace") for v in values], data_type)
