"""Batch and streaming readers that apply the declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scripflow.errors import InputError
from scripflow.sources import files
from scripflow.sources.schemas import SCHEMAS
from scripflow.sources.tables import Table

FORMAT_BY_SUFFIX = {"csv": "csv", "json": "json", "jsonl": "json", "orc": "orc"}
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "escape": '"'}


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a file, directory or versioned `Table` with the schema declared for `table_name`.

    The format is Parquet unless the path ends in .csv, .json, .jsonl or .orc.
    """
    versioned_table = Table(spark, location, SCHEMAS[table_name])
    if versioned_table.current():
        return versioned_table.read()
    file_format, options = _infer_format(location)
    try:
        return spark.read.load(location, file_format, SCHEMAS[table_name], **options)
    except AnalysisException as error:
        raise InputError(
            f"Cannot read {table_name} from {location}: {error.getMessage()}"
        ) from error


def read_stream(
    spark: SparkSession,
    location: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under `location` with the schema declared for `table_name`."""
    if not files.exists(spark, location):
        raise InputError(f"Cannot stream {table_name}: {location} does not exist.")
    file_format, options = _infer_format(location)
    reader = spark.readStream.options(recursiveFileLookup="true", **options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, location):
        # The file source only accepts directories and globs, so express a single file as a glob.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(location, file_format, SCHEMAS[table_name])


def _infer_format(path: str) -> tuple[str, dict[str, str]]:
    file_format = FORMAT_BY_SUFFIX.get(path.rstrip("/").rpartition(".")[2], "parquet")
    return file_format, CSV_OPTIONS if file_format == "csv" else {}
