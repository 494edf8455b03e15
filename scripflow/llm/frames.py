"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scripflow.session import (
    BATCH_BYTES,
    BATCH_SETTING,
    broadcast_if_small,
    fits_broadcast,
    coalesce_to_cores,
    materialize,
    get_rows_per_task,
    ensure_min_partitions,
    get_cpu_partition_count,
)

# Bytes of text that a Python task processes at once. A longer document gets its own slice.
SLICE_BYTES = 1 << 20
# Overhead added to each row's text size, which also bounds the number of rows per slice.
ROW_OVERHEAD_BYTES = 1 << 10
# Bloom filter sizing for key lists: each row holds 64 words of 64 bits, up to 64 MB in total.
FILTER_KEYS_PER_ROW = 256
MAX_FILTER_ROWS = 1 << 17
ROW_KEY = "row_key struct<doc_id: long, text_hash: long>"

Model = TypeVar("Model")


def select_ids_and_texts(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any `extra_columns`, partitioned to use all cores."""
    return ensure_min_partitions(
        documents.select(document_id(), clean_text(), *extra_columns)
    )


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def clean_text(column: str = "text") -> Column:
    """Return `column` as `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def row_key() -> Column:
    """Return a join key of id and text hash, which distinguishes rows with null or duplicate ids."""
    return F.struct(document_id(), F.xxhash64(clean_text()).alias("text_hash")).alias(
        "row_key"
    )


def broadcast_model(df: DataFrame, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size, along with its code, to the executors that compute `df`."""
    return df.sparkSession.sparkContext.broadcast(_PickledModel(model))


class _PickledModel:
    def __init__(self, value: object):
        self.packed = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.packed,)


def materialize_text_pass(df: DataFrame) -> DataFrame:
    """Materialize a text-processing stage, using small batches unless the session sets a batch size."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is not None:
        return materialize(df)
    conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        return materialize(df)
    finally:
        conf.unset(BATCH_SETTING)


def slice_bounds(
    texts: pa.Array, target_bytes: int, row_bytes: int = 0
) -> Iterator[tuple[int, int]]:
    """Return (offset, length) for slices of about `target_bytes`, adding `row_bytes` of overhead per text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    starts = np.unique(np.cumsum(sizes) // target_bytes, return_index=True)[1]
    return zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist())


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into slices of about `slice_bytes` of `text`, regardless of input batch size."""
    slices = []
    for batch in batches:
        combined = pa.concat_batches([*slices[-1:], batch])
        slices = [
            combined.slice(*bounds)
            for bounds in slice_bounds(
                combined["text"], slice_bytes, ROW_OVERHEAD_BYTES
            )
        ]
        yield from slices[:-1]
    yield from slices[-1:]


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to slices of `df` that hold a bounded amount of `text`.

    `compute` returns columns of `schema` by name. Any it omits are passed through from the input.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            computed = compute(batch)
            passthrough = {
                name: batch[name] for name in arrow_schema.names if name not in computed
            }
            yield pa.RecordBatch.from_pydict({**passthrough, **computed}, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def select_binary_labels(labels: DataFrame) -> DataFrame:
    """Select `doc_id` and an integer `label` for rows labelled 0/1 or false/true."""
    value = F.col("label").try_cast("double")
    return labels.where(value.isin(0, 1)).select(
        "doc_id", value.cast("int").alias("label")
    )


def stratified_sample(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Sample at most `per_label` documents per label, using a hash of the document id.

    `labels` has `doc_id` and a low-cardinality `label`. The result adds `text`, `weight` (how many
    labelled documents each row represents) and `draw`, for subsampling: `draw < x` selects about
    x * `per_label` documents. Rows of `labels` with a null id or label are ignored. Each id is
    sampled at most once, with its maximum label and text.
    """
    labelled = materialize(
        labels.select(document_id(), "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select(document_id()), "doc_id", "left_semi")
    )
    # Prefilter to about twice the sample size, so the cutoff is found in a bounded list of hashes.
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52)
    first_excluded = F.get(F.sort_array(F.collect_list(uniform_hash)), per_label)
    cutoffs = (
        labelled.join(broadcast_if_small(labelled.groupBy("label").count()), "label")
        .where(uniform_hash * F.col("count") < 2 * per_label + 100)
        .groupBy("label", (F.col("count") / per_label).alias("fill"))
        .agg(F.coalesce(first_excluded, F.lit(1.0)).alias("cutoff"))
    )
    sampled = (
        labelled.join(broadcast_if_small(cutoffs), "label")
        .where(uniform_hash < F.col("cutoff"))
        .select(
            "doc_id",
            "label",
            (uniform_hash / F.col("cutoff") * F.least("fill", F.lit(1.0))).alias(
                "draw"
            ),
            F.greatest("fill", F.lit(1.0)).alias("weight"),
        )
    )
    return (
        documents.select(document_id(), clean_text())
        .join(broadcast_if_small(sampled), "doc_id")
        .repartition(get_cpu_partition_count(documents.sparkSession), "doc_id")
        .groupBy("doc_id", "label", "draw", "weight")
        .agg(F.max("text").alias("text"))
    )


def count_materialized(df: DataFrame) -> int:
    """Count the rows of a materialized DataFrame, or of a filter on one."""
    return coalesce_to_cores(df).count()


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, count_column: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow, materialized `lookup` table with one row per `key`, handling skew.

    `count_column` in `lookup` holds the row count of each key. A small table is broadcast in full.
    For a large one, only the hot keys (those over the per-task row limit) are broadcast, so their
    rows are never shuffled into a single partition.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    can_broadcast, max_key_count = (
        coalesce_to_cores(lookup)
        .agg(fits_broadcast(lookup), F.max(count_column))
        .first()
    )
    if can_broadcast:
        return df.join(F.broadcast(coalesce_to_cores(lookup)), key, how)
    if max_key_count <= rows_per_task:
        return df.join(lookup, key, how)
    hot_keys = broadcast_if_small(lookup.where(F.col(count_column) > rows_per_task))
    return (
        df.join(hot_keys, key, "left_anti")
        .join(lookup, key, how)
        .unionByName(df.join(hot_keys, key))
    )


def without(documents: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Anti join: return the documents whose `key` is not in the single column of `rejected`.

    A small key list is broadcast. For a larger one, a Bloom filter is broadcast instead, and only
    the possible matches are shuffled for an exact check.
    """
    return _filter_by_keys(documents, key, rejected, keep_listed=False)


def among(documents: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Semi join: return the documents whose `key` is in the single column of `wanted`. See `without`."""
    return _filter_by_keys(documents, key, wanted, keep_listed=True)


def _filter_by_keys(
    documents: DataFrame, key: Column, keys: DataFrame, keep_listed: bool
) -> DataFrame:
    keyed_rows = documents.select(key.alias("key"), F.struct("*").alias("row"))
    keys = materialize(keys.toDF("key"))
    can_broadcast, num_keys = (
        coalesce_to_cores(keys).agg(fits_broadcast(keys), F.count("*")).first()
    )
    if can_broadcast:
        how = "left_semi" if keep_listed else "left_anti"
        return keyed_rows.join(F.broadcast(coalesce_to_cores(keys)), "key", how).select(
            "row.*"
        )
    flagged = _with_bloom_filter_flag(keyed_rows, keys, num_keys)
    key_counts = materialize(keys.groupBy("key").count())
    # Avoid semi and anti joins here: Spark would push them below the filter and shuffle every row.
    if keep_listed:
        return lookup_join(flagged.where("suspect"), key_counts, "key", "count").select(
            "row.*"
        )
    joined = lookup_join(flagged.where("suspect"), key_counts, "key", "count", "left")
    false_positives = joined.where("count IS NULL")
    return (
        flagged.where("NOT suspect")
        .select("row")
        .union(false_positives.select("row"))
        .select("row.*")
    )


def _with_bloom_filter_flag(df: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Add `suspect`, true where `key` may be in `keys` (no false negatives). Each key sets 5 bits of one word."""
    num_filter_rows = min(num_keys // FILTER_KEYS_PER_ROW + 1, MAX_FILTER_ROWS)
    hash_segments = [
        f"int(shiftright(xxhash64(key), {shift}) & 63)" for shift in range(0, 36, 6)
    ]
    position_exprs = (
        f"shiftrightunsigned(xxhash64(key), 36) % {num_filter_rows} AS line",
        f"{hash_segments[0]} AS word",
        " | ".join(f"shiftleft(1L, {segment})" for segment in hash_segments[1:])
        + " AS bits",
    )
    bloom_filter = materialize(
        keys.selectExpr(*position_exprs)
        .groupBy("line", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("line")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS filled"))
        .selectExpr(
            "line", "transform(sequence(0, 63), word -> nvl(filled[word], 0)) AS words"
        )
    )
    return (
        df.selectExpr("*", *position_exprs)
        .join(F.broadcast(bloom_filter), "line", "left")
        .selectExpr(*df.columns, "(nvl(words[word], 0) & bits) = bits AS suspect")
    )
