"""Exact deduplication by merging sorted runs of digests along binomial trees.

Each input partition sorts its digests into a run. Each round merges groups of `fan_in` adjacent
runs and reduces duplicate texts to their minimum id and a count. This avoids skew: even a text that
makes up a third of the corpus costs only one entry per run.

A single merge tree would end in a single task, so each digest range has its own tree. As runs grow
by a factor of `fan_in`, the number of ranges grows by the same factor, and each task always merges
about one input partition's worth of entries. The texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.llm.frames import (
    among,
    count_materialized,
    lookup_join,
    row_key,
    clean_text,
    without,
)
from scripflow.llm.words import find_run_starts
from scripflow.session import (
    materialize,
    ensure_min_partitions,
    get_cpu_partition_count,
)

# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
DIGEST_BYTES = 32
# The key is the text's SHA-256 plus its length and an independent hash, to guard against collisions.
DEDUP_KEY_BYTES = DIGEST_BYTES + 4 + 8
ENTRY_DTYPE = np.dtype(
    [("identity", f"S{DEDUP_KEY_BYTES}"), ("keep_id", "<i8"), ("group_size", "<i8")]
)
RUN_CHUNKS_SCHEMA = "run long, digests long, entries binary"
NULL_ID_SENTINEL = np.iinfo(np.int64).max


def find_exact_duplicate_groups(documents: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. Each group keeps its smallest id, and a null id only if it has no other. Repeated rows
    each count towards `group_size`, and are all marked as kept if they have the smallest id.
    """
    digest = F.lower(F.hex(F.substring("identity", 1, DIGEST_BYTES)))
    return _assign_groups(documents, fan_in).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def drop_exact_duplicates(documents: DataFrame, fan_in: int = 8) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id and all of its columns.

    Ties on that id are broken arbitrarily.
    """
    duplicates = materialize(_assign_groups(documents, fan_in).filter("group_size > 1"))
    tied_groups = materialize(
        duplicates.filter("kept").groupBy("identity").count().filter("count > 1")
    )
    if not count_materialized(tied_groups):
        return without(
            documents, row_key(), duplicates.filter("NOT kept").select("row_key")
        )
    tied_keys = (
        duplicates.filter("kept").join(tied_groups, "identity").select("row_key")
    )
    untied_rows = without(
        documents,
        row_key(),
        duplicates.filter("NOT kept").select("row_key").union(tied_keys),
    )
    tied_rows = among(documents, row_key(), tied_keys).select(
        _dedup_key(), F.struct("*").alias("row")
    )
    return untied_rows.union(tied_rows.dropDuplicates(["identity"]).select("row.*"))


def _assign_groups(documents: DataFrame, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise InputError("A merge needs a fan-in of at least 2.")
    keyed_rows = materialize(
        ensure_min_partitions(documents.select("doc_id", "text")).select(
            row_key(), _dedup_key()
        )
    )
    duplicate_groups = materialize(_find_duplicate_texts(keyed_rows, fan_in))
    keep_id = F.coalesce(F.nullif("keep_id", F.lit(NULL_ID_SENTINEL)), "row_key.doc_id")
    return lookup_join(
        keyed_rows, duplicate_groups, "identity", "group_size", "left"
    ).withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col("row_key.doc_id")),
        }
    )


def _dedup_key() -> Column:
    text = F.regexp_replace(clean_text(), IRREGULAR_WHITESPACE_PATTERN, " ")
    collision_guard = F.format_string(
        "%08x%016x", F.octet_length(text), F.xxhash64(text)
    )
    return F.unhex(F.concat(F.sha2(text, 256), collision_guard)).alias("identity")


def _find_duplicate_texts(keyed_rows: DataFrame, fan_in: int) -> DataFrame:
    """Return one merged entry for each text that occurs more than once."""
    num_partitions = max(keyed_rows.rdd.getNumPartitions(), 1)
    num_tasks = max(num_partitions, get_cpu_partition_count(keyed_rows.sparkSession))
    ranges = min(fan_in, num_partitions)
    chunks = keyed_rows.select(
        "identity",
        F.coalesce("row_key.doc_id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        F.spark_partition_id().alias("run"),
    ).mapInArrow(
        partial(_build_initial_run, fan_in=fan_in, ranges=ranges), RUN_CHUNKS_SCHEMA
    )
    while True:
        grouped = chunks.repartition(num_tasks, "run", "digests").groupBy(
            "run", "digests"
        )
        if ranges == num_partitions:
            return grouped.applyInArrow(
                _final_merge, "identity binary, keep_id long, group_size long"
            )
        ranges = min(ranges * fan_in, num_partitions)
        chunks = grouped.applyInArrow(
            _make_merge_round(fan_in, ranges), RUN_CHUNKS_SCHEMA
        )


def _build_initial_run(
    batches: Iterator[pa.RecordBatch], fan_in: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    batch_runs = []
    for batch in batches:
        entries = np.ones(len(batch), ENTRY_DTYPE)
        entries["identity"], entries["keep_id"] = (
            batch["identity"].to_pylist(),
            batch["doc_id"],
        )
        batch_runs.append(_merge([entries]))
        run_id = batch["run"][0].as_py()
    if batch_runs:
        yield from _partition_by_digest_range(
            _merge(batch_runs), run_id // fan_in, ranges
        ).to_batches()


def _make_merge_round(fan_in: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    return lambda pieces: _partition_by_digest_range(
        _merge_chunks(pieces), pieces["run"][0].as_py() // fan_in, ranges
    )


def _final_merge(pieces: pa.Table) -> pa.Table:
    entries = _merge_chunks(pieces)
    entries = entries[entries["group_size"] > 1]
    dedup_keys = entries["identity"].view(f"V{DEDUP_KEY_BYTES}").tolist()
    aggregates = {name: entries[name].copy() for name in ("keep_id", "group_size")}
    return pa.table({"identity": pa.array(dedup_keys, pa.binary()), **aggregates})


def _merge_chunks(pieces: pa.Table) -> np.ndarray:
    return _merge(
        [np.frombuffer(chunk, ENTRY_DTYPE) for chunk in pieces["entries"].to_pylist()]
    )


def _merge(runs: list[np.ndarray]) -> np.ndarray:
    """Merge `runs` into one sorted run with an entry per text. NumPy's stable sort exploits presorted runs."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    starts = find_run_starts(entries["identity"])
    merged = entries[starts]
    merged["keep_id"] = np.minimum.reduceat(entries["keep_id"], starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], starts)
    return merged


def _partition_by_digest_range(
    entries: np.ndarray, run_id: int, ranges: int
) -> pa.Table:
    """Split sorted entries into one serialized chunk per digest range, tagged with the next run's id."""
    prefixes = entries["identity"].astype("S4").view(">u4").astype(np.int64)
    range_ids = prefixes * ranges >> 32
    starts = find_run_starts(range_ids)
    serialized = [chunk.tobytes() for chunk in np.split(entries, starts[1:])]
    return pa.table(
        {
            "run": [run_id] * len(starts),
            "digests": range_ids[starts],
            "entries": serialized,
        }
    )
