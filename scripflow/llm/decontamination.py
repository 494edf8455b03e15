"""Detect benchmark passages in training documents using spaced seeds.

A seed hashes the words at the 1 positions of a mask and ignores the rest, so it tolerates
substitutions at the ignored positions. Seed frequencies are counted across the documents, each
benchmark item is indexed by the rarest seeds that cover it, and the two are joined on seed. Each
hit gives a candidate alignment between an item and a document, which is verified word by word.

Words are runs of letters and digits, so matching ignores case, punctuation and whitespace. In
scripts written without spaces, each character is treated as a word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.llm.frames import (
    ROW_KEY,
    among,
    count_materialized,
    select_ids_and_texts,
    lookup_join,
    map_slices,
    row_key,
    materialize_text_pass,
    clean_text,
    without,
)
from scripflow.llm.key_filter import BloomFilter
from scripflow.llm.seed_choice import SeedSelector
from scripflow.llm.words import GOLDEN_GAMMA, WordSpans, to_list_array, mix64
from scripflow.session import materialize, get_rows_per_task

OVERLAPS_TYPE = (
    "array<struct<item_id: long, start: long, end: long, matched_words: long>>"
)
SEEDS_SCHEMA = "seed array<long>, position array<int>, mask array<tinyint>"
# Approximate number of words in each benchmark bucket that a document is verified against.
SHELF_WORDS = 1 << 16
# Found by greedy search. With these masks added, whenever 13 of 16 words match, each matching word
# is covered by a seed made up of matching words only.
EXTRA_SEED_MASKS = tuple(
    "101101100001 1000101001101 1010010100101 1100100010011 10010001000111 "
    "10011001010001 10100100100101 11000010011001".split()
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """An overlap is a `window` of words matching an item with at most `substitutions` mismatches.

    An item shorter than the window must match over its full length, with one fewer substitution
    allowed per four missing words (rounded up). An item shorter than `min_words` is too short to
    indicate contamination within a longer text, so it matches only a document with the same words.
    The default `masks` detect every overlap.

    A passage that occurs more than `max_sharers` times in the benchmark, such as a boilerplate
    instruction, is first verified once against a representative item. Documents that contain it
    are then compared with every item that shares it, so the limit affects cost but never results.
    Only benchmarks with such passages need `spare_masks`, whose seeds extend beyond the shared text.
    """

    masks: tuple[str, ...] = ("111111", "11010111", "11101011", "1110001011")
    spare_masks: tuple[str, ...] = EXTRA_SEED_MASKS
    window: int = 16
    substitutions: int = 3
    min_words: int = 5
    max_sharers: int = 16

    def demand(self, item_length: int) -> tuple[int, int]:
        """Return the window size and minimum matching words for an item of `item_length` words."""
        window = min(self.window, item_length)
        return window, window - max(self.substitutions + (window - self.window) // 4, 0)

    def widened(self) -> DecontaminationSettings:
        """Return a copy of these settings with `spare_masks` moved into `masks`."""
        return replace(self, masks=self.masks + self.spare_masks, spare_masks=())


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each `doc_id` and its `overlaps` with the items (`item_id`, `text`) in `benchmark`.

    Each overlap has the item ID, a code point range in the document and the number of matching
    words. Documents and items with no words never match, and an empty benchmark yields no overlaps.
    Items with identical text are reported under their smallest ID. Null IDs are passed through.
    """
    keys_df = documents.select(row_key())
    return keys_df.join(
        _find_verified_overlaps(documents, benchmark, settings), "row_key", "left"
    ).select("row_key.doc_id", F.coalesce("overlaps", F.array()).alias("overlaps"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the documents with no benchmark overlap, preserving all columns."""
    return without(
        documents,
        row_key(),
        _find_verified_overlaps(documents, benchmark, settings).drop("overlaps"),
    )


def prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate by `text`, keep the smallest `item_id`, and add hashed `words` and an `item` key."""

    def hash_words(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        return {"words": to_list_array(words.counts, words.hashes.view(np.int64))}

    deduplicated_df = benchmark.groupBy(clean_text()).agg(
        F.expr("min(bigint(item_id)) AS item_id")
    )
    items = map_slices(
        deduplicated_df, hash_words, "item_id long, text string, words array<long>"
    )
    return materialize(items.withColumn("item", F.xxhash64("text")))


def find_candidate_alignments(
    documents: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return candidate `shifts` for each `row_key` and `item` that share an indexed seed.

    A shift is the word offset at which the item would start in the document. If `shared` is true,
    the item also represents the other items that contain the same passage.
    """
    lengths_df = items.select(F.size("words").alias("words")).distinct()
    short_lengths = lengths_df.filter(
        F.col("words").between(1, min(map(len, settings.masks)) - 1)
    ).collect()
    masks = (*settings.masks, *("1" * length for (length,) in sorted(short_lengths)))
    item_seeds_df = _explode_seeds(
        materialize(_extract_seeds(items, "item long", masks, settings)), "item"
    )
    item_seed_counts_df = materialize(
        item_seeds_df.groupBy("seed").agg(F.count("*").alias("sharers"))
    )
    if settings.spare_masks and count_materialized(
        item_seed_counts_df.filter(f"sharers > {settings.max_sharers:d}")
    ):
        return find_candidate_alignments(documents, items, settings.widened())
    seed_filter = BloomFilter.broadcast(item_seed_counts_df.select("seed"))
    texts_df = select_ids_and_texts(documents, row_key())
    hits_df = _explode_seeds(
        materialize_text_pass(
            _extract_seeds(texts_df, ROW_KEY, masks, settings, seed_filter)
        ),
        "row_key",
    )
    seed_stats_df = materialize(
        hits_df.groupBy("seed")
        .agg(F.count("*").alias("hits"))
        .join(item_seed_counts_df, "seed")
    )
    seed_index_df = _select_rarest_seeds(
        items,
        lookup_join(item_seeds_df, seed_stats_df, "seed", "sharers"),
        masks,
        settings,
    )
    return (
        _salted_join(hits_df, seed_index_df, "seed", seed_stats_df.drop("sharers"))
        .groupBy("row_key", "item")
        .agg(
            F.collect_set(F.col("position") - F.col("item_position")).alias("shifts"),
            F.bool_or("shared").alias("shared"),
        )
    )


def hash_spaced_seeds(words: WordSpans, mask: str) -> np.ndarray:
    """Return the seed hash starting at each word, ignoring the boundaries between texts."""
    padded = np.append(words.hashes, np.zeros(len(mask), np.uint64))
    seeds = np.full(len(words.hashes), int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= GOLDEN_GAMMA
        seeds += padded[offset : offset + len(seeds)]
    return mix64(seeds)


def _tokenize(texts: pa.Array) -> WordSpans:
    return WordSpans.alphanumeric(texts).with_unspaced_cut()


def _find_verified_overlaps(
    documents: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return all `overlaps` for each `row_key` that has at least one.

    The first pass finds contaminated documents using one representative item per shared passage.
    Those that hit a shared seed are searched again without this grouping, so a clean document is
    never joined to every item in a group.
    """
    items = prepare_benchmark_items(benchmark)
    alignments_df = materialize(find_candidate_alignments(documents, items, settings))
    overlaps_df = _verify_alignments(documents, items, alignments_df, settings)
    if not count_materialized(shared_alignments_df := alignments_df.filter("shared")):
        return overlaps_df
    recheck_keys_df = materialize(
        overlaps_df.select("row_key").join(shared_alignments_df, "row_key", "left_semi")
    )
    recheck_docs_df = among(documents, row_key(), recheck_keys_df)
    ungrouped_settings = replace(settings.widened(), max_sharers=sys.maxsize)
    full_overlaps_df = _verify_alignments(
        recheck_docs_df,
        items,
        materialize(
            find_candidate_alignments(recheck_docs_df, items, ungrouped_settings)
        ),
        settings,
    )
    return overlaps_df.join(recheck_keys_df, "row_key", "left_anti").unionByName(
        full_overlaps_df
    )


def _verify_alignments(
    documents: DataFrame,
    items: DataFrame,
    alignments_df: DataFrame,
    settings: DecontaminationSettings,
) -> DataFrame:
    """Verify candidate alignments and return `overlaps` for each `row_key` that has any."""

    def verify_batch(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        columns = (words.hashes.view(np.int64), *words.spans(slice(None)))
        tokenized_docs = zip(
            *(np.split(column, words.offsets[1:-1]) for column in columns)
        )
        candidates = zip(tokenized_docs, batch["items"])
        return {
            "overlaps": [
                _find_document_overlaps(*doc, doc_items.as_py(), settings)
                for doc, doc_items in candidates
            ]
        }

    hit_counts_df = materialize(
        alignments_df.groupBy("item").agg(F.count("*").alias("hits"))
    )
    num_buckets = (items.agg(F.sum(F.size("words"))).first()[0] or 0) // SHELF_WORDS + 1
    candidates_df = materialize(
        _salted_join(alignments_df, items.drop("text"), "item", hit_counts_df)
        .groupBy("row_key", F.pmod("item", F.lit(num_buckets)).alias("shelf"))
        .agg(F.collect_list(F.struct("item_id", "words", "shifts")).alias("items"))
    )
    texts_df = among(documents, row_key(), candidates_df.select("row_key")).select(
        row_key(), clean_text()
    )
    texts_df = texts_df.dropDuplicates(["row_key"]).join(candidates_df, "row_key")
    return materialize_text_pass(
        map_slices(texts_df, verify_batch, f"{ROW_KEY}, overlaps {OVERLAPS_TYPE}")
        .filter(F.size("overlaps") > 0)
        .groupBy("row_key")
        .agg(F.sort_array(F.flatten(F.collect_list("overlaps"))).alias("overlaps"))
    )


def _select_rarest_seeds(
    items: DataFrame,
    seed_counts_df: DataFrame,
    masks: Sequence[str],
    settings: DecontaminationSettings,
) -> DataFrame:
    """Return `item`, `seed` and `item_position` for the rarest seeds that cover all overlaps.

    A `shared` seed is indexed only under the item with the smallest ID in its group.
    """

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_selector(window: int, min_matches: int) -> SeedSelector:
            active_masks = [
                m if m in settings.masks or len(m) == window else None for m in masks
            ]
            return SeedSelector(active_masks, window, min_matches, settings.max_sharers)

        for row in (row for batch in batches for row in batch.to_struct_array()):
            words = row["words"].values.to_numpy()
            mask_ids, positions, *seed_stats = (
                field.to_numpy() for field in row["counted"].values.flatten()
            )
            seeds, hit_counts, benchmark_counts = matrices = np.zeros(
                (3, len(masks), len(words)), np.int64
            )
            matrices[:, mask_ids, positions] = seed_stats
            selections = get_selector(*settings.demand(len(words))).choose(
                words, hit_counts, benchmark_counts
            )
            for mask_ids, positions, group_keys in selections:
                item_cols = {
                    name: pa.repeat(row[name], len(mask_ids))
                    for name in ("item_id", "item")
                }
                group_keys = (
                    pa.nulls(len(mask_ids), pa.int64())
                    if group_keys is None
                    else group_keys
                )
                seed_cols = {
                    "item_position": positions,
                    "seed": seeds[mask_ids, positions],
                }
                yield pa.record_batch(item_cols | seed_cols | {"witness": group_keys})

    selected_df = materialize(
        seed_counts_df.groupBy("item")
        .agg(
            F.expr(
                "collect_list(struct(mask, position, seed, hits, sharers)) AS counted"
            )
        )
        .join(items.drop("text"), "item")
        .sortWithinPartitions(F.asc_nulls_last("item_id"))
        .mapInArrow(
            select_seeds,
            "item_id long, item long, item_position long, seed long, witness long",
        )
    )
    output_cols = ("item", "item_position", "seed")
    representative = F.min(
        F.struct(F.isnull("item_id"), "item_id", *output_cols)
    ).alias("owner")
    shared_df = (
        selected_df.filter("witness IS NOT NULL")
        .groupBy("witness")
        .agg(representative)
        .select("owner.*")
    )
    unshared_df = selected_df.filter("witness IS NULL").selectExpr(
        *output_cols, "false AS shared"
    )
    return unshared_df.union(
        shared_df.selectExpr(*output_cols, "true AS shared")
    ).distinct()


def _salted_join(
    hits_df: DataFrame, benchmark_df: DataFrame, key: str, hit_counts_df: DataFrame
) -> DataFrame:
    """Join on `key`, salting each key in proportion to its count in `hit_counts_df` to avoid skew."""
    num_salts = F.ceil(F.col("hits") / get_rows_per_task(hits_df.sparkSession))
    salted_df = lookup_join(hits_df, hit_counts_df, key, "hits")
    salted_df = salted_df.withColumn("salt", F.pmod(F.xxhash64("row_key"), num_salts))
    replicated_df = benchmark_df.join(hit_counts_df, key)
    replicated_df = replicated_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.drop("hits").join(replicated_df.drop("hits"), [key, "salt"])


def _extract_seeds(
    texts_df: DataFrame,
    key_ddl: str,
    masks: Sequence[str],
    settings: DecontaminationSettings,
    seed_filter: Broadcast[BloomFilter] | None = None,
) -> DataFrame:
    """Return the `SEEDS_SCHEMA` columns for each text, with the key column declared by `key_ddl`.

    Benchmark items emit all their seeds, while documents emit only those that pass `seed_filter`.
    Masks that are not in `settings.masks` match short items in their entirety.
    """

    def extract_batch_seeds(batch: pa.RecordBatch) -> dict:
        words, mask_results = _tokenize(batch["text"]), []
        for mask_id, mask in enumerate(masks):
            seeds = hash_spaced_seeds(words, mask)
            indices = (
                seed_filter.value.candidates(seeds)
                if seed_filter
                else np.arange(len(seeds))
            )
            indices = indices[
                indices + len(mask) <= words.offsets[words.owners[indices] + 1]
            ]
            if mask not in settings.masks and (
                not seed_filter or len(mask) < settings.min_words
            ):
                indices = indices[words.counts[words.owners[indices]] == len(mask)]
            mask_results.append(
                (seeds[indices].view(np.int64), indices, np.full(len(indices), mask_id))
            )
        seeds, indices, mask_ids = map(np.concatenate, zip(*mask_results))
        order = np.argsort(indices)
        row_indices = words.owners[indices]
        counts = np.bincount(row_indices, minlength=len(batch))
        columns = {
            "seed": seeds,
            "position": indices - words.offsets[row_indices],
            "mask": mask_ids,
        }
        return {
            name: to_list_array(counts, values[order])
            for name, values in columns.items()
        }

    return map_slices(
        texts_df, extract_batch_seeds, f"{key_ddl}, {SEEDS_SCHEMA}"
    ).filter(F.size("seed") > 0)


def _explode_seeds(seeds_df: DataFrame, key_col: str) -> DataFrame:
    return seeds_df.select(key_col, F.inline(F.arrays_zip("seed", "position", "mask")))


def _find_document_overlaps(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    items: list[dict],
    settings: DecontaminationSettings,
) -> list[tuple]:
    """Verify each item's candidate alignments against one document and return the overlaps."""
    overlaps = []
    for item in items:
        item_words = np.array(item["words"])
        window, min_matches = settings.demand(len(item_words))
        for shift in item["shifts"]:
            low = max(shift, 0)
            high = min(shift + len(item_words), len(words))
            match_positions = low + np.flatnonzero(
                words[low:high] == item_words[low - shift : high - shift]
            )
            # Find the start of each run of `min_matches` matching words that fits in one window.
            run_ends = match_positions[min_matches - 1 :]
            run_starts = np.flatnonzero(
                run_ends - match_positions[: len(run_ends)] < window
            )
            if len(run_starts):
                first = run_starts[0]
                last = run_starts[-1] + min_matches - 1
                span = starts[match_positions[first]], ends[match_positions[last]]
                overlaps.append((item["item_id"], *span, last - first + 1))
    return overlaps
