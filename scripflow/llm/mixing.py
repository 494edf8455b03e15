"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each source's target is met by full passes over the source plus one partial pass, which samples the
documents whose hash is below a threshold. A histogram of word counts by hash bucket locates the
bucket where the budget runs out, and only that bucket is refined into a finer histogram, until it
holds one document. Documents are never sorted, and the sample for a smaller budget is a subset of
the sample for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scripflow.llm.frames import (
    count_materialized,
    document_id,
    lookup_join,
    clean_text,
)
from scripflow.llm.words import WORD_PATTERN
from scripflow.operators.ranking import with_position
from scripflow.session import coalesce_to_cores, materialize

HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    `share` is the size of the mix as a fraction of the corpus word count. No document appears more
    than `max_epochs` times.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = materialize(
        documents.select("source", F.lit(True).alias("listed")).distinct()
    )
    ranked = with_position(sources, ["listed"], [F.asc_nulls_last("source")])
    weight_index = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([*map(float, weight_cycle)]), weight_index).alias("weight"),
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `source`, `size` in words, `source_size`, `target` and `epochs`.

    Targets are proportional to `weights` (`source`, `weight`). Any part of a target that a source
    cannot supply within `max_epochs` is redistributed among the others. Each source ends up within
    half a document of its target.

    A null source is treated like any other, and a source with a missing or negative weight is not
    sampled. If a source has several weights, the maximum is used. A null text has size 0. Rows with
    the same id, or with a null id and the same text, are counted separately but are included or
    excluded together.
    """
    doc_sizes = _compute_document_sizes(documents, settings)
    return lookup_join(
        doc_sizes, _plan_sources(doc_sizes, weights, settings), "key", "documents"
    ).select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        _epochs().alias("epochs"),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the documents that `plan_mix` selects, with one row per `epoch`, starting from 1.

    Input columns are preserved, except that an existing `epoch` column is overwritten.
    """
    source_plans = _plan_sources(
        _compute_document_sizes(documents, settings), weights, settings
    )
    keyed = documents.select(
        _source_key(), _sampling_hash(settings), F.struct("*").alias("row")
    )
    sampled = lookup_join(keyed, source_plans, "key", "documents").filter(_epochs() > 0)
    sampled = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), _epochs())).alias("epoch")
    )
    return sampled.withColumn(
        "row", F.col("row").withField("epoch", F.col("epoch"))
    ).select("row.*")


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _sampling_hash(settings: MixSettings) -> Column:
    fallback_key = F.when(F.col("doc_id").isNull(), clean_text())
    hashed = F.xxhash64(F.lit(settings.seed), document_id(), fallback_key)
    return F.shiftrightunsigned(hashed, 64 - HASH_BITS).alias("draw")


def _epochs() -> Column:
    return F.col("passes") + F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)


def _compute_document_sizes(documents: DataFrame, settings: MixSettings) -> DataFrame:
    word_count = (
        F.regexp_count(clean_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(
        documents.select(
            document_id(), _source_key(), _sampling_hash(settings), word_count
        )
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `target`, its full `passes` and the hash `threshold` of its partial pass."""
    valid_weights = weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    valid_weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(valid_weights, "key", "left")
        .fillna({"weight": 0.0})
        .withColumn("most", F.col("source_size") * float(settings.max_epochs))
    )
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, settings.share),
        F.col("most"),
    )
    passes = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = sources.withColumns(
        {
            "target": target,
            "passes": passes,
            "budget": target - passes * F.col("source_size"),
        }
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, sources.filter("budget > 0").select("key", "budget")
    )
    return materialize(sources.join(thresholds, "key", "left"))


def _solve_words_per_weight(sources: DataFrame, corpus_fraction: float) -> float:
    """Find the words per unit weight by water-filling, until uncapped sources absorb all the excess."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("most")
        remaining_words = F.sum(
            F.col("source_size") * corpus_fraction
            - F.when(is_capped, F.col("most")).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_estimate,) = (
            coalesce_to_cores(sources)
            .agg(F.try_divide(remaining_words, uncapped_weight))
            .first()
        )
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return words_per_weight
        words_per_weight = next_estimate


def _compute_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold that brings each source's sampled word count closest to its `budget`."""
    cumulative_window = Window.partitionBy("key").orderBy("bucket")
    candidates = doc_sizes.filter("size > 0").select("key", "draw", "size")
    threshold_dfs = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("draw", shift).alias("bucket")
        boundary_buckets = materialize(
            candidates.groupBy("key", bucket)
            .agg(
                F.sum("size").alias("words"),
                F.count("*").alias("documents"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn(
                "before", F.sum("words").over(cumulative_window) - F.col("words")
            )
            .join(budgets, "key")
            .withColumn("budget", F.col("budget") - F.col("before"))
            .filter("budget >= 0 AND budget < words")
        )
        round_up = (2 * F.col("budget") >= F.col("words")).cast("long")
        resolved = boundary_buckets.filter("lowest = highest")
        threshold_dfs.append(
            resolved.select("key", (F.col("lowest") + round_up).alias("threshold"))
        )
        unresolved = boundary_buckets.filter("lowest < highest")
        if not count_materialized(unresolved):
            break
        budgets = unresolved.select("key", "budget")
        bucket_keys = materialize(
            unresolved.select(F.struct("key", "bucket").alias("cell"), "documents")
        )
        candidates = lookup_join(
            candidates.withColumn("cell", F.struct("key", bucket)),
            bucket_keys,
            "cell",
            "documents",
        )
        candidates = materialize(candidates.select("key", "draw", "size"))
    return reduce(DataFrame.union, threshold_dfs)
