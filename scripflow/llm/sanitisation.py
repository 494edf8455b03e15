"""Redact personal data and the terms that reveal it, based on information content.

Masking an address is not enough if a surname that always appears next to it is left in the text.
The protected entities are the identifiers found in the corpus. A term's disclosure risk for an
entity is their pointwise mutual information (PMI) divided by the entity's information content:

    disclosure(term, entity) = log(p(entity | term) / p(entity)) / log(1 / p(entity))

Every occurrence of a term above the threshold is generalised to a short prefix. If the prefix also
exceeds the threshold, the term is removed.

Duplicate passages add no evidence, so term-entity co-occurrences are counted once per distinct
context window around the entity (the `setting` column). Document frequencies are computed over
deduplicated texts, so duplicating a document never changes what is redacted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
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
    iter_text_slices,
    without,
)
from scripflow.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    Identifier,
    find_identifiers,
)
from scripflow.llm.key_filter import BloomFilter
from scripflow.llm.words import GOLDEN_GAMMA, WordSpans, to_list_array, mix64
from scripflow.session import materialize

GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*IDENTIFIER_KINDS, GENERALISED, REMOVED)
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
GENERALISED_PREFIX_LENGTH = 2


@dataclass(frozen=True)
class SanitisationSettings:
    """Thresholds that determine whether a term reveals an entity.

    The term must occur within `window` words of the entity in at least `min_settings` distinct
    contexts, and its disclosure risk must be at least `max_disclosure`.
    """

    window: int = 8
    min_settings: int = 2
    max_disclosure: float = 0.9


def find_personal_data(
    documents: DataFrame, settings: SanitisationSettings = SanitisationSettings()
) -> DataFrame:
    """Return each `doc_id` with the `spans` to redact, as (kind, start, end) in code points.

    Spans are sorted by start, then by `SPAN_KINDS` order. Identifiers of different kinds may
    overlap, but a term never overlaps another span. Null or empty texts have no spans, null ids are
    passed through, and duplicate rows add no evidence.
    """
    return _find_redaction_spans(documents, settings).select("row_key.doc_id", "spans")


def sanitise(
    documents: DataFrame, settings: SanitisationSettings = SanitisationSettings()
) -> DataFrame:
    """Replace identifiers with a placeholder for their kind, and truncate or remove revealing terms.

    Texts with no spans, including null texts, are returned unchanged.
    """
    spans = (
        _find_redaction_spans(documents, settings)
        .where("size(spans) > 0")
        .dropDuplicates(["row_key"])
    )
    joined = documents.select(row_key(), F.struct("*").alias("row")).join(
        spans, "row_key", "left"
    )
    text_to_redact = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    text = F.coalesce(
        F.arrow_udf(_redact_texts, "string")(text_to_redact, "spans"), "row.text"
    )
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_redaction_spans(
    documents: DataFrame, settings: SanitisationSettings
) -> DataFrame:
    texts = select_ids_and_texts(documents, row_key())
    detections = materialize_text_pass(
        map_slices(
            texts,
            lambda batch: _extract_mentions(batch["text"], settings.window),
            f"{ROW_KEY}, spans {SPANS_TYPE}, "
            "mentions array<struct<entity: long, setting: long, terms: array<long>>>",
        )
    )
    detections = detections.withColumn("text_hash", F.col("row_key.text_hash"))
    text_groups = materialize(
        detections.groupBy("text_hash").agg(
            F.min("row_key").alias("first"), F.count("*").alias("rows")
        )
    )
    texts = _deduplicate_texts(texts, detections, text_groups)
    revealing_terms = materialize(
        _find_revealing_terms(
            texts, detections, count_materialized(text_groups), settings
        )
    )
    term_spans = materialize(
        _find_term_spans(texts, revealing_terms).join(
            text_groups.drop("first"), "text_hash"
        )
    )
    sorted_spans = F.array_sort(
        F.concat("spans", F.coalesce("term_spans", F.array())),
        lambda left, right: F.sign(_span_sort_key(left) - _span_sort_key(right)).cast(
            "int"
        ),
    )
    with_term_spans = lookup_join(detections, term_spans, "text_hash", "rows", "left")
    return with_term_spans.select("row_key", sorted_spans.alias("spans"))


def _deduplicate_texts(
    texts: DataFrame, detections: DataFrame, text_groups: DataFrame
) -> DataFrame:
    """Keep the `first` row of each group of identical texts.

    Text rows are only shuffled when several of them share that row's key.
    """
    duplicate_groups = text_groups.where("rows > 1")
    keys = lookup_join(
        detections.select("row_key", "text_hash"), duplicate_groups, "text_hash", "rows"
    )
    keys = materialize(
        keys.groupBy("row_key", F.expr("row_key = first AS leads")).count()
    )
    unique_rows = without(
        texts, F.col("row_key"), keys.where("count > 1 OR NOT leads").select("row_key")
    )
    tied_keys = keys.where("count > 1 AND leads").select("row_key")
    if not count_materialized(tied_keys):
        return unique_rows
    tied_rows = among(texts, F.col("row_key"), tied_keys)
    return unique_rows.union(materialize(tied_rows.dropDuplicates(["row_key"])))


def _span_sort_key(span: Column) -> Column:
    return span["start"] * len(SPAN_KINDS) + F.array_position(
        F.lit(list(SPAN_KINDS)), span["kind"]
    )


def _find_revealing_terms(
    texts: DataFrame,
    detections: DataFrame,
    num_texts: int,
    settings: SanitisationSettings,
) -> DataFrame:
    """Return each `term` that reaches the disclosure threshold, with its document frequency."""
    mentions = materialize(
        detections.where("size(mentions) > 0")
        .dropDuplicates(["text_hash"])
        .select(F.inline("mentions"))
        .groupBy("entity", "setting")
        .agg(F.count("*").alias("copies"), F.min("terms").alias("terms"))
    )
    entities = materialize(
        mentions.groupBy("entity")
        .agg(F.count("*").alias("settings"))
        .where(F.col("settings") >= settings.min_settings)
    )
    cooccurrences = materialize(
        lookup_join(mentions, entities, "entity", "settings")
        .withColumn("term", F.explode("terms"))
        .groupBy("entity", "settings", "term")
        .agg(F.count("*").alias("together"), F.sum("copies").alias("copies"))
        .where(F.col("together") >= settings.min_settings)
    )
    count_without_entity = F.greatest(F.col("documents") - F.col("copies"), F.lit(0))
    posterior = F.col("together") / (F.col("together") + count_without_entity)
    prior = F.col("settings") / (num_texts + 1.0)
    is_revealing = F.log(posterior / prior) >= -settings.max_disclosure * F.log(prior)
    return (
        lookup_join(
            cooccurrences,
            _document_frequencies(texts, cooccurrences.select("term")),
            "term",
            "documents",
        )
        .where((prior < 1) & is_revealing)
        .select("term", "documents")
        .distinct()
    )


def _document_frequencies(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the `documents` that contain each `term`."""
    term_filter = BloomFilter.broadcast(terms)

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = WordSpans.alphanumeric(batch["text"])
        form_hashes = _hash_word_forms(words).ravel()
        candidates = term_filter.value.candidates(form_hashes)
        codes, unique_terms = pd.factorize(form_hashes[candidates].view(np.int64))
        deduped_codes = pd.unique(
            codes * len(batch) + words.owners[candidates // 2]
        ) // len(batch)
        return pa.table({"term": unique_terms, "documents": np.bincount(deduped_codes)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partial_counts := [
            count_batch(batch) for batch in iter_text_slices(batches)
        ]:
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("term")
                .aggregate([("documents", "sum")])
            )
            yield from totals.rename_columns(
                {"documents_sum": "documents"}
            ).to_batches()

    counts = texts.select("text").mapInArrow(
        count_partition, "term long, documents long"
    )
    return materialize_text_pass(
        counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    )


def _find_term_spans(texts: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return `term_spans` for each `text_hash` with a revealing term outside its identifiers."""
    term_filter = BloomFilter.broadcast(revealing_terms.select("term"))

    def find_occurrences(batch: pa.RecordBatch) -> dict:
        words = WordSpans.alphanumeric(batch["text"])
        candidates = term_filter.value.candidates(words.hashes)
        row_indices, (starts, ends) = words.owners[candidates], words.spans(candidates)
        keep_mask = np.ones(len(candidates), bool)
        candidate_rows = np.unique(row_indices)
        for row, identifiers in zip(
            candidate_rows, _find_batch_identifiers(batch["text"].take(candidate_rows))
        ):
            low, high = np.searchsorted(row_indices, [row, row + 1])
            for identifier in identifiers:
                first, last = _overlapping_word_range(
                    starts[low:high], ends[low:high], identifier
                )
                keep_mask[low + first : low + last] = False
        form_hashes = _hash_word_forms(words.only(candidates[keep_mask])).view(np.int64)
        return {
            "row_key": batch["row_key"].take(row_indices[keep_mask]),
            "term": form_hashes[:, 0],
            "general": form_hashes[:, 1],
            "start": starts[keep_mask],
            "end": ends[keep_mask],
        }

    schema = f"{ROW_KEY}, term long, general long, start long, end long"
    occurrences = materialize_text_pass(map_slices(texts, find_occurrences, schema))
    occurrences = lookup_join(occurrences, revealing_terms, "term", "documents").drop(
        "documents"
    )
    occurrences = lookup_join(
        occurrences,
        revealing_terms.toDF("general", "documents"),
        "general",
        "documents",
        "left",
    )
    too_short = F.col("end") - F.col("start") <= GENERALISED_PREFIX_LENGTH
    kind = F.when(F.col("documents").isNotNull() | too_short, REMOVED).otherwise(
        GENERALISED
    )
    span = F.struct(kind.alias("kind"), "start", "end")
    return occurrences.groupBy("row_key.text_hash").agg(
        F.collect_set(span).alias("term_spans")
    )


def _hash_word_forms(words: WordSpans) -> np.ndarray:
    """Return two hashes per word: one for the full word and one for its generalised prefix."""
    prefix_hashes = mix64(
        words.prefixes(GENERALISED_PREFIX_LENGTH).hashes + GOLDEN_GAMMA
    )
    return np.column_stack([words.hashes, prefix_hashes])


def _find_batch_identifiers(texts: pa.Array) -> list[list[Identifier]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_identifiers(text.as_py()) if matched else []
        for text, matched in zip(texts, prefilter_mask)
    ]


def _overlapping_word_range(
    starts: np.ndarray, ends: np.ndarray, identifier: Identifier
) -> tuple[int, int]:
    """Return the half-open index range of the words that overlap an identifier."""
    return np.searchsorted(ends, identifier.start, "right"), np.searchsorted(
        starts, identifier.end
    )


def _extract_mentions(texts: pa.Array, window: int) -> dict:
    """Return each text's identifiers as `spans`, and as `mentions` with their context terms."""
    row_identifiers = _find_batch_identifiers(texts)
    counts = np.array([len(identifiers) for identifiers in row_identifiers])
    matched_rows = np.flatnonzero(counts)
    words = WordSpans.alphanumeric(texts.take(matched_rows))
    form_hashes, (starts, ends) = _hash_word_forms(words), words.spans(slice(None))
    entities, context_hashes, terms = [], [], []
    for row, low, high in zip(matched_rows, words.offsets, words.offsets[1:]):
        word_ranges = [
            _overlapping_word_range(starts[low:high], ends[low:high], x)
            for x in row_identifiers[row]
        ]
        keep_mask = np.ones(high - low, bool)
        for first, last in word_ranges:
            keep_mask[first:last] = False
        word_indices = np.flatnonzero(keep_mask)
        for identifier, (first, _) in zip(row_identifiers[row], word_ranges):
            centre = np.searchsorted(word_indices, first)
            context_terms = np.unique(
                form_hashes[
                    low + word_indices[max(centre - window, 0) : centre + window]
                ]
            )
            entity_hash = hashlib.blake2b(
                f"{identifier.kind}:{identifier.value}".encode(), digest_size=8
            )
            entities.append(int.from_bytes(entity_hash.digest(), signed=True))
            context_hashes.append(context_terms.view(np.int64).sum())
            terms.append(context_terms.view(np.int64))
    mentions = pa.StructArray.from_arrays(
        [
            pa.array(entities, pa.int64()),
            pa.array(context_hashes, pa.int64()),
            pa.array(terms, pa.list_(pa.int64())),
        ],
        ["entity", "setting", "terms"],
    )
    spans = [
        [identifier[:3] for identifier in identifiers]
        for identifiers in row_identifiers
    ]
    return {"spans": spans, "mentions": to_list_array(counts, mentions)}


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and _redact_text(text, text_spans) for text, text_spans in pairs],
        pa.string(),
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        kind = span["kind"]
        start = span["start"]
        end = span["end"]
        if start >= cursor:
            masked_term = f"{text[start : start + GENERALISED_PREFIX_LENGTH]}*"
            parts += [
                text[cursor:start],
                masked_term if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
