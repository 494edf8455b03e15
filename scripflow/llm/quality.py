"""Document quality classifier using boosted trees on byte, word and line features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scripflow.llm.boosting import BoostingSettings, Forest, fit_forest
from scripflow.llm.frames import (
    select_binary_labels,
    broadcast_model,
    select_ids_and_texts,
    stratified_sample,
    map_slices,
)
from scripflow.llm.words import WordSpans, concat_text_bytes, find_run_starts

CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "enclosures": b"\"'()[]{}<>",
    "symbols": b"#$%&*+-/=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *CHARACTER_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "lines",
    "words_per_line",
    "finished_lines",
    "repeated_lines",
)
PHRASE_WORDS = 3


def compute_document_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `FEATURE_NAMES` for each text. All but the counts, means and entropy are ratios."""
    data, offsets = concat_text_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    histogram[:, ord(" ")] -= 1
    byte_freqs = histogram / np.maximum(np.diff(offsets) - 1, 1)[:, None]

    words = WordSpans.alphanumeric(texts)
    word_lengths = words.ends - words.starts
    repeated_word_ratio, top_word_ratio = _repetition_ratios(words.hashes, words.counts)
    in_line = (data != ord("\n")) & (data != ord("\r"))
    in_line[offsets[:-1]] = False
    lines = WordSpans.runs(data, offsets, in_line)
    return {
        **{
            name: byte_freqs[:, list(chars)].sum(1)
            for name, chars in CHARACTER_CLASSES.items()
        },
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(
            axis=1
        ),
        "words": words.counts.astype(float),
        "word_length": _mean_per_document(words, word_lengths),
        "short_words": _mean_per_document(words, word_lengths <= 3),
        "long_words": _mean_per_document(words, word_lengths > 15),
        "repeated_words": repeated_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_phrases": _repetition_ratios(*words.shingles(PHRASE_WORDS))[0],
        "lines": lines.counts.astype(float),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "finished_lines": _mean_per_document(
            lines, np.isin(data[lines.ends - 1], list(b'.!?"'))
        ),
        "repeated_lines": _repetition_ratios(lines.hashes, lines.counts)[0],
    }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train on at most `max_per_class` documents for each `label`: 1 (good) and 0 (bad).

    Null and other labels are ignored. If only one class is present, every text scores close to
    that label. With no labeled documents, every text scores 0.5.
    """
    sample = stratified_sample(documents, select_binary_labels(labels), max_per_class)
    schema = "doc_id long, label int, " + ", ".join(
        f"{n} double" for n in ("weight", *FEATURE_NAMES)
    )
    features = map_slices(
        sample, lambda batch: compute_document_features(batch["text"]), schema
    )
    table = features.toArrow().sort_by("doc_id")
    feature_matrix = np.column_stack([table[name] for name in FEATURE_NAMES])
    return fit_forest(
        feature_matrix, table["label"].to_numpy(), table["weight"].to_numpy(), settings
    )


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Return `doc_id` and a quality `score` between 0 and 1, without a shuffle.

    Null and empty texts have all-zero features and are scored like any other text. Null ids are
    passed through.
    """
    broadcast_forest = broadcast_model(documents, forest)

    def score_batch(batch: pa.RecordBatch) -> dict:
        features = compute_document_features(batch["text"])
        return {
            "score": broadcast_forest.value.predict(
                np.column_stack([features[n] for n in FEATURE_NAMES])
            )
        }

    return map_slices(
        select_ids_and_texts(documents), score_batch, "doc_id long, score double"
    )


def _mean_per_document(spans: WordSpans, values: np.ndarray) -> np.ndarray:
    return np.bincount(spans.owners, values, len(spans.counts)) / np.maximum(
        spans.counts, 1
    )


def _repetition_ratios(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each text's duplicate hash ratio and the relative frequency of its most common hash."""
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort(doc_indices << 44 | hashes >> 20)
    run_starts = find_run_starts(keys)
    doc_indices = (keys[run_starts] >> 44).view(np.int64)
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, doc_indices, np.diff(run_starts, append=len(keys)))
    duplicate_counts = counts - np.bincount(doc_indices, minlength=len(counts))
    return np.array([duplicate_counts, max_counts]) / np.maximum(counts, 1)
