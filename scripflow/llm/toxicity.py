"""Score toxicity with two Kneser-Ney language models, trained on toxic and on ordinary text.

Each text is split into tokens (the `piece` column): every word's stem, followed by the full word if
it is longer, and a final boundary token. Each class has a three-level interpolated bigram model:

    P(w | u) = (count(u w) - D) / count(u)  +  backoff(u) * P(w)
    P(w)     = (contexts(w) - D) / contexts +  backoff * shared(w)

`contexts` are the per-class continuation counts, and `shared` is the continuation distribution
pooled over both classes. An n-gram too rare to discriminate between the classes is pruned, and its
entire count goes to the backoff level. Both models then estimate it from the pooled counts, so it
adds no noise to the likelihood ratio. Tokens seen in only one context are treated as
out-of-vocabulary and used to estimate the probability of unseen tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.llm.frames import (
    ROW_OVERHEAD_BYTES,
    SLICE_BYTES,
    select_binary_labels,
    broadcast_model,
    select_ids_and_texts,
    stratified_sample,
    map_slices,
    slice_bounds,
    materialize_text_pass,
    clean_text,
)
from scripflow.llm.linear import fit_platt_scaling, sigmoid
from scripflow.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    expand_runs,
    counts_to_offsets,
    find_run_starts,
)
from scripflow.session import broadcast_if_small, materialize

STEM_LENGTH = 5
BOUNDARY_TOKEN = 0
CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training parameters for the two language models.

    `per_class` caps the number of training documents per class, which also bounds the model size.
    A passage of `passage_words` words that appears in several documents of a class is counted only
    in the first; otherwise every phrase of a heavily duplicated text would look typical of that
    class. An n-gram keeps class-specific counts if one class uses it at least `min_lift` times as
    often as the other, with a G statistic of at least `piece_evidence` (for unigrams) or
    `bigram_evidence` (for bigrams).
    """

    per_class: int = 8_000
    passage_words: int = 5
    discount: float = 0.75
    min_lift: float = 4.0
    piece_evidence: float = 11.0
    bigram_evidence: float = 20.0


@dataclass(frozen=True)
class ClassLanguageModels:
    """Per-class language models. Arrays have one column per class and a last row for unseen n-grams."""

    pieces: pd.Index
    unigram: np.ndarray
    backoff: np.ndarray
    bigrams: pd.Index
    bigram: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean natural log-probability per token under each class."""
        row_indices, contexts, tokens = _extract_bigrams(WordSpans.alphanumeric(texts))
        token_ids = self.pieces.get_indexer(tokens)
        bigram_probs = self.bigram[
            self.bigrams.get_indexer(_bigram_keys(contexts, tokens))
        ]
        log_probs = np.log(
            bigram_probs + self.backoff[np.roll(token_ids, 1)] * self.unigram[token_ids]
        )
        lengths = np.bincount(row_indices)
        return (
            np.add.reduceat(log_probs, counts_to_offsets(lengths)[:-1])
            / lengths[:, None]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the calibration from their log-likelihood ratio to a probability."""

    models: ClassLanguageModels
    centre: float
    scale: float
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's `score` and its per-token log-likelihood under each class."""
        ordinary, toxic = self.models.log_likelihoods(texts).T
        scaled_log_ratio = np.arcsinh((toxic - ordinary - self.centre) / self.scale)
        return {
            "score": sigmoid(self.slope * scaled_log_ratio + self.intercept),
            "toxic_log_likelihood": toxic,
            "ordinary_log_likelihood": ordinary,
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose `label` is 1 (toxic) or 0 (ordinary).

    Other labels, including null, are ignored. If either class has no examples, the classes cannot
    be compared and the model scores every text as 0.
    """
    sample = materialize(
        stratified_sample(documents, select_binary_labels(labels), settings.per_class)
    )
    models = _fit_class_models(sample, settings)
    models_bc = broadcast_model(documents, models)

    def compute_log_ratios(batch: pa.RecordBatch) -> dict:
        return {
            "ratio": np.diff(models_bc.value.log_likelihoods(batch["text"])).ravel()
        }

    scored_sample = map_slices(
        sample,
        compute_log_ratios,
        "doc_id long, label int, weight double, ratio double",
    )
    _, label, weight, log_ratio = (
        column.to_numpy() for column in scored_sample.toArrow().sort_by("doc_id")
    )
    models_bc.unpersist()
    if len(set(label)) < len(CLASSES):
        return ToxicityModel(models, 0.0, 1.0, 0.0, -np.inf)
    # Centre on the log-ratio of a text with no discriminative n-grams. Very short texts produce
    # outliers, so apply arcsinh to keep them from flattening the calibration curve.
    centre = np.diff(np.log(models.unigram[-1])).item()
    scale = max(np.abs(log_ratio[label == 1] - centre).mean() / 4, 1e-6)
    slope, intercept = fit_platt_scaling(
        np.arcsinh((log_ratio - centre) / scale), label, weight
    )
    # Cap the intercept so that a text with no evidence never scores above the base rate.
    prior_odds = weight[label == 1].sum() / weight[label == 0].sum()
    return ToxicityModel(
        models, centre, scale, slope, min(intercept, np.log(prior_odds))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and both per-token log-likelihoods, without a shuffle.

    Null or empty texts are scored on the boundary token alone. Null ids are passed through.
    """
    model_bc = broadcast_model(documents, model)
    likelihood_fields = "toxic_log_likelihood double, ordinary_log_likelihood double"
    schema = f"doc_id long, score double, {likelihood_fields}"
    return map_slices(
        select_ids_and_texts(documents),
        lambda batch: model_bc.value.score(batch["text"]),
        schema,
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the documents that score below `threshold`, with all columns and without a shuffle."""
    model_bc = broadcast_model(documents, model)

    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(*bounds)
            for bounds in slice_bounds(texts, SLICE_BYTES, ROW_OVERHEAD_BYTES)
        )
        return pa.array(
            np.concatenate(
                [[], *(model_bc.value.score(chunk)["score"] for chunk in chunks)]
            )
        )

    return documents.where(F.arrow_udf(score_texts, "double")(clean_text()) < threshold)


def _extract_bigrams(
    words: WordSpans, duplicate_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return (row index, previous token, token) arrays with one entry per token, in order.

    Tokens of words in `duplicate_mask` are dropped, as is a boundary token that follows one.
    """
    stems = words.prefixes(STEM_LENGTH)
    has_suffix = stems.ends < words.ends
    positions = counts_to_offsets(1 + has_suffix)
    lengths = np.diff(positions[words.offsets]) + 1
    positions = positions[:-1] + words.owners
    tokens = np.full(lengths.sum(), BOUNDARY_TOKEN, np.int64)
    tokens[positions] = stems.hashes.view(np.int64)
    tokens[positions[has_suffix] + 1] = words.hashes.view(np.int64)[has_suffix]
    bigrams = np.repeat(np.arange(len(lengths)), lengths), np.roll(tokens, 1), tokens
    if duplicate_mask is None:
        return bigrams
    drop_mask = np.zeros(len(tokens), bool)
    drop_mask[positions[duplicate_mask]] = drop_mask[
        (positions + has_suffix)[duplicate_mask]
    ] = True
    drop_mask |= np.roll(drop_mask, 1) & (tokens == BOUNDARY_TOKEN)
    return tuple(column[~drop_mask] for column in bigrams)


def _bigram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return contexts * GOLDEN_GAMMA.view(np.int64) + tokens


def _hash_passages(
    words: WordSpans, batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, first word index and label-salted hash of each `width`-word passage."""
    hashes, counts = words.shingles(width)
    rows, positions = expand_runs(counts)
    return (
        rows,
        words.offsets[rows] + positions,
        hashes.view(np.int64) + batch["label"].to_numpy()[rows],
    )


def _min_doc_id_by_passage(sample: DataFrame, width: int) -> pd.Series:
    """Map the hash of each passage shared by several texts of a class to their minimum `doc_id`."""

    def extract_passages(batch: pa.RecordBatch) -> dict:
        rows, _, hashes = _hash_passages(
            WordSpans.alphanumeric(batch["text"]), batch, width
        )
        return {"passage": hashes, "doc_id": batch["doc_id"].take(rows)}

    duplicate_passages = materialize_text_pass(
        map_slices(sample, extract_passages, "passage long, doc_id long")
        .groupBy("passage")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    return duplicate_passages.toArrow().to_pandas().set_index("passage")["first"]


def _duplicate_word_mask(
    words: WordSpans, batch: pa.RecordBatch, min_doc_ids: pd.Series, width: int
) -> np.ndarray:
    """Flag words in a passage that also occurs in an earlier text, or in a short gap next to one.

    Two nearby edits, or one near either end of a text, leave a gap whose words are duplicates too.
    """
    rows, starts, hashes = _hash_passages(words, batch, width)
    first_doc_ids = min_doc_ids.reindex(
        hashes, fill_value=np.iinfo(np.int64).max
    ).to_numpy()
    is_duplicate = first_doc_ids < batch["doc_id"].to_numpy()[rows]
    bounds = starts, np.minimum(starts + width, words.offsets[rows + 1])
    start_counts, end_counts = (
        np.bincount(pos[is_duplicate], minlength=len(words.starts) + 1)
        for pos in bounds
    )
    covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    run_lengths = np.diff(
        find_run_starts(2 * words.owners + covered), append=len(covered)
    )
    return covered | (
        np.repeat(run_lengths, run_lengths)
        < np.minimum(width + 2, words.counts[words.owners])
    )


def _fit_class_models(
    sample: DataFrame, settings: ToxicitySettings
) -> ClassLanguageModels:
    def count_batch(batch: pa.RecordBatch) -> dict:
        words = WordSpans.alphanumeric(batch["text"])
        duplicate_mask = _duplicate_word_mask(
            words, batch, min_doc_ids_bc.value, settings.passage_words
        )
        return _count_bigrams(
            *_extract_bigrams(words, duplicate_mask), batch["label"].to_numpy()
        )

    min_doc_ids_bc = broadcast_model(
        sample, _min_doc_id_by_passage(sample, settings.passage_words)
    )
    counts = materialize_text_pass(
        map_slices(
            sample, count_batch, "context long, piece long, ordinary long, toxic long"
        )
        .groupBy("context", "piece")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )
    min_doc_ids_bc.unpersist()
    bigrams = _select_discriminative_bigrams(counts, settings).toArrow().to_pandas()
    token_counts, totals = _continuation_counts(counts, settings)
    vocabulary = token_counts.index.union(bigrams["context"].unique())
    token_counts = token_counts.reindex(vocabulary, fill_value=0)

    discount = settings.discount
    shared_probs = np.append(
        np.maximum(token_counts["shared"] - discount, 0) / totals["shared"], 0
    )
    shared_probs += (1 - shared_probs.sum()) / (totals["pieces"] + 1)
    class_probs = np.maximum(token_counts[list(CLASSES)].to_numpy() - discount, 0)
    class_probs *= token_counts[["telling"]].to_numpy() / [
        totals[name] for name in CLASSES
    ]
    unigram_probs = np.vstack([class_probs, [0, 0]]) + np.outer(
        shared_probs, 1 - class_probs.sum(axis=0)
    )

    bigram_probs = np.maximum(bigrams[list(CLASSES)].to_numpy() - discount, 0)
    bigram_probs /= bigrams[[f"all_{name}" for name in CLASSES]].to_numpy()
    backoff = np.ones_like(unigram_probs)
    np.subtract.at(backoff, vocabulary.get_indexer(bigrams["context"]), bigram_probs)
    keys = _bigram_keys(bigrams["context"].to_numpy(), bigrams["piece"].to_numpy())
    return ClassLanguageModels(
        vocabulary,
        unigram_probs,
        backoff,
        pd.Index(keys),
        np.vstack([bigram_probs, [0, 0]]),
    )


def _count_bigrams(
    row_indices: np.ndarray,
    contexts: np.ndarray,
    tokens: np.ndarray,
    labels: np.ndarray,
) -> dict:
    """Compute each bigram's document frequency per class within one batch."""
    codes, keys = pd.factorize(_bigram_keys(contexts, tokens))
    key_positions = np.empty(len(keys), np.int64)
    key_positions[codes] = np.arange(len(codes))
    pair_rows, pair_codes = np.divmod(
        pd.unique(row_indices * len(keys) + codes), len(keys)
    )
    pair_labels = labels[pair_rows]
    counts = {
        name: np.bincount(pair_codes[pair_labels == label], minlength=len(keys))
        for label, name in enumerate(CLASSES)
    }
    return {
        "context": contexts[key_positions],
        "piece": tokens[key_positions],
        **counts,
    }


def _select_discriminative_bigrams(
    counts: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return the bigrams that keep class-specific counts, joined with their context totals."""
    context_totals = (
        counts.groupBy("context")
        .agg(*(F.sum(name).alias(f"all_{name}") for name in CLASSES))
        .where("all_ordinary > 0 AND all_toxic > 0")
    )
    g_stat = _g_statistic(F.col("all_ordinary"), F.col("all_toxic"), settings.min_lift)
    return (
        counts.where("ordinary + toxic > 1")
        .join(broadcast_if_small(context_totals), "context")
        .where(g_stat >= settings.bigram_evidence)
    )


def _continuation_counts(
    counts: DataFrame, settings: ToxicitySettings
) -> tuple[pd.DataFrame, dict[str, int]]:
    """Count each token's distinct contexts, per class and pooled, and total them over all tokens."""
    token_counts = materialize(
        counts.groupBy("piece").agg(
            *(F.count_if(F.col(name) > 0).alias(name) for name in CLASSES),
            F.count("*").alias("shared"),
        )
    )
    sums = [F.sum(name).alias(name) for name in (*CLASSES, "shared")]
    raw_totals = token_counts.agg(*sums, F.count("*").alias("pieces")).first().asDict()
    totals = {name: total or 1 for name, total in raw_totals.items()}
    g_stat = _g_statistic(*(F.lit(totals[name]) for name in CLASSES), settings.min_lift)
    is_discriminative = (g_stat >= settings.piece_evidence).cast("int")
    vocabulary = token_counts.withColumn("telling", is_discriminative).where(
        "shared > 1"
    )
    return vocabulary.toArrow().to_pandas().set_index("piece"), totals


def _g_statistic(
    ordinary_total: Column, toxic_total: Column, min_lift: float
) -> Column:
    """Return the G statistic for an n-gram's per-class rates, or 0 if the lift is below `min_lift`."""
    class_counts = [
        (F.col("ordinary"), ordinary_total * 1.0),
        (F.col("toxic"), toxic_total * 1.0),
    ]
    pooled_rate = (F.col("ordinary") + F.col("toxic")) / (
        ordinary_total * 1.0 + toxic_total
    )
    cells = [(observed, total * pooled_rate) for observed, total in class_counts]
    cells += [
        (total - observed, total * (1 - pooled_rate))
        for observed, total in class_counts
    ]
    terms = (
        F.when(observed > 0, observed * F.log(F.try_divide(observed, expected)))
        for observed, expected in cells
    )
    statistic = 2 * sum(F.coalesce(term, F.lit(0.0)) for term in terms)
    rates = [observed / total for observed, total in class_counts]
    return F.when(
        F.greatest(*rates) >= min_lift * F.least(*rates), statistic
    ).otherwise(0.0)
