"""Score documents by their likelihood under a subword lattice and under a word-count baseline.

The pieces come from a fixed, existing vocabulary. Its scores weight the segmentations, and
expectation-maximisation over all training words adapts those weights to the corpus. No piece
crosses a word boundary, so a document's marginal probability is the product of its words' marginals.

Word counts stay in a distributed table. Only the most common short words are broadcast, which keeps
those hot keys out of the shuffle. All other words are looked up with a join, and any that turn out
to be frequent in the scored texts are split into a separate broadcast join to avoid skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.llm.frames import (
    broadcast_model,
    select_ids_and_texts,
    map_slices,
    materialize_text_pass,
)
from scripflow.llm.lattice import PieceModel
from scripflow.llm.words import to_list_array
from scripflow.session import (
    broadcast_if_small,
    get_rows_per_task,
    ensure_min_partitions,
)

# Larger slices contain more repeated words, and each distinct word is counted and scored only once.
WORD_SLICE_BYTES = 8 << 20
MAX_COMMON_WORD_BYTES = 64
# A sample is large enough to detect frequent words if it holds this many occurrences of each.
MIN_SAMPLED_OCCURRENCES = 100
# Additive smoothing constant for the word-count baseline.
PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LikelihoodSettings:
    """Settings for fitting a corpus model.

    `passes` is the number of EM iterations, in which the vocabulary's scores act as a prior worth
    `prior_pieces` pieces. With zero passes the scores are used unchanged. At most `common_words`
    counts are broadcast; this limit affects the query plan but not the result.
    """

    passes: int = 2
    prior_pieces: float = 10_000.0
    common_words: int = 1 << 18


@dataclass(frozen=True)
class CorpusModel:
    """The fitted piece model and the `count` of each training `word`."""

    pieces: PieceModel
    words: DataFrame
    common: pa.Table
    documents: int
    tokens: int
    distinct_tokens: int


def fit_corpus_model(
    documents: DataFrame,
    piece_scores: Mapping[bytes, float],
    settings: LikelihoodSettings = LikelihoodSettings(),
) -> CorpusModel:
    """Fit a corpus model on every row of `documents`, including duplicates.

    Texts are split on ASCII whitespace, A to Z are lowercased, and each text gets one end-of-text
    token. If the input is empty, the vocabulary's original scores are kept.
    """

    def count_words(batch: pa.RecordBatch) -> dict:
        value_counts = pc.value_counts(_split_words(batch["text"])[1])
        return {
            "word": value_counts.field("values"),
            "count": value_counts.field("counts"),
        }

    texts = select_ids_and_texts(documents)
    partial_counts = map_slices(
        texts, count_words, "word string, count long", WORD_SLICE_BYTES
    )
    word_counts = materialize_text_pass(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_docs = documents.count()
    num_distinct, num_words = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    piece_model = _adapt_piece_model(
        PieceModel.from_scores(piece_scores), word_counts, num_docs, settings
    )
    common_words = _select_common_words(word_counts, settings.common_words)
    return CorpusModel(
        piece_model,
        word_counts,
        common_words,
        num_docs,
        num_words + num_docs,
        num_distinct + bool(num_docs),
    )


def score_likelihood(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each document.

    `score` is the marginal over all segmentations, and `base_score` comes from the smoothed word
    counts. A null or empty text is scored as a single end-of-text token. Null ids are preserved.
    """
    model_broadcast = broadcast_model(documents, (model.pieces, model.common))
    schema = "doc_id long, words long, known long, gain double, score double, rare array<string>"
    scored = map_slices(
        select_ids_and_texts(documents),
        lambda batch: _score_texts(batch["text"], *model_broadcast.value),
        schema,
        WORD_SLICE_BYTES,
    )
    scored = materialize_text_pass(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_stats = (
        _join_rare_word_counts(scored, model.words)
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / PSEUDO_COUNT)).alias("rare_gain"),
        )
    )
    # Each token gets the out-of-vocabulary log probability plus a gain that grows with its count.
    oov_log_prob = np.log10(
        PSEUDO_COUNT / (model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1))
    )
    end_token_gain = np.log10(1 + model.documents / PSEUDO_COUNT)
    num_tokens = F.col("words") + 1
    gain = F.col("gain") + F.col("rare_gain") + float(end_token_gain)
    return (
        scored.drop("rare")
        .join(rare_word_stats, "row", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            "doc_id",
            num_tokens.alias("n_tokens"),
            (F.col("known") + F.col("rare_known") + min(model.documents, 1)).alias(
                "n_known"
            ),
            (num_tokens * float(oov_log_prob) + gain).alias("base_score"),
            "score",
        )
    )


def _join_rare_word_counts(scored: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Inner join each `row`'s `rare` word occurrences to their training counts.

    Hot keys are detected by sampling, which affects the query plan but not the result.
    """
    rows_per_task = get_rows_per_task(scored.sparkSession)
    word = F.explode("rare").alias("word")
    fraction = min(MIN_SAMPLED_OCCURRENCES / rows_per_task, 1.0)
    occurrences = scored.select("row", word)
    sample_counts = scored.sample(fraction, seed=0).select(word).groupBy("word").count()
    hot_keys = broadcast_if_small(
        sample_counts.filter(F.col("count") > fraction * rows_per_task).select("word")
    )
    if hot_keys.isEmpty():
        return occurrences.join(word_counts, "word")
    hot_matches = occurrences.join(
        broadcast_if_small(word_counts.join(hot_keys, "word")), "word"
    )
    return (
        occurrences.join(hot_keys, "word", "left_anti")
        .join(word_counts, "word")
        .unionByName(hot_matches)
    )


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the texts and return each word's text index and the flattened words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(word_lists).filter(
        non_empty
    ).to_numpy(), words.filter(non_empty)


def _select_common_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent short words, using a count cutoff that keeps at most `limit`."""
    short_words = word_counts.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(
        short_words.groupBy(bucket.alias("level")).agg(F.count("*")).collect(),
        reverse=True,
    )
    num_buckets = np.searchsorted(
        np.cumsum([size for _, size in histogram]), limit, "right"
    )
    return short_words.filter(
        bucket >= histogram[num_buckets - 1][0] if num_buckets else F.lit(False)
    ).toArrow()


def _adapt_piece_model(
    prior: PieceModel,
    word_counts: DataFrame,
    num_docs: int,
    settings: LikelihoodSettings,
) -> PieceModel:
    """Re-estimate the piece weights from their expected counts over all training words."""
    piece_model = prior
    word_counts = ensure_min_partitions(word_counts.withColumnRenamed("word", "text"))
    for _ in range(settings.passes):
        counts = _expected_counts(
            piece_model, word_counts
        ) + settings.prior_pieces * np.exp(prior.log_probs)
        counts[-1] += num_docs
        piece_model = replace(prior, log_probs=np.log(counts / counts.sum()))
    return piece_model


def _expected_counts(piece_model: PieceModel, word_counts: DataFrame) -> np.ndarray:
    model_broadcast = broadcast_model(word_counts, piece_model)

    def count_pieces(batch: pa.RecordBatch) -> dict:
        counts = model_broadcast.value.expected_counts(
            batch["text"], batch["count"].to_numpy()
        )
        return {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}

    partial_counts = map_slices(
        word_counts, count_pieces, "piece long, uses double", 4 * WORD_SLICE_BYTES
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("uses").toArrow()
    model_broadcast.unpersist()
    return np.bincount(
        piece_ids.to_numpy(), counts.to_numpy(), len(piece_model.log_probs)
    )


def _score_texts(
    texts: pa.Array, piece_model: PieceModel, common_words: pa.Table
) -> dict:
    """Return each text's lattice score, baseline gain from common words, and remaining rare words."""
    text_indices, words = _split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_words = encoded.dictionary
    counts = (
        common_words["count"]
        .take(pc.index_in(distinct_words, common_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = counts[codes] == 0

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values[codes], len(texts))

    num_words, num_rare = (
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, text_indices[is_rare])
    )
    return {
        "words": num_words,
        "known": num_words - num_rare,
        "gain": sum_per_text(np.log10(1 + counts / PSEUDO_COUNT)),
        "score": (
            sum_per_text(piece_model.word_log_probs(distinct_words))
            + piece_model.log_probs[-1]
        )
        / np.log(10),
        "rare": to_list_array(num_rare, words.filter(is_rare)),
    }
