"""Test lattice likelihoods against brute-force segmentation, and the baseline against unigram counts."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from scripflow.errors import InputError
from scripflow.llm import lattice, queries
from scripflow.llm.lattice import END_PRIOR, PieceModel
from scripflow.llm.likelihood import (
    LikelihoodSettings,
    fit_corpus_model,
    score_likelihood,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    whitespace_tokenize,
    column_by_id,
    documents,
    in_fold,
    empty_documents,
    edge_case_documents,
    check_edge_case_report,
    shuffle_row_counts,
)
from tests.support import assert_same_rows, to_records, read_input_rows, drop_columns

SCORES = {
    b" ": -2.0,
    b"a": -1.5,
    b"b": -2.5,
    b" a": -1.0,
    b"ab": -2.0,
    b"bab": -3.0,
    b" aba": -4.0,
}
SCORES["é".encode()] = -3.5
PIECES = list({bytes([byte]): 0 for byte in range(256)} | SCORES)
WORDS = ["a", "abab", "bababa", "aébz", "梦", "abbabaabzbaabéé"]


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


def reference_baseline(texts: list[tuple], train_texts: list[str | None]) -> list[dict]:
    counts = Counter(
        token for text in train_texts for token in [*whitespace_tokenize(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    rows = []
    for doc_id, text in texts:
        token_counts = [counts[token] for token in [*whitespace_tokenize(text), None]]
        score = math.fsum(math.log10((count + 0.5) / total) for count in token_counts)
        token_stats = {
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
        }
        rows.append({"doc_id": doc_id, **token_stats, "base_score": score})
    return rows


@pytest.mark.parametrize("lattice_bytes", [1, 2, 5, 1000])
def test_forward_backward_matches_sum_over_all_segmentations(
    monkeypatch, lattice_bytes
):
    monkeypatch.setattr(lattice, "LATTICE_BYTES", lattice_bytes)
    model = PieceModel.from_scores(SCORES)
    counts = np.arange(1, len(WORDS) + 1)
    piece_probs = np.exp(model.log_probs)
    assert piece_probs.sum() == pytest.approx(1)
    word_probs = []
    piece_counts = np.zeros(len(piece_probs))
    for word, count in zip(WORDS, counts):
        paths = [
            (path, piece_probs[path].prod())
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        word_probs.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(piece_counts, path, count * prob / word_probs[-1])
    np.testing.assert_allclose(
        model.word_log_probs(pa.array(WORDS)), np.log(word_probs)
    )
    np.testing.assert_allclose(
        model.expected_counts(pa.array(WORDS), counts), piece_counts
    )


def test_log_prob_is_additive_for_word_spanning_many_lattices():
    words = pa.array(["a", "a" + "zbabé", "a" + "zbabé" * 200_000])
    prefix_logp, single_logp, repeated_logp = PieceModel.from_scores(
        SCORES
    ).word_log_probs(words)
    assert repeated_logp == pytest.approx(
        prefix_logp + 200_000 * (single_logp - prefix_logp), rel=1e-9
    )


def test_memory_is_bounded_for_word_without_split_points(monkeypatch):
    def measure_peak_memory(length: int) -> int:
        tracemalloc.start()
        piece_counts = model.expected_counts(pa.array(["=" * length]), np.ones(1))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert piece_counts[ord("=")] + piece_counts[256:-1] @ np.arange(
            2, 17
        ) == pytest.approx(length)
        return peak_bytes

    monkeypatch.setattr(lattice, "LATTICE_BYTES", 500)
    model = PieceModel.from_scores({b"=" * length: -1.0 for length in range(1, 17)})
    assert measure_peak_memory(12_000) < 1.2 * measure_peak_memory(2_000)


def test_join_excludes_frequent_long_and_unknown_words(spark, small_tasks, with_conf):
    with_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    train_texts = [f"w{i} {'u' * 80}" for i in range(300)]
    texts = [f"{text} unheard" for text in train_texts]
    model = fit_corpus_model(
        documents(spark, train_texts), SCORES, LikelihoodSettings(0, 1.0, 0)
    )
    scored_df = score_likelihood(documents(spark, texts), model).drop("score")
    expected = reference_baseline(list(enumerate(texts)), train_texts)
    assert_same_rows([row.asDict() for row in scored_df.collect()], expected)
    assert max(shuffle_row_counts(scored_df, by="word")) <= 301


def test_rejects_piece_spanning_two_words():
    with pytest.raises(InputError, match="space"):
        PieceModel.from_scores({b"a b": -1.0})


def test_document_score_sums_words_and_end_token_and_improves_each_pass(spark):
    df = documents(spark, ["Abab  a\nabab"] * 50)
    models = [
        fit_corpus_model(df, SCORES, LikelihoodSettings(passes, prior_pieces=1.0))
        for passes in range(3)
    ]
    scores = [column_by_id(score_likelihood(df, model), "score")[0] for model in models]
    log_probs = PieceModel.from_scores(SCORES).word_log_probs(
        pa.array(["abab", "a", "abab"])
    )
    assert scores[0] == pytest.approx(
        log_probs.sum() / math.log(10) + math.log10(END_PRIOR)
    )
    assert scores[0] < scores[1] < scores[2] < 0


def test_query_fits_on_training_fold_and_scores_quality_text_higher(spark, corpus):
    texts = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus, "documents")
    ]
    train_texts = [text for doc_id, text in texts if not in_fold(doc_id, 5, 1)]
    rows = to_records(queries.document_likelihoods(spark, corpus))
    expected = reference_baseline(texts, train_texts)
    assert_same_rows(drop_columns(rows, "score", "held_out", "train_tokens"), expected)
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )

    quality = {
        row["doc_id"]: row["quality"] for row in read_input_rows(corpus, "labels")
    }
    per_char_scores = [[], []]
    for row in rows:
        if row["held_out"] and row["doc_id"] in quality:
            text = dict(texts)[row["doc_id"]]
            per_char_scores[quality[row["doc_id"]]].append(
                row["score"] / sum(map(str.isalpha, text))
            )
    assert np.median(per_char_scores[0]) < np.median(per_char_scores[1])


@pytest.mark.parametrize("common_words", [0, 50, 100_000])
def test_edge_case_scores_are_independent_of_broadcast_size(spark, common_words):
    edge_case_df = edge_case_documents(spark)
    texts = [row[:2] for row in EDGE_CASE_DOCUMENTS]
    model = fit_corpus_model(
        edge_case_df, SCORES, LikelihoodSettings(1, common_words=common_words)
    )
    assert len(model.common) <= common_words
    scored_df = score_likelihood(edge_case_df, model)
    assert_same_rows(
        drop_columns(scored_df, "score"),
        reference_baseline(texts, [text for _, text in texts]),
    )
    scores = check_edge_case_report(scored_df, "score")
    assert (
        -math.inf
        < scores[-6]
        < scores[4]
        == scores[5]
        < scores[1]
        == scores[2]
        == scores[3]
        < 0
    )


def test_empty_training_set_falls_back_to_vocabulary_prior(spark):
    model = fit_corpus_model(empty_documents(spark), SCORES)
    (row,) = to_records(score_likelihood(documents(spark, [""]), model))
    assert (row["n_known"], row["base_score"], row["score"]) == (
        0,
        0,
        pytest.approx(-3),
    )
    assert not score_likelihood(empty_documents(spark), model).count()
