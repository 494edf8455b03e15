"""Tests for the quality and language classifiers: components, held-out accuracy and edge cases."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from scripflow.llm import queries
from scripflow.llm.boosting import BoostingSettings, fit_forest
from scripflow.llm.language import LanguageModel, fit_language_model, identify_languages
from scripflow.llm.linear import fit_svm
from scripflow.llm.quality import (
    FEATURE_NAMES,
    compute_document_features,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    column_by_id,
    documents,
    f1_score,
    in_fold,
    empty_documents,
    edge_case_documents,
    check_edge_case_report,
    random_words,
)
from tests.support import make_df, to_records, read_input_rows


def test_document_features_match_hand_computed_values():
    features = compute_document_features(
        pa.array(["", "Buy it now!\nBuy it now!\nOffer #1"])
    )
    assert set(features) == set(FEATURE_NAMES) and not any(
        values[0] for values in features.values()
    )
    expected = {
        "words": 8,
        "upper_case": 3 / 32,
        "symbols": 1 / 32,
        "word_length": 22 / 8,
        "repeated_words": 3 / 8,
        "commonest_word": 2 / 8,
        "repeated_phrases": 1 / 6,
        "finished_lines": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_forest_learns_xor_and_matches_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(3_000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.2)).astype(int)
    forest = fit_forest(samples[500:], labels[500:], np.ones(2_500), BoostingSettings())
    assert ((forest.predict(samples[:500]) > 0.5) == labels[:500]).mean() > 0.97

    for sample, predicted in zip(samples, forest.predict(samples[:20])):
        logit = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            logit += leaves[node - len(features)]
        assert predicted == pytest.approx(1 / (1 + np.exp(-logit)))


def test_split_maximises_gain_over_all_features_and_thresholds():
    rng = np.random.default_rng(2)
    samples = rng.integers(9, size=(300, 5)).astype(float)
    weights = rng.uniform(1, 3, 300)
    labels = (samples[:, 3] + rng.normal(0, 3, 300) > 5).astype(int)
    forest = fit_forest(samples, labels, weights, BoostingSettings(trees=6, depth=1))
    logits = np.full(300, forest.prior)
    for (feature,), (threshold,), leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probs = 1 / (1 + np.exp(-logits))
        residuals, hessians = weights * (labels - probs), weights * probs * (1 - probs)
        gains = {}
        for column, split_value in product(range(5), np.arange(8) + 0.5):
            masks = samples[:, column] <= split_value, samples[:, column] > split_value
            gains[column, split_value] = sum(
                residuals[m].sum() ** 2 / (hessians[m].sum() + 1) for m in masks
            )
        assert (feature, threshold) == max(gains, key=gains.get)
        logits += leaves[(samples[:, feature] > threshold).astype(int)]


def test_detects_low_quality_documents_in_held_out_fold(spark, large_corpus):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(large_corpus, "labels")
    }
    rows = to_records(queries.quality_scores(spark, large_corpus))
    assert all(row["held_out"] == in_fold(row["doc_id"], 5, 0) for row in rows)
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        f1_score(
            [(1 - labels[row["doc_id"]], 1 - row["predicted"]) for row in held_out]
        )
        > 0.98
    )


def test_quality_scoring_handles_edge_cases(spark):
    labels_df = make_df(
        spark, [(1, 0), (2, 0), (4, 1), (-6, 1), (5, None), (None, 0)], LABEL_SCHEMA
    )
    forest = fit_quality_model(edge_case_documents(spark), labels_df)
    scores = check_edge_case_report(
        score_quality(edge_case_documents(spark), forest), "score"
    )
    assert 0 < scores[1] == scores[2] < 0.3 < scores[4] < 1
    untrained_model = fit_quality_model(empty_documents(spark), labels_df)
    assert set(
        column_by_id(
            score_quality(edge_case_documents(spark), untrained_model), "score"
        ).values()
    ) == {0.5}
    assert not score_quality(empty_documents(spark), forest).count()


def test_svm_matches_analytical_optimum():
    # The loss w / 2 * w + 2 * 10 * (1 - w) ** 2 is minimised at 40 / 41; x = 5 is outside the margin.
    weights = fit_svm(
        np.array([[1.0], [-1.0], [5.0]]), np.array([1.0, -1.0, 1.0]), cost=10
    )
    assert weights == pytest.approx([40 / 41])


def test_svm_matches_reference_gradient_descent():
    rng = np.random.default_rng(3)
    samples = rng.normal(size=(80, 6))
    labels = np.sign(samples[:, 0] + rng.normal(size=80))
    expected_weights = np.zeros(6)
    for _ in range(5_000):
        hinge_loss = np.maximum(1 - labels * (samples @ expected_weights), 0)
        expected_weights -= 0.002 * (
            expected_weights - 2 * (hinge_loss * labels) @ samples
        )
    np.testing.assert_allclose(
        fit_svm(samples, labels, cost=1), expected_weights, atol=0.01
    )


def test_clusters_200_unlisted_languages_into_families(spark):
    # Synthetic languages: each shares ten words with the other seven in its family and has one unique word.
    family_ids = random.Random(1).sample(list(range(25)) * 8, 200)

    def make_text(doc_id: int) -> str:
        shared_words = random.Random(doc_id).sample(
            random_words(family_ids[doc_id % 200], 10, 10**9), 7
        )
        return " ".join(
            [*shared_words, *random_words(100 + doc_id % 200, 1, 10**9) * 2]
        )

    rows = [
        (doc_id, make_text(doc_id), f"l{doc_id % 200:03}_Latn")
        for doc_id in range(1_200)
    ]
    model = fit_language_model(make_df(spark, rows[200:], DOCUMENT_SCHEMA))
    assert len(model.families) == 25 and len(model.duels) == 300 + 25 * 28
    assert all(
        len({family_ids[int(label[1:4])] for label in family}) == 1
        for family in model.families
    )
    predictions = column_by_id(
        identify_languages(make_df(spark, rows[:200], DOCUMENT_SCHEMA), model),
        "language",
    )
    assert (
        np.mean([predictions[doc_id] == label for doc_id, _, label in rows[:200]])
        > 0.98
    )


def test_ties_resolve_to_first_family_and_language():
    class_pairs = [(("a", "c"), ("b",)), (("a",), ("c",))]
    model = LanguageModel(class_pairs[0], dict.fromkeys(class_pairs, np.zeros(4097)))
    predictions = model.predict(pa.array(["any text"]))
    assert (predictions["language"][0], predictions["score"][0]) == ("a", 0.25)


def test_distinguishes_related_languages_within_a_family(spark):
    # Synthetic languages: related languages share a vocabulary and differ by one word.
    marker_words = {
        "da": "hvad",
        "nb": "hva",
        "sv": "vad",
        "ru": "что это такое",
        "x-elvish": "mana",
    }
    rows = [
        (
            doc_id,
            " ".join([*random_words(doc_id, 6 * (lang != "ru"), 50), marker]),
            lang,
        )
        for doc_id, (lang, marker) in enumerate([*marker_words.items()] * 60)
    ]
    model = fit_language_model(make_df(spark, rows[50:], DOCUMENT_SCHEMA))
    assert model.families == (("da", "nb", "sv"), ("ru",), ("x-elvish",))
    assert len(model.duels) == 3 + 3
    predictions = column_by_id(
        identify_languages(make_df(spark, rows[:50], DOCUMENT_SCHEMA), model),
        "language",
    )
    assert predictions == {doc_id: lang for doc_id, _, lang in rows[:50]}


def test_language_identification_is_accurate_on_held_out_fold(spark, corpus):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(corpus, "documents")
    }
    rows = to_records(queries.languages(spark, corpus))
    assert all(row["held_out"] == in_fold(row["doc_id"], 4, 2) for row in rows)
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.99
    )


def test_language_identification_handles_edge_cases(spark):
    model = fit_language_model(edge_case_documents(spark))
    predictions = check_edge_case_report(
        identify_languages(edge_case_documents(spark), model), "language"
    )
    assert predictions == {
        1: "und",
        2: "und",
        3: "und",
        4: "en",
        5: "en",
        None: "en",
        -6: "en",
    }
    assert (
        to_records(identify_languages(documents(spark, ["12 + 🙂"]), model))[0]["score"]
        == 0
    )
    untrained_predictions_df = identify_languages(
        edge_case_documents(spark), fit_language_model(empty_documents(spark))
    )
    assert set(column_by_id(untrained_predictions_df, "language").values()) == {"und"}
    assert not identify_languages(empty_documents(spark), model).count()
