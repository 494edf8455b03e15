"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs), one per pair of classes. Closely
related languages thus get a dedicated classifier that focuses on the features separating them.
Features are hashed words and byte trigrams. Each classifier is fitted in its own task.

Labels with no known family are clustered by their mean feature vectors, into families sized to
roughly minimize the number of classifiers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.llm.frames import (
    broadcast_model,
    select_ids_and_texts,
    stratified_sample,
    map_slices,
    materialize_text_pass,
)
from scripflow.llm.linear import fit_svm, sigmoid
from scripflow.llm.words import WordSpans
from scripflow.session import get_cpu_partition_count

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# ISO 639-1 codes by family. All other labels are assigned a family by clustering.
LANGUAGE_FAMILIES = {
    "austronesian": "id jv mg ms su tl",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne or pa sa si ur",
    "iranian": "fa ku ps tg",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FEATURE_BITS = 12
# Each training text is augmented with an excerpt of up to this many words, to cover short inputs.
EXCERPT_WORDS = 12
SVM_COST = 10.0
# Maps the SVM's target margin of 1 to a probability of 98 percent.
LOGIT_SCALE = 4.0

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and pairwise SVM weights. A positive margin favours a pair's first class."""

    families: tuple[LanguageGroup, ...]
    duels: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's `language` and `score`, the product of the confidences of both stages."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, LETTER_PATTERN)
        )
        if self.families and len(rows_with_letters):
            features = extract_text_features(texts.take(rows_with_letters))
            predicted_families, scores[rows_with_letters] = self._contest(
                self.families, features
            )
            for family_index, family in enumerate(self.families):
                in_family = predicted_families == family_index
                language_indices, confidence = self._contest(
                    _singleton_groups(family), features[in_family]
                )
                languages[rows_with_letters[in_family]] = np.array(family, object)[
                    language_indices
                ]
                scores[rows_with_letters[in_family]] *= confidence
        return {"language": languages, "score": scores}

    def _contest(
        self, classes: tuple[LanguageGroup, ...], features: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return, per row, the index of the class with the largest minimum pairwise margin, and its confidence."""
        min_margins = np.full((len(classes), len(features)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margins = features @ self.duels[classes[i], classes[j]]
            min_margins[i] = np.minimum(min_margins[i], margins)
            min_margins[j] = np.minimum(min_margins[j], -margins)
        return min_margins.argmax(axis=0), sigmoid(
            LOGIT_SCALE * min_margins.max(axis=0)
        )


def fit_language_model(
    documents: DataFrame,
    per_language: int = 1_000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Train a language classifier on at most `per_language` documents per value of `lang`.

    Rows with no language, no id or no letters are ignored. More than `max_languages` labels raise
    `InputError`, to bound the size of the broadcast model: about 17 MB for 200 and 150 MB for 1,000.
    """
    spark = documents.sparkSession
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = stratified_sample(documents, labels, per_language).filter(
        F.col("text").rlike(LETTER_PATTERN)
    )
    schema = "doc_id long, label string, draw double, features binary"
    sample = materialize_text_pass(map_slices(sample, _example_features, schema))
    distinct_labels = (
        sample.select("label").distinct().orderBy("label").take(max_languages + 1)
    )
    if len(distinct_labels) > max_languages:
        raise InputError(
            f"There are over {max_languages} values of lang; raise max_languages."
        )
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    languages_by_family = defaultdict(list)
    for (language,) in distinct_labels:
        languages_by_family[family_by_code.get(language)].append(language)
    unmapped = languages_by_family.pop(None, [])
    clusters = (
        _cluster_language_families(sample.filter(F.col("label").isin(unmapped)))
        if unmapped
        else []
    )
    groups = tuple(sorted([*map(tuple, languages_by_family.values()), *clusters]))

    class_sets = (groups, *map(_singleton_groups, groups))
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    assignments = [
        (pair_id, language, sign, 1 / len(group))
        for pair_id, pair in enumerate(class_pairs)
        for group, sign in zip(pair, (1, -1))
        for language in group
    ]
    assignments = spark.createDataFrame(
        assignments, "duel int, label string, sign int, share double"
    )
    classifiers = (
        sample.join(F.broadcast(assignments), "label")
        .filter("draw < share")
        .repartition(get_cpu_partition_count(spark), "duel")
        .groupBy("duel")
        .applyInArrow(_fit_pairwise_classifier, "duel int, weights binary")
    )
    weights = {
        class_pairs[pair_id]: np.frombuffer(blob, np.float32)
        for pair_id, blob in classifiers.collect()
    }
    default_weights = dict.fromkeys(
        class_pairs, np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    )
    return LanguageModel(groups, default_weights | weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `language` and a `score` from 0 to 1 for each document, without a shuffle.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is
    empty. Ties are broken by sort order, first by family and then by language. Null ids are passed
    through.
    """
    model_broadcast = broadcast_model(documents, model)
    schema = "doc_id long, language string, score double"
    return map_slices(
        select_ids_and_texts(documents),
        lambda batch: model_broadcast.value.predict(batch["text"]),
        schema,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return the square-root frequencies of each text's hashed words and trigrams, plus a bias term."""
    words = WordSpans.alphanumeric(texts)
    num_buckets = 1 << FEATURE_BITS
    boundaries = np.zeros(len(words.data) + 1, np.int8)
    boundaries[words.starts], boundaries[words.ends] = 1, -1
    word_bytes = np.append(
        words.data * np.cumsum(boundaries[:-1], dtype=np.int8).view(np.uint8), 0
    )
    word_bytes = word_bytes.astype(np.uint32)
    trigrams = (word_bytes[:-2] << 16 | word_bytes[1:-1] << 8 | word_bytes[2:])[
        word_bytes[1:-1] > 0
    ]
    row_offsets = words.owners * num_buckets
    flat_indices = np.repeat(row_offsets, words.ends - words.starts)
    flat_indices += trigrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    flat_indices = np.append(
        flat_indices, row_offsets + (words.hashes >> 64 - FEATURE_BITS).view(np.int64)
    )
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * num_buckets)
        .astype(np.float32)
        .reshape(-1, num_buckets)
    )
    features = np.full((len(texts), num_buckets + 1), 0.1, np.float32)
    np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1),
        out=features[:, :num_buckets],
    )
    return features


def _cluster_language_families(sample: DataFrame) -> list[LanguageGroup]:
    """Group labels into families by average-linkage agglomerative clustering, with a cap on family size."""
    means = sample.groupBy("label").applyInArrow(
        _mean_features, "label string, mean binary"
    )
    labels, serialized_means = zip(*sorted(means.collect()))
    means = np.array([np.frombuffer(mean, np.float32) for mean in serialized_means])
    families = [(label,) for label in labels]
    max_size = math.ceil(math.cbrt(2 * len(labels))) + 1
    similarity = means @ means.T
    sizes = np.ones(len(labels))
    np.fill_diagonal(similarity, -np.inf)
    while True:
        merge_scores = np.where(
            np.add.outer(sizes, sizes) <= max_size, similarity, -np.inf
        )
        i, j = pair = list(np.unravel_index(merge_scores.argmax(), merge_scores.shape))
        if np.isinf(merge_scores[i, j]):
            return [tuple(sorted(family)) for family in families if family]
        similarity[i] = similarity[:, i] = np.average(
            similarity[pair], axis=0, weights=sizes[pair]
        )
        families[i], families[j] = families[i] + families[j], ()
        sizes[pair] = len(families[i]), np.inf


def _mean_features(examples: pa.Table) -> pa.Table:
    total = _feature_rows(examples.sort_by("doc_id"))[::2].sum(axis=0)
    mean = (total / np.linalg.norm(total)).tobytes()
    return pa.table({"label": examples["label"][:1], "mean": [mean]})


def _feature_rows(examples: pa.Table) -> np.ndarray:
    """Return a feature matrix with two rows per example: its full text, then its excerpt."""
    rows = [
        np.frombuffer(blob.as_buffer(), np.float32) for blob in examples["features"]
    ]
    return np.array(rows).reshape(2 * len(rows), -1)


def _singleton_groups(family: LanguageGroup) -> tuple[LanguageGroup, ...]:
    return tuple((language,) for language in family)


def _example_features(part: pa.RecordBatch) -> dict:
    """Serialize the features of each text and its excerpt. Their size is independent of text length."""
    excerpts = map(_excerpt, part["text"].to_pylist(), part["doc_id"].to_pylist())
    features = np.hstack(
        [
            extract_text_features(part["text"]),
            extract_text_features(pa.array(excerpts, pa.string())),
        ]
    )
    return {"features": [row.tobytes() for row in features]}


def _excerpt(text: str, doc_id: int) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :][: 1 + doc_id % EXCERPT_WORDS])


def _fit_pairwise_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by("doc_id")
    signs = np.repeat(examples["sign"].to_numpy(), 2).astype(np.float32)
    weights = fit_svm(_feature_rows(examples), signs, SVM_COST)
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})
