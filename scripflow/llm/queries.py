"""Named queries that run each corpus operator on a data folder. Each takes (spark, folder).

Queries that train a model hold out one fold of the documents, selected by a checksum of their ids,
and flag those documents in the output so that the model can be evaluated.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scripflow.errors import InputError
from scripflow.llm.chat_format import format_chats
from scripflow.llm.chat_layouts import normalise_turns
from scripflow.llm.decontamination import find_benchmark_overlaps
from scripflow.llm.exact_duplicates import find_exact_duplicate_groups
from scripflow.llm.identifiers import IDENTIFIER_KINDS
from scripflow.llm.language import fit_language_model, identify_languages
from scripflow.llm.lattice import read_piece_scores
from scripflow.llm.likelihood import fit_corpus_model, score_likelihood
from scripflow.llm.main_text import extract_main_text
from scripflow.llm.manifest import build_manifest
from scripflow.llm.mixing import assign_cyclic_weights, plan_mix
from scripflow.llm.near_duplicates import (
    NearDuplicateSettings,
    find_near_duplicate_groups,
)
from scripflow.llm.quality import fit_quality_model, score_quality
from scripflow.llm.sanitisation import find_personal_data
from scripflow.llm.search import rank_documents
from scripflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3
# Each pair is (number of folds, index of the held-out fold).
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)
LIKELIHOOD_FOLD = (5, 1)
WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_DIR = "TOKENIZER_DIR"
PIECE_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labeled training documents."""
    labels = _load_training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    return fit_toxicity(read(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    scores = score_toxicity(
        read(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    return _format_predictions(scores, TOXICITY_FOLD)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII identifier counts, a digest of their spans, and all spans to redact."""
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a shingle Jaccard similarity threshold of 85%."""
    documents = read(spark, folder, "documents")
    groups = find_near_duplicate_groups(documents, NearDuplicateSettings(percent=85))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matching items and spans."""
    overlaps = find_benchmark_overlaps(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    spans = F.transform(
        "overlaps", lambda o: F.concat_ws(":", o["item_id"], o["start"], o["end"])
    )
    return overlaps.select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.coalesce(F.array_max("overlaps.matched_words"), F.lit(0)).alias(
            "matched_words"
        ),
        F.array_join(spans, ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be high quality."""
    documents = read(spark, folder, "documents")
    forest = fit_quality_model(
        documents, _load_training_labels(spark, folder, "quality", QUALITY_FOLD)
    )
    return _format_predictions(score_quality(documents, forest), QUALITY_FOLD)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document."""
    documents = read(spark, folder, "documents")
    model = fit_language_model(documents.filter(~_is_held_out(LANGUAGE_FOLD)))
    return identify_languages(documents, model).select(
        "doc_id",
        _is_held_out(LANGUAGE_FOLD),
        F.col("language").alias("lang_pred"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    documents = read(spark, folder, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, WEIGHT_CYCLE))
    sampled_words = (F.col("size") * F.col("epochs")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "epochs"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace."""
    return find_exact_duplicate_groups(read(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page as a single line."""
    articles = extract_main_text(read(spark, folder, "pages"))
    single_line_text = F.replace("text", F.lit("\n"), F.lit(" "))
    return articles.withColumns(
        {"text": single_line_text, "n_chars": F.length("text").cast("long")}
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability using the vocabulary in `$TOKENIZER_DIR`."""
    if TOKENIZER_DIR not in os.environ:
        raise InputError(f"Set {TOKENIZER_DIR} to the folder that holds {PIECE_FILE}.")
    piece_scores = read_piece_scores(str(Path(os.environ[TOKENIZER_DIR], PIECE_FILE)))
    documents = read(spark, folder, "documents")
    model = fit_corpus_model(
        documents.filter(~_is_held_out(LIKELIHOOD_FOLD)), piece_scores
    )
    return score_likelihood(documents, model).select(
        "doc_id",
        _is_held_out(LIKELIHOOD_FOLD),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Merkle root of the documents and an inclusion proof for each one."""
    return build_manifest(read(spark, folder, "documents"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant turns."""
    return format_chats(normalise_turns(read(spark, folder, "conversations")))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    num_folds, held_out_index = fold
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(held_out_index)
        .alias("held_out")
    )


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read(spark, folder, "labels").filter(~_is_held_out(fold))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _format_predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select("doc_id", _is_held_out(fold), "score", predicted, *extra_cols)
