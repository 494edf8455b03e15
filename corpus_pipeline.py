"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory with the `documents`,
`labels` and `benchmark` tables. Every stage except the last returns a subset of the rows in `docs`
with the same schema. Rows with null or empty values are not dropped for that reason, except as
duplicates, and empty input produces empty output. Texts are never truncated. Extra columns pass
through unchanged regardless of name, except that the last stage overwrites `epoch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripflow.llm.decontamination import drop_contaminated
from scripflow.llm.exact_duplicates import drop_exact_duplicates
from scripflow.llm.mixing import assign_cyclic_weights, mix_sources
from scripflow.llm.near_duplicates import drop_near_duplicates
from scripflow.llm.queries import (
    DECISION_THRESHOLD,
    WEIGHT_CYCLE,
    read,
    train_toxicity_model,
)
from scripflow.llm.toxicity import drop_toxic
from scripflow.session import BATCH_BYTES, BATCH_SETTING, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`.

    The filter is evaluated lazily by the caller's action, so if the session does not configure the
    size of batches sent to Python workers, it is set to the `build_session` default.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, None) or BATCH_BYTES)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), DECISION_THRESHOLD)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the lowest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, adding or replacing a 1-based `epoch`."""
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read(spark, scratch_dir, name)
    return docs
