"""Test per-source target sizes and the document sampling that meets them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scripflow.llm import queries
from scripflow.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    whitespace_tokenize,
    column_by_id,
    sorted_ids,
    empty_documents,
    edge_case_documents,
    check_edge_case_report,
    odd_survivors,
)
from tests.support import make_df, group_rows, to_records, read_input_rows

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents from four skewed sources of 60,000, 2,500, 7,500 and 5,000 words."""
    sources = ["hot"] * 24_000 + ["tiny"] * 1_000 + ["small"] * 3_000 + [None] * 2_000
    rows = [
        (doc_id, "word " * (1 + doc_id % 4), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    rows = [
        (n, "", "en", source)
        for n, source in enumerate(["b", None, "𝒜", "ｚ", "B", "b"])
    ]
    weights = dict(
        assign_cyclic_weights(
            make_df(spark, rows, DOCUMENT_SCHEMA), (1, 2, 3)
        ).collect()
    )
    assert weights == {"B": 1, "b": 2, "ｚ": 3, "𝒜": 1, None: 2}


def test_redistributes_excess_and_meets_targets_within_half_a_document(
    spark, skewed, either_plan
):
    weights = make_df(
        spark, [("hot", 3.0), ("tiny", 4.0), ("small", 3.0), (None, 1.0)], WEIGHT_SCHEMA
    )
    plan_by_source = group_rows(to_records(plan_mix(skewed, weights)), "source")
    # "tiny" hits its epoch cap immediately; "small" does so only after that excess is redistributed.
    expected = {"tiny": 7_500, "small": 22_500, "hot": 33_750, None: 11_250}
    for source, rows in plan_by_source.items():
        assert rows[0]["target"] == pytest.approx(expected[source])
        assert (
            abs(sum(row["size"] * row["epochs"] for row in rows) - expected[source])
            <= 2
        )
    assert {row["epochs"] for row in plan_by_source[None]} == {2, 3}


def test_smaller_mix_is_subset_of_larger_mix_regardless_of_partitioning(spark, skewed):
    weights = make_df(
        spark, [("hot", 1.0), ("tiny", -1.0), ("small", None)], WEIGHT_SCHEMA
    )
    small_mix_ids = sorted_ids(mix_sources(skewed, weights, MixSettings(share=0.1)))
    large_mix_ids = sorted_ids(
        mix_sources(skewed.repartition(13), weights, MixSettings(share=0.3))
    )
    assert set(small_mix_ids) < set(large_mix_ids) < set(range(24_000))


def test_threshold_sampling_matches_hash_order_and_overwrites_epoch_column(
    spark, skewed
):
    hot_df = skewed.filter("source = 'hot'").withColumn("epoch", F.lit("mine"))
    mixed_df = mix_sources(
        hot_df, make_df(spark, [("hot", 1.0)], WEIGHT_SCHEMA), MixSettings(share=0.37)
    )
    budget, expected = 0.37 * 60_000, []
    for row in hot_df.orderBy(
        F.expr("shiftrightunsigned(xxhash64(42, doc_id), 4)")
    ).collect():
        if 2 * budget < len(row.text.split()):
            break
        budget -= len(row.text.split())
        expected.append((row.doc_id, 1))
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_query_meets_every_target_within_tolerance(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(corpus, "documents")}
    mix_df = queries.source_mix(spark, corpus)
    assert column_by_id(mix_df, "size") == {
        n: len(whitespace_tokenize(text)) for n, text in texts.items()
    }
    source_groups = group_rows(to_records(mix_df), "source").values()
    assert sum(
        rows[0]["target"] - rows[0]["source_size"] for rows in source_groups
    ) == pytest.approx(0, abs=1e-6)
    for rows in source_groups:
        deviation = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert deviation <= max(row["size"] for row in rows) / 2


def test_handles_edge_case_documents_and_empty_input(spark):
    edge_case_df = edge_case_documents(spark)
    empty_df = empty_documents(spark)
    weights = assign_cyclic_weights(edge_case_df, (1, 2, 3))
    plan_df = plan_mix(edge_case_df, weights)
    assert check_edge_case_report(plan_df, "size") == {
        1: 0,
        2: 0,
        3: 0,
        4: 6,
        5: 6,
        None: 4,
        -6: 250_001,
    }
    assert check_edge_case_report(plan_df, "epochs") == {
        1: 0,
        2: 3,
        3: 0,
        4: 3,
        5: 3,
        None: 3,
        -6: 1,
    }
    assert Counter(odd_survivors(mix_sources(edge_case_df, weights))) == {
        2: 3,
        4: 6,
        5: 3,
        None: 3,
        -6: 1,
    }
    assert not mix_sources(empty_df, assign_cyclic_weights(empty_df, (1, 2, 3))).count()
