"""Tests for the vectorised tokenisers (against plain Python) and the shared DataFrame helpers."""

from __future__ import annotations

import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scripflow.llm.frames import (
    ROW_OVERHEAD_BYTES,
    among,
    select_ids_and_texts,
    stratified_sample,
    lookup_join,
    row_key,
    slice_bounds,
    materialize_text_pass,
    iter_text_slices,
    without,
)
from scripflow.llm.key_filter import BloomFilter
from scripflow.llm.words import WordSpans, mix64
from scripflow.session import BATCH_BYTES, BATCH_SETTING, ROWS_PER_TASK_KEY
from tests.llm.support import (
    LABEL_SCHEMA,
    whitespace_tokenize,
    documents,
    shuffle_row_counts,
)
from tests.support import make_df, group_rows, to_records

TEXTS = st.lists(st.text("aAbé9İẞ梦🙂́ \0.- \t\n\x0b\x1c", max_size=40), min_size=1)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = WordSpans.between_blanks(pa.array(["skipped", *texts])[1:])
    expected_words = [word for text in texts for word in whitespace_tokenize(text)]
    assert words.counts.tolist() == [len(whitespace_tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


@given(TEXTS)
@settings(deadline=None)
def test_spans_and_prefixes_use_code_point_offsets(texts):
    words = WordSpans.alphanumeric(pa.array(texts))
    expected_words = [
        "".join(chars)
        for text in texts
        for is_word, chars in groupby(
            text, lambda c: unicodedata.category(c)[0] in "LMN"
        )
        if is_word
    ]
    for actual, expected in (
        (words, expected_words),
        (words.prefixes(2), [word[:2] for word in expected_words]),
    ):
        spans = zip(actual.owners, *actual.spans(slice(None)))
        assert [
            texts[text_index][start:end] for text_index, start, end in spans
        ] == expected


def test_slice_bounds_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * 4] * 5 + ["b" * 100, "", "c" * 9])
    assert list(slice_bounds(texts, 10)) == [(0, 2), (2, 2), (4, 1), (5, 3)]


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_text_slices_reach_target_size_regardless_of_input_batch_size(batch_rows):
    table = pa.table({"text": [f"{i:02}" for i in range(100)]})
    empty_batch = table.to_batches()[0][:0]
    slices = list(
        iter_text_slices(
            iter([empty_batch, *table.to_batches(batch_rows), empty_batch]),
            10 * ROW_OVERHEAD_BYTES,
        )
    )
    assert pa.Table.from_batches(slices) == table
    assert {len(batch) for batch in slices[:-1]} <= {9, 10}
    assert not list(iter_text_slices(iter([empty_batch])))


@pytest.mark.parametrize("own_size", [None, "1000000"])
def test_text_pass_limits_batch_size_and_restores_session_config(
    spark, with_conf, own_size
):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    with_conf(BATCH_SETTING, own_size)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    max_batch_bytes = max(
        materialize_text_pass(
            texts_df.mapInArrow(measure_batch_sizes, "bytes long")
        ).collect()
    ).bytes
    assert max_batch_bytes == pytest.approx(int(own_size or BATCH_BYTES), abs=200_000)
    assert spark.conf.get(BATCH_SETTING, None) == own_size


@pytest.mark.parametrize("match", [without, among])
def test_filtering_by_large_key_set_shuffles_only_candidate_rows(
    spark, with_conf, match
):
    with_conf(ROWS_PER_TASK_KEY, "20")
    with_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(20_000).selectExpr("nullif(id, 1) AS doc_id", "string(id) AS text")
    filtered_df = match(df, row_key(), df.filter("doc_id % 20 = 0").select(row_key()))
    expected = [n for n in range(20_000) if (n % 20 == 0) == (match is among)]
    assert sorted(int(row.text) for row in filtered_df.collect()) == expected
    assert 1_000 <= max(shuffle_row_counts(filtered_df)) < 1_200


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic input: text truncated in the middle of a multi-byte character.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61C3' AS string) AS text")
    assert select_ids_and_texts(malformed_df).toArrow()["text"].to_pylist() == [
        "a\ufffd"
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(1, 100_001, dtype=np.uint64))
    keys_df = make_df(
        spark, [(key,) for key in hashes[:500].view(np.int64).tolist()], "key long"
    )
    candidates = BloomFilter.broadcast(keys_df).value.candidates(hashes)
    assert candidates[:500].tolist() == list(range(500))
    assert len(candidates) < 530


def test_stratified_sample_is_capped_per_label_and_weighted(spark):
    labels = [(doc_id, int(doc_id < 7)) for doc_id in range(1_200)] + [
        (None, 1),
        (3, None),
        (3, 1),
    ]
    sample_df = stratified_sample(
        documents(spark, ["text"] * 1_007), make_df(spark, labels, LABEL_SCHEMA), 20
    )
    rows_by_label = group_rows(to_records(sample_df), "label")
    assert len(rows_by_label[0]) == 20 and all(
        0 <= row["draw"] < 1 for row in rows_by_label[0]
    )
    assert [sum(row["weight"] for row in rows_by_label[label]) for label in (0, 1)] == [
        1_000,
        7,
    ]


def test_lookup_join_with_hot_key_preserves_all_rows(spark, either_plan):
    skewed_df = make_df(
        spark, [(0,)] * 100 + [(key,) for key in range(1, 160)], "key long"
    )
    lookup_df = make_df(
        spark, [(key, 1 if key else 100) for key in range(150)], "key long, load long"
    )
    counts_df = (
        lookup_join(skewed_df, lookup_df, "key", "load", "left").groupBy("load").count()
    )
    assert dict(counts_df.collect()) == {100: 100, 1: 149, None: 10}
