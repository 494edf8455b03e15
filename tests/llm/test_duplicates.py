"""Test exact and near-duplicate detection against all-pairs reference SQL."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from scripflow.llm import near_duplicates, queries
from scripflow.llm.components import connected_components
from scripflow.llm.definitions import EXACT_DUPLICATES_SQL, NEAR_DUPLICATES_SQL
from scripflow.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from scripflow.llm.minhash import (
    CirculantMinHash,
    hash_shingle_sets,
    cluster_similar_sets,
)
from scripflow.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    column_by_id,
    run_reference_sql,
    documents,
    replace_words,
    empty_documents,
    edge_case_documents,
    check_edge_case_report,
    odd_survivors,
    random_words,
)
from tests.support import (
    assert_same_rows,
    make_df,
    to_records,
    read_input_rows,
    drop_columns,
)


def test_queries_match_reference_sql(spark, corpus):
    rows = read_input_rows(corpus, "documents")
    assert_same_rows(
        queries.exact_duplicates(spark, corpus),
        run_reference_sql(EXACT_DUPLICATES_SQL, rows),
    )
    assert_same_rows(
        queries.near_duplicates(spark, corpus),
        run_reference_sql(NEAR_DUPLICATES_SQL, rows),
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(11, 2), (20, 3), (9, 64)])
def test_exact_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, partitions, fan_in
):
    texts = [
        f"text{' ' * (1 + n % 2)}{n % 250}" if n % 3 else "hot" for n in range(900)
    ]
    df = documents(spark, [*texts, " hot", "hot\x0b", "hot ", "Hot", None, ""])
    groups_df = find_exact_duplicate_groups(df.repartition(partitions), fan_in)
    assert_same_rows(groups_df, run_reference_sql(EXACT_DUPLICATES_SQL, to_records(df)))


def test_exact_deduplication_handles_edge_cases(spark):
    keep_ids = check_edge_case_report(
        find_exact_duplicate_groups(edge_case_documents(spark)), "keep_id"
    )
    assert keep_ids == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, None: None, -6: -6}
    assert odd_survivors(drop_exact_duplicates(edge_case_documents(spark))) == [
        -6,
        1,
        3,
        4,
        None,
    ]
    assert not drop_exact_duplicates(empty_documents(spark)).count()


def test_signatures_match_circulant_minhash_definition():
    minhash = CirculantMinHash.draw(length=20, seed=1, universe=64)
    elements = np.array([3, 17, 40, 63, 64 + 5], np.uint64)
    positions = minhash.scramble[elements % 64]
    expected = [
        np.roll(minhash.ranks[:64], -shift)[positions].min() for shift in range(20)
    ]
    assert minhash.signatures(elements, np.array([5, 0])).tolist() == [
        expected,
        [64] * 20,
    ]


def test_signatures_estimate_jaccard_similarity():
    words = random_words(1, 6_000, vocabulary=10**9)
    shingle_sets = hash_shingle_sets(
        pa.array([" ".join(words[:5_000]), " ".join(words[1_000:])]), 1
    )
    signature_a, signature_b = CirculantMinHash.draw(length=2_000, seed=2).signatures(
        *shingle_sets
    )
    assert (signature_a == signature_b).mean() == pytest.approx(4 / 6, abs=0.04)


def test_similarity_threshold_is_inclusive():
    sets = [np.arange(20), np.arange(17), np.arange(100, 120), np.arange(100, 116)]
    sizes = np.array([len(members) for members in sets])
    assert cluster_similar_sets(np.concatenate(sets), sizes, 85).tolist() == [
        0,
        0,
        2,
        3,
    ]


def test_finds_all_near_duplicates_when_candidate_groups_span_many_blocks(
    spark, either_plan
):
    rng = random.Random(3)
    base = random_words(1, 150)
    passage = random_words(2, 90)
    long_passage = random_words(3, 500)
    texts = [
        replace_words(base, rng.sample(range(150), 1 + n % 4), n) for n in range(160)
    ]
    texts += [replace_words(passage, [rng.randrange(90)], n) for n in range(60)]
    texts += [" ".join(passage + random_words(100 + n, 5 + n)) for n in range(60)]
    texts += [
        " ".join(long_passage[start : start + 200]) for start in range(0, 300, 10)
    ]
    texts += [texts[0].upper()] * 100 + ["two words", "Two  words", "words two"]
    df = documents(spark, rng.sample(texts, len(texts)))
    groups_df = find_near_duplicate_groups(
        df, NearDuplicateSettings(percent=85, block_shingles=4_000)
    )
    assert_same_rows(
        groups_df,
        drop_columns(run_reference_sql(NEAR_DUPLICATES_SQL, to_records(df)), "kept"),
    )


def test_prefix_filter_splits_templated_pages_without_missing_duplicates(
    spark, monkeypatch
):
    def record_route_counts(
        members, bridged, settings, original_fn=near_duplicates._settling_tiles
    ):
        tilings = near_duplicates._assign_comparison_tiles(
            members, settings
        ), original_fn(members, bridged, settings)
        route_counts.extend(
            tiles_df.groupBy().sum("routes").first()[0] for tiles_df in tilings
        )
        return tilings[1]

    rng = random.Random(6)
    template = random_words(7, 130)
    route_counts = []
    slot_values = [rng.choices(range(40), k=5) for _ in range(260)]
    # Each added page differs from an existing page in two slots, which is just within the threshold.
    slot_values += [
        [*values[:3], *rng.choices(range(40), k=2)] for values in slot_values[:40]
    ]
    texts = [
        " ".join(
            f"v{values[pos // 26]}" if pos % 26 == 13 else word
            for pos, word in enumerate(template)
        )
        for values in slot_values
    ]
    monkeypatch.setattr(near_duplicates, "_settling_tiles", record_route_counts)
    df = documents(spark, texts)
    settings = NearDuplicateSettings(85, block_shingles=4_000)
    expected = drop_columns(
        run_reference_sql(NEAR_DUPLICATES_SQL, to_records(df)), "kept"
    )
    assert 240 < len({row["component_id"] for row in expected}) <= 260
    assert_same_rows(find_near_duplicate_groups(df, settings), expected)
    assert route_counts[1] < route_counts[0] / 2


def test_long_path_forms_one_connected_component(spark):
    nodes = random.Random(4).sample(range(300), 300)
    edges = [*zip(nodes, nodes[1:]), (500, 400), (400, 500), (600, 600)]
    roots = dict(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | {500: 400}


def test_near_deduplication_handles_edge_cases(spark):
    groups_df = find_near_duplicate_groups(edge_case_documents(spark))
    assert check_edge_case_report(groups_df, "component_id") == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        None: None,
        -6: -6,
    }
    assert check_edge_case_report(groups_df, "n_shingles") == {
        1: 0,
        2: 0,
        3: 0,
        4: 2,
        5: 2,
        None: 1,
        -6: 249_997,
    }
    assert odd_survivors(drop_near_duplicates(edge_case_documents(spark))) == [
        -6,
        1,
        2,
        3,
        4,
        4,
        None,
    ]
    assert not drop_near_duplicates(empty_documents(spark)).count()


def test_duplicate_id_with_two_texts_merges_their_components(spark):
    words_a = random_words(5, 200)
    words_b = random_words(6, 200)
    rows = [
        (7, " ".join(words_a)),
        (7, " ".join(words_b)),
        (8, replace_words(words_a, [9], 8)),
    ]
    rows = make_df(spark, [*rows, (3, replace_words(words_b, [9], 3))], DOCUMENT_SCHEMA)
    assert column_by_id(find_near_duplicate_groups(rows), "component_id") == {
        3: 3,
        7: 3,
        8: 3,
    }
