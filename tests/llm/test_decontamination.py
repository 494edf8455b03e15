"""Test that spaced seeds find every overlap found by a brute-force comparison of all alignments."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from scripflow.llm import decontamination, queries
from scripflow.llm.decontamination import (
    DecontaminationSettings,
    find_candidate_alignments,
    prepare_benchmark_items,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    column_by_id,
    documents,
    replace_words,
    empty_documents,
    edge_case_documents,
    check_edge_case_report,
    odd_survivors,
    random_words,
)
from tests.support import make_df, read_input_rows

DEFAULTS = DecontaminationSettings()


def has_overlap(words: list[str], item: list[str]) -> bool:
    window, min_matches = DEFAULTS.demand(len(item))
    for shift in range(-len(item), len(words)):
        matches = [
            0 <= pos < len(words) and words[pos] == word
            for pos, word in enumerate(item, shift)
        ]
        if any(
            sum(matches[start : start + window]) >= min_matches
            for start in range(len(item))
        ):
            return True
    return False


def test_masks_match_every_allowed_substitution_pattern():
    seed_pattern = re.compile(
        "|".join(mask.replace("0", ".") for mask in DEFAULTS.masks)
    )
    for window, min_matches in map(DEFAULTS.demand, range(6, 18)):
        for substituted in combinations(range(window), window - min_matches):
            assert seed_pattern.search(
                "".join("0" if pos in substituted else "1" for pos in range(window))
            )


def test_default_and_spare_masks_cover_every_matching_word():
    seeds = [
        {pos for pos, bit in enumerate(mask, start) if bit == "1"}
        for mask in DEFAULTS.masks + DEFAULTS.spare_masks
        for start in range(16)
    ]
    for matched_positions in map(set, combinations(range(16), 13)):
        assert (
            set().union(*filter(matched_positions.issuperset, seeds))
            == matched_positions
        )


@pytest.mark.parametrize("stem_words", [6, 12, 25])
def test_common_prefix_does_not_cause_quadratic_candidate_pairs(spark, stem_words):
    prefix, size = random_words(1, stem_words), 1_500
    items = [" ".join(prefix + random_words(-n, 12, 10**6)) for n in range(2, size + 2)]
    texts = [" ".join(prefix + random_words(10**6 + n, 30, 10**6)) for n in range(size)]
    benchmark = prepare_benchmark_items(
        make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    pair_count = find_candidate_alignments(
        documents(spark, texts + items[::100]), benchmark
    ).count()
    assert size // 100 <= pair_count < (size if stem_words > 12 else 0) + size // 20


def test_overlaps_match_brute_force_when_items_share_passages(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHELF_WORDS", 100)
    rng = random.Random(2)
    passages = [
        random_words(1, 9, 30),
        random_words(2, 12, 30),
        random_words(3, 15, 30),
    ]
    items = [
        random_words(n, n % 3, 4) + passages[n // 3 % 3] + random_words(-n, n % 8, 4)
        for n in range(10, 55)
    ]
    texts = []
    for doc_id in range(150):
        words = rng.choice(items) + random_words(doc_id, 3, 4)
        texts.append(
            replace_words(words, rng.sample(range(len(words)), doc_id % 7), doc_id)
        )
    benchmark = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    settings = DecontaminationSettings(max_sharers=2)
    overlaps = column_by_id(
        find_benchmark_overlaps(documents(spark, texts), benchmark, settings),
        "overlaps",
    )
    expected = [
        {n for n, item in enumerate(items) if has_overlap(t.split(), item)}
        for t in texts
    ]
    assert 50 < sum(map(bool, expected)) < 140
    for doc_id, expected_item_ids in enumerate(expected):
        assert {hit["item_id"] for hit in overlaps[doc_id]} == expected_item_ids


def test_shared_passage_is_reported_for_every_item_containing_it(spark):
    passage = random_words(1, 20)
    items = [
        " ".join(random_words(n, n % 4, 10**6) + passage + random_words(-n, 9, 10**6))
        for n in range(2, 42)
    ]
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    df = documents(spark, [" ".join(passage), " ".join(passage[:12]), items[7]])
    overlaps = column_by_id(find_benchmark_overlaps(df, benchmark), "overlaps")
    all_item_ids = list(range(len(items)))
    assert [[hit["item_id"] for hit in overlaps[n]] for n in range(3)] == [
        all_item_ids,
        [],
        all_item_ids,
    ]


def test_handles_cjk_text_and_short_items(spark):
    question = "小明有七个苹果，吃了三个，还剩下几个苹果？"
    items = [question, "Who wrote the first dictionary?", "Capital of Peru?", "東京"]
    texts = [
        question,
        f"第1题：{question.replace('明', '红')}答：4",
        "小明有七个梨，他很高兴。",
    ]
    texts += [
        "So who wrote the first dictionary",
        "capital of PERU",
        "Lima, capital of Peru",
    ]
    texts += ["東京。"]
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    overlaps = column_by_id(
        find_benchmark_overlaps(documents(spark, texts), benchmark), "overlaps"
    )
    assert [
        [tuple(hit.values()) for hit in overlaps[n]] for n in range(len(texts))
    ] == [
        *([(0, 0, 20, 18)], [(0, 4, 24, 17)], []),
        *([(1, 3, 33, 5)], [(2, 0, 15, 3)], [], [(3, 0, 2, 2)]),
    ]


def test_overlaps_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    items = [
        random_words(seed, length, 40)
        for seed, length in enumerate([6, 9, 14, 16, 25, 40])
    ]
    texts = []
    for doc_id in range(240):
        item = items[rng.randrange(6) if doc_id % 3 else 4]
        quote = replace_words(
            item, rng.sample(range(len(item)), doc_id % len(item) // 2), doc_id
        )
        padding = random_words(1_000 + doc_id, doc_id % 9, 40)
        texts.append(
            " ".join([*padding, *quote.split()[doc_id % 4 // 3 :], *padding[:2]])
        )
    benchmark = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    overlaps = column_by_id(
        find_benchmark_overlaps(documents(spark, texts), benchmark), "overlaps"
    )
    expected = [
        {n for n, item in enumerate(items) if has_overlap(t.split(), item)}
        for t in texts
    ]
    assert 40 < sum(map(bool, expected)) < 200
    assert [
        {hit["item_id"] for hit in overlaps[n]} for n in range(len(texts))
    ] == expected


def test_locates_overlap_regardless_of_case_and_punctuation(spark):
    item = "wie viele Äpfel bleiben übrig wenn man drei von sieben isst"
    quote = "WIE viele ÄPFEL bleiben übrig,\nwenn man vier von sieben isst"
    benchmark = make_df(
        spark, [(9, item), (8, item), (7, "too short to count")], BENCHMARK_SCHEMA
    )
    df = documents(spark, [f"🙂 „{quote}?“ Too short to count."])
    (overlap,) = column_by_id(find_benchmark_overlaps(df, benchmark), "overlaps")[0]
    assert overlap == {
        "item_id": 8,
        "start": 3,
        "end": 3 + len(quote),
        "matched_words": 10,
    }


def test_query_flags_only_contaminated_documents(spark, corpus):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_input_rows(corpus, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_input_rows(corpus, "documents")
    }
    flags = column_by_id(queries.benchmark_contamination(spark, corpus), "contaminated")
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {doc_id for doc_id in texts if flags[doc_id]}
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(has_overlap(texts[n].split(), i.split()) for i in items)
        for n in flagged_ids - exact_match_ids
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (None, "one two three four five six"),
        (1, None),
        (2, ""),
        (3, suffix),
        (3, suffix),
    ]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    edge_case_df = edge_case_documents(spark)
    overlaps = check_edge_case_report(
        find_benchmark_overlaps(edge_case_df, benchmark), "overlaps"
    )
    assert {
        n: [hit["item_id"] for hit in hits] for n, hits in overlaps.items() if hits
    } == {
        4: [None],
        5: [None],
        -6: [3],
    }
    assert odd_survivors(drop_contaminated(edge_case_df, benchmark)) == [1, 2, 3, None]
    assert (
        drop_contaminated(edge_case_df, make_df(spark, [], BENCHMARK_SCHEMA)).count()
        == 8
    )
    assert not drop_contaminated(empty_documents(spark), benchmark).count()
