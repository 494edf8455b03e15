"""Test that pruning blocks by their summaries gives the same ranking as scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from scripflow.llm import definitions, queries
from scripflow.llm.posting_blocks import (
    Segment,
    build_posting_blocks,
    build_term_vectors,
)
from scripflow.llm.search import (
    SearchIndex,
    SearchSettings,
    build_index,
    rank_documents,
    search,
)
from tests.llm.support import (
    ASCII_LOWER,
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    empty_documents,
    edge_case_documents,
    random_words,
)
from tests.support import assert_same_rows, make_df

TEXTS = [
    " ".join(random_words(n % 330, 1 + n % 55, 12) + random_words(n % 330, n % 11, 400))
    for n in range(700)
]
CORPUS = [(1_000 - i, text) for i, text in enumerate(TEXTS)]
ITEMS = [
    (n, " ".join(random_words(900 + n, 1 + n % 9, 12 + 20 * n))) for n in range(25)
]


def terms(text: str | None) -> list[str]:
    lowered = (text or "").translate(ASCII_LOWER)
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_search(
    rows: list[tuple], items: list[tuple], top_k: int = 10
) -> list[dict]:
    doc_terms = [(row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    results = []

    def bm25_score(query_terms: set[str], term_freqs: Counter) -> int:
        length_norm = 10 + 90 * term_freqs.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    for query_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in terms(text)
        }
        scores = [
            (doc_id, bm25_score(query_terms, term_freqs))
            for doc_id, term_freqs in doc_terms
        ]
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        results += [
            {"item_id": query_id, "rank": rank, "doc_id": doc_id, "score": score}
            for rank, (doc_id, score) in enumerate(scores[:top_k], 1)
            if score > 0
        ]
    return results


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(segment_bytes=30_000, block_documents=2),
        SearchSettings(
            segment_bytes=50_000, block_documents=4, blocked_terms=9, batch_terms=40
        ),
    ],
)
def test_ranking_matches_brute_force_regardless_of_block_and_batch_size(
    spark, settings
):
    documents_df = make_df(spark, CORPUS, DOCUMENT_SCHEMA)
    items_df = make_df(spark, ITEMS, BENCHMARK_SCHEMA)
    assert_same_rows(
        rank_documents(documents_df, items_df, 3, settings),
        brute_force_search(CORPUS, ITEMS, 3),
    )


def test_full_index_is_searchable_after_parquet_round_trip(spark, tmp_path):
    index = build_index(make_df(spark, CORPUS, DOCUMENT_SCHEMA))
    for name, table in vars(index).items():
        table.write.parquet(f"{tmp_path}/{name}")
    loaded_index = SearchIndex(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in vars(index))
    )
    assert_same_rows(
        search(loaded_index, make_df(spark, ITEMS, BENCHMARK_SCHEMA)),
        brute_force_search(CORPUS, ITEMS),
    )


def test_blocks_cluster_by_topic_so_summaries_prune_other_topics():
    topics = np.random.default_rng(1).integers(8, size=800)
    # Every document contains terms 0 and 1, but only topic 0 has high impact scores for both.
    hashes = np.array(
        [[0, 1, *range(10 * topic + 2, 10 * topic + 12)] for topic in topics]
    )
    vectors = dict(
        build_term_vectors(np.repeat(np.arange(800), 12), hashes.ravel(), 800)
    )
    posting_topics = np.repeat(topics, 12)
    posting_terms = vectors["terms"][vectors["codes"]]
    vectors["impacts"] = np.where(
        (posting_topics > 0) & (posting_terms == posting_topics % 2), 100_000, 900_000
    )
    segment = Segment(vectors | build_posting_blocks(vectors, 16, 4096))
    query = segment.encode(np.array([0, 1]), np.array([1, 1]))
    candidate_docs = np.concatenate(list(segment.candidates(query, lambda: 1_800_000)))
    assert sorted(candidate_docs) == np.flatnonzero(topics == 0).tolist()


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
        expected = conn.sql(definitions.BENCHMARK_SEARCH_SQL).df().to_dict("records")
    assert_same_rows(queries.benchmark_search(spark, corpus), expected)


def test_handles_edge_case_documents_and_queries(spark):
    items = [
        (None, "SIX,six;one"),
        (1, None),
        (2, "?!"),
        (3, "🙂 İHN"),
        (3, "two"),
        (3, "two"),
    ]
    items += [(4, "unheard"), (5, LONG_TEXT)]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    edge_case_df = edge_case_documents(spark)
    assert_same_rows(
        rank_documents(edge_case_df, benchmark),
        brute_force_search(EDGE_CASE_DOCUMENTS, items),
    )
    assert not rank_documents(
        edge_case_df, make_df(spark, [], BENCHMARK_SCHEMA)
    ).count()
    assert not rank_documents(empty_documents(spark), benchmark).count()
