"""Exact BM25 search over posting lists that are split into blocks of similar documents.

The index is a table with one row per document segment, so a frequent term's posting list is spread
across all tasks and postings are never shuffled. Only document frequencies and each task's top-k
hits are shuffled. A task keeps a running top-k across its segments, and prunes a block only if the
upper bound from the block summary is below the k-th best score. The ranking is therefore identical
to exhaustive scoring.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are
compared by 64-bit hash. Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scripflow.llm.frames import (
    broadcast_model,
    select_ids_and_texts,
    map_slices,
    materialize_text_pass,
    clean_text,
)
from scripflow.llm.key_filter import BloomFilter
from scripflow.llm.posting_blocks import (
    MAX_IMPACT,
    Columns,
    Segment,
    build_posting_blocks,
    build_term_vectors,
)
from scripflow.llm.words import WordSpans, concat_text_bytes, to_list_array
from scripflow.operators.ranking import top_n_per_group
from scripflow.session import broadcast_if_small, materialize
from scripflow.sources.tables import Table

IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
MATRIX_SCHEMA = "doc_ids array<long>, terms array<long>, holders array<int>, sizes array<int>, codes array<int>"
VECTORS_SCHEMA = f"{MATRIX_SCHEMA}, counts array<int>, lengths array<long>"
SEGMENTS_SCHEMA = (
    f"{MATRIX_SCHEMA}, impacts array<int>, blocks array<int>, block_sizes array<int>, members array<int>,"
    " summaries binary"
)


@dataclass(frozen=True)
class SearchSettings:
    """BM25 parameters (k1 in tenths, b in percent) and tuning options that only affect performance.

    Each segment covers about `segment_bytes` of text. The posting lists of its `blocked_terms` most
    frequent terms are split into blocks of about `block_documents` documents. Queries are broadcast
    in batches of about `batch_terms` terms.
    """

    k1_tenths: int = 8
    b_percent: int = 90
    segment_bytes: int = 4 << 20
    blocked_terms: int = 4096
    block_documents: int = 16
    batch_terms: int = 500_000


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index made up of document `segments` and per-term IDF `weights`."""

    segments: DataFrame
    weights: DataFrame

    def save(self, path: str) -> None:
        """Save the index in a single write, so readers never see new segments with stale weights."""
        combined = self.segments.unionByName(self.weights, allowMissingColumns=True)
        Table(combined.sparkSession, path).replace(combined)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SearchIndex:
        """Load the latest fully written index from `path`."""
        combined = Table(spark, path).read()
        segments = combined.where("term IS NULL").drop("term", "weight")
        return cls(
            segments, combined.where("term IS NOT NULL").select("term", "weight")
        )


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    hits: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Build an index restricted to the query terms, then run `search` over all documents."""
    return search(build_index(documents, queries, settings), queries, hits, settings)


def build_index(
    documents: DataFrame,
    vocabulary: DataFrame | None = None,
    settings: SearchSettings = SearchSettings(),
) -> SearchIndex:
    """Index every row, optionally restricted to the terms in the `text` column of `vocabulary`.

    Document lengths always include all terms. Duplicate rows are indexed as separate documents.
    Null or empty texts have no terms and are excluded from the document count.
    """
    term_filter = None
    if vocabulary is not None:
        terms = _extract_query_terms(vocabulary.withColumn("item_id", F.lit(0))).select(
            "term"
        )
        term_filter = BloomFilter.broadcast(materialize(terms))

    def vectorise(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        selected = (
            term_filter.value.candidates(words.hashes) if term_filter else slice(None)
        )
        matrix = build_term_vectors(
            words.owners[selected], words.hashes[selected].view(np.int64), len(batch)
        )
        return _pack_into_row(
            {"doc_ids": batch["doc_id"], "lengths": words.counts, **matrix}
        )

    texts = select_ids_and_texts(documents)
    vectors = materialize_text_pass(
        map_slices(texts, vectorise, VECTORS_SCHEMA, settings.segment_bytes)
    )
    lengths = vectors.select(F.explode("lengths").alias("terms"))
    num_docs, total_terms = lengths.selectExpr(
        "count_if(terms > 0)", "greatest(sum(terms), 1)"
    ).first()
    idf = F.log(F.lit(2.0 * num_docs + 2) / (2 * F.sum("holders") + 1))
    weights = (
        vectors.select(F.inline(F.arrays_zip("terms", "holders")))
        .groupBy(F.col("terms").alias("term"))
        .agg(F.floor(1000 * idf).alias("weight"))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEGMENTS_SCHEMA))

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_segment_rows(batches):
            row["impacts"] = _bm25_term_weights(row, num_docs, total_terms, settings)
            row |= build_posting_blocks(
                row, settings.block_documents, settings.blocked_terms
            )
            summaries = {"summaries": [row.pop("summaries").tobytes()]}
            yield pa.RecordBatch.from_pydict(
                _pack_into_row(row) | summaries, arrow_schema
            )

    return SearchIndex(vectors.mapInArrow(build_segments, SEGMENTS_SCHEMA), weights)


def search(
    index: SearchIndex,
    queries: DataFrame,
    hits: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top `hits` documents for each query `item_id`.

    Only positive scores are returned, so a null or empty query has no results. Ties are broken by
    `doc_id`, nulls last. Rows with the same `item_id`, including null, are merged into one query,
    and its terms are deduplicated.
    """
    weighted_queries = materialize(
        _extract_query_terms(queries)
        .join(broadcast_if_small(index.weights.where("weight > 0")), "term")
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
        .select("item_id", "terms.term", "terms.weight")
    )
    num_terms = weighted_queries.agg(F.sum(F.size("term"))).first()[0] or 1
    num_batches = -(-num_terms // settings.batch_terms)
    batch_id = F.pmod(F.xxhash64("item_id"), F.lit(num_batches))
    batch_hits = [
        _top_hits_per_partition(
            index.segments, weighted_queries.where(batch_id == i), hits
        )
        for i in range(num_batches)
    ]
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    top_hits = top_n_per_group(
        reduce(DataFrame.union, batch_hits), ["item_id"], order, hits
    )
    return top_hits.select(
        "item_id", F.col("position").alias("rank"), "doc_id", "score"
    )


class TopKHits:
    """Running top-k hits for one query, stored as (negated score, id is null, id) rows."""

    def __init__(self, hits: int):
        self.hits = hits
        self.rows = np.zeros((0, 3), np.int64)

    def threshold(self) -> int:
        """Return the minimum score a document needs to enter the top-k."""
        return -self.rows[-1, 0] if len(self.rows) >= max(self.hits, 1) else 1

    def admit(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored documents into the top-k. `ids` holds an (id is null, id) row for each."""
        if (eligible := scores >= self.threshold()).any():
            rows = np.vstack(
                [self.rows, np.column_stack([-scores[eligible], ids[eligible]])]
            )
            self.rows = rows[np.lexsort(rows.T[::-1])[: self.hits]]


def _top_hits_per_partition(
    segments: DataFrame, query_batch: DataFrame, hits: int
) -> DataFrame:
    queries_bc = broadcast_model(query_batch, query_batch.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, *columns = queries_bc.value.columns
        queries = [[cell.values.to_numpy() for cell in row] for row in zip(*columns)]
        collectors = [TopKHits(hits) for _ in queries]
        for row in _iter_segment_rows(batches):
            ids = np.column_stack(
                [row["doc_ids"].is_null(), row["doc_ids"].fill_null(0)]
            )
            segment = Segment(row)
            for (terms, weights), collector in zip(queries, collectors):
                query = segment.encode(terms, weights)
                for doc_indices in segment.candidates(query, collector.threshold):
                    collector.admit(
                        segment.scores(query, doc_indices), ids[doc_indices]
                    )
        if collectors:
            query_indices = np.repeat(
                np.arange(len(collectors)),
                [len(collector.rows) for collector in collectors],
            )
            negated_scores, is_null, ids = np.vstack(
                [collector.rows for collector in collectors]
            ).T
            hit_columns = {
                "doc_id": pa.array(ids, mask=is_null > 0),
                "score": -negated_scores,
            }
            yield pa.record_batch(
                {
                    "item_id": item_ids.combine_chunks().take(query_indices),
                    **hit_columns,
                }
            )

    top_hits = materialize_text_pass(
        segments.mapInArrow(search_partition, "item_id long, doc_id long, score long")
    )
    queries_bc.unpersist()
    return top_hits


def _tokenize(texts: pa.Array) -> WordSpans:
    data, offsets = concat_text_bytes(pc.ascii_lower(texts))
    return WordSpans.runs(data, offsets, IS_TERM_BYTE[data])


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        return {
            "item_id": batch["item_id"].take(words.owners),
            "term": words.hashes.view(np.int64),
        }

    texts = queries.select(F.col("item_id").cast("long"), clean_text())
    return map_slices(texts, tokenize_batch, "item_id long, term long").distinct()


def _bm25_term_weights(
    vectors: Columns, num_docs: int, total_terms: int, settings: SearchSettings
) -> np.ndarray:
    """Apply BM25 saturation and document length normalisation to each term frequency."""
    b = settings.b_percent
    length_norms = [
        100 - b + b * length * num_docs // total_terms
        for length in vectors["lengths"].tolist()
    ]
    scaled_tf = 1000 * vectors["counts"].astype(np.int64)
    saturation = settings.k1_tenths * np.repeat(length_norms, vectors["sizes"])
    return MAX_IMPACT * scaled_tf // (scaled_tf + saturation)


def _pack_into_row(columns: Columns) -> dict:
    return {
        name: to_list_array(np.array([len(values)]), values)
        for name, values in columns.items()
    }


def _iter_segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict of NumPy arrays. `doc_ids` stays in Arrow as it may contain nulls."""

    def to_array(name: str, cell: pa.Scalar) -> np.ndarray | pa.Array:
        if name == "summaries":
            return np.frombuffer(cell.as_buffer(), np.uint8)
        return cell.values if name == "doc_ids" else cell.values.to_numpy()

    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: to_array(name, batch[name][row]) for name in batch.schema.names
            }
