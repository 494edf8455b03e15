"""A search index segment: a few thousand documents and their blocked posting lists.

Each posting list is clustered into blocks of similar documents. A block's summary is the
element-wise maximum of its document vectors (Bruch et al., 2024). No relevant coordinate is pruned
here, and values are rounded up, so a summary always gives a valid upper bound on the score.

Term codes are assigned in descending order of document frequency. A document is retrieved through
the posting list of its rarest query term, so a block's summary only needs coordinates up to its own
term's code. This keeps the summaries of long posting lists short and their bounds tight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from scripflow.llm.words import expand_runs, mix64, counts_to_offsets, find_run_starts

# An impact is a saturated term frequency in millionths. Summaries quantize it to one byte.
MAX_IMPACT = 1_000_000
SUMMARY_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
# Documents are compared after signed feature hashing of their vectors into this many dimensions.
PROJECTION_DIMS = 128
UNBOUNDED = np.iinfo(np.int64).max
INITIAL_BATCH_BLOCKS = 8

Columns = Mapping[str, np.ndarray]


def build_term_vectors(
    doc_indices: np.ndarray, term_hashes: np.ndarray, num_docs: int
) -> Columns:
    """Build a sparse document-term matrix from each occurrence's document index and term hash.

    `terms` (hashes) and `holders` (document frequencies) are indexed by term code. `codes` and
    `counts` (term frequencies) are stored in document order, with `sizes` entries per document.
    """
    term_indices, terms = pd.factorize(term_hashes)
    pair_keys, term_freqs = np.unique(
        doc_indices * len(terms) + term_indices, return_counts=True
    )
    doc_indices, term_indices = np.divmod(pair_keys, max(len(terms), 1))
    doc_freqs = np.bincount(term_indices)
    term_order = np.argsort(-doc_freqs, kind="stable")
    return {
        "terms": terms[term_order],
        "holders": doc_freqs[term_order],
        "sizes": np.bincount(doc_indices, minlength=num_docs),
        "codes": np.argsort(term_order)[term_indices],
        "counts": term_freqs,
    }


def build_posting_blocks(
    vectors: Columns, docs_per_block: int, max_blocked_terms: int
) -> Columns:
    """Cluster posting lists into blocks, given `build_term_vectors` output with `impacts` added.

    Returns the number of `blocks` per term, and their `block_sizes`, `members` and `summaries`.
    Terms beyond the `max_blocked_terms` most frequent have short posting lists, so each is stored
    as a single block without a summary.
    """
    codes = vectors["codes"]
    doc_freqs = vectors["holders"]
    sizes = vectors["sizes"]
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    num_blocked = min(len(doc_freqs), max_blocked_terms)
    quantized = np.zeros((len(sizes), num_blocked), np.uint8)
    is_blocked = codes < num_blocked
    quantized[doc_indices[is_blocked], codes[is_blocked]] = -(
        -vectors["impacts"][is_blocked] // SUMMARY_QUANTIZATION_STEP
    )
    projections = _project_vectors(vectors, doc_indices)
    postings = doc_indices[np.argsort(codes, kind="stable")]
    offsets = counts_to_offsets(doc_freqs)[: num_blocked + 1]
    blocks_by_term = [
        _cluster_postings(postings[start:end], projections, docs_per_block)
        for start, end in pairwise(offsets)
    ]
    blocks = [
        (code, members)
        for code, term_blocks in enumerate(blocks_by_term)
        for members in term_blocks
    ]
    summaries = [quantized[members, : code + 1].max(axis=0) for code, members in blocks]
    return {
        "blocks": np.array(
            [*map(len, blocks_by_term), *[1] * (len(doc_freqs) - num_blocked)], np.int32
        ),
        "block_sizes": np.array(
            [*(len(members) for _, members in blocks), *doc_freqs[num_blocked:]],
            np.int32,
        ),
        "members": np.concatenate(
            [*(members for _, members in blocks), postings[offsets[-1] :]]
        ),
        "summaries": np.concatenate([np.zeros(0, np.uint8), *summaries]),
    }


class Segment:
    """A searchable index segment. Queries are dense weight vectors indexed by term code."""

    def __init__(self, columns: Columns):
        self.columns = columns
        self.terms = pd.Index(columns["terms"])
        self.first_entry = counts_to_offsets(columns["sizes"])
        self.first_block = counts_to_offsets(columns["blocks"])
        self.first_member = counts_to_offsets(columns["block_sizes"])
        self.first_level = counts_to_offsets(expand_runs(columns["blocks"])[0] + 1)

    def encode(self, term_hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Build a query vector from term hashes and their weights."""
        query = np.zeros(len(self.terms) + 1, np.int64)
        query[self.terms.get_indexer(term_hashes)] = weights
        return query[:-1]

    def candidates(
        self, query: np.ndarray, get_threshold: Callable[[], int]
    ) -> Iterator[np.ndarray]:
        """Yield candidate batches that include every document scoring at least the threshold.

        The threshold may increase between batches. Blocks are scanned in descending order of upper
        bound until all remaining bounds are below the threshold.
        """
        blocks, bounds = self._bounds(query)
        order = np.argsort(-bounds)
        batch_size = INITIAL_BATCH_BLOCKS
        seen = np.zeros(len(self.columns["sizes"]), bool)
        while len(order := order[bounds[order] >= get_threshold()]):
            in_batch = np.zeros(len(seen), bool)
            posting_indices = _expand_ranges(
                self.first_member, blocks[order[:batch_size]]
            )
            in_batch[self.columns["members"][posting_indices]] = True
            yield np.flatnonzero(in_batch & ~seen)
            seen |= in_batch
            order = order[batch_size:]
            batch_size = 4 * batch_size

    def scores(self, query: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Compute exact scores from full document vectors. Each must have at least one term."""
        entries = _expand_ranges(self.first_entry, doc_indices)
        products = (
            query[self.columns["codes"][entries]] * self.columns["impacts"][entries]
        )
        return np.add.reduceat(
            products, counts_to_offsets(self.columns["sizes"][doc_indices])[:-1]
        )

    def _bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks in the query terms' posting lists and each block's score upper bound."""
        codes = np.flatnonzero(query)
        summaries = self.columns["summaries"]
        blocks = _expand_ranges(self.first_block, codes)
        summary_offsets = self.first_level[blocks]
        num_summarized = np.searchsorted(summary_offsets, len(summaries))
        bounds = np.zeros(len(blocks), np.int64)
        for code, start in zip(codes, counts_to_offsets(self.columns["blocks"][codes])):
            bounds[start:num_summarized] += (
                query[code] * summaries[summary_offsets[start:num_summarized] + code]
            )
        bounds *= SUMMARY_QUANTIZATION_STEP
        bounds[num_summarized:] = UNBOUNDED
        return blocks, bounds


def _expand_ranges(offsets: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Concatenate the positions in `[offsets[i], offsets[i + 1])` for each `i` in `indices`."""
    sizes = offsets[indices + 1] - offsets[indices]
    return np.arange(sizes.sum()) + np.repeat(
        offsets[indices + 1] - np.cumsum(sizes), sizes
    )


def _project_vectors(vectors: Columns, doc_indices: np.ndarray) -> np.ndarray:
    """Project documents to low-dimensional unit vectors that approximate cosine similarity."""
    num_docs = len(vectors["sizes"])
    codes = vectors["codes"]
    hashes = mix64(vectors["terms"].view(np.uint64)).view(np.int64)
    signed_idf = np.sign(hashes) * np.log((num_docs + 1) / vectors["holders"])
    flat_indices = doc_indices * PROJECTION_DIMS + (hashes % PROJECTION_DIMS)[codes]
    projections = np.bincount(
        flat_indices, signed_idf[codes] * vectors["impacts"], num_docs * PROJECTION_DIMS
    )
    projections = projections.reshape(num_docs, PROJECTION_DIMS).astype(np.float32)
    return projections / np.maximum(
        np.linalg.norm(projections, axis=1, keepdims=True), 1
    )


def _cluster_postings(
    postings: np.ndarray, projections: np.ndarray, block_size: int
) -> list[np.ndarray]:
    """Group postings by most similar centroid, using every `block_size`-th document as a centroid."""
    if len(postings) <= block_size:
        return [postings]
    doc_vectors = projections[postings]
    cluster_ids = (doc_vectors @ doc_vectors[::block_size].T).argmax(axis=1)
    order = np.argsort(cluster_ids, kind="stable")
    return np.split(postings[order], find_run_starts(cluster_ids[order])[1:])
