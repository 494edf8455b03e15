"""Compute shingle sets, circulant MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from scripflow.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    mix64,
    counts_to_offsets,
    find_run_starts,
)

UNIVERSE_SIZE = 1 << 21
# Number of shingles processed at a time, both for signatures and for matrix products.
SHINGLE_CHUNK_SIZE = 2048


def hash_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
    hashes, counts = WordSpans.between_blanks(texts).shingles(shingle_size)
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes), bool)
    is_first[find_run_starts(hashes)] = is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(counts_to_offsets(is_first)[offsets])


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which uses two permutations instead of one per coordinate.

    `scramble` removes any structure in the sets. Coordinate k is then the minimum of `ranks`,
    shifted circularly by k positions, so all coordinates of an element are contiguous in memory.
    """

    scramble: np.ndarray
    ranks: np.ndarray
    length: int

    @classmethod
    def draw(
        cls, length: int, seed: int, universe: int = UNIVERSE_SIZE
    ) -> CirculantMinHash:
        """Generate two random permutations. `ranks` is padded cyclically so shifts wrap around."""
        rng = np.random.default_rng(seed)
        scramble, ranks = (rng.permutation(universe).astype(np.int32) for _ in range(2))
        return cls(scramble, np.resize(ranks, universe + length - 1), length)

    def signatures(self, hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Return one signature row per set. An empty set has the universe size in every coordinate."""
        universe = len(self.scramble)
        shifts = sliding_window_view(self.ranks, self.length)
        positions = self.scramble[(hashes % np.uint64(universe)).view(np.int64)].astype(
            np.int64
        )
        signatures = np.full((len(set_sizes), self.length), universe, np.int32)
        offsets = counts_to_offsets(set_sizes).tolist()
        for signature, start, end in zip(signatures, offsets, offsets[1:]):
            for chunk_start in range(start, end, SHINGLE_CHUNK_SIZE):
                chunk_min = shifts[
                    positions[chunk_start : min(chunk_start + SHINGLE_CHUNK_SIZE, end)]
                ].min(axis=0)
                np.minimum(signature, chunk_min, out=signature)
        return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature, salted with the band number."""
    banded = signatures.astype(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + banded[:, :, row])
    return keys.view(np.int64)


def cluster_similar_sets(
    hashes: np.ndarray, set_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component of Jaccard-similar sets.

    Intended for a bounded number of sets. Intersection sizes are exact, computed from products of
    the incidence matrix of shared shingles.
    """
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    order = np.argsort(hashes)
    doc_freqs = np.diff(find_run_starts(hashes[order]), append=len(hashes))
    set_ids = set_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )

    is_candidate = (
        100 * np.bincount(set_ids, minlength=len(set_sizes))
        >= threshold_pct * set_sizes
    ) & (set_sizes > 0)
    candidates = np.flatnonzero(is_candidate)
    rows = (np.cumsum(is_candidate) - 1)[set_ids[is_candidate[set_ids]]]
    columns = columns[is_candidate[set_ids]]
    columns = np.cumsum(np.diff(columns, prepend=columns[:1]) > 0)
    intersections = np.zeros((len(candidates), len(candidates)))
    split_points = find_run_starts(columns // SHINGLE_CHUNK_SIZE)[1:]
    for chunk_rows, chunk_columns in np.split(
        np.array([rows, columns % SHINGLE_CHUNK_SIZE]), split_points, 1
    ):
        incidence = np.zeros(
            (len(candidates), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence[chunk_rows, chunk_columns] = 1
        intersections += incidence @ incidence.T

    adjacency = (100 + threshold_pct) * intersections >= threshold_pct * np.add.outer(
        set_sizes[candidates], set_sizes[candidates]
    )
    labels = np.arange(len(set_sizes))
    labels[candidates] = candidates[_label_components(adjacency)]
    return labels


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
