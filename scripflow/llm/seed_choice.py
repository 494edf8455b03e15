"""Select the rarest seeds of a benchmark item that still detect all of its overlaps.

An overlap matches one window of the item at a specific set of positions, called its match pattern.
Every seed contained in that pattern is a hit, so only the one with the lowest document frequency
needs to be indexed. This stops a phrase shared by many documents and many items from generating
candidate pairs between them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scripflow.llm.words import GOLDEN_GAMMA, mix64

WINDOW_BATCH_SIZE = 512
MAX_CACHED_WINDOWS = 1 << 18


class SeedSelector:
    """Select seeds for windows of `window` words, of which at least `min_matches` must match.

    Unused masks may be None. A seed is hot if its benchmark count exceeds `max_sharers`. Items must
    be processed in ascending order, because a window's hot seeds are skipped if an earlier item
    contains the same window.
    """

    def __init__(
        self,
        masks: Sequence[str | None],
        window: int,
        min_matches: int,
        max_sharers: int,
    ):
        self.window = window
        self.max_sharers = max_sharers
        self._seen = set()
        self._agrees = np.array(
            [
                np.isin(range(window), matched)
                for matched in combinations(range(window), min_matches)
            ]
        )
        placements = [
            (
                mask_id,
                offset,
                [pos for pos, bit in enumerate(mask, offset) if bit == "1"],
            )
            for mask_id, mask in enumerate(masks)
            if mask
            for offset in range(window - len(mask) + 1)
        ]
        self._mask, self._offset = (
            np.array([placement[n] for placement in placements], int) for n in (0, 1)
        )
        coverage = np.zeros((len(placements), -(-len(self._agrees) // 64) * 64), bool)
        for row, (*_, seed_positions) in zip(coverage, placements):
            row[: len(self._agrees)] = self._agrees[:, seed_positions].all(axis=1)
        self._survives = np.packbits(coverage, axis=1).view(np.uint64)

    def choose(
        self, words: np.ndarray, corpus_counts: np.ndarray, benchmark_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """Yield the mask ids and positions of the seeds to index, plus match hashes for hot seeds.

        A match hash identifies the words at the positions of one match pattern. `corpus_counts` and
        `benchmark_counts` hold each seed's frequency, indexed by mask and position.
        """
        starts = np.flatnonzero(
            sliding_window_view(corpus_counts.any(axis=0), self.window).any(axis=1)
        )
        selected = np.zeros(corpus_counts.shape, bool)
        for batch_starts in np.split(
            starts, range(WINDOW_BATCH_SIZE, len(starts), WINDOW_BATCH_SIZE)
        ):
            placements = self._mask, batch_starts[:, None] + self._offset
            order = np.lexsort(
                (benchmark_counts[placements], corpus_counts[placements])
            )
            covered = np.bitwise_or.accumulate(self._survives[order], axis=1)
            newly_covered = np.concatenate(
                [covered[:, :1], covered[:, 1:] ^ covered[:, :-1]], axis=1
            )
            row, rank = np.nonzero(newly_covered.any(axis=2))
            mask_ids = self._mask[order[row, rank]]
            positions = placements[1][row, order[row, rank]]
            is_hot = benchmark_counts[mask_ids, positions] > self.max_sharers
            selected[mask_ids[~is_hot], positions[~is_hot]] = True
            if is_hot.any():
                term_hashes = self._window_terms(words, batch_starts)
                is_hot &= self._first_seen(term_hashes.sum(axis=1))[row]
                patterns = np.unpackbits(
                    newly_covered[row, rank][is_hot].view(np.uint8), axis=1
                )
                seed, pattern = np.nonzero(patterns)
                match_hashes = (term_hashes @ self._agrees.T)[
                    row[is_hot][seed], pattern
                ]
                yield mask_ids[is_hot][seed], positions[is_hot][
                    seed
                ], match_hashes.view(np.int64)
        yield *np.nonzero(selected & (corpus_counts > 0)), None

    def _window_terms(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(words.view(np.uint64), self.window)[starts]
        return mix64(windows + GOLDEN_GAMMA * np.arange(self.window, dtype=np.uint64))

    def _first_seen(self, window_hashes: np.ndarray) -> np.ndarray:
        if len(self._seen) > MAX_CACHED_WINDOWS:
            self._seen.clear()
        is_new = np.zeros(len(window_hashes), bool)
        for i, window_hash in enumerate(window_hashes.tolist()):
            is_new[i] = window_hash not in self._seen
            self._seen.add(window_hash)
        return is_new
