"""Word probabilities under a unigram subword model, marginalized over all segmentations.

If two adjacent bytes never occur next to each other in a piece, every segmentation must split
between them. A word's probability is therefore the product over the spans between these boundaries,
and text without spaces, such as Chinese or Base64, takes no more time or memory than the same
number of bytes of short words. A span too long for one lattice is split across several, each
carrying its last few forward values over to the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from scripflow.errors import InputError
from scripflow.llm.words import (
    SPACE_BYTE,
    expand_runs,
    concat_text_bytes,
    counts_to_offsets,
)

WORD_START = "▁"
LATTICE_BYTES = 1 << 16
# Prior probability of the end-of-text token.
END_PRIOR = 1e-3


def read_piece_scores(path: str) -> dict[bytes, float]:
    """Read the pieces and scores of a SentencePiece model, replacing the word-start marker with a space.

    Unigram scores are already log-probabilities. BPE scores are merge ranks, which are converted to
    log-probabilities using Zipf's law. Single characters are not merges and are ranked separately.
    """
    # Import lazily: sentencepiece is an optional dependency that only this function needs.
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(WORD_START, " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    }
    scores = {piece: score for piece, score in scores.items() if " " not in piece[1:]}
    if all(score.is_integer() for score in scores.values()):
        merges = sorted(
            (piece for piece in scores if len(piece) > 1), key=scores.get, reverse=True
        )
        for ranking in (merges, [piece for piece in scores if len(piece) == 1]):
            scores.update(zip(ranking, -np.log(np.arange(len(ranking)) + 10.0)))
    return {piece.encode(): score for piece, score in scores.items()}


@dataclass(frozen=True)
class PieceModel:
    """A trie of reversed subword pieces, with their natural log-probabilities.

    The child of node n for byte b is 1 + the index of 256 * n + b in `edges`. The last entry of
    `log_probs` is the end-of-text token. `adjacent` marks the byte pairs that occur within a piece,
    and `longest` is the maximum piece length in bytes.
    """

    edges: pd.Index
    piece_at: np.ndarray
    adjacent: np.ndarray
    longest: int
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalizing `scores`, with byte fallback so that any text can be segmented."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        children = {}
        terminal_nodes = []
        adjacent = np.zeros((256, 256), bool)
        for piece in scores:
            node = 0
            for byte in reversed(piece):
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminal_nodes.append(node)
            for pair in pairwise(piece):
                adjacent[pair] = True
        if adjacent[:, SPACE_BYTE].any():
            raise InputError("A piece may hold a space only at its start.")
        piece_at = np.full(len(children) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        weights = np.array(list(scores.values()))
        weights += np.log1p(-END_PRIOR) - np.logaddexp.reduce(weights)
        log_probs = np.append(weights, np.log(END_PRIOR))
        return cls(
            pd.Index(list(children)),
            piece_at,
            adjacent,
            max(map(len, scores)),
            log_probs,
        )

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log-probability, marginalized over all segmentations."""
        total = np.zeros(len(words))
        for word_indices, lattice in self._lattices(words):
            np.add.at(total, word_indices, lattice.forward[lattice.ends])
        return total

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given `words` and their frequencies in `counts`."""
        total, pending = np.zeros(len(self.log_probs)), []
        for word_indices, current in self._lattices(words):
            if not current.finished:
                pending.append((word_indices, current.inputs))
                continue
            earlier_lattices = (
                (indices, _Lattice(self, *inputs))
                for indices, inputs in reversed(pending)
            )
            carried_flow = np.zeros(0)
            for indices, lattice in chain([(word_indices, current)], earlier_lattices):
                flows, carried_flow = lattice.arc_flows(counts[indices], carried_flow)
                total += np.bincount(lattice.pieces, flows, len(total))
            pending = []
        return total

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, _Lattice]]:
        """Yield (word index of each span ending in the lattice, lattice) per chunk of about `LATTICE_BYTES`."""
        if not len(words):
            return
        data, offsets = concat_text_bytes(words)
        boundaries = np.append(
            np.flatnonzero(~self.adjacent[np.roll(data, 1), data]), len(data)
        )
        target_starts = np.arange(0, len(data), LATTICE_BYTES)
        span_starts = boundaries[
            np.searchsorted(boundaries, target_starts, "right") - 1
        ]
        chunk_starts = np.where(
            target_starts - span_starts < LATTICE_BYTES, span_starts, target_starts
        )
        carried_forward = np.zeros(0)
        for start, end in pairwise([*chunk_starts, len(data)]):
            origin = start - len(carried_forward)
            local_boundaries = (
                boundaries[slice(*np.searchsorted(boundaries, [origin, end + 1]))]
                - origin
            )
            lattice = _Lattice(
                self, data[origin:end], local_boundaries, carried_forward
            )
            yield np.searchsorted(offsets, origin + lattice.ends, "right") - 1, lattice
            carried_forward = np.array(
                [] if lattice.finished else lattice.forward[-self.longest - 1 : -1]
            )


class _Lattice:
    """A segmentation lattice over byte spans. Each piece is an arc from the preceding byte to its last byte.

    Arcs are sorted by end offset within their span, so each step is vectorized across all spans.
    `forward` holds each span's log-probability up to each byte; its last entry is the start state.
    Spans are delimited by `boundaries`. The leading bytes may overlap the previous lattice, in which
    case `carried_forward` holds their forward values.
    """

    def __init__(
        self,
        model: PieceModel,
        data: np.ndarray,
        boundaries: np.ndarray,
        carried_forward: np.ndarray,
    ):
        self.inputs = (data, boundaries, carried_forward)
        self.given = len(carried_forward)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        self.ends = boundaries[boundaries > self.given] - 1
        self.finished = is_boundary[-1]
        depths = expand_runs(
            np.diff(self.ends + 1, prepend=self.given, append=len(data))
        )[1]
        downcast_depths = depths.astype(np.min_scalar_type(depths.max()))
        order = self.given + np.argsort(downcast_depths, kind="stable")
        ranks, arc_starts, self.pieces = self._arcs(model, data, order)
        self.sources = np.where(is_boundary[arc_starts], -1, arc_starts - 1)
        self.targets, self.weights = order[ranks], model.log_probs[self.pieces]

        arc_offsets = counts_to_offsets(np.bincount(ranks))
        depth_offsets = counts_to_offsets(np.bincount(depths))
        self.steps = arc_offsets[depth_offsets]
        self.forward = np.append(carried_forward, np.zeros(len(depths) + 1))
        for node_lo, node_hi, arc_lo, arc_hi in zip(
            depth_offsets, depth_offsets[1:], self.steps, self.steps[1:]
        ):
            path_log_probs = (
                self.forward[self.sources[arc_lo:arc_hi]] + self.weights[arc_lo:arc_hi]
            )
            target_offsets = arc_offsets[node_lo:node_hi] - arc_lo
            self.forward[order[node_lo:node_hi]] = np.logaddexp.reduceat(
                path_log_probs, target_offsets
            )

    @staticmethod
    def _arcs(
        model: PieceModel, data: np.ndarray, order: np.ndarray
    ) -> list[np.ndarray]:
        """Traverse the trie from every byte and return each arc's rank in `order`, start offset and piece id."""
        ranks = np.arange(len(order))
        positions = order
        nodes = np.zeros(len(order), np.int64)
        matches = []
        while len(ranks):
            nodes = model.edges.get_indexer(256 * nodes + data[positions]) + 1
            active = np.flatnonzero((nodes > 0) & (positions >= 0))
            ranks = ranks[active]
            positions = positions[active]
            nodes = nodes[active]
            piece_ids = model.piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((ranks[terminal], positions[terminal], piece_ids[terminal]))
            positions = positions - 1
        arcs = [np.concatenate(column) for column in zip(*matches)]
        by_rank = np.argsort(arcs[0], kind="stable")
        return [column[by_rank] for column in arcs]

    def arc_flows(
        self, counts: np.ndarray, carried_flow: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the backward pass, distributing each span's count over its arcs by posterior probability.

        The trailing bytes also receive `carried_flow` from the next lattice. Returns the flow on
        each arc and the flow reaching the bytes that overlap the previous lattice.
        """
        flows = np.exp(
            self.forward[self.sources] + self.weights - self.forward[self.targets]
        )
        node_flows = np.zeros(len(self.forward))
        node_flows[len(node_flows) - 1 - len(carried_flow) : -1] = carried_flow
        node_flows[self.ends] = counts
        for arc_lo, arc_hi in zip(self.steps[-2::-1], self.steps[:0:-1]):
            flows[arc_lo:arc_hi] *= node_flows[self.targets[arc_lo:arc_hi]]
            node_flows[self.sources[arc_lo:arc_hi]] += flows[arc_lo:arc_hi]
        return flows, node_flows[: self.given]
