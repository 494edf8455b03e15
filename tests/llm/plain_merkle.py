"""Pure-Python reference implementation of the Merkle manifest."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from tests.support import group_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256(*texts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: Mapping) -> str:
    """Return the leaf hash of a document."""
    values = (row[name] for name in FIELDS)
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_tree(nodes: Sequence[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            siblings = groups[group_index]
            proof.append(
                {
                    "before": "".join(siblings[:offset]),
                    "after": "".join(siblings[offset + 1 :]),
                }
            )
        nodes, leaves_per_node = [
            sha256(*siblings) for siblings in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def manifest(rows: Sequence[Mapping], arity: int = 2) -> list[dict]:
    """Build one manifest entry per document, using one subtree per language."""
    by_language = group_rows(rows, "lang")
    languages = sorted(
        by_language, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    shards = [
        sorted(
            (r["doc_id"] is not None, r["doc_id"] or 0, hash_leaf(r))
            for r in by_language[lang]
        )
        for lang in languages
    ]
    subtrees = [build_tree([leaf for *_, leaf in shard], arity) for shard in shards]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], arity)
    return [
        dict(
            doc_id=doc_id if has_id else None,
            leaf=leaf,
            subroot=subroot,
            root=root,
            proof=leaf_proof + subroot_proof,
        )
        for shard, (subroot, leaf_proofs), subroot_proof in zip(
            shards, subtrees, subroot_proofs
        )
        for (has_id, doc_id, leaf), leaf_proof in zip(shard, leaf_proofs)
    ]
