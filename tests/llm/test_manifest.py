"""Test the nested rollup's Merkle trees and proofs against a level-by-level reference implementation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scripflow.llm import queries
from scripflow.llm.manifest import (
    ManifestSettings,
    audit_copy,
    build_manifest,
    verify_leaves,
)
from tests.llm import plain_merkle
from tests.llm.support import empty_documents, edge_case_documents
from tests.support import assert_same_rows, make_df, to_records, read_input_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_shard_rows(shard_sizes: dict[str | None, int]) -> list[dict]:
    languages = [
        language for language, size in shard_sizes.items() for _ in range(size)
    ]
    rows = (
        (37 * n % 1009 - 500, "web", language, n, f"é{n}")
        for n, language in enumerate(languages)
    )
    return [dict(zip(plain_merkle.FIELDS, row)) for row in rows]


@pytest.mark.parametrize(("arity", "block_nodes"), [(2, 4), (3, 9)])
def test_trees_with_multiple_block_tiers_match_reference(spark, arity, block_nodes):
    shard_sizes = {
        "en": 67,
        None: 1,
        "": 2,
        "de": 3,
        "Z": 4,
        "ｚ": 5,
        "𝐳": 9,
        "fr": 16,
        "es": 17,
        "a": 1,
    }
    rows = make_shard_rows(shard_sizes)
    settings = ManifestSettings(arity=arity, block_nodes=block_nodes)
    verified_df = verify_leaves(
        build_manifest(make_df(spark, rows, SCHEMA), settings), "leaf"
    )
    expected = plain_merkle.manifest(rows, arity)
    assert_same_rows(
        verified_df,
        [e | {"folded_root": e["root"], "verified": True} for e in expected],
    )


def test_single_leaf_is_the_root(spark):
    (entry,) = to_records(
        build_manifest(make_df(spark, [(7, None, "é", 0, "")], SCHEMA))
    )
    digest = plain_merkle.sha256("1:7-2:é1:00:")
    assert entry == {
        "doc_id": 7,
        "leaf": digest,
        "subroot": digest,
        "root": digest,
        "proof": [],
    }


def test_query_builds_proof_for_every_document_without_join(spark, corpus, capsys):
    manifest = queries.document_manifest(spark, corpus)
    assert_same_rows(
        manifest, plain_merkle.manifest(read_input_rows(corpus, "documents"))
    )
    manifest.explain()
    assert "Join" not in capsys.readouterr().out


def test_audit_reports_missing_added_and_modified_rows_and_tampered_proof(spark):
    rows = [(n, "web", "en", 1, "x") for n in range(6)]
    manifest = build_manifest(make_df(spark, rows, SCHEMA))
    root = manifest.first().root
    copy_df = make_df(
        spark, [(0, "web", "en", 1, "y"), *rows[2:], rows[5], (9, *rows[0][1:])], SCHEMA
    )
    tampered_manifest = manifest.withColumn(
        "proof", F.expr("IF(doc_id = 3, reverse(proof), proof)")
    )
    findings = (
        audit_copy(copy_df, tampered_manifest, root)
        .select("doc_id", "finding")
        .collect()
    )
    assert sorted(findings) == [
        *((0, "missing"), (0, "unproven"), (1, "missing")),
        *((3, "unproven"), (5, "unproven"), (9, "unproven")),
    ]


def test_handles_edge_case_documents_and_empty_input(spark):
    extra_columns = {
        "n_chars": F.length("text"),
        "tree": F.lit(1),
        "rank": F.lit(1),
        "leaf": F.lit(1),
    }
    edge_case_df = edge_case_documents(spark).withColumns(extra_columns)
    assert_same_rows(
        build_manifest(edge_case_df), plain_merkle.manifest(to_records(edge_case_df))
    )
    assert not build_manifest(empty_documents(spark).withColumns(extra_columns)).count()
