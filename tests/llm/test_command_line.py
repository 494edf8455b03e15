"""Tests for the CLI's report output and error messages."""

from __future__ import annotations

from scripflow.llm import queries
from scripflow.llm.__main__ import main
from tests.support import (
    assert_same_rows,
    make_df,
    read_output_rows,
    to_records,
    read_input_rows,
)


def test_writes_report_as_table(spark, corpus, tmp_path):
    assert main(["articles", "--data", corpus, "--output", f"{tmp_path}/articles"]) == 0
    assert len(read_output_rows(spark, tmp_path, "articles")) == len(
        read_input_rows(corpus, "pages")
    )


def test_missing_tokenizer_dir_reports_clear_error(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert main(["likelihoods", "--data", corpus, "--output", str(tmp_path)]) == 1
    assert "Set TOKENIZER_DIR" in capsys.readouterr().err


def test_audit_passes_intact_copy_and_reports_altered_document(spark, tmp_path, capsys):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    for name, texts in {"intact": "abc", "altered": "abx"}.items():
        rows = [(doc_id, "web", "en", 1, text) for doc_id, text in enumerate(texts)]
        make_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    assert (
        main(
            [
                "manifest",
                "--data",
                f"{tmp_path}/intact",
                "--output",
                f"{tmp_path}/proofs",
            ]
        )
        == 0
    )
    root = read_output_rows(spark, tmp_path, "proofs")[0]["root"]
    audit_args = ["audit", "--manifest", f"{tmp_path}/proofs", "--root", root]
    audit_args += ["--output", f"{tmp_path}/findings", "--data"]

    assert main([*audit_args, f"{tmp_path}/intact"]) == 0
    assert main([*audit_args, f"{tmp_path}/altered"]) == 1
    assert "2 findings" in capsys.readouterr().err
    findings = {
        (row["doc_id"], row["finding"])
        for row in read_output_rows(spark, tmp_path, "findings")
    }
    assert findings == {(2, "missing"), (2, "unproven")}


def test_persisted_index_search_matches_direct_search(spark, corpus, tmp_path):
    index_path = f"{tmp_path}/index"
    hits_path = f"{tmp_path}/hits"
    assert (
        main(
            [
                "search-index",
                "--data",
                corpus,
                "--index",
                index_path,
                "--output",
                hits_path,
            ]
        )
        == 1
    )
    assert main(["build-index", "--data", corpus, "--output", index_path]) == 0
    assert (
        main(
            [
                "search-index",
                "--data",
                corpus,
                "--index",
                index_path,
                "--output",
                hits_path,
            ]
        )
        == 0
    )
    expected = to_records(queries.benchmark_search(spark, corpus))
    assert_same_rows(read_output_rows(spark, tmp_path, "hits"), expected)
