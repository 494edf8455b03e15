"""Test that each pipeline stage removes only the documents it is meant to filter."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from scripflow.session import materialize
from tests.llm.support import (
    documents,
    replace_words,
    sorted_ids,
    empty_documents,
    edge_case_documents,
    odd_survivors,
    random_words,
)
from tests.support import to_records, read_input_rows


def outputs(spark, df, input_dir: str) -> list:
    return [
        df := materialize(stage(spark, df, input_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_only_its_target_documents(spark, corpus):
    toxic_ids = {
        row["doc_id"] for row in read_input_rows(corpus, "labels") if row["toxic"]
    }
    english_rows = [
        row for row in read_input_rows(corpus, "documents") if row["lang"] == "en"
    ]
    clean_words = random_words(1, 200)
    benchmark_text = read_input_rows(corpus, "benchmark")[0]["text"]
    texts = [
        " ".join(clean_words),
        next(row["text"] for row in english_rows if row["doc_id"] in toxic_ids),
        "\n".join(clean_words),
        replace_words(clean_words, [20, 90, 150], 1),
        " ".join([*random_words(2, 100), benchmark_text]),
        replace_words(clean_words, range(0, 200, 20), 2),
    ]
    ids_by_stage = [
        sorted_ids(df) for df in outputs(spark, documents(spark, texts), corpus)
    ]
    assert ids_by_stage == [[0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]


def test_all_stages_handle_edge_case_documents_and_empty_input(spark, corpus):
    *filtered_ids, mixed_ids = map(
        odd_survivors, outputs(spark, edge_case_documents(spark), corpus)
    )
    assert filtered_ids == [[-6, 1, 2, 3, 4, 4, 5, None], *[[-6, 1, 3, 4, None]] * 3]
    assert Counter(mixed_ids) == {-6: 1, 4: 3, None: 3}
    assert not any(df.count() for df in outputs(spark, empty_documents(spark), corpus))


def test_end_to_end_run_outputs_unchanged_documents_for_at_most_three_epochs(
    spark, corpus
):
    originals = {row["doc_id"]: row for row in read_input_rows(corpus, "documents")}
    mixed_rows = to_records(corpus_pipeline.run(spark, corpus))
    assert all(
        row == originals[row["doc_id"]] | {"epoch": row["epoch"]} for row in mixed_rows
    )
    assert {1, 2} <= {row["epoch"] for row in mixed_rows} <= {1, 2, 3}
    assert (
        len({(row["text"], row["epoch"]) for row in mixed_rows})
        == len(mixed_rows)
        > len(originals) / 2
    )
