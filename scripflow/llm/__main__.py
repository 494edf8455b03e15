"""Command-line entry point: `python -m scripflow.llm COMMAND --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scripflow.errors import JobError
from scripflow.llm import queries
from scripflow.llm.manifest import audit_copy
from scripflow.llm.search import SearchIndex, build_index, search
from scripflow.session import build_session
from scripflow.sources.tables import Table

QUERIES = {
    "toxicity": queries.toxicity_scores,
    "personal-data": queries.personal_data,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "quality": queries.quality_scores,
    "languages": queries.languages,
    "source-mix": queries.source_mix,
    "exact-duplicates": queries.exact_duplicates,
    "articles": queries.page_articles,
    "likelihoods": queries.document_likelihoods,
    "manifest": queries.document_manifest,
    "chats": queries.training_chats,
    "search": queries.benchmark_search,
}
OPTIONS = {
    "data": "the folder of the Parquet tables",
    "output": "the table to write",
    "manifest": "the table that the command manifest wrote",
    "root": "the root digest that you trust",
    "index": "the table that the command build-index wrote",
}


def write_report(
    report: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data: str,
    output: str,
) -> None:
    """Run a report on the corpus and overwrite the `output` table with the result."""
    Table(spark, output).replace(report(spark, data))


def audit(
    spark: SparkSession, data: str, output: str, manifest: str, root: str
) -> None:
    """List missing, added or modified documents in a corpus copy, and fail if there are any."""
    documents_df = queries.read(spark, data, "documents")
    manifest_df = Table(spark, manifest).read()
    findings_df = Table(spark, output).replace(
        audit_copy(documents_df, manifest_df, root.lower())
    )
    if count := findings_df.count():
        raise JobError(
            f"The copy does not match the root. {output} lists {count:,} findings."
        )


def store_index(spark: SparkSession, data: str, output: str) -> None:
    """Build and save a reusable search index of all terms in all documents."""
    build_index(queries.read(spark, data, "documents")).save(output)


def search_index(spark: SparkSession, data: str, output: str, index: str) -> None:
    """Search a stored index for each benchmark item, without reading the documents."""
    hits_df = search(
        SearchIndex.load(spark, index), queries.read(spark, data, "benchmark")
    )
    Table(spark, output).replace(hits_df)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on a corpus and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="scripflow.llm", description="Jobs on a text corpus."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., None], help_text: str, *extra_options: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(job=job)
        for option in ("data", "output", *extra_options):
            subparser.add_argument(f"--{option}", required=True, help=OPTIONS[option])

    for name, report in QUERIES.items():
        add_command(name, partial(write_report, report), report.__doc__)
    add_command("audit", audit, audit.__doc__, "manifest", "root")
    add_command("build-index", store_index, store_index.__doc__)
    add_command("search-index", search_index, search_index.__doc__, "index")
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    try:
        job(spark, **options)
    except JobError as error:
        print(f"scripflow.llm: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
