"""Queries over crawled pages and the JSON snapshots built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scripflow.jobs import snapshots
from scripflow.operators import pages
from scripflow.session import new_scratch_path
from scripflow.sources.inputs import Inputs


def latest_good_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid page for each watchlist company and flag failed crawls."""
    return _load_crawl_outcomes(Inputs(spark, folder)).drop("last_status")


def extract_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the statement tables of each fetched page into raw key-value pairs."""
    return _pairs(spark, folder, "table").drop("method")


def extract_colon_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract 'key: value' pairs from the list items and metric divs of each fetched page."""
    return _pairs(spark, folder, "list", "div")


def extract_span_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract value spans and their adjacent labels from each fetched page."""
    return _pairs(spark, folder, "span").drop("method")


def extract_section_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract panel headings and the values that follow them from each fetched page."""
    return _pairs(spark, folder, "section").drop("method")


def page_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the facts on each company's latest page, cleaned and merged to one value per key."""
    inputs = Inputs(spark, folder)
    return pages.extract_page_facts(
        inputs.table("company_pages"), _load_crawl_outcomes(inputs)
    )


def build_fact_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the JSON fact snapshot from the crawl and read it back from its files."""
    output_path = new_scratch_path(spark, "snapshot")
    return snapshots.build_fact_snapshot(Inputs(spark, folder), output_path).drop("ord")


def refresh_fact_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the crawl into the stored facts and return the result."""
    return snapshots.refresh_fact_snapshot(
        Inputs(spark, folder), new_scratch_path(spark, "refresh")
    )


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON snapshot history as a long-format fact table."""
    output_path = new_scratch_path(spark, "import")
    return snapshots.import_snapshots(Inputs(spark, folder), output_path).drop(
        "written_at"
    )


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table as JSON Lines and read it back."""
    return snapshots.export_snapshot(
        Inputs(spark, folder), new_scratch_path(spark, "export")
    )


def _load_crawl_outcomes(inputs: Inputs) -> DataFrame:
    return pages.get_crawl_outcomes(
        inputs.table("company_pages"), inputs.table("watchlist")
    )


def _pairs(spark: SparkSession, folder: str, *methods: str) -> DataFrame:
    pages_df = pages.filter_successful_pages(
        Inputs(spark, folder).table("company_pages")
    )
    return pages.extract_pairs(pages_df, methods)
