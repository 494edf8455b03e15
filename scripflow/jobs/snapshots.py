"""Jobs that build, refresh, import and export the fact snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.operators import facts, pages
from scripflow.operators.fact_ratios import RATIO_KEYS, calculate_ratio_facts
from scripflow.operators.fact_reports import coverage_report, snapshot_summary
from scripflow.session import materialize
from scripflow.sources import snapshots
from scripflow.sources.inputs import Inputs
from scripflow.sources.schemas import FACT_COLUMNS_DDL
from scripflow.sources.tables import KeyedTable, publish


@dataclass(frozen=True)
class CrawlSettings:
    """Options for stricter page parsing. See the page, alias and ratio operators."""

    align_headers: bool = False
    exact_aliases: bool = False
    zero_debt: bool = False


def build_fact_snapshot(
    inputs: Inputs, output: str, settings: CrawlSettings = CrawlSettings()
) -> DataFrame:
    """Build the JSON fact snapshot from the fetched pages of all watchlist companies.

    Writes `snapshot`, `missing_symbols`, `coverage` and `summary`, and returns the facts.
    """
    pages_df = inputs.table("company_pages")
    outcomes_df = materialize(
        pages.get_crawl_outcomes(pages_df, inputs.table("watchlist"))
    )
    scraped_df = materialize(
        pages.extract_page_facts(pages_df, outcomes_df, settings.align_headers)
    )
    alias_facts_df = facts.build_alias_facts(
        scraped_df, inputs.rule_book, settings.exact_aliases
    )
    alias_keys = list(inputs.rule_book.keys_by_name("alias"))
    with_aliases_df = materialize(
        facts.upsert_facts(scraped_df, alias_facts_df, alias_keys)
    )
    derived_df = calculate_ratio_facts(with_aliases_df, settings.zero_debt).unionByName(
        facts.build_page_metadata_facts(outcomes_df), allowMissingColumns=True
    )
    derived_keys = [*RATIO_KEYS, *facts.METADATA_KEYS]
    all_facts_df = materialize(
        facts.upsert_facts(with_aliases_df, derived_df, derived_keys)
    )
    snapshot_df = snapshots.write_snapshot(
        facts.finalize_facts(all_facts_df), f"{output}/snapshot"
    )
    snapshot_df = materialize(snapshot_df)
    missing_df = outcomes_df.filter("outcome != 'ok'")
    reports = {
        "missing_symbols": missing_df.select(
            "symbol", "outcome", "attempts", "last_status"
        ),
        "coverage": coverage_report(snapshot_df, inputs.rule_book),
        "summary": snapshot_summary(snapshot_df, inputs.table("key_rules")),
    }
    publish(output, reports)
    return snapshot_df


def refresh_fact_snapshot(inputs: Inputs, output: str) -> DataFrame:
    """Upsert a crawl into the stored facts, keeping existing rows for companies whose fetch failed.

    The `facts` table is initialized from the snapshot on the first run. All rows of each recrawled
    company are replaced in one atomic upsert. Returns the updated table.
    """
    table = KeyedTable(
        inputs.spark,
        f"{output}/facts",
        f"{FACT_COLUMNS_DDL}, origin string",
        ["symbol"],
    )
    if not table.current():
        table.replace(
            facts.sanitize_facts(inputs.facts).withColumn("origin", F.lit("stored"))
        )
    pages_df = inputs.table("company_pages")
    crawled_df = pages.extract_page_facts(
        pages_df, pages.get_crawl_outcomes(pages_df, inputs.table("watchlist"))
    )
    non_null_df = crawled_df.filter("num_value IS NOT NULL OR text_value IS NOT NULL")
    table.upsert(non_null_df.withColumn("origin", F.lit("crawl")))
    return table.read()


def import_snapshots(inputs: Inputs, output: str) -> DataFrame:
    """Load historical JSON snapshot files into one long-format fact table.

    Writes `facts` and a `quarantine` table of unparseable bodies and skipped entries.
    Returns the facts.
    """
    documents_df = inputs.table("snapshot_docs")
    parsed_df = materialize(snapshots.parse_snapshots(documents_df))
    tables = {
        "facts": snapshots.select_valid_facts(parsed_df),
        "quarantine": snapshots.build_quarantine_rows(parsed_df, documents_df),
    }
    return publish(output, tables)["facts"]


def export_snapshot(inputs: Inputs, output: str) -> DataFrame:
    """Export the fact table as JSON Lines, one company per line.

    Overwrites `snapshot` and returns the facts read back from it.
    """
    return snapshots.write_snapshot(inputs.facts, f"{output}/snapshot")
