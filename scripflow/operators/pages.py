"""Parse crawled pages into facts, with one value per company and key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.functions.amounts import NULL_PLACEHOLDERS, parse_scraped_number
from scripflow.operators import page_pairs
from scripflow.operators.documents import explode_documents
from scripflow.session import broadcast_if_small, ensure_min_partitions

# In ascending order of precedence: on duplicate keys, later methods overwrite earlier ones.
EXTRACTION_METHODS = ("table", "list", "div", "span", "section")
SUCCESSFUL_FETCH_FILTER = "status = 200 AND html IS NOT NULL"


def get_crawl_outcomes(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist symbol's latest successful fetch and last status. No HTML is shuffled."""
    fetch_metadata = F.struct(
        "fetched_at", "fetch_id", "url", F.octet_length("html").alias("size")
    )
    fetch_summary = pages.groupBy("symbol").agg(
        F.count("*").alias("attempts"),
        F.max(F.when(F.expr(SUCCESSFUL_FETCH_FILTER), fetch_metadata)).alias("good"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("latest"),
    )
    return (
        watchlist.select("symbol")
        .distinct()
        .join(fetch_summary, "symbol", "left")
        .selectExpr(
            "symbol",
            """CASE WHEN good IS NOT NULL THEN 'ok'
                    WHEN attempts IS NULL THEN 'never_fetched'
                    WHEN latest.status = 404 THEN 'not_found'
                    ELSE 'failed' END AS outcome""",
            "coalesce(attempts, 0) AS attempts",
            "good.fetch_id",
            "good.url",
            "good.fetched_at",
            "CAST(good.size AS bigint) AS html_bytes",
            "latest.status AS last_status",
        )
    )


def filter_successful_pages(pages: DataFrame) -> DataFrame:
    """Return all successful fetches, partitioned for parallel parsing."""
    return ensure_min_partitions(
        pages.filter(SUCCESSFUL_FETCH_FILTER).select("fetch_id", "symbol", "html")
    )


def select_latest_pages(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each symbol's page selected by `get_crawl_outcomes`, partitioned for parallel parsing."""
    fetch_ids = broadcast_if_small(outcomes.select("fetch_id"))
    return ensure_min_partitions(pages.filter(SUCCESSFUL_FETCH_FILTER)).join(
        fetch_ids, "fetch_id", "left_semi"
    )


def extract_pairs(
    pages: DataFrame,
    methods: Sequence[str] = EXTRACTION_METHODS,
    align_headers: bool = False,
) -> DataFrame:
    """Parse each page once and return its raw pairs, numbered by `seq` per page and method.

    Stored snapshots key a table cell by the header to its left, so the first column gets the empty
    period that the metric rules rely on. Set `align_headers` to use the header above the cell.
    """
    extractors = _get_pair_extractors(align_headers)

    def parse_page(html: str | None) -> Iterator[tuple]:
        page = page_pairs.Page(html or "")
        for method in methods:
            for seq, (key, value) in enumerate(extractors[method](page), start=1):
                yield method, seq, key, value

    schema = "method string, seq int, fact_key string, raw_value string"
    pairs = explode_documents(
        pages.select("fetch_id", "symbol", "html"), "html", parse_page, schema
    )
    return pairs.select("fetch_id", "method", "seq", "symbol", "fact_key", "raw_value")


def merge_facts(pages: DataFrame, align_headers: bool = False) -> DataFrame:
    """Extract each page's pairs and deduplicate them by key, keeping the last value.

    `ord` numbers the keys in order of first occurrence. Deduplication happens during parsing to
    avoid shuffling the raw pairs.
    """
    extractors = _get_pair_extractors(align_headers)

    def parse_page(html: str | None) -> Iterator[tuple]:
        page = page_pairs.Page(html or "")
        facts = dict(
            pair for method in EXTRACTION_METHODS for pair in extractors[method](page)
        )
        return zip(facts, count(1), facts.values())

    schema = "fact_key string, ord bigint, raw_value string"
    return explode_documents(pages.select("symbol", "html"), "html", parse_page, schema)


def clean_scraped_values(raw_facts: DataFrame) -> DataFrame:
    """Parse `raw_value` into `num_value`, falling back to `text_value` for non-numeric values."""
    raw_value = F.col("raw_value")
    is_text = F.col("num_value").isNull() & ~raw_value.isin(*NULL_PLACEHOLDERS)
    return (
        raw_facts.withColumn("num_value", parse_scraped_number(raw_value))
        .withColumn("text_value", F.when(is_text, raw_value))
        .drop("raw_value")
    )


def extract_page_facts(
    pages: DataFrame, outcomes: DataFrame, align_headers: bool = False
) -> DataFrame:
    """Extract deduplicated, cleaned facts from each symbol's latest successful fetch."""
    return clean_scraped_values(
        merge_facts(select_latest_pages(pages, outcomes), align_headers)
    )


def _get_pair_extractors(
    align_headers: bool,
) -> dict[str, Callable[[page_pairs.Page], page_pairs.Pairs]]:
    return {
        "table": partial(
            page_pairs.table_pairs, header_shift=0 if align_headers else 1
        ),
        "list": page_pairs.list_pairs,
        "div": page_pairs.div_pairs,
        "span": page_pairs.span_pairs,
        "section": page_pairs.section_pairs,
    }
