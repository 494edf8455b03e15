"""Tests for page extraction and the downstream snapshot jobs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scripflow.jobs import screening, snapshots
from scripflow.operators import page_pairs
from scripflow.operators.fact_ratios import RATIO_KEYS
from scripflow.operators.page_pairs import Page
from scripflow.operators.pages import EXTRACTION_METHODS
from scripflow.plans import crawl
from scripflow.sources.inputs import Inputs
from scripflow.sources.snapshots import load_facts
from scripflow.sources.tables import Table
from tests.brute_force import documents
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    group_rows,
    read_output_rows,
    to_records,
    read_input_rows,
    drop_columns,
)

STATEMENT_HTML = """<table><thead><tr><th></th><th>Mar 2023</th><th>Mar 2024</th></tr></thead>
               <tbody><tr><td>Sales+</td><td>10</td><td>20</td></tr></tbody></table>"""
WHOLE_TOKENS = (
    "<table>|<thead><th>|<TBODY>|<tr><td>|<td>|</td>|</tr>|</table >|<ul><li>|<li>|</li>|</ul>|"
    "<br>|<i/>|<a href=/x/>|</p>|<!-- <li> -->|<div class=data-box>|</div>|<span CLASS = 'Value'>|"
    "</span>|<b class=\"name\">|</b>|<b title='a>b' data-class=label>|<script>'<li>'</SCRIPT>|"
    "k :| 1 |&nbsp;| < |&amp"
).split("|")
# Synthetic input: truncated or undecodable markup.
FRAGMENTS = [
    *WHOLE_TOKENS,
    "<![",
    "<!--",
    "<a x='",
    "<script>",
    "&#",
    "&#" + "9" * 5000,
    "<",
]


@pytest.fixture(scope="module")
def scraped(market) -> list[dict]:
    return documents.extract_page_facts(
        read_input_rows(market, "company_pages"), read_input_rows(market, "watchlist")
    )


@pytest.fixture(scope="module")
def expected_snapshot(market, scraped) -> list[dict]:
    def to_value_map(facts: list[dict]) -> dict:
        return {f["fact_key"]: f["text_value"] or f["num_value"] for f in facts}

    def to_facts_table(companies: dict):
        rows = [
            fact
            for symbol, values in companies.items()
            for fact in documents.to_fact_rows(symbol, values)
        ]
        return make_arrow_table(rows, "company_facts")

    pages = documents.get_latest_pages(
        read_input_rows(market, "company_pages"), read_input_rows(market, "watchlist")
    )
    companies = {
        symbol: to_value_map(group_rows(scraped, "symbol")[symbol]) for symbol in pages
    }
    aliased_facts = to_records(
        run_sql_definition(
            "map_aliases", market, company_facts=to_facts_table(companies)
        )
    )
    for symbol, facts in group_rows(aliased_facts, "symbol").items():
        companies[symbol] |= to_value_map(facts)
    ratios = run_sql_definition(
        "calculated_ratios", market, company_facts=to_facts_table(companies)
    )
    for row in to_records(ratios):
        companies[row["symbol"]] |= {
            key: row[col] for key, col in RATIO_KEYS.items() if row[col] is not None
        }
    for symbol, page in pages.items():
        last_updated = page["fetched_at"].isoformat(timespec="seconds")
        values = companies[symbol] | {
            "Ticker": symbol,
            "Data URL": page["url"],
            "Last Updated": last_updated,
        }
        values = {
            key: value
            for key, value in values.items()
            if value not in (None, "", "None", "N/A")
        }
        companies[symbol] = values | {"Total Ratios Found": len(values)}
    return to_records(to_facts_table(companies))


@pytest.mark.parametrize(
    ("query", "methods"),
    [
        (crawl.extract_table_cells, ["table"]),
        (crawl.extract_colon_pairs, ["list", "div"]),
        (crawl.extract_span_pairs, ["span"]),
        (crawl.extract_section_pairs, ["section"]),
    ],
)
def test_extraction_matches_reference_dom_traversal(spark, market, query, methods):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "method": method,
            "seq": seq,
            "symbol": page["symbol"],
        }
        | {"fact_key": key, "raw_value": value}
        for page in read_input_rows(market, "company_pages")
        if page["status"] == 200
        for method, pairs in documents.page_pairs(page["html"] or "").items()
        if method in methods
        for seq, (key, value) in enumerate(pairs, start=1)
    ]
    assert_same_rows(
        query(spark, market),
        expected if methods[1:] else drop_columns(expected, "method"),
    )


def test_corner_header_shifts_periods_unless_headers_are_aligned():
    shifted, aligned = (
        list(page_pairs.table_pairs(Page(STATEMENT_HTML), shift)) for shift in (1, 0)
    )
    assert shifted == [("Sales+ ()", "10"), ("Sales+ (Mar 2023)", "20")]
    assert aligned == [("Sales+ (Mar 2023)", "10"), ("Sales+ (Mar 2024)", "20")]


@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20))
def test_parser_does_not_raise_on_malformed_html(fragments):
    page = Page("".join(fragments))
    pairs = [*page_pairs.table_pairs(page), *page_pairs.list_pairs(page)]
    assert all(isinstance(text, str) for pair in pairs for text in pair)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(WHOLE_TOKENS), max_size=40).map("".join))
def test_misnested_html_extraction_matches_standard_parser(html):
    actual = {
        method: list(getattr(page_pairs, f"{method}_pairs")(Page(html)))
        for method in EXTRACTION_METHODS
    }
    assert actual == documents.page_pairs(html)


def test_page_facts_keep_first_position_and_last_value(spark, market, scraped):
    assert_same_rows(crawl.page_facts(spark, market), scraped)


def test_crawl_job_writes_snapshot_and_screens_it(
    spark, market, expected_snapshot, tmp_path
):
    partial_write_dir = tmp_path / "snapshot" / "00000001.full.text"
    partial_write_dir.mkdir(parents=True)
    # Simulate the partial output of a run that was interrupted mid-write.
    (partial_write_dir / "part-0.txt").write_text('{"HALF": {"Current Price": 9')

    portfolio_df = screening.crawl_to_screen_portfolio(
        Inputs(spark, market), str(tmp_path)
    )

    expected_facts = make_arrow_table(expected_snapshot, "company_facts")
    written_df = load_facts(spark, f"{tmp_path}/snapshot")
    assert_same_rows(
        drop_columns(written_df, "ord"), drop_columns(expected_facts, "ord")
    )
    assert_same_rows(
        portfolio_df,
        run_sql_definition("screen_portfolio", market, company_facts=expected_facts),
    )
    reports = {"coverage": "coverage_report", "summary": "snapshot_summary"}
    for table, definition in (
        reports | {"top_per_strategy": "top_per_strategy"}
    ).items():
        expected = run_sql_definition(definition, market, company_facts=expected_facts)
        assert_same_rows(read_output_rows(spark, tmp_path, table), expected)
    missing_by_symbol = {
        row["symbol"]: row
        for row in read_output_rows(spark, tmp_path, "missing_symbols")
    }
    crawled_symbols = set(group_rows(expected_snapshot, "symbol"))
    assert (
        set(missing_by_symbol)
        == set(group_rows(read_input_rows(market, "watchlist"), "symbol"))
        - crawled_symbols
    )
    not_found = group_rows(missing_by_symbol.values(), "outcome")["not_found"]
    assert {row["last_status"] for row in not_found} == {404}
    assert sum(read_output_rows(spark, tmp_path, "price_filter")[0].values()) == len(
        crawled_symbols
    )


def test_refresh_replaces_recrawled_companies_and_is_idempotent(
    spark, market, scraped, tmp_path
):
    crawled_facts = [
        f for f in scraped if f["num_value"] is not None or f["text_value"] is not None
    ]
    recrawled_symbols = set(group_rows(crawled_facts, "symbol"))
    retained_facts = [
        f
        for f in to_records(run_sql_definition("distinct_facts", market))
        if f["symbol"] not in recrawled_symbols
    ]
    expected = [f | {"origin": "crawl"} for f in crawled_facts] + [
        f | {"origin": "stored"} for f in retained_facts
    ]
    for _ in range(2):
        refreshed_df = snapshots.refresh_fact_snapshot(
            Inputs(spark, market), str(tmp_path)
        )
        assert_same_rows(refreshed_df, expected)
    assert_same_rows(
        load_facts(spark, f"{tmp_path}/facts"), drop_columns(expected, "origin")
    )


def test_import_preserves_key_order_and_quarantines_invalid_records(
    spark, market, tmp_path
):
    imported_df = snapshots.import_snapshots(Inputs(spark, market), str(tmp_path))
    entries = documents.parse_snapshot_entries(read_input_rows(market, "snapshot_docs"))
    assert_same_rows(imported_df, [fact for entry in entries for fact in entry])
    quarantined_edge_cases = {
        r["snapshot_id"]: r
        for r in read_output_rows(spark, tmp_path, "quarantine")
        if r["snapshot_id"] < 0
    }
    assert {
        snapshot_id: (row["symbol"], row["reason"])
        for snapshot_id, row in quarantined_edge_cases.items()
    } == {
        -1: (None, "null_body"),
        -2: (None, "malformed_json"),
        -4: (None, "body_not_object"),
        -5: (None, "malformed_json"),
        -6: (None, "malformed_json"),
        -7: ("B", "entry_not_object"),
        -8: ("ODDTEXT", "entry_not_object"),
    }
    assert quarantined_edge_cases[-4]["body"] == "[]"


def test_export_writes_one_unescaped_json_line_per_company(spark, market, tmp_path):
    for _ in range(2):
        exported_df = snapshots.export_snapshot(Inputs(spark, market), str(tmp_path))
    (current_write,) = Table(spark, f"{tmp_path}/snapshot").current()
    text = "".join(
        part_file.read_text("utf-8")
        for part_file in Path(current_write.folder).glob("part-*")
    )
    symbols = [symbol for line in text.split("\n")[:-1] for symbol in json.loads(line)]
    assert sorted(symbols) == sorted(group_rows(to_records(exported_df), "symbol"))
    assert '"café":"12"' in text
    assert "😀" in text
