"""Reference parsers that read HTML pages and JSON snapshots one at a time using nested dicts."""

from __future__ import annotations

import json
import math
import re
from html.parser import HTMLParser

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Node:
    """An element of a document tree."""

    def __init__(self, tag: str = "", classes: str = "", parent: Node | None = None):
        self.tag = tag
        self.classes = classes.lower()
        self.parent = parent
        self.children = [""]

    def text(self) -> str:
        return "".join(
            c.strip() if isinstance(c, str) else c.text() for c in self.children
        )

    def below(self, *tags: str) -> list[Node]:
        descendants = [
            n for c in self.children if isinstance(c, Node) for n in (c, *c.below())
        ]
        return [node for node in descendants if not tags or node.tag in tags]

    def above(self) -> list[Node]:
        return [self.parent, *self.parent.above()] if self.parent else []

    def classed(self, keywords: str) -> bool:
        return any(keyword in self.classes for keyword in keywords.split())


class TreeBuilder(HTMLParser):
    """Build a document tree using the standard library's HTML tokenizer."""

    def __init__(self, html: str):
        super().__init__()
        self.root = self.node = Node()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        child = Node(tag, dict(attrs).get("class") or "", self.node)
        self.node.children += [child, ""]
        if tag not in ("br", "img", "meta", "hr", "link", "input"):
            self.node = child

    def handle_endtag(self, tag):
        self.node = next(
            (n.parent for n in (self.node, *self.node.above()) if n.tag == tag),
            self.node,
        )
        self.node.children.append("")

    def handle_comment(self, data):
        self.node.children.append("")

    def handle_data(self, data):
        if self.node.tag not in ("script", "style"):
            self.node.children[-1] += data


def page_pairs(html: str) -> dict[str, list[tuple[str, str]]]:
    """Return a page's raw key-value pairs, grouped by extraction method."""
    nodes = TreeBuilder(html).root.below()
    pairs = {method: [] for method in ("table", "list", "div", "span", "section")}
    for index, node in enumerate(nodes):
        if node.tag == "table":
            pairs["table"] += _extract_table_pairs(node)
        in_list = node.tag == "li" and any(n.tag in ("ul", "ol") for n in node.above())
        is_metric_div = node.tag == "div" and node.classed(
            "ratio metric value data info stats"
        )
        if (in_list or is_metric_div) and ":" in node.text():
            key, value = node.text().split(":", 1)
            pairs["list" if in_list else "div"].append((key.strip(), value.strip()))
        if node.tag == "span" and node.classed("number value data metric ratio"):
            labels = [
                n for n in node.parent.below() if n.classed("name label title header")
            ]
            pairs["span"] += [(label.text(), node.text()) for label in labels[:1]]
        panels = (n for n in node.above() if n.tag in ("section", "div"))
        in_panel = any(panel.classed("section panel box card") for panel in panels)
        if in_panel and node.classed("header title name"):
            values = [
                n.text() for n in nodes[index + 1 :] if n.classed("value number data")
            ]
            pairs["section"] += [
                (node.text(), v) for v in values[:1] if v and node.text()
            ]
    return pairs


def _extract_table_pairs(table: Node) -> list[tuple[str, str]]:
    headers = [
        th.text() for thead in table.below("thead")[:1] for th in thead.below("th")
    ]
    pairs = []
    for row in [*table.below("tbody"), table][0].below("tr"):
        texts = [cell.text() for cell in row.below("td", "th")]
        for col_index in range(1, len(texts)):
            period = (
                headers[col_index - 1]
                if col_index <= len(headers)
                else f"Column_{col_index}"
            )
            if texts[0] and texts[col_index] not in ("", "-", "--"):
                pairs.append((f"{texts[0]} ({period})", texts[col_index]))
    return pairs


def get_latest_pages(pages: list[dict], watchlist: list[dict]) -> dict[str, dict]:
    watchlist_symbols = {row["symbol"] for row in watchlist}
    valid_pages = [p for p in pages if p["status"] == 200 and p["html"] is not None]
    sorted_pages = sorted(
        valid_pages, key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    return {
        page["symbol"]: page
        for page in sorted_pages
        if page["symbol"] in watchlist_symbols
    }


def extract_page_facts(pages: list[dict], watchlist: list[dict]) -> list[dict]:
    facts = []
    for symbol, page in get_latest_pages(pages, watchlist).items():
        merged = dict(
            pair for pairs in page_pairs(page["html"]).values() for pair in pairs
        )
        facts += to_fact_rows(
            symbol, {key: _clean_value(raw) for key, raw in merged.items()}
        )
    return facts


def _clean_value(raw: str) -> float | str | None:
    if raw in ("", "-", "--", "None", "N/A", "NaN"):
        return None
    cleaned = re.sub(r"\s", "", re.sub(r"\s(Cr|Lac)\.?", "", re.sub("[₹,%]", "", raw)))
    return (
        float(cleaned)
        if NUMBER_PATTERN.fullmatch(cleaned) and math.isfinite(float(cleaned))
        else raw
    )


def to_fact_rows(symbol: str, values: dict) -> list[dict]:
    return [
        {
            "symbol": symbol,
            "fact_key": key,
            "ord": position,
            "num_value": (
                float(v) if type(v) in (int, float) and math.isfinite(v) else None
            ),
            "text_value": v if isinstance(v, str) else None,
        }
        for position, (key, v) in enumerate(values.items(), start=1)
    ]


def parse_json_object(body: str | None) -> dict | None:
    """Parse the body as a single standard JSON object, or return None if it is not one."""
    try:
        value = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_snapshot_entries(documents: list[dict]) -> list[list[dict]]:
    """Return the fact rows of every non-empty snapshot entry, oldest entry first."""
    entries = []
    for document in sorted(
        documents, key=lambda d: (d["written_at"], d["snapshot_id"])
    ):
        metadata = {name: document[name] for name in ("snapshot_id", "written_at")}
        for symbol, values in (parse_json_object(document["body"]) or {}).items():
            if isinstance(values, dict) and values:
                entries.append(
                    [fact | metadata for fact in to_fact_rows(symbol, values)]
                )
    return entries


def get_latest_facts(documents: list[dict]) -> list[dict]:
    latest_by_symbol = {
        entry[0]["symbol"]: entry for entry in parse_snapshot_entries(documents)
    }
    return [fact for entry in latest_by_symbol.values() for fact in entry]
