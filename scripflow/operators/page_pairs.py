"""Extract key-value pairs from the HTML of a company page."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from operator import attrgetter

# HTML elements that have no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches all non-text markup. Each alternative also matches when truncated at the end of the input.
MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<code>script|style)(?=[\s/>]).*?(?:</(?P=code)\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Class attribute patterns that identify each type of element.
VALUE_CONTAINER_PATTERN = "ratio|metric|value|data|info|stats"
VALUE_SPAN_PATTERN = "number|value|data|metric|ratio"
SPAN_LABEL_PATTERN = "name|label|title|header"
PANEL_PATTERN = "section|panel|box|card"
PANEL_HEADING_PATTERN = "header|title|name"
PANEL_VALUE_PATTERN = "value|number|data"

EMPTY_CELLS = ("", "-", "--")

Pairs = Iterator[tuple[str, str]]
_element_number = attrgetter("number")


@dataclass(slots=True)
class Element:
    """An HTML element, numbered in document order. Descendants have numbers in (`number`, `last`]."""

    number: int
    tag: str
    parent: Element | None
    text_start: int
    text_end: int = 0
    last: int = 0

    def descendants(self, candidates: list[Element]) -> list[Element]:
        """Return the candidates nested in this element. `candidates` must be in document order."""
        start = bisect_right(candidates, self.number, key=_element_number)
        return candidates[
            start : bisect_right(candidates, self.last, start, key=_element_number)
        ]


class Page:
    """A parsed HTML page, stored as lists of elements and trimmed text nodes in document order.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self._by_tag: dict[str, list[Element]] = defaultdict(list)
        self._classed: list[tuple[Element, str]] = []
        self._open = [Element(0, "", None, 0)]
        self._open_counts = defaultdict(int, {"": 1})
        self._count = 0
        self._nodes: list[str] = []
        offset = 0
        for token in MARKUP_PATTERN.finditer(html):
            if text := html[offset : token.start()]:
                self._nodes.append(_unescape_html(text).strip())
            offset = token.end()
            if token["closing"]:
                self._end(token["tag"].lower())
            elif token["tag"]:
                self._start(token["tag"].lower(), token["attributes"])
        self._nodes.append(_unescape_html(html[offset:]).strip())
        self._end("")

    def find(self, *tags: str, classed: str = "") -> list[Element]:
        """Find elements by tag name, by the class attribute regex `classed`, or by both."""
        if not classed:
            return sorted(
                (element for tag in tags for element in self._by_tag[tag]),
                key=_element_number,
            )
        matches = re.compile(classed, re.IGNORECASE).search
        return [
            e
            for e, classes in self._classed
            if (not tags or e.tag in tags) and matches(classes)
        ]

    def text(self, element: Element) -> str:
        """Return the element's text nodes, concatenated without a separator."""
        return "".join(self._nodes[element.text_start : element.text_end])

    def _start(self, tag: str, attributes: str) -> None:
        self._count += 1
        element = Element(self._count, tag, self._open[-1], len(self._nodes))
        self._by_tag[tag].append(element)
        self._open.append(element)
        self._open_counts[tag] += 1
        pairs = ATTRIBUTE_PATTERN.findall(attributes) if attributes else ()
        if classes := [value for name, value in pairs if name.lower() == "class"]:
            self._classed.append((element, _unescape_html(classes[-1])))
        is_self_closing = attributes.endswith("/") and not (
            pairs and pairs[-1][1].endswith("/")
        )
        if is_self_closing or tag in VOID_TAGS:
            self._end(tag)

    def _end(self, tag: str) -> None:
        target_depth = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_depth >= 0:
            element = self._open.pop()
            element.text_end, element.last = len(self._nodes), self._count
            self._open_counts[element.tag] -= 1


def table_pairs(page: Page, header_shift: int = 1) -> Pairs:
    """Yield a ('label (period)', value) pair for each non-empty table cell.

    The period is read from the header `header_shift` columns to the left of the cell.
    """
    theads = page.find("thead")
    tbodies = page.find("tbody")
    rows = page.find("tr")
    cells = page.find("td", "th")
    for table in page.find("table"):
        header_cells = [
            c
            for thead in table.descendants(theads)[:1]
            for c in thead.descendants(cells)
        ]
        periods = [page.text(cell) for cell in header_cells if cell.tag == "th"]
        period_by_index = dict(enumerate(periods, start=header_shift))
        for row in (table.descendants(tbodies) or [table])[0].descendants(rows):
            label, *values = [page.text(cell) for cell in row.descendants(cells)] or [
                ""
            ]
            for index, value in enumerate(values, start=1):
                if label and value not in EMPTY_CELLS:
                    yield f"{label} ({period_by_index.get(index, f'Column_{index}')})", value


def list_pairs(page: Page) -> Pairs:
    """Extract pairs from list items formatted as 'key: value'."""
    return _split_at_colon(
        page, _filter_descendants(page.find("li"), page.find("ul", "ol"))
    )


def div_pairs(page: Page) -> Pairs:
    """Extract pairs from value container divs formatted as 'key: value'."""
    return _split_at_colon(page, page.find("div", classed=VALUE_CONTAINER_PATTERN))


def span_pairs(page: Page) -> Pairs:
    """Extract pairs from value spans, keyed by the first label under the same parent."""
    labels = page.find(classed=SPAN_LABEL_PATTERN)
    for span in page.find("span", classed=VALUE_SPAN_PATTERN):
        label = _find_next_element(span.parent, labels)
        if label and label.number <= span.parent.last:
            yield page.text(label), page.text(span)


def section_pairs(page: Page) -> Pairs:
    """Pair each heading inside a panel with the next value element in document order."""
    value_elements = page.find(classed=PANEL_VALUE_PATTERN)
    panels = page.find("section", "div", classed=PANEL_PATTERN)
    for heading in _filter_descendants(
        page.find(classed=PANEL_HEADING_PATTERN), panels
    ):
        value_element = _find_next_element(heading, value_elements)
        if value_element and all(
            pair := (page.text(heading), page.text(value_element))
        ):
            yield pair


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Raised for a numeric entity with thousands of digits.
        return text


def _find_next_element(element: Element, candidates: list[Element]) -> Element | None:
    index = bisect_left(candidates, element.number + 1, key=_element_number)
    return candidates[index] if index < len(candidates) else None


def _filter_descendants(
    candidates: list[Element], containers: list[Element]
) -> list[Element]:
    descendants: list[Element] = []
    last_visited = 0
    for container in containers:
        if container.number > last_visited:
            descendants += container.descendants(candidates)
            last_visited = container.last
    return descendants


def _split_at_colon(page: Page, elements: list[Element]) -> Pairs:
    for element in elements:
        key, colon, value = page.text(element).partition(":")
        if colon:
            yield key.strip(), value.strip()
