"""Parse an HTML page into block-level elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
        "header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object option script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that identify boilerplate, comments or the article itself.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination paywall popup promo recommended related search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
DISCUSSION_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Words that only describe an element's position or layout, as in `top-ad-slot`.
FILLER_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons container form global inner item links list "
    "outer page panel posts primary reader section site slot stories text thread top unit user "
    "wrap wrapper".split()
)
# Keywords that can also be the suffix of a topic name, as in `binary-search`.
AMBIGUOUS_WORDS = frozenset(
    "discussion foot related search sharing side social".split()
)
# Prefixes that are enough to classify a class name as boilerplate, as in `ad-leaderboard`.
BOILERPLATE_PREFIXES = frozenset(
    "ad ads advert comment cookie newsletter promo".split()
)
CONJUNCTIONS = frozenset(("and", "with"))
# Class names that describe a state or topic rather than the element, such as `has-sidebar`.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateMark(IntEnum):
    """How strongly an element's markup indicates that it is boilerplate."""

    NONE = 0
    # Partial name match, as in `side-effects`.
    HINTED = 1
    # Full name match, as in `cookie-notice`.
    NAMED = 2
    TAGGED = 3


@dataclass(eq=False)
class Element:
    """A block-level element. Counts include the text of its entire subtree.

    `anchor` holds the tokens of its id when the id is its only boilerplate signal.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    mark: BoilerplateMark = BoilerplateMark.NONE
    landmark: bool = False
    discussion: bool = False
    in_comments: bool = False
    anchor: tuple[str, ...] = ()
    weight: float = 1.0
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of characters that are inside links."""
        return min(self.linked / max(self.characters, 1), 1.0)


@dataclass(frozen=True)
class TextBlock:
    """Text between two block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements, parents before children, and its visible text blocks."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass(frozen=True)
class _OpenTag:
    tag: str
    element: Element
    unseen: bool
    linked: bool
    # True inside an inline element whose name fully matches boilerplate. Reset by each block tag.
    set_aside: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html")]
        self.blocks: list[TextBlock] = []
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (current_tag := self._open[-1].element.tag) in IMPLIED_END_TAGS.get(
                tag, ()
            ) or (current_tag == "p" and tag != "br"):
                self.handle_endtag(current_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        names = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else {}
        )
        mark = self._mark(tag, names)
        parent = self._open[-1]
        element, in_boilerplate = parent.element, False
        if tag in BLOCK_TAGS:
            mark = max(mark, BoilerplateMark.NAMED) if parent.set_aside else mark
            element = _create_element(
                tag, element, attributes.get("class", ""), mark, names
            )
            self.elements.append(element)
        else:
            in_code = self._open_counts["pre"] or self._open_counts["code"]
            in_boilerplate = parent.set_aside or (
                mark >= BoilerplateMark.NAMED and not in_code
            )
        is_hidden = parent.unseen or tag in IGNORED_TAGS or _is_hidden(attributes)
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self._open.append(_OpenTag(tag, element, is_hidden, in_link, in_boilerplate))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self._open_counts[tag] else tag
        while closed_tag != tag:
            if (closed_tag := self._open[-1].tag) in BLOCK_TAGS:
                self.end_block()
            self._open_counts[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unseen and not current.set_aside:
            self._parts.append(data)
            self._linked += len(data.strip()) if current.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do, since the base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a text block, unless it is blank."""
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(TextBlock(self._open[-1].element, text, self._linked))
        self._parts, self._linked = [], 0

    def _mark(self, tag: str, names: dict[tuple[str, ...], str]) -> BoilerplateMark:
        # A header inside an article contains its title, so it is not boilerplate.
        exempt_name = "header" if self._open_counts["article"] else None
        if tag in BOILERPLATE_TAGS and tag != exempt_name:
            # Forms get a weaker mark because some sites wrap the whole page in one.
            return BoilerplateMark.NAMED if tag == "form" else BoilerplateMark.TAGGED
        marks = (
            _classify_name(
                tuple(token for token in tokens if token != exempt_name),
                attribute == "id",
            )
            for tokens, attribute in names.items()
        )
        return max(marks, default=BoilerplateMark.NONE)


def tokenize_name(name: str) -> tuple[str, ...]:
    """Split a name in any case style into lowercase tokens."""
    return tuple(map(str.lower, NAME_WORD_PATTERN.findall(name)))


def _tokenize_attributes(attributes: dict[str, str]) -> dict[tuple[str, ...], str]:
    """Map each tokenized id, class, role and itemprop name to its source attribute."""
    return {
        tokenize_name(name): attribute
        for attribute in ("id", "class", "role", "itemprop")
        for name in MODIFIER_CLASS_PATTERN.sub(
            "", attributes.get(attribute, "")
        ).split()
    }


def _classify_name(tokens: tuple[str, ...], is_id: bool) -> BoilerplateMark:
    """Classify a tokenized name as a full, partial or no boilerplate match.

    A class name can fully match on its first or last token. Ids are often derived from titles, so
    all their non-filler tokens must match.
    """
    keywords = [token for token in tokens if token not in FILLER_WORDS]
    matches = [
        token in BOILERPLATE_WORDS or token in DISCUSSION_WORDS for token in keywords
    ]
    if not any(matches):
        return BoilerplateMark.NONE
    is_suffix_match = (
        matches[-1]
        and keywords[-1] not in AMBIGUOUS_WORDS
        and CONJUNCTIONS.isdisjoint(tokens)
    )
    is_full_match = (
        all(matches)
        or not is_id
        and (is_suffix_match or tokens[0] in BOILERPLATE_PREFIXES)
    )
    return BoilerplateMark.NAMED if is_full_match else BoilerplateMark.HINTED


def _create_element(
    tag: str, parent: Element, classes: str, mark: BoilerplateMark, names: dict
) -> Element:
    tokens = {token for name in names for token in name}
    is_landmark = tag in ("article", "main", "h1") or not ARTICLE_WORDS.isdisjoint(
        tokens
    )
    element = Element(
        tag, parent, classes, mark, is_landmark, not DISCUSSION_WORDS.isdisjoint(tokens)
    )
    has_article_name = any(name and ARTICLE_WORDS.issuperset(name) for name in names)
    if mark == BoilerplateMark.HINTED and (
        tag in ("article", "main") or has_article_name
    ):
        element.mark = BoilerplateMark.NONE
    elif mark and tag not in BOILERPLATE_TAGS:
        matched_names = [name for name in names if _classify_name(name, is_id=False)]
        element.anchor = (
            matched_names[0]
            if [names[name] for name in matched_names] == ["id"]
            else ()
        )
    return element


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attributes
        and HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
