"""Extract the main article of a web page by scoring its DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. A container's total is then discounted by its link density.
The best container is kept, along with any siblings that continue the article.

Class names and ids that indicate menus, adverts or comments only down-weight their subtrees, so an
ancestor of the best container is never removed because of its name. Inside that container, an
element is removed for its name only on a full match, or on a single-word match combined with high
link density. If no prose remains, a fallback pass scores the elements marked as boilerplate by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.llm.frames import map_slices, clean_text
from scripflow.llm.page_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    BoilerplateMark,
    TextBlock,
    tokenize_name,
    parse_page,
)
from scripflow.session import ensure_min_partitions

COMMAS = ",，、،"
SENTENCE_ENDS = tuple(".!?。")
# Fraction of a paragraph's score added to each enclosing container, nearest first.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
LANDMARK_BONUS = 2.0
# Score multiplier for a marked element's subtree. Any hint of reader comments counts as NAMED.
MARK_WEIGHTS = {
    BoilerplateMark.NONE: 1.0,
    BoilerplateMark.HINTED: 0.25,
    BoilerplateMark.NAMED: 0.001,
    BoilerplateMark.TAGGED: 0.0,
}
# Minimum sibling score relative to the best container; higher if the sibling is styled differently.
SIBLING_SCORE_RATIO = 0.2
DISSIMILAR_SIBLING_SCORE_RATIO = 0.6
# Headings that identify a boilerplate section when its markup does not.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments?|comentarios|commentaires|kommentare|leave a \w+"
    r"|related(?: articles| posts| stories)?|advertisement|sponsored|newsletter)[\W\d]*+",
    re.IGNORECASE,
)
# A group of blocks above this link density is treated as a link list.
MAX_LINK_DENSITY = 0.5
MAX_HINTED_LINK_DENSITY = 0.25
LINK_GROUP_TAGS = CONTAINER_TAGS - {"td"} | {"dl", "ol", "table", "ul"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from `html`, without a shuffle.

    Blocks are separated by newlines. The text is empty if the page is null, empty or contains only
    boilerplate. Malformed markup is parsed on a best-effort basis, and null ids and URLs are
    preserved.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        return {
            "text": [
                "\n".join(extract_main_blocks(html))
                for html in batch["text"].to_pylist()
            ]
        }

    key_cols = F.col("page_id").cast("long"), F.col("url").cast("string")
    html_df = pages.select(*key_cols, clean_text("html"))
    return map_slices(
        ensure_min_partitions(html_df),
        extract_batch,
        "page_id long, url string, text string",
    )


def extract_main_blocks(html: str) -> list[str]:
    """Return the article's text blocks in document order. Ties go to the first container."""
    elements, blocks = parse_page(html)
    _update_marks_from_headings(elements, blocks)
    selected = _select_article_blocks(
        elements, blocks, _find_best_container(elements, blocks, BoilerplateMark.HINTED)
    )
    if any(map(_is_sentence, selected)) or any(
        e.tag == "article" and not e.mark for e in elements
    ):
        return [block.text for block in selected]
    # Name-based filtering left no prose, so retry on the excluded blocks, allowing NAMED containers.
    selected_set = set(selected)
    excluded = [
        block
        for block in blocks
        if block not in selected_set and not block.element.in_comments
    ]
    best = _find_best_container(elements, excluded, BoilerplateMark.NAMED)
    if (
        _score(best)
        and len(fallback := _select_article_blocks(elements, blocks, best)) > 1
    ):
        selected = fallback if any(map(_is_sentence, fallback)) else selected
    return [block.text for block in selected]


def _update_marks_from_headings(
    elements: list[Element], blocks: list[TextBlock]
) -> None:
    """Mark sections with a boilerplate heading, and unmark elements whose id matches their heading."""
    heading_texts = {
        block.element: block.text
        for block in blocks
        if block.element.tag in HEADING_TAGS
    }
    for previous, heading in pairwise(elements):
        if text := heading_texts.get(heading):
            starts_section = heading.parent is previous and previous.tag in (
                "div",
                "section",
            )
            if heading.tag == "h1" or not BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                for element in (heading, previous) if starts_section else (heading,):
                    if element.anchor and element.anchor == tokenize_name(text):
                        element.mark = BoilerplateMark.NONE
            elif starts_section and not previous.landmark:
                previous.mark, previous.discussion = BoilerplateMark.NAMED, True


def _select_article_blocks(
    elements: list[Element], blocks: list[TextBlock], best: Element
) -> list[TextBlock]:
    """Unmark `best` and its ancestors, rescore without boilerplate, and return the article blocks."""
    for wrapper in (best, *_ancestors(best)):
        wrapper.mark = BoilerplateMark.NONE
    boilerplate = _find_marked_subtrees(elements, BoilerplateMark.NAMED)
    blocks = [block for block in blocks if block.element not in boilerplate]
    best = _expand_container(
        _find_best_container(elements, blocks, BoilerplateMark.HINTED)
    )

    article_elements = {best}
    link_lists = _find_link_lists(elements)
    for element in elements[1:]:
        in_article = element.parent in article_elements and element not in link_lists
        if (
            in_article
            or element.parent is best.parent
            and _is_article_continuation(element, best)
        ):
            article_elements.add(element)
    return [
        block
        for block in blocks
        if block.element in article_elements or _is_adjacent_prose(block, best)
    ]


def _find_best_container(
    elements: list[Element], blocks: list[TextBlock], max_mark: BoilerplateMark
) -> Element:
    """Return the highest-scoring container whose own mark is no stronger than `max_mark`."""
    _propagate_weights(elements)
    _aggregate_text_counts(elements, blocks)
    _propagate_scores(elements, blocks)
    candidates = (
        element
        for element in elements
        if _is_container(element) and element.mark <= max_mark
    )
    return max((elements[0], *candidates), key=_score)


def _propagate_weights(elements: list[Element]) -> None:
    """Multiply the mark weights down the tree.

    If every landmark is inside a marked subtree, the marks above them count only as hints.
    """
    marked = _find_marked_subtrees(elements, BoilerplateMark.HINTED)
    landmarks = {e for e in elements if e.landmark and not e.mark and e.tag != "h1"}
    fallback_landmarks = landmarks if landmarks <= marked else ()
    for element in elements[1:]:
        mark = (
            BoilerplateMark.NAMED
            if element.mark == BoilerplateMark.HINTED and element.discussion
            else element.mark
        )
        element.weight = element.parent.weight * MARK_WEIGHTS[mark]
        if element.parent.in_comments or (
            element.discussion and element.mark >= BoilerplateMark.NAMED
        ):
            element.in_comments = True
        elif element in fallback_landmarks and (
            element.weight or element.tag == "main"
        ):
            element.weight = MARK_WEIGHTS[BoilerplateMark.HINTED]


def _find_marked_subtrees(
    elements: list[Element], min_mark: BoilerplateMark
) -> set[Element]:
    marked = set()
    for element in elements:
        if element.mark >= min_mark or element.parent in marked:
            marked.add(element)
    return marked


def _aggregate_text_counts(elements: list[Element], blocks: list[TextBlock]) -> None:
    for element in elements:
        element.blocks = element.characters = element.linked = element.points = 0
    for block in blocks:
        block.element.blocks += 1
        block.element.characters += len(block.text)
        block.element.linked += block.linked
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.characters += element.characters
        element.parent.linked += element.linked


def _propagate_scores(elements: list[Element], blocks: list[TextBlock]) -> None:
    nearest_container = {None: None}
    for element in elements:
        nearest_container[element] = (
            element if _is_container(element) else nearest_container[element.parent]
        )
    for block in blocks:
        length = len(block.text)
        container = nearest_container[block.element]
        points = min(length / 25, 1) + length / 100 + sum(map(block.text.count, COMMAS))
        points *= max(1 - block.linked / length, 0) * block.element.weight
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if container:
                container.points += weight * points
                container = nearest_container[container.parent]


def _is_container(element: Element) -> bool:
    """Check whether an element is a candidate container.

    An element with a single block is treated as a paragraph, unless it is a landmark or the root.
    """
    is_landmark_or_root = element.landmark or element.parent is None
    return element.tag in CONTAINER_TAGS and element.blocks >= (
        1 if is_landmark_or_root else 2
    )


def _score(element: Element) -> float:
    bonus = LANDMARK_BONUS if element.landmark else 1.0
    return element.points * (1 - element.link_density) * bonus


def _expand_container(best: Element) -> Element:
    """Expand `best` to its enclosing `article`, then through any wrappers with no other blocks."""
    best = next(
        (
            ancestor
            for ancestor in (best, *_ancestors(best))
            if ancestor.tag == "article"
        ),
        best,
    )
    while best.parent and best.parent.blocks == best.blocks:
        best.parent.points = best.points
        best.parent.landmark |= best.landmark
        best = best.parent
    return best


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    """Check whether a sibling matches the best container's markup or scores high enough to keep."""
    if sibling.link_density > _allowed_link_density(sibling):
        return False
    if sibling.tag == "h1":
        return True
    same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    if same_markup and (best.classes or best.tag == "section"):
        return True
    min_ratio = (
        SIBLING_SCORE_RATIO
        if same_markup or sibling.landmark
        else DISSIMILAR_SIBLING_SCORE_RATIO
    )
    is_eligible = sibling.landmark >= best.landmark and not sibling.mark
    return is_eligible and _score(sibling) >= min_ratio * _score(best) > 0


def _is_adjacent_prose(block: TextBlock, best: Element) -> bool:
    """Check whether a block is a heading or sentence next to a non-landmark best container."""
    is_adjacent = (
        best.parent in (block.element, block.element.parent) and not best.landmark
    )
    if not is_adjacent or block.element.mark or block.linked > len(block.text) / 4:
        return False
    return (
        block.element.tag in HEADING_TAGS
        or block.element.tag == "p"
        and _is_sentence(block)
    )


def _is_sentence(block: TextBlock) -> bool:
    return len(block.text) > 80 or block.text.endswith(SENTENCE_ENDS)


def _find_link_lists(elements: list[Element]) -> set[Element]:
    """Return the groups that exceed their link density limit after excluding nested link lists."""
    link_lists = set()
    excluded_counts = {element: [0, 0] for element in elements}
    for element in reversed(elements[1:]):
        excluded_chars, excluded_linked = excluded_counts[element]
        max_linked = _allowed_link_density(element) * (
            element.characters - excluded_chars
        )
        if (
            element.tag in LINK_GROUP_TAGS or element.mark
        ) and element.linked - excluded_linked > max_linked:
            link_lists.add(element)
            excluded_chars = element.characters
            excluded_linked = element.linked
        excluded_counts[element.parent][0] += excluded_chars
        excluded_counts[element.parent][1] += excluded_linked
    return link_lists


def _allowed_link_density(element: Element) -> float:
    return MAX_HINTED_LINK_DENSITY if element.mark else MAX_LINK_DENSITY


def _ancestors(element: Element) -> Iterator[Element]:
    while element := element.parent:
        yield element
