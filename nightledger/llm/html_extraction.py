"""Extract the main text of web pages by scoring the element tree.

Boilerplate elements are first filtered out by tag, class, id or role. Each remaining paragraph is
scored on its length and comma count, and its points propagate to its ancestors with a weight that
decays at each level. A container's score is its total points discounted by its link density. The
highest-scoring container is selected, along with any siblings that appear to continue the article.
"""

from collections import Counter
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.blocks import Columns, annotate
from nightledger.llm.corpus import sanitize_text
from nightledger.llm.html_tree import (
    HEADINGS,
    Element,
    Page,
    iter_self_and_ancestors,
    parse,
)

# Tags whose content is not prose, and tags that mark boilerplate around an article.
_NON_PROSE_TAGS = frozenset(
    """audio button canvas iframe noscript object option script select style svg template textarea
    title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    respond share sharing side sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_CONTENT_TAGS = frozenset(("article", "main"))
_PARAGRAPH_TAGS = HEADINGS | {"blockquote", "p", "pre"}
_GROUP_TAGS = frozenset("div dl ol section table ul".split())

# Fraction of a paragraph's points added to its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_TITLE_FACTOR = 2
_BOXED_FACTOR = 0.75
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75


class _Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. The text is empty if ``html`` is null or contains no prose.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return {"text": [extract_article(html) for html in batch["html"].to_pylist()]}

    sanitized_df = pages_df.selectExpr("page_id", "url", sanitize_text("html"))
    return annotate(
        sanitized_df, ["page_id", "url"], extract_batch, "text string", text="html"
    )


def extract_article(html: str) -> str:
    """Extract the article text from a single page; see :func:`extract_main_text`."""
    page = parse(html)
    blocks = _build_text_blocks(page, _find_boilerplate(page))
    if not blocks:
        return ""
    article_elements = _ElementScores(page, blocks).article_elements()
    return "\n".join(
        block.text for block in blocks if block.element in article_elements
    )


class _ElementScores:
    """Text length, link text length and accumulated points for each element of a page."""

    def __init__(self, page: Page, blocks: list[_Block]):
        self._elements = page.elements
        self._chars = Counter()
        self._link_chars = Counter()
        self._points = Counter()
        self._own_paragraphs = Counter()
        self._titled = {
            block.element.parent for block in blocks if block.element.tag == "h1"
        }
        for block in blocks:
            self._chars[block.element] += len(block.text)
            self._link_chars[block.element] += block.link_chars
        for element in reversed(page.elements[1:]):
            self._chars[element.parent] += self._chars[element]
            self._link_chars[element.parent] += self._link_chars[element]
        for block in blocks:
            self._pass_up(block)

    def article_elements(self) -> set[Element]:
        """Select the best container, related siblings and their descendants, excluding menus."""
        best = max(self._points, key=self._score)
        if self._link_density(best) > _MENU_LINK_DENSITY and not _is_content(best):
            return set()
        min_points = _SIBLING_SCORE_RATIO * self._points[best]
        container = next(
            (el for el in iter_self_and_ancestors(best) if el.tag == "article"), best
        )
        has_title = container in self._titled
        while (
            container.tag not in _CONTENT_TAGS
            and self._chars[container.parent] == self._chars[container]
        ):
            container = container.parent
        selected = set()
        for element in self._elements:
            if element is container or (
                element.parent in selected and not self._is_menu(element)
            ):
                selected.add(element)
            elif element.parent is container.parent and (
                container in selected or not has_title
            ):
                if self._continues(container, element, min_points):
                    selected.add(element)
        return selected

    def _pass_up(self, block: _Block) -> None:
        length, container = len(block.text), block.element
        comma_count = sum(map(block.text.count, ",，、"))
        points = (
            min(length / _FULL_PARAGRAPH_CHARS, 1) + comma_count + min(length // 100, 3)
        )
        is_paragraph = (
            container.tag in _PARAGRAPH_TAGS or self._chars[container] == length
        )
        if is_paragraph and container.parent and container.tag not in _CONTENT_TAGS:
            container = container.parent
        self._own_paragraphs[container] += length >= _FULL_PARAGRAPH_CHARS
        for weight, ancestor in zip(
            _ANCESTOR_WEIGHTS, iter_self_and_ancestors(container), strict=False
        ):
            self._points[ancestor] += weight * points

    def _score(self, element: Element) -> float:
        points = self._points[element] * (
            _TITLE_FACTOR if element in self._titled else 1
        )
        if not self._own_paragraphs[element] and not _is_content(element):
            # Text found only in nested containers is more often a comment thread than an article.
            points *= _BOXED_FACTOR
        if points and _is_content(element):
            points += _CONTENT_BONUS
        return points * (1 - self._link_density(element))

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _is_menu(self, element: Element) -> bool:
        return (
            element.tag in _GROUP_TAGS
            and self._link_density(element) > _MENU_LINK_DENSITY
        )

    def _continues(
        self, container: Element, sibling: Element, min_points: float
    ) -> bool:
        """Return whether a sibling continues the article.

        Siblings of an ``article`` or ``main`` element must have the same tag and names.
        """
        same_markup = (sibling.tag, sibling.names) == (container.tag, container.names)
        is_prose = (
            self._own_paragraphs[sibling] > 1 and self._points[sibling] >= min_points
        )
        if self._link_density(sibling) > _PROSE_LINK_DENSITY:
            return False
        if container.tag in _CONTENT_TAGS:
            return same_markup and is_prose
        is_fragment = (
            self._own_paragraphs[container] == 1 and container not in self._titled
        )
        is_next_part = same_markup and (
            bool(container.names) or container.tag == "section" or is_fragment
        )
        is_paragraph = sibling.tag in _PARAGRAPH_TAGS
        return is_prose or is_next_part or is_paragraph or _is_content(sibling)


def _is_content(element: Element) -> bool:
    return element.tag in _CONTENT_TAGS or not _CONTENT_NAMES.isdisjoint(element.names)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements to exclude regardless of their text.

    Some pages wrap everything in a form or a class such as ``sidebar-layout``, so ancestors of a
    ``main`` element, or of content containing the page title, are not treated as boilerplate.
    Headings in the content's own header are also retained.
    """
    nearest_content, wrappers = {None: None}, set()
    for element in page.elements:
        has_content_hint = _is_content(element) and _BOILERPLATE_NAMES.isdisjoint(
            element.names
        )
        is_content = element.tag in _CONTENT_TAGS or (
            has_content_hint and element.tag in _GROUP_TAGS
        )
        nearest_content[element] = (
            element if is_content else nearest_content[element.parent]
        )
        if element.tag in ("main", "h1"):
            for ancestor in iter_self_and_ancestors(nearest_content[element]):
                if ancestor in wrappers or ancestor.tag in _BOILERPLATE_TAGS - {"form"}:
                    break
                wrappers.add(ancestor)

    excluded, header_elements = set(), set()
    for element in page.elements[1:]:
        markers = (element.names & _BOILERPLATE_NAMES) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if (
            element.parent in excluded
            or element.hidden
            or element.tag in _NON_PROSE_TAGS
        ):
            excluded.add(element)
        elif element in wrappers:
            continue
        elif markers - {"header"} or (markers and not nearest_content[element]):
            excluded.add(element)
        elif (
            markers or element.parent in header_elements
        ) and element.tag not in HEADINGS:
            header_elements.add(element)
    return excluded | header_elements


def _build_text_blocks(page: Page, excluded: set[Element]) -> list[_Block]:
    blocks = []
    included_runs = (run for run in page.runs if run.element not in excluded)
    for _, group in groupby(included_runs, attrgetter("block")):
        runs = list(group)
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.element.in_link
            )
            blocks.append(_Block(runs[0].element.block, text, link_chars))
    return blocks
