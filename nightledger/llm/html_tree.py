"""A lenient, non-recursive parser that splits HTML into elements and text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements start a new text block; void elements have no content.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The root element represents these tags, whether or not the page opens and closes them.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as "has-sidebar" describes an element's contents rather than its role.
_STATE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no)[-_]\S+")
_MARKUP_START = re.compile(r"<[a-zA-Z!/?]")
# HTMLParser raises on unknown marked sections and character references with thousands of digits.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element; ``names`` holds the lowercase words from its class, id and role."""

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    hidden: bool = False
    depth: int = 0
    in_link: bool = False
    block: "Element | None" = None


class TextRun(NamedTuple):
    """Decoded text directly inside ``element``; runs sharing a ``block`` number are contiguous."""

    block: int
    element: Element
    text: str


class Page(NamedTuple):
    """A parsed page, with elements in preorder (root first) and text runs in document order."""

    elements: list[Element]
    runs: list[TextRun]


def parse(html: str) -> Page:
    """Parse any string as HTML.

    Unclosed elements end with their parent. Unmatched end tags and truncated markup are ignored.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", _MARKED_SECTION.sub("<!", html)))
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    return builder.page


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element, then each of its ancestors up to the root."""
    while element:
        yield element
        element = element.parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("body")
        root.block = root
        self.page = Page([root], [])
        self._current = root
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._block_number = 0
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self._block_number += 1
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block)
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block_number += 1
        if tag in HEADINGS and self._current.block.tag in HEADINGS:
            self._close(self._current.block)
        elif self._open_by_tag[tag]:
            self._close(self._open_by_tag[tag][-1])

    def handle_data(self, data: str) -> None:
        self.page.runs.append(TextRun(self._block_number, self._current, data))
        self._after_line_break &= data.isspace()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        self._block_number += self._after_line_break
        self.handle_data(" ")
        self._after_line_break = True

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._current
        element = Element(tag, parent, depth=parent.depth + 1)
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if attrs:
            names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            parts = _NAME_PART.findall(_STATE_CLASS.sub("", names))
            element.names = frozenset(part.lower() for part in parts)
            style = attrs.get("style", "").replace(" ", "").lower()
            element.hidden = "hidden" in attrs or "display:none" in style
        self.page.elements.append(element)
        self._open_by_tag[tag].append(element)
        self._current = element

    def _close(self, element: Element) -> None:
        while self._current.depth >= element.depth:
            self._open_by_tag[self._current.tag].pop()
            self._current = self._current.parent
