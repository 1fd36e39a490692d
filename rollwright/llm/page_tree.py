"""Parse a web page into an element tree, tolerating badly nested tags."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag groups from the HTML standard: block-level elements, void elements, and elements whose content is never
# rendered as page text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noscript",
    "noembed",
    "noframes",
)
# Rules for omitted end tags: start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    block: Element | None = None
    in_link: bool = False


class PageTree(HTMLParser):
    """A parsed page, with ``elements`` in preorder and ``texts`` as (element, text) pairs in document order.

    Character references are decoded, and a space is inserted at every block boundary and line break.
    """

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, html: str):
        super().__init__()
        root = Element("body", {}, None)
        root.block = root
        self.elements = [root]
        self._open = [root]
        self._n_open = Counter()
        self.texts: list[tuple[Element, str]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        if tag in ("br", "hr"):
            self.texts.append((parent, " "))
        if tag not in _VOID_TAGS:
            attributes = dict(attrs)
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            element = Element(tag, attributes, parent, parent.block, in_link)
            if tag in BLOCK_TAGS:
                element.block = element
            self.elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        n_remaining = self._n_open[tag] - 1
        while 0 <= n_remaining < self._n_open[tag]:
            self._n_open[self._open.pop().tag] -= 1
        if tag in BLOCK_TAGS or tag == "br":
            self.texts.append((self._open[-1], " "))

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in _RAW_TEXT_TAGS:
            self.texts.append((self._open[-1], data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Older versions of ``HTMLParser`` raise an error."""
        return self.parse_bogus_comment(i, report)

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if any(self._n_open[tag] for tag in tags_to_close):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in tags_to_close | scope_tags
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)
