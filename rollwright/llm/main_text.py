"""Extract the main text of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors with decaying weights.
Each container's score is penalized by its link density. The top-scoring container is selected, along with siblings
that score well or look like prose. Extraction is a single pass over the pages, with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollwright.llm.frames import to_valid_utf8
from rollwright.llm.page_tree import HEADINGS, Element, PageTree

# Tags, ARIA roles and class/id keywords that identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = (_COMMENT_WORDS | _ADVERT_WORDS).union(
    """aside banner breadcrumb breadcrumbs consent cookie cookies copyright foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup related share sharing side sidebar signup social
    subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "main", "text"}
# Headings of boilerplate sections, and labels shown above ads.
BOILERPLATE_TITLES = re.compile(
    r"(\d+ |reader )?comments( \(\d+\))?|\d+ (comment|replies|responses)|leave a (comment|reply)|share this"
    r"|related (articles|posts|stories)|you (may|might) also like|advertisement|sponsored( content| links)?",
    re.IGNORECASE,
)

_PARAGRAPH_TAGS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "blockquote",
    "figcaption",
    "caption",
    "address",
}
# These tags only structure an article's paragraphs, so scores propagate through them to the enclosing container.
_STRUCTURAL_TAGS = _PARAGRAPH_TAGS | {
    "ul",
    "ol",
    "dl",
    "table",
    "tbody",
    "thead",
    "tfoot",
    "tr",
    "figure",
    "hgroup",
}
# Classes such as "has-sidebar" or "tag-cookies" describe the content and do not identify a page region.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Suffixes often appended without a separator, as in "cookiebanner".
_CONTAINER_SUFFIX = re.compile(
    r"(?<=...)(?:area|banner|block|box|container|notice|section|wrap|wrapper)$"
)
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_HINT_WEIGHT = 25
_SIBLING_SCORE_RATIO = 0.2
_BYLINE_CHARS, _TEASER_CHARS = 60, 300
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row of ``pages``.

    The text is empty if the page is null, empty or all boilerplate. Pages are parsed in full regardless of length or
    depth, and score ties go to the first container. Duplicate rows and null ids or URLs pass through unchanged.
    Empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "") for html in html_batch], pa.string()
        )

    return pages.select(
        "page_id",
        "url",
        arrow_udf(extract_batch, "string")(to_valid_utf8(pages["html"])).alias("text"),
    )


def main_text(html: str) -> str:
    """Return the article text in document order, with whitespace collapsed to single spaces."""
    page = _CleanedPage(PageTree(html))
    scores = page.score_containers()
    return (
        page.text_of(page.with_siblings(max(scores, key=scores.get), scores))
        if scores
        else ""
    )


class _CleanedPage:
    """A page with boilerplate removed, plus the remaining text and link text lengths of each element."""

    def __init__(self, tree: PageTree):
        self._tree = tree
        self._names = {element: _name_words(element) for element in tree.elements}
        self._measure(set())
        self._openers = self._find_openers()
        self._measure(
            self._clutter(
                self._posts() | self._titled_boxes() | self._nested_articles()
            )
        )

    def score_containers(self) -> dict[Element, float]:
        """Compute the content score of each container that holds a paragraph."""
        lengths = Counter()
        comma_counts = Counter()
        raw_scores = Counter()
        containers = {None: None}
        for element in self._tree.elements:
            is_container = (
                element.block is element and element.tag not in _STRUCTURAL_TAGS
            )
            containers[element] = (
                element if is_container else containers[element.parent]
            )
        for element, text in self._texts:
            if not element.in_link:
                lengths[element.block] += len(text.strip())
                comma_counts[element.block] += sum(map(text.count, ",，、،"))
        for block, length in (+lengths).items():
            score = min(length / 25, 1) + min(length / 100, 3) + comma_counts[block]
            container = containers[block]
            for weight in _ANCESTOR_WEIGHTS:
                raw_scores[container] += weight * score
                if (container := containers[container.parent]) is None:
                    break
        return {
            element: (score + _HINT_WEIGHT * self._hints(element))
            * (1 - self._link_density(element))
            for element, score in raw_scores.items()
        }

    def with_siblings(
        self, best: Element, scores: dict[Element, float]
    ) -> set[Element]:
        """Return the article enclosing the best container, or else that container and its qualifying siblings."""
        ancestor = best
        while ancestor is not None:
            if ancestor.tag == "article":
                return {ancestor}
            ancestor = ancestor.parent
        threshold = _SIBLING_SCORE_RATIO * scores[best]
        while best.parent is not None and self._chars[best.parent] == self._chars[best]:
            best = best.parent
        is_one_paragraph = (
            self._blocks[best] == 1
            and best.tag == "div"
            and best.parent.parent is not None
        )

        def should_include(sibling: Element) -> bool:
            if self._link_density(sibling) > _PROSE_LINK_DENSITY:
                return False
            is_similar = sibling.tag == best.tag and sibling.attributes.get(
                "class"
            ) == best.attributes.get("class")
            is_continuation = is_similar and (
                best.tag == "section" or "class" in best.attributes or is_one_paragraph
            )
            is_prose = sibling.tag in _STRUCTURAL_TAGS and best.tag != "main"
            return (
                is_continuation
                or is_prose
                or scores.get(sibling, 0) >= max(threshold, 10)
            )

        return {
            best,
            *(
                other
                for other in self._tree.elements
                if other.parent is best.parent and should_include(other)
            ),
        }

    def text_of(self, selected: set[Element]) -> str:
        """Return the text of the selected elements, excluding nested link lists."""
        included = set(selected)
        for element in self._tree.elements:
            is_list = (
                element.tag in ("ul", "ol", "div", "section", "table")
                and self._links[element] > 1
            )
            if element.parent in included and not (
                is_list and self._link_density(element) > _MENU_LINK_DENSITY
            ):
                included.add(element)
        included &= self._shown
        texts = (
            text
            for element, text in self._tree.texts
            if text == " " or element in included
        )
        return " ".join("".join(texts).split())

    def _measure(self, excluded: set[Element]) -> None:
        self._shown = set(self._tree.elements) - excluded
        self._texts = [
            (element, text)
            for element, text in self._tree.texts
            if text != " " and element not in excluded
        ]
        self._chars, self._link_chars, self._links = Counter(), Counter(), Counter()
        self._blocks = Counter(
            {element.block: 1 for element, text in self._texts if text.strip()}
        )
        for element, text in self._texts:
            self._chars[element] += len(text.strip())
        for element in reversed(self._tree.elements):
            if n_chars := self._chars.get(element):
                if element.in_link:
                    self._link_chars[element], self._links[element] = n_chars, 1
                self._chars[element.parent] += n_chars
                self._link_chars[element.parent] += self._link_chars[element]
                self._links[element.parent] += self._links[element]
                self._blocks[element.parent] += self._blocks[element]

    def _find_openers(self) -> dict[Element, Element]:
        """Map each element with text to the innermost element containing its first non-blank text."""
        openers = {}
        for element, text in self._texts:
            ancestor = element if text.strip() else None
            while ancestor is not None and ancestor not in openers:
                openers[ancestor], ancestor = element, ancestor.parent
        return openers

    def _titled_boxes(self) -> set[Element]:
        """Find containers whose leading heading or entire text matches ``BOILERPLATE_TITLES``."""
        titles = {
            element.block
            for element, text in self._texts
            if len(text.strip()) == self._chars[element.block]
            and BOILERPLATE_TITLES.fullmatch(text.strip())
        }
        headings = (
            title for title in titles if title.tag in HEADINGS and title.tag != "h1"
        )
        containers = titles | {
            heading.parent
            for heading in headings
            if self._openers[heading.parent].block is heading
        }
        return {
            container for container in containers if container.tag in ("div", "section")
        }

    def _nested_articles(self) -> set[Element]:
        """Find articles nested in an article with its own paragraphs. The HTML standard treats these as comments."""
        nearest = {None: None}
        for element in self._tree.elements:
            nearest[element] = (
                element if element.tag == "article" else nearest[element.parent]
            )
        with_prose = {
            nearest[element] for element in self._openers if element.tag == "p"
        } - {None}
        return {
            other
            for other in self._openers
            if other.tag == "article" and nearest[other.parent] in with_prose
        }

    def _posts(self) -> set[Element]:
        """Detect unmarked user comments: siblings with the same tag and class that each start with a short byline."""
        openers, lengths = self._openers, Counter()
        for element, text in self._texts:
            if text.strip():
                lengths[element.block] += len(text)

        def has_byline(post: Element) -> bool:
            opener = openers[post]
            has_byline_markup = (
                opener.block.tag not in _PARAGRAPH_TAGS
                or opener.in_link
                or opener.tag in ("time", "cite")
            )
            is_short = lengths[opener.block] <= min(
                _BYLINE_CHARS, self._chars[post] - 1
            )
            return (
                is_short
                and has_byline_markup
                and opener.block.tag not in ("h1", "h2", "h3", "td", "th")
            )

        sibling_groups = defaultdict(list)
        for element in openers:
            if element.tag in ("div", "li", "article"):
                sibling_groups[
                    element.parent, element.tag, element.attributes.get("class")
                ].append(element)
        threads = (
            posts
            for posts in sibling_groups.values()
            if len(posts) > 1 and all(map(has_byline, posts))
        )
        page_chars = self._chars[self._tree.elements[0]]
        return {
            post
            for posts in threads
            if 2 * max(map(self._chars.get, posts)) < page_chars
            for post in posts
        }

    def _clutter(self, unmarked: set[Element]) -> set[Element]:
        """Return marked and ``unmarked`` boilerplate with its descendants. Headings in article headers are exempt."""
        elements = self._tree.elements
        wrappers = self._wrappers()
        with_heading = _with_ancestors(
            element for element in elements if element.tag in HEADINGS
        )
        boilerplate = set()
        in_article = set()
        in_header = set()
        for element in elements:
            parent = element.parent
            tag = element.tag
            names = self._names[element]
            if (
                tag in ("article", "main")
                or names & _ARTICLE_WORDS
                or parent in in_article
            ):
                in_article.add(element)
            is_header = tag == "header" or (
                "header" in names and tag in ("div", "section")
            )
            if (is_header and parent in in_article) or (
                parent in in_header and tag not in HEADINGS
            ):
                in_header.add(element)
                is_boilerplate = element not in with_heading
            else:
                is_boilerplate = (
                    is_header or element in unmarked or self._is_marked(element)
                )
            if parent in boilerplate or (is_boilerplate and element not in wrappers):
                boilerplate.add(element)
        return boilerplate

    def _wrappers(self) -> set[Element]:
        """Find content wrappers, which are exempt from boilerplate removal regardless of class or id.

        A wrapper contains the main element or the article with the headline, or else most of the page including the
        headline or first article. On pages with none of these, fall back to a form or layout container around the content.
        """
        elements = self._tree.elements
        with_h1 = _with_ancestors(
            element for element in elements if element.tag == "h1"
        )
        articles = [element for element in elements if element.tag == "article"]
        confirmed = _with_ancestors(
            [
                *with_h1.intersection(articles[:1]),
                *(other for other in elements if other.tag == "main"),
            ]
        )
        candidates = with_h1 | {
            other
            for other in _with_ancestors(articles[:1])
            if self._names[other].isdisjoint(_COMMENT_WORDS)
        }
        if not candidates and not confirmed:
            ancestors = _with_ancestors(
                other.parent
                for other in elements
                if self._hints(other) and not self._is_marked(other)
            )
            candidates = {
                other
                for other in ancestors
                if other.tag == "form" or self._hints(other)
            }
            candidates = {
                other
                for other in candidates
                if self._names[other].isdisjoint(_COMMENT_WORDS)
            }
        large = (
            other
            for other in candidates
            if 2 * self._prose_chars(other) > self._prose_chars(elements[0])
        )
        return confirmed | {
            other
            for other in large
            if other.tag not in ("header", "nav", "aside", "footer")
        }

    def _is_marked(self, element: Element) -> bool:
        attributes = element.attributes
        if element.tag in BOILERPLATE_TAGS or not attributes:
            return element.tag in BOILERPLATE_TAGS
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )
        # Avoid false positives: syntax highlighters use classes like "comment", and heading ids derive from their text.
        is_exempt = element.block.tag == "pre" or (
            element.tag in HEADINGS and "class" not in attributes
        )
        is_inline_link = (
            element.in_link
            and element.block.tag == "p"
            and self._prose_chars(element.block) > 0
        )
        has_keyword = not is_exempt and bool(
            self._names[element]
            & (_ADVERT_WORDS if is_inline_link else BOILERPLATE_WORDS)
        )
        has_aria_marker = (
            attributes.get("role") in BOILERPLATE_ROLES
            or attributes.get("aria-hidden") == "true"
        )
        return (
            is_hidden
            or has_keyword
            or has_aria_marker
            or any(name.startswith("data-ad-") for name in attributes)
        )

    def _hints(self, element: Element) -> int:
        is_main = element.tag == "main" or element.attributes.get("role") == "main"
        if element.tag == "article":
            return 0 if self._is_teaser(element) else 2
        return int(is_main or not CONTENT_WORDS.isdisjoint(self._names[element]))

    def _is_teaser(self, article: Element) -> bool:
        """Return whether the article is short and starts with a linked h2-h6 heading."""
        opener = self._openers.get(article, article)
        return (
            opener.in_link
            and opener.block.tag in HEADINGS - {"h1"}
            and self._chars[article] <= _TEASER_CHARS
        )

    def _prose_chars(self, element: Element) -> int:
        return self._chars[element] - self._link_chars[element]

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element is not None and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _name_words(element: Element) -> set[str]:
    names = [
        element.attributes.get(attribute) for attribute in ("class", "id", "itemprop")
    ]
    # Skip longer labels, which are titles and can contain arbitrary words.
    if (label := element.attributes.get("aria-label")) and label.count(" ") < 2:
        names.append(label)
    if not any(names):
        return set()
    words = _NAME_WORD.findall(
        _DESCRIPTIVE_CLASS.sub("", " ".join(filter(None, names)))
    )
    return {_CONTAINER_SUFFIX.sub("", word.lower()) for word in words}
