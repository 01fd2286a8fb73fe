"""Main content extraction by DOM tree scoring.

Each paragraph is scored on its length and comma count, and its score is propagated to its ancestors
with decaying weights. An element's score is then discounted by its link density. The top-scoring
container is selected, along with any siblings that continue the article.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.batches import iter_values
from feedlens.llm.extraction.clutter import find_boilerplate, class_and_id_tokens
from feedlens.llm.extraction.tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page

# Tag names and class/id tokens that indicate article content.
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_LIST_TAGS = frozenset("blockquote dl figure ol table ul".split())

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTAINER_BONUS = 5
_ARTICLE_BONUS = 25
_MIN_PARAGRAPH_LENGTH = 25
_SIBLING_SCORE_RATIO = 0.2
_SIBLING_SCORE_THRESHOLD = 15
_PROSE_LINK_DENSITY = 0.33
_MENU_LINK_DENSITY = 0.8


class _Paragraph(NamedTuple):
    owner: Element
    text: str
    linked: int

    def points(self) -> float:
        """Score up to 1 for reaching the minimum length, 1 per comma, and up to 3 for length."""
        commas = sum(map(self.text.count, ",，、،"))
        return (
            min(len(self.text) / _MIN_PARAGRAPH_LENGTH, 1)
            + commas
            + min(len(self.text) / 100, 3)
        )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _paragraphs(page: Page) -> Iterator[_Paragraph]:
    boilerplate = find_boilerplate(page)
    for owner, texts in page.blocks:
        content = [text for text in texts if text.element not in boilerplate]
        if words := "".join(text.characters for text in content).split():
            link_text = "".join(
                text.characters + " " for text in content if text.element.in_link
            )
            joined = " ".join(words)
            yield _Paragraph(
                owner, joined, min(len(" ".join(link_text.split())), len(joined))
            )


class _ScoredPage:
    """A page's paragraphs, with the score, text length and link text length of each element."""

    def __init__(self, page: Page):
        self._elements = page.elements
        self._paragraphs = list(_paragraphs(page))
        self._points = Counter()
        self._length = Counter()
        self._linked = Counter()
        self._prose = Counter()
        self._headlines = Counter()
        self._children = defaultdict(list)
        for paragraph in self._paragraphs:
            owner = paragraph.owner
            points = paragraph.points()
            self._length[owner] += len(paragraph.text)
            self._linked[owner] += paragraph.linked
            self._prose[owner] += owner.tag not in HEADING_TAGS
            self._headlines[owner] += owner.tag == "h1"
            containers = islice(
                _self_and_ancestors(owner), owner.tag in PARAGRAPH_TAGS, None
            )
            for container, weight in zip(containers, _ANCESTOR_WEIGHTS):
                self._points[container] += points * weight
        # Iterate in reverse to total each subtree before its parent. Children end up reversed too.
        for element in reversed(self._elements[1:]):
            if element in self._length:
                self._children[element.parent].append(element)
                for totals in (
                    self._length,
                    self._linked,
                    self._prose,
                    self._headlines,
                ):
                    totals[element.parent] += totals[element]

    def article(self) -> list[str]:
        """Return the paragraphs of the best container and related siblings, in document order."""
        if not self._paragraphs:
            return []
        best = max(self._points, key=self._score)
        container = self._widened(best)
        selected = {container}
        if container.tag not in ("article", "main"):
            threshold = max(
                _SIBLING_SCORE_THRESHOLD, self._score(best) * _SIBLING_SCORE_RATIO
            )
            selected.update(self._siblings(container, threshold))
        for element in self._elements:
            if element.parent in selected and not self._is_menu(element):
                selected.add(element)
        return [
            paragraph.text
            for paragraph in self._paragraphs
            if paragraph.owner in selected
        ]

    def _link_density(self, element: Element) -> float:
        return self._linked[element] / max(self._length[element], 1)

    def _score(self, element: Element) -> float:
        """Score an element, adding markup bonuses if it has prose and discounting link density."""
        has_article_hint = not _ARTICLE_NAMES.isdisjoint(
            {element.tag, *class_and_id_tokens(element)}
        )
        has_title = element.tag == "article" and self._headlines[element] > 0
        bonus = _CONTAINER_BONUS * (element.parent is not None) + _ARTICLE_BONUS * (
            has_article_hint + has_title
        )
        points = self._points[element] + (bonus if self._prose[element] else 0)
        return points * (1 - self._link_density(element))

    def _widened(self, candidate: Element) -> Element:
        """Expand ``candidate`` to its enclosing article, or else to its outermost wrapper."""
        if article := next(
            (e for e in _self_and_ancestors(candidate) if e.tag == "article"), None
        ):
            return article
        for element in _self_and_ancestors(candidate):
            is_fragment = element.tag in _LIST_TAGS or element.tag in (
                "li",
                "tbody",
                "tr",
            )
            is_wrapped = self._length[element.parent] == self._length[element]
            if element.tag == "main" or not (is_fragment or is_wrapped):
                break
        return element

    def _siblings(self, container: Element, threshold: float) -> Iterator[Element]:
        """Yield siblings that score well, are prose or match ``container``, plus their headings."""
        classes = container.attributes.get("class")
        next_selected = False
        for sibling in self._children[container.parent]:
            if self._prose[sibling]:
                same_markup = (sibling.tag, sibling.attributes.get("class")) == (
                    container.tag,
                    classes,
                )
                is_continuation = same_markup and (
                    bool(classes) or container.tag == "section"
                )
                is_eligible = (
                    is_continuation
                    or sibling.tag in PARAGRAPH_TAGS
                    or sibling.tag in _LIST_TAGS
                )
            else:
                is_eligible = next_selected and not (
                    self._headlines[sibling] and self._headlines[container]
                )
            is_prose = is_eligible and self._link_density(sibling) < _PROSE_LINK_DENSITY
            if (
                next_selected := sibling is container
                or is_prose
                or self._score(sibling) >= threshold
            ):
                yield sibling

    def _is_menu(self, element: Element) -> bool:
        is_container = (
            element.tag in ("div", "ol", "section", "table", "ul")
            and self._prose[element]
        )
        return bool(is_container) and self._link_density(element) > _MENU_LINK_DENSITY


def extract_article(html: str) -> str:
    """Extract the main text from a single HTML page."""
    return "\n".join(_ScoredPage(Page(html)).article())


def extract_main_text(html: Column | str) -> Column:
    """Extract the article text from a full page, removing markup, scripts, styles and boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a newline. Returns an empty string if the page is null, is empty or has no article. Ties go
    to the first container. This is a projection that depends only on the input value: there is no
    shuffle, and each task holds one page's tree in memory at a time.
    """

    @F.arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(page or "") for page in iter_values(pages)), pa.string()
        )

    return extract_articles(html)
