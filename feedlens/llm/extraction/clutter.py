"""Boilerplate detection based on a page's HTML markup."""

import re
from collections.abc import Iterator, Sequence

from feedlens.llm.extraction.tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles, and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies disqus foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split()
)
# Boilerplate tokens that can also appear in real headings, such as "Side effects".
_AMBIGUOUS_NAMES = frozenset("foot header navigation related side social".split())
# Tokens that mark a class as a layout or topic modifier, such as "has-sidebar".
_QUALIFIERS = frozenset("and category has no tag with without".split())

_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


def _split_name(name: str) -> set[str]:
    return {part.lower() for part in _NAME_PART.findall(name)}


def class_and_id_tokens(element: Element) -> set[str]:
    """Return an element's lowercase class and id tokens, skipping names with a qualifier."""
    tokens = set()
    for attribute in ("class", "id"):
        for name in (element.attributes.get(attribute) or "").split():
            parts = _split_name(name)
            if parts.isdisjoint(_QUALIFIERS):
                tokens |= parts
    return tokens


def _find_content_wrappers(elements: Sequence[Element]) -> set[Element]:
    """Return each ``main``, each ``article`` or ``form`` with an ``h1``, and their ancestors."""
    h1_ancestors, wrappers = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        is_article_body = element.tag in ("article", "form") and element in h1_ancestors
        if element.tag == "main" or is_article_body or element in wrappers:
            wrappers.update((element, element.parent))
    return wrappers


def _find_heading_anchors(page: Page) -> Iterator[Element]:
    """Yield link anchors: headings and sections whose id is just a slug of the heading text."""
    for heading, texts in page.blocks:
        if heading.tag not in HEADING_TAGS:
            continue
        tokens = _split_name("".join(text.characters for text in texts))
        if tokens - _BOILERPLATE_NAMES:
            candidates = {heading, heading.parent, *(text.element for text in texts)}
            yield from (
                e
                for e in candidates
                if _split_name(e.attributes.get("id") or "") == tokens
            )


def find_boilerplate(page: Page) -> set[Element]:
    """Return menus, headers, footers, sidebars, notices, ads, forms, comments and their descendants.

    Article and table headers count as content, and content wrappers are kept regardless of their
    class or id. Class and id names in code blocks are ignored, as they only highlight syntax.
    """
    wrappers = _find_content_wrappers(page.elements)
    anchors = set(_find_heading_anchors(page))
    table_heads = {element for element in page.elements if element.tag == "thead"}
    in_article = set()
    in_code = set()
    boilerplate = set()
    for element in page.elements:
        markers = {element.tag} & _BOILERPLATE_TAGS
        if element.tag in ("code", "pre") or (
            element.tag == "span" and element.parent in in_code
        ):
            in_code.add(element)
        elif element.attributes:
            names = class_and_id_tokens(element) & _BOILERPLATE_NAMES
            markers |= names - _AMBIGUOUS_NAMES if element in anchors else names
            markers |= {element.attributes.get("role")} & _BOILERPLATE_ROLES
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        if (
            element in in_article
            or element.tag == "th"
            or element.parent in table_heads
        ):
            markers.discard("header")
        if element.parent in boilerplate or (markers and element not in wrappers):
            boilerplate.add(element)
    return boilerplate
