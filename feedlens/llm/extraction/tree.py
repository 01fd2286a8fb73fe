"""Parse possibly malformed HTML into an element tree and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph-level elements, as opposed to containers of paragraphs.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)

# Elements that start a new text block.
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header
    hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and elements whose content is excluded from the text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An element node. The root represents the body and has no parent."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    attributes: dict[str, str | None] = field(default_factory=dict)
    hidden: bool = False
    in_link: bool = False


class Text(NamedTuple):
    """A decoded text node and its innermost enclosing element."""

    characters: str
    element: Element


class Block(NamedTuple):
    """The text nodes between two block boundaries, and their enclosing block element."""

    owner: Element
    texts: list[Text]


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    return (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


class Page(HTMLParser):
    """A parsed page, with ``elements`` in pre-order and visible ``blocks`` in document order.

    Parsing is iterative and takes constant time per tag, so deeply nested markup is safe.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._texts: list[Text] = []
        self._after_break = False
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS and not self._innermost(*_SKIPPED_TAGS):
            self._end_block()
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if (depth := self._innermost(*tags_to_close)) > self._innermost(
                *scope_tags
            ):
                self._close(depth)
            self._close(
                self._innermost("p", *(HEADING_TAGS if tag in PARAGRAPH_TAGS else ()))
            )
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._start(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(tag)
        # A misnested inline end tag must not close blocks opened inside that element.
        if (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or depth > self._block_depths[-1]
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._texts.append(Text(data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def _break_line(self) -> None:
        """Treat one line break as whitespace and two in a row as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _innermost(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _start(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent, depth = self._open[-1], len(self._open)
        hidden = parent.hidden or _is_hidden(tag, attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.elements.append(Element(tag, parent, attributes, hidden, in_link))
        self._open.append(self.elements[-1])
        self._depths[tag].append(depth)
        if tag in _BLOCK_TAGS:
            self._block_depths.append(depth)

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. The root is never closed."""
        while depth and len(self._open) > depth:
            if (element := self._open[-1]).tag in _BLOCK_TAGS:
                if not element.hidden:
                    self._end_block()
                self._block_depths.pop()
            self._open.pop()
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]

    def _end_block(self) -> None:
        if self._texts:
            self.blocks.append(Block(self._open[self._block_depths[-1]], self._texts))
        self._texts, self._after_break = [], False
