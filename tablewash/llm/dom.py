"""Parse HTML into a tree of block elements with the visible text in the leaf nodes."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple, Self

TEXT = "#text"

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = frozenset(
    "main article section div center ul ol dl table tr figure details summary address".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_HIDDEN_TAGS = frozenset(
    "title script style noscript template iframe svg video audio button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie|footer|header"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sidebar"
    r"|social|sponsor|sponsored|subscribe|widget)s?(?![a-z])"
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Elements nested beyond this depth still end a text block, but get no node of their own.
_MAX_DEPTH = 64


@dataclass(eq=False)
class Node:
    """An HTML element, or a text block if `tag` is TEXT.

    Attributes:
        name: The element's class attribute, lowercased and without digits.
        is_furniture: Whether the tag, class, id or role marks the element as boilerplate.
        link_chars: Number of characters of `text` inside links.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list[Self] = field(default_factory=list)

    def walk(self) -> Iterator[Self]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse_page(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # Drop an unterminated tag, as browsers do. Calling close() would reparse it in quadratic time.
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html) + "\n")
    builder.end_block()
    return builder.open[0].node


def _normalize_names(names: str) -> str:
    return re.sub(r"\d+|(?<=[a-z])(?=[A-Z])", "-", names).lower()


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    is_unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [_OpenElement("", Node("body"), False)]
        self.n_open = Counter()
        self.depth = 0
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS or tag == "hr":
            self.end_block()
            while (
                open_tag := self.open[-1].node.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, node, is_hidden = self.open[-1]
        name = ""
        is_boilerplate = tag in _BOILERPLATE_TAGS
        if attr_values := {
            key: value or ""
            for key, value in attrs
            if key in ("class", "id", "role", "hidden", "style")
        }:
            name, *id_and_role = (
                _normalize_names(attr_values.get(key, ""))
                for key in ("class", "id", "role")
            )
            # Heading ids are generated from the heading text, so they do not indicate boilerplate.
            is_boilerplate |= any(
                map(
                    _BOILERPLATE_NAME_PATTERN.search,
                    [name] if tag in HEADING_TAGS else [name, *id_and_role],
                )
            )
            is_hidden |= "hidden" in attr_values or bool(
                _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
            )
        if tag in _BLOCK_TAGS and self.depth < _MAX_DEPTH and not is_hidden:
            node.children.append(node := Node(tag, name, is_boilerplate))
            self.depth += 1
        elif not (self.n_open["pre"] or self.n_open["code"]):
            is_hidden |= is_boilerplate
        self.open.append(_OpenElement(tag, node, is_hidden or tag in _HIDDEN_TAGS))
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        is_open = self.n_open[tag]
        while is_open:
            if self.open[-1].node is not self.open[-2].node:
                self.end_block()
                self.depth -= 1
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1
            is_open = closed_tag != tag

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_unseen:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.n_open["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.open[-1].node.children.append(
                Node(TEXT, text=text, link_chars=self.link_chars)
            )
        self.pieces, self.link_chars = [], 0
