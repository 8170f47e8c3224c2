"""Parse possibly malformed HTML into leaf blocks of visible text, in linear time."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Inline elements, void elements (no end tag), and elements whose content is not rendered as text.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb rp
    rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_SKIPPED_TAGS = "script style title template noscript iframe textarea select svg canvas object".split()
# Skipped elements that can nest inside themselves. For the others, only the end tag is matched.
_NESTABLE_TAGS = ("template", "svg", "object")
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(
        rf"<({'/?' if tag in _NESTABLE_TAGS else '/'}){tag}(?![\w-])[^>]*+>?", re.I
    )
    for tag in _SKIPPED_TAGS
}
# Truncate to eight digits, already out of Unicode range; thousands exceed Python's int parsing limit.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Open elements that a start tag implicitly closes. Any block-level tag closes <p> and <head>.
_ALWAYS_CLOSED_TAGS = frozenset({"p", "head"})
_IMPLIED_END_TAGS = {
    "li": _ALWAYS_CLOSED_TAGS | {"li"},
    "dt": _ALWAYS_CLOSED_TAGS | {"dt", "dd"},
    "dd": _ALWAYS_CLOSED_TAGS | {"dt", "dd"},
    "td": _ALWAYS_CLOSED_TAGS | {"td", "th"},
    "th": _ALWAYS_CLOSED_TAGS | {"td", "th"},
    "tr": _ALWAYS_CLOSED_TAGS | {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
        | !--(?: -?> | .*?(?:-->|\Z) )
        | [!?/] [^>]*+ >?
    )""",
    re.DOTALL | re.VERBOSE,
)


class Element(NamedTuple):
    """A block-level element. `parent` indexes an earlier element; the root is its own parent."""

    parent: int
    tag: str
    attributes: str
    depth: int


class Block(NamedTuple):
    """Text directly within an element. `closed` counts levels closed since the previous block."""

    element: int
    text: str
    link_share: float
    closed: int


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element(0, "", "", 0)])
    blocks: list[Block] = field(default_factory=list)


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self.open_elements = [0]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.in_link, self.link_chars = False, 0
        self.last_depth = self.lowest_depth = 0

    def text(self, fragment: str) -> None:
        if "&" in fragment:
            fragment = html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", fragment))
        self.pieces.append(fragment)
        self.link_chars += self.in_link * len(fragment)

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            link_density = min(1.0, self.link_chars / len(text))
            closed_levels = self.last_depth - self.lowest_depth
            self.page.blocks.append(
                Block(self.open_elements[-1], text, link_density, closed_levels)
            )
            self.last_depth = self.lowest_depth = len(self.open_elements)
        self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        stack = self.open_elements
        while elements[stack[-1]].tag in _IMPLIED_END_TAGS.get(
            tag, _ALWAYS_CLOSED_TAGS
        ):
            self._close_innermost()
        elements.append(Element(stack[-1], tag, attributes, len(stack)))
        stack.append(len(elements) - 1)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        still_open = self.open_tags[tag] > 0
        while still_open:
            still_open = self._close_innermost() != tag

    def _close_innermost(self) -> str:
        tag = self.page.elements[self.open_elements.pop()].tag
        self.open_tags[tag] -= 1
        self.lowest_depth = min(self.lowest_depth, len(self.open_elements))
        return tag


def _find_skipped_element_end(source: str, position: int, tag: str) -> int:
    """Return the end offset of the `tag` element whose content starts at `position`."""
    depth = 1
    for tag_match in _SKIPPED_TAG_PATTERNS[tag].finditer(source, position):
        depth += -1 if tag_match[1] else not tag_match[0].endswith("/>")
        if not depth:
            return tag_match.end()
    return len(source)


def parse_page(source: str) -> Page:
    """Parse HTML into ordered blocks, decoding character references and collapsing whitespace."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            builder.text(source[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            builder.in_link = not closing
        elif tag == "br":
            builder.text(" ")
        elif tag in _SKIPPED_TAG_PATTERNS:
            if not closing and not attributes.endswith("/"):
                position = _find_skipped_element_end(source, position, tag)
        elif tag not in _INLINE_TAGS:
            builder.end_block()
            if closing:
                builder.end(tag)
            elif tag not in _VOID_TAGS:
                builder.start(tag, attributes)
    builder.text(source[position:])
    builder.end_block()
    return builder.page
