"""Linear-time parser that splits HTML, including malformed markup, into leaf text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by how browsers parse and render them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend"
    " li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Open blocks that each start tag implicitly closes. <p> is handled separately by the parser.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>? )""",
    re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I
)
_SEMANTIC_ATTRIBUTES = (
    "class",
    "id",
    "role",
    "itemprop",
    "data-testid",
    "data-component",
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element with its semantic attribute values (`names`) and nearest enclosing `block`."""

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    names: str = ""
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """Text between two block tags, with the innermost element that contains all of it."""

    text: str
    element: Element
    link_share: float


def _extract_semantic_names(attrs: dict[str, str]) -> str:
    """Collect the attribute values that describe an element's role.

    A multi-word `aria-label` is treated as free text and ignored.
    """
    names = [attrs[name] for name in _SEMANTIC_ATTRIBUTES if name in attrs]
    names += [
        "ad" for name in attrs if name == "data-ad" or name.startswith("data-ad-")
    ]
    if attrs.get("aria-label", "").isalpha():
        names.append(attrs["aria-label"])
    if attrs.get("aria-hidden") == "true":
        names.append("decoration")
    return " ".join(names)


class _BlockParser:
    def __init__(self) -> None:
        self.current = Element("html")
        self.current.block = self.current
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def text(self, raw: str) -> None:
        if raw and not self.current.unseen:
            decoded = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append((decoded, self.current))

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            non_blank = [
                (size, parent)
                for fragment, parent in fragments
                if (size := len(fragment.strip()))
            ]
            first_parent = non_blank[0][1]
            element = (
                first_parent
                if all(parent is first_parent for _, parent in non_blank)
                else first_parent.block
            )
            link_chars = sum(size for size, parent in non_blank if parent.in_link)
            self.blocks.append(
                Block(text, element, link_chars / sum(size for size, _ in non_blank))
            )

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag in BLOCK_TAGS and tag not in ("html", "body"):
            self.end_block()
            tags_to_close = (
                {"p", *_IMPLIED_END_TAGS.get(tag, ())}
                if tag not in ("button", "label")
                else ()
            )
            while self.current.block.tag in tags_to_close:
                self._close_through(self.current.block.tag)
        is_self_closing = raw_attrs.endswith("/") and (
            tag == "svg" or self._open["svg"]
        )
        if tag in _VOID_TAGS or tag in ("html", "head", "body") or is_self_closing:
            return
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        parent = self.current
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        self.current = Element(
            tag,
            parent,
            parent.block,
            _extract_semantic_names(attrs) if attrs else "",
            parent.in_link or (tag == "a" and "href" in attrs),
            parent.unseen or tag in _NON_TEXT_TAGS or is_hidden,
        )
        if tag in BLOCK_TAGS:
            self.current.block = self.current
        self.elements.append(self.current)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.current.block.tag in HEADING_TAGS:
            tag = self.current.block.tag
        block = self.current.block
        if self._open[tag]:
            self._close_through(tag)
        if tag == "p" or (self.current.block is not block and not block.unseen):
            self.end_block()


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks in document order, and all elements with parents before children.

    Character references are decoded. Each run of whitespace in a block, including line breaks,
    is collapsed to a single space.
    """
    parser = _BlockParser()
    position = int(html.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(html, position):
        parser.text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, raw_attrs = match.groups("")
        if is_end_tag:
            parser.end(tag.lower())
        elif end_pattern := _RAW_TEXT_END_PATTERNS.get(tag.lower()):
            if not raw_attrs.endswith("/"):
                position = end_pattern.search(html, position).start()
        elif tag:
            parser.start(tag.lower(), raw_attrs)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks, parser.elements
