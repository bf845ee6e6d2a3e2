"""Parse possibly malformed HTML into an element tree and its visible text blocks."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags, grouped by how they affect the text around and inside them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_STRUCTURE = HEADINGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = TEXT_STRUCTURE | frozenset(
    "address article aside center dialog div fieldset footer form header hr main menu nav "
    "search section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# Elements implicitly closed by each start tag. Any block tag also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*"[^"]*+" | =\s*'[^']*+' | [^>] )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_MAX_LABEL_WORDS = 2


@dataclass(eq=False)
class Element:
    """A block element. `names` holds its class, id, role, itemprop and short aria-label."""

    tag: str
    names: str
    parent: "Element | None"


class Block(NamedTuple):
    """Text between block boundaries. `linked` is the number of characters inside links."""

    element: Element
    text: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    unseen: bool


def parse_page(
    source: str, should_skip: Callable[[str, str], bool]
) -> tuple[list[Element], list[Block]]:
    """Parse HTML into block elements (parents first) and text blocks in page order.

    An inline or custom element and its contents are skipped if `should_skip(tag, names)` is true.
    """
    builder, position = _PageBuilder(should_skip), 0
    while match := _MARKUP.search(source, position):
        builder.add_text(source[position : match.start()])
        closing, tag, attributes = match.groups("")
        tag, position = tag.lower(), match.end()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if closing:
            builder.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                source, position
            )
            position = end_tag.end() if end_tag else len(source)
    builder.add_text(source[position:])
    builder.end_block()
    return builder.elements, builder.blocks


def _extract_names(attributes: dict[str, str]) -> str:
    """Join the naming attributes. Long aria-labels describe content, not role, so are skipped."""
    names = [attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes]
    label_words = attributes.get("aria-label", "").split()
    return " ".join(
        names + label_words if len(label_words) <= _MAX_LABEL_WORDS else names
    )


class _PageBuilder:
    def __init__(self, should_skip: Callable[[str, str], bool]):
        self._is_insert = should_skip
        self.elements = [Element("body", "", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].unseen:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._linked += len(text) if self._stack[-1].in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._stack[-1].element, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "br" or tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _BLOCK_TAGS:
            tags_to_close = {"p", *HEADINGS, *_IMPLIED_END_TAGS.get(tag, ())}
            while (current_tag := self._stack[-1].element.tag) in tags_to_close:
                self.close(current_tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return

        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        _, element, in_link, skipped = self._stack[-1]
        names = _extract_names(attrs) if attrs else ""
        if tag in _BLOCK_TAGS:
            element = Element(tag, names, element)
            self.elements.append(element)
        elif names or "-" in tag:
            skipped = skipped or self._is_insert(tag, names)
        hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
        in_link = "href" in attrs if tag == "a" else in_link
        self._stack.append(
            _OpenElement(
                tag, element, in_link, skipped or hidden or tag in _NON_TEXT_TAGS
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
