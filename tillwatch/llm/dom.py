"""Parse HTML into a tree of block elements and their text. Like a browser, the parser accepts any string."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Block-level elements, split into layout containers and text blocks.
CONTAINER_TAGS = frozenset(
    """article aside button center details dialog div dl fieldset figure footer form header main menu nav
    ol section select table td ul""".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr""".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _TEXT_BLOCK_TAGS
_BREAK_TAGS = frozenset(["br", "hr"])

# Void elements, and structural elements that appear once per page.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none|visibility\s*:\s*hidden"""
)
_ADVERT_PATTERN = re.compile(
    r"""\sclass\s*=\s*["']?(?:[\w-]++\s++)*?(?:ads?|adsbygoogle|advert(?:isement)?)(?![\w=-])"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    parent: int
    tag: str
    attributes: str


class Block(NamedTuple):
    element: int
    text: str
    link_chars: int


class Page:
    """A parsed page: its text ``blocks``, and its ``elements`` in document order (pre-order from the root).

    Block text has its character references decoded and its whitespace collapsed to single spaces. Scripts,
    styles, comments, hidden elements and inline adverts are excluded from the text.
    """

    def __init__(self, source: str):
        self.elements = [Element(0, "body", "")]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag, index of the element that owns its text, whether that text is hidden).
        self._open = [("", 0, False)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        tokens = _MARKUP_PATTERN.split(
            _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", source)
        )
        self._add_text(tokens[0])
        for is_end_tag, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(html.unescape(text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open_count.get("a") else 0
            )

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._finish_block()
        elif tag in _BLOCK_TAGS:
            self._finish_block()
            while (current_tag := self.elements[self._open[-1][1]].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(current_tag)
            self.elements.append(Element(self._open[-1][1], tag, attributes))
            self._push(tag, len(self.elements) - 1, attributes)
        elif tag not in _IGNORED_TAGS:
            self._push(tag, self._open[-1][1], attributes)

    def _push(self, tag: str, element_idx: int, attributes: str) -> None:
        self._open.append(
            (tag, element_idx, self._open[-1][2] or _is_hidden(tag, attributes.lower()))
        )
        self._open_count[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An unmatched end tag closes nothing."""
        if tag in _BLOCK_TAGS:
            self._finish_block()
        while self._open_count.get(tag) and (
            tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1
            if closed_tag == tag:
                return


def _is_hidden(tag: str, attributes: str) -> bool:
    if (
        tag not in _BLOCK_TAGS
        and "class" in attributes
        and _ADVERT_PATTERN.search(attributes)
    ):
        return True
    return ("hidden" in attributes or "none" in attributes) and _HIDDEN_PATTERN.search(
        attributes
    ) is not None
