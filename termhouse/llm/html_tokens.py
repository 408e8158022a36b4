"""Tokenize HTML into tags and text runs and build the element tree in a single linear pass."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Element categories from the HTML standard.
_RAW_TEXT_TAGS_PATTERN = "script|style|title|textarea|noscript|noframes|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd tr td th option".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?|(?P<raw>{_RAW_TEXT_TAGS_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)(?![\w-])[^>]*+>?|\Z)"
    rf"|(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+[0-9]{8,}+;?|(?<=&#)0{8,}(?=[0-9])")


class Element(NamedTuple):
    """An HTML element. ``parent`` is the index of an earlier element; element 0 is the document root."""

    name: str
    attributes: str
    parent: int


class Token(NamedTuple):
    """A tag or decoded ``text`` run belonging to ``element``. ``breaks`` is true for tags that separate blocks."""

    tag: str
    breaks: bool
    text: str
    element: int


class _OpenElementStack:
    """Tracks open elements and implicitly closes those whose end tags are optional in HTML."""

    def __init__(self) -> None:
        self.all, self.innermost = [Element("", "", 0)], 0
        self._open: Counter[str] = Counter()

    def start(self, name: str, attributes: str) -> int:
        if (
            name in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return self.innermost
        if name not in _INLINE_TAGS:
            self.end("p")
        if name in _SIBLING_CLOSED_TAGS and self.all[self.innermost].name == name:
            self.end(name)
        self.all.append(Element(name, attributes, self.innermost))
        self.innermost = len(self.all) - 1
        self._open[name] += 1
        return self.innermost

    def end(self, name: str) -> int:
        closed_name, element_idx = "", self.innermost
        while self._open[name] and closed_name != name:
            closed_name, _, self.innermost = self.all[element_idx := self.innermost]
            self._open[closed_name] -= 1
        return element_idx


def _decode_char_refs(text: str) -> str:
    """Decode character references, sanitizing overlong ones first: Python won't parse ints with thousands of digits."""
    if "&#" in text:
        text = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: "�" if match[0][0] == "&" else "", text
        )
    return html.unescape(text)


def tokenize(page: str) -> tuple[list[Token], list[Element]]:
    """Return a page's tokens and elements, skipping comments, declarations, scripts, styles and the title."""
    stack = _OpenElementStack()
    tokens = []
    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            tokens.append(
                Token(
                    "",
                    False,
                    _decode_char_refs(page[position : match.start()]),
                    stack.innermost,
                )
            )
        position = match.end()
        if match["name"]:
            name = match["name"].lower()
            element_idx = (
                stack.end(name)
                if match["slash"]
                else stack.start(name, match["attributes"])
            )
            tokens.append(Token(name, name not in _INLINE_TAGS, "", element_idx))
    if position < len(page):
        tokens.append(
            Token("", False, _decode_char_refs(page[position:]), stack.innermost)
        )
    return tokens, stack.all
