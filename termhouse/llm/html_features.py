"""Extract token features from the surrounding markup. Boilerplate hints are weighted features, not hard rules.

A hint's weight depends on the *container type* of the element it comes from. The class ``sidebar`` means something
different on a box of links than on the element that contains the headline and the paragraphs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from termhouse.llm.html_tokens import Element, Token

# Keywords in class names, ids and roles that trigger each hint, and tags whose name is itself a hint.
HINT_WORDS = {
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored",
    "comments": "comment commentlist comments replies reply respond",
    "footer": "contentinfo copyright footer",
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert alertdialog consent cookie cookies dialog gdpr modal notice notices popup",
    "offer": "newsletter signup subscribe",
    "related": "discussion recommended related",
    "sharing": "share sharing social",
    "sidebar": "complementary sidebar",
    "widget": "widget",
}
HINT_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_ROLE_BY_TAG = {
    "h1": "headline",
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), "heading"),
    **dict.fromkeys("p blockquote pre".split(), "prose"),
    **dict.fromkeys("li dt dd thead tr td th".split(), "item"),
}
# On these tags, ids and classes describe a topic or style, e.g. "related-work" or a table's "header" row.
_FREEFORM_NAME_TAGS = frozenset("h1 h2 h3 h4 h5 h6 thead tr th".split())
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its type.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HEADLINE = 1
_PARAGRAPH = 2
_MAIN = 4
_ARTICLE = 8
_LANDMARKS = {"h1": _HEADLINE, "p": _PARAGRAPH, "main": _MAIN, "article": _ARTICLE}
_MIN_SENTENCE_WORDS = 10


class TokenFeatures(NamedTuple):
    """A token's ``role``, its page ``zone``, and the ``hints`` of all its enclosing elements."""

    is_tag: bool
    role: str
    zone: str
    hints: frozenset[str]

    def features(self) -> list[str]:
        token_type = (
            "tag" if self.is_tag else "headline" if self.role == "headline" else "word"
        )
        suffixes = [
            "",
            self.role,
            self.zone,
            f"{self.role} {self.zone}",
            *sorted(self.hints),
        ]
        suffixes += sorted({f"any {hint.partition(' ')[2]}" for hint in self.hints})
        if token_type == "headline":
            suffixes += [f"{hint} {self.zone}" for hint in sorted(self.hints)]
        return [f"{token_type} {suffix}".strip() for suffix in suffixes]


def extract_token_features(
    tokens: Sequence[Token], elements: Sequence[Element], word_counts: Sequence[int]
) -> list[TokenFeatures]:
    """Return the features of each token. ``word_counts`` holds the number of words per token."""
    contexts = _build_element_contexts(tokens, elements, word_counts)
    token_features = []
    for _, block in groupby(zip(tokens, word_counts), lambda pair: pair[0].breaks):
        block = [(token, count, contexts[token.element]) for token, count in block]
        n_words = sum(count for _, count, _ in block)
        n_link_words = sum(count for _, count, context in block if context.linked)
        block_type = (
            "links"
            if 3 * n_link_words > 2 * n_words
            else "long" if n_words >= _MIN_SENTENCE_WORDS else "short"
        )
        for token, _, (role, _, zone, hints) in block:
            if token.tag:
                role = (
                    _ROLE_BY_TAG.get(token.tag, "block")
                    if token.breaks
                    else f"inline {block_type}"
                )
            elif role != "headline":
                role = block_type if block_type == "links" else f"{role} {block_type}"
            token_features.append(TokenFeatures(bool(token.tag), role, zone, hints))
    return _assign_opening_roles(token_features, word_counts)


def _assign_opening_roles(
    token_features: list[TokenFeatures], word_counts: Sequence[int]
) -> list[TokenFeatures]:
    """Assign the ``opening`` role to the tags between a heading and its first long block. In marked content, the two
    may be separated by a byline or a table of contents."""
    heading_idx = None
    for idx in (idx for idx, count in enumerate(word_counts) if count):
        _, role, zone, _ = token_features[idx]
        if role.endswith("long") and heading_idx is not None:
            token_features[heading_idx:idx] = [
                item._replace(role="opening") if item.is_tag else item
                for item in token_features[heading_idx:idx]
            ]
        if role.startswith("head"):
            heading_idx = idx
        elif role.endswith("long") or zone not in ("article", "marked"):
            heading_idx = None
    return token_features


class _ElementContext(NamedTuple):
    role: str
    linked: bool
    zone: str
    hints: frozenset[str]


@lru_cache(maxsize=1 << 10)
def _classify_element(name: str, attributes: str) -> tuple[frozenset[str], bool, bool]:
    """Return an element's hints, whether they might just be topic words, and whether it is marked as content."""
    attribute_values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }

    def get_attribute_words(*keys: str) -> set[str]:
        labels = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attribute_values.get(key, "") for key in keys)
        )
        return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)}

    type_words = get_attribute_words("class", "role", "itemprop")
    id_words = get_attribute_words("id")
    hints = {
        _HINT_BY_WORD[word] for word in (type_words | id_words) & _HINT_BY_WORD.keys()
    }
    is_topic = name in _FREEFORM_NAME_TAGS or (
        name == "section" and len(id_words) > 1 and not type_words
    )
    if name in HINT_TAGS:
        hints.add(f"<{name}>")
    if "hidden" in attribute_values or "display:none" in attribute_values.get(
        "style", ""
    ).replace(" ", ""):
        hints, is_topic = {"hidden"}, False
    return (
        frozenset(hints),
        is_topic,
        name == "main" or not hints and bool((type_words | id_words) & CONTENT_WORDS),
    )


def _build_element_contexts(
    tokens: Sequence[Token], elements: Sequence[Element], word_counts: Sequence[int]
) -> list[_ElementContext]:
    """Return the role, link flag, zone and hints shared by the tokens of each element."""
    in_link = [False] * len(elements)
    non_link_words = [0] * len(elements)
    landmarks = [_LANDMARKS.get(element.name, 0) for element in elements]
    for idx, element in enumerate(elements):
        in_link[idx] = element.name == "a" or in_link[element.parent]
    for token, count in zip(tokens, word_counts):
        non_link_words[token.element] += 0 if in_link[token.element] else count
    for idx in range(len(elements) - 1, 0, -1):
        non_link_words[elements[idx].parent] += non_link_words[idx]
        landmarks[elements[idx].parent] |= landmarks[idx]
    has_main_content = [
        bool(mask & _HEADLINE and mask & _PARAGRAPH or mask & _MAIN)
        for mask in landmarks
    ]

    def get_container_type(idx: int, is_topic: bool) -> str:
        exceeds_header_size = non_link_words[idx] > min(
            non_link_words[0] / 3, 2 * _MIN_SENTENCE_WORDS
        )
        is_whole_page = (
            landmarks[idx] & _ARTICLE and non_link_words[idx] == non_link_words[0]
        )
        if (
            is_whole_page
            or elements[idx].name in ("html", "body")
            or (has_main_content[idx] and exceeds_header_size)
        ):
            return "frame"
        if is_topic:
            return "topic"
        if not landmarks[idx] & _PARAGRAPH:
            return "box"
        return (
            "bulk"
            if non_link_words[idx]
            > min(2 * non_link_words[0] / 3, 6 * _MIN_SENTENCE_WORDS)
            else "text"
        )

    roles = ["loose"]
    hints = [frozenset()]
    article_roots = [0]
    content_roots = [0]
    for idx, (name, attributes, parent) in enumerate(elements[1:], 1):
        own_hints, is_topic, is_content = _classify_element(name, attributes)
        # Exclude teasers, which have neither a headline with a paragraph nor a fifth of the page's words.
        is_candidate = (
            has_main_content[idx] or 5 * non_link_words[idx] >= non_link_words[0]
        )
        roles.append(_ROLE_BY_TAG.get(name, roles[parent]))
        hints.append(
            hints[parent]
            | {f"{hint} {get_container_type(idx, is_topic)}" for hint in own_hints}
            if own_hints
            else hints[parent]
        )
        article_roots.append(
            idx * is_candidate if name == "article" else article_roots[parent]
        )
        content_roots.append(
            content_roots[parent] or idx * (is_content and is_candidate)
        )

    def score(idx: int) -> tuple:
        has_only_frame_hints = all(hint.endswith("frame") for hint in hints[idx])
        return (
            (has_main_content[idx], has_only_frame_hints, non_link_words[idx], -idx)
            if idx
            else ()
        )

    best_article, best_content = (
        max(set(roots), key=score) for roots in (article_roots, content_roots)
    )
    if best_article and (
        score(best_article) >= score(best_content)
        or content_roots[best_article] == best_content
        and score(best_article)[:2] >= score(best_content)[:2]
    ):
        zones = (
            "article" if idx == best_article else "outside" for idx in article_roots
        )
    else:
        zones = (
            "marked" if idx else "outside" if best_content else "unmarked"
            for idx in content_roots
        )
    return list(map(_ElementContext, roles, in_link, zones, hints))
