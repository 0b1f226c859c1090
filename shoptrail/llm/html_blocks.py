"""Split HTML into leaf blocks: the text segments that a browser would render separately."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML element categories: block-level, void (no end tag), and skipped (no readable text).
_BLOCK = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_PART = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+(?![a-z])|[0-9][a-z0-9]*")
# Class names that describe a state or topic, such as "has-sidebar", rather than the element's role.
_MODIFIER = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category|overflow)[-_A-Z]\S*"
    r"|\S+-(?:open|closed|enabled|disabled)(?!\S))"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error when parsing integers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


class Block(NamedTuple):
    """A leaf text block, with whitespace collapsed.

    ``path`` holds the ancestor tags and the tokens of their classes, ids and roles. ``parent`` is
    the parent element's number, ``depth`` counts the enclosing block elements, and
    ``shared_depth`` counts those shared with the previous block. ``article`` is the number of the
    outermost enclosing ``<article>``, or 0 if there is none.
    """

    text: str
    path: frozenset[str]
    parent: int
    depth: int
    shared_depth: int
    article: int
    link_share: float


class _Element(NamedTuple):
    """An open element. The last four fields describe the innermost block element."""

    tag: str
    path: frozenset[str]
    unread: bool
    article: int
    block: str
    number: int
    parent: int
    depth: int


def split_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """Return a page's non-empty blocks in order, restricting paths to ``known`` names if given.

    Tolerates malformed HTML: missing end tags are inferred and unmatched ones are ignored.
    """
    parser = _BlockParser(known)
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html).replace("<![", "<!("))
    parser.close()
    parser.end_block()
    return parser.blocks


def compute_ancestor_distances(blocks: list[Block], anchor: int) -> np.ndarray:
    """For each block, count the levels from the anchor's parent up to their common ancestor.

    Blocks inside the anchor's parent have distance 0.
    """
    shared_depths = np.array([block.shared_depth for block in blocks])
    before = np.minimum.accumulate(shared_depths[anchor:0:-1])[::-1]
    after = np.minimum.accumulate(shared_depths[anchor + 1 :])
    depth = blocks[anchor].depth
    return np.maximum(depth - 1 - np.concatenate([before, [depth], after]), 0)


class _BlockParser(HTMLParser):
    def __init__(self, known: frozenset[str] | None):
        super().__init__()
        self.known = known
        self.blocks: list[Block] = []
        self.stack = [_Element("", frozenset(), False, 0, "", 0, 0, 0)]
        self.open = Counter()
        self.elements = self.shared_depth = self.linked = 0
        self.pieces: list[str] = []
        self.holder: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = _is_block(tag)
        if is_block:
            self.end_block()
            while (
                open_tag := self.stack[-1].block
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag in _VOID:
            self.handle_data(" " if tag == "br" else "")
            return
        _, path, skip_text, article, *block_fields = parent = self.stack[-1]
        # Classes on <html> and <body> describe the page layout, not an individual block.
        names = (
            {tag}
            if tag in ("html", "body") or not attrs
            else {tag, *_extract_attribute_names(attrs)}
        )
        # Scripts often reveal hidden blocks, or even the whole page, so leave those to the model.
        skip_text = (
            skip_text
            or tag in _SKIPPED_TAGS
            or (not is_block and any(map(_is_hidden_attribute, attrs)))
        )
        if self.known is not None:
            names &= self.known
        if is_block:
            self.elements += 1
            block_fields = tag, self.elements, parent.number, parent.depth + 1
            article = article or self.elements * (tag == "article")
        path = path if names <= path else path | names
        self.stack.append(_Element(tag, path, skip_text, article, *block_fields))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if _is_block(tag):
            self.end_block()
        if self.open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.stack[-1]
        if element.unread:
            return
        self.pieces.append(data)
        if visible_chars := len(data.strip()):
            self.linked += visible_chars if self.open["a"] else 0
            if self.holder is None:
                self.holder = element
            elif not self.holder.path <= element.path:
                self.holder = self.holder._replace(path=self.holder.path & element.path)

    def end_block(self) -> None:
        if element := self.holder:
            text = " ".join("".join(self.pieces).split())
            tree_position = (
                element.parent,
                element.depth,
                min(self.shared_depth, element.depth),
            )
            link_density = min(self.linked / len(text), 1.0)
            self.blocks.append(
                Block(text, element.path, *tree_position, element.article, link_density)
            )
            self.shared_depth = element.depth
        self.pieces, self.linked, self.holder = [], 0, None

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.stack.pop().tag
            self.open[closed_tag] -= 1
        self.shared_depth = min(self.shared_depth, self.stack[-1].depth)


def _is_block(tag: str) -> bool:
    return tag in _BLOCK or "-" in tag


def _is_hidden_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_INVISIBLE.search(value or ""))
    )


def _extract_attribute_names(attrs: list[tuple[str, str | None]]) -> list[str]:
    names = []
    for name, value in attrs:
        # Longer labels are titles, which do not indicate the element's role.
        is_short_label = name == "aria-label" and len((value or "").split()) <= 2
        if is_short_label or name in ("class", "id", "role", "itemprop"):
            names.extend(_split_name(value or ""))
        elif _is_hidden_attribute((name, value)) or (name, value) == (
            "aria-hidden",
            "true",
        ):
            names.append("hidden")
    return names


@lru_cache(maxsize=4096)
def _split_name(value: str) -> tuple[str, ...]:
    matches = _NAME_PART.findall(_MODIFIER.sub("", value))
    parts = (part.lower().rstrip("0123456789") for part in matches)
    return tuple(part for part in parts if len(part) > 1 and part.isalpha())
