"""Lenient HTML parser that keeps what text extraction needs: block elements, their text and their hashes.

Nodes are stored in a flat list in document order, so each subtree is a contiguous slice and deep nesting
needs no recursion. Parsing takes linear time, even with unclosed tags, comments or quotes.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that never contain body text. The content of raw text elements is not parsed as markup either.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noframes".split()
}
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# A start tag implicitly closes an open sibling element, unless a container tag was opened after that sibling.
_IMPLIED_END_TAGS = {
    tag: (sibling_tags.split(), container_tags.split())
    for sibling_tags, container_tags in [
        ("li", "ul ol menu"),
        ("dd dt", "dl"),
        ("td th", "tr table"),
        ("tr", "table"),
    ]
    for tag in sibling_tags.split()
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Eight digits already exceed the largest code point, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a block of `text` if `tag` is empty. `end` is the exclusive end index of its subtree."""

    tag: str
    attributes: dict[str, str]
    parent: int
    text: str = ""
    end: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False


class HtmlTreeParser:
    """Parse one page into `nodes`, with the root at index 0.

    If an inline element's attributes satisfy `should_skip`, its text is dropped without ending the enclosing block.
    """

    def __init__(self, html: str, should_skip: Callable[[dict[str, str]], bool]):
        self.nodes = [Node("html", {}, parent=-1)]
        self._is_unwanted = should_skip
        self._current = 0
        self._open: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted_by = ""
        self._muted_depth = 0
        self._muted_in = 0

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        self._close(0)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            self._open[tag].append(len(self.nodes))
            self.nodes.append(
                Node(
                    tag,
                    _parse_attributes(attributes),
                    self._current,
                    has_headline=tag in ("h1", "main"),
                )
            )
            self._current = len(self.nodes) - 1
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag in _VOID_TAGS
            or tag == "html"
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            pass
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif tag in _IGNORED_TAGS or (
            attributes and self._is_unwanted(_parse_attributes(attributes))
        ):
            self._muted_by, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _end_tag(self, tag: str) -> None:
        if self._muted_depth and tag == self._muted_by:
            self._muted_depth -= 1
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if open_index := self._innermost(
                _HEADING_TAGS if tag in _HEADING_TAGS else [tag]
            ):
                self._close(open_index)

    def _end_implied(self, tag: str) -> None:
        self._end_block()
        if self.nodes[self._current].tag == "p":
            self._close(self._current)
        sibling_tags, container_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if sibling_tags and (
            sibling_index := self._innermost(sibling_tags)
        ) > self._innermost(container_tags):
            self._close(sibling_index)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self._open[tag][-1] for tag in tags if self._open[tag]), default=0)

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._muted_depth:
            self._pieces.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Node(
                "",
                {},
                self._current,
                text,
                chars=len(text),
                link_chars=self._link_chars,
            )
            self.nodes.append(block)
            self._finish(block)
        self._pieces, self._link_chars = [], 0

    def _close(self, outermost_index: int) -> None:
        """Close the open elements up to and including the one at `outermost_index`."""
        self._end_block()
        while self._current >= outermost_index:
            node = self.nodes[self._current]
            del self._open[node.tag][-1:]
            self._finish(node)
            self._current = node.parent
        if self._muted_in >= outermost_index:
            self._muted_depth = 0

    def _finish(self, node: Node) -> None:
        """Finalise a subtree's hash (tags and text, not attributes) and propagate it and the counts to the parent."""
        node.end, node.digest = len(self.nodes), _hash(
            f"{node.tag} {node.digest} {node.text}"
        )
        if node.parent >= 0 and node.chars:
            parent = self.nodes[node.parent]
            parent.digest = _hash(f"{parent.digest} {node.digest}")
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.has_headline |= node.has_headline


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1
