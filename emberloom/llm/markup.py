"""Parse HTML into text blocks, each with its root-to-leaf tag path.

The parser tolerates malformed markup, never raises, and runs in time linear in the page length.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new text block. All others are inline and excluded from tag paths.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not prose, and void elements, which have no content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that a start tag implicitly closes. Any block tag closes a paragraph or heading.
_LEAF_TAGS = HEADING_TAGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": _LEAF_TAGS | {"li"},
    "dt": _LEAF_TAGS | {"dt", "dd"},
    "dd": _LEAF_TAGS | {"dt", "dd"},
    "td": _LEAF_TAGS | {"td", "th"},
    "th": _LEAF_TAGS | {"td", "th"},
    "tr": _LEAF_TAGS | {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|textarea|title)(?=[\s>])(?![^>]*/>) .*? (?:</\1\b[^>]*>?|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class TagPath:
    """A group of page elements with the same tags and names along their path from the root."""

    parent: "TagPath | None"
    tag: str
    names: frozenset[str]
    elements: int = 0


class Block(NamedTuple):
    """The text between two block boundaries; ``linked`` counts its characters inside links."""

    path: TagPath
    text: str
    linked: int


def _names_if_visible(attributes: str) -> frozenset[str] | None:
    """Return the words in an element's class, id and role, or ``None`` if it is hidden."""
    attr_map = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attr_map or _HIDDEN_STYLE.search(attr_map.get("style", "")):
        return None
    names = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
    return frozenset(map(str.lower, _NAME_WORD.findall(names)))


class Page:
    """A parsed page, with ``blocks`` in document order and ``paths`` ordered parents first."""

    def __init__(self, source: str) -> None:
        self.paths = [TagPath(None, "body", frozenset(), 1)]
        self.blocks: list[Block] = []
        self._children: dict[tuple, TagPath] = {}
        # Stack of open elements and their paths. The path is None for hidden or skipped elements.
        self._open: list[tuple[str, TagPath | None]] = [("body", self.paths[0])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._link_depth = 0

        leading_text, *parts = _MARKUP.split(source)
        self._add_text(leading_text)
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if path := self._open[-1][1]:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            self._path = path
            self._parts.append(text)
            if self._link_depth:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._path, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag not in _VOID_TAGS:
            self._start_inline(tag, attributes)

    def _start_inline(self, tag: str, attributes: str) -> None:
        may_hide = tag not in ("html", "body") and (
            "hidden" in attributes or "none" in attributes
        )
        is_hidden = may_hide and _names_if_visible(attributes) is None
        if is_hidden or tag in _SKIPPED_TAGS or not self._open[-1][1]:
            if not attributes.endswith("/"):
                self._push(tag, None)
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _start_block(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, _LEAF_TAGS):
            self._pop()
        parent, path = self._open[-1][1], None
        names = _names_if_visible(attributes) if attributes else frozenset()
        if parent and names is not None:
            self._end_block()
            if not (path := self._children.get((parent, tag, names))):
                path = self._children[parent, tag, names] = TagPath(parent, tag, names)
                self.paths.append(path)
            path.elements += 1
        self._push(tag, path)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p":
            self._end_block()

    def _push(self, tag: str, path: TagPath | None) -> None:
        self._open.append((tag, path))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, path = self._open.pop()
        self._open_tags[tag] -= 1
        if path:
            self._end_block()
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag
