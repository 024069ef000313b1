"""Parse a web page into a tree of outline nodes and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

from kinemill.llm.html_marks import BoilerplateLevel, is_article, classify_element

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])[0-9]+|[0-9]{3,}")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags, grouped by how they affect text extraction.
CONTAINER_TAGS = frozenset("body article main section div td center form".split())
_LIST_TAGS = frozenset("ul ol dl".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr"
    " q ruby s samp select small span strike strong sub sup svg time tt u var wbr"
    " circle defs g line optgroup option path polygon polyline rect use".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_PROSE_TAGS = "p pre blockquote h1 h2 h3 h4 h5 h6".split()
# Maps each element with an optional end tag to the start tags that implicitly close it.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# A block with at least this many non-link characters counts as prose, regardless of its tag.
_MIN_PROSE_CHARS = 80


@dataclass(slots=True)
class OutlineNode:
    """A container, list or boilerplate element.

    `step` is the node's normalized path segment, and `key` is a hash of its path from the root.
    """

    parent: int | None
    tag: str
    classes: str
    step: str
    key: int
    mark: BoilerplateLevel
    in_article: bool


class TextBlock(NamedTuple):
    """A paragraph, heading or similar block. `part` indexes its innermost enclosing node."""

    part: int
    text: str
    link_chars: int
    is_prose: bool
    is_headline: bool


class Outline(NamedTuple):
    """A page's nodes (root first) and text blocks, both in document order."""

    parts: list[OutlineNode]
    blocks: list[TextBlock]

    def outward(self, index: int | None) -> list[int]:
        """Return the indices of a node and its ancestors, innermost first."""
        path = []
        while index is not None:
            path.append(index)
            index = self.parts[index].parent
        return path


class _Element(NamedTuple):
    tag: str
    part: int
    # True inside inline boilerplate, such as a button or advert, whose text is safe to drop.
    is_muted: bool


def parse_outline(html: str) -> Outline:
    """Parse a page into an outline, excluding scripts and styles.

    Boilerplate detection has false positives: some sites wrap everything in a form or leave an
    advert unclosed. If the main element and article headlines are all inside boilerplate, the
    level is cleared on the first one's node and its ancestors.
    """
    parser = _OutlineParser(html)
    outline = Outline(parser.parts, parser.blocks)
    in_boilerplate = [False]
    for node in outline.parts[1:]:
        in_boilerplate.append(
            node.mark >= BoilerplateLevel.LIKELY or in_boilerplate[node.parent]
        )
    if parser.anchors and all(in_boilerplate[index] for index in parser.anchors):
        for index in outline.outward(parser.anchors[0]):
            outline.parts[index].mark = BoilerplateLevel.NONE
    return outline


class _OutlineParser:
    def __init__(self, html: str) -> None:
        self.parts = [
            OutlineNode(None, "body", "", "body", 0, BoilerplateLevel.NONE, False)
        ]
        self.blocks: list[TextBlock] = []
        self.anchors: list[int] = []
        self._stack = [_Element("", 0, False)]
        self._depth: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            start, end = match.span()
            if start > position:
                self.text(html[position:start])
            position = end
            _, closing, tag, attributes = match.groups()
            if closing:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
        self.text(html[position:])
        self.end_block()

    def text(self, raw: str) -> None:
        if not self._stack[-1].is_muted:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._depth.get("a"):
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            if tag != "br" and self._depth.get("p"):
                self.close("p")
            while tag in _CLOSED_BY.get(self._stack[-1].tag, ()):
                self.close(self._stack[-1].tag)
        elif tag == "a" == self._stack[-1].tag:
            self.close("a")
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return
        self._stack.append(element := self._element(tag, attributes))
        self._depth[tag] += 1
        if tag == "main" or tag == "h1" and self._depth.get("article"):
            self.anchors.append(element.part)

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        target_depth = self._depth.get(tag, 0) - 1
        while 0 <= target_depth < self._depth[tag]:
            if self._stack[-1].tag not in _INLINE_TAGS:
                self.end_block()
            self._depth[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            get_depth = self._depth.get
            is_prose = len(text) - link_chars >= _MIN_PROSE_CHARS or any(
                map(get_depth, _PROSE_TAGS)
            )
            # An article's header also contains the byline and date, which are not body text.
            if is_prose or not get_depth("header") or text.endswith((".", "!", "?")):
                node_index = self._stack[-1].part
                self.blocks.append(
                    TextBlock(
                        node_index, text, link_chars, is_prose, bool(get_depth("h1"))
                    )
                )
        self._pieces, self._link_chars = [], 0

    def _element(self, tag: str, attributes: str) -> _Element:
        _, node_index, is_muted = self._stack[-1]
        get_depth = self._depth.get
        # In code blocks, classes like `comment` are for syntax highlighting.
        pairs = (
            ()
            if get_depth("pre") or get_depth("code")
            else _ATTRIBUTE_PATTERN.findall(attributes)
        )
        parsed_attrs = {key.lower(): "".join(value) for key, *value in pairs}
        parent = self.parts[node_index]
        level = classify_element(tag, parsed_attrs, parent.in_article)
        if tag in _INLINE_TAGS:
            return _Element(
                tag, node_index, is_muted or level >= BoilerplateLevel.LIKELY
            )
        if is_muted:
            level = max(level, BoilerplateLevel.LIKELY)
        if (
            tag in CONTAINER_TAGS
            or tag in _LIST_TAGS
            or level >= BoilerplateLevel.LIKELY
        ):
            classes = parsed_attrs.get("class", "")
            segment = _path_segment(tag, parsed_attrs.get("id", ""), classes)
            key = (
                xxhash.xxh64_intdigest(segment.encode(errors="replace"), parent.key)
                >> 1
            )
            is_main = tag == "main" or parsed_attrs.get("role") in ("main", "article")
            in_article = parent.in_article or is_main or is_article(tag, classes)
            self.parts.append(
                OutlineNode(node_index, tag, classes, segment, key, level, in_article)
            )
            node_index = len(self.parts) - 1
        return _Element(tag, node_index, False)


def _path_segment(tag: str, element_id: str, classes: str) -> str:
    """Join the tag with its sorted classes (or id, if none), masking page-specific numbers."""
    selectors = [f".{token}" for token in classes.split()] or [
        f"#{token}" for token in element_id.split()
    ]
    return tag + "".join(
        sorted(
            {
                _SERIAL_NUMBER_PATTERN.sub("*", selector.lower())
                for selector in selectors
            }
        )
    )
