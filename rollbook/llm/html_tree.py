"""Parse HTML into a tree of its visible content, in linear time even for malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories that share parsing or rendering rules in the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
SPACED_BLOCKS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav search section summary"
)
PREFORMATTED = _tag_set("listing pre textarea xmp")
_VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_HIDDEN_TAGS = (_RAW_TEXT - PREFORMATTED) | _tag_set(
    "audio canvas datalist defs desc metadata rp template video"
)
_FOREIGN = _tag_set("math svg")
# These tags only wrap the page and can be skipped: head content is hidden by its own tags.
_WRAPPERS = _tag_set("html head body")

_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup table tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("button caption object")
# Start tag -> (tags it closes, scope boundaries). The innermost match is closed unless a scope
# boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
    "option": (_tag_set("option"), _SCOPE),
    "optgroup": (_tag_set("optgroup"), _SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | (BLOCKS - HEADINGS))),
}
# Table tag -> (valid parents, implied parent to insert if none is open).
_TABLE_PARENTS = {
    **dict.fromkeys(CELLS, (_tag_set("tr"), "tr")),
    "tr": (ROW_GROUPS, "tbody"),
    **dict.fromkeys((*ROW_GROUPS, "caption", "colgroup"), (_tag_set("table"), None)),
}

# Elements beyond this depth are flattened: text and visibility are preserved, layout is not.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I | re.ASCII) for tag in _RAW_TEXT
}
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{64,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with its visible text nodes and child elements in document order.

    Attributes:
        removed: Whether the element and all its descendants are excluded from rendering.
        invisible: Whether its text is hidden by CSS visibility, which descendants can override.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    removed: bool = False
    invisible: bool = False


def parse(html: str) -> Element:
    """Parse HTML into a tree of visible content, based on tags and inline styles only."""
    builder, position = _TreeBuilder(), 0
    while True:
        # Inside a raw text element such as <script>, only the matching end tag counts as markup.
        raw_end_pattern = _RAW_TEXT_ENDS.get(builder.current.tag)
        search_start = (
            raw_end_pattern.search(html, position).start()
            if raw_end_pattern
            else position
        )
        markup = _MARKUP.search(html, search_start)
        text = html[position : markup.start() if markup else None].replace("\0", "")
        if "&" in text and builder.current.tag != "xmp":
            text = unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        builder.add_text(text)
        if not markup:
            return builder.root
        position = markup.end()
        if markup["tag"] and (tag := markup["tag"].lower()) not in _WRAPPERS:
            if markup["closing"]:
                builder.end(tag)
            else:
                builder.start(tag, markup["attributes"])


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self):
        self.root = Element("body")
        self._open = [self.root]
        self._places: defaultdict[str, list[int]] = defaultdict(list)

    @property
    def current(self) -> Element:
        return self._open[-1]

    def add_text(self, text: str) -> None:
        parent = self.current
        if text and not (parent.removed or parent.invisible or _is_collapsed(parent)):
            parent.children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _TABLE_PARENTS:
            self._enter_table_parent(*_TABLE_PARENTS[tag])
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)

        parent = self.current
        element = _create_element(tag, _parse_attributes(raw_attributes), parent)
        if len(self._open) > MAX_DEPTH:
            element.children = parent.children
            self.add_text(" " if tag in BLOCKS or tag in CELLS or tag == "br" else "")
        elif not element.removed:
            parent.children.append(element)
        self_closing = raw_attributes.endswith("/") and (
            tag in _FOREIGN or self._innermost(_FOREIGN)
        )
        if tag not in _VOID and not self_closing:
            self._places[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in BLOCKS or tag in _SCOPE or tag in _HIDDEN_TAGS:
            boundary_tags = frozenset() if tag == "template" else _SCOPE
            closed = self._close(HEADINGS if tag in HEADINGS else {tag}, boundary_tags)
            if tag == "p" and not closed:
                self.start(tag)
                self.end(tag)
        elif tag == "br":
            self.start(tag)
        elif index := self._innermost({tag}):
            # A misnested inline tag must not close a block, unless later content would stay hidden.
            is_hidden = self._open[index].removed or self._open[index].invisible
            self._close({tag}, _SCOPE if is_hidden else _SCOPE | BLOCKS)

    def _enter_table_parent(
        self, parent_tags: frozenset[str], implied_tag: str | None
    ) -> None:
        table_index = self._innermost(_TABLE_SCOPE)
        if table_index and implied_tag and self._innermost(parent_tags) < table_index:
            self.start(implied_tag)
        if table_index:
            self._close_from(max(self._innermost(parent_tags), table_index) + 1)

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        return max(
            (self._places[tag][-1] for tag in self._places.keys() & tags), default=0
        )

    def _close(
        self, tags: set[str] | frozenset[str], boundary_tags: frozenset[str]
    ) -> bool:
        index = self._innermost(tags)
        in_scope = index > 0 and index >= self._innermost(boundary_tags)
        if in_scope:
            self._close_from(index)
        return in_scope

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            tag = self._open.pop().tag
            self._places[tag].pop()
            if not self._places[tag]:
                del self._places[tag]
            if len(self._open) > MAX_DEPTH and tag in BLOCKS:
                self.add_text(" ")


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {name.lower(): "".join(value_groups) for name, *value_groups in matches}


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _create_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    """Create an element, deriving visibility from its tag, attributes, inline style and parent."""
    rules = (
        rule.partition(":") for rule in attributes.get("style", "").lower().split(";")
    )
    style = {name.strip(): value.partition("!")[0].strip() for name, _, value in rules}
    removed = (
        parent.removed
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or (tag == "dialog" and "open" not in attributes)
        or (tag != "summary" and _is_collapsed(parent))
    )
    visibility = style.get("visibility")
    invisible = (
        visibility in ("hidden", "collapse")
        or parent.invisible
        and visibility != "visible"
    )
    return Element(tag, attributes, [], removed, invisible)
