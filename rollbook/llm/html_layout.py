"""Render an HTML element tree as plain text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from unicodedata import combining, east_asian_width

from rollbook.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
)

BULLET, INDENT, CELL_BORDER = "- ", "  ", " | "
# To bound padding, cells and columns beyond these limits are rendered in full but not aligned.
MAX_ALIGNED_WIDTH, MAX_ALIGNED_COLUMNS = 60, 64

_INDENTED = {"blockquote", "dd"}
_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"option", "tr"}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_LINE_END = re.compile(r"\r\n?|\n")
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")


def render(root: Element) -> str:
    """Render a tree as text, with blank lines around paragraphs and other blocks on new lines."""
    return "\n".join(_render_lines(root.children, verbatim=False))


class _LineBuffer:
    """Output line buffer that collapses the margins of adjacent blocks into one blank line."""

    def __init__(self):
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._space = self._margin = False

    def write(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self._put(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        first_line, *remaining_lines = _LINE_END.split(text)
        self._put(first_line)
        for line in remaining_lines:
            self.break_line()
            self._put(line)

    def break_line(self) -> None:
        if self._parts:
            self.end_block()
        elif self.lines and not self._margin:
            self.lines.append("")

    def end_block(self, margin: bool = False) -> None:
        if self._parts:
            line, self._parts = "".join(self._parts), []
            self.add_lines([line.replace("\N{NO-BREAK SPACE}", " ").rstrip(" ")])
        self._margin |= margin

    def add_lines(self, lines: list[str]) -> None:
        if any(lines):
            if self._margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self._margin = False

    def _put(self, text: str) -> None:
        if text:
            self._parts += [" ", text] if self._space and self._parts else [text]
            self._space = False


def _render_lines(
    nodes: Iterable[Element | str], verbatim: bool, in_item: bool = False
) -> list[str]:
    """Render ``nodes`` into a separate buffer and return its lines."""
    buffer = _LineBuffer()
    _lay_out(nodes, buffer, verbatim, in_item, _ListMarkers())
    buffer.end_block()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


@dataclass
class _ListMarkers:
    """Item markers for one list: bullets, or numbers starting at ``number``."""

    number: int | None = None
    step: int = 1

    @classmethod
    def of(cls, element: Element) -> _ListMarkers:
        if element.tag != "ol":
            return cls()
        if "reversed" in element.attributes:
            return cls(
                _parse_int_attribute(
                    element, "start", len(_find_children(element, {"li"}))
                ),
                -1,
            )
        return cls(_parse_int_attribute(element, "start", 1))

    def take(self, item: Element) -> str:
        if self.number is None:
            return BULLET
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


def _lay_out(
    nodes: Iterable[Element | str],
    buffer: _LineBuffer,
    verbatim: bool,
    in_item: bool,
    markers: _ListMarkers,
) -> None:
    for node in nodes:
        if isinstance(node, str):
            (buffer.write_verbatim if verbatim else buffer.write)(node)
        elif node.tag == "br":
            buffer.break_line()
        elif node.tag not in _LINE_BREAKING_TAGS:
            _lay_out(
                node.children,
                buffer,
                verbatim or node.tag in PREFORMATTED,
                in_item,
                markers,
            )
        else:
            margin = node.tag in SPACED_BLOCKS and not (in_item and node.tag in LISTS)
            buffer.end_block(margin)
            if node.tag == "table":
                buffer.add_lines(_render_table(node, verbatim))
            elif node.tag == "li":
                buffer.add_lines(
                    _apply_hanging_indent(
                        markers.take(node), _render_lines(node.children, verbatim, True)
                    )
                )
            elif node.tag in _INDENTED:
                buffer.add_lines(
                    _apply_hanging_indent(
                        INDENT, _render_lines(node.children, verbatim)
                    )
                )
            else:
                child_markers = _ListMarkers.of(node) if node.tag in LISTS else markers
                _lay_out(
                    node.children,
                    buffer,
                    verbatim or node.tag in PREFORMATTED,
                    in_item,
                    child_markers,
                )
            buffer.end_block(margin)


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    """Prefix the first line with ``marker`` and indent the remaining lines to match."""
    indent = " " * len(marker)
    return [
        line and (indent if index else marker) + line
        for index, line in enumerate(lines)
    ]


@dataclass(frozen=True)
class _Cell:
    column: int
    span: int
    lines: list[str]


def _render_table(table: Element, verbatim: bool) -> list[str]:
    """Render the caption and other non-cell content, followed by the rows with aligned columns."""
    rows = list(_iter_table_rows(table, verbatim))
    aligned_cells = [cell for row in rows for cell in row if _is_aligned(cell)]
    column_widths = [0] * MAX_ALIGNED_COLUMNS
    for cell in sorted(aligned_cells, key=lambda cell: cell.span):
        required_width = min(
            max(map(_display_width, cell.lines), default=0), MAX_ALIGNED_WIDTH
        ) + len(CELL_BORDER)
        end = cell.column + cell.span
        column_widths[end - 1] += max(
            0, required_width - sum(column_widths[cell.column : end])
        )
    offsets = [0, *accumulate(column_widths)]

    lines = _render_lines(_iter_non_cell_nodes(table), verbatim)
    for row in rows:
        for line_index in range(max((len(cell.lines) for cell in row), default=0)):
            lines.append(_format_row(row, line_index, offsets))
            row = [
                cell
                for cell in row
                if _is_aligned(cell) or len(cell.lines) > line_index + 1
            ]
    return lines


def _iter_table_rows(table: Element, verbatim: bool) -> Iterator[list[_Cell]]:
    """Yield each row's cells, shifted past columns occupied by an earlier row's ``rowspan``."""
    for group in _find_children(table, ROW_GROUPS):
        rowspan_ends: dict[int, int] = {}
        for row_index, row in enumerate(_find_children(group, {"tr"})):
            cells, column = [], 0
            for cell in _find_children(row, CELLS):
                while rowspan_ends.get(column, 0) > row_index:
                    cells.append(_Cell(column, 1, []))
                    column += 1
                span = max(_parse_int_attribute(cell, "colspan", 1), 1)
                spanned_columns = range(column, min(column + span, MAX_ALIGNED_COLUMNS))
                rowspan_ends |= dict.fromkeys(
                    spanned_columns,
                    row_index + _parse_int_attribute(cell, "rowspan", 1),
                )
                cells.append(
                    _Cell(column, span, _render_lines(cell.children, verbatim))
                )
                column += span
            yield cells


def _format_row(row: list[_Cell], line_index: int, offsets: list[int]) -> str:
    texts = [
        cell.lines[line_index] if line_index < len(cell.lines) else "" for cell in row
    ]
    while texts and not texts[-1]:
        texts.pop()
    for cell_index, cell in enumerate(row[: max(len(texts) - 1, 0)]):
        if _is_aligned(cell):
            cell_width = (
                offsets[cell.column + cell.span]
                - offsets[cell.column]
                - len(CELL_BORDER)
            )
            texts[cell_index] += " " * (cell_width - _display_width(texts[cell_index]))
    return CELL_BORDER.join(texts)


def _is_aligned(cell: _Cell) -> bool:
    return cell.column + cell.span <= MAX_ALIGNED_COLUMNS


def _iter_non_cell_nodes(element: Element) -> Iterator[Element | str]:
    for node in element.children:
        if isinstance(node, Element) and (node.tag in ROW_GROUPS or node.tag == "tr"):
            yield from _iter_non_cell_nodes(node)
        elif isinstance(node, str) or node.tag not in CELLS:
            yield node


def _find_children(parent: Element, tags: Iterable[str]) -> list[Element]:
    return [
        node
        for node in parent.children
        if isinstance(node, Element) and node.tag in tags
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )
