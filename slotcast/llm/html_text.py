"""Layout-aware extraction of all visible text from HTML pages, spaced as a browser would render it.

Block elements start a new line and paragraphs are separated by blank lines. List items get a bullet or number and a
hanging indent, preformatted text keeps its whitespace, table cells are padded into columns, and buttons and
text fields render their value. Visibility is determined by the tags, ``hidden`` and the page's own styles (see
``html_styles``); expandable content such as ``details`` counts as visible. Linked style sheets are not
fetched and scripts are not executed. Extraction requires no shuffle.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.llm.arrays import to_list, to_struct
from slotcast.llm.columns import sanitize_text, with_struct_fields
from slotcast.llm.html_lists import ListNumbering
from slotcast.llm.html_styles import PageStyles
from slotcast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse_html,
)
from slotcast.llm.workers import map_slices

# Elements that browsers do not render, that have vertical margins, and that preserve whitespace.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_INDENTED_TAGS = ("blockquote", "dd")
_LINE_BREAKING_TAGS = BLOCK_TAGS | {"option", "optgroup"}

# The display order of table row groups, and the input types whose value is not rendered.
_ROW_GROUP_ORDER = {"thead": -1, "tbody": 0, "tfoot": 1}
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)

# These limits cap padding and never truncate text. They keep output size proportional to adversarial input.
_MAX_INDENT = 64
_MAX_COLUMN_WIDTH = 80
_MAX_PADDED_WIDTH = 400
_MAX_TABLE_DEPTH = 8
_MAX_SPANNED_COLUMNS = 200

_CELL_GAP = 2
_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``title`` and ``text`` columns, where ``text`` is the page's visible text with its layout preserved.

    Both are empty for a null or empty page. Pages are rendered in full, however long, deeply nested or malformed.
    Each row is processed independently, including duplicates. Existing ``title`` and ``text`` columns are replaced;
    all other columns pass through unchanged, including nulls. Empty input produces empty output.
    """
    rendered = map_slices(
        pages.sparkSession,
        sanitize_text(html),
        _render_pages,
        "title string, text string",
    )
    return with_struct_fields(pages, rendered)


def render(page: str) -> tuple[str, str]:
    """Return the title and visible text of one page."""
    document = parse_html(page)
    context = _RenderContext(_TextFlow(), PageStyles(document.style_sheets), titles=[])
    # Each element's generator yields its children's generators, so an explicit stack avoids deep recursion.
    stack = [_render_element(document.root, context)]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    title = (
        _WHITE_SPACE.sub(" ", context.titles[0]).strip(" ") if context.titles else ""
    )
    return title, "\n".join(context.flow.lines())


def _render_pages(pages: pa.Array) -> pa.Array:
    titles, texts = zip(*map(render, to_list(pages)), strict=True)
    return to_struct(
        {"title": pa.array(titles, pa.string()), "text": pa.array(texts, pa.string())}
    )


class _TextFlow:
    """A line buffer that defers breaks, spaces and list markers until text follows, so empty elements emit nothing."""

    def __init__(self) -> None:
        self.indent, self.marker = 0, ""
        self._lines: list[list[str]] = []
        self._breaks, self._space = 0, False

    def separate(self, n_breaks: int) -> None:
        """Request at least ``n_breaks`` line breaks before the next text. Adjacent margins collapse."""
        self._breaks = max(self._breaks, n_breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def write(self, text: str) -> None:
        """Append text verbatim."""
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines.extend(
                [] for _ in range(self._breaks - 1 if self._lines else 0)
            )
            self._lines.append([self.marker.rjust(min(self.indent, _MAX_INDENT))])
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self.marker, self._breaks, self._space = "", 0, False

    def write_lines(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.new_line()
            self.write(line)

    def write_words(self, text: str) -> None:
        """Append text, collapsing each run of whitespace to a single space."""
        text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write(text.strip(" "))
        self._space |= text.endswith(" ")

    def lines(self) -> list[str]:
        return ["".join(parts).rstrip(" ") for parts in self._lines]


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    content: _TextFlow


@dataclass
class _Table:
    """A table grid that assigns each cell its position as it is added."""

    depth: int
    rows: list[list[_Cell]] = field(default_factory=list)
    taken_through_row: dict[int, int] = field(default_factory=dict)

    def add_cell(self, colspan: int, rowspan: int) -> _TextFlow:
        row = self.rows[-1]
        first_column = row[-1].end_column if row else 0
        while self.taken_through_row.get(first_column, 0) >= len(self.rows):
            first_column += 1
        row.append(_Cell(first_column, first_column + max(colspan, 1), _TextFlow()))
        if rowspan > 1:
            spanned_columns = range(
                first_column, min(row[-1].end_column, _MAX_SPANNED_COLUMNS)
            )
            self.taken_through_row.update(
                dict.fromkeys(spanned_columns, len(self.rows) + rowspan - 1)
            )
        return row[-1].content

    def lines(self) -> Iterator[str]:
        rows = [[(cell, cell.content.lines()) for cell in row] for row in self.rows]
        offsets = _compute_column_offsets([entry for row in rows for entry in row])
        for row in rows:
            height = max((len(lines) for _, lines in row), default=0)
            parts: list[list[str]] = [[] for _ in range(height)]
            line_widths = [0] * height
            for cell, lines in row:
                for i, line in enumerate(lines):
                    padding = max(
                        offsets[cell.first_column] - line_widths[i],
                        _CELL_GAP if parts[i] else 0,
                    )
                    parts[i].append(" " * padding + line)
                    line_widths[i] += padding + _display_width(line)
            yield from map("".join, parts)


def _compute_column_offsets(cells: list[tuple[_Cell, list[str]]]) -> dict[int, int]:
    """Return each column's start offset, allowing for the width of every cell that ends before it."""
    cells_by_end: dict[int, list[tuple[int, int]]] = {
        cell.first_column: [] for cell, _ in cells
    }
    for cell, lines in cells:
        if lines:
            width = min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _CELL_GAP
            cells_by_end.setdefault(cell.end_column, []).append(
                (cell.first_column, width)
            )
    offsets, position = {}, 0
    for column in sorted(cells_by_end):
        position = max(
            [
                position,
                *(
                    offsets[first_column] + width
                    for first_column, width in cells_by_end[column]
                ),
            ]
        )
        offsets[column] = min(position, _MAX_PADDED_WIDTH)
    return offsets


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    flow: _TextFlow
    styles: PageStyles
    titles: list[str]
    visible: bool = True
    preformatted: bool = False
    numbering: ListNumbering | None = None
    table: _Table | None = None


def _get_input_type(element: Element) -> str:
    return element.attributes.get("type", "text").lower()


def _sort_row_groups(table: Element) -> Element:
    """Return a copy of the table with ``thead`` first and ``tfoot`` last, regardless of source order."""

    def sort_key(child: Element | str) -> int:
        return _ROW_GROUP_ORDER.get(child.tag, 0) if isinstance(child, Element) else 0

    return Element(table.tag, table.attributes, sorted(table.children, key=sort_key))


def _is_displayed(element: Element, display: str) -> bool:
    if element.tag == "input" and _get_input_type(element) == "hidden":
        return False
    is_hidden = "hidden" in element.attributes or (
        element.tag == "dialog" and "open" not in element.attributes
    )
    return element.tag not in _NON_RENDERED_TAGS and (
        display != "none" if display else not is_hidden
    )


def _vertical_margin(tag: str, display: str, context: _RenderContext) -> int:
    """Return the number of line breaks before and after an element."""
    if display.startswith(("inline", "contents")) and tag != "table":
        return 0
    if tag in _PARAGRAPH_TAGS:
        return 1 if tag in LIST_TAGS and context.numbering else 2
    return int(
        tag in _LINE_BREAKING_TAGS
        or display in ("block", "flex", "grid", "list-item", "table", "table-row")
    )


def _render_element(element: Element, context: _RenderContext) -> Iterator[Iterator]:
    tag = element.tag
    flow = context.flow
    table = context.table
    style = context.styles.of(element)
    display = style.get("display", "")
    if tag == "title":
        context.titles.extend(
            child for child in element.children if isinstance(child, str)
        )
    if not _is_displayed(element, display):
        return
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            preformatted=style.get("white-space", "pre").startswith(
                ("pre", "break-spaces")
            )
        )

    margin = _vertical_margin(tag, display, context)
    flow.separate(margin)
    use_table_layout = table is not None and table.depth <= _MAX_TABLE_DEPTH
    if tag == "br":
        flow.new_line()
    elif tag == "input":
        shows_value = (
            context.visible and _get_input_type(element) not in _NON_TEXT_INPUT_TYPES
        )
        flow.write_words(
            f" {element.attributes.get('value', '')} " if shows_value else " "
        )
    elif tag in LIST_TAGS:
        yield from _render_children(
            element, context._replace(numbering=ListNumbering.of(element))
        )
    elif tag == "li" and margin:
        marker = (context.numbering or ListNumbering()).marker(element)
        yield from _render_indented(element, context, marker)
    elif tag in _INDENTED_TAGS and margin:
        yield from _render_indented(element, context, "  ")
    elif tag == "table":
        inner_table = _Table(table.depth + 1 if table else 1)
        yield from _render_children(
            _sort_row_groups(element), context._replace(table=inner_table)
        )
        flow.separate(1)
        flow.write_lines("\n".join(inner_table.lines()))
    elif tag in CELL_TAGS and use_table_layout:
        cell_flow = table.add_cell(
            element.integer("colspan", 1), element.integer("rowspan", 1) or sys.maxsize
        )
        yield from _render_children(
            element, context._replace(flow=cell_flow, numbering=None)
        )
    else:
        if tag == "tr" and use_table_layout:
            table.rows.append([])
        elif tag in _ROW_GROUP_ORDER and use_table_layout:
            # Cells never span row groups; rowspan=0 extends a cell to the end of its group.
            table.taken_through_row.clear()
        yield from _render_children(element, context)
    flow.separate(margin)


def _render_indented(
    element: Element, context: _RenderContext, marker: str
) -> Iterator[Iterator]:
    flow = context.flow
    outer_marker = context.flow.marker
    flow.marker = (outer_marker + marker)[-_MAX_INDENT:]
    flow.indent += len(marker)
    yield from _render_children(element, context)
    flow.indent -= len(marker)
    if flow.marker:
        flow.marker = outer_marker


def _render_children(element: Element, context: _RenderContext) -> Iterator[Iterator]:
    for i, child in enumerate(element.children):
        if isinstance(child, Element):
            yield _render_element(child, context)
        elif context.visible and context.preformatted:
            context.flow.write_lines(
                child.removeprefix("\n")
                if not i and element.tag in _PREFORMATTED_TAGS
                else child
            )
        elif context.visible:
            context.flow.write_words(child)
        else:
            # Invisible text still occupies space in the layout.
            context.flow.write_words(" ")
