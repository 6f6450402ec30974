"""Visible text extraction from web pages, with a layout similar to a text browser's.

Each page is rendered within its input partition, so the job needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Document,
    Element,
)
from footfall.llm.tasks import Columns, with_text_columns

# Elements whose content is not displayed by a browser with scripting and media support.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
_PARAGRAPH_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
}
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "textarea"}
_BLOCK_DISPLAYS = frozenset(
    ["block", "flex", "grid", "list-item", "table", "table-row"]
)

# These cap padding and never truncate text: longer cells overflow and deeper lists stop indenting.
MAX_COLUMN_WIDTH = 80
MAX_INDENT = 40
MAX_SPAN = 1000
_COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_CSS_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)"
)
_CSS_IGNORED = re.compile(r"/\*.*?(?:\*/|\Z)|@(?:import|charset)[^;{}]*;?", re.DOTALL)
_SMALL_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

Nodes = Iterator[Element | str]


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, replacing any columns with those names.

    Block elements get their own lines and paragraphs are separated by a blank line. List items get
    bullets or numbers, table cells are padded into columns, and preformatted text keeps its
    whitespace. Content a browser hides is omitted: scripts, templates, closed dialogs and details,
    and elements hidden by an attribute, an inline style, or a CSS rule for one tag, class or id.

    Rows are processed independently, including duplicates. ``text`` is null for a null page and
    empty for a page with no visible content. ``title`` is null if the page has none. Malformed
    markup never raises an error.
    """

    def render_batch(sources: pa.Array) -> Columns:
        rendered = [
            (
                (None, None)
                if source is None
                else render_html(source.decode(errors="replace"))
            )
            for source in sources.cast(pa.large_binary()).to_pylist()
        ]
        return dict(zip(["title", "text"], zip(*rendered)))

    return with_text_columns(pages, html, render_batch, "title string, text string")


def render_html(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    document = Document(html)
    visitor = _LayoutVisitor(_parse_style_rules(document.styles))
    stack: list[Nodes] = [iter(document.root.children)]
    while stack:
        node = next(stack[-1], None)
        if node is None:
            stack.pop()
        elif isinstance(node, str):
            visitor.write(node)
        else:
            stack.append(visitor.visit(node))
    return document.title, "\n".join(visitor.flow.finish())


def _parse_style_rules(stylesheets: list[str]) -> dict[str, dict[str, str]]:
    """Return layout-related CSS declarations by selector, skipping nested rules (``@media``)."""
    rules, depth = defaultdict(dict), 0
    tokens = re.split(r"([{}])", _CSS_IGNORED.sub("", " ".join(stylesheets)))
    for i in range(1, len(tokens), 2):
        if tokens[i] == "{" and depth == 0:
            if declarations := dict(_CSS_DECLARATION.findall(tokens[i + 1].lower())):
                for selector in tokens[i - 1].split(","):
                    rules[selector.strip()].update(declarations)
        depth = depth + 1 if tokens[i] == "{" else max(depth - 1, 0)
    return rules


class _TextBuffer:
    """Accumulates the lines of text for a page or a single table cell."""

    def __init__(self):
        self.indent = 0
        self.marker = ""
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._wants_gap = False

    def write(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        if not self._parts or self._parts[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def write_verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.force_break()
            if line:
                self._parts.append(line)

    def force_break(self) -> None:
        if self._lines and not self._parts and not self._wants_gap:
            self._lines.append("")
        self.end_line()

    def end_line(self, gap: bool = False) -> None:
        """Flush the current line, if any. With ``gap``, a blank line precedes the next one."""
        if (
            line := "".join(self._parts)
            .replace("\xa0", " ")
            .replace("\xad", "")
            .rstrip()
        ):
            if self._wants_gap and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append(self.marker.rjust(min(self.indent, MAX_INDENT)) + line)
            self.marker, self._wants_gap = "", False
        self._parts.clear()
        self._wants_gap |= gap

    def finish(self) -> list[str]:
        self.end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _TableCell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


class _LayoutVisitor:
    """Lays out elements. Each visit yields child nodes and resumes once they are rendered."""

    def __init__(self, rules: dict[str, dict[str, str]]):
        self.flow = _TextBuffer()
        self._rules = rules
        self._is_visible, self._is_verbatim = True, False
        self._next_numbers: list[int | None] = []
        self._tables_seen = 0

    def write(self, text: str) -> None:
        if not self._is_visible:
            self.flow.write(" ")
        elif self._is_verbatim:
            self.flow.write_verbatim(text)
        else:
            self.flow.write(text)

    def visit(self, element: Element) -> Nodes:
        tag, style = element.tag, self._style(element)
        display = style.get("display", "")
        if display == "none":
            return
        is_block = (
            tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS
        ) and "inline" not in display
        has_margin = tag in _PARAGRAPH_TAGS or (
            tag in LIST_TAGS and not self._next_numbers
        )
        if is_block:
            self.flow.end_line(has_margin)
        if tag == "br":
            self.flow.force_break()
        elif tag == "table":
            yield from self._styled(style, self._table(element))
        elif tag in LIST_TAGS:
            self._next_numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield from self._styled(style, element.children)
            self._next_numbers.pop()
        elif is_block and tag in ("li", "dd", "blockquote"):
            yield from self._styled(style, self._indented(element))
        elif tag == "details" and "open" not in element.attributes:
            summaries = [
                child for child in element.children if _tag_name(child) == "summary"
            ]
            yield from self._styled(style, summaries[:1])
        else:
            yield from (
                self._styled(style, element.children) if style else element.children
            )
        if is_block:
            self.flow.end_line(has_margin)

    def _style(self, element: Element) -> dict[str, str]:
        """Resolve the cascade: browser defaults, then tag, class and id rules, then inline style."""
        tag, attributes = element.tag, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if tag in _HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
            return {"display": "none"}
        style = {"white-space": "pre"} if tag in _PREFORMATTED_TAGS else {}
        if self._rules:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for selector in ["", *class_selectors, f"#{attributes.get('id', '')}"]:
                style.update(self._rules.get(selector, ()))
                style.update(self._rules.get(tag + selector, ()))
        if "style" in attributes:
            style.update(_CSS_DECLARATION.findall(attributes["style"].lower()))
        return style

    def _styled(self, style: dict[str, str], nodes) -> Nodes:
        """Yield ``nodes`` with ``visibility`` and ``white-space`` inherited from ``style``."""
        saved_state = self._is_visible, self._is_verbatim
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            self._is_visible = style["visibility"] == "visible"
        if "white-space" in style:
            self._is_verbatim = style["white-space"].startswith("pre")
        yield from nodes
        self._is_visible, self._is_verbatim = saved_state

    def _indented(self, element: Element) -> Nodes:
        marker = self._marker(element) if element.tag == "li" else ""
        width = len(marker) or 2
        if marker or self.flow.marker:
            self.flow.marker = self.flow.marker[-MAX_INDENT:] + marker.ljust(width)
        self.flow.indent += width
        yield from element.children
        self.flow.end_line()
        self.flow.indent -= width
        self.flow.marker = self.flow.marker[:-width]

    def _marker(self, item: Element) -> str:
        if not self._next_numbers or self._next_numbers[-1] is None:
            return "* "
        number = _get_int_attribute(item, "value", self._next_numbers[-1])
        self._next_numbers[-1] = number + 1
        return f"{number}. "

    def _table(self, table: Element) -> Nodes:
        """Captions and stray content come first, as in a browser, and then the rows."""
        self._tables_seen += 1
        table_number, rows = self._tables_seen, []
        yield from self._gather(table, rows, {})
        self.flow.end_line()
        if table_number == self._tables_seen:
            lines = _format_table(rows)
        else:
            # A table with nested tables is a layout table, so its cells are emitted sequentially.
            lines = [line for row in rows for cell in row for line in cell.lines]
        self.flow.write_verbatim("\n".join(lines))

    def _gather(
        self, parent: Element, rows: list[list[_TableCell]], rowspans: dict
    ) -> Nodes:
        """Render the cells of a table, row group or row into ``rows``.

        ``rowspans`` maps the first column of a row-spanning cell to its end column and last row.
        """
        for child in parent.children:
            tag = _tag_name(child)
            if tag != "tr" and tag not in CELL_TAGS and tag not in ROW_GROUP_TAGS:
                yield child
            elif (style := self._style(child)).get("display") == "none":
                continue
            elif tag in CELL_TAGS and rows:
                outer_buffer, self.flow = self.flow, _TextBuffer()
                yield from self._styled(style, child.children)
                column = rows[-1][-1].end_column if rows[-1] else 0
                while column in rowspans and rowspans[column][1] >= len(rows):
                    column = rowspans[column][0]
                end_column = column + min(
                    max(_get_int_attribute(child, "colspan", 1), 1), MAX_SPAN
                )
                rowspans[column] = (
                    end_column,
                    len(rows)
                    + min(_get_int_attribute(child, "rowspan", 1), MAX_SPAN)
                    - 1,
                )
                rows[-1].append(_TableCell(column, end_column, self.flow.finish()))
                self.flow = outer_buffer
            else:
                if tag == "tr":
                    rows.append([])
                yield from self._styled(style, self._gather(child, rows, rowspans))


def _format_table(rows: list[list[_TableCell]]) -> list[str]:
    """Format table rows as lines of text with left-aligned columns."""
    cells_by_end_column = defaultdict(list)
    for row in rows:
        for cell in row:
            cells_by_end_column[cell.end_column].append(cell)
    column_offsets, offset = {0: 0}, 0
    for column, cells in sorted(cells_by_end_column.items()):
        for cell in cells:
            if width := min(max(map(len, cell.lines), default=0), MAX_COLUMN_WIDTH):
                offset = max(
                    offset, column_offsets[cell.first_column] + width + _COLUMN_GAP
                )
        column_offsets[column] = offset
    lines = []
    for row in rows:
        for texts in zip_longest(*(cell.lines for cell in row)):
            line = ""
            for cell, text in zip(row, texts):
                if text:
                    min_offset = len(line) + _COLUMN_GAP if line else 0
                    line = (
                        line.ljust(max(column_offsets[cell.first_column], min_offset))
                        + text
                    )
            lines.append(line)
    return lines


def _tag_name(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _SMALL_INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
