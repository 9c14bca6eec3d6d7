"""The visible text of web pages, laid out as a reader sees it.

Pages are parsed into open elements with the tags that HTML leaves out implied. When an
element closes, its text goes to the element around it: as running text, as a block with
space around it, as a list item with its marker, or as a table with aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "select", "datalist", "iframe", "object", "audio", "video", "canvas"}
#: Parts of drawings and formulas that are not shown.
UNSHOWN = {"defs", "desc", "metadata", "symbol", "annotation", "annotation-xml"}
#: What may stand in a head; anything else ends it.
IN_HEAD = {"head", "html", "base", "basefont", "bgsound", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
LINES = {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer",
         "form", "header", "html", "legend", "li", "main", "nav", "section", "summary", "tr", "td", "th", "tbody", "thead", "tfoot", "text"}
#: What an opening tag closes, and the elements that it doesn't look beyond.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}), "tfoot": ({"tbody", "thead", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, set()),
}
CLOSES_PARAGRAPH = (PARAGRAPHS | LINES) - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "html", "body", "text"}
SCOPES = {"table", "td", "th", "button", "caption"}
NO_DISPLAY = re.compile(r"(display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
PREFORMATTED = {"pre", "textarea"}
#: Control characters, which pages can't show, stand for the white space of preformatted text while lines are laid out.
KEEP = {" ": "\x01", "\t": "\x02", "\n": "\x03"}
KEPT, RESTORED = str.maketrans(KEEP), str.maketrans({"\x01": " ", "\x02": "\t", "\x03": ""})


class Element:
    __slots__ = ("tag", "parts", "hidden", "kept", "items", "rows", "cells", "spans")

    def __init__(self, tag: str, hidden: bool, kept: bool = False, start: int = 1, spans: tuple[int, int] = (1, 1)) -> None:
        self.tag, self.hidden, self.kept, self.items, self.spans = tag, hidden, kept, start, spans
        self.parts: deque = deque()  # text; an int for a new line (0) or a blank line (1); a list of finished lines
        self.rows: list[list[Cell]] = []
        self.cells: list[Cell] = []

    def pour(self, parts: deque) -> None:
        """Add parts at the end, moving the shorter side."""
        if len(parts) > len(self.parts):
            parts.extendleft(reversed(self.parts))
            self.parts = parts
        else:
            self.parts.extend(parts)


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def spaced(parts: deque, gap: int) -> deque:
    """The parts with line ends around them; neighbouring ones become one."""
    if parts and isinstance(parts[0], int):
        gap_before = max(gap, parts.popleft())
    else:
        gap_before = gap
    gap_after = max(gap, parts.pop()) if parts and isinstance(parts[-1], int) else gap
    parts.appendleft(gap_before)
    parts.append(gap_after)
    return parts


def lay_out(parts: Iterable) -> list[str]:
    """Lines of text from running text, line ends and finished lines."""
    lines: list[str] = []
    run: list[str] = []
    gap = 0

    def finish() -> None:
        nonlocal gap
        if text := SPACE.sub(" ", "".join(run)).strip(" "):
            add([text.translate(RESTORED).rstrip()])
        run.clear()

    def add(more: list[str]) -> None:
        nonlocal gap
        if lines and gap:
            lines.append("")
        lines.extend(more)
        gap = 0

    for part in parts:
        if isinstance(part, str):
            run.append(part)
        else:
            finish()
            if isinstance(part, int):
                gap = max(gap, part)
            elif part:
                add(part)
    finish()
    return lines


def align(rows: list[list[Cell]]) -> list[str]:
    """A table's rows with each column as wide as its widest line; cells may span columns and rows."""
    placed: list[dict[int, Cell]] = []
    taken: dict[int, int] = {}  # column: further rows that a cell above spans
    for row in rows:
        at, own = 0, {}
        free = {column: n - 1 for column, n in taken.items() if n > 1}
        for cell in row:
            while at in taken:
                at += 1
            own[at] = cell
            if cell.rows > 1:
                free |= dict.fromkeys(range(at, at + cell.columns), cell.rows - 1)
            at += cell.columns
        placed.append(own)
        taken = free
    widths = [0] * max((at + cell.columns for row in placed for at, cell in row.items()), default=0)
    for at, cell in sorted(((at, cell) for row in placed for at, cell in row.items()), key=lambda x: x[1].columns):
        last = at + cell.columns - 1
        widths[last] = max(widths[last], max(map(len, cell.lines), default=0) - sum(widths[at:last]) - 2 * (cell.columns - 1))
    starts = [0, *accumulate(width + 2 for width in widths)]
    lines = []
    for row in placed:
        for n in range(max((len(cell.lines) for cell in row.values()), default=0)):
            line = ""
            for at, cell in row.items():
                if n < len(cell.lines) and cell.lines[n]:
                    line = line.ljust(starts[at]) + cell.lines[n]
            lines.append(line)
    return lines


def count(text: str | None, most: int) -> int:
    """An attribute that counts columns or rows; what browsers don't accept is 1."""
    return min(int(text), most) if re.fullmatch(r"[1-9]\d{0,8}", text or "") else 1


class Page(HTMLParser):
    """Builds the page's elements and lays each out as it closes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False)]
        self.counts: Counter = Counter()  # open elements of each tag
        self.tables: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._finish()
        if tag in CLOSES_PARAGRAPH:
            self._close({"p"}, SCOPES)
        if tag in IMPLIED_ENDS:
            closed, limits = IMPLIED_ENDS[tag]
            while self._close(closed, limits):
                pass
        given = dict(attrs)
        top = self.open[-1]
        if tag == "br":
            top.parts.append(0)
        elif tag == "hr":
            top.parts.append(1)
        elif tag not in VOID:
            hidden = top.hidden or tag in HIDDEN or self._unshown(tag) or "hidden" in given or bool(NO_DISPLAY.search(given.get("style") or ""))
            start = given.get("start") or "1"
            spans = (count(given.get("colspan"), 1000), count(given.get("rowspan"), 65534))
            self.open.append(Element(tag, hidden, top.kept or tag in PREFORMATTED, int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1, spans))
            self.counts[tag] += 1
            if tag == "table":
                self.tables.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag == "table" else {"table"})

    def _unshown(self, tag: str) -> bool:
        return tag in UNSHOWN and bool(self.counts["svg"] or self.counts["math"])

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._finish()
        top = self.open[-1]
        if top.hidden:
            return
        data = data.translate(RESTORED)
        if not top.kept:
            top.parts.append(data)
            return
        if top.tag in PREFORMATTED and not top.parts:
            data = data.removeprefix("\n")
        for line in data.splitlines(keepends=True):
            top.parts.append(line.translate(KEPT))
            if line.endswith("\n"):
                top.parts.append(0)

    def _close(self, tags: set[str], limits: set[str]) -> bool:
        """Close the innermost open element of these tags and all within it, if it stands inside the limits."""
        if not any(self.counts[tag] for tag in tags):
            return False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._finish()
                return True
            if self.open[i].tag in limits:
                return False
        return False

    def _finish(self) -> None:
        """Close the innermost element and hand its text to the one around it."""
        element = self.open.pop()
        around, tag = self.open[-1], element.tag
        self.counts[tag] -= 1
        if tag == "table":
            self.tables.pop()
        if element.hidden:
            return
        table = self.tables[-1] if self.tables else None
        if tag in ("td", "th") and table:
            table.cells.append(Cell(lay_out(element.parts), *element.spans))
        elif tag == "tr" and table:
            table.rows.append(table.cells)
            table.cells = []
            table.pour(spaced(element.parts, 0))  # browsers show what stands outside the cells before the table
        elif tag == "table":
            rows = [*element.rows, *([element.cells] if element.cells else [])]
            around.pour(deque([1, *element.parts, 0, align(rows), 1]))
        elif tag == "li":
            marker = "- "
            if around.tag == "ol":
                marker = f"{around.items}. "
                around.items += 1
            lines = lay_out(element.parts) or [""]
            around.parts.append([(marker + lines[0]).rstrip(), *(" " * len(marker) + x if x else x for x in lines[1:])])
        elif tag in PARAGRAPHS or tag in LINES:
            around.pour(spaced(element.parts, int(tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.counts["li"]))))
        else:
            around.pour(element.parts)

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._finish()
        return "\n".join(lay_out(self.open[0].parts))


def visible_text(html: str | None) -> str:
    page = Page()
    page.feed(html or "")
    return page.text().replace("\xa0", " ")


def page_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, everything a reader of the page sees, to the columns of ``pages``.

    ``pages`` has the page in ``html``. Paragraphs, headings, lists and tables have blank
    lines around them, other blocks start a new line. List items have a dash or number,
    nested ones an indent; table cells stand in columns two spaces apart. Scripts, styles,
    comments, form choices and elements marked hidden are left out. A null or empty page has
    the text "". An existing column ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.withColumn("text", texts("html"))
