"""Visible text of web pages, laid out as a reader sees it.

Tags are placed on a stack of open elements, where a new element first
closes those it implies the end of (a second ``li`` ends the first, a block
ends a paragraph, a cell ends the cell before it). Hidden elements keep
their place on the stack but emit nothing. Blocks start new lines,
paragraphs and headings stand apart, list items carry their marks, and the
cells of a table are padded so that its columns line up.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title object audio video canvas svg math iframe datalist".split())
VERBATIM = frozenset("script style title textarea iframe noscript template".split())
# Blank lines to keep around a block: 2 line ends leave one, 1 leaves none.
BLOCKS = {tag: 2 for tag in "p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr".split()} | {
    tag: 1 for tag in "address article aside body dd details div dt fieldset figcaption footer form header html legend li "
                      "main nav option section summary caption".split()}
PARTS = frozenset("td th tr thead tbody tfoot caption".split())
# What a start tag closes, and the elements that shield an outer one from it.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, {"html"}),
}
_CLOSES_PARAGRAPH = ({"p"}, {"td", "th", "table", "li", "button", "caption"})


class _Page:
    """Lines of text under construction: white space collapses and line ends never pile up."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.ends, self.space, self.indent = 0, False, ""

    def block(self, ends: int) -> None:
        self.ends, self.space = max(self.ends, ends), False

    def write(self, text: str) -> None:
        if self.ends:
            if self.out:
                self.out.append("\n" * self.ends)
            self.out.append(self.indent)
            self.ends = 0
        elif self.space and self.out and not self.out[-1].endswith((" ", "\n")):
            self.out.append(" ")
        self.space = False
        self.out.append(text)

    def flow(self, text: str) -> None:
        words = text.split()
        if words:
            self.space |= text[0].isspace()
            self.write(" ".join(words))
        self.space |= text[-1].isspace()

    def text(self) -> str:
        return "".join(self.out).strip("\n")


class _Element:
    __slots__ = ("tag", "hidden", "outer", "rows", "items", "span")

    def __init__(self, tag: str, hidden: bool) -> None:
        self.tag, self.hidden, self.outer = tag, hidden, None
        self.rows, self.items, self.span = [], 0, 1


def _aligned(rows: list[list[str]]) -> str:
    """Cells side by side, each column as wide as its widest line."""
    rows = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    widths = [max(len(line) for row in rows if len(row) > k for line in row[k])
              for k in range(max(map(len, rows), default=0))]
    lines = []
    for row in rows:
        for i in range(max(map(len, row))):
            cells = [(cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            lines.append("  ".join(cells).rstrip())
    return "\n".join(lines)


class _Reader:
    def __init__(self) -> None:
        self.page, self.open, self.hidden, self.lists, self.kept = _Page(), [_Element("", False)], 0, 0, 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in IMPLIED:
            self.close(*IMPLIED[tag])
        elif tag in BLOCKS:
            self.close(*_CLOSES_PARAGRAPH)
        if tag in EMPTY:
            if not self.hidden and tag in ("br", "hr"):
                self.page.block(BLOCKS.get(tag, min(2, self.page.ends + 1)))
            return
        unseen = tag in UNSEEN
        given, lower = {}, attributes.lower()
        if "hidden" in lower or "style" in lower or "span" in lower:
            given = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
            unseen |= "hidden" in given or bool(_UNSEEN_STYLE.search(given.get("style", "")))
        element = _Element(tag, unseen)
        self.open.append(element)
        self.hidden += unseen
        if self.hidden:
            return
        if tag in ("td", "th"):
            element.outer, self.page = self.page, _Page()
            span = given.get("colspan", "1")
            element.span = min(1000, int(span)) if span.isdecimal() and int(span) else 1
        elif tag == "tr":
            self.table().rows.append([])
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol") and self.lists
            self.page.block(1 if nested else BLOCKS[tag])
            if tag in ("ul", "ol"):
                self.lists += 1
            elif tag == "li":
                parent = next((e for e in reversed(self.open[:-1]) if e.tag in ("ul", "ol")), self.open[0])
                parent.items += 1
                self.page.indent = "  " * max(0, self.lists - 1)
                self.page.write(f"{parent.items}. " if parent.tag == "ol" else "- ")
                self.page.indent += "  "
            elif tag == "pre":
                self.kept += 1

    def table(self) -> _Element:
        return next((e for e in reversed(self.open) if e.tag == "table"), self.open[0])

    def close(self, tags: set[str], shields: set[str] | frozenset[str] = frozenset()) -> None:
        """End the innermost open element among ``tags`` with all inside it, unless a shield stands before it."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.open[k].tag
            if tag in tags:
                while len(self.open) > k:
                    self.end(self.open.pop())
                return
            if tag in shields:
                return

    def end(self, element: _Element) -> None:
        tag, seen = element.tag, not self.hidden
        self.hidden -= element.hidden
        if not seen:
            return
        if element.outer is not None:
            cell, self.page = self.page.text(), element.outer
            rows = self.table().rows
            if not rows:
                rows.append([])
            rows[-1] += [cell] + [""] * (element.span - 1)
        elif tag == "table":
            lines = _aligned(element.rows)
            if lines:
                self.page.block(1)
                self.page.write(lines.replace("\n", "\n" + self.page.indent))
            self.page.block(2)
        elif tag in BLOCKS:
            if tag in ("ul", "ol"):
                self.lists -= 1
                self.page.indent = "  " * self.lists
            elif tag == "li":
                self.page.indent = "  " * max(0, self.lists - 1)
            elif tag == "pre":
                self.kept -= 1
            self.page.block(1 if tag in ("ul", "ol") and self.lists else BLOCKS[tag])

    def text(self, text: str) -> None:
        if self.hidden:
            return
        text = html.unescape(text) if "&" in text else text
        if self.kept:
            self.page.write(text)
        else:
            self.page.flow(text)


def visible_text(source: str | None) -> str:
    """The text a reader of the page sees; empty for null and for pages that show nothing.

    Broken markup is read as browsers do: unclosed elements end with those
    around them, stray end tags are passed over, and a lone ``<`` is text.
    """
    reader, at, source = _Reader(), 0, source or ""
    while at < len(source):
        token = _TOKEN.match(source, at)
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if source[token.start()] != "<" or at == token.start() + 1:
                reader.text(token[0])
        elif token[1]:
            reader.close({tag}, {"table"} if tag in PARTS else frozenset())
        else:
            reader.start(tag, token[3])
            if tag in VERBATIM:
                stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                inner = source[at:stop.start() if stop else len(source)]
                if inner:
                    reader.text(inner)
                at = stop.end() if stop else len(source)
                reader.close({tag})
    while len(reader.open) > 1:
        reader.end(reader.open.pop())
    if reader.open[0].rows:  # cells outside any table
        reader.page.block(1)
        reader.page.write(_aligned(reader.open[0].rows))
    return reader.page.text()


@F.arrow_udf(StringType())
def _visible(pages: pa.Array) -> pa.Array:
    return pa.array([visible_text(p.as_py()) for p in pages], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages(page_id, html)``; other columns are ignored."""
    return pages.select("page_id", _visible(F.col("html")).alias("text"))
