"""Visible text of HTML pages, laid out as a browser would: blocks apart, lists marked, table columns aligned."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.tables import load_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_SHOWN = frozenset("head script style template title noscript noframes datalist iframe object audio video canvas rp desc defs symbol metadata annotation annotation-xml".split())
#: Elements set apart by an empty line, and those that only begin a new line.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset details".split())
LINES = frozenset(
    "html body div section article aside main nav header footer address form li dt dd tr caption summary figcaption legend option dialog center menu textarea".split()
)
#: An opening tag ends these open elements, searched up to the nearest one of the second set.
IMPLIED_ENDS = {
    **{tag: (frozenset({"p"}), frozenset({"table", "td", "th", "li", "button"})) for tag in (PARAGRAPHS | LINES) - {"li", "dt", "dd", "tr", "option", "caption", "summary"}},
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "option": (frozenset({"option"}), frozenset({"select", "datalist"})),
    "tr": (frozenset({"tr", "caption", "colgroup"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    **{tag: (frozenset({"thead", "tbody", "tfoot", "caption", "colgroup"}), frozenset({"table"})) for tag in ("thead", "tbody", "tfoot")},
}
#: What can stand in a head; any other tag, and text, ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
HIDDEN_STYLE = re.compile(r"(?<![\w-])(display\s*:\s*none|visibility\s*:\s*(hidden|collapse))(?![\w-])", re.I)
#: A tag or comment that never ends, which hides the rest of the page.
LEFT_OPEN = re.compile(r"<[a-zA-Z/!?]")
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Most characters of a table cell that other rows are lined up with.
WIDEST_CELL = 60
#: First columns of a table in which cells can span several columns or rows.
SPANNED_COLUMNS = 100


def span(value: str | None) -> int:
    """Rows or columns that a cell covers; 1 unless ``value`` is a number."""
    digits = re.match(r"\s*([0-9]{1,5})(?![0-9])", value or "")
    return int(digits[1]) if digits else 1


class Node:
    """An element with its children: nodes and strings. A table cell also has the columns and rows that it covers."""

    __slots__ = ("tag", "hidden", "open", "children", "across", "down")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.children, self.open = tag, [], "open" in attrs
        self.hidden = tag in NEVER_SHOWN or "hidden" in attrs or bool(HIDDEN_STYLE.search(attrs.get("style") or "")) or (tag == "dialog" and not self.open)
        if tag in ("td", "th"):
            self.across = span(attrs.get("colspan")) or 1
            self.down = span(attrs.get("rowspan")) or 65_534  # 0: all rows that follow


class TreeBuilder(HTMLParser):
    """Builds the tree and supplies end tags and table rows that the page leaves out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.path = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)  # places in the path of each tag's open elements

    def _end(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element among ``tags``, unless one of ``within`` is open inside it."""
        found, border = [max((self.depths[t][-1] for t in group if self.depths.get(t)), default=0) for group in (tags, within)]
        if found and found >= border:
            for node in self.path[found:]:
                self.depths[node.tag].pop()
            del self.path[found:]

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag == "body" or self.path[-1].tag == "head" and tag not in IN_HEAD:
            self._end(frozenset({"head"}))
        if tag in ("td", "th") and self.path[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.path))
            self.path.append(node)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._end(frozenset({tag}), frozenset({"table"} if tag != "table" else ()))

    def handle_data(self, data):
        if self.path[-1].tag == "head" and SPACE.sub("", data):
            self._end(frozenset({"head"}))
        self.path[-1].children.append(data)


class Layout:
    """Lines of text; runs of white space count as one space, and blocks begin new lines."""

    def __init__(self):
        self.lines, self.line, self.gap, self.space = [], [], 0, False  # the current line is kept in parts

    def text(self, data: str, indent: str = "") -> None:
        spaced = SPACE.sub(" ", data)
        shown = spaced.strip(" ")
        self.space |= spaced.startswith(" ")
        if shown:
            if not self.line:
                if self.lines and self.gap > 1:
                    self.lines.append("")
                self.line, self.gap = [indent + shown], 0
            else:
                self.line.append(" " * self.space + shown)
            self.space = spaced.endswith(" ")

    def verbatim(self, data: str) -> None:
        first, *rest = data.split("\n")
        self.line += [first] if first else []
        for line in rest:
            self.lines.append("".join(self.line))
            self.line = [line] if line else []

    def whole_line(self, line: str) -> None:
        """A line that keeps its spaces."""
        if self.lines and self.gap > 1:
            self.lines.append("")
        self.lines.append(line)
        self.gap = 0

    def end_line(self, gap: int = 1) -> None:
        """End the line; ``gap`` 2 asks for an empty line before the next text."""
        if self.line:
            self.lines.append("".join(self.line).rstrip())
        self.line, self.space, self.gap = [], False, max(self.gap, gap)

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def placed(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[int, str, int]]]:
    """For the cells (text, columns, rows) of a table's rows: column, text and columns, with room left below cells of several rows."""
    found, free = [], [0] * SPANNED_COLUMNS  # the row from which each column is free again
    for number, row in enumerate(rows):
        column, cells = 0, []
        for text, across, down in row:
            while column < SPANNED_COLUMNS and free[column] > number:
                column += 1
            across = max(1, min(across, SPANNED_COLUMNS - column))
            if down > 1 and column < SPANNED_COLUMNS:
                free[column : column + across] = [number + down] * across
            cells.append((column, " ".join(text.split()), across))
            column += across
        found.append(cells)
    return found


def aligned(rows: list[list[tuple[str, int, int]]]) -> list[str]:
    """A line per table row of cells (text, columns, rows), with every column as wide as its widest cell of up to ``WIDEST_CELL`` characters.

    Longer cells push the rest of their own row aside, as in pages that use a table for their layout, and no gap is wider than
    two such cells. So a table's text grows with the page only.
    """
    table = placed(rows)
    widths = [0] * max((cells[-1][0] + 1 for cells in table if cells), default=0)
    for column, text, across in (cell for cells in table for cell in cells):
        if across == 1 and widths[column] < len(text) <= WIDEST_CELL:
            widths[column] = len(text)
    begins = list(accumulate((width + 2 for width in widths), initial=0))
    lines = []
    for cells in table:
        parts, written, moved, end = [], 0, 0, 0
        for column, text, _ in cells:
            at = min(max(begins[column] + moved, end), end + 2 * WIDEST_CELL)
            moved, end = at - begins[column], at + len(text) + 2
            if text:
                parts += [" " * (at - written), text]
                written = at + len(text)
        if parts:
            lines.append("".join(parts))
    return lines


def rendered(html: str | None) -> str | None:
    """Visible text of a page; NULL for NULL, and an empty text if nothing is visible."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    if not LEFT_OPEN.match(builder.rawdata):
        builder.close()
    pages, tables, lists, verbatim, marker = [Layout()], [], [], 0, ""
    todo: list[tuple[Node | str, bool]] = [(builder.root, True)]
    while todo:
        node, begins = todo.pop()
        page = pages[-1]
        if isinstance(node, str):
            if verbatim:
                page.verbatim(node)
            elif node.strip():
                page.text(node, marker)
                marker = "  " * len(lists) if lists else ""
            else:
                page.space |= bool(page.line)
            continue
        tag = node.tag
        if begins and node.hidden:
            continue
        if tag == "br":
            page.end_line(0)
            continue
        if tag in ("td", "th"):
            if begins:
                pages.append(Layout())
            else:
                pages.pop()
                if tables and tables[-1]:
                    tables[-1][-1].append((page.result(), node.across, node.down))
                else:
                    pages[-1].text(page.result())
        elif tag in PARAGRAPHS:
            page.end_line(1 if len(lists) > (not begins) and tag in ("ul", "ol") else 2)
        elif tag in LINES:
            page.end_line()
        if tag == "table":
            if begins:
                tables.append([])
            else:
                for line in aligned(tables.pop()):
                    page.whole_line(line)
                page.end_line(2)
        elif tag == "tr" and begins and tables:
            tables[-1].append([])
        elif tag in ("ul", "ol", "menu"):
            lists.append([tag, 0]) if begins else lists.pop()
            marker = ""
        elif tag == "li" and lists:
            lists[-1][1] += 1 if begins else 0
            marker = "  " * (len(lists) - 1) + (f"{lists[-1][1]}. " if lists[-1][0] == "ol" else "- ") if begins else ""
        elif tag == "pre":
            verbatim += 1 if begins else -1
        if begins:
            todo.append((node, False))
            shut = tag == "details" and not node.open
            todo.extend((child, True) for child in reversed(node.children) if not shut or isinstance(child, Node) and child.tag == "summary")
    return pages[0].result()


@F.pandas_udf(T.StringType())
def rendered_udf(pages: pd.Series) -> pd.Series:
    return pages.map(rendered, na_action="ignore")


def visible_text(html: Column) -> Column:
    """``rendered`` of a column, in Arrow batches."""
    return rendered_udf(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page: page_id, url, text. Repeated rows stay."""
    pages = load_table(spark, folder, "pages")
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))


# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
