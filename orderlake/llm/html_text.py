"""Text of web pages as a reader sees it.

Markup becomes a tree, with the end tags that HTML lets authors omit put in, and the tree is laid
out as lines: blocks apart, list items marked and indented, table cells in aligned columns. All
visible text comes out, navigation and footers, labels of drawings, formulas, filled text areas and all
options of a selection included; scripts, styles and hidden elements do not.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Generator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lake import table_path

# A quote opens a value only right after an equals sign. No part gives back what it matched, so reading takes time
# in proportion to the page; a tag that the page ends within is matched up to there.
VALUE = r"""\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?"""
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:{VALUE})?)*+)(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"'][^\s>]*+))?)?""")
MAY_HIDE = re.compile(r"hidden|style", re.I)
START = re.compile(r"\bstart\s*=\s*[\"']?(-?\d+)", re.I)
SPAN = {kind: re.compile(rf"\b{kind}\s*=\s*[\"']?(\d+)", re.I) for kind in ("colspan", "rowspan")}
MOST_SPANNED = {"colspan": 1000, "rowspan": 65534}  # as browsers limit them
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Not rendered by browsers, also within drawings and formulas.
UNSEEN = set("head script style template noscript iframe canvas audio video".split())
UNSEEN |= set("desc metadata defs symbol clippath mask marker pattern annotation annotation-xml".split())
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "iframe")}
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote article section figure hr".split())
BLOCKS = SPACED | set("html body div nav main header footer aside form fieldset address li dt dd tr td th caption figcaption details summary".split())
# Laid out on lines of their own, though they may stand within a paragraph.
APART = BLOCKS | {"text", "option", "textarea"}
# What an opening tag ends if it is still open, and the elements that such an end does not cross.
ENDS = {
    **dict.fromkeys(BLOCKS - {"td", "th", "tr", "caption"}, ({"p"}, {"td", "th", "table", "li", "div", "button"})),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})),
}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)


def parsed(html: str) -> Element:
    """The element tree. Stray end tags are ignored, and what is open at the end is closed."""
    root = Element("html")
    open_elements, at = [root], 0
    while match := TAG.search(html, at):
        if match.start() > at:
            open_elements[-1].children.append(html[at : match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].tag == tag:
                    del open_elements[depth:]
                    break
                if open_elements[depth].tag == "table" and tag != "table":
                    break
            continue
        ended, barriers = ENDS.get(tag, ((), ()))
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].tag in ended:
                del open_elements[depth:]
                break
            if open_elements[depth].tag in barriers:
                break
        element = Element(tag, attributes)
        if tag != "title" or all(e.tag != "svg" for e in open_elements):  # a drawing's title is a tooltip
            open_elements[-1].children.append(element)
        if tag in RAW:
            end = RAW[tag].search(html, at)
            element.children.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            open_elements.append(element)
    if at < len(html):
        open_elements[-1].children.append(html[at:])
    return root


def finished(call: Generator) -> Any:
    """The result of a call that yields the calls it needs; a stack in place of recursion, for deep pages."""
    calls, result = [call], None
    while calls:
        try:
            needed = calls[-1].send(result)
        except StopIteration as end:
            calls.pop()
            result = end.value
        else:
            calls.append(needed)
            result = None
    return result


class Layout:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.gap = False

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", unescape(text))
        self.line += text[1:] if text[:1] == " " and (not self.line or self.line[-1] == " ") else text

    def end_line(self) -> None:
        if line := self.line.strip(" "):
            self.add([line])
        self.line = ""

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def block(self, element: Element) -> Generator:
        self.end_line()
        self.gap |= element.tag in SPACED
        if element.tag in ("pre", "textarea"):
            self.add(unescape((yield _plain(element))).strip("\n").split("\n"))
        elif element.tag == "table":
            self.add((yield _table(element)))
        elif element.tag in ("ul", "ol"):
            self.add((yield _list(element)))
        else:
            yield self.inside(element)
            self.end_line()
        self.gap |= element.tag in SPACED

    def inside(self, element: Element) -> Generator:
        for child in element.children:
            if isinstance(child, str):
                self.text(child)
            elif child.tag == "br":
                self.add([self.line.strip(" ")])
                self.line = ""
            elif _seen(child):
                yield self.block(child) if child.tag in APART else self.inside(child)


def _seen(element: Element) -> bool:
    return element.tag not in UNSEEN and not (element.attributes and _hidden(element.attributes))


def _hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden``, or a style of its own that hides it."""
    if not MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    styles = {}
    for declaration in unescape(values.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        styles[name.strip()] = value.partition("!")[0].strip()
    return "hidden" in values or styles.get("display") == "none" or styles.get("visibility") == "hidden"


def _plain(element: Element) -> Generator:
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif _seen(child):
            parts.append((yield _plain(child)))
    return "".join(parts)


def _lines(element: Element) -> Generator:
    layout = Layout()
    yield layout.inside(element)
    layout.end_line()
    return layout.lines


def _list(element: Element) -> Generator:
    """Items marked with a dash or their number; further lines of an item are indented."""
    start = START.search(element.attributes)
    number, lines = int(start[1]) if start else 1, []
    for child in element.children:
        if isinstance(child, str):
            child = Element("span", children=[child])
        if not _seen(child) or not (item := (yield _lines(child))):
            continue
        mark = "" if child.tag != "li" else f"{number}. " if element.tag == "ol" else "- "
        number += child.tag == "li"
        lines += [mark + item[0], *(" " * len(mark) + x if x else "" for x in item[1:])]
    return lines


def _span(cell: Element, kind: str) -> int:
    """Columns or rows that a cell takes; a row span of zero means all rows below."""
    found = SPAN[kind].search(cell.attributes)
    span = int(found[1][:6]) if found else 1
    return min(span, MOST_SPANNED[kind]) or (MOST_SPANNED[kind] if kind == "rowspan" else 1)


@dataclass(slots=True)
class Grid:
    """Table rows as cells of a first column, a number of columns and a text."""

    rows: list[list[tuple[int, int, str]]] = field(default_factory=list)
    # First column, end and rows left of cells that reach down.
    reaching: list[tuple[int, int, int]] = field(default_factory=list)

    def add(self, cells: list[tuple[int, int, str]]) -> None:
        """One more row of column spans, row spans and texts."""
        row, column, reaching = [], 0, [(a, b, left - 1) for a, b, left in self.reaching if left > 1]
        taken = sorted((a, b) for a, b, _ in self.reaching)
        for columns, rows, text in cells:
            while taken and taken[0][0] <= column:
                column = max(column, taken.pop(0)[1])
            row.append((column, columns, text))
            if rows > 1:
                reaching.append((column, column + columns, rows - 1))
            column += columns
        self.rows.append(row)
        self.reaching = reaching

    def lines(self) -> list[str]:
        """Rows with text, each column as wide as its widest cell; spanning cells widen their last column."""
        widths: dict[int, int] = {column: 0 for column in sorted({c for row in self.rows for c, _, _ in row})}
        for column, columns, text in (cell for row in self.rows for cell in row):
            if columns == 1:
                widths[column] = max(widths[column], len(text))
        starts = list(widths)
        for column, columns, text in (cell for row in self.rows for cell in row):
            if columns > 1:
                spanned = starts[bisect_left(starts, column) : bisect_left(starts, column + columns)]
                missing = len(text) - sum(widths[c] + 2 for c in spanned) + 2
                widths[spanned[-1]] += max(0, missing)
        places = dict(zip(starts, accumulate((widths[c] + 2 for c in starts), initial=0)))
        found = []
        for row in self.rows:
            line = ""
            for column, _, text in row:
                if text:
                    line = line.ljust(places[column]) + text
            found.append(line)
        return [line for line in found if line]


def _table(element: Element) -> Generator:
    """Rows as lines with aligned columns; captions and stray text come first."""
    grid = Grid()
    other = Layout()

    def gather(part: Element) -> Generator:
        for child in part.children:
            if isinstance(child, str):
                other.text(child)
            elif not _seen(child):
                continue
            elif child.tag == "tr":
                row = []
                for c in child.children:
                    if isinstance(c, Element) and c.tag in ("td", "th") and _seen(c):
                        row.append((_span(c, "colspan"), _span(c, "rowspan"), " ".join(filter(None, (yield _lines(c))))))
                grid.add(row)
                for c in child.children:
                    if isinstance(c, str):
                        other.text(c)
                    elif c.tag not in ("td", "th") and _seen(c):
                        yield other.block(c)
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield gather(child)
            else:
                yield other.block(child)

    yield gather(element)
    other.end_line()
    return other.lines + grid.lines()


def rendered(html: str | None) -> str:
    """The page's visible text; null and empty pages have none."""
    return "\n".join(finished(_lines(parsed(html or "")))).strip("\n")


def page_text(html: Column) -> Column:
    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pd.Series([rendered(p) for p in pages], dtype=object)

    return render(html)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", page_text(F.col("html")).alias("text"))
