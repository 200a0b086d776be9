"""Visible text of web pages, laid out as a reader sees it.

A tree is built with the end tags that HTML lets authors leave out. It is walked once:
hidden parts are skipped, blocks start on lines of their own, list items get markers, and
the cells of a table stand in columns. plain_text lays the same tree out without markers and
columns, for uses that compare or count text. Both take time in proportion to the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import slices

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that browsers don't show, and ones whose text only stands in for what can't be shown.
HIDDEN = set("head script style template title datalist noembed noframes rp iframe object audio video canvas".split())
HEAD_ONLY = set("base basefont bgsound link meta noframes noscript script style template title".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = PARAGRAPHS | set("html body div section article aside header footer nav main address form fieldset li dt dd tr caption details summary figcaption legend center menu dialog search hgroup dir optgroup option".split())
CELLS = {"td", "th"}
#: Open elements that a start tag ends, and the elements beyond which it doesn't look.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": ({"tr"} | CELLS, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr"} | CELLS, {"table"}), "tfoot": ({"thead", "tbody", "tr"} | CELLS, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"body"}),
}
SPACES = re.compile(r"[ \t\n\r\f]+")
#: Columns are padded up to this width; wider cells push the rest of their row aside.
COLUMN_WIDTH = 40


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def style(self) -> dict[str, str]:
        """Declarations of the style attribute; the last of a name counts."""
        style = self.attributes.get("style")
        pairs = (part.partition(":") for part in style.lower().split(";")) if style else ()
        return {name.strip(): value.replace("!important", "").strip() for name, _, value in pairs}

    def shown(self, inherited: bool) -> tuple[bool, bool]:
        """Whether the element takes part in the layout, and whether its own text is visible."""
        style = self.style()
        display = style.get("display")
        gone = self.tag in HIDDEN or display == "none" or (display is None and ("hidden" in self.attributes or (self.tag == "dialog" and "open" not in self.attributes)))
        return not gone, {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility", ""), inherited)


class TreeBuilder(HTMLParser):
    """Builds a tree of elements; unknown end tags are dropped, open elements end with the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # where the open elements of each name stand

    def _last(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _cut(self, start: int) -> None:
        for element in self.open[start:]:
            self.places[element.tag].pop()
        del self.open[start:]

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        barrier = self._last(barriers)
        while (at := self._last(tags)) > barrier:
            self._cut(at)
            if len(tags) == 1:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_ONLY:
            self._cut(len(self.open) - 1)
        if tag in ENDS:
            self._end(*ENDS[tag])
        elif tag in BLOCKS:
            self._end({"p"}, CELLS | {"table", "li", "div", "button"})
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag in {"table", "html", "body"} else {"table"})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._cut(len(self.open) - 1)
        self.open[-1].children.append(data)


class Lines:
    """Lines of text with collapsed white space, blank lines between paragraphs, and markers."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.parts: list[str] = []
        self.blank = False
        self.space = False
        self.indent = 0
        self.marker = ""

    def write(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        if words.startswith(" ") and self.parts:
            self.space = True
        words, tail = words.strip(" "), words.endswith(" ")
        if words:
            self.parts.append(" " + words if self.space and self.parts else words)
            self.space = False
        self.space = self.space or tail

    def end_line(self, paragraph: bool = False) -> None:
        if self.parts:
            self.raw_line("".join(self.parts))
        self.parts, self.space = [], False
        self.blank = self.blank or (paragraph and bool(self.done))

    def raw_line(self, text: str) -> None:
        if self.blank:
            self.done.append("")
        lead = " " * max(0, self.indent - len(self.marker)) + self.marker
        self.done.append((lead + text).rstrip())
        self.blank, self.marker = False, ""

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.done)


def aligned(cells: list[list[list[str]]]) -> list[str]:
    """Rows of cells as lines whose columns start at the same place. A row has as many lines as its longest cell."""
    rows = [[cell[i] if i < len(cell) else "" for cell in row] for row in cells for i in range(max(map(len, row), default=0))]
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(len(cell), COLUMN_WIDTH))
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip() for row in rows]


def render(root: Element) -> str:
    """Text of all visible elements. The walk keeps its own stack, so deep pages are fine."""
    lines = [Lines()]  # the page, and one more for each open cell
    tables: list[list[list[list[str]]]] = []
    counters: list[int | None] = []
    raw = 0
    stack: list[tuple[Element | str, bool, bool]] = [(root, False, True)]
    while stack:
        node, leaving, visible = stack.pop()
        out = lines[-1]
        if isinstance(node, str):
            if not visible:
                continue
            if raw:
                first, *rest = node.split("\n")
                out.parts.append(first)
                for line in rest:
                    out.raw_line("".join(out.parts))
                    out.parts = [line]
            else:
                out.write(node)
            continue
        tag = node.tag
        if not leaving:
            laid_out, visible = node.shown(visible)
            if not laid_out:
                continue
            if tag == "br":
                out.raw_line("".join(out.parts))
                out.parts, out.space = [], False
                continue
            if tag in CELLS and tables:
                lines.append(Lines())
            elif tag in BLOCKS:
                out.end_line(paragraph=tag in PARAGRAPHS and not (tag in {"ul", "ol"} and counters))
            if tag == "tr" and tables:
                tables[-1].append([])
            elif tag == "table":
                tables.append([])
            elif tag in {"ul", "ol", "menu"}:
                start = node.attributes.get("start") or "1"
                counters.append((int(start) if start.isdecimal() else 1) if tag == "ol" else None)
                out.indent += 3
            elif tag == "li":
                number = counters[-1] if counters else None
                out.marker = "- " if number is None else f"{number}. "
                if number is not None:
                    counters[-1] = number + 1
            elif tag == "dd":
                out.indent += 3
            elif tag == "pre":
                raw += 1
            elif tag == "img":
                out.write(node.attributes.get("alt") or "")
            stack.append((node, True, visible))
            stack.extend((child, False, visible) for child in reversed(node.children))
            continue
        if tag in CELLS and tables:
            cell = [line for line in lines.pop().text().split("\n") if line.strip()]
            if not tables[-1]:
                tables[-1].append([])
            span = node.attributes.get("colspan") or "1"
            tables[-1][-1] += [cell] + [[]] * (min(int(span), 100) - 1 if span.isdecimal() else 0)
        elif tag == "table":
            for line in aligned([row for row in tables.pop() if any(row)]):
                out.raw_line(line)
            out.end_line(paragraph=True)
        elif tag in BLOCKS:
            out.end_line(paragraph=tag in PARAGRAPHS and not (tag in {"ul", "ol"} and len(counters) > 1))
        if tag in {"ul", "ol", "menu"}:
            counters.pop()
            out.indent -= 3
        elif tag == "li":
            out.marker = ""
        elif tag == "dd":
            out.indent -= 3
        elif tag == "pre":
            raw -= 1
    return lines[0].text().strip("\n")


BLOCK_DISPLAYS = set("block list-item table table-row table-caption flex grid flow-root".split())


def plain_text(root: Element) -> str:
    """Visible text with a line for each block, row or line break; tabs join the cells of a row.

    Each cell is laid out alone and may have several lines. Lines without text vanish.
    """
    pages: list[list[str]] = [[]]  # pieces of text of the page and of each open cell; a line feed ends a line
    rows: list[list[str]] = []
    raw = 0

    def laid_out(pieces: list[str]) -> str:
        lines = (SPACES.sub(" ", line).strip(" ") if "\0" not in line else line.replace("\0", "").strip(" \t\r\f") for line in "".join(pieces).split("\n"))
        return "\n".join(line for line in lines if line.strip(" \t\r\f"))

    stack: list[tuple[Element | str, bool, bool]] = [(root, False, True)]
    while stack:
        node, leaving, visible = stack.pop()
        if isinstance(node, str):
            if visible:
                # A null character marks lines that keep their spaces; pages can't hold one.
                text = node.replace("\0", "")
                pages[-1].append("\0" + text.replace("\n", "\n\0") if raw else SPACES.sub(" ", text))
            continue
        tag = node.tag
        display = node.style().get("display")
        block = display in BLOCK_DISPLAYS if display else tag in BLOCKS
        if not leaving:
            shown, visible = node.shown(visible)
            if not shown:
                continue
            if tag in CELLS and rows:
                pages.append([])
            elif block or tag == "br":
                pages[-1].append("\n")
            if tag == "tr":
                rows.append([])
            raw += tag == "pre"
            stack.append((node, True, visible))
            stack.extend((child, False, visible) for child in reversed(node.children))
            continue
        if tag in CELLS and rows:
            cell = laid_out(pages.pop())
            rows[-1].append(cell)
        elif tag == "tr":
            cells = rows.pop()
            if any(cells):
                pages[-1].append("\0" + "\t".join(cells).replace("\n", "\n\0"))
        if block and not (tag in CELLS and rows):
            pages[-1].append("\n")
        raw -= tag == "pre"
    return laid_out(pages[0])


def parsed(html: str | None) -> Element:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for null or empty pages."""
    return render(parsed(html))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of pages (page_id, url, html), one row per input row; other columns are ignored."""
    page = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [visible_text(h) for h in part.column(2).to_pylist()]
            yield pa.record_batch([*part.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return page.mapInArrow(extract, "page_id bigint, url string, text string")


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def extract_plain_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) of pages (page_id, html) as plain_text lays it out; null pages give null."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [None if h is None else plain_text(parsed(h)) for h in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array(texts, pa.string())], names=["page_id", "text"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("html").cast("string").alias("html")).mapInArrow(
        extract, "page_id bigint, text string")


def run_plain_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every page with a line for each block."""
    return extract_plain_text(spark.read.parquet(f"{folder}/pages.parquet"))
