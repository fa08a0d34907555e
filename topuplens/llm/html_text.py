"""Visible text of web pages, laid out as a browser shows it.

A tree builder closes the elements that HTML lets authors leave open and drops what is not shown. The renderer keeps
the spacing between blocks, marks list items and aligns table cells. Reading and rendering take time in proportion to
the page, however its markup is broken, and neither depends on how deep elements are nested.
"""

from __future__ import annotations

import re
import textwrap
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title iframe object svg canvas audio video datalist".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul caption".split())
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
SECTIONS = {"thead": 0, "tbody": 1, "tfoot": 2}
TABLE_PARTS = {"table", "caption", "tr", *SECTIONS}
LISTS = {"ul", "ol", "menu"}
#: Open elements that a start tag closes, and the elements beyond which it closes none.
CLOSES = {
    "li": ("li", "ul ol menu table td th"), "dt": ("dt dd", "dl table td th"), "dd": ("dt dd", "dl table td th"), "option": ("option", "select datalist"),
    "tr": ("caption td th tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
    "tbody": ("caption td th tr thead tbody tfoot", "table"), "thead": ("caption td th tr thead tbody tfoot", "table"), "tfoot": ("caption td th tr thead tbody tfoot", "table"),
}
CLOSES = {tag: (a.split(), b.split()) for tag, (a, b) in CLOSES.items()}
#: Elements that an end tag does not reach beyond.
BORDERS = "td th caption table object template".split()
P_LIMITS = ["button", *BORDERS]
#: Elements that may stand in a head. Any other start tag, and any text, ends a head that was left open.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose content is read as text up to their own end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")

TAG = re.compile(r"</?([a-zA-Z][^\s/>]*+)")
ATTRIBUTE = re.compile(r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(?!["'])([^\s>]*+)))?+""")
TAG_END = re.compile(r"[\s/]*+>")

#: Longer lines of a cell are wrapped, unless the table has one column.
CELL_WIDTH = 60
#: Lists nested deeper are indented no further, and tables nested deeper are shown without columns.
NESTED = 10


class TreeBuilder:
    """Builds nested lists: [tag, attributes, children]; text stands as plain strings."""

    def __init__(self) -> None:
        self.root: list = ["html", {}, []]
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # of the open elements, by tag
        self.blocks = [0]

    def read(self, page: str) -> list:
        """The tree of a page. What an unclosed comment, tag or script leaves open takes in the rest of the page."""
        at = 0
        while (start := page.find("<", at)) >= 0:
            tag = TAG.match(page, start)
            if tag is None and page[start + 1 : start + 2] not in ("!", "?", "/"):
                self.text(page[at : start + 1])
                at = start + 1
                continue
            self.text(page[at:start])
            if tag is None:
                end = "-->" if page.startswith("<!--", start) else ">"
                at = page.find(end, start + 2)
                if at < 0:
                    return self.root
                at += len(end)
                continue
            name, at, attributes = tag[1].lower(), tag.end(), {}
            while (end := TAG_END.match(page, at)) is None:
                found = ATTRIBUTE.match(page, at)
                if found is None or page.startswith("=", found.end()):
                    return self.root
                attributes.setdefault(found[1].lower(), found[found.lastindex] if found.lastindex > 1 else "")
                at = found.end()
            at = end.end()
            if page[start + 1] == "/":
                self.end(name)
                continue
            self.start(name, attributes)
            if name in RAW:
                close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
                self.open[-1][2].append(unescape(page[at : close.start() if close else len(page)]))
                if close is None:
                    return self.root
                at = close.start()
        self.text(page[at:])
        return self.root

    def _last(self, tags: list[str]) -> int:
        """The place of the innermost open element with one of the tags; 0 without any."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _leave(self, place: int) -> None:
        """Close the element at ``place`` and all within it."""
        while len(self.open) > place:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()

    def _close(self, tags: list[str], limits: list[str]) -> None:
        while (place := self._last(tags)) > self._last(limits):
            self._leave(place)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCKS and tag not in TABLE_PARTS | {"td", "th"} or tag == "table":
            self._close(["p"], P_LIMITS)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(["head"], [])
        node = [tag, attributes, []]
        self.open[-1][2].append(node)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            if tag in BLOCKS:
                self.blocks.append(len(self.open))
            self.open.append(node)

    def end(self, tag: str) -> None:
        """An end tag closes its element within the same cell; one of an inline element reaches no further than a block."""
        place = self._last([tag])
        border = self._last(["table"]) if tag in TABLE_PARTS | {"td", "th"} else self._last(BORDERS) if tag in BLOCKS else self.blocks[-1]
        if place and (place > border or tag == "table"):
            self._leave(place)
        elif tag in ("p", "br"):  # without a start they still break the line
            self.open[-1][2].append([tag, {}, []])

    def text(self, data: str) -> None:
        if not data:
            return
        if self.open[-1][0] == "head" and data.strip(" \t\n\r\f"):
            self._close(["head"], [])
        self.open[-1][2].append(unescape(data))


class Layout:
    """Lines of text with the blank lines between blocks, and the marks and indentation of list items."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.spaced = False
        self.indent = ""
        self.mark: str | None = None  # stands before the next line instead of the indentation
        self.items: list[tuple[str, str | None]] = []
        self.verbatim: list[str] | None = None

    def _put(self, text: str) -> None:
        if self.spaced and self.lines and not self.items:
            self.lines.append("")
        self.lines.append((self.indent if self.mark is None else self.mark) + text)
        self.spaced, self.mark = False, None

    def end_line(self, spaced: bool = False) -> None:
        if self.verbatim is not None:
            return
        text = "".join(self.line).strip(" ")
        self.line = []
        if text:
            self._put(text)
        self.spaced = self.spaced or spaced

    def write(self, text: str) -> None:
        if self.verbatim is not None:
            self.verbatim.append(text)
            return
        text = BLANKS.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def begin_item(self, mark: str) -> None:
        self.end_line()
        self.items.append((self.indent, self.mark))
        if len(self.items) <= NESTED:
            self.mark = (self.indent if self.mark is None else self.mark) + mark
            self.indent += " " * len(mark)

    def end_item(self) -> None:
        self.end_line()
        self.indent, before = self.items.pop()
        self.mark = None if self.mark is None else before  # an item without text leaves no mark

    def add(self, lines: list[str]) -> None:
        """Take over finished lines as a block of their own."""
        self.end_line(True)
        for n, line in enumerate(lines):
            if line or not self.items:
                self._put(line) if n == 0 or self.items else self.lines.append(line)
        self.spaced = True


def _shown(node: list) -> bool:
    tag, attrs, _ = node
    return tag not in UNSEEN and "hidden" not in attrs and not (attrs.get("style") and HIDDEN.search(attrs["style"]))


def _span(cell: list, name: str, most: int) -> int:
    value = cell[1].get(name, "").strip()
    return max(1, min(int(value), most)) if value.isdecimal() and value.isascii() and len(value) < 9 else 1


def _grid(table: list, depth: int) -> tuple[list[str], list[list[tuple[int, int, list[str]]]]]:
    """What stands before the table, and its rows: the column, width in columns and lines of each cell."""
    loose, parts = [], []
    for child in table[2]:
        if isinstance(child, str) or child[0] not in SECTIONS:
            parts.append((1, child))
        elif _shown(child):
            parts += [(SECTIONS[child[0]], row) for row in child[2]]
    rows, taken = [], {}  # columns that a cell above still takes up, with the number of rows
    for _, row in sorted(parts, key=lambda part: part[0]):
        if isinstance(row, str) or row[0] != "tr":
            loose.append(row)
            continue
        if not _shown(row):
            continue
        cells, column, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row[2]:
            if isinstance(cell, str) or cell[0] not in ("td", "th"):
                loose.append(cell)
            elif _shown(cell):
                while column in taken:
                    column += 1
                wide, high = _span(cell, "colspan", 1000), _span(cell, "rowspan", 65534)
                cells.append((column, wide, lay_out(cell[2], depth + 1)))
                if high > 1:
                    below.update(dict.fromkeys(range(column, column + wide), high - 1))
                column += wide
        rows.append(cells)
        taken = below
    return lay_out(loose, depth + 1), rows


def _aligned(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """The lines of a table's rows, each column as wide as its widest line."""
    used = sorted({column for cells in rows for column, _, _ in cells})
    if len(used) > 1:
        wrap = lambda line: textwrap.wrap(line, CELL_WIDTH, break_long_words=False, break_on_hyphens=False) if len(line) > CELL_WIDTH else [line]
        rows = [[(column, wide, [x for line in lines for x in wrap(line)]) for column, wide, lines in cells] for cells in rows]
    width = dict.fromkeys(used, 0)
    for column, wide, lines in (cell for cells in rows for cell in cells):
        if wide == 1:
            width[column] = max([width[column], *(min(len(x), CELL_WIDTH) for x in lines)])
    begins, at = {}, 0
    for column in used:
        begins[column] = at
        at += width[column] + 2
    made = []
    for cells in rows:
        for n in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                if n < len(lines) and lines[n]:
                    if len(line) + 2 > begins[column] > 0 and line:  # a long word reaches into this column
                        made.append(line)
                        line = ""
                    line = line.ljust(begins[column]) + lines[n]
            if line:
                made.append(line)
    return made


def lay_out(nodes: list, depth: int = 0) -> list[str]:
    """The lines that the nodes show; ``depth`` counts the tables around them."""
    out = Layout()
    todo: list = list(reversed(nodes))  # nodes, and what is to be done after them
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            out.write(node)
            continue
        if callable(node):
            node()
            continue
        if not _shown(node):
            continue
        tag, _, children = node
        if out.verbatim is not None:
            out.write("\n" if tag == "br" else "")
            todo += reversed(children)
        elif tag == "br":
            out.end_line()
        elif tag == "table" and depth < NESTED:
            before, rows = _grid(node, depth)
            out.add(before + _aligned(rows))
        elif tag == "pre":
            out.end_line(True)
            out.verbatim = []

            def end_verbatim() -> None:
                text, out.verbatim = "".join(out.verbatim), None
                out.add([x.rstrip() for x in text.strip("\n").split("\n")] if text.strip() else [])

            todo.append(end_verbatim)
            todo += reversed(children)
        elif tag in LISTS:
            spaced = not out.items
            out.end_line(spaced)
            todo.append(lambda spaced=spaced: out.end_line(spaced))
            shown = [c for c in children if (c.strip() if isinstance(c, str) else _shown(c))]
            for number in range(len(shown), 0, -1):
                item = shown[number - 1]
                todo.append(out.end_item)
                todo += reversed(item[2]) if not isinstance(item, str) and item[0] == "li" else [item]
                todo.append(lambda mark=f"{number}. " if tag == "ol" else "- ": out.begin_item(mark))
        elif tag in BLOCKS:
            spaced = tag in SPACED
            out.end_line(spaced)
            todo.append(lambda spaced=spaced: out.end_line(spaced))
            todo += reversed(children)
        else:
            todo += reversed(children)
    out.end_line()
    return out.lines


def visible_text(page: str | None) -> str:
    """The text that a page shows; null and empty pages show nothing. Broken markup is read as browsers read it."""
    return "\n".join(lay_out([TreeBuilder().read(page)])) if page else ""


def page_text(html: str = "html") -> Column:
    """The visible text of a whole page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(p.as_py()) for p in pages], pa.string())

    return extract(F.col(html))
