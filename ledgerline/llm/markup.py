"""Visible text of HTML pages, laid out as a reader sees it.

Tags are read into a tree of open elements, closing those whose end tag is only
implied.  Hidden elements and everything inside are left out.  What remains is
laid out: blocks stand on lines of their own, paragraphs and headings between
blank lines, list items behind bullets or numbers, and table cells in aligned
columns.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
HIDING = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")

#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; only ``textarea`` shows it.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that no reader sees.
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes object audio video canvas svg math datalist select".split())
#: Elements that may stand in a head; any other, and text, ends one that is still open.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements on lines of their own; those of the second set also stand between blank lines.
BLOCK = frozenset(
    "address article aside body center details dd dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol p pre search section summary table ul caption".split()
)
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
LISTS = frozenset("ol ul menu dir".split())
#: Open elements that a start tag closes, and the elements that this stops at.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, {"html"}),
    **{part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
#: Elements that an end tag inside them cannot reach past.
WALLS = frozenset("td th caption table".split())


#: Columns that lines are indented by, and cells padded to, at most; what is longer stays whole but is not aligned.
WIDEST = 120


class Layout:
    """Lines under construction: runs of text, line ends, and blank lines between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False
        self.indent = 0
        self.mark = ""

    def text(self, words: str, exact: bool) -> None:
        if exact:
            first, *more = words.split("\n")
            self._put(first)
            for line in more:
                self.line_end()
                self._put(line)
            return
        words = BLANKS.sub(" ", words)
        if not self.parts or self.parts[-1].endswith(" "):
            words = words.lstrip(" ")
        self._put(words)

    def _put(self, words: str) -> None:
        if words:
            self.parts.append(words)

    def _flush(self, keep: bool = False) -> None:
        line = "".join(self.parts).rstrip(" ")
        if line or keep:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append((" " * min(self.indent, WIDEST) + self.mark + line).rstrip(" "))
            if self.mark:
                self.indent, self.mark = self.indent + len(self.mark), ""
        self.parts = []

    def line_end(self) -> None:
        self._flush(keep=True)

    def block(self, spaced: bool) -> None:
        self._flush()
        self.gap |= spaced

    def add(self, lines: list[str]) -> None:
        """Finished lines, such as a table's."""
        for line in lines:
            self.parts = [line]
            self._flush(keep=True)

    def done(self) -> list[str]:
        self._flush()
        return self.lines


def width(text: str) -> int:
    """Columns that ``text`` fills in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells (each a list of lines) in columns, two blanks apart."""
    columns = max(map(len, rows), default=0)
    wide = [0] * columns
    for row in rows:
        for i, cell in enumerate(row):
            wide[i] = max([wide[i], *(w for w in map(width, cell) if w <= WIDEST)])
    out = []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            cells = [cell[n] if n < len(cell) else "" for cell in row]
            out.append("  ".join(c + " " * (wide[i] - width(c)) for i, c in enumerate(cells)).rstrip(" "))
    return out


@dataclass
class Element:
    """An open element: whether it is hidden or keeps blanks, and the layout its text goes to."""

    name: str
    hidden: bool
    exact: bool
    layout: Layout
    outer: tuple[int, str] = (0, "")
    items: int = 0
    rows: list[list[list[str]]] = field(default_factory=list)


class Page:
    """Reads tags in order and keeps the open elements, and for every name where those stand."""

    def __init__(self) -> None:
        self.top = Layout()
        self.open = [Element("", False, False, self.top)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def start(self, name: str, rest: str) -> None:
        if self.open[-1].name == "head" and name not in HEAD_PARTS:
            self._pop()
        if name in IMPLIED_ENDS:
            ends, until = IMPLIED_ENDS[name]
            self._close_among(ends, until)
        if name in BLOCK or name in SPACED:
            self._close_among({"p"}, WALLS | {"button"})
        parent = self.open[-1]
        hidden = parent.hidden or name in UNSEEN or self._hides(rest)
        layout = parent.layout
        if name in EMPTY:
            if hidden:
                return
            if name == "br":
                layout.line_end()
            elif name == "hr":
                layout.block(spaced=True)
            return
        one = Element(name, hidden, parent.exact or name in ("pre", "textarea"), layout, (layout.indent, layout.mark))
        if not hidden:
            if name in BLOCK or name in SPACED:
                layout.block(spaced=name in SPACED and not (name in LISTS and self.places["li"]))
            if name == "li":
                of = self.open[self._last(LISTS)] if self._last(LISTS) else parent
                of.items += 1
                layout.mark = f"{of.items}. " if of.name == "ol" else "- "
                one.outer = (layout.indent, "")
            elif name in ("blockquote", "dd"):
                layout.indent += 2
            elif name == "tr" and (table := self._table()):
                table.rows.append([])
            elif name in ("td", "th") and self._table():
                one.layout = Layout()
        self.places[name].append(len(self.open))
        self.open.append(one)

    def end(self, name: str) -> None:
        place = self._last({name})
        if place and (place >= self._last(WALLS) or name in ("table", "tr", "tbody", "thead", "tfoot")):
            self._close(place)

    def text(self, words: str) -> None:
        if self.open[-1].name == "head" and words.strip(" \t\n\r\f"):
            self._pop()
        if not self.open[-1].hidden:
            self.open[-1].layout.text(words, self.open[-1].exact)

    def done(self) -> str:
        self._close(1)
        return "\n".join(self.top.done()).strip("\n")

    def _hides(self, rest: str) -> bool:
        low = rest.lower()
        if "hid" not in low and "none" not in low:
            return False
        found = {a.lower(): b or c or d for a, b, c, d in ATTRIBUTE.findall(rest)}
        return "hidden" in found or found.get("aria-hidden") == "true" or found.get("type") == "hidden" or bool(HIDING.search(found.get("style", "")))

    def _last(self, names: Iterable[str]) -> int:
        """The place of the innermost open element of ``names``, 0 if there is none."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=0)

    def _table(self) -> Element | None:
        return self.open[self._last({"table"})] if self.places["table"] else None

    def _close_among(self, names: set[str], until: frozenset[str] | set[str]) -> None:
        """Closes the outermost open element of ``names`` that is nearer than any of ``until``."""
        wall = self._last(until)
        inside = [at[bisect(at, wall)] for at in map(self.places.__getitem__, names) if at and at[-1] > wall]
        if inside:
            self._close(min(inside))

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self._pop()

    def _pop(self) -> None:
        one = self.open.pop()
        self.places[one.name].pop()
        if one.hidden:
            return
        if one.name in ("td", "th") and (table := self._table()):
            if not table.rows:
                table.rows.append([])
            table.rows[-1].append(one.layout.done())
            return
        if one.name in BLOCK or one.name in SPACED:
            if one.name == "table":
                one.layout.add(table_lines(one.rows))
            spaced = one.name in SPACED and not (one.name in LISTS and self.places["li"])
            one.layout.block(spaced)
        if one.name in ("li", "blockquote", "dd"):
            one.layout.indent, one.layout.mark = one.outer


def render(page: str | None) -> str:
    """The visible text of one page; empty for NULL, empty pages and pages that show nothing."""
    page = page or ""
    out, at = Page(), 0
    while tag := TAG.search(page, at):
        if tag.start() > at:
            out.text(html.unescape(page[at : tag.start()]))
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            out.end(name)
            continue
        out.start(name, tag["rest"])
        if name in RAW:
            close = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            until = close.start() if close else len(page)
            out.text(html.unescape(page[at:until]))
            at = until
    if at < len(page):
        out.text(html.unescape(page[at:]))
    return out.done()


def visible_text(page: Column) -> Column:
    """The visible text of every page, see :func:`render`."""

    @arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([render(p.as_py()).encode("utf-8", "replace").decode() for p in pages], pa.string())

    return text(page)
