"""Visible text of web pages, laid out as a reader sees it.

A page becomes a tree, with the end tags that HTML lets authors leave out. The tree is rendered
from its leaves up: hidden parts vanish, blocks stand on their own lines, list items get their
marker and indent, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.pieces import in_chunks

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = set("base link meta noframes noscript script style template title".split())  # anything else ends an open head
HIDDEN = set("head title script style template noscript iframe object svg math audio video canvas datalist".split())
FOREIGN = {"svg", "math"}
BLOCKS = set("address article aside body details dd div dl dt fieldset figcaption figure footer form header hgroup hr html "
             "legend li main nav ol option search section select summary tbody tfoot thead tr ul caption".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre table".split())
# An opening tag ends the open elements named first, unless one of those named second lies between.
CLOSES = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "table tr"), "th": ("td th", "table tr"), "option": ("option", "select datalist"),
          "tbody": ("tr td th thead tbody tfoot caption", "table"), "tfoot": ("tr td th thead tbody tfoot caption", "table"),
          "thead": ("tr td th tbody caption", "table"), "body": ("head", "html")}
CLOSES = {tag: (set(ends.split()), set(stops.split())) for tag, (ends, stops) in CLOSES.items()}
ENDS_P = (BLOCKS | SPACED) - set("option select tr tbody thead tfoot caption".split())
P_STOPS = set("table td th caption button object".split())

WIDEST = 100  # characters of a table's column

# While text is laid out, these stand for what white space in the source must not merge with.
LINE, PARAGRAPH, BREAK, SPACE = "\x01", "\x02", "\x03", "\x04"
_MARKS = re.compile("[\x00-\x08\x0b\x0e-\x1f]")
_WHITE = re.compile("[ \t\n\r\f]+")
_BOUNDARY = re.compile("[ \x01\x02]*[\x01\x02][ \x01\x02]*")
_AROUND_BREAK = re.compile(" ?\x03 ?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)


class Tree(HTMLParser):
    """Elements in the order of their start: [tag, attributes, parts], a part being text or an element's number."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[list] = [["", {}, []]]
        self.open = [0]

    def _close(self, tags: set[str], stops: set[str]) -> None:
        """Ends the outermost open element of these tags that no stop lies inside of."""
        at = None
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[i]][0]
            if tag in tags:
                at = i
            elif tag in stops:
                break
        if at:
            del self.open[at:]

    def _end_head(self) -> None:
        if self.nodes[self.open[-1]][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS_P:
            self._close({"p"}, P_STOPS)
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        self.nodes[self.open[-1]][2].append(len(self.nodes))
        if tag not in VOID:
            self.open.append(len(self.nodes))
        self.nodes.append([tag, dict(attrs), []])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash ends drawings, formulas and the elements inside them; elsewhere it means nothing."""
        foreign = tag in FOREIGN or tag not in VOID and any(self.nodes[i][0] in FOREIGN for i in self.open)
        self.handle_starttag(tag, attrs)
        if foreign and self.open[-1] == len(self.nodes) - 1:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[i]][0]
            if name == tag:
                del self.open[i:]
                return
            if name in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return  # a stray end tag inside a cell closes nothing outside

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self.nodes[self.open[-1]][2].append(_MARKS.sub("", data))


def _lines(flow: str) -> list[str]:
    """The lines of rendered parts; a blank one parts paragraphs."""
    flow = _WHITE.sub(" ", flow)
    flow = _BOUNDARY.sub(lambda m: BREAK * (2 if PARAGRAPH in m[0] else 1), flow)
    return _AROUND_BREAK.sub(BREAK, flow).strip(" " + BREAK).split(BREAK)


def _table(rows: list[list[list[str]]]) -> str:
    """Cells, each a list of lines, in columns of equal width with two spaces between.

    Lines longer than ``WIDEST`` stand out of their column whole, so one long cell doesn't pad all rows.
    """
    widths = [max((len(line) for cell in column for line in cell if len(line) <= WIDEST), default=0)
              for column in zip_longest(*rows, fillvalue=[])]
    out = []
    for row in rows:
        for line in zip_longest(*row, fillvalue=""):
            out.append("  ".join(text.ljust(width) for text, width in zip(line, widths)).rstrip(" " + SPACE))
    return BREAK.join(out).replace(" ", SPACE)


def visible_text(html: str | None) -> str:
    """All text of a page that a reader sees."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    nodes = tree.nodes
    done: list = [""] * len(nodes)  # text; for a row its cells, for a group of rows its rows
    for number in range(len(nodes) - 1, -1, -1):  # parts come after the elements that hold them
        tag, attributes, parts = nodes[number]
        style = attributes.get("style")
        if tag in HIDDEN or "hidden" in attributes or style and _INVISIBLE.search(style):
            continue
        if tag == "br":
            done[number] = BREAK
            continue
        if tag in ("tr", "thead", "tbody", "tfoot", "table"):
            rows, around = [], []
            for part in parts:
                inner = done[part] if isinstance(part, int) else part
                kind = nodes[part][0] if isinstance(part, int) else ""
                if kind in ("td", "th") and tag == "tr":
                    rows.append(_lines(inner))
                elif isinstance(inner, list):
                    rows += [inner] if kind == "tr" else inner
                else:
                    around.append(inner)
            outside = "".join(around)
            if tag == "table":
                done[number] = PARAGRAPH + outside + LINE + _table(rows) + PARAGRAPH
            elif tag == "tr":
                done[number] = rows if not outside.strip() else [*rows, _lines(outside)]
            else:
                done[number] = rows if not outside.strip() else [*rows, [_lines(outside)]]
            continue
        flow, item = [], 0
        for part in parts:
            inner = done[part] if isinstance(part, int) else part
            if isinstance(inner, list):  # a row outside of any table
                inner = LINE + _table([inner] if nodes[part][0] == "tr" else inner) + LINE
            if isinstance(part, int) and nodes[part][0] == "li" and inner:
                item += 1
                mark = f"{item}. " if tag == "ol" else "- "
                inner = LINE + (mark + (BREAK + " " * len(mark)).join(_lines(inner))).replace(" ", SPACE) + LINE
            flow.append(inner)
        text = "".join(flow)
        if tag == "pre":
            text = text.replace("\r\n", "\n").removeprefix("\n").replace("\n", BREAK).replace(" ", SPACE).replace("\t", SPACE * 4)
        edge = PARAGRAPH if tag in SPACED else LINE if tag in BLOCKS else ""
        done[number] = edge + text + edge
    top = done[0] if isinstance(done[0], str) else ""
    return "\n".join(line.rstrip(" " + SPACE) for line in _lines(top)).replace(SPACE, " ")


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Adds ``out``, the visible text of each page; NULL and empty pages have an empty text.

    Other columns and all rows stay; a column named ``out`` is replaced.
    """
    @F.pandas_udf("string")
    def rendered(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for chunk in in_chunks(parts):
            yield pd.Series([visible_text(page) for page in chunk], dtype=object)

    return pages.withColumn(out, rendered(F.col(html)))
