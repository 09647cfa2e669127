"""Extraction of similar-band rows from stored HTML pages.

The per-page parse is a small standard-library helper; Spark distributes it
over Arrow batches with ``mapInArrow`` (one pass, no shuffle).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa

from kinship.functions import vocab

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An opening tag of these closes an open element of the same family.
_AUTO_CLOSE = {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
               "tbody": {"tbody", "thead", "tfoot", "tr", "td", "th"},
               "thead": {"tbody", "thead", "tfoot", "tr", "td", "th"},
               "tfoot": {"tbody", "thead", "tfoot", "tr", "td", "th"}}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "_Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def find_all(self, tag: str) -> list["_Node"]:
        out, stack = [], list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, _Node):
                if n.tag == tag:
                    out.append(n)
                stack.extend(reversed(n.children))
        return out

    def find(self, tag: str, **attrs) -> "_Node | None":
        for n in self.find_all(tag):
            if all(n.attrs.get(k) == v for k, v in attrs.items()):
                return n
        return None

    def text_pieces(self) -> list[str]:
        out, stack = [], list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, _Node):
                stack.extend(reversed(n.children))
            else:
                out.append(n)
        return out

    def stripped_text(self) -> str:
        return "".join(p.strip() for p in self.text_pieces() if p.strip())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        closes = _AUTO_CLOSE.get(tag)
        if closes:
            n = self.cur
            while n is not self.root and n.tag != "table":
                if n.tag in closes:
                    self.cur = n.parent
                n = n.parent
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)  # unknown sections are comments, as in browsers

    def handle_data(self, data):
        self.cur.children.append(data)


_LONG = (1 << 63) - 1


def _parse_int(text: str) -> int:
    try:
        return int(text)
    except ValueError:
        return 0


def page_rows(body: str, link_pattern: str = vocab.PAGE_LINK_PATTERN) -> list[tuple[int, str, int]]:
    """``(similar_band_id, similar_band_name, score)`` listed in one page body.

    Uses the first ``table#artist_list``; rows of its first ``tbody`` (else all
    its rows). A row with fewer than four cells is skipped and ends the list
    when its first cell is a list-end marker. The first link of cell 0 gives
    name and id; cell 3 gives an integer score, 0 when it is not one.
    """
    builder = _TreeBuilder()
    builder.feed(body)
    builder.close()
    table = builder.root.find("table", id="artist_list")
    if table is None:
        return []
    tbody = table.find("tbody")
    rows = (tbody or table).find_all("tr")
    rx = re.compile(link_pattern)
    out = []
    for row in rows:
        cells = row.find_all("td")
        if len(cells) < 4:
            if cells and cells[0].attrs.get("id") in vocab.LIST_END_CELL_IDS:
                break
            continue
        link = cells[0].find("a")
        if link is None:
            continue
        m = rx.search(link.attrs.get("href", ""))
        if m is None:
            continue
        digits, score = m.group(1).lstrip("0"), _parse_int(cells[3].stripped_text())
        if len(digits) <= 19 and int(digits or 0) <= _LONG:  # a longer number is no id
            out.append((int(digits or 0), link.stripped_text(), score if abs(score) <= _LONG else 0))
    return out


EDGE_SCHEMA = "fetch_id bigint, band_id bigint, similar_band_id bigint, similar_band_name string, score bigint"


PAGES = 128  # pages that are held as Python text, with their rows, at a time


def batch_parser(link_pattern: str = vocab.PAGE_LINK_PATTERN):
    """``mapInArrow`` body: pages ``(fetch_id, band_id, body)`` to edge rows, a few pages at a time."""
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in EDGE_SCHEMA.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES):
                part = batch.slice(start, PAGES)
                recs = [(fid, bid, *row) for fid, bid, body in zip(*(part.column(c).to_pylist() for c in ("fetch_id", "band_id", "body")))
                        if body is not None for row in page_rows(body, link_pattern)]
                if recs:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*recs), schema)], schema=schema)

    return parse
