"""News-table extraction from landed quote pages.

A quote page carries an element whose id is ``news-table``: one ``<tr>`` per headline, the
first ``<td>`` holding ``Mon-DD-YY HH:MMAM`` on the first row of a day and only ``HH:MMAM`` on
later rows, the first ``<a>`` holding the headline.

Rows may hold tables of their own, so which row a cell or link belongs to depends on the tags
that are still open.  Patterns cannot keep count of those; a page is read once from its start,
and pages that do not name the id are not read at all.  Comments, scripts and styles hold no
elements.  Tags are read attribute by attribute, so a ``>`` or an id inside a quoted value is
only text.

Pages reach Python by the row, a hundred at a time.  An Arrow batch holds up to 10,000 rows by
default, which of whole pages are hundreds of megabytes in every worker.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import Column
from pyspark.sql import functions as F

NEWS_TABLE_ID = "news-table"

#: An attribute's value with its equals sign: quoted or bare, never read again another way.
VALUE = r"""=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>]*+)"""

#: The rest of a tag after its name.
ATTRIBUTES = rf"(?:[^=>]*+{VALUE})*+[^=>]*+>"

#: What is no text: comments, scripts and styles with their content, tags, declarations.
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)"
                    rf"|<(/?)([a-z][a-z0-9]*)(?:(?=[\s/])({ATTRIBUTES})|[^>]*>)|<[!?/][^>]*>", re.I | re.S)

#: One attribute with its value.
ATTRIBUTE = re.compile(rf"""([^\s"'/=>]+)\s*+({VALUE})|[^\s=>]+""")

#: The news date format: English month, day, two-digit year of the 2000s.
NEWS_DATE_FORMAT = "MMM-dd-yy"

RECORDS = "array<struct<row_idx:int,date_text:string,news_time:string,headline:string>>"


@dataclass
class _Row:
    """A table row: texts of its first link and first cell, and whether these are still open."""

    link: list[str] | None = None
    cell: list[str] | None = None
    open: set[str] = field(default_factory=set)

    def begin(self, part: str) -> None:
        if getattr(self, part) is None:
            setattr(self, part, [])
            self.open.add(part)


def _is_news_table(attributes: str | None) -> bool:
    """Whether the first id among a tag's attributes is exactly the news table's."""
    for name, value in ((m[1], m[2]) for m in ATTRIBUTE.finditer(attributes or "") if m[1]):
        if name.lower() == "id":
            return value[1:].strip().strip("\"'") == NEWS_TABLE_ID
    return False


def news_rows(html: str | None) -> list[_Row] | None:
    """All rows of the first element with the news-table id; ``None`` when there is none."""
    if html is None or NEWS_TABLE_ID not in html:
        return None
    root, depth, at = None, 0, 0
    rows: list[_Row] = []
    tables: list[_Row | None] = [None]  # the open row of each open table, outermost first
    for tag in MARKUP.finditer(html):
        if root is None:
            if tag[3] and not tag[2] and _is_news_table(tag[4]):
                root, depth, at = tag[3].lower(), 1, tag.end()
            continue
        text, at = html[at:tag.start()], tag.end()
        for row in filter(None, tables):
            for part in row.open:
                getattr(row, part).append(text)
        name, closing = (tag[3] or "").lower(), bool(tag[2])
        if name == root:
            depth += -1 if closing else 1
            if not depth:
                return rows
        if name == "table":
            if not closing:
                tables.append(None)
            elif len(tables) > 1:
                tables.pop()
        elif name == "tr":
            tables[-1] = None if closing else _Row()
            rows += [] if closing else [tables[-1]]
        elif name == "td" and tables[-1]:
            tables[-1].open.discard("cell")
            if not closing:
                tables[-1].begin("cell")
        elif name == "a":
            for row in filter(None, tables):
                row.open.discard("link") if closing else row.begin("link")
    for row in filter(None, tables if root else []):
        for part in row.open:
            getattr(row, part).append(html[at:])
    return None if root is None else rows


def page_records(html: str | None) -> list[dict]:
    """``row_idx, date_text, news_time, headline`` of a page's rows, in document order.

    Rows are numbered from 0.  Rows lacking a link or a cell are left out, as are rows whose
    first cell has no text.  A cell with one piece is a time, which takes the date text of the
    nearest earlier row that has one; two or more are a date text and a time.
    """
    found, date = [], None
    for i, row in enumerate(news_rows(html) or []):
        if row.link is None or row.cell is None:
            continue
        pieces = unescape("".join(row.cell)).split()
        if pieces:
            date = pieces[0] if len(pieces) > 1 else date
            found.append({"row_idx": i, "date_text": date, "news_time": pieces[len(pieces) > 1],
                          "headline": unescape("".join(row.link))})
    return found


def has_news_table(html: Column) -> Column:
    """Whether the page has an element whose id is exactly ``news-table``."""
    return F.udf(lambda page: news_rows(page) is not None, "boolean", useArrow=False)(html)


def dated_records(html: Column) -> Column:
    """The records of each page as an array (see ``page_records``)."""
    return F.udf(page_records, RECORDS, useArrow=False)(html)


def parse_news_date(date_text: Column) -> Column:
    """The date text read as ``MMM-dd-yy``; null when it does not parse."""
    return F.try_to_date(date_text, NEWS_DATE_FORMAT)
