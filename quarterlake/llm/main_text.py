"""Main text of web pages from the distribution of text over their lines.

Markup is stripped and every block element becomes a line; menus, adverts, forms
and the like leave none. Where a page marks its article, the lines inside are the
main text. Elsewhere the lengths of prose lines are summed over a sliding window of
lines: the main text starts where the sums surge and ends where they dive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SURGE = 80  # characters of prose that a window has in the main text
LONG = 80  # characters from which a line without a full stop is prose

#: Elements that start and end a line.
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot "
                   "thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that separate words but not lines.
GAPS = frozenset("br td th img".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the article.
NO_TEXT = frozenset("aside audio button canvas datalist dialog footer form head iframe menu nav noscript object select "
                    "svg template title video".split())
#: Words in class, id and role that mark page furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|search|"
    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Lines of rights and owners, which end many pages.
_OWNERS = re.compile(r"©|\(c\)\s|\bcopyright\b|all rights reserved", re.I)
#: The end of a sentence, with closing quotes and brackets after it.
_SENTENCE = re.compile(r"""[.!?:;…。！？।]["'”’»)\]]*$""")
#: The rest of a tag: an open quote ends at the next ">", an open tag with the page. Nothing is read twice.
_REST = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|["'][^>]*+(?:>|\Z)|\Z)"""
#: Comments, scripts and styles with their content, declarations, and tags.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style)\b{_REST}.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"""
    rf"""|<(/?)([a-z][a-z0-9:-]*+){_REST}""", re.I | re.S)


@dataclass(frozen=True)
class Line:
    """A line of a page: whether it lies in a marked article or heading, and its characters outside links."""

    text: str
    marked: bool = False
    heading: bool = False
    plain: int = 0

    @property
    def prose(self) -> int:
        """Characters outside links if the line reads like a sentence or is long, else 0."""
        if self.heading or 2 * self.plain < len(self.text) or _OWNERS.search(self.text) and len(self.text) < 2 * LONG:
            return 0
        return self.plain if self.plain >= LONG or _SENTENCE.search(self.text) else 0


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in NO_TEXT or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    return bool(_HIDDEN.search(attributes)
                or any(FURNITURE.search(" ".join(m)) for m in _NAMES.findall(attributes)))


def page_lines(html: str) -> list[Line]:
    """The lines of a page without those of its furniture."""
    lines: list[Line] = []
    parts: list[str] = []
    skipped, depth, article, at = "", 0, 0, 0
    heading, link, linked = False, False, 0

    def end_line() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                lines.append(Line(text, article > 0, heading, max(0, len(text) - linked)))
            parts.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if not skipped and m.start() > at:
            parts.append(html[at:m.start()])
            linked += len(parts[-1]) if link else 0
        at = m.end()
        if m[4] is None:
            continue
        name, closing = m[4].lower(), bool(m[3])
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            elif skipped == "p" and name in BLOCKS:  # a paragraph ends where the next block starts
                depth = 0
            if depth > 0:
                continue
            was, skipped = skipped, ""
            if name == was:
                continue
        if name in GAPS:
            parts.append(" ")
        if name in BLOCKS:
            end_line()
            heading = name in HEADINGS and not closing
        if not closing and name not in VOID and _is_furniture(name, m[5], article > 0):
            end_line()
            skipped, depth = name, 1
        elif name == "a":
            link = not closing
        elif name in ("article", "main"):
            article = max(0, article - 1) if closing else article + 1
    if not skipped:
        parts.append(html[at:])
    end_line()
    return lines


def _between_surge_and_dive(lines: list[Line]) -> list[Line]:
    """The lines from each surge of prose to the dive after it, with the headings just before."""
    prose = np.array([line.prose for line in lines])
    if not prose.any():
        return []
    sums = np.convolve(prose, np.ones(WINDOW, int))[WINDOW // 2:][:len(prose)]
    dense = sums >= min(SURGE, sums.max())
    kept = np.zeros(len(lines), bool)
    edges = np.flatnonzero(np.diff(dense.astype(int), prepend=0, append=0))
    for start, end in zip(edges[::2], edges[1::2]):
        inside = start + np.flatnonzero(prose[start:end])
        if not len(inside):
            continue
        surge, dive = int(inside[0]), int(inside[-1])
        while surge and prose[surge - 1]:
            surge -= 1
        while dive + 1 < len(lines) and prose[dive + 1]:
            dive += 1
        near = [k for k in range(max(0, surge - WINDOW), surge) if lines[k].heading]
        if near:
            surge = near[-1]
            while surge and lines[surge - 1].heading:
                surge -= 1
        kept[surge:dive + 1] = True
    # Short lines between two such stretches, as of lists and tables, belong to the text unless they are links.
    first, last = np.flatnonzero(kept)[[0, -1]]
    return [line for k, line in enumerate(lines[first:last + 1], first) if kept[k] or 2 * line.plain >= len(line.text)]


def main_text(html: str) -> str:
    """The main text of one page, one line for each block; '' if there is none."""
    lines = page_lines(html)
    marked = [line for line in lines if line.marked]
    return "\n".join(line.text for line in marked or _between_surge_and_dive(lines))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            some = batch.slice(at, 500)
            texts = pa.array([main_text(h or "") for h in some.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), texts], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages(page_id, url, html)``.

    A null or empty page, or one without an article or any sentence, has an empty text. Rows
    are treated one by one: repeated rows and nulls in other columns come back
    as they are, further columns are ignored, an empty table gives no rows.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extracted, "page_id long, url string, text string") \
        .withColumn("n_chars", F.char_length("text").cast("long"))
