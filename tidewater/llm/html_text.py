"""The main text of web pages, found by how much text stands between their tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.storing import in_slices
from tidewater.sources.tables import read_table

# Elements whose text is never part of an article.
LEFT_OUT = {
    "aside", "button", "datalist", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run within a line of text; all others start and end one.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that may hold blocks; others are closed by the next block, as their end tags are often missing.
CONTAINERS = {
    "html", "body", "main", "article", "section", "div", "header", "hgroup", "center", "blockquote", "figure", "details",
    "fieldset", "ul", "ol", "li", "dl", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th",
} | LEFT_OUT
# First or last words of class names, ids and roles that sites give to what stands around an article.
AROUND = (
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "promo", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer",
    "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social", "subscribe", "toolbar",
)
NAMED_AROUND = re.compile(
    rf"(?:^|\s)(?:(?:{'|'.join(AROUND)})(?:[-_][\w-]*)?|(?!(?:no|without|with|has)[-_])[\w-]*[-_](?:{'|'.join(AROUND)}))(?=\s|$)",
    re.IGNORECASE)
# Names of page headers. Within an article, a header holds its headline.
NAMED_HEADER = re.compile(r"(?:^|\s)(?:(?:site|page)[-_])?(?:header|masthead|topbar)(?=\s|$)", re.IGNORECASE)


class Element(NamedTuple):
    """An open element; lines in it belong to ``region``."""

    tag: str
    left_out: bool
    in_article: bool
    region: int


class PageLines(HTMLParser):
    """Reads a page as a stream of tags and text and keeps its lines.

    A line is the text between two block tags. It has the number of tags met since the line before,
    and the element it belongs to: the innermost article or main element, else the innermost block.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.tags: list[int] = []
        self.regions: list[int] = []
        self._parts: list[str] = []
        self._met = 0
        self._elements = 0
        self._open = [Element("", left_out=False, in_article=False, region=0)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._met += 1
        if tag in INLINE:
            if tag == "br":
                self._parts.append(" ")
        else:
            self._end_line()
            while len(self._open) > 1 and self._open[-1].tag not in CONTAINERS:
                self._open.pop()
        if tag in VOID:
            return
        around = self._open[-1]
        left_out = around.left_out or (tag not in ("html", "body", "main") and self._stands_around(tag, attrs, around.in_article))
        self._elements += 1
        in_article = around.in_article or tag in ("article", "main")
        own_region = tag in ("article", "main") or (tag in CONTAINERS and not in_article)
        self._open.append(Element(tag, left_out, in_article, self._elements if own_region else around.region))

    @staticmethod
    def _stands_around(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        if tag in LEFT_OUT or (tag == "header" and not in_article):
            return True
        for name, value in attrs:
            if name == "hidden" or (name == "style" and "display:none" in (value or "").replace(" ", "")):
                return True
            if name in ("class", "id", "role") and value and (
                    NAMED_AROUND.search(value) or (not in_article and NAMED_HEADER.search(value))):
                return True
        return False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._met += 1
        if tag not in INLINE:
            self._end_line()
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == tag:
                del self._open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].left_out:
            self._parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat sections such as ``<![if ...]>`` as comments, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        line = " ".join("".join(self._parts).split())
        self._parts.clear()
        if line:
            self.lines.append(line)
            self.tags.append(self._met)
            self.regions.append(self._open[-1].region)
            self._met = 0


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """``values`` averaged with their neighbours by a Gaussian kernel; the ends are averaged over fewer."""
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    middle = slice(len(reach) // 2, len(reach) // 2 + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def threshold(values: np.ndarray) -> float:
    """The value midway between the means of the values on either side of it, which splits them into two clusters."""
    limit = values.mean()
    while True:
        low, high = values[values < limit], values[values >= limit]
        middle = (low.mean() + high.mean()) / 2 if len(low) else limit
        if middle <= limit:
            return float(limit)
        limit = min(middle, values.max())


def main_text(html: str) -> str:
    """The article of a page as one line; empty if it has no text outside of what surrounds articles."""
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    ratios = smoothed(np.array([len(line) / max(tags, 1) for line, tags in zip(page.lines, page.tags)]))
    regions = np.array(page.regions)
    chosen = np.isin(regions, regions[ratios >= threshold(ratios)])
    return " ".join(line for line, keep in zip(page.lines, chosen) if keep)


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """Give each page's ``text`` and ``n_chars`` (its code points) from its ``html``.

    A page is read as a stream of tags and text. Elements that never belong to an article are left out by
    their tag or name. Each remaining line has a ratio of text to tags, smoothed over its neighbours; the
    regions with a line in the upper of two clusters of ratios are the article, with all their lines.

    Character references are decoded, white space within a line becomes one space, and lines are joined
    by one space. NULL and empty pages have an empty text, as have pages without text outside of
    menus and the like. Repeated rows stay; columns other than page_id and url are not kept.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def extract_all_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_main_texts(read_table(spark, data_dir, "pages"))
