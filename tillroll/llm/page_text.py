"""Main text of web pages: markup roles and nearest-URL page differencing.

Pages are laid out by host and URL path, so a page stands next to its nearest
relative on the same site. Their text lines are aligned by longest common
subsequence; lines that both pages have are the site's, not the page's, and go.
Markup speaks first where it is clear: menus, adverts, forms or comments are
never text, and lines of an article element stay even if a copy repeats them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

FURNITURE_TAGS = frozenset(
    "head title nav footer aside form script style noscript template svg math button select textarea iframe object canvas dialog menu audio video".split()
)
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search alert alertdialog dialog form menu menubar toolbar".split())
# Words of class and id names that mark a block as furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer login masthead menu modal"
    " nav navbar navigation newsletter notice notices notification overlay pagination popup promo promotion related replies reply respond search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them where a whole name has to mark furniture, as in "related-posts".
HOLDER_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content form group header icons inner item items left link links list panel post posts right section slot"
    " text thread top unit user users widget wrap wrapper".split()
)
# Inside an article only these elements are known by id; ids of others are link targets made from headings.
HOLDER_TAGS = frozenset("div ol ul".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main"
    " menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


# Start tags that end open elements whose end tag may be left out: which ones, and the elements they do not reach beyond.
CELLS = frozenset("td th caption".split())
ROWS = CELLS | {"tr", "colgroup"}
TABLE_PARTS = ROWS | {"thead", "tbody", "tfoot"}
P_SCOPE = CELLS | {"table", "button", "object", "template"}
ENDED_BY_START = (
    dict.fromkeys(BLOCK_TAGS - TABLE_PARTS - {"body", "html", "legend"}, [(frozenset(["p"]), P_SCOPE)])
    | dict.fromkeys(("td", "th"), [(CELLS, frozenset(["table"]))])
    | {"tr": [(ROWS, frozenset(["table"]))]}
    | dict.fromkeys(("thead", "tbody", "tfoot", "colgroup", "caption"), [(TABLE_PARTS, frozenset(["table"]))])
)
_IN_LIST = (BLOCK_TAGS | CELLS) - {"address", "div", "p"}
ENDED_BY_START["li"] = [(frozenset(["li"]), _IN_LIST - {"li"}), *ENDED_BY_START["li"]]
ENDED_BY_START |= dict.fromkeys(("dt", "dd"), [(frozenset(["dt", "dd"]), _IN_LIST - {"dt", "dd"}), *ENDED_BY_START["dd"]])
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
PAGE_TAGS = ARTICLE_TAGS | {"body", "html"}


def _words(name: str) -> set[str]:
    return {word for word in re.split("[^a-z]+", name.lower()) if word}


def _is_furniture_name(name: str) -> bool:
    """Whether a class or id name as a whole marks furniture: "related-posts" does, "related-work" doesn't."""
    words = _words(name)
    return not FURNITURE_NAMES.isdisjoint(words) and words <= FURNITURE_NAMES | HOLDER_NAMES


class PageLines(HTMLParser):
    """Text lines of a page with whether each lies in its article; furniture is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.open: list[str] = []
        # Place in ``open`` of the furniture element that is being left out.
        self.skipped: int | None = None

    def _in_article(self) -> bool:
        return not ARTICLE_TAGS.isdisjoint(self.open)

    def _close_line(self) -> None:
        if self.parts:
            line = " ".join("".join(self.parts).split())
            if line:
                self.lines.append((line, self._in_article()))
            self.parts = []

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE_TAGS or (tag == "header" and not self._in_article()):
            return True
        if tag in ("html", "body") or tag in ARTICLE_TAGS:
            return False
        for name, value in attrs:
            if name in ("hidden",) or (name == "role" and (value or "").lower() in FURNITURE_ROLES):
                return True
            if name in ("class", "id") and not FURNITURE_NAMES.isdisjoint(_words(value or "")):
                if not self._in_article():
                    return True
                is_target = name == "id" and (tag not in HOLDER_TAGS or "section" in (dict(attrs).get("class") or "").split())
                if not is_target and any(map(_is_furniture_name, value.split())):
                    return True
        return False

    def _end(self, at: int) -> None:
        """End the open elements from a place on."""
        del self.open[at:]
        if self.skipped is not None and at <= self.skipped:
            self.skipped = None

    def _end_before(self, tag: str) -> None:
        """End the elements that a start tag ends."""
        if self.open and self.open[-1] == "head" and tag not in HEAD_TAGS:
            self._end(len(self.open) - 1)
        for ended, beyond in ENDED_BY_START.get(tag, ()):
            if ended.isdisjoint(self.open):
                continue
            last = None
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at] in ended:
                    last = at
                elif self.open[at] in beyond:
                    break
            if last is not None:
                self._end(last)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped is None and tag in BLOCK_TAGS:
            self._close_line()
        self._end_before(tag)
        if self.skipped is None:
            if tag in ("br", "td", "th"):
                self.parts.append(" ")
            if tag not in VOID_TAGS and self._is_furniture(tag, attrs):
                self.skipped = len(self.open)
        if tag not in VOID_TAGS:
            self.open.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped is None and tag in BLOCK_TAGS:
            self._close_line()
        if tag not in self.open:
            if tag in ("body", "html"):
                self._end(0)
            return
        at = len(self.open) - 1
        while self.open[at] != tag:
            # A list or table inside a skipped block has its own items and cells.
            if (tag == "li" and self.open[at] in ("ul", "ol", "menu")) or (tag in TABLE_PARTS and self.open[at] == "table"):
                return
            # An article ends only with its own end tag or the page's, unless it is furniture itself.
            if self.open[at] in ARTICLE_TAGS and tag not in PAGE_TAGS and (self.skipped is None or at < self.skipped):
                self._end(at + 1)
                return
            at -= 1
        if tag in BLOCK_TAGS or tag in CELLS or tag in FURNITURE_TAGS or at == self.skipped:
            self._end(at)
        else:
            # The end of inline markup leaves the blocks inside it open.
            del self.open[at]
            if self.skipped is not None and at < self.skipped:
                self.skipped -= 1

    def handle_data(self, data: str) -> None:
        if self.skipped is None:
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """(line, in article) of every block of text in page order."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser._close_line()
    return parser.lines


def shared_lines(a: list[str], b: list[str]) -> np.ndarray:
    """True for the lines of ``a`` in a longest common subsequence with ``b``."""
    numbers: dict[str, int] = {}
    x, y = ([numbers.setdefault(line, len(numbers)) for line in lines] for lines in (a, b))
    shared = np.zeros(len(a), bool)
    if set(x).isdisjoint(y):
        return shared
    y = np.array(y)
    longest = np.zeros((len(x) + 1, len(y) + 1), np.int32)
    for i, line in enumerate(x):
        longest[i + 1, 1:] = np.maximum.accumulate(np.maximum(longest[i, 1:], (longest[i, :-1] + 1) * (y == line)))
    i, j = len(x), len(y)
    while i and j:
        if longest[i, j] == longest[i - 1, j]:
            i -= 1
        elif longest[i, j] == longest[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            shared[i] = True
    return shared


def main_text(lines: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> str:
    """A page's own lines, given those of its nearest relative."""
    shared = shared_lines([line for line, _ in lines], [line for line, _ in other])
    return "\n".join(line for (line, article), common in zip(lines, shared, strict=True) if article or not common)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) to (page_id, url, text).

    Pages are ordered by host, path and id; each is compared with the one
    before it, the first of a host or of a partition with the one after it. A
    page without a neighbour on its host keeps all lines that are no furniture.
    Null or empty html gives an empty text. Repeated rows are returned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the first page of a host waits for the next one
        before: tuple[str, list] = ("", [])
        for batch in batches:
            done: list[tuple] = []
            for page_id, url, html, host in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
                lines = page_lines(html)
                if host != before[0]:
                    if held:
                        done.append((*held[:2], main_text(held[2], [])))
                    held = (page_id, url, lines)
                else:
                    if held:
                        done.append((*held[:2], main_text(held[2], lines)))
                        held = None
                    done.append((page_id, url, main_text(lines, before[1])))
                before = (host, lines)
            yield _texts(done)
        if held:
            yield _texts([(*held[:2], main_text(held[2], []))])

    host = F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z]+://([^/?#]+)", 1)), F.lit("?"))
    path = F.coalesce(F.regexp_extract("url", "^[A-Za-z]+://[^/?#]+([^?#]*)", 1), F.lit(""))
    laid_out = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    order = ["host", "path", "page_id"]
    return laid_out.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "page_id bigint, url string, text string")


def _texts(rows: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page and its length."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
