"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as a sequence of words, which score above zero, and tags, which
score below. Prose is many words between few tags and link lists are the
opposite, so the contiguous run with the highest sum is the article; one pass
finds it. How much each tag counts is learned from pages that mark their article.

Parts that are no article by their own declaration are left out wherever they
stand: scripts, forms, navigation, page headers and footers, sidebars, notices,
adverts and reader comments, known by element, role or name. If the best run
lies in an element that the page marks as its article, all of that element is taken.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.labelled_pages import LABELLED_PAGES
from tagwise.llm.tables import read_table, with_columns_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose text is never read as prose.
SILENT = frozenset("""script style template noscript title svg iframe object canvas audio video select textarea button
    datalist""".split())
#: Elements and roles of the page around an article.
AROUND = frozenset("nav footer aside form dialog menu search".split())
AROUND_ROLES = frozenset("""navigation contentinfo complementary search form dialog alertdialog alert banner menu
    menubar""".split())
#: Words in the class or id of an element that holds no article text.
AROUND_NAMES = frozenset("""ad ads adsbygoogle advert adverts advertisement advertisements advertising banner breadcrumb
    breadcrumbs consent cookie cookies footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    notification pagination popup promo promoted recommended related share sharing sidebar signup social sponsor sponsored
    subscribe toolbar""".split())
COMMENT_NAMES = frozenset("comment comments commentlist discussion disqus replies respond".split())
HEADER_NAMES = frozenset("header site-header siteheader page-top topbar".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LIST_ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}}


@dataclass(slots=True)
class Element:
    parent: int
    tag: str
    around: str = ""  # why it holds no article text; empty if it may
    marked: str = ""  # how the page marks it as the article, if it does
    holds: int = 0    # bits for what stands in it: 1 a level-one heading, 2 an article or main element


@dataclass(slots=True)
class Item:
    """A tag, or text between tags, with the innermost element around it."""
    element: int
    symbol: str
    text: str = ""
    words: int = 0


class PageReader(HTMLParser):
    """Reads a page into items, and forgives markup that is left open or closed twice."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "")]
        self.items: list[Item] = []
        self._stack = [0]
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        self.items.append(Item(self._stack[-1], tag))
        if tag in VOID:
            return
        element = Element(self._stack[-1], tag)
        self._judge(element, dict(attrs))
        self._stack.append(len(self.elements))
        self.elements.append(element)
        self._open[tag] += 1
        bits = (tag == "h1") | 2 * (element.marked in ("article", "main"))
        if bits:
            for i in self._stack[-1::-1]:
                if self.elements[i].holds & bits == bits:
                    break
                self.elements[i].holds |= bits

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # the slash closes foreign elements only
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
        self.items.append(Item(self._stack[-1], tag))

    def handle_data(self, data: str) -> None:
        words = len(data.split())
        symbol = "link text" if self._open["a"] else "text"
        # in writing without spaces, some characters stand for a word
        self.items.append(Item(self._stack[-1], symbol, data, max(words, len(data) // 12 if words else 0)))

    def _close(self, tag: str) -> None:
        while True:
            closed = self.elements[self._stack.pop()].tag
            self._open[closed] -= 1
            if closed == tag:
                return

    def _close_implied(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item the one before it."""
        if tag in BLOCKS and self._open["p"]:
            for i in reversed(self._stack):
                if self.elements[i].tag == "p":
                    self._close("p")
                if self.elements[i].tag in BLOCKS:
                    break
        if tag in _LIST_ITEMS:
            for i in reversed(self._stack):
                if self.elements[i].tag == tag:
                    self._close(tag)
                if self.elements[i].tag in _LIST_ITEMS[tag] or self.elements[i].tag == tag:
                    break

    def _judge(self, element: Element, attrs: dict[str, str | None]) -> None:
        tag, role = element.tag, (attrs.get("role") or "").lower()
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        parts = {part for name in names if not name.lower().startswith(("no-", "has-", "with-"))
                 for part in map(str.lower, _NAME_PART.findall(name))}
        inside = self._open["article"] or self._open["main"]
        if tag in SILENT or "hidden" in attrs or _INVISIBLE.search(attrs.get("style") or ""):
            element.around = "silent"
        elif (tag in BLOCKS and parts & COMMENT_NAMES) or (tag == "article" and self._open["article"]):
            element.around = "comments"  # an article inside an article answers the outer one
        elif tag in AROUND or role in AROUND_ROLES:
            element.around = "form" if tag == "form" else "page"
        elif not inside and (tag == "header" or any(n.lower() in HEADER_NAMES for n in names)):
            element.around = "page"
        elif (tag in BLOCKS or tag == "ins") and tag not in ("html", "body", "main", "article", "h1") and parts & AROUND_NAMES:
            element.around = "named"
        if element.around != "comments":
            if tag == "article" or tag == "main" or role == "main":
                element.marked = "article" if tag == "article" else "main"
            elif (attrs.get("itemprop") or "").lower() == "articlebody":
                element.marked = "body"


@dataclass
class Page:
    items: list[Item]
    left_out: list[bool]  # for each element: no article text
    region: list[int]     # for each element: the marked article it lies in, or 0


def read_page(html: str | None) -> Page:
    """Items of a page, and for each element whether it is left out and which marked article it is in."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    elements = reader.elements
    kinds = {e.marked for e in elements}
    chosen = next((kind for kind in ("article", "main", "body") if kind in kinds), None)
    # what seems to be around the article, yet holds it, is only a badly named frame
    frames = {"comments": 1, "named": 3, "form": 3, "page": 2}
    left_out, region = [False], [0]
    for i, e in enumerate(elements[1:], 1):
        around = bool(e.around) and not e.holds & frames.get(e.around, 0)
        left_out.append(left_out[e.parent] or around)
        region.append(region[e.parent] or (i if chosen and e.marked == chosen and not left_out[i] else 0))
    return Page(reader.items, left_out, region)


Weights = dict[str, float]


def best_run(page: Page, weights: Weights, use_marks: bool = True) -> tuple[int, int]:
    """First item of the best-scoring run, and the one after its last; a run lies in or outside a marked article."""
    best, found = 0.0, (0, 0)
    total, start, at = 0.0, 0, 0
    for i, item in enumerate(page.items):
        if page.left_out[item.element]:
            continue
        if use_marks and page.region[item.element] != at:
            total, at = 0.0, page.region[item.element]
        if total <= 0:
            total, start = 0.0, i
        total += weights.get(item.symbol, weights["other"]) * (item.words if item.text else 1)
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, weights: Weights) -> str:
    """The article of a page: its blocks in order, with a blank line between them."""
    page = read_page(html)
    first, last = best_run(page, weights)
    if first == last:
        return ""
    marked = page.region[page.items[first].element]
    items = [i for i in page.items if page.region[i.element] == marked] if marked else page.items[first:last]
    blocks, pieces = [], []
    for item in items:
        if item.symbol in BLOCKS:
            blocks.append("".join(pieces))
            pieces = []
        elif not page.left_out[item.element]:
            pieces.append(" " if item.symbol == "br" else item.text)
    blocks.append("".join(pieces))
    return "\n\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def count_symbols(html: str | None) -> tuple[Counter, Counter] | None:
    """Words and tags inside and outside the marked article; None unless a page marks exactly one."""
    page = read_page(html)
    if len({r for r in page.region if r}) != 1:
        return None
    inside, outside = Counter(), Counter()
    for item in page.items:
        (inside if page.region[item.element] else outside)[item.symbol] += item.words if item.text else 1
    return inside, outside


Rates = dict[str, tuple[float, float]]


@cache
def _starting_rates() -> Rates:
    """Symbols a page has inside and outside its article, on average over the labelled pages."""
    counts = [count_symbols(html) for html in LABELLED_PAGES]
    return {s: (sum(c[0][s] for c in counts) / len(counts), sum(c[1][s] for c in counts) / len(counts))
            for s in {s for c in counts for part in c for s in part}}


def weights_from_rates(rates: Rates | None = None) -> Weights:
    """Weights from the labelled pages and, counting as much, from the rates of further pages.

    A symbol weighs the logarithm of how much more often it stands inside. Words stay
    above zero and tags below. How much tags count against words is what finds the
    articles of the labelled pages best.
    """
    start = _starting_rates()
    odds = {}
    for symbol in {*start, *(rates or start)}:
        known = [r.get(symbol, (0.0, 0.0)) for r in (start, rates or start)]
        odds[symbol] = log((sum(k[0] for k in known) + 0.1) / (sum(k[1] for k in known) + 0.1))
    words = {s: max(odds.get(s, 0.0), 0.1) for s in ("text", "link text")}
    tags = {s: min(v, -0.02) for s, v in odds.items() if s not in words}
    tags["other"] = sum(tags.values()) / len(tags)
    pages = [(p, {i for i, item in enumerate(p.items) if item.words and p.region[item.element]})
             for p in map(read_page, LABELLED_PAGES)]

    def agreement(weights: Weights) -> float:
        total = 0.0
        for page, truth in pages:
            first, last = best_run(page, weights, use_marks=False)
            found = {i for i in range(first, last) if page.items[i].words and not page.left_out[page.items[i].element]}
            total += 2 * len(found & truth) / (len(found) + len(truth))
        return total

    return max(({**words, **{s: v * strength for s, v in tags.items()}} for strength in (1, 2, 3, 4, 6, 8, 12)), key=agreement)


def learn_weights(pages: DataFrame, html_col: str = "html", max_pages: int = 20_000) -> Weights:
    """Weights from the pages of a table that mark their article; about ``max_pages`` pages, chosen by a hash, are read."""
    @F.arrow_udf("array<struct<symbol: string, inside: long, outside: long>>")
    def counts(column: pa.Array) -> pa.Array:
        rows = []
        for html in column:
            found = count_symbols(html.as_py())
            rows.append(found and [{"symbol": s, "inside": found[0][s], "outside": found[1][s]} for s in {*found[0], *found[1]}
                                   if s in BLOCKS or s in VOID or s in _starting_rates()])
        return pa.array(rows, pa.list_(pa.struct([("symbol", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())])))

    share = min(1.0, max_pages / max(1, pages.count()))
    html = F.col(f"`{html_col}`")
    chosen = pages.where(html.isNotNull() & (F.pmod(F.xxhash64(html), F.lit(1 << 20)) < int(share * (1 << 20))))
    marked = chosen.select(counts(html).alias("c")).where("c is not null").select(F.explode("c").alias("c"))
    sums = marked.groupBy("c.symbol").agg(F.sum("c.inside"), F.sum("c.outside"), F.count("*")).collect()
    pages_read = max((r[3] for r in sums), default=0)  # a symbol that every page has
    return weights_from_rates({r[0]: (r[1] / pages_read, r[2] / pages_read) for r in sums} if sums else None)


def extracted_text(html: Column, weights: Weights) -> Column:
    """The main text of a column of pages."""
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py(), weights) for html in column], pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length in code points.

    Every row is kept. A page that is null, empty or has no prose gives an empty
    text. Columns of the same names are replaced. Equal pages give equal texts.
    """
    text = extracted_text(F.col(f"`{html_col}`"), learn_weights(pages, html_col))
    found = with_columns_of(pages, F.struct(text.alias("text")), ["text"])
    return with_columns_of(found, F.struct(F.length("text").cast("long").alias("n_chars")), ["n_chars"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
