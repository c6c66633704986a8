"""Main text of web pages, by removing what belongs to the site instead of the page.

Every element of the main text is hashed with all it holds. Spark counts the
different pages of a host that each hash occurs on, and what recurs is site
template. Paragraphs and parts of a line never are, since different articles share
sentences, and within a marked article only what holds links or controls can be.
Menus, footers, adverts and comments can differ on every page; they go where the
markup names them.
"""

from __future__ import annotations

import heapq
import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import Spans, mix
from .tables import saved
from .urls import host_and_path

#: An element is template if it is on at least so many different pages of its host.
LEAST_PAGES = 5
#: Pages of a host with the same longest lines, so many of them, are copies and count as one.
KNOWN_BY = 3

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""",
    re.DOTALL,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup: it ends at their own end tag.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text, then those that don't outside an article.
DROPPED = frozenset("head nav footer aside button select dialog menu svg object audio video canvas map".split())
OUTSIDE = frozenset(["header"])
#: Classes, ids and roles of adverts and comments, then of what surrounds an article.
VARYING = frozenset(
    "ad ads advert adverts advertisement advertising sponsored comment comments comment-list commentlist disqus_thread respond replies".split()
)
AROUND = frozenset(
    "sidebar complementary nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo pagination pager"
    " notice notices cookie cookies cookie-notice newsletter subscribe signup".split()
)
#: What makes an element of an article more than text.
LINKS = frozenset("a button input label select".split())
#: A start tag of one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: Elements that end when a sibling of the same set begins.
SIBLINGS = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",), ("thead", "tbody", "tfoot")) for name in group}
#: Short texts that recur in these are no template: lists, tables and sections of different pages share items and headings.
ITEMS = frozenset([*SIBLINGS, "caption", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"])


def names(attributes: str) -> frozenset[str]:
    """Which of the known names an element has as a whole class, id or role."""
    if "=" not in attributes:
        return frozenset()
    return (VARYING | AROUND).intersection(name for x in NAMED.findall(attributes) for name in x.strip("\"'").lower().split())


def parse(page: str) -> tuple[list[list], list[tuple[int, int, str]]]:
    """Elements as [start, stop, tag, names], and texts as (position, block, text); a new block begins at each block-level tag."""
    elements, pieces, stack, block, at = [], [], [], 0, 0
    # How many elements of each name are open, and where in the stack those are that aren't inline.
    opened: Counter[str] = Counter()
    blocks: list[int] = []

    def close(depth: int, stop: int) -> None:
        for i in stack[depth:]:
            elements[i][1] = stop
            opened[elements[i][2]] -= 1
        del stack[depth:]
        while blocks and blocks[-1] >= depth:
            blocks.pop()

    size = len(page)
    while at < size:
        found = TOKEN.search(page, at)
        start = found.start() if found else size
        if start > at:
            pieces.append((at, block, page[at:start]))
        if not found:
            break
        at = found.end()
        tag = found[2]
        if tag is None:
            if found[0].startswith("<![CDATA["):
                pieces.append((start, block, html.escape(found[0][9:].removesuffix("]]>"), quote=False)))
            continue
        tag = tag.lower()
        if tag not in INLINE:
            block += 1
        elif tag == "br":
            pieces.append((start, block, " "))
        if found[1]:
            if opened[tag]:
                depth = len(stack) - 1
                while elements[stack[depth]][2] != tag:
                    depth -= 1
                close(depth, at)
            continue
        if tag in VOID or found[3].endswith("/") and tag not in INLINE and tag not in ENDS_PARAGRAPH:
            continue
        if tag in RAW:
            raw_end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = raw_end.end() if raw_end else size
            continue
        enders = ("p",) if tag in ENDS_PARAGRAPH else SIBLINGS.get(tag, ())
        # An open paragraph may lie between an item and the one before it.
        for depth in blocks[:-3:-1]:
            name = elements[stack[depth]][2]
            if name in enders:
                close(depth, start)
            if name != "p" or name in enders:
                break
        if tag not in INLINE:
            blocks.append(len(stack))
        opened[tag] += 1
        stack.append(len(elements))
        elements.append([start, size, tag, names(found[3])])
    return elements, pieces


def articles(elements: list[list]) -> list[tuple[int, int]]:
    """The outermost article elements, or else main elements, that lie in the fewest menus, adverts, comments and the like."""
    found, around, upto = [], [], {"article": 0, "main": 0}
    for start, stop, tag, named in elements:
        while around and around[-1] <= start:
            around.pop()
        if tag in DROPPED or tag not in ("html", "body") and not VARYING.isdisjoint(named):
            around.append(stop)
        if tag in upto and start >= upto[tag]:
            upto[tag] = stop
            found.append((len(around), tag, start, stop))
    return [x[2:] for x in found if x[:2] == min(found)[:2]] if found else []


class Page:
    """The texts of a page, its main parts, what is ``dropped`` from them by name, and the ``others``, which can be template."""

    def __init__(self, page: str):
        self.page = page
        elements, self.pieces = parse(page)
        marked = articles(elements)
        self.main = marked or [(-1, len(page))]
        solid = [(at, block, len(text)) for at, block, text in self.pieces if not text.isspace()]
        starts, sums = [x[0] for x in solid], [0]
        for x in solid:
            sums.append(sums[-1] + x[2])
        links = [x[0] for x in elements if x[2] in LINKS]
        self.dropped, self.others = [], []
        part, upto, items = 0, 0, []
        for start, stop, tag, named in elements:
            while part < len(self.main) and self.main[part][1] <= start:
                part += 1
            if part == len(self.main):
                break
            if start <= self.main[part][0] or start < upto or tag in ("html", "body"):
                continue
            first, last = bisect_left(starts, start), bisect_left(starts, stop)
            if first == last:
                continue
            whole = sums[bisect_left(starts, self.main[part][1])] - sums[bisect_left(starts, self.main[part][0])]
            # What holds most of the text holds the article, whatever its name.
            drop = tag in DROPPED or (named or tag == "form") and 2 * (sums[last] - sums[first]) <= whole
            drop = drop or (not VARYING.isdisjoint(named) if marked else tag in OUTSIDE)
            if drop:
                self.dropped.append((start, stop))
                upto = stop
                continue
            while items and items[-1][0] <= start:
                items.pop()
            if tag in ITEMS:
                items.append((stop, first, last))
            # A part of a line, or all that an item holds, is no element of its own.
            elif (
                tag != "p"
                and tag not in INLINE
                and (not marked or bisect_left(links, start) < bisect_left(links, stop))
                and (first == 0 or solid[first - 1][1] != solid[first][1])
                and (last == len(solid) or solid[last - 1][1] != solid[last][1])
                and not (items and items[-1][1:] == (first, last))
            ):
                self.others.append((start, stop))

    def hashes(self) -> list[int]:
        """A hash of each of the others with all it holds."""
        if not self.others:
            return []
        symbols = np.frombuffer(self.page.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        start, stop = np.array(self.others).T
        return Spans(mix(symbols + np.uint64(1))).of(start, stop).view(np.int64).tolist()

    def lines(self, template: Collection[int] = ()) -> list[str]:
        """The main text, one line for each block, without what is dropped and the elements in ``template``."""
        gaps = self.dropped
        if template:
            gaps = sorted(gaps + [x for x, own in zip(self.others, self.hashes(), strict=True) if own in template])
        blocks: dict[int, list[str]] = {}
        gap, upto, part = 0, 0, 0
        for at, block, text in self.pieces:
            while gap < len(gaps) and gaps[gap][0] <= at:
                upto = max(upto, gaps[gap][1])
                gap += 1
            while part < len(self.main) and self.main[part][1] <= at:
                part += 1
            if at >= upto and part < len(self.main) and self.main[part][0] <= at:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join(html.unescape("".join(own)).split()) for own in blocks.values())
        return [line for line in lines if line]

    def key(self) -> int:
        """A hash of the longest lines, by which copies of a page are known although dates, counters or links in them differ."""
        longest = heapq.nlargest(KNOWN_BY, set(self.lines()), key=lambda x: (len(x), x))
        return int.from_bytes(blake2b("\n".join(longest).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its id, url, ``text`` and ``n_chars``.

    A null or empty page has an empty text. Pages without a valid URL form a site
    of their own. Copies of a page count as one, so that a text found at several
    addresses stays. Where a page marks its article, only that is taken.
    """
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    own = own.withColumn("row", F.xxhash64("id", "url", "html"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(x) for x in batch.column("html").to_pylist()]
            parts = pa.array([list(set(x.hashes())) for x in found], pa.list_(pa.int64()))
            keys = pa.array([x.key() for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("site"), keys, parts], ["row", "site", "page", "parts"])

    sites = own.select("row", F.xxhash64(host_and_path(F.col("url"))[0]).alias("site"), "html")
    found = saved(sites.mapInArrow(find, "row long, site long, page long, parts array<long>"), "parts")
    parts = found.select("row", "site", "page", F.explode("parts").alias("part"))
    counts = parts.select("site", "part", "page").distinct().groupBy("site", "part").count()
    template = counts.where(F.col("count") >= LEAST_PAGES).select("site", "part")
    # Each list has elements of its own page only.
    lists = parts.join(template, ["site", "part"], "left_semi").groupBy("row").agg(F.collect_set("part").alias("template"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
            texts = ["\n".join(Page(x).lines(frozenset(t or ()))) for x, t in rows]
            columns = [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])

    kind = own.schema["id"].dataType.simpleString()
    done = own.join(lists, "row", "left").select("id", "url", "html", "template")
    return done.mapInArrow(take, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
