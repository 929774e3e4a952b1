"""Main text of web pages: what pages of one host repeat goes, and page structure guards the rest.

The furniture of a site shows by repetition. A page is the stream of its tokens, cut into blocks such
as paragraphs and menu items. The streams of a host's pages are compared as suffixes, each through a
threshold length, and a run that pages with different main text share is removed. Only whole blocks
are ever removed, never words within a sentence. So a suffix needs comparing only where a block
begins or ends, which is one position in about thirty.

Structure decides first: menus, footers, forms, scripts and elements named like furniture are left
out, and an article that holds most of the text stands for the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.sources.tables import save_shared

SHARED_TOKENS = 10
LEAST_PAGES = 4
MAIN_SHARE = 0.25
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "title", "select", "button", "textarea"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
HEAD = {"title", "style", "script", "noscript", "template", "meta", "link", "base"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol",
          "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul"}
# Names such as "with-sidebar" tell of the layout around an element, not of the element.
NAMES = re.compile(r"(?:^|\s)(?!(?:with|without|has|no)[-_])(?:\S*[-_])?(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|"
                   r"side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|"
                   r"sharing|social|related|comments?|replies|footer|login|widget)(?:$|[-_\s])", re.I)


class Element(NamedTuple):
    tag: str
    out: bool = False  # its text is left out
    article: bool = False  # inside an article
    named: bool = False  # named like furniture


class Block(NamedTuple):
    text: str
    article: bool
    named: bool
    link: bool  # all of it is link text


class PageText(HTMLParser):
    """Collects the blocks of a page, furniture left out.

    Names are a weaker sign than tags, so they never leave out an article or what is around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.open: list[Element] = []
        self.count: Counter[str] = Counter()  # open elements by tag
        self.in_link, self.link = False, True

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.open[-1] if self.open else Element("")
            self.blocks.append(Block(text, around.article, around.named, self.link))
        self.parts, self.link = [], True

    def close_from(self, i: int) -> None:
        self.count.subtract(e.tag for e in self.open[i:])
        del self.open[i:]

    def close_head(self) -> None:
        """The head's end tag is optional: the head also ends at the first thing that can't be in it."""
        if self.open and self.open[-1].tag == "head":
            self.close_from(-1)

    def close_paragraph(self) -> None:
        """A paragraph ends where the next block begins."""
        i = len(self.open) - 1
        while i >= 0 and self.open[i].tag not in BLOCKS:
            i -= 1
        if i >= 0 and self.open[i].tag == "p":
            self.close_from(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in HEAD:
            self.close_head()
        if tag in BLOCKS:
            self.flush()
            self.close_paragraph()
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in EMPTY or not attrs and tag not in BLOCKS and tag not in SILENT and tag not in FURNITURE:
            return
        around = self.open[-1] if self.open else Element("")
        own = {k: v or "" for k, v in attrs}
        named = any(k in own and NAMES.search(own[k]) for k in ("class", "id"))
        out = (tag in SILENT or tag in FURNITURE or own.get("role", "").lower() in ROLES or "hidden" in own
               or own.get("aria-hidden") == "true" or tag == "header" and not around.article)
        if tag in ("article", "main"):  # one inside another article can be a comment, so names around it count
            element = Element(tag, out or around.out, True, around.named and self.count["article"] > 0)
        elif tag in BLOCKS:
            element = Element(tag, out or around.out, around.article, around.named or named and tag != "body")
        elif out or named:  # inside a line; others need no place on the stack
            element = Element(tag, True, around.article, around.named)
        else:
            return
        self.open.append(element)
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag == "a":
            self.in_link = False
        if self.count[tag] > 0:
            self.close_from(max(i for i, e in enumerate(self.open) if e.tag == tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.close_head()
        if not (self.open and self.open[-1].out):
            self.parts.append(data)
            self.link = self.link and (self.in_link or not data.strip())


def page_blocks(html: str | None) -> tuple[bool, list[str], list[bool]]:
    """Whether an article stands for the page; the texts of its blocks, or of the page's; which are links.

    An article stands for the page if it holds at least half of the text. Blocks named like furniture
    are left out, unless the page has no others.
    """
    page = PageText()
    page.feed(html or "")
    page.close()
    page.flush()
    blocks = [b for b in page.blocks if not b.named] or page.blocks
    inside = [b for b in blocks if b.article]
    marked = bool(inside) and 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in blocks)
    blocks = inside if marked else blocks
    return marked, [b.text for b in blocks], [b.link for b in blocks]


def whole_runs(blocks: list[str], links: list[bool]) -> list[tuple[int, int]]:
    """First and last block of the runs to compare.

    They are the shortest runs of whole blocks with ``SHARED_TOKENS`` tokens that begin or end at each
    block. Every longer run that pages share is covered by such runs. A short link, such as a menu
    item, is a run of its own.
    """
    sizes = np.array([len(b.split()) for b in blocks], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    last = np.searchsorted(ends, starts + SHARED_TOKENS).tolist()
    first = (np.searchsorted(starts, ends - SHARED_TOKENS, side="right") - 1).tolist()
    runs = {(i, j) for i, j in enumerate(last) if j < len(blocks)} | {(i, j) for j, i in enumerate(first) if i >= 0}
    return sorted(runs | {(i, i) for i, link in enumerate(links) if link})


def _digests(values: list[str | bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(v) for v in values], np.uint64).view(np.int64)


def compared_runs(site: str, blocks: list[str], links: list[bool]) -> tuple[np.ndarray, list[int | None], list[int], list[int]]:
    """Hash, main text's hash, first and last block of each run of a page.

    The main text is the longest block outside the run. It is None if it is much shorter than the run:
    then the run can be the main text itself, as where a host shows one article on several pages.
    """
    runs = whole_runs(blocks, links)
    own = _digests(blocks)
    by_length = sorted(dict(zip(own.tolist(), blocks)).items(), key=lambda b: (-len(b[1]), b[0]))
    mains = []
    for i, j in runs:
        within = set(own[i:j + 1].tolist())
        main, text = next((b for b in by_length if b[0] not in within), (None, ""))
        mains.append(main if len(text) >= MAIN_SHARE * sum(len(b) for b in blocks[i:j + 1]) else None)
    return _digests([site.encode() + own[i:j + 1].tobytes() for i, j in runs]), mains, [i for i, _ in runs], [j for _, j in runs]


def _host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, its blocks joined by line breaks.

    A null or empty page has an empty text. A run is furniture once ``LEAST_PAGES`` pages of the host
    with different main texts have it. Articles are compared with articles only, and one is never
    removed as a whole.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for page_id, url, html in zip(frame["page_id"], frame["url"], frame["html"]):
                marked, blocks, links = page_blocks(html)
                rows.append((page_id, url, marked, "\n".join(blocks), *compared_runs(f"{marked} {_host(url)} ", blocks, links)))
            yield pd.DataFrame(rows, columns=["page_id", "url", "marked", "text", "run", "main", "first", "last"]).astype({"page_id": "Int64"})

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for text, marked, spans in zip(frame["text"], frame["marked"], frame["spans"]):
                if spans is not None:
                    gone = {k for s in spans for k in range(s["first"], s["last"] + 1)}
                    kept = [b for i, b in enumerate(text.split("\n")) if i not in gone]
                    text = "\n".join(kept) if kept or not marked else text
                texts.append(text)
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts})

    parsed = pages.select("page_id", "url", "html").mapInPandas(
        parse, "page_id long, url string, marked boolean, text string, run array<long>, main array<long>, first array<int>, last array<int>")
    parsed = save_shared(parsed.withColumn("row", F.monotonically_increasing_id()), "pages")
    mains = parsed.select(F.explode(F.arrays_zip("run", "main")).alias("r")).select("r.*")
    shared = save_shared(mains.groupBy("run").agg(F.count_distinct("main").alias("pages"))
                         .where(F.col("pages") >= LEAST_PAGES).select("run"), "shared")
    runs = parsed.select("row", F.explode(F.arrays_zip("run", "first", "last")).alias("r")).select("row", "r.*")
    spans = save_shared(runs.join(shared, "run", "left_semi").groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("spans")), "spans")
    return parsed.select("row", "page_id", "url", "marked", "text").join(spans, "row", "left").drop("row").mapInPandas(
        clean, "page_id long, url string, text string")
